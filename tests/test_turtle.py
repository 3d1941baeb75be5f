"""The Turtle and TriG helper. All malformed texts here are made up for the tests."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.naive_turtle import MalformedTurtleError, NaiveTurtleParser
from tests.support import row_multiset
from tripleframe.sources.parsed import decode
from tripleframe.sources.turtle import parse_turtle
from tripleframe.vocabulary import RDF, XSD


def triples(text, **options):
    parsed = parse_turtle(text, **options)
    assert not parsed.refused
    return sorted(" ".join(row[1:4]).replace(RDF, "rdf:") for row in parsed.rows)


def test_predicate_and_object_lists():
    assert triples(":s a :C ;; :p :a, :b ; .") == [
        ":s :p :a",
        ":s :p :b",
        ":s rdf:type :C",
    ]


@pytest.mark.parametrize(
    ("written", "text", "datatype", "language"),
    [
        ('""', "", None, None),
        ("'it\\'s'@en-GB", "it's", None, "en-GB"),
        ('"""a "b" ""c""\nd"""', 'a "b" ""c""\nd', None, None),
        ("'''# no comment'''^^x:t", "# no comment", "x:t", None),
        (r'"\\n \t \u00e9 \U0001F30D \uD83C\uDF0D"', "\\n \t é 🌍 🌍", None, None),
        ("+007", "+007", XSD + "integer", None),
        (".5", ".5", XSD + "decimal", None),
        ("1.e-3", "1.e-3", XSD + "double", None),
        ("false", "false", XSD + "boolean", None),
    ],
)
def test_literals(written, text, datatype, language):
    (row,) = parse_turtle(f":s :p {written}.").rows
    assert row[3:] == (text, datatype, language, None, "iri", "literal")


def test_anonymous_nodes_are_numbered_in_document_order_without_label_collisions():
    assert triples("_:b1 :p ( [ :q [] ] () ) .") == [
        "B1 :p b1",
        "b1 rdf:first b2",
        "b1 rdf:rest b4",
        "b2 :q b3",
        "b4 rdf:first rdf:nil",
        "b4 rdf:rest rdf:nil",
    ]


def test_nesting_has_no_depth_limit():
    assert (
        len(triples(":s :p " + "[ :p " * 50_000 + "1" + "]" * 50_000 + ".")) == 50_001
    )


def test_prefix_expansion_is_opt_in_and_uses_preceding_declarations():
    text = r"""@base <http://base/> . p:a <rel> "p:x" .
        @prefix p: <http://one/> . p:a\.b P:q p:%20 .
        prefix p: <http://two/> PREFIX : <http://empty/> p:a : <p:x> ."""
    assert triples(text, expand_prefixes=True) == [
        "http://one/a.b P:q http://one/%20",
        "http://two/a http://empty/ p:x",
        "p:a rel p:x",
    ]
    assert triples(text) == ["p:a : p:x", "p:a rel p:x", "p:a.b P:q p:%20"]


def test_graph_blocks():
    text = ":g { :a :p [ :q 1 ] } GRAPH _:h { :b :p 2 . } { :c :p 3 } [] { :d :p 4 } :e :p 5 ."
    graphs = {row[1]: (row[0], row[6]) for row in parse_turtle(text, graphs=True).rows}
    assert graphs == {
        ":a": (":g", "iri"),
        "b1": (":g", "iri"),
        ":b": ("h", "bnode"),
        ":c": (None, None),
        ":d": ("b2", "bnode"),
        ":e": (None, None),
    }
    assert parse_turtle(text).refused


@pytest.mark.parametrize(
    ("text", "line"),
    [
        (":a :p 1\n\n# remark\n:b :p 2 .", 4),
        (":a :p <http://open\n.", 1),
        (":a\n:p <with space> .", 2),
        (':a :p "open .\n:b :p 2 .', 1),
        (':a :p """one\ntwo\n', 3),
        (':a :p """one\n\\q\n""" .', 2),
        (':a """one\n\\q\n""" .', 1),
        (":a :p 1\n", 2),
        (":g {\n:a :p 1 .\n", 3),
        (":g {\n@prefix p: <x> . }", 2),
        (":g {\n:h { } }", 2),
        ("[] .", 1),
        ("() .", 1),
        ('"text" :p 1 .', 1),
        (r':a :p "\uD800" .', 1),
        (r':a :p "\U00110000" .', 1),
        ("PREFIX p: <x>\n.", 2),
    ],
)
def test_reports_line_of_first_syntax_error(text, line):
    assert parse_turtle(text, graphs=True) == ([], line, 0)


def test_allow_spaces_preserves_spaces_in_iris():
    assert triples("<a b> :p 1 .", allow_spaces=True) == ["a b :p 1"]


@pytest.mark.parametrize(
    ("text", "salvaged"),
    [
        (":a :p 1\n:b :p 2 .", [":a :p 1", ":b :p 2"]),
        (':a :p "open .\n:b :p 2 .', [":b :p 2"]),
        (":a :p 1 ;\n :q <open ;\n :r 3 .", [":a :p 1", ":a :r 3"]),
        (":a :p ? [ :x 1 ;\n :y 2 ] ;\n :z 3 .\n:b :p 2 .", [":b :p 2"]),
        (":a :p 1 .\n:b :p :cut", [":a :p 1"]),
        (':a :p 1 .\n:b :p "2"^^<cut', [":a :p 1"]),
        (':a :p 1 .\n:b :p """cut\n:c :p 3 .\n', [":a :p 1"]),
        (':a ? """one .\n:x :y :z .\n""" .\n:b :p 2 .', [":b :p 2"]),
        (":a :p 1 2 .\n:b :p 2 .", [":b :p 2"]),
        ("<open {\n:a :p 1 .\n:b :p 2 .\n}\n:c :p 3 .", [":c :p 3"]),
        (":g {\n:a :p 1\n", [":a :p 1"]),
        ("@prefix p: <x>\n:a :p 1 .", [":a :p 1"]),
        (
            ':s :o 0 ;\n :p 1\n :knows :o ;\n :name "Ann" .\n:b :p 2 .',
            [":b :p 2", ":s :o 0"],
        ),
        (":a :p 1 ;\n:b a :C ;\n :q 2 .\n:c :p 3 .", [":a :p 1", ":c :p 3"]),
        (':a :p """x"" .\n:b :p """y""" ;\n :q 2 .', [":b :p y", ":b :q 2"]),
        (":s :p\n:t\n :q 2 .\n:b :p 2 .", [":b :p 2"]),
        (decode(b':a :p "\xff" .\n:b :p 2 .'), [":b :p 2"]),
    ],
)
def test_recovery_returns_only_valid_statements(text, salvaged):
    assert triples(text, graphs=True, recover=True) == salvaged
    assert parse_turtle(text, graphs=True, recover=True).skipped == 1


VALID_TURTLE = '''@prefix e: <x:> .
e:a e:p 1 ;
    e:knows e:b , <x:c> ,
        e:d ;
    e:name "Ann"@en , 'Anne' ;
    e:home [ e:town e:t ;
        e:geo [ e:lat "1"^^e:n ] ;
        e:zip 7 ] ;
    e:list (
        e:x
        "y"
        [ e:z 2 ]
    ) .
e:g {
    e:b
        e:note """two
lines""" ;
        a e:C .
    [ e:p e:o ; e:q 3 ] e:r ( 4 5 ) .
}
GRAPH <x:h> {
    e:c e:p 6 .
    e:d e:p 8 .
}
'''


def test_recovery_adds_no_spurious_statements_on_missing_punctuation_or_truncation():
    def parse_normalized(text):
        rows = parse_turtle(text, graphs=True, allow_spaces=True, recover=True).rows
        return row_multiset(
            [re.sub(r"^b\d+$", "_", term or "") for term in row] for row in rows
        )

    punctuation_offsets = [
        i for i, char in enumerate(VALID_TURTLE) if char in ".,;'\"<>[](){}@^"
    ]
    for text in (VALID_TURTLE[:i] + VALID_TURTLE[i + 1 :] for i in punctuation_offsets):
        assert parse_normalized(text) <= parse_normalized(
            VALID_TURTLE
        ) and parse_normalized(text), text
    for text in (VALID_TURTLE[:i] for i in range(len(VALID_TURTLE))):
        assert parse_normalized(text) <= parse_normalized(VALID_TURTLE), text


_TOKENS = [
    *':a <b> _:b1 a "s" 1 . . ; , [ ] ( ) { } GRAPH @en ^^ """ "'.split(),
    "\n",
    ":s :p",
]


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(_TOKENS), max_size=12).map(" ".join))
def test_matches_reference_parser_on_random_token_sequences(text):
    try:
        expected = (
            row_multiset(NaiveTurtleParser(text, graphs=True, expand=False).read()),
            None,
        )
    except MalformedTurtleError as error:
        expected = row_multiset([]), error.args[0]
    parsed = parse_turtle(text, graphs=True)
    assert (row_multiset(parsed.rows), parsed.error_line) == expected
    assert parse_turtle(text, graphs=True, recover=True).error_line == parsed.error_line

"""Tests for the RDF/XML parser, with expected triples written as N-Triples-like text."""

from urllib.parse import urljoin

import pytest

from tripleframe.sources.rdfxml import NotRdfError, parse_rdfxml, resolve_iri
from tripleframe.vocabulary import RDF

NAMESPACES = f'xmlns:rdf="{RDF}" xmlns:v="v:"'


def statements(body: str, root_attributes: str = "") -> list[str]:
    return format_rows(
        parse_rdfxml(f"<rdf:RDF {NAMESPACES} {root_attributes}>{body}</rdf:RDF>")
    )


def format_rows(rows) -> list[str]:
    lines = []
    for (
        graph,
        subject,
        predicate,
        text,
        datatype,
        language,
        _,
        subject_kind,
        object_kind,
    ) in rows:
        assert graph is None
        suffix = f"@{language}" * bool(language) + f"^^{datatype}" * bool(datatype)
        value = {"iri": text, "bnode": f"_:{text}", "literal": f'"{text}"{suffix}'}[
            object_kind
        ]
        lines.append(f"{'_:' * (subject_kind == 'bnode')}{subject} {predicate} {value}")
    return sorted(line.replace(RDF, "rdf:") for line in lines)


def about(properties: str) -> str:
    return f'<rdf:Description rdf:about="v:s">{properties}</rdf:Description>'


CASES = {
    "typed node with property attributes": (
        '<v:Boat rdf:about="v:s" v:name=" Tern " rdf:type="v:Hull"/>',
        'v:s rdf:type v:Boat | v:s rdf:type v:Hull | v:s v:name " Tern "',
    ),
    "nested anonymous node": (
        about("""<v:crew>
            <rdf:Description v:name="Ide"><v:port rdf:resource="v:o"/></rdf:Description>
        </v:crew>"""),
        'v:s v:crew _:genid1 | _:genid1 v:name "Ide" | _:genid1 v:port v:o',
    ),
    "labelled blank node": (
        about('<v:crew rdf:nodeID="n"/>')
        + '<rdf:Description rdf:nodeID="n" v:name="Ide"/>',
        'v:s v:crew _:n | _:n v:name "Ide"',
    ),
    "trimmed, typed and empty text": (
        about("""<v:a>\n x &amp; <![CDATA[<y>]]> </v:a>
            <v:b rdf:datatype="v:int" xml:lang="en">7</v:b> <v:c/>"""),
        'v:s v:a "x & <y>" | v:s v:b "7"^^v:int | v:s v:c ""',
    ),
    "inherited, overridden and reset language": (
        """<rdf:Description rdf:about="v:s" xml:lang="de-CH" v:a="1">
            <v:b>2</v:b> <v:c xml:lang="EN">3</v:c> <v:d xml:lang="">4</v:d>
        </rdf:Description>""",
        'v:s v:a "1"@de-CH | v:s v:b "2"@de-CH | v:s v:c "3"@EN | v:s v:d "4"',
    ),
    "resource parse type": (
        about('<v:mast rdf:parseType="Resource"><v:height>9</v:height></v:mast>'),
        'v:s v:mast _:genid1 | _:genid1 v:height "9"',
    ),
    "attributes on an empty property": (
        about('<v:mast v:height="9"/><v:port rdf:resource="v:o" v:depth="4"/>'),
        'v:s v:mast _:genid1 | _:genid1 v:height "9" | v:s v:port v:o | v:o v:depth "4"',
    ),
    "container members counted per node": (
        """<rdf:Seq rdf:about="v:s"><rdf:li>a</rdf:li> <rdf:_7>b</rdf:_7>
            <rdf:li rdf:parseType="Resource"><rdf:li>c</rdf:li></rdf:li></rdf:Seq>""",
        """v:s rdf:type rdf:Seq | v:s rdf:_1 "a" | v:s rdf:_7 "b"
            | v:s rdf:_2 _:genid1 | _:genid1 rdf:_1 "c" """,
    ),
    "collection, with each cell after its item and before the item's contents": (
        about("""<v:route rdf:parseType="Collection">
            <rdf:Description><v:at v:x="1"/></rdf:Description> <rdf:Description rdf:about="v:o"/>
        </v:route> <v:none rdf:parseType="Collection"/>"""),
        """v:s v:route _:genid2 | _:genid2 rdf:first _:genid1 | _:genid2 rdf:rest _:genid4
            | _:genid1 v:at _:genid3 | _:genid3 v:x "1"
            | _:genid4 rdf:first v:o | _:genid4 rdf:rest rdf:nil | v:s v:none rdf:nil""",
    ),
    "reification": (
        about('<v:name rdf:ID="claim" xml:lang="en">Tern</v:name>'),
        """v:s v:name "Tern"@en | #claim rdf:type rdf:Statement | #claim rdf:subject v:s
            | #claim rdf:predicate v:name | #claim rdf:object "Tern"@en""",
    ),
    "canonical XML literal": (
        about(
            '<v:note rdf:parseType="Literal" xml:lang="en"> 1 &lt; 2'
            """<v:b z='"' a="1"><v:i/></v:b>"""
            '<p xmlns="v:html"><br xmlns=""/><!-- c --></p> </v:note>'
        ),
        'v:s v:note "1 &lt; 2<v:b xmlns:v="v:" a="1" z="&quot;"><v:i></v:i></v:b>'
        '<p xmlns="v:html"><br xmlns=""></br><!-- c --></p>"^^rdf:XMLLiteral',
    ),
    "an attribute of another namespace is no syntax attribute": (
        '<rdf:Description v:about="text"/>',
        '_:genid1 v:about "text"',
    ),
}


@pytest.mark.parametrize(("body", "expected"), CASES.values(), ids=CASES)
def test_parses_syntax_construct(body, expected):
    assert statements(body) == sorted(map(str.strip, expected.split("|")))


def test_iris_resolve_against_nearest_base():
    body = (
        '<rdf:Description rdf:ID="me"><v:a rdf:resource="../up"/><v:b rdf:resource=""/>'
        '<v:c xml:base="/other/" rdf:resource="x"/></rdf:Description>'
    )
    assert statements(body, 'xml:base="http://h/d/e/f#old"') == [
        "http://h/d/e/f#me v:a http://h/d/up",
        "http://h/d/e/f#me v:b http://h/d/e/f",
        "http://h/d/e/f#me v:c http://h/other/x",
    ]


@pytest.mark.parametrize(
    "relative",
    ["g", "./g/", "/g", "//g/h", "?y", "#s", "", ".", "..", "../../../g", "g/../h?y#s"],
)
@pytest.mark.parametrize("base", ["http://a/b/c/d;p?q", "http://a"])
def test_resolve_iri_matches_urljoin(base, relative):
    assert resolve_iri(base, relative) == urljoin(base, relative)


def test_rdf_root_element_is_optional():
    assert format_rows(parse_rdfxml(f'<v:Boat {NAMESPACES} rdf:about="s"/>')) == [
        "s rdf:type v:Boat"
    ]


def test_expands_internal_entities_and_ignores_external_entities(tmp_path):
    (tmp_path / "outside.txt").write_text("fetched")
    entities = (
        f'<!ENTITY in "v:"><!ENTITY out SYSTEM "{(tmp_path / "outside.txt").as_uri()}">'
    )
    node = f'<rdf:Description {NAMESPACES} rdf:about="&in;s"><v:a>&out;</v:a></rdf:Description>'
    assert format_rows(parse_rdfxml(f"<!DOCTYPE x [{entities}]>{node}")) == [
        'v:s v:a ""'
    ]


# Synthetic, deliberately malformed XML.
@pytest.mark.parametrize(
    "text", ["", "<a><b></a>", "<a>&nbsp;</a>", "<x:a/>", "<a/><a/>", "text"]
)
def test_malformed_xml_returns_none(text):
    assert parse_rdfxml(text) is None


# Synthetic XML that is well-formed but violates the RDF/XML grammar.
@pytest.mark.parametrize(
    "body",
    [
        "<html><body><h1>Not Found</h1></body></html>",
        "<v:html><v:body><v:h1>Not Found</v:h1></v:body></v:html>",
        about("<v:p><v:A/><v:B/></v:p>"),
        about("<v:p>text<v:A/></v:p>"),
        about('<v:p rdf:resource="v:o">text</v:p>'),
        about('<v:p rdf:resource="v:o" rdf:nodeID="o"/>'),
        about('<v:p rdf:parseType="Resource" v:q="1"/>'),
        about('<v:p rdf:datatype="v:t"><v:A/></v:p>'),
        about("<rdf:Description/>"),
        '<v:A rdf:about="v:s" rdf:nodeID="s"/>',
        '<v:A rdf:nodeID="not a name"/>',
        '<v:A colour="red"/>',
        "<rdf:li/>",
    ],
)
def test_non_rdf_xml_raises_not_rdf_error(body):
    with pytest.raises(NotRdfError):
        statements(body)

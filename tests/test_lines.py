"""N-Triples and N-Quads lines. All malformed lines here are made up for the tests."""

import pytest

from tests.support import row_multiset
from tripleframe.model import TERM_COLUMNS
from tripleframe.sources.lines import (
    check_line_files,
    line_statements,
    parse_lines,
    rejected_lines,
    valid_file_statements,
)
from tripleframe.sources.nquads import parse_nquads

VALID_LINE = "<x:s> <x:p> <x:o> ."

EXPECTED_LINE_STATUSES = {
    VALID_LINE: "statement",
    '<x:s><x:p>"v"<x:g>.#tight': "statement",
    "\ufeff\t_:a.b <x:p> _:1 _:g. \r": "statement",
    r'<x:a\u0020b> <x:p> "a b . # <c d>" .': "statement",
    "": "empty",
    " \t\r": "empty",
    f"# {VALID_LINE}": "empty",
    "<x:a b> <x:p> <x:o> .": "space_in_iri",
    '<x:s> <x:p> "v"^^<x:a b> .': "space_in_iri",
    "<x:s> <x:p> <x:o> <x:a b> .": "space_in_iri",
    "<x:s> <x:p> <x:o>": "bad_syntax",
    "<x:a b> <x:p> <x:o>": "bad_syntax",
    f"{VALID_LINE} {VALID_LINE}": "bad_syntax",
    f"{VALID_LINE}\n": "bad_syntax",
    f"\n{VALID_LINE}": "bad_syntax",
    "<x:s> <x:p <x:o> .": "bad_syntax",
    "<x:s> x:p <x:o> .": "bad_syntax",
    "<relative> <x:p> <x:o> .": "bad_syntax",
    "<x:s> _:p <x:o> .": "bad_syntax",
    '"s" <x:p> <x:o> .': "bad_syntax",
    "<x:s> <x:p> 7 .": "bad_syntax",
    '<x:s> <x:p> "v"@ .': "bad_syntax",
    '<x:s> <x:p> "v"@en^^<x:t> .': "bad_syntax",
    r'<x:s> <x:p> "\q" .': "bad_syntax",
    r'<x:s> <x:p> "\/" .': "bad_syntax",
    r'<x:s> <x:p> "\uDC00" .': "bad_syntax",
    r"<x:s\n> <x:p> <x:o> .": "bad_syntax",
    "<x:s> <x:p> <x:o> <x:g> <x:h> .": "bad_syntax",
}


def lines(spark, *texts, path="a.nq"):
    rows = [(path, line_no, text) for line_no, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_parse_lines_classifies_each_line(spark):
    parsed_df = parse_lines(lines(spark, *EXPECTED_LINE_STATUSES, None)).select(
        "line", "verdict"
    )
    assert dict(parsed_df.collect()) == EXPECTED_LINE_STATUSES | {None: "bad_syntax"}


def test_strips_term_delimiters_and_decodes_escapes_once(spark):
    texts = [
        r'<x:\u00E9> <x:p> "\\n\n\t\"\'\b\f \U0001F30D\uD83C\uDF0D \U0000FEFF\uFEFF\u005Cn" .',
        '_:s <x:p> ""@en-GB _:g .',
        '<x:s> <x:p> " 7 "^^<x:int> <x:g> .',
        "<x:s> <x:p> _:b1 .",
    ]
    decoded = "\\n\n\t\"'\b\f 🌍🌍 \ufeff\ufeff\\n"
    assert row_multiset(
        line_statements(lines(spark, *texts)).select(*TERM_COLUMNS)
    ) == row_multiset(
        [
            (None, "x:é", "x:p", decoded, None, None, None, "iri", "literal"),
            ("g", "s", "x:p", "", None, "en-GB", "bnode", "bnode", "literal"),
            ("x:g", "x:s", "x:p", " 7 ", "x:int", None, "iri", "iri", "literal"),
            (None, "x:s", "x:p", "b1", None, None, None, "iri", "bnode"),
        ]
    )


@pytest.mark.parametrize("ending", ["nt", "nq"])
def test_line_parser_matches_document_parser(spark, ending):
    texts = [text for text in EXPECTED_LINE_STATUSES if "\n" not in text] + [
        r'_:s <x:p> "\u00e9\\"@en .'
    ]
    statements_df = line_statements(
        lines(spark, *texts, path=f"a.{ending}"), strict_parsing=False
    )
    parsed_document = parse_nquads(
        "\n".join(texts), graphs=ending == "nq", strict=False
    )
    assert row_multiset(statements_df.select(*TERM_COLUMNS)) == row_multiset(
        parsed_document.rows
    )


def test_parses_long_literal_with_many_escapes(spark):
    statement = line_statements(
        lines(spark, '<x:s> <x:p> "' + r"word\n" * 200_000 + '" .')
    ).first()
    assert statement.object == "word\n" * 200_000


@pytest.mark.parametrize(
    "use",
    [
        lambda df: df.count(),
        lambda df: df.filter("subject = 'x:s'").collect(),
        lambda df: df.select("object_lang").collect(),
    ],
    ids=["count", "filter", "projection"],
)
def test_strict_read_fails_despite_column_pruning_and_filters(spark, use):
    with pytest.raises(Exception, match="Invalid syntax in a.nq at line 2"):
        use(line_statements(lines(spark, VALID_LINE, "<x:other> <x:a b> <x:o> .")))


def test_validates_whole_files_by_extension(spark):
    quad_line = "<x:s> <x:p> <x:o> <x:g> ."
    lines_df = (
        lines(spark, "", VALID_LINE, quad_line, "<x:a b> <x:p> <x:o> .", path="bad.NT")
        .union(lines(spark, quad_line, quad_line, "#", path="good.nq"))
        .union(lines(spark, "junk", path="notes.txt"))
        .union(lines(spark, "junk", path="nt"))
    )
    assert row_multiset(check_line_files(lines_df)) == row_multiset(
        [("bad.NT", False, 1, 2, 3), ("good.nq", True, 2, 0, None)]
    )
    assert row_multiset(
        rejected_lines(lines_df).select("line_no", "reason")
    ) == row_multiset([(3, "bad_syntax"), (4, "space_in_iri")])
    assert row_multiset(valid_file_statements(lines_df).select("path")) == row_multiset(
        [("good.nq",)] * 2
    )


def test_only_nt_and_nq_extensions_are_treated_as_dumps(spark):
    paths = ["a.NT", "a.nq", "a.ntriples", "a.nquads", "a.nt.gz", "nt"]
    lines_df = spark.createDataFrame(
        [(p, "<x:s> <x:p> <x:o> .") for p in paths], ["path", "line"]
    )
    assert row_multiset(check_line_files(lines_df).select("path")) == row_multiset(
        zip(paths[:2])
    )

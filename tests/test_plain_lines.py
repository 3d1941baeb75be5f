"""Tests that positional line parsing matches the full grammar. Malformed lines are synthetic."""

import re

import pytest

from tests.support import row_multiset, write_files
from tripleframe.functions.grammar import plain_line_pattern
from tripleframe.model import TERM_COLUMNS
from tripleframe.sources.files import RdfFiles
from tripleframe.sources.lines import (
    BAD_SYNTAX,
    EMPTY,
    SPACE_IN_IRI,
    STATEMENT,
    parse_lines,
)
from tripleframe.sources.nquads import parse_nquads

VALID_LINES = (
    "<http://e/s> <x:p> _:b-1 .",
    r'_:a <x:p> "é\né\"" <x:g> .',
    '<x:s> <x:p> "1"^^<x:t> _:g .\r',
    '<x:s> <x:p> "a"@en-GB . # note',
)
MUTATION_CHARS = ("", *' \t\r\x00\x7f"<>\\_:.-@^#{`Dué×﻿')
NODES = ("<x:é>", "_:b-1")
LITERALS = ('""', r'"a \"b\" <x:c> .\\"', '" "@en-GB', '"@ ^^"^^<x:t>', r'"é_"')
PLAIN_LINES = [
    f"{subject} <x:p> {value}{graph} .{line_ending}"
    for subject in NODES
    for value in (*NODES, *LITERALS)
    for graph in ("", " <x:g>", " _:g")
    for line_ending in ("", "\r")
]


def mutate_line(line: str) -> set[str]:
    offsets = range(len(line) + 1)
    return {
        line[:offset] + char + line[offset + n :]
        for offset in offsets
        for char in MUTATION_CHARS
        for n in (0, 1)
    }


def parse_with_full_grammar(line: str, graphs: bool) -> tuple:
    strict_result, lenient_result = (
        parse_nquads(line, graphs=graphs, strict=is_strict)
        for is_strict in (True, False)
    )
    if not lenient_result.rows:
        return (
            line,
            BAD_SYNTAX if strict_result.refused else EMPTY,
            *[None] * len(TERM_COLUMNS),
        )
    return (
        line,
        SPACE_IN_IRI if strict_result.refused else STATEMENT,
        *lenient_result.rows[0],
    )


def count_plain(lines: list[str], graphs: bool = True) -> int:
    return sum(bool(re.fullmatch(plain_line_pattern(graphs), line)) for line in lines)


@pytest.mark.parametrize("name", ["a.nt", "a.nq"])
def test_parsed_file_lines_match_full_grammar(spark, tmp_path, name):
    lines = [
        "﻿﻿",
        *set(PLAIN_LINES).union(*map(mutate_line, (*VALID_LINES, *PLAIN_LINES[::11]))),
    ]
    files = RdfFiles.matching(
        spark, write_files(tmp_path, {name: "\n".join(lines).encode()})
    )
    parsed_df = parse_lines(files.lines()).select(
        "line_no", "line", "verdict", *TERM_COLUMNS
    )
    expected = (parse_with_full_grammar(line, graphs=name == "a.nq") for line in lines)
    assert row_multiset(parsed_df) == row_multiset(
        (line_no, *row) for line_no, row in enumerate(expected, 1)
    )


def test_plain_pattern_matches_common_forms_and_allows_graphs_only_in_nquads():
    assert count_plain(PLAIN_LINES) == len(PLAIN_LINES)
    assert count_plain(PLAIN_LINES, graphs=False) == len(PLAIN_LINES) // 3
    assert count_plain(["", "# note", VALID_LINES[-1]]) == 0

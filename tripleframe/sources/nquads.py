"""Per-document N-Triples and N-Quads parser for columns that mix RDF syntaxes.

Line-based files are parsed in the JVM by :mod:`tripleframe.sources.lines`. This module applies the
same regex in Python, so that a mixed-syntax crawl is scanned only once.
"""

import re

from tripleframe.functions.grammar import NQUADS_LINE
from tripleframe.model import BLANK, IRI, LITERAL
from tripleframe.sources.parsed import ParseResult
from tripleframe.sources.turtle import unescape


def parse_nquads(text: str, *, graphs: bool, strict: bool) -> ParseResult:
    """Parse N-Quads if ``graphs`` is set, otherwise N-Triples.

    Strict mode returns no rows if any line is malformed. Lenient mode skips and counts malformed
    lines, and allows spaces in IRIs.
    """
    rows, bad_lines = [], []
    for line_no, match in enumerate(
        map(re.compile(NQUADS_LINE).fullmatch, text.split("\n")), 1
    ):
        if (
            match is None
            or (not graphs and match[8])
            or (strict and _has_space_in_iri(match))
        ):
            bad_lines.append(line_no)
        elif match[1] is not None:
            rows.append(_match_to_row(match))
    if strict and bad_lines:
        return ParseResult([], bad_lines[0], 0)
    return ParseResult(rows, min(bad_lines, default=None), len(bad_lines))


def _has_space_in_iri(match: re.Match) -> bool:
    return any(node and " " in node for node in match.group(1, 2, 3, 6, 8))


def _match_to_row(match: re.Match) -> tuple:
    nodes = map(_node, match.group(8, 1, 2, 3, 6))
    (
        (graph, graph_kind),
        (subject, subject_kind),
        (predicate, _),
        object_node,
        (datatype, _),
    ) = nodes
    object_value, object_kind = (
        (unescape(match[4][1:-1]), LITERAL) if match[4] else object_node
    )
    language = match[7] and match[7][1:]
    return (
        graph,
        subject,
        predicate,
        object_value,
        datatype,
        language,
        graph_kind,
        subject_kind,
        object_kind,
    )


def _node(written: str | None) -> tuple[str | None, str | None]:
    if written is None:
        return None, None
    return (written[2:], BLANK) if written[0] == "_" else (unescape(written[1:-1]), IRI)

"""Parse N-Triples and N-Quads lines into statements.

A regular expression validates each line, and a separate expression extracts each column. A
``select`` therefore computes only the requested columns, while all input is still validated.
Parsing runs in the JVM without a shuffle, and the same functions support batch and streaming input.

Every function takes a DataFrame with ``path`` and ``line`` columns. An optional ``syntax`` column
overrides the ``.nt`` or ``.nq`` extension. Rows of other syntaxes are filtered out; other columns
are passed through.
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    substring_index,
    when,
)

from tripleframe.errors import INVALID_SYNTAX, UNREADABLE_FILE
from tripleframe.functions.escapes import matches_fully, unescape
from tripleframe.functions.grammar import (
    BLANK_OR_COMMENT_LINE,
    NQUADS_LINE,
    line_pattern,
    plain_line_pattern,
)
from tripleframe.model import BLANK, IRI, LITERAL
from tripleframe.operators.joins import splittable_join
from tripleframe.storage import materialize
from tripleframe.syntaxes import LINE_SYNTAXES, NTRIPLES, infer_dump_syntax

# Line classifications, used in the ``verdict`` column.
STATEMENT = "statement"
EMPTY = "empty"
SPACE_IN_IRI = "space_in_iri"
BAD_SYNTAX = "bad_syntax"

STRICT_REJECTED_VERDICTS = (SPACE_IN_IRI, BAD_SYNTAX)
LENIENT_ACCEPTED_VERDICTS = (STATEMENT, SPACE_IN_IRI)

# A statement in the standard format, which can be split into terms without normalization.
_PLAIN = "plain"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` to every line, and term columns that are null unless the line is accepted."""
    classified_df = _classify_lines(lines)
    normalized_line = when(
        col("form").isin(_PLAIN, *LENIENT_ACCEPTED_VERDICTS), _normalize_line()
    )
    verdict = when(col("form") == _PLAIN, STATEMENT).otherwise(col("form"))
    return _add_term_columns(
        classified_df.withColumn("verdict", verdict), array(normalized_line)
    )


def line_statements(lines: DataFrame, strict_parsing: bool = True) -> DataFrame:
    """Return one row per statement, replacing ``line`` with the term columns.

    Strict mode fails on the first malformed line. Lenient mode accepts spaces in IRIs and drops
    lines that are malformed in any other way.
    """
    form = col("form")
    accepted_verdicts = (STATEMENT,) if strict_parsing else LENIENT_ACCEPTED_VERDICTS
    normalized_lines = when(
        form.isin(_PLAIN, *accepted_verdicts), array(_normalize_line())
    )
    if strict_parsing:
        normalized_lines = normalized_lines.when(form != EMPTY, _syntax_error(lines))
    return _add_term_columns(_classify_lines(lines), normalized_lines).drop("line")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail strict parsing, with the verdict as ``reason``."""
    rejected_df = parse_lines(lines).filter(
        col("verdict").isin(*STRICT_REJECTED_VERDICTS)
    )
    return rejected_df.select(*lines.columns, col("verdict").alias("reason"))


def check_line_files(lines: DataFrame) -> DataFrame:
    """Report whether each path ``passes`` strict parsing, with ``statements`` and ``bad_lines`` counts.

    ``first_bad_line`` is the minimum ``line_no`` of an invalid line, if the input has that column.
    """
    is_invalid = col("verdict").isin(*STRICT_REJECTED_VERDICTS)
    return (
        parse_lines(lines)
        .groupBy("path")
        .agg(
            (count_if(is_invalid) == 0).alias("passes"),
            count_if(col("verdict") == STATEMENT).alias("statements"),
            count_if(is_invalid).alias("bad_lines"),
            F.min(when(is_invalid, _line_number(lines))).alias("first_bad_line"),
        )
    )


def find_invalid_files(lines: DataFrame) -> DataFrame:
    """Return ``path``, ``syntax``, ``error`` and ``error_line`` for each file with a malformed line.

    If the input has ``split_start`` and ``split_line``, include those of the first malformed line.
    """
    is_readable = bool_and(col("line").isNotNull())
    position_columns = [
        name for name in ("split_start", "split_line") if name in lines.columns
    ]
    return (
        _classify_lines(lines)
        .filter(col("form").isin(*STRICT_REJECTED_VERDICTS))
        .groupBy("path", "syntax")
        .agg(
            when(is_readable, INVALID_SYNTAX).otherwise(UNREADABLE_FILE).alias("error"),
            when(is_readable, F.min(_line_number(lines))).alias("error_line"),
            *(
                when(is_readable, F.min(struct(*position_columns))[name]).alias(name)
                for name in position_columns
            ),
        )
    )


def valid_file_statements(
    lines: DataFrame, invalid_files: DataFrame | None = None
) -> DataFrame:
    """Return statements only from the files that pass strict parsing.

    ``invalid_files`` is a materialized result of :func:`find_invalid_files`. Materializing it lets
    Spark know its size and avoid shuffling the lines when there are few invalid paths.
    """
    if invalid_files is None:
        invalid_files = materialize(find_invalid_files(lines).select("path"))
    valid_lines = splittable_join(
        lines, invalid_files.select("path"), ["path"], "left_anti"
    )
    return line_statements(valid_lines, strict_parsing=False)


def _filter_line_syntaxes(lines: DataFrame) -> DataFrame:
    if "syntax" not in lines.columns:
        lines = lines.withColumn("syntax", infer_dump_syntax(col("path")))
    return lines.filter(col("syntax").isin(*LINE_SYNTAXES))


def _classify_lines(lines: DataFrame) -> DataFrame:
    # The generator stops Catalyst from inlining the regex match into every expression that uses it.
    return _filter_line_syntaxes(lines).withColumn("form", explode(array(_form())))


@cache
def _form() -> Column:
    """Return a line's verdict, or ``_PLAIN``, the single-match fast path for nearly all lines."""
    line = col("line")

    def matches_syntax(build_pattern: Callable[[bool], str]) -> Column:
        is_triple, is_quad = (
            matches_fully(line, build_pattern(graphs)) for graphs in (False, True)
        )
        return when(col("syntax") == NTRIPLES, is_triple).otherwise(is_quad)

    return (
        when(~is_valid_utf8(line), BAD_SYNTAX)
        .when(matches_syntax(plain_line_pattern), _PLAIN)
        .when(matches_fully(line, BLANK_OR_COMMENT_LINE), EMPTY)
        .when(matches_syntax(partial(line_pattern, False)), STATEMENT)
        .when(matches_syntax(partial(line_pattern, True)), SPACE_IN_IRI)
        .otherwise(BAD_SYNTAX)
    )


@cache
def _normalize_line() -> Column:
    """Normalize a statement to the plain format. Rewritten lines have spaces in terms escaped."""
    delimited = regexp_replace(
        "line", rf"\A{NQUADS_LINE}\z", "$1\n$2\n$3$4$5$6$7\n$8\n."
    )
    normalized = replace(
        replace(delimited, lit(" "), lit(r"\u0020")), lit("\n"), lit(" ")
    )
    return when(col("form") == _PLAIN, col("line")).otherwise(normalized)


def _add_term_columns(lines: DataFrame, normalized_lines: Column) -> DataFrame:
    """Explode ``normalized_lines`` into rows, replacing ``form`` with the term columns."""
    # Validation inside a generator is not pruned by a count, and later filters cannot bypass it.
    df = lines.withColumn("_plain", explode(normalized_lines))
    for step in _term_extraction_steps():
        df = df.withColumns(step)
    return df.drop(
        "form",
        *(name for step in _term_extraction_steps()[:-1] for name in step),
        "_plain",
    )


@cache
def _term_extraction_steps() -> list[dict[str, Column]]:
    """Return the ``withColumns`` steps that extract the terms from a normalized line.

    Only a literal's text can contain spaces or quotes. ``_tail`` is everything after the literal's
    text, or after the predicate if the object is not a literal.
    """
    subject, predicate, remainder = (expr(f"_words[{index}]") for index in range(3))
    tail_token, graph = (expr(f"_last_words[{index}]") for index in range(2))
    is_literal = remainder.startswith('"')

    def trim_bytes(text: Column, leading: int, trailing: Column | int) -> Column:
        # Slice by byte offset to avoid the cost of counting characters.
        length = octet_length(text) - leading - trailing
        return substring(text.cast("binary"), leading + 1, length).cast("string")

    def strip_delimiters(node: Column) -> Column:
        iri = when(node.startswith("<"), trim_bytes(node, 1, 1))
        return iri.when(node.startswith("_"), trim_bytes(node, 2, 0))

    def infer_kind(node: Column) -> Column:
        return when(node.startswith("<"), IRI).when(node.startswith("_"), BLANK)

    escaped_terms = {
        "graph": strip_delimiters(graph),
        "subject": strip_delimiters(subject),
        "predicate": trim_bytes(predicate, 1, 1),
        "object": strip_delimiters(tail_token).when(
            is_literal, trim_bytes(remainder, 1, octet_length("_tail") + 1)
        ),
        "object_datatype": when(
            tail_token.startswith("^"), trim_bytes(tail_token, 3, 1)
        ),
    }
    return [
        {"_words": split("_plain", " ", 3)},
        {
            "_tail": when(is_literal, substring_index(remainder, '"', -1)).otherwise(
                remainder
            )
        },
        {"_last_words": split("_tail", " ", 3)},
        {f"_{name}": value for name, value in escaped_terms.items()},
        {
            **{name: unescape(col(f"_{name}")) for name in escaped_terms},
            "object_lang": when(
                tail_token.startswith("@"), trim_bytes(tail_token, 1, 0)
            ),
            "graph_kind": infer_kind(graph),
            "subject_kind": infer_kind(subject),
            "object_kind": infer_kind(remainder).when(is_literal, LITERAL),
        },
    ]


def _line_number(lines: DataFrame) -> Column:
    return col("line_no") if "line_no" in lines.columns else lit(None).cast("long")


def _syntax_error(lines: DataFrame) -> Column:
    line_number = _line_number(lines).cast("string")
    if "split_start" in lines.columns:
        line_number = coalesce(
            line_number, concat_ws(" after byte ", "split_line", "split_start")
        )
    location = concat_ws(" at line ", "path", line_number)
    text = coalesce(make_valid_utf8("line"), lit(""))
    return raise_error(concat(lit(f"{INVALID_SYNTAX} in "), location, lit(": "), text))

"""Spark SQL interface to the RDF file reader and mapping validation."""

import re
from contextlib import suppress
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from tripleframe.access import register_file_content
from tripleframe.mapping.model import FULL, INSIDE_OUT
from tripleframe.mapping.reader import detect_mode
from tripleframe.sources.files import read_triples

_STRING = r"'(?:[^'\\]|\\.|'')*'"
_VALUE = rf"{_STRING}|true|false"
_OPTION = rf",\s*(\w+)\s*=>?\s*({_VALUE})\s*"
_QUOTED_OR_COMMENT = rf"""{_STRING}|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/"""
_CALL = rf"\bread_triples\s*\(\s*(?P<path>{_STRING})\s*(?P<options>(?:{_OPTION})*)\)"
_FLAGS = re.IGNORECASE | re.DOTALL

_OPTION_TYPES = {
    "strict_parsing": bool,
    "prefix_expansion": bool,
    "file_type": str,
    "extended": bool,
    "committed_only": bool,
    "count_ahead": bool,
}


def rdf_sql(spark: SparkSession, query: str) -> DataFrame:
    """Run a Spark SQL query that can use ``read_triples('pattern', option = value, ...)`` as a table.

    Each call is bound to the DataFrame that :func:`read_triples` returns for its literal arguments.
    This keeps the scan parallel, whereas a Python UDTF would run in a single task.
    """
    tables: dict[str, DataFrame] = {}
    template, position = "", 0
    for match in re.finditer(f"{_QUOTED_OR_COMMENT}|{_CALL}", query, _FLAGS):
        if match["path"] is not None:
            name = f"files_{len(tables)}"
            tables[name] = read_triples(
                spark, _value(match["path"]), **_parse_options(match["options"])
            )
            template += _escape_braces(query[position : match.start()]) + f"{{{name}}}"
            position = match.end()
    if not tables:
        return spark.sql(query)
    return spark.sql(template + _escape_braces(query[position:]), **tables)


def register_functions(spark: SparkSession) -> None:
    """Register ``is_valid_r2rml(path)`` and ``can_call_inside_out(path)`` for SQL.

    Executors open the files. A missing or broken file gives false, and a null path gives null. A
    store that cannot be reached fails the query, as that says nothing about the mapping.
    """
    register_file_content(spark, "tripleframe_file_content")
    spark.udf.register("tripleframe_mapping_mode", pandas_udf(_modes, "string"))
    mode_expr = "tripleframe_mapping_mode(tripleframe_file_content(path))"
    for name, mode in {
        "is_valid_r2rml": FULL,
        "can_call_inside_out": INSIDE_OUT,
    }.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(path string) RETURNS boolean"
            f" RETURN if(path IS NULL, NULL, {mode_expr} <=> '{mode}')"
        )


def _modes(contents: pd.Series) -> pd.Series:
    @cache
    def get_mode(content: bytes) -> str | None:
        with suppress(UnicodeDecodeError):
            return detect_mode(content.decode())
        return None

    return contents.map(get_mode, na_action="ignore")


def _parse_options(text: str) -> dict[str, str | bool]:
    options = {
        name.lower(): _value(value) for name, value in re.findall(_OPTION, text, _FLAGS)
    }
    for name, value in options.items():
        if _OPTION_TYPES.get(name) is not type(value):
            raise ValueError(f"read_triples has no option {name} that takes {value!r}")
    return options


def _value(literal: str) -> str | bool:
    if literal.startswith("'"):
        return re.sub(r"\\(.)|'(')", r"\1\2", literal[1:-1])
    return literal.lower() == "true"


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")

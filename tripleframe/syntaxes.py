"""Supported RDF syntaxes and helpers to resolve them from file extensions or options."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    regexp_replace,
    substring_index,
    try_element_at,
    when,
)

from tripleframe.errors import FileTypeError, OutputFormatError

NTRIPLES = "ntriples"
NQUADS = "nquads"
TURTLE = "turtle"
TRIG = "trig"
RDFXML = "rdfxml"

LINE_SYNTAXES = (NTRIPLES, NQUADS)
NESTED_SYNTAXES = (TURTLE, TRIG, RDFXML)
WRITABLE_SYNTAXES = (NTRIPLES, NQUADS, TURTLE)

# Keys are file extensions, which also serve as values for the file_type and rdf_format options.
SYNTAX_BY_NAME = {
    "nt": NTRIPLES,
    "ntriples": NTRIPLES,
    "nq": NQUADS,
    "nquads": NQUADS,
    "ttl": TURTLE,
    "turtle": TURTLE,
    "trig": TRIG,
    "rdf": RDFXML,
    "xml": RDFXML,
}

_DUMP_SYNTAX_BY_EXTENSION = {"nt": NTRIPLES, "nq": NQUADS}

SPLITTABLE_CODEC = "bzip2"
_CODEC_BY_SUFFIX = {
    "gz": "gzip",
    "bz2": SPLITTABLE_CODEC,
    "zst": "zstd",
    "deflate": "deflate",
    "snappy": "snappy",
    "lz4": "lz4",
}


def resolve_input_syntax(file_type: str) -> str:
    """Return the syntax for a ``file_type`` option (case-insensitive)."""
    syntax = SYNTAX_BY_NAME.get(file_type.lower())
    if syntax is None:
        supported_types = ", ".join(SYNTAX_BY_NAME)
        raise FileTypeError(
            f"Unknown file_type override: '{file_type}'. Use one of {supported_types}"
        )
    return syntax


def resolve_output_syntax(rdf_format: str | None) -> str:
    """Return the syntax for an ``rdf_format`` option (case-insensitive, default N-Triples)."""
    syntax = NTRIPLES if rdf_format is None else SYNTAX_BY_NAME.get(rdf_format.lower())
    if syntax not in WRITABLE_SYNTAXES:
        supported_formats = ", ".join(WRITABLE_SYNTAXES)
        raise OutputFormatError(
            f"Unknown rdf_format '{rdf_format}'. Use one of {supported_formats}"
        )
    return syntax


def resolve_output_syntax_column(rdf_format: Column) -> Column:
    """Column version of :func:`resolve_output_syntax`; returns null for unsupported formats."""
    syntax = _lookup_by_name(coalesce(rdf_format, lit(NTRIPLES)), SYNTAX_BY_NAME)
    return when(syntax.isin(*WRITABLE_SYNTAXES), syntax)


def infer_syntax(path: Column, file_type: str | None = None) -> Column:
    """Infer each path's syntax from its file extension, unless ``file_type`` overrides it."""
    if file_type is not None:
        return lit(resolve_input_syntax(file_type))
    return _lookup_by_extension(path, SYNTAX_BY_NAME)


def infer_dump_syntax(path: Column) -> Column:
    """Infer the syntax of a dump file (``.nt`` or ``.nq``); return null for any other path."""
    return _lookup_by_extension(path, _DUMP_SYNTAX_BY_EXTENSION)


def infer_codec(path: Column) -> Column:
    return _lookup_by_extension(path, _CODEC_BY_SUFFIX)


def get_logical_path(path: Column) -> Column:
    """Strip a path's compression suffix. Spark part files resolve to their parent directory."""
    codec_suffix_pattern = rf"(?i:\.(?:{'|'.join(_CODEC_BY_SUFFIX)}))"
    stripped_path = regexp_replace(
        path,
        rf"(?:/part-[^/]*\.txt{codec_suffix_pattern}?|{codec_suffix_pattern})$",
        "",
    )
    # The regex is attempted at every character, so only run it on paths whose extension can match.
    extension = lower(substring_index(path, ".", -1))
    return when(extension.isin("txt", *_CODEC_BY_SUFFIX), stripped_path).otherwise(path)


def _lookup_by_extension(path: Column, mapping: dict[str, str]) -> Column:
    return when(
        path.contains("."), _lookup_by_name(substring_index(path, ".", -1), mapping)
    )


def _lookup_by_name(name: Column, mapping: dict[str, str]) -> Column:
    entries = ", ".join(f"'{key}', '{value}'" for key, value in mapping.items())
    return try_element_at(expr(f"map({entries})"), lower(name))

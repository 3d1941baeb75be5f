"""Column expressions that find directives and statement boundaries in Turtle and TriG text.

Each match starts where the previous one ended and consumes strings, IRIs and comments as whole
tokens, so their contents are never mistaken for syntax.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    decode,
    encode,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from tripleframe.functions import grammar
from tripleframe.functions.escapes import matches_fully, unescape
from tripleframe.sources.turtle import PREFIXED_NAME, STRING

_COMMENT = r"#[^\r\n]*+"
_WHITESPACE_OR_COMMENT = rf"(?:[ \t\r\n]++|{_COMMENT})*+"
_IRI_BODY = grammar.iri_body(allow_spaces=False)
_PREFIX = f"[.{grammar.NAME_PART}]*+"
_STRUCTURAL_TOKEN = f"[{{}}]|@?(?:(?i:prefix){_WHITESPACE_OR_COMMENT}{_PREFIX}:|(?i:base)){_WHITESPACE_OR_COMMENT}<{_IRI_BODY}>"
_DIRECTIVE = f"(?:(?i:prefix){_WHITESPACE_OR_COMMENT}({_PREFIX}):|(?i:base)){_WHITESPACE_OR_COMMENT}<({_IRI_BODY})>"
# Prefixed names, blank node labels and language tags can look like keywords.
_SKIPPED_TOKEN = (
    rf"[ \t\r\n]++|{_COMMENT}|<{_IRI_BODY}>|{PREFIXED_NAME}|_:{grammar.BLANK_LABEL}"
    rf"|(?:{STRING})(?:{_WHITESPACE_OR_COMMENT}@{grammar.LANGUAGE_TAG})?|(?!{_STRUCTURAL_TOKEN})(?s:.)"
)
# Matches any text, valid or not, up to a dot followed by whitespace or to the end of the input.
_STATEMENT = rf"""(?!\z)(?:[^"'<#\\.]++|{_COMMENT}|<{_IRI_BODY}>|{STRING}|\\.|(?!\.[ \t\r\n]).)*+\.?"""


def split_after_statements(content: Column, chunk_size: int) -> Column:
    """Split bytes into chunks of up to ``chunk_size`` statements, preserving invalid UTF-8."""
    chunk_pattern = lit(f"(?:{_STATEMENT}){{1,{chunk_size}}}+")
    chunks = regexp_extract_all(decode(content, "ISO-8859-1"), chunk_pattern, 0)
    return transform(chunks, lambda chunk: encode(chunk, "ISO-8859-1"))


def extract_structural_tokens(text: Column) -> Column:
    """Extract the directives and braces from well-formed text, in order."""
    return regexp_extract_all(
        text, lit(rf"\G(?:\A\uFEFF)?+(?:{_SKIPPED_TOKEN})*+({_STRUCTURAL_TOKEN})")
    )


def blocks_are_well_formed(tokens: Column) -> Column:
    """Check that every block in ``tokens`` is closed and contains no nested block or directive."""
    first_chars = array_join(transform(tokens, lambda token: token.substr(1, 1)), "")
    return matches_fully(first_chars, r"(?:[^{}]|\{\})*+")


def declared(tokens: Column) -> Column:
    """Parse each directive in ``tokens`` into a struct of ``kind``, ``prefix`` and ``iri``."""

    def parse_directive(directive: Column) -> Column:
        is_prefix = directive.rlike(r"\A@?[Pp]")
        return struct(
            when(is_prefix, "prefix").otherwise("base").alias("kind"),
            when(is_prefix, regexp_extract(directive, _DIRECTIVE, 1)).alias("prefix"),
            unescape(regexp_extract(directive, _DIRECTIVE, 2)).alias("iri"),
        )

    return transform(
        F.filter(tokens, lambda token: ~token.isin("{", "}")), parse_directive
    )

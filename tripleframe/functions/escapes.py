"""Backslash escaping and percent-encoding, with a fast path for text that needs no changes."""

from collections.abc import Callable
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    decode,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from tripleframe.functions.grammar import (
    CONTROL_BY_LETTER,
    NON_ASCII,
    NOT_IN_IRI,
    ascii_except,
    repetition_pattern,
)

# The backslash must come first to avoid double-escaping the other escape sequences.
_LITERAL_ESCAPES = {"\\": r"\\", '"': r"\"", "\n": r"\n", "\r": r"\r"}

# RFC 3987 unreserved characters: this ASCII set plus the ucschar ranges.
_UNRESERVED_ASCII = ascii_letters + digits + "-._~"
_UCSCHAR = (
    r"[\u00A0-\uD7FF\uF900-\uFDCF\uFDF0-\uFFEF"
    + "".join(rf"\x{{{plane:X}0000}}-\x{{{plane:X}FFFD}}" for plane in range(1, 14))
    + r"\x{E1000}-\x{EFFFD}]"
)


def matches_fully(text: Column, pattern: str) -> Column:
    """Check that all of ``text`` matches ``pattern``. Unlike ``$``, a final newline counts too."""
    return text.rlike(rf"\A(?:{pattern})\z")


def unescape(text: Column) -> Column:
    """Decode the backslash escapes of a well-formed term in a single pass."""
    pattern = r"[^\\]++|(?:\\u.{4})++|\\U.{8}|\\."
    return when(
        text.contains("\\"), _rewrite_matches(text, pattern, _unescape_token)
    ).otherwise(text)


def escape_literal(text: Column) -> Column:
    """Escape only the characters that are illegal in a single-line, double-quoted literal."""
    escaped = text
    for character, escape in _LITERAL_ESCAPES.items():
        # contains() is much cheaper than replace(), which short-circuits on an empty search string.
        search = when(text.contains(character), character).otherwise("")
        escaped = replace(escaped, search, lit(escape))
    return escaped


def escape_iri(text: Column) -> Column:
    """Replace characters that are illegal in an IRI reference with numeric escapes."""
    return _encode_bytes(text, ascii_except(NOT_IN_IRI + " "), NON_ASCII, lead=r"\\u00")


def percent_encode(text: Column) -> Column:
    """Percent-encode a value for an IRI template, preserving non-ASCII letters per R2RML."""
    return _encode_bytes(text, _UNRESERVED_ASCII, _UCSCHAR, lead="%")


def _encode_bytes(text: Column, safe_ascii: str, safe_class: str, lead: str) -> Column:
    """Encode each UTF-8 byte of every unsafe character as ``lead`` followed by two hex digits."""
    safe_pattern = repetition_pattern(safe_ascii, safe_class)

    def encode(piece: Column) -> Column:
        encoded = regexp_replace(F.hex(piece), "..", f"{lead}$0")
        return when(matches_fully(piece, safe_pattern), piece).otherwise(encoded)

    # Each match is either a non-empty run of safe characters or a single unsafe character.
    rewritten = _rewrite_matches(text, rf"{safe_pattern}(?<!\G)|(?s:.)", encode)
    return when(~matches_fully(text, safe_pattern), rewritten).otherwise(text)


def _rewrite_matches(
    text: Column, pattern: str, convert: Callable[[Column], Column]
) -> Column:
    return array_join(transform(regexp_extract_all(text, lit(pattern), 0), convert), "")


def _unescape_token(piece: Column) -> Column:
    code_units = unhex(replace(piece, lit("\\u")))
    # The decoder strips a leading byte-order mark, so prepend one to preserve an escaped U+FEFF.
    code_point = unhex(replace(piece, lit("\\U"), lit("0000FEFF")))
    letters = "".join(CONTROL_BY_LETTER)
    controls = "".join(CONTROL_BY_LETTER.values())
    return (
        when(~piece.startswith("\\"), piece)
        .when(piece.startswith("\\u"), decode(code_units, "UTF-16BE"))
        .when(piece.startswith("\\U"), decode(code_point, "UTF-32"))
        .otherwise(translate(substring(piece, 2, 1), letters, controls))
    )

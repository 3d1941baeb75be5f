"""Regexes for the terminals shared by the W3C N-Triples, N-Quads, Turtle and TriG grammars.

The patterns behave identically in Java and Python. Repeated groups must not backtrack, because
that overflows the JVM stack on long literals.
"""

from string import ascii_letters, digits

HEX = "[0-9A-Fa-f]"

# The character classes PN_CHARS_BASE and PN_CHARS.
NAME_START = (
    "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02ff\u0370-\u037d\u037f-\u1fff\u200c-\u200d"
    "\u2070-\u218f\u2c00-\u2fef\u3001-\ud7ff\uf900-\ufdcf\ufdf0-\ufffd\U00010000-\U000effff"
)
NAME_PART = f"0-9_\\-{NAME_START}\u00b7\u0300-\u036f\u203f-\u2040"

# Characters allowed in an IRI only as numeric escapes. Strict mode also disallows raw spaces.
NOT_IN_IRI = "".join(map(chr, range(0x20))) + '<>"{}|^`\\'
NON_ASCII = r"[^\x00-\x7F]"

# A numeric escape must encode a valid character: at most U+10FFFF, with no unpaired surrogates.
_SURROGATE = "[Dd][89A-Fa-f]"
SURROGATE_PAIR = rf"\\u[Dd][89ABab]{HEX}{{2}}\\u[Dd][C-Fc-f]{HEX}{{2}}"
NUMERIC_ESCAPE = (
    rf"\\u(?!{_SURROGATE}){HEX}{{4}}"
    rf"|\\U(?!0000{_SURROGATE})(?:000{HEX}|0010){HEX}{{4}}"
    rf"|{SURROGATE_PAIR}"
)
STRING_ESCAPE = rf"""\\[tbnrf"'\\]|{NUMERIC_ESCAPE}"""

# Maps the letter in a backslash escape to its control character.
CONTROL_BY_LETTER = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f"}

IRI_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*+:"
LANGUAGE_TAG = "[A-Za-z]++(?:-[A-Za-z0-9]++)*+"


def ascii_except(excluded: str) -> str:
    return "".join(
        character for character in map(chr, range(0x80)) if character not in excluded
    )


def repetition_pattern(common_chars: str, rare_pattern: str) -> str:
    """Build a regex for any sequence of ASCII ``common_chars`` and ``rare_pattern`` matches.

    Java matches a greedily repeated class of enumerated characters in a tight table-lookup loop.
    That is several times faster than a class with ranges or negation, or a possessive quantifier.
    """
    return f"(?>{_char_class(common_chars)}*)(?:(?:{rare_pattern}){_char_class(common_chars)}*)*+"


def _char_class(characters: str) -> str:
    return "[{}]".format(
        "".join(c if c.isalnum() else rf"\x{ord(c):02X}" for c in characters)
    )


def iri_body(allow_spaces: bool) -> str:
    """Build a regex for the text between an IRI's angle brackets."""
    allowed_ascii = ascii_except(NOT_IN_IRI if allow_spaces else NOT_IN_IRI + " ")
    return repetition_pattern(
        allowed_ascii, rf"{NON_ASCII}++|(?=\\)(?:{NUMERIC_ESCAPE})"
    )


def string_body_pattern(quote: str) -> str:
    """Build a regex for the text between the quotes of a single-line string."""
    return repetition_pattern(
        ascii_except(quote + "\\\n\r"), rf"{NON_ASCII}++|(?=\\)(?:{STRING_ESCAPE})"
    )


BLANK_LABEL = f"[0-9_{NAME_START}]" + repetition_pattern(
    ascii_letters + digits, rf"\.*+[{NAME_PART}]"
)
_QUOTED_STRING = '"{}"'.format(string_body_pattern('"'))


def line_pattern(allow_spaces: bool, graphs: bool) -> str:
    """Build a regex for an N-Quads line, or an N-Triples line if ``graphs`` is false."""
    ws = r"[ \t]*+"
    has_scheme = r"(?=https?:|[A-Za-z \\][A-Za-z0-9+.\- \\]*+:)"
    iri = f"<{has_scheme}{iri_body(allow_spaces)}>"
    node = f"({iri}|_:{BLANK_LABEL})"
    literal = rf"({_QUOTED_STRING}){ws}(?:(\^\^){ws}({iri})|(@{LANGUAGE_TAG}))?"
    graph = f"{node}?{ws}" if graphs else ""
    statement = rf"{node}{ws}({iri}){ws}(?:{node}|{literal}){ws}{graph}\.{ws}"
    return rf"\uFEFF?{ws}(?:{statement})?(?:#[^\r\n]*+)?\r?"


def plain_line_pattern(graphs: bool) -> str:
    """Build a regex for a typical valid line: one space after each term and no comment."""
    # Fast path: the second alternative also matches HTTP(S) IRIs, but this one is twice as fast.
    http_iri = f"<https?://{_char_class(ascii_except(NOT_IN_IRI + ' '))}*>"
    iri = f"(?>{http_iri}|<{IRI_SCHEME}{iri_body(allow_spaces=False)}>)"
    node = f"(?:{iri}|_:{BLANK_LABEL})"
    literal = rf"{_QUOTED_STRING}(?:\^\^{iri}|@{LANGUAGE_TAG})?"
    graph = f"(?: {node})?" if graphs else ""
    return rf"{node} {iri} (?:{node}|{literal}){graph} \.\r?"


BLANK_OR_COMMENT_LINE = r"\uFEFF?[ \t]*+(?:#[^\r\n]*+)?\r?"

# Matches a blank line, a comment or one statement, allowing spaces in IRIs. The groups capture the
# raw text of: subject, predicate, IRI or blank node object, quoted literal, "^^", datatype,
# language tag and graph.
NQUADS_LINE = line_pattern(allow_spaces=True, graphs=True)

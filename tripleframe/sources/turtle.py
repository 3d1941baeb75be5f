"""Per-document helper for Turtle and TriG, whose nesting and prefixes no expression can follow.

Each state is a method that takes one token and returns the next state. Open brackets are kept on a
list, so nesting may be of any depth.

Recovery keeps only rows that were confirmed by the comma, semicolon or dot after them, outside all
brackets. Once the reader has had to guess how the text goes on, only a clean dot confirms.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

from tripleframe.functions import grammar
from tripleframe.model import BLANK, IRI, LITERAL
from tripleframe.sources.parsed import (
    DOCUMENT_START,
    Context,
    ParseResult,
    SpeculativeParse,
)
from tripleframe.vocabulary import RDF_FIRST, RDF_NIL, RDF_REST, RDF_TYPE, XSD

_LOCAL_ESCAPE = rf"%{grammar.HEX}{{2}}|\\[_~.\-!$&'()*+,;=/?#@%]"
PREFIXED_NAME = (
    rf"(?:[{grammar.NAME_START}](?:\.*+[{grammar.NAME_PART}]++)*+)?:"
    rf"(?:(?:[0-9_:{grammar.NAME_START}]|{_LOCAL_ESCAPE})"
    rf"(?:\.*+(?:[:{grammar.NAME_PART}]++|{_LOCAL_ESCAPE}))*+)?"
)
_LONG_STRING_START = {
    quote: rf"{quote * 3}(?:{quote}{{0,2}}(?:[^{quote}\\]++|{grammar.STRING_ESCAPE}))*+"
    for quote in "\"'"
}
_LONG_STRING = "|".join(
    start + quote * 3 for quote, start in _LONG_STRING_START.items()
)
_SHORT_STRING = "|".join(
    quote + grammar.string_body_pattern(quote) + quote for quote in "\"'"
)
STRING = f"{_LONG_STRING}|{_SHORT_STRING}"


def _token_pattern(allow_spaces: bool) -> str:
    tokens = (
        f"(?P<name>{PREFIXED_NAME})",
        r"(?P<mark>[;,\[\](){}]|\^\^|\.(?![0-9]))",
        f"<(?P<iri>{grammar.iri_body(allow_spaces)})>",
        f"(?P<long>{_LONG_STRING})",
        f"(?P<broken_long>{'|'.join(_LONG_STRING_START.values())})",
        f"(?P<short>{_SHORT_STRING})",
        f"@(?P<at>{grammar.LANGUAGE_TAG})",
        f"_:(?P<blank>{grammar.BLANK_LABEL})",
        r"(?P<double>[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)[eE][+-]?[0-9]++)",
        r"(?P<decimal>[+-]?[0-9]*+\.[0-9]++)",
        r"(?P<integer>[+-]?[0-9]++)",
        "(?P<boolean>true|false)",
        "(?P<word>a|(?ai:prefix|base|graph))",
        r"(?P<end>\Z)",
        "(?P<junk>.)",
    )
    return r"(?P<space>(?:[ \t\r\n]++|#[^\r\n]*+)*+)" + f"(?:{'|'.join(tokens)})"


_STRICT_TOKEN = _token_pattern(allow_spaces=False)
_LENIENT_TOKEN = _token_pattern(allow_spaces=True)
_ESCAPE = re.compile(r"(?:\\u.{4})+|\\U.{8}|\\.")
_GENERATED_LABEL = re.compile("^b(?=[0-9])")
# A mark that ends a line, outside long strings. One that is never closed runs to the end.
_LINE_END_MARK = re.compile(
    "".join(rf"(?<![^\s,(]){quote * 3}(?s:.*?)(?:{quote * 3}|\Z)|" for quote in "\"'")
    + r"(?P<mark>[.;{}])[ \t]*(?:#.*)?\r?$",
    re.MULTILINE,
)
_LINE_OR_BRACKET = re.compile(r"[\n\[\]()]")

Node = tuple[str, str]
State = Callable[[str, str], Callable]


class Settings(NamedTuple):
    """With ``distinct_labels``, written blank labels get a prefix that no generated one has."""

    graphs: bool = False
    allow_spaces: bool = False
    expand_prefixes: bool = False
    recover: bool = False
    distinct_labels: bool = False


class _UnexpectedToken(Exception):
    pass


def parse_turtle(
    text: str, context: Context = DOCUMENT_START, is_last: bool = True, **settings: bool
) -> ParseResult:
    """Read Turtle. ``settings`` are the fields of :class:`Settings`.

    A malformed document gives no rows, unless ``recover`` is set: then each damaged passage is
    skipped and counted. ``error_line`` is where the text first stops being well-formed.
    A piece of a document starts in a ``context``, and may end inside a block unless it is the last.
    """
    reader = _Reader(text, Settings(**settings), context, is_last)
    if not reader.failures:
        return ParseResult(reader.rows, None, 0)
    error_line = context.lines + 1 + reader.text.count("\n", 0, reader.failures[0])
    if reader.settings.recover:
        return ParseResult(reader.rows, error_line, reader.skipped)
    return ParseResult([], error_line, 0)


def parse_turtle_speculatively(
    text: str, assumed: Context, is_last: bool, **settings: bool
) -> SpeculativeParse:
    """Read a piece of a document, knowing only whether it is ``assumed`` to start in a block."""
    reader = _Reader(text, Settings(**settings), assumed, is_last)
    in_block = reader.in_block if reader.met_brace else None
    prefixes = (*reader.prefixes.items(),)
    leaves = Context(
        text.count("\n"), reader.anonymous, prefixes, in_block, reader.label
    )
    failed = bool(reader.failures) and not reader.settings.recover
    # An error in the last line may be due to the cut.
    errors_are_real = not reader.failures or "\n" in reader.text[max(reader.failures) :]
    settled = errors_are_real and (failed or reader.at_rest)
    depends_on_block = bool(
        reader.met_brace or reader.failures or reader.declarations or is_last
    )
    return SpeculativeParse(leaves, settled, failed, depends_on_block)


def unescape(text: str) -> str:
    """Decode the backslash escapes of a well-formed term."""
    return _ESCAPE.sub(_decode_escape, text) if "\\" in text else text


def _decode_escape(match: re.Match) -> str:
    escape = match[0]
    if escape[1] == "u":
        return bytes.fromhex(escape.replace("\\u", "")).decode("utf-16-be")
    if escape[1] == "U":
        return chr(int(escape[2:], 16))
    return grammar.CONTROL_BY_LETTER.get(escape[1], escape[1])


class _Reader:
    """Reads ``text`` when made. ``failures`` has the offset of the first error, or of all."""

    def __init__(self, text: str, settings: Settings, start: Context, is_last: bool):
        self.text = text.removeprefix("\ufeff")
        self.settings = settings
        self.is_last = is_last
        self.tokens = re.compile(
            _LENIENT_TOKEN if settings.allow_spaces else _STRICT_TOKEN
        )
        self.rows: list[tuple] = []
        self.declarations: list[tuple[str | None, str]] = []
        self.prefixes = dict(start.prefixes)
        self.anonymous = start.anonymous
        self.in_block = start.in_block
        self.label = start.label
        self.graph = self._labelled_graph() if start.in_block else (None, None)
        self.subject = None
        self.predicate = None
        self.in_list = False
        self.outer: list[tuple[Node, str, bool, State]] = []
        self.subject_token = None
        self.declared = None
        self.after_directive = None
        self.state: State = self._statement
        self.long_string: re.Match | None = None
        self.met_brace = self.at_rest = self.failed_on_new_line = False
        # How many rows are confirmed, how many were at the last dot, and which mark was guessed.
        self.confirmed = 0
        self.closed = 0
        self.guess = None
        self.failures = []
        self.skipped = 0
        self.next_brace = -1
        position = 0
        while (failure := self._read_from(position)) is not None:
            self.failures.append(failure)
            if not settings.recover:
                break
            position = self._recover(failure)
        # States refer back to the reader, and would keep its text and rows until a full collection.
        del self.state, self.after_directive, self.outer

    def _read_from(self, start: int) -> int | None:
        """Consume the text from ``start``; return the offset of the first error, if any."""
        state = self.state
        try:
            for token in self.tokens.finditer(self.text, start):
                kind = token.lastgroup
                if kind in {"long", "broken_long", "end"}:
                    self.long_string = self.long_string if kind == "end" else token
                    if kind != "long":
                        break
                value = token[kind]
                state = state(value if kind == "mark" else kind, value)
            if kind == "broken_long":
                # Where a string may stand, the text is well-formed up to the string's defect.
                state("short", "''")
                self.state, self.failed_on_new_line = self._after_string, False
                return token.end()
            state("end", "")
        except _UnexpectedToken:
            self.state, self.failed_on_new_line = state, "\n" in token["space"]
            return token.end("space")
        in_comment = "#" in token["space"].rpartition("\n")[2]
        undecided = self.guess or self.next_brace == len(self.text)
        self.at_rest = bool(token["space"]) and not in_comment and not undecided
        return None

    def _recover(self, failure: int) -> int:
        """Get ready to read on after an error, and return the offset to read from.

        A new line after a complete statement may only lack the dot. Otherwise the unconfirmed rows
        go, and so does the rest of the statement, or of this line if it ends in a semicolon.
        """
        after_object = (
            self.state in (self._after_object, self._after_string) and not self.outer
        )
        if self.failed_on_new_line and (
            after_object or self.state == self._directive_end
        ):
            self.skipped, self.guess = self.skipped + 1, "." if after_object else None
            return self._restart(failure, leave_block=failure == len(self.text))
        self.skipped += self.guess != "."
        # A misplaced term after a node may mean that its line began a statement of its own.
        last_kind = self.rows[-1][-1] if len(self.rows) > self.confirmed else None
        in_a_value = (
            last_kind == LITERAL or self.tokens.match(self.text, failure)["junk"]
        )
        subject_is_sure = bool(
            self.predicate and in_a_value and not self.guess and not self.outer
        )
        del self.rows[self.confirmed :]
        at_start, self.closed, self.guess = (
            self.closed == self.confirmed,
            self.confirmed,
            None,
        )
        if self.state == self._after_string and (
            string := self._long_string_before(failure)
        ):
            if string[:2] in string[3:].partition("\n")[0]:
                # It lost a closing quote, and has swallowed the statements after it.
                return self._skip_damage(failure - len(string) + 3, subject_is_sure)
            subject_is_sure = False
        # Damage in a statement's first terms may have cost a block its opening brace.
        if at_start and self.settings.graphs and not self.in_block:
            if self.text.startswith("}", brace := self._next_brace(failure)):
                return self._restart(brace + 1, leave_block=True)
        return self._skip_damage(failure, subject_is_sure)

    def _long_string_before(self, failure: int) -> str | None:
        """The text from the last token's start, if that was a string of several lines."""
        if self.long_string is not None and self.long_string.end() == failure:
            string = self.text[self.long_string.end("space") : failure]
            return string if "\n" in string else None
        return None

    def _skip_damage(self, failure: int, subject_is_sure: bool) -> int:
        """A block whose label was damaged is skipped whole, or it would land in the wrong graph."""
        in_lost_block = False
        for end in _LINE_END_MARK.finditer(self.text, failure):
            mark = end["mark"]
            in_lost_block |= mark == "{"
            if mark == "}" or (mark == "." and not in_lost_block):
                return self._restart(end.end(), leave_block=mark == "}")
            if mark == ";" and subject_is_sure and not in_lost_block:
                if subject_is_sure := not _LINE_OR_BRACKET.search(
                    self.text, failure, end.start()
                ):
                    self.state, self.guess = self._more_predicates, ";"
                    return end.end()
        return self._restart(len(self.text), leave_block=True)

    def _next_brace(self, start: int) -> int:
        if self.next_brace < start:
            tokens = self.tokens.finditer(self.text, start)
            braces = (
                token.start("mark") for token in tokens if token["mark"] in ("{", "}")
            )
            self.next_brace = next(braces, len(self.text))
        return self.next_brace

    def _restart(self, offset: int, leave_block: bool) -> int:
        self.outer, self.in_list = [], False
        self.state = self._close_block() if leave_block else self._statement
        return offset

    def _confirm_all(self) -> None:
        self.confirmed = self.closed = len(self.rows)
        self.guess = None

    def _iri(self, kind: str, value: str) -> str:
        if kind == "iri":
            return unescape(value)
        if kind != "name":
            raise _UnexpectedToken
        prefix, _, local = value.partition(":")
        namespace = self.prefixes.get(prefix)
        return unescape(value) if namespace is None else namespace + unescape(local)

    def _node(self, kind: str, value: str) -> Node:
        if kind == "blank":
            distinct = self.settings.distinct_labels
            return f"w{value}" if distinct else _GENERATED_LABEL.sub("B", value), BLANK
        return self._iri(kind, value), IRI

    def _new_blank(self) -> Node:
        self.anonymous += 1
        return f"b{self.anonymous}", BLANK

    def _emit(self, text: str, kind: str, datatype: str | None = None) -> None:
        (graph, graph_kind), (subject, subject_kind) = self.graph, self.subject
        self.rows.append(
            (
                graph,
                subject,
                self.predicate,
                text,
                datatype,
                None,
                graph_kind,
                subject_kind,
                kind,
            )
        )

    def _annotate(self, datatype: str | None, language: str | None) -> State:
        row = self.rows[-1]
        self.rows[-1] = (*row[:4], datatype, language, *row[6:])
        return self._after_value()

    def _statement(self, kind: str, value: str) -> State:
        self.subject = self.predicate = None
        if kind in ("at", "word") and not self.in_block:
            return self._keyword(kind, value)
        if kind == "end" and not (self.in_block and self.is_last):
            return self._statement
        if kind == "{":
            return self._open_block(None)
        if kind == "}":
            return self._close(kind)
        if kind == "(":
            return self._subject_list
        self._take_subject(kind, value)
        return self._anonymous_subject if kind == "[" else self._predicate_or_block

    def _take_subject(self, kind: str, value: str) -> None:
        """Note a statement's first term, which in TriG may yet turn out to label a block."""
        self.subject = self._new_blank() if kind == "[" else self._node(kind, value)
        self.subject_token = (kind, self.anonymous if kind == "[" else value)

    def _keyword(self, kind: str, value: str) -> State:
        keyword = value if kind == "at" else value.lower()
        self.declared = None
        self.after_directive = self._directive_end if kind == "at" else self._statement
        if keyword == "prefix":
            return self._prefix_name
        if keyword == "base":
            return self._directive_iri
        if keyword == "graph" and kind == "word" and self.settings.graphs:
            return self._graph_label
        raise _UnexpectedToken

    def _prefix_name(self, kind: str, value: str) -> State:
        self.declared, _, local = value.partition(":")
        _require(kind == "name" and not local)
        return self._directive_iri

    def _directive_iri(self, kind: str, value: str) -> State:
        _require(kind == "iri")
        self._confirm_all()
        self.declarations.append((self.declared, unescape(value)))
        if self.settings.expand_prefixes and self.declared is not None:
            self.prefixes[self.declared] = unescape(value)
        return self.after_directive

    def _directive_end(self, kind: str, value: str) -> State:
        _require(kind == ".")
        return self._statement

    def _graph_label(self, kind: str, value: str) -> State:
        self._take_subject(kind, value)
        return self._anonymous_label if kind == "[" else self._block

    def _anonymous_label(self, kind: str, value: str) -> State:
        _require(kind == "]")
        return self._block

    def _block(self, kind: str, value: str) -> State:
        _require(kind == "{")
        return self._open_block(self.subject_token)

    def _open_block(self, label: tuple | None) -> State:
        _require(self.settings.graphs and not self.in_block)
        self._confirm_all()
        self.in_block, self.label, self.met_brace = True, label, True
        self.graph = self._labelled_graph()
        return self._statement

    def _labelled_graph(self) -> tuple:
        if self.label is None:
            return None, None
        kind, value = self.label
        return (f"b{value}", BLANK) if kind == "[" else self._node(kind, value)

    def _close_block(self) -> State:
        self.graph, self.in_block, self.met_brace = (None, None), False, True
        return self._statement

    def _anonymous_subject(self, kind: str, value: str) -> State:
        if kind == "]":
            return self._predicate_or_block
        self._enter(self.subject, is_list=False, then=self._optional_predicate)
        return self._predicate(kind, value)

    def _subject_list(self, kind: str, value: str) -> State:
        self.subject = (RDF_NIL, IRI) if kind == ")" else self._new_blank()
        if kind == ")":
            return self._predicate
        self._enter(self.subject, is_list=True, then=self._predicate)
        return self._object(kind, value)

    def _predicate_or_block(self, kind: str, value: str) -> State:
        return (self._block if kind == "{" else self._predicate)(kind, value)

    def _predicate(self, kind: str, value: str) -> State:
        self.predicate = (
            RDF_TYPE if kind == "word" and value == "a" else self._iri(kind, value)
        )
        return self._object

    def _optional_predicate(self, kind: str, value: str) -> State:
        return (
            self._close(kind)
            if kind in (".", "]", "}")
            else self._predicate(kind, value)
        )

    def _more_predicates(self, kind: str, value: str) -> State:
        return (
            self._more_predicates
            if kind == ";"
            else self._optional_predicate(kind, value)
        )

    def _object(self, kind: str, value: str) -> State:
        if kind in ("short", "long"):
            self._emit(
                unescape(value[1:-1] if kind == "short" else value[3:-3]), LITERAL
            )
            return self._after_string
        if kind in ("integer", "decimal", "double", "boolean"):
            self._emit(value, LITERAL, XSD + kind)
        elif kind == "(":
            return self._object_list
        elif kind == "[":
            self._nest(is_list=False)
            return self._optional_predicate
        else:
            self._emit(*self._node(kind, value))
        return self._after_value()

    def _after_string(self, kind: str, value: str) -> State:
        if kind == "at":
            return self._annotate(None, value)
        return self._datatype if kind == "^^" else self._after_value()(kind, value)

    def _datatype(self, kind: str, value: str) -> State:
        return self._annotate(self._iri(kind, value), None)

    def _after_object(self, kind: str, value: str) -> State:
        if kind not in (";", ","):
            return self._close(kind)
        if not (self.outer or self.guess):
            self.confirmed = len(self.rows)
        return self._more_predicates if kind == ";" else self._object

    def _close(self, kind: str) -> State:
        if self.outer:
            _require(kind == "]")
            return self._leave()
        _require(kind == "." or (kind == "}" and self.in_block))
        self._confirm_all()
        return self._statement if kind == "." else self._close_block()

    def _object_list(self, kind: str, value: str) -> State:
        if kind == ")":
            self._emit(RDF_NIL, IRI)
            return self._after_value()
        self._nest(is_list=True)
        return self._object(kind, value)

    def _item(self, kind: str, value: str) -> State:
        cell = (RDF_NIL, IRI) if kind == ")" else self._new_blank()
        self.predicate = RDF_REST
        self._emit(*cell)
        self.subject, self.predicate = cell, RDF_FIRST
        return self._leave() if kind == ")" else self._object(kind, value)

    def _after_value(self) -> State:
        return self._item if self.in_list else self._after_object

    def _nest(self, is_list: bool) -> None:
        node = self._new_blank()
        self._emit(*node)
        self._enter(node, is_list, then=self._after_value())

    def _enter(self, node: Node, is_list: bool, then: State) -> None:
        self.outer.append((self.subject, self.predicate, self.in_list, then))
        self.subject, self.predicate, self.in_list = (
            node,
            RDF_FIRST if is_list else None,
            is_list,
        )

    def _leave(self) -> State:
        self.subject, self.predicate, self.in_list, then = self.outer.pop()
        return then


def _require(condition: bool) -> None:
    if not condition:
        raise _UnexpectedToken

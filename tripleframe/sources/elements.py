"""Track the open elements of an RDF/XML file across chunk boundaries.

A chunk may begin at any start tag. It is parsed after the file header and the start tags of its
enclosing elements, which restores entities, namespaces, base and language. The remaining state is
passed as two counters per element: its generated blank node number and its ``rdf:li`` member count.
"""

import re
from contextlib import suppress
from itertools import chain, repeat
from typing import BinaryIO, NamedTuple
from xml.parsers import expat

from tripleframe.model import BLANK
from tripleframe.sources import rdfxml
from tripleframe.sources.parsed import Context, SpeculativeParse
from tripleframe.vocabulary import RDF, RDF_REST

_MARKUP = re.compile(
    r"""<(?:(?P<tag>[^!?<>](?:[^<>"']++|"[^<"]*+"|'[^<']*+')*+>)"""
    r"|!--.*?-->|!\[CDATA\[.*?]]>|\?.*?\?>|(?P<unfinished>!--|!\[CDATA\[|\?))",
    re.DOTALL,
)
_UNCLOSED_ELEMENT_ERROR = expat.errors.codes[expat.errors.XML_ERROR_NO_ELEMENTS]


class ChunkCounts(NamedTuple):
    """A chunk's contribution to its file's blank node and member counters.

    The first ``kept`` elements open at the start of the chunk are still open at its end. For each
    open element, ``counters`` holds its chunk-relative generated node number (0 if it has none from
    this chunk) and the number of members added.
    """

    anonymous: int
    kept: int
    counters: list[tuple[int, int]]
    ends_in_literal: bool
    is_utf8: bool
    is_rdf: bool

    def counters_after(self, start_context: Context) -> tuple[tuple[int, int], ...]:
        prev_counters = chain(start_context.counters[: self.kept], repeat((0, 0)))
        return tuple(
            (
                start_context.anonymous + node if node else prev_node,
                prev_members + members,
            )
            for (node, members), (prev_node, prev_members) in zip(
                self.counters, prev_counters
            )
        )


def find_header(stream: BinaryIO) -> bytes:
    """Return the bytes before a document's second start tag, or empty bytes if there is none."""
    parser = expat.ParserCreate()
    buffer = b""
    tag_offsets = []
    parser.StartElementHandler = lambda *_: tag_offsets.append(parser.CurrentByteIndex)
    with suppress(*rdfxml.XML_ERRORS):
        while len(tag_offsets) < 2 and (data := stream.read(max(len(buffer), 4096))):
            buffer += data
            parser.Parse(data, False)
    return buffer[: tag_offsets[1]] if len(tag_offsets) > 1 else b""


def match_tags(content: bytes, codec: str) -> SpeculativeParse:
    """Match the start and end tags in a chunk.

    The chunk boundary is invalid if it falls inside a comment, CDATA section or processing
    instruction.
    """
    closed_count, open_tags = 0, []
    for markup in _MARKUP.finditer(content.decode(codec, "replace")):
        if markup["unfinished"]:
            return SpeculativeParse(Context(), settled=False, failed=False)
        if (tag := markup["tag"]) is None or tag.endswith("/>"):
            continue
        if not tag.startswith("/"):
            open_tags.append(markup[0])
        elif open_tags:
            open_tags.pop()
        else:
            closed_count += 1
    is_aligned = len(content) % len("<".encode(codec)) == 0
    return SpeculativeParse(
        Context(closed=closed_count, tags=tuple(open_tags)),
        settled=is_aligned,
        failed=False,
    )


def count_chunk(content: bytes, depth: int, is_last: bool) -> ChunkCounts | None:
    """Return the counts for a chunk starting at nesting ``depth``, or ``None`` if it is malformed."""
    reader = _CountingReader(Context(counters=((0, 0),) * depth), distinct_labels=True)
    if not reader.reads(text := rdfxml.decoded(content), is_last):
        return None
    open_elements = reader.open[1:]
    return ChunkCounts(
        reader.anonymous,
        sum(before is after for before, after in zip(reader.inherited, open_elements)),
        [(reader.number_of(element), element.members) for element in open_elements],
        reader.open[-1].children == rdfxml.MARKUP,
        isinstance(text, str),
        reader.is_rdf,
    )


def parse_chunk(
    content: bytes, start_context: Context, is_last: bool, distinct_labels: bool = False
) -> list[tuple] | None:
    """Return the statements a full-file parse yields for this chunk, or ``None`` if malformed."""
    reader = _ChunkReader(start_context, distinct_labels)
    is_valid = reader.reads(
        rdfxml.decoded(content) if start_context.is_utf8 else content, is_last
    )
    return reader.statements() if is_valid else None


class _ChunkReader(rdfxml.Reader):
    """Reader that restores the counters in ``context`` after replaying the enclosing start tags."""

    def __init__(self, context: Context, distinct_labels: bool):
        super().__init__(distinct_labels)
        self.context, self.inherited = context, []
        if context.counters:
            # Each replayed tag generates up to two nodes; this keeps their numbers non-positive.
            self.anonymous = -2 * len(context.counters)
            self.parser.StartElementHandler = self._reopen

    def reads(self, text: str | bytes, is_last: bool) -> bool:
        is_complete = self.accepts(text)
        if is_last:
            return is_complete
        # Disabling buffering flushes the parser's pending text.
        self.parser.buffer_text = False
        # The next chunk begins with a start tag, so each open property must hold a single node
        # and no text.
        open_properties = [
            element for element in self.open if element.children == rdfxml.VALUE
        ]
        self.is_rdf &= not any(
            "".join(prop.text).strip(rdfxml.WHITE_SPACE) for prop in open_properties
        )
        self.is_rdf &= not (
            self.open[-1].children == rdfxml.VALUE and self.open[-1].has_object
        )
        return self.parser.ErrorCode == _UNCLOSED_ELEMENT_ERROR

    def _reopen(self, name: str, attributes: dict[str, str]) -> None:
        self.start(name, attributes)
        if len(self.open) > len(self.context.counters):
            self.parser.StartElementHandler = self.start
            self._resume()

    def _resume(self) -> None:
        self.rows, self.anonymous, self.inherited = (
            [],
            self.context.anonymous,
            self.open[1:],
        )
        member_flags = [parent.members > 0 for parent in self.open]
        levels = zip(self.open, self.inherited, member_flags, self.context.counters)
        for parent, element, is_member, (node_number, member_count) in levels:
            element.subject, element.members = parent.node, member_count
            if is_member:
                element.predicate = f"{RDF}_{parent.members}"
            if node_number and element.children == rdfxml.ITEMS:
                element.subject = rdfxml.generated_node(node_number)
                element.predicate, element.statement_id = RDF_REST, None
            elif node_number:
                element.node = rdfxml.generated_node(node_number)


class _CountingReader(_ChunkReader):
    """Reader that validates the grammar and updates counters without emitting statements."""

    def number_of(self, element: rdfxml.Element) -> int:
        """Return the number of an element's node or last list cell, or 0 if not from this chunk."""
        has_cell = element.children == rdfxml.ITEMS and element.has_object
        label, kind = (element.subject if has_cell else element.node) or ("", None)
        number = label.removeprefix(rdfxml.GENERATED_LABEL_PREFIX)
        return max(int(number), 0) if kind == BLANK and number != label else 0

    def _emit(self, *_) -> None:
        pass

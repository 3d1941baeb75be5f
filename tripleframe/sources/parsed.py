"""Shared input and result types for the per-document parsers."""

import re
from typing import NamedTuple


def decode(content: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with an escape that every RDF syntax rejects."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub(
            r"\\*[\udc80-\udcff]", r"\\\0", content.decode(errors="surrogateescape")
        )


class ParseResult(NamedTuple):
    """A document's parsed statements, in ``TERM_COLUMNS`` order, and its error details."""

    rows: list[tuple]
    error_line: int | None
    skipped: int

    @property
    def refused(self) -> bool:
        """Whether parsing hit an error that was not skipped."""
        return self.error_line is not None and not self.skipped


class Context(NamedTuple):
    """Parser state carried from one chunk of a document to the next.

    ``label`` is the token that names the open TriG block. ``in_block`` is ``None`` for a chunk that
    neither opens nor closes a block. For XML, ``closed`` counts the elements from earlier chunks
    that this chunk closes, and ``tags`` holds the start tags it leaves open. ``counters`` and
    ``is_utf8`` are populated by a later counting pass.
    """

    lines: int = 0
    anonymous: int = 0
    prefixes: tuple[tuple[str, str], ...] = ()
    in_block: bool | None = False
    label: tuple[str, str | int] | None = None
    closed: int = 0
    tags: tuple[str, ...] = ()
    counters: tuple[tuple[int, int], ...] = ()
    is_utf8: bool = True

    def then(self, other: "Context") -> "Context":
        """Merge this context with that of the next chunk, returning the state after both."""
        in_block, label = other.in_block, other.label
        if in_block is None:
            in_block, label = self.in_block, self.label
        elif label is not None and label[0] == "[":
            label = ("[", self.anonymous + label[1])
        prefixes = tuple((dict(self.prefixes) | dict(other.prefixes)).items())
        lines = self.lines + other.lines
        anonymous = self.anonymous + other.anonymous
        tags = (*self.tags[: max(len(self.tags) - other.closed, 0)], *other.tags)
        return Context(lines, anonymous, prefixes, in_block, label, tags=tags)


DOCUMENT_START = Context()


class SpeculativeParse(NamedTuple):
    """The result of parsing one chunk of a document in isolation.

    ``settled`` is true if no text after the chunk could change the result.
    """

    leaves: Context
    settled: bool
    failed: bool
    depends_on_block: bool = False

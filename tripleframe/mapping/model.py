"""Data model for an R2RML mapping, flattened to one rule per statement that a row can produce."""

from typing import NamedTuple

from tripleframe.functions.grammar import NOT_IN_IRI
from tripleframe.model import IRI

# A mapping either declares its own logical tables or is applied to the caller's query result.
FULL = "full"
INSIDE_OUT = "inside_out"

# Matches a backslash escape or a {column} placeholder. Behaves the same in Java and Python.
TEMPLATE_TOKEN_PATTERN = r"\\[\\{}]|\{((?:[^\\{}]|\\.)++)\}"


class ColumnRef(NamedTuple):
    """A reference to a column. The name is upper-case because matching is case-insensitive."""

    column: str


class TermMap(NamedTuple):
    """A term definition: fixed text and column references, concatenated in order.

    A constant map has only text, and a column map has a single column reference. Unlike both,
    templates percent-encode values inserted into an IRI and do not infer a datatype from columns.
    """

    parts: tuple[str | ColumnRef, ...]
    kind: str
    is_template: bool = False
    datatype: str | None = None
    language: str | None = None

    @property
    def columns(self) -> list[str]:
        return [part.column for part in self.parts if isinstance(part, ColumnRef)]

    @property
    def may_need_iri_escapes(self) -> bool:
        """Whether the term or its datatype can be an IRI containing a disallowed character."""
        iri_parts = [self.datatype or ""]
        if self.kind == IRI:
            if self.columns and not self.is_template:
                return True
            iri_parts += (
                part for part in self.parts if not isinstance(part, ColumnRef)
            )
        return not set(NOT_IN_IRI + " ").isdisjoint("".join(iri_parts))


class LogicalTable(NamedTuple):
    """A table name or SQL query."""

    text: str
    is_query: bool


class ParentJoin(NamedTuple):
    """The parent table that supplies a rule's object, and the (child, parent) join keys."""

    table: LogicalTable
    keys: tuple[tuple[str | None, str | None], ...]


class Rule(NamedTuple):
    table: LogicalTable | None
    subject: TermMap
    predicate: TermMap
    object: TermMap
    graphs: tuple[TermMap, ...]
    join: ParentJoin | None = None


class Mapping(NamedTuple):
    mode: str
    rules: tuple[Rule, ...]
    tables: tuple[LogicalTable, ...]

    @property
    def may_need_iri_escapes(self) -> bool:
        return any(
            term_map.may_need_iri_escapes
            for rule in self.rules
            for term_map in (rule.subject, rule.predicate, rule.object, *rule.graphs)
        )

"""Parse an R2RML mapping from Turtle. Mappings are job configuration, so this runs on the driver."""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

from tripleframe.errors import (
    INVALID_SYNTAX,
    ExportError,
    InvalidMappingError,
    MappingParseError,
)
from tripleframe.mapping.model import (
    FULL,
    INSIDE_OUT,
    TEMPLATE_TOKEN_PATTERN,
    LogicalTable,
    Mapping,
    ParentJoin,
    Rule,
    ColumnRef,
    TermMap,
)
from tripleframe.model import BLANK, IRI, LITERAL
from tripleframe.sources.turtle import parse_turtle
from tripleframe.vocabulary import RDF_TYPE, RR

_TRIPLES_MAP_PROPERTIES = (
    "logicalTable",
    "subjectMap",
    "subject",
    "predicateObjectMap",
)
_KIND_BY_TERM_TYPE = {RR + "IRI": IRI, RR + "BlankNode": BLANK, RR + "Literal": LITERAL}


class _Term(NamedTuple):
    text: str
    kind: str
    datatype: str | None = None
    language: str | None = None


def parse_mapping(text: str, ignore_non_fatal_errors: bool = True) -> Mapping:
    """Parse and validate a mapping, and determine its mode.

    Malformed Turtle, a parent that is not a triples map, and a logical table with no name or query
    are parse errors. They raise :class:`MappingParseError` if ``ignore_non_fatal_errors`` is false;
    otherwise they raise :class:`InvalidMappingError`, like any other validation failure.
    """
    parsed = parse_turtle(text, expand_prefixes=True, distinct_labels=True)
    document = _MappingDocument(parsed.rows)
    errors = list(document.parse_errors())
    if parsed.error_line is not None:
        errors.append(f"{INVALID_SYNTAX} at line {parsed.error_line}")
    if errors and not ignore_non_fatal_errors:
        raise MappingParseError(f"R2RML mapping parse error: {errors[0]}")
    _require(not errors, "; ".join(errors))
    return document.mapping()


def detect_mode(text: str | None) -> str | None:
    """Return the mapping's mode, or ``None`` if the text is missing or invalid."""
    try:
        return None if text is None else parse_mapping(text).mode
    except ExportError:
        return None


class _MappingDocument:
    def __init__(self, rows: list[tuple]):
        # Use dicts as ordered sets to deduplicate repeated statements.
        self._values: dict[tuple[_Term, str], dict[_Term, None]] = defaultdict(dict)
        for (
            _,
            subject,
            predicate,
            value,
            datatype,
            language,
            _,
            subject_kind,
            object_kind,
        ) in rows:
            if predicate.startswith(RR):
                key = _Term(subject, subject_kind), predicate.removeprefix(RR)
                self._values[key][_Term(value, object_kind, datatype, language)] = None
        self._maps = dict.fromkeys(
            node for node, name in self._values if name in _TRIPLES_MAP_PROPERTIES
        )

    def parse_errors(self) -> Iterator[str]:
        for node in self._maps:
            for table in self._all(node, "logicalTable"):
                if not self._all(table, "tableName", "sqlQuery"):
                    yield f"the logical table of {node.text} has neither a name nor a query"
            for predicate_object_map in self._all(node, "predicateObjectMap"):
                for object_map in self._all(predicate_object_map, "objectMap"):
                    for parent in self._all(object_map, "parentTriplesMap"):
                        if parent not in self._maps:
                            yield f"the parent {parent.text} is no triples map"

    def mapping(self) -> Mapping:
        _require(bool(self._maps), "it has no triples map")
        tables = dict.fromkeys(self._table(node) for node in self._maps)
        _require(
            None not in tables or len(tables) == 1,
            "only some maps have a logical table",
        )
        rules = tuple(rule for node in self._maps for rule in self._rules(node))
        if None in tables:
            return Mapping(INSIDE_OUT, rules, ())
        return Mapping(FULL, rules, tuple(tables))

    def _all(self, node: _Term, *names: str) -> list[_Term]:
        return [value for name in names for value in self._values.get((node, name), ())]

    def _text(self, node: _Term, name: str) -> str | None:
        return next((value.text for value in self._all(node, name)), None)

    def _table(self, node: _Term) -> LogicalTable | None:
        tables = self._all(node, "logicalTable")
        if not tables:
            return None
        sources = self._all(tables[0], "tableName", "sqlQuery")
        _require(
            len(tables) == len(sources) == 1,
            f"{node.text} needs exactly one table or query",
        )
        return LogicalTable(
            sources[0].text, is_query=bool(self._all(tables[0], "sqlQuery"))
        )

    def _subject(self, node: _Term) -> TermMap:
        subjects = self._term_maps(node, "subject")
        _require(len(subjects) == 1, f"{node.text} needs exactly one subject map")
        return subjects[0]

    def _rules(self, node: _Term) -> Iterator[Rule]:
        table = self._table(node)
        subject = self._subject(node)
        subject_graphs = ()
        for subject_map in self._all(node, "subjectMap"):
            subject_graphs = tuple(self._term_maps(subject_map, "graph"))
            for rdf_class in self._all(subject_map, "class"):
                yield Rule(
                    table,
                    subject,
                    TermMap((RDF_TYPE,), IRI),
                    _constant_term_map(rdf_class),
                    subject_graphs,
                )
        for predicate_object_map in self._all(node, "predicateObjectMap"):
            graphs = subject_graphs + tuple(
                self._term_maps(predicate_object_map, "graph")
            )
            predicates = self._term_maps(predicate_object_map, "predicate")
            objects = [
                (_constant_term_map(value), None)
                for value in self._all(predicate_object_map, "object")
            ]
            objects += [
                self._object(value, table)
                for value in self._all(predicate_object_map, "objectMap")
            ]
            _require(
                bool(predicates and objects),
                f"{node.text} lacks a predicate or an object",
            )
            for predicate, (object_map, join) in product(predicates, objects):
                yield Rule(table, subject, predicate, object_map, graphs, join)

    def _object(
        self, node: _Term, table: LogicalTable | None
    ) -> tuple[TermMap, ParentJoin | None]:
        parents = self._all(node, "parentTriplesMap")
        if not parents:
            return self._term_map(node, "object"), None
        _require(table is not None, "a parent triples map needs logical tables")
        join_keys = tuple(
            (
                _normalise_column_name(self._text(condition, "child")),
                _normalise_column_name(self._text(condition, "parent")),
            )
            for condition in self._all(node, "joinCondition")
        )
        is_same_table = all(self._table(parent) == table for parent in parents)
        _require(
            bool(join_keys) or is_same_table,
            "a link to another table needs a join condition",
        )
        join = ParentJoin(self._table(parents[0]), join_keys) if join_keys else None
        return self._subject(parents[0]), join

    def _term_maps(self, node: _Term, position: str) -> list[TermMap]:
        map_nodes = self._all(node, position + "Map")
        explicit_maps = [self._term_map(map_node, position) for map_node in map_nodes]
        return [
            _constant_term_map(value) for value in self._all(node, position)
        ] + explicit_maps

    def _term_map(self, node: _Term, position: str) -> TermMap:
        values = self._all(node, "constant", "column", "template")
        _require(
            len(values) == 1, f"a {position} map needs one constant, column or template"
        )
        datatype = self._text(node, "datatype")
        language = self._text(node, "language")
        _require(
            None in (datatype, language),
            "a term map has both a language and a datatype",
        )
        kinds = [
            _KIND_BY_TERM_TYPE.get(value.text) for value in self._all(node, "termType")
        ]
        _require(
            position != "subject" or LITERAL not in kinds,
            "a subject cannot be a literal",
        )
        if position in ("predicate", "graph"):
            _require(set(kinds) <= {IRI}, f"a {position} must be an IRI")

        has_datatype_or_language = (datatype, language) != (None, None)
        if self._all(node, "constant"):
            constant = _constant_term_map(values[0])
            overrides = (
                {"datatype": datatype, "language": language}
                if has_datatype_or_language
                else {}
            )
            return constant._replace(**overrides)
        is_template = bool(self._all(node, "template"))
        default_kind = (
            LITERAL
            if position == "object" and (has_datatype_or_language or not is_template)
            else IRI
        )
        parts = (
            _parse_template(values[0].text)
            if is_template
            else (ColumnRef(_normalise_column_name(values[0].text)),)
        )
        return TermMap(
            parts,
            next(filter(None, kinds), default_kind),
            is_template,
            datatype,
            language,
        )


def _constant_term_map(term: _Term) -> TermMap:
    return TermMap(
        (term.text,), term.kind, datatype=term.datatype, language=term.language
    )


def _normalise_column_name(name: str | None) -> str | None:
    """Strip SQL double quotes from a column name and convert it to upper case."""
    return name and name.strip('"').upper()


def _parse_template(text: str) -> tuple[str | ColumnRef, ...]:
    parts: list[str | ColumnRef] = []
    offset = 0
    for match in re.finditer(TEMPLATE_TOKEN_PATTERN, text):
        parts.append(text[offset : match.start()])
        parts.append(
            ColumnRef(_normalise_column_name(re.sub(r"\\(.)", r"\1", match[1])))
            if match[1]
            else match[0][1]
        )
        offset = match.end()
    return (*parts, text[offset:])


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise InvalidMappingError(f"The R2RML mapping is not valid: {message}")

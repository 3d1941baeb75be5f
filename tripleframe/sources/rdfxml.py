"""Per-document RDF/XML parser, built on the standard library's event-driven expat parser.

XML that violates the RDF/XML grammar, such as a web page, produces no rows. External entities are
never fetched.
"""

import re
from contextlib import suppress
from dataclasses import dataclass, field
from xml.parsers import expat

from tripleframe.functions.grammar import NAME_PART, NAME_START
from tripleframe.model import BLANK, IRI, LITERAL
from tripleframe.vocabulary import RDF, RDF_FIRST, RDF_NIL, RDF_REST, RDF_TYPE

GENERATED_LABEL_PREFIX = "genid"

_XML = "http://www.w3.org/XML/1998/namespace"
# Delimits namespace, local name and prefix. Safe because this character is illegal in XML.
_SEPARATOR = "\x01"
# Raised for malformed XML and for unknown or unsupported encodings.
XML_ERRORS = (expat.ExpatError, LookupError, ValueError)
WHITE_SPACE = " \t\r\n"
# Attributes in the RDF namespace that control parsing rather than define a property.
_SYNTAX_ATTRIBUTES = frozenset(
    {"about", "ID", "nodeID", "resource", "datatype", "parseType"}
)
# Reserved or withdrawn RDF/XML names, which cannot be used for a class or property.
_RESERVED = frozenset(
    RDF + name
    for name in (*_SYNTAX_ATTRIBUTES, "RDF", "bagID", "aboutEach", "aboutEachPrefix")
)
_XML_NAME = re.compile(f"[_{NAME_START}][.{NAME_PART}]*")
# Escape sequences defined by Canonical XML.
_TEXT_ESCAPES = str.maketrans({"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#xD;"})
_ATTRIBUTE_ESCAPES = str.maketrans(
    {
        "&": "&amp;",
        "<": "&lt;",
        '"': "&quot;",
        "\t": "&#x9;",
        "\n": "&#xA;",
        "\r": "&#xD;",
    }
)
# Scheme, authority, path, query and fragment, each with its delimiter (RFC 3986, appendix B).
_IRI_PARTS = re.compile(r"([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL)

# Parser states: the kind of child content an element expects.
ROOT, NODES, PROPERTIES, VALUE, ITEMS, MARKUP = range(6)

Node = tuple[str, str]


class NotRdfError(Exception):
    """Raised when a document is well-formed XML but violates the RDF/XML grammar."""


def parse_rdfxml(
    content: str | bytes, distinct_labels: bool = False
) -> list[tuple] | None:
    """Parse a document into rows in ``TERM_COLUMNS`` order, or return ``None`` if it is malformed.

    Bytes are decoded as UTF-8 if the whole document is valid UTF-8, and with the declared encoding
    otherwise. With ``distinct_labels``, explicit blank node labels are prefixed so that they cannot
    collide with generated ones.
    """
    reader = Reader(distinct_labels)
    return reader.statements() if reader.accepts(decoded(content)) else None


def generated_node(number: int) -> Node:
    return f"{GENERATED_LABEL_PREFIX}{number}", BLANK


def detect_markup_codec(head: bytes) -> str:
    """Detect, from a document's first bytes, a codec for locating tags and their byte offsets."""
    for codec in ("utf-16-le", "utf-16-be"):
        if head[:2] in ("\ufeff".encode(codec), "<".encode(codec)):
            return codec
    return "latin-1"


def decoded(content: str | bytes) -> str | bytes:
    with suppress(UnicodeDecodeError):
        if isinstance(content, bytes) and detect_markup_codec(content) == "latin-1":
            return content.decode()
    return content


def resolve_iri(base: str | None, relative: str) -> str:
    """Resolve an IRI reference per RFC 3986, for any scheme. Without a base, return it as is."""
    if base is None:
        return relative
    scheme, authority, path, query, fragment = _IRI_PARTS.fullmatch(relative).groups("")
    if scheme:
        return relative
    scheme, base_authority, base_path, base_query, _ = _IRI_PARTS.fullmatch(
        base
    ).groups("")
    if not authority and not path:
        return scheme + base_authority + base_path + (query or base_query) + fragment
    if not authority and not path.startswith("/"):
        base_dir = base_path[: base_path.rfind("/") + 1]
        path = (base_dir or ("/" if base_authority else "")) + path
    return (
        scheme
        + (authority or base_authority)
        + _remove_dot_segments(path)
        + query
        + fragment
    )


def _remove_dot_segments(path: str) -> str:
    resolved: list[str] = []
    segments = path.split("/")
    for segment in segments:
        if segment not in (".", ".."):
            resolved.append(segment)
        elif segment == ".." and resolved not in ([], [""]):
            resolved.pop()
    return "/".join([*resolved, ""] if segments[-1] in (".", "..") else resolved)


def _split_name(name: str) -> tuple[str, str, str]:
    """Split a name into namespace, local name and prefix, using empty strings for missing parts."""
    parts = name.split(_SEPARATOR)
    return ("", name, "") if len(parts) == 1 else (*parts, "")[:3]


def _qualified_name(local_name: str, prefix: str) -> str:
    return f"{prefix}:{local_name}" if prefix else local_name


@dataclass
class Element:
    children: int
    base: str | None = None
    language: str | None = None
    node: Node | None = None
    members: int = 0
    # The parts of a property element's statement that are known from its start tag.
    subject: Node | None = None
    predicate: str | None = None
    datatype: str | None = None
    statement_id: str | None = None
    has_object: bool = False
    text: list[str] = field(default_factory=list)
    namespaces: dict[str, str] = field(default_factory=dict)


class Reader:
    def __init__(self, distinct_labels: bool):
        self.rows: list[tuple] = []
        self.anonymous = 0
        self.label_prefix = "w" if distinct_labels else ""
        self.is_rdf = True
        self.open = [Element(ROOT)]
        parser = self.parser = expat.ParserCreate(namespace_separator=_SEPARATOR)
        parser.namespace_prefixes = parser.buffer_text = True
        parser.StartElementHandler = self.start
        parser.EndElementHandler = self.end
        parser.CharacterDataHandler = self.characters
        parser.CommentHandler = lambda text: self.aside(f"<!--{text}-->")
        parser.ProcessingInstructionHandler = lambda target, data: self.aside(
            f"<?{target} {data}?>" if data else f"<?{target}?>"
        )

    def accepts(self, content: str | bytes) -> bool:
        try:
            self.parser.Parse(content, True)
        except XML_ERRORS:
            return False
        return True

    def statements(self) -> list[tuple]:
        if not self.is_rdf:
            raise NotRdfError
        return self.rows

    def start(self, name: str, attributes: dict[str, str]) -> None:
        parent = self.open[-1]
        if parent.children == MARKUP:
            self.open.append(_start_literal_element(parent, name, attributes))
            return
        element = Element(PROPERTIES, parent.base, parent.language)
        self.open.append(element)
        syntax_attrs, properties = _classify_attributes(element, attributes)
        namespace, local_name, _ = _split_name(name)
        iri = namespace + local_name
        self.is_rdf &= bool(namespace) and _are_valid_attributes(
            syntax_attrs, properties
        )
        if parent.children == PROPERTIES:
            self.is_rdf &= _is_valid_property(
                iri, syntax_attrs.keys() - {"ID"}, bool(properties)
            )
            self._start_property(parent, element, iri, syntax_attrs, bool(properties))
        elif parent.children == ROOT and iri == RDF + "RDF":
            self.is_rdf &= not syntax_attrs and not properties
            element.children = NODES
        else:
            self.is_rdf &= _is_valid_node(parent, iri, syntax_attrs)
            self._start_node(parent, element, iri, syntax_attrs)
        if element.node is not None:
            self._describe(element, properties)

    def characters(self, text: str) -> None:
        element = self.open[-1]
        if element.children == VALUE:
            element.text.append(text)
        elif element.children == MARKUP:
            element.text.append(text.translate(_TEXT_ESCAPES))
        elif text.strip(WHITE_SPACE):
            self.is_rdf = False

    def aside(self, markup: str) -> None:
        if self.open[-1].children == MARKUP:
            self.open[-1].text.append(markup)

    def end(self, name: str) -> None:
        element = self.open.pop()
        if element.children == ITEMS:
            self._fill(element, (RDF_NIL, IRI))
        elif element.predicate is None:
            if element.children == MARKUP:
                element.text.append(f"</{_qualified_name(*_split_name(name)[1:])}>")
        elif element.has_object:
            self.is_rdf &= not "".join(element.text).strip(WHITE_SPACE)
        else:
            text = "".join(element.text).strip(WHITE_SPACE)
            language = element.language if element.datatype is None else None
            self._fill(element, (text, LITERAL), element.datatype, language)

    def _start_node(
        self, parent: Element, element: Element, iri: str, syntax_attrs: dict
    ) -> None:
        about = syntax_attrs.get(
            "about", "#" + syntax_attrs["ID"] if "ID" in syntax_attrs else None
        )
        node = element.node = self._node(element, about, syntax_attrs.get("nodeID"))
        if parent.children == VALUE:
            self._fill(parent, node)
        elif parent.children == ITEMS:
            list_node = self._new_blank()
            self._fill(parent, list_node)
            self._emit(list_node, RDF_FIRST, node)
            parent.subject, parent.predicate, parent.statement_id = (
                list_node,
                RDF_REST,
                None,
            )
        if iri != RDF + "Description":
            self._emit(node, RDF_TYPE, (iri, IRI))

    def _start_property(
        self,
        parent: Element,
        element: Element,
        iri: str,
        syntax_attrs: dict,
        has_properties: bool,
    ) -> None:
        if iri == RDF + "li":
            parent.members += 1
            iri = f"{RDF}_{parent.members}"
        element.subject, element.predicate = parent.node, iri
        if "ID" in syntax_attrs:
            element.statement_id = resolve_iri(element.base, "#" + syntax_attrs["ID"])
        parse_type = syntax_attrs.get("parseType")
        if parse_type == "Resource":
            element.node = self._new_blank()
        elif parse_type == "Collection":
            element.children = ITEMS
        elif parse_type is not None:
            element.children, element.datatype = MARKUP, RDF + "XMLLiteral"
        else:
            element.children = VALUE
            if has_properties or "resource" in syntax_attrs or "nodeID" in syntax_attrs:
                element.node = self._node(
                    element, syntax_attrs.get("resource"), syntax_attrs.get("nodeID")
                )
            elif "datatype" in syntax_attrs:
                element.datatype = resolve_iri(element.base, syntax_attrs["datatype"])
        if element.node is not None:
            self._fill(element, element.node)

    def _describe(self, element: Element, properties: list[tuple[str, str]]) -> None:
        for predicate, value in properties:
            if predicate == RDF_TYPE:
                self._emit(
                    element.node, predicate, (resolve_iri(element.base, value), IRI)
                )
            else:
                self._emit(
                    element.node, predicate, (value, LITERAL), None, element.language
                )

    def _node(self, element: Element, iri: str | None, label: str | None) -> Node:
        if iri is not None:
            return resolve_iri(element.base, iri), IRI
        return (
            self._new_blank() if label is None else (self.label_prefix + label, BLANK)
        )

    def _new_blank(self) -> Node:
        self.anonymous += 1
        return generated_node(self.anonymous)

    def _fill(
        self, element: Element, value: Node, *literal_metadata: str | None
    ) -> None:
        """Emit a property element's statement, and reify it if it has an ``rdf:ID``."""
        element.has_object = True
        self._emit(element.subject, element.predicate, value, *literal_metadata)
        if element.statement_id is not None:
            statement = (element.statement_id, IRI)
            self._emit(statement, RDF_TYPE, (RDF + "Statement", IRI))
            self._emit(statement, RDF + "subject", element.subject)
            self._emit(statement, RDF + "predicate", (element.predicate, IRI))
            self._emit(statement, RDF + "object", value, *literal_metadata)

    def _emit(
        self,
        subject: Node,
        predicate: str,
        value: Node,
        datatype: str | None = None,
        language: str | None = None,
    ) -> None:
        self.rows.append(
            (
                None,
                subject[0],
                predicate,
                value[0],
                datatype,
                language,
                None,
                subject[1],
                value[1],
            )
        )


def _classify_attributes(
    element: Element, attributes: dict[str, str]
) -> tuple[dict, list]:
    """Apply ``xml:base`` and ``xml:lang``; return the syntax and the property attributes."""
    syntax_attrs, properties = {}, []
    for name, value in attributes.items():
        namespace, local_name, _ = _split_name(name)
        if namespace == _XML:
            if local_name == "base":
                element.base = resolve_iri(element.base, value)
            elif local_name == "lang":
                element.language = value or None
        elif namespace in (RDF, "") and local_name in _SYNTAX_ATTRIBUTES:
            syntax_attrs[local_name] = value
        elif namespace or local_name == "type":
            properties.append(((namespace or RDF) + local_name, value))
        elif not local_name.lower().startswith("xml"):
            syntax_attrs[local_name] = value
    return syntax_attrs, properties


def _are_valid_attributes(
    syntax_attrs: dict[str, str], properties: list[tuple[str, str]]
) -> bool:
    """Check that IDs are valid XML names and that no property attribute has a reserved name."""
    if any(
        iri in _RESERVED or iri in (RDF + "li", RDF + "Description")
        for iri, _ in properties
    ):
        return False
    return all(
        _XML_NAME.fullmatch(syntax_attrs[name])
        for name in ("ID", "nodeID")
        if name in syntax_attrs
    )


def _is_valid_node(parent: Element, iri: str, syntax_attrs: dict[str, str]) -> bool:
    """Check a node element against the RDF/XML grammar.

    A node can have at most one identifier. As a property value, it must be the only value, and the
    property must not have a datatype.
    """
    if iri in _RESERVED or iri == RDF + "li":
        return False
    if parent.children == VALUE and (parent.has_object or parent.datatype is not None):
        return False
    return list(syntax_attrs) in ([], ["about"], ["ID"], ["nodeID"])


def _is_valid_property(
    iri: str, syntax_attr_names: set[str], has_properties: bool
) -> bool:
    """A property's value is given in one way, and only a node can have property attributes."""
    if iri in _RESERVED or iri == RDF + "Description" or len(syntax_attr_names) > 1:
        return False
    if syntax_attr_names & {"parseType", "datatype"}:
        return not has_properties
    return syntax_attr_names <= {"resource", "nodeID"}


def _start_literal_element(
    parent: Element, name: str, attributes: dict[str, str]
) -> Element:
    """Append a start tag to an XML literal, declaring each namespace where it is first used."""
    namespace, local_name, prefix = _split_name(name)
    sorted_attrs = sorted(
        (_split_name(key), value) for key, value in attributes.items()
    )
    used_namespaces = {prefix: namespace} | {
        key[2]: key[0] for key, _ in sorted_attrs if key[2] not in ("", "xml")
    }
    output_attrs = [
        (f"xmlns:{key}" if key else "xmlns", iri)
        for key, iri in sorted(used_namespaces.items())
        if parent.namespaces.get(key, "") != iri
    ]
    output_attrs += [(_qualified_name(*key[1:]), value) for key, value in sorted_attrs]
    attrs_text = "".join(
        f' {key}="{value.translate(_ATTRIBUTE_ESCAPES)}"' for key, value in output_attrs
    )
    parent.text.append(f"<{_qualified_name(local_name, prefix)}{attrs_text}>")
    return Element(
        MARKUP, text=parent.text, namespaces=parent.namespaces | used_namespaces
    )

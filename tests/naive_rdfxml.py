"""Recursive DOM-based reference parser for valid RDF/XML, written from the spec as a test oracle."""

from itertools import count
from urllib.parse import urljoin
from xml.dom import XML_NAMESPACE, XMLNS_NAMESPACE, minidom
from xml.etree.ElementTree import canonicalize
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import quoteattr

from tripleframe.vocabulary import RDF

_SYNTAX_ATTRIBUTES = {
    RDF + name
    for name in ("about", "ID", "nodeID", "resource", "datatype", "parseType")
}


def naive_rdfxml(text: str) -> list[tuple]:
    """Return (subject, predicate, object, datatype, language) rows, or no rows for malformed XML."""
    rows = []
    bnode_labels = (f"genid{number}" for number in count(1))

    def emit(subject, predicate, value, datatype=None, language=None):
        rows.append((subject, predicate, value, datatype, language))

    def resolve_node_id(element, iri_attribute):
        if element.hasAttributeNS(RDF, iri_attribute):
            return _resolve(element, element.getAttributeNS(RDF, iri_attribute))
        if iri_attribute == "about" and element.hasAttributeNS(RDF, "ID"):
            return _resolve(element, "#" + element.getAttributeNS(RDF, "ID"))
        return element.getAttributeNS(RDF, "nodeID") or next(bnode_labels)

    def parse_attributes(element, subject):
        for predicate, value in _property_attributes(element):
            if predicate == RDF + "type":
                emit(subject, predicate, _resolve(element, value))
            else:
                emit(subject, predicate, value, None, _language(element))

    def parse_node(element, subject):
        if _name(element) != RDF + "Description":
            emit(subject, RDF + "type", _name(element))
        parse_attributes(element, subject)
        return parse_properties(element, subject)

    def parse_properties(element, subject):
        li_counter = count(1)
        for child in _children(element):
            predicate = (
                f"{RDF}_{next(li_counter)}"
                if _name(child) == RDF + "li"
                else _name(child)
            )
            emit(subject, predicate, *(term := parse_object(child)))
            if child.hasAttributeNS(RDF, "ID"):
                statement_iri = _resolve(child, "#" + child.getAttributeNS(RDF, "ID"))
                emit(statement_iri, RDF + "type", RDF + "Statement")
                emit(statement_iri, RDF + "subject", subject)
                emit(statement_iri, RDF + "predicate", predicate)
                emit(statement_iri, RDF + "object", *term)
        return subject

    def parse_object(element):
        parse_type = element.getAttributeNS(RDF, "parseType")
        if parse_type == "Resource":
            return (parse_properties(element, next(bnode_labels)),)
        if parse_type == "Collection":
            list_nodes = []
            for child in _children(element):
                item = resolve_node_id(child, "about")
                list_nodes.append(next(bnode_labels))
                emit(list_nodes[-1], RDF + "first", parse_node(child, item))
            list_nodes.append(RDF + "nil")
            for list_node, next_node in zip(list_nodes, list_nodes[1:]):
                emit(list_node, RDF + "rest", next_node)
            return (list_nodes[0],)
        if parse_type:
            return _inner_xml(element).strip(" \t\r\n"), RDF + "XMLLiteral"
        for child in _children(element):
            return (parse_node(child, resolve_node_id(child, "about")),)
        reference_flags = (
            element.hasAttributeNS(RDF, name) for name in ("resource", "nodeID")
        )
        if any(reference_flags) or _property_attributes(element):
            parse_attributes(element, target := resolve_node_id(element, "resource"))
            return (target,)
        texts = (
            child.data
            for child in element.childNodes
            if isinstance(child, minidom.Text)
        )
        content = "".join(texts).strip(" \t\r\n")
        if element.hasAttributeNS(RDF, "datatype"):
            return content, _resolve(element, element.getAttributeNS(RDF, "datatype"))
        return content, None, _language(element)

    try:
        root = minidom.parseString(text).documentElement
    except ExpatError:
        return []
    for element in _children(root) if _name(root) == RDF + "RDF" else [root]:
        parse_node(element, resolve_node_id(element, "about"))
    return rows


def _name(node) -> str:
    return node.namespaceURI + node.localName


def _children(element) -> list:
    return [child for child in element.childNodes if isinstance(child, minidom.Element)]


def _ancestors_and_self(element) -> list:
    """Return the element's ancestors and the element itself, outermost first."""
    return (
        [*_ancestors_and_self(element.parentNode), element]
        if isinstance(element, minidom.Element)
        else []
    )


def _inherited_values(element, name: str) -> list[str]:
    attributes = (
        ancestor.getAttributeNodeNS(XML_NAMESPACE, name)
        for ancestor in _ancestors_and_self(element)
    )
    return [attribute.value for attribute in attributes if attribute is not None]


def _language(element) -> str | None:
    return [None, *_inherited_values(element, "lang")][-1] or None


def _resolve(element, iri: str) -> str:
    for base in reversed(_inherited_values(element, "base")):
        iri = (
            iri
            if ":" in iri.partition("/")[0]
            else urljoin(base.partition("#")[0], iri)
        )
    return iri


def _property_attributes(element) -> list[tuple[str, str]]:
    reserved_namespaces = (XML_NAMESPACE, XMLNS_NAMESPACE)
    attributes = (
        attr
        for attr in element.attributes.values()
        if attr.namespaceURI not in reserved_namespaces
    )
    return [
        (_name(attr), attr.value)
        for attr in attributes
        if _name(attr) not in _SYNTAX_ATTRIBUTES
    ]


def _inner_xml(element) -> str:
    attributes = (
        item
        for ancestor in _ancestors_and_self(element)
        for item in ancestor.attributes.items()
    )
    namespaces = {
        name: quoteattr(value)
        for name, value in attributes
        if name.startswith("xmlns:")
    }
    declarations = " ".join(f"{name}={value}" for name, value in namespaces.items())
    content = "".join(child.toxml() for child in element.childNodes)
    canonical_xml = canonicalize(f"<w {declarations}>{content}</w>", with_comments=True)
    return canonical_xml.removeprefix("<w>").removesuffix("</w>")

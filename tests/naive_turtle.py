"""Slow recursive-descent TriG parser, used as a test oracle for the production reader."""

import re

from tripleframe.vocabulary import RDF, XSD

_ESCAPES = {
    "t": "\t",
    "b": "\b",
    "n": "\n",
    "r": "\r",
    "f": "\f",
    '"': '"',
    "'": "'",
    "\\": "\\",
}
_LOCAL_NAME_CHAR = r"(?:[\w:-]|%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?#@%])"
_PREFIX = r"(?:[^\W\d_](?:[\w.-]*[\w-])?)?:"
_NUMBERS = {
    "double": r"[+-]?(?:\d+\.\d*|\.\d+|\d+)[eE][+-]?\d+",
    "decimal": r"[+-]?\d*\.\d+",
    "integer": r"[+-]?\d+",
    "boolean": r"(?:true|false)(?![\w.-]*:)",
}


class MalformedTurtleError(Exception):
    """Raised on a syntax error, with the line number as its argument."""


class NaiveTurtleParser:
    def __init__(self, text: str, graphs: bool, expand: bool, spaces: bool = False):
        self.text = text.removeprefix("\ufeff")
        self.at = 0
        self.graphs = graphs
        self.expand = expand
        self.spaces = spaces
        self.rows = []
        self.prefixes = {}
        self.blanks = 0
        self.graph = (None, None)

    def read(self) -> list[tuple]:
        while not self.sees(r"\Z"):
            if keyword := self.take(r"@prefix|@base|(?i:prefix|base)(?=[\s<])"):
                prefix = self.need(_PREFIX) if keyword.lower().endswith("x") else None
                self.need("<")
                self.prefixes[prefix] = self.iri_body()
                if keyword.startswith("@"):
                    self.need(r"\.")
            elif not (self.graphs and self.block()):
                self.triples()
                self.need(r"\.")
        return self.rows

    def block(self) -> bool:
        saved_position = self.at
        saved_bnode_count = self.blanks
        keyword = self.take(r"(?i:graph)(?=[\s<\[])")
        label = (None, None)
        if self.take(r"\[\s*\]"):
            label = self.blank()
        elif keyword or not self.sees(r"[\[({]"):
            label = self.node()
        if not self.take(r"\{"):
            if keyword:
                self.fail()
            self.at, self.blanks = saved_position, saved_bnode_count
            return False
        self.graph = label
        while not self.take(r"\}"):
            self.triples()
            if not self.sees(r"\}"):
                self.need(r"\.")
        self.graph = (None, None)
        return True

    def triples(self):
        has_property_list = self.sees(r"\[(?!\s*\])")
        subject = self.value() if self.sees(r"[\[(]") else self.node()
        if not (has_property_list and self.sees(r"[.}]")):
            self.properties(subject)

    def properties(self, subject):
        while True:
            predicate = RDF + "type" if self.take(r"a(?![\w.-]*:)") else self.iri()
            self.add(subject, predicate, self.value())
            while self.take(","):
                self.add(subject, predicate, self.value())
            has_semicolon = self.sees(";")
            while self.take(";"):
                pass
            if not has_semicolon or self.sees(r"[.\]}]"):
                return

    def value(self):
        if self.take(r"\["):
            node = self.blank()
            if not self.sees(r"\]"):
                self.properties(node)
            self.need(r"\]")
            return node
        if self.take(r"\("):
            list_nodes = []
            while not self.take(r"\)"):
                list_nodes.append(self.blank())
                self.add(list_nodes[-1], RDF + "first", self.value())
            list_nodes.append((RDF + "nil", "iri"))
            for list_node, next_node in zip(list_nodes, list_nodes[1:]):
                self.add(list_node, RDF + "rest", next_node)
            return list_nodes[0]
        if quote := self.take("\"\"\"|'''|\"|'"):
            text = self.until(quote, "\r\n" if len(quote) == 1 else "", _ESCAPES)
            language = self.take("@[A-Za-z]+(-[A-Za-z0-9]+)*")
            datatype = self.iri() if not language and self.take(r"\^\^") else None
            return text, "literal", datatype, language and language[1:]
        for type_name, pattern in _NUMBERS.items():
            if lexical_form := self.take(pattern):
                return lexical_form, "literal", XSD + type_name, None
        return self.node()

    def node(self):
        if label := self.take(r"_:\w(?:[\w.-]*[\w-])?"):
            return re.sub(r"^b(\d)", r"B\1", label[2:]), "bnode"
        return self.iri(), "iri"

    def iri(self) -> str:
        if self.take("<"):
            return self.iri_body()
        name = self.need(
            rf"{_PREFIX}(?:(?!-){_LOCAL_NAME_CHAR}(?:(?:{_LOCAL_NAME_CHAR}|\.)*{_LOCAL_NAME_CHAR})?)?"
        )
        prefix = name[: name.index(":") + 1]
        namespace = self.prefixes.get(prefix, prefix) if self.expand else prefix
        return namespace + name[len(prefix) :].replace("\\", "")

    def iri_body(self) -> str:
        control_chars = "".join(map(chr, range(32 if self.spaces else 33)))
        return self.until(">", control_chars + '<"{}|^`', {})

    def until(self, delimiter: str, forbidden: str, escapes: dict) -> str:
        characters = []
        while not self.text.startswith(delimiter, self.at):
            lookahead = self.text[self.at : self.at + 10]
            if unicode_escape := re.match(
                r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}", lookahead
            ):
                characters.append(chr(int(unicode_escape[0][2:], 16)))
                self.at += unicode_escape.end()
            elif lookahead[:1] == "\\" and lookahead[1:2] in escapes:
                characters.append(escapes[lookahead[1]])
                self.at += 2
            elif not lookahead or lookahead[0] in forbidden + "\\":
                self.fail()
            else:
                characters.append(lookahead[0])
                self.at += 1
        self.at += len(delimiter)
        return "".join(characters)

    def blank(self):
        self.blanks += 1
        return f"b{self.blanks}", "bnode"

    def add(self, subject, predicate, object_term):
        text, kind, datatype, language = (*object_term, None, None)[:4]
        terms = (self.graph[0], subject[0], predicate, text, datatype, language)
        self.rows.append((*terms, self.graph[1], subject[1], kind))

    def sees(self, pattern: str) -> re.Match | None:
        self.at = (
            re.compile(r"(?:[ \t\r\n]|#[^\r\n]*)*").match(self.text, self.at).end()
        )
        return re.compile(pattern).match(self.text, self.at)

    def take(self, pattern: str) -> str | None:
        if match := self.sees(pattern):
            self.at = match.end()
        return match and match[0]

    def need(self, pattern: str) -> str:
        return self.take(pattern) or self.fail()

    def fail(self):
        raise MalformedTurtleError(1 + self.text.count("\n", 0, self.at))

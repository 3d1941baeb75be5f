"""Schema of the statement table that readers return and writers accept.

A statement has six string columns. IRIs are stored without angle brackets, blank node labels
without ``_:``, and literals without quotes or escapes, so the text alone does not identify the term
type. The three kind columns record the type, and ``source`` identifies the source file, which is
the scope of a blank node label.
"""

STATEMENT_COLUMNS = (
    "graph",
    "subject",
    "predicate",
    "object",
    "object_datatype",
    "object_lang",
)
KIND_COLUMNS = ("graph_kind", "subject_kind", "object_kind")
TERM_COLUMNS = STATEMENT_COLUMNS + KIND_COLUMNS
EXTENDED_COLUMNS = (*TERM_COLUMNS, "source")

NODE_POSITIONS = ("graph", "subject", "object")
TRIPLE_COLUMNS = ("subject", "predicate", "object")
LITERAL_COLUMNS = ("object_datatype", "object_lang")

IRI = "iri"
BLANK = "bnode"
LITERAL = "literal"


def string_schema(*names: str) -> str:
    """Return a DDL schema that declares each named column as a string."""
    return ", ".join(f"{name} string" for name in names)

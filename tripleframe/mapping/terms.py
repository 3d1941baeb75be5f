"""Compile term maps into Column expressions over a single table."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NullType,
    StructField,
    StructType,
)

from tripleframe.errors import ExportError
from tripleframe.functions.escapes import percent_encode
from tripleframe.functions.literals import LexicalForm, default_form, natural_form
from tripleframe.mapping.model import ColumnRef, TermMap
from tripleframe.model import BLANK, IRI, LITERAL

# Types whose string form never needs percent-encoding.
_IRI_SAFE_TYPES = (IntegralType, BooleanType, NullType)


class TermBuilder:
    """Builds term expressions from a table's columns, resolving names case-insensitively.

    An unknown column resolves to null. With a ``prefix``, columns are expected under the aliases
    assigned by :meth:`projection`, which disambiguates the two sides of a join.
    """

    def __init__(
        self, schema: StructType, natural_literals: bool = False, prefix: str = ""
    ):
        self._form = natural_form if natural_literals else default_form
        self._prefix = prefix
        self._fields: dict[str, list[StructField]] = defaultdict(list)
        for field in schema:
            self._fields[field.name.upper()].append(field)

    def source_column(self, name: str | None) -> Column:
        """Return a column by its original, unprefixed name."""
        field = self._field(name)
        return lit(None) if field is None else _quoted_column(field.name)

    def data_type(self, name: str | None) -> DataType:
        field = self._field(name)
        return NullType() if field is None else field.dataType

    def projection(self, term_maps: Iterable[TermMap]) -> list[Column]:
        """Return the columns referenced by the term maps, aliased with the prefix."""
        fields = (
            self._field(name) for term_map in term_maps for name in term_map.columns
        )
        names = dict.fromkeys(field.name for field in fields if field is not None)
        return [_quoted_column(name).alias(self._prefix + name) for name in names]

    def term(self, term_map: TermMap) -> LexicalForm:
        """Return the term's text and datatype. The text is null if any input column is null."""
        if not term_map.columns:
            text = lit("".join(term_map.parts))
            datatype = None
        elif term_map.is_template:
            text = concat(*self._filled(term_map))
            datatype = None
        else:
            text, datatype = self._value(term_map.columns[0])
        if term_map.kind == BLANK:
            # Derive the label from the value so it is deterministic across tasks, retries and runs.
            text = concat(lit("v"), F.hex(text))
        if term_map.kind != LITERAL or term_map.language is not None:
            return LexicalForm(text)
        return LexicalForm(text, term_map.datatype or datatype)

    def _filled(self, template: TermMap) -> Iterable[Column]:
        for part in filter(None, template.parts):
            if not isinstance(part, ColumnRef):
                yield lit(part)
            elif template.kind != IRI or isinstance(
                self.data_type(part.column), _IRI_SAFE_TYPES
            ):
                yield self._value(part.column).text
            else:
                yield percent_encode(self._value(part.column).text)

    def _value(self, name: str) -> LexicalForm:
        field = self._field(name)
        if field is None:
            return LexicalForm(lit(None).cast("string"))
        return self._form(_quoted_column(self._prefix + field.name), field.dataType)

    def _field(self, name: str | None) -> StructField | None:
        fields = self._fields.get(name, [])
        if len(fields) > 1:
            raise ExportError(
                f"The mapping's column {name} matches several columns of its table"
            )
        return fields[0] if fields else None


def _quoted_column(name: str) -> Column:
    return col("`{}`".format(name.replace("`", "``")))

"""Convert SQL values to RDF literals, with a lexical form and datatype for each column type."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    lit,
    regexp_replace,
    replace,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripleframe.functions.numbers import canonical_double, format_six_decimals
from tripleframe.vocabulary import XSD


class LexicalForm(NamedTuple):
    text: Column
    datatype: str | None = None


def default_form(value: Column, data_type: DataType) -> LexicalForm:
    """Convert booleans, integers up to 32 bits and floats to typed literals, the rest to strings.

    Floats are formatted with six decimal places, binary values as hex and nested values as JSON.
    """
    match data_type:
        case BooleanType():
            return LexicalForm(value.cast("string"), XSD + "boolean")
        case ByteType() | ShortType() | IntegerType():
            return LexicalForm(value.cast("string"), XSD + "integer")
        case FloatType() | DoubleType():
            return LexicalForm(
                format_six_decimals(value.cast("double")), XSD + "double"
            )
        case BinaryType():
            return LexicalForm(F.hex(value))
        case ArrayType() | MapType() | StructType():
            return LexicalForm(to_json(value, {"ignoreNullFields": "true"}))
    return LexicalForm(value.cast("string"))


def natural_form(value: Column, data_type: DataType) -> LexicalForm:
    """Apply R2RML's natural mapping, producing canonical XSD forms that round-trip exactly."""
    match data_type:
        case LongType():
            return LexicalForm(value.cast("string"), XSD + "integer")
        case DecimalType(scale=0):
            return LexicalForm(concat(value.cast("string"), lit(".0")), XSD + "decimal")
        case DecimalType():
            trimmed = regexp_replace(value.cast("string"), r"(\.\d+?)0+\z", "$1")
            return LexicalForm(trimmed, XSD + "decimal")
        case FloatType() | DoubleType():
            return LexicalForm(canonical_double(value.cast("double")), XSD + "double")
        case DateType():
            return LexicalForm(value.cast("string"), XSD + "date")
        case TimestampNTZType():
            return LexicalForm(_format_datetime(value), XSD + "dateTime")
        case TimestampType():
            with_offset = concat(_format_datetime(value), date_format(value, "XXX"))
            return LexicalForm(with_offset, XSD + "dateTime")
        case BinaryType():
            return LexicalForm(F.hex(value), XSD + "hexBinary")
    return default_form(value, data_type)


def _format_datetime(value: Column) -> Column:
    return replace(value.cast("string"), lit(" "), lit("T"))

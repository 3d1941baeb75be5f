"""Exact decimal formatting for doubles.

The JVM formats a double from its decimal string instead of its exact binary value, and that string
is not always the shortest, so neither ``format_string`` nor a cast produces these formats.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    call_function,
    ceil,
    concat,
    concat_ws,
    element_at,
    floor,
    format_string,
    instr,
    isnan,
    lit,
    log2,
    lpad,
    ltrim,
    reflect,
    regexp_instr,
    regexp_replace,
    replace,
    reverse,
    rint,
    signum,
    transform,
    when,
)

# Jackson is bundled with Spark and prints the shortest representation on every Java version.
_SHORTEST_PRINTER = "com.fasterxml.jackson.core.io.NumberOutput"

_MILLION = 1_000_000
_LIMB_BASE = 1_000_000_000
_BITS_PER_STEP = 29


def format_six_decimals(value: Column) -> Column:
    """Format to six decimal places like C's ``%f``: exact, rounded half to even, no exponent."""
    magnitude = F.abs(value)
    millionths = _round_to_millionths(_mod_power_of_two(magnitude, 1.0))
    integer_part = floor(magnitude) + (millionths == _MILLION).cast("long")
    digits = when(
        magnitude < 2.0**63,
        concat(integer_part, lit("."), lpad(millionths % _MILLION, 6, "0")),
    )
    digits = digits.when(magnitude == float("inf"), "inf")
    digits = digits.otherwise(concat(_large_double_digits(magnitude), lit(".000000")))
    return when(isnan(value), "nan").when(
        value.isNotNull(), concat(_sign(value), digits)
    )


def canonical_double(value: Column) -> Column:
    """Return the XSD canonical form with the fewest digits that round-trip, e.g. ``1.5E3``."""
    shortest = reflect(lit(_SHORTEST_PRINTER), lit("toString"), F.abs(value), lit(True))
    # Jackson always prints at least two digits, but one is enough for the smallest subnormals.
    one_digit = replace(format_string("%.0E", F.abs(value)), lit("E"), lit(".0E"))
    use_one_digit = (F.abs(value) < sys.float_info.min) & (
        one_digit.cast("double") == F.abs(value)
    )
    digits = (
        when(value == 0, "0.0E0")
        .when(F.abs(value) == float("inf"), "INF")
        .when(use_one_digit, one_digit)
        .otherwise(transform(array(shortest), _to_scientific)[0])
    )
    return when(isnan(value), "NaN").when(
        value.isNotNull(), concat(_sign(value), digits)
    )


def _sign(value: Column) -> Column:
    # Negative zero compares equal to zero, so check the sign of its reciprocal instead.
    return when(
        when(value == 0, F.pow(value, -1.0)).otherwise(value) < 0, "-"
    ).otherwise("")


def _to_scientific(text: Column) -> Column:
    """Convert Java's output for mid-range values (``1500.0``, ``0.002``) to scientific notation."""
    digits = replace(text, lit("."))
    exponent = instr(text, ".") - 1 - regexp_instr(digits, lit("[1-9]"))
    mantissa = regexp_replace(concat(digits, lit("0")), r"\A0*(\d)(\d+?)0*\z", "$1.$2")
    return when(text.contains("E"), text).otherwise(concat_ws("E", mantissa, exponent))


def _round_to_millionths(fraction: Column) -> Column:
    """Round ``fraction`` times one million, correcting for floating-point error in the product.

    The error only matters when the product is an exact tie. The high and low parts of the fraction
    each multiply exactly, which shows whether the true product is above or below the tie.
    """
    product = fraction * _MILLION
    low = _mod_power_of_two(fraction, 2.0**-37)
    error = ((fraction - low) * _MILLION - product) + low * _MILLION
    correction = when(product - floor(product) == 0.5, signum(error) / 4).otherwise(0.0)
    return rint(product + correction).cast("long")


def _mod_power_of_two(size: Column, modulus: float) -> Column:
    """Compute ``size % modulus`` exactly for a power of two, much faster than the JVM's ``%``."""
    return size - floor(size * (1 / modulus)) * modulus


def _large_double_digits(size: Column) -> Column:
    """Return all decimal digits of a double that overflows a long.

    Scales the leading bits by powers of two using arbitrary-precision multiplication.
    """
    steps = ceil((log2(size) - 61) / _BITS_PER_STEP).cast("int")
    shift = floor(log2(size)).cast("int") - 60
    leading_bits = (size / F.pow(lit(2.0), shift)).cast("long")
    remaining_shift = shift - (steps - 1) * _BITS_PER_STEP
    factors = concat(
        array(lit(1), F.pow(lit(2.0), remaining_shift).cast("int")),
        array_repeat(lit(2**_BITS_PER_STEP), steps - 1),
    )
    limbs = aggregate(factors, array(leading_bits), _multiply_limbs)
    padded = transform(reverse(limbs), lambda limb: format_string("%09d", limb))
    return ltrim(array_join(padded, ""), lit("0"))


def _multiply_limbs(limbs: Column, factor: Column) -> Column:
    """Multiply a number stored as little-endian base-10^9 limbs. The last limb holds the carry."""

    def multiply_limb(acc: Column, limb: Column) -> Column:
        total = limb * factor + element_at(acc, -1)
        carry = call_function("div", total, lit(_LIMB_BASE))
        return concat(
            F.slice(acc, 1, F.size(acc) - 1), array(total % _LIMB_BASE, carry)
        )

    return aggregate(limbs, array(lit(0).cast("long")), multiply_limb)

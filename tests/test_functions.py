import math
import random
import struct
import sys
from datetime import date, datetime
from decimal import Decimal
from urllib.parse import quote

import pytest
from pyspark.sql.functions import col

from tests.support import settings
from tripleframe.functions import xsd
from tripleframe.functions.escapes import percent_encode
from tripleframe.functions.numbers import canonical_double, format_six_decimals
from tripleframe.functions.terms import fingerprint


def apply_column_function(spark, function, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def finite_doubles():
    rng = random.Random(7)
    edge_cases = [
        0.0,
        5e-324,
        1e-7,
        5e-7,
        2.5e-6,
        0.0078125,
        0.0234375,
        0.9999995,
        0.9999999,
        1e7,
        2e23,
    ]
    edge_cases += [
        123456789012.125,
        2.0**53,
        1e23,
        sys.float_info.min,
        sys.float_info.max,
    ]
    powers = [2.0**exponent for exponent in range(60, 1024, 7)] + [
        2.0**63,
        2.0**89,
        2.0**90,
    ]
    near_powers = [
        math.nextafter(power, direction)
        for power in powers
        for direction in (0, math.inf)
    ]
    near_ties = [(rng.randrange(10**9) + 0.5) / 1e6 for _ in range(2_000)]
    near_ties += [(number + 0.5) / 1e6 for number in range(500)]
    typical_values = [rng.uniform(0, 10 ** rng.randrange(20)) for _ in range(2_000)]
    random_bit_values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(500)]
    values = (
        edge_cases
        + powers
        + near_powers
        + near_ties
        + typical_values
        + random_bit_values
    )
    return [
        sign * value for value in values if math.isfinite(value) for sign in (1, -1)
    ]


def test_format_six_decimals_matches_printf(spark):
    values = [*finite_doubles(), math.nan, math.inf, -math.inf]
    expected = [f"{value:f}" for value in values]
    assert apply_column_function(
        spark, format_six_decimals, [*values, None], "double"
    ) == [*expected, None]


def test_canonical_double_round_trips_with_fewest_digits(spark):
    values = finite_doubles()
    for value, text in zip(
        values, apply_column_function(spark, canonical_double, values, "double")
    ):
        assert Decimal(text) == Decimal(repr(value)), text


def test_canonical_double_format(spark):
    values = [
        1500.0,
        -2e-6,
        0.0,
        -0.0,
        1.0,
        100.25,
        5e-324,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    expected = ["1.5E3", "-2.0E-6", "0.0E0", "-0.0E0", "1.0E0", "1.0025E2", "5.0E-324"]
    assert apply_column_function(spark, canonical_double, values, "double") == [
        *expected,
        "NaN",
        "INF",
        "-INF",
        None,
    ]


def test_percent_encode_preserves_only_unreserved_characters(spark):
    inputs = ["".join(map(chr, range(0xA0))), "", "plain", "\ufffe\U0001fffe\U000f0000"]
    assert apply_column_function(
        spark, percent_encode, [*inputs, "é ヴ*🌍", None], "string"
    ) == [
        *(quote(text, safe="") for text in inputs),
        "é%20ヴ%2A🌍",
        None,
    ]


@pytest.mark.parametrize(
    ("cast", "fitting", "misfits"),
    [
        (
            xsd.as_integer,
            {"+17": 17, "-007": -7},
            ["", " 4", "4\n", "1.0", "٣", str(2**63)],
        ),
        (
            xsd.as_decimal,
            {"1.": Decimal(1), "-.00000000005": Decimal("-1e-10")},
            [".", "1e3", "1" * 29, "1" * 500],
        ),
        (
            xsd.as_double,
            {"1.E3": 1e3, "-INF": -math.inf},
            ["inf", "nan", "1d", "0x1p3", "1,5"],
        ),
        (xsd.as_boolean, {"1": True, "false": False}, ["TRUE", "yes", " true"]),
        (
            xsd.as_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "0000-01-01", "2024-2-9"],
        ),
        (
            xsd.as_timestamp,
            {
                "2025-03-30T02:30:00": datetime(2025, 3, 30, 2, 30),
                "2024-01-01T00:00:00.1234569Z": datetime(2024, 1, 1, 0, 0, 0, 123456),
                "2024-01-01T00:00:00+14:00": datetime(2023, 12, 31, 10),
                "2024-01-01T00:00:00-00:30": datetime(2024, 1, 1, 0, 30),
            },
            [
                "2024-01-01T24:00:00",
                "2024-01-01T00:00:00+14:01",
                "2024-02-30T00:00:00",
                "2024-01-01",
            ],
        ),
    ],
)
def test_casts_accept_only_xsd_lexical_forms_regardless_of_time_zone(
    spark, cast, fitting, misfits
):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        values = apply_column_function(spark, cast, [*fitting, *misfits], "string")
    assert values == [*fitting.values(), *[None] * len(misfits)]


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a b", "c"),
        ("a", "b c"),
        ("-", None),
    ]
    df = spark.createDataFrame(rows * 2, "x string, y string")
    assert df.select(fingerprint("x", "y")).distinct().count() == len(rows)

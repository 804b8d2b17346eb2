"""Tests for the lenient parsers, using synthetic malformed values."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from shelfmill.functions import parsing, text
from shelfmill.operators.frames import create_literal_df
from tests.support import configured, collect_tuples

WHITESPACE_CHARS = "".join(map(chr, range(0x21)))
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "N/A",
    "NaN",
    "Infinity",
    "12,50",
    "$1",
    "3 pcs",
    "1 2",
    "1.2.3",
]
INVALID_NUMBERS += [
    "-",
    ".",
    "+-1",
    "1d",
    "0x10",
    "1_0",
    "١٢",
    "１２",
    "1\u00a0",
    "1\x7f",
]

CASES = {
    parsing.whole_number: {
        "9": 9,
        "9.6": 9,
        "-9.6": -9,
        "9.": 9,
        "-.5": 0,
        "\t+007\x00": 7,
        "2147483647.9": 2147483647,
        "-2147483648": -2147483648,
        **dict.fromkeys(["2147483648", "1e3", *INVALID_NUMBERS]),
    },
    parsing.amount: {
        "12.505": Decimal("12.51"),
        "-12.505": Decimal("-12.51"),
        "-0.004": Decimal("0.00"),
        " 12.5\n": Decimal("12.50"),
        "1.25E+01": Decimal("12.50"),
        "1250.000e-0002": Decimal("12.50"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            ["9999999999999999.995", "1e99", "1e-999999999", *INVALID_NUMBERS]
        ),
    },
    parsing.real_number: {
        "1.5": 1.5,
        " -.5e1 ": -5.0,
        **dict.fromkeys(["1e999", "medium", *INVALID_NUMBERS]),
    },
    parsing.strict_date: {
        " 2020-02-29\t": date(2020, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [None, "", "2021-02-29", "2021-1-2", "2021-01-02 00:00:00", "20210102"]
        ),
    },
    parsing.loose_date: {
        "2021": date(2021, 1, 1),
        "2021-3": date(2021, 3, 1),
        "2021-1-2": date(2021, 1, 2),
        "2021-01-02 23:59:59": date(2021, 1, 2),
        "2021-01-02T23:00:00.000-08:00": date(2021, 1, 2),
        **dict.fromkeys(
            [None, "", "20210102", "02/01/2021", "2021-13-01", "2021-01 x", "+2021"]
        ),
    },
    text.trimmed: {
        " \ta  b\r\n": "a  b",
        "a\u00a0": "a\u00a0",
        "null": "null",
        **dict.fromkeys([None, "", WHITESPACE_CHARS]),
    },
    text.ascii_lower: {"AbÄİz": "abÄİz"},
}
CASES[parsing.bulk_amount] = CASES[parsing.amount]


def parse_values(spark, parser, values) -> dict:
    # Repartition so that Spark does not evaluate the expression during query planning.
    df = create_literal_df(
        spark, [(value,) for value in values], "value string"
    ).repartition(2)
    return dict(collect_tuples(df.selectExpr("value", parser("value"))))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_parser_accepts_only_supported_formats(spark, reader, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_values(spark, reader, CASES[reader]) == CASES[reader]


def reference_amount(value: str) -> Decimal | None:
    value = value.strip(WHITESPACE_CHARS)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value, re.ASCII):
        return None
    if abs(Decimal(value)) >= Decimal("9999999999999999.995"):
        return None
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize("reader", [parsing.amount, parsing.bulk_amount])
def test_amount_parser_matches_python_reference_on_fuzzed_input(spark, reader):
    rng = random.Random(1)
    alphabet = "11557799..+-eE \t٣"
    fuzzed_inputs = {
        "".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(20_000)
    }
    values = [
        value for value in fuzzed_inputs if not re.search(r"[eE][+-]?\d{4}", value)
    ]
    assert parse_values(spark, reader, values) == {
        v: reference_amount(v) for v in values
    }


def test_date_from_parts_never_rolls_over(spark):
    cases = {
        (1990, 1, 9): date(1990, 1, 9),
        (2000, 2, 29): date(2000, 2, 29),
        (1000, 1, 1): date(1000, 1, 1),
        **dict.fromkeys(
            [(1900, 2, 29), (1990, 4, 31), (1990, 13, 1), (1990, 1, 0), (1990, -1, 1)]
        ),
        **dict.fromkeys([(999, 1, 1), (10000, 1, 1), (None, 1, 1), (1990, 1, 101)]),
    }
    df = create_literal_df(spark, cases, "y int, m int, d int")
    actual = collect_tuples(df.selectExpr("*", parsing.date_from_parts("y", "m", "d")))
    assert {row[:3]: row[3] for row in actual} == cases

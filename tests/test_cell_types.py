"""Test string validation and casting for each declared type."""

import math
import random
from decimal import Decimal

import pytest

from feedgate.functions.cell_types import DOUBLE, resolve_cell_type
from tests.support import evaluate, settings

# Maps each type declaration to its valid inputs (with expected values) and its invalid inputs.
RULES = {
    ("int",): (
        {
            "5": 5,
            "+5": 5,
            "-0": 0,
            "007": 7,
            "2147483647": 2**31 - 1,
            "-2147483648": -(2**31),
            "0" * 30 + "1": 1,
        },
        ["", " 5", "5 ", "5\n", "5.0", "1e3", "+", "2147483648", "1,000", "\u0663"],
    ),
    ("long",): (
        {"2147483648": 2**31, "-9223372036854775808": -(2**63)},
        ["9223372036854775808", "1L", " 1"],
    ),
    ("double",): (
        {
            "1.": 1.0,
            ".5": 0.5,
            "2E-3": 0.002,
            "1d": 1.0,
            "1F": 1.0,
            "0x1.8p1": 3.0,
            "\t1.5 \n": 1.5,
        }
        | {"1e400": math.inf, "-Infinity": -math.inf},
        [
            "",
            ".",
            "1e",
            "1,0",
            "nan",
            "inf",
            "INFINITY",
            "NaNd",
            "0x10",
            "1\u00a0",
            "- 1",
        ],
    ),
    ("decimal", "13,0"): (
        {
            "2.5": 3,
            "-2.5": -3,
            "1e3": 1000,
            " 7 ": 7,
            "9999999999999": 10**13 - 1,
            "0e50": 0,
            "1e-999999999": 0,
        }
        | dict.fromkeys(
            ["9999999999999.5", "1e20", "1e999999999", "NaN", "Infinity", "1d", "0x1p3"]
        ),
        ["", "1,5", "ten"],
    ),
    ("decimal", "4,2", True): (
        {"1.005": Decimal("1.01"), "99.99": Decimal("99.99"), "1e1": 10},
        ["99.995", "100", "NaN", "1d", ""],
    ),
    ("boolean",): (
        {"true": True, "FALSE": False, "tRuE": True},
        ["", " true", "true\n", "t", "yes", "1"],
    ),
    ("date", "yyyy-MM-dd"): (
        {
            text: text
            for text in [
                "2020-01-02",
                "2020-13-45",
                "20-1-2x",
                " 2020-\t1- 2",
                "2020--1-2",
            ]
        },
        ["", "2020/01/02", "2020-01", "+2020-01-02", "2020 -01-02", "\n2020-01-02"],
    ),
    ("date", "yyyy-MM-dd", True): (
        {text: text for text in ["2020-02-29", "0001-01-01", "1582-10-10"]},
        [
            "2021-02-29",
            "0000-01-01",
            "2020-1-02",
            "2020-01-00",
            "2020-01-02 ",
            "2020-01-02\n",
        ],
    ),
    ("timestamp", "mm:ss"): (
        {"75:10": "75:10", "1:2:3": "1:2:3"},
        ["75", "75:", "75.10"],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("declaration", RULES, ids=str)
def test_validates_and_casts_strings(spark, declaration, ansi):
    cell_type, (valid, invalid) = resolve_cell_type(*declaration), RULES[declaration]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            spark,
            f"struct({cell_type.fits('cell')}, {cell_type.value_if_fits('cell')})",
            [*valid, *invalid],
        )
    assert actual == {
        text: (True, value) for text, value in valid.items()
    } | dict.fromkeys(invalid, (False, None))


def test_double_accepts_nan_with_any_sign(spark):
    values = evaluate(spark, DOUBLE.value_if_fits("cell"), ["NaN", "+NaN", " -NaN "])
    assert all(math.isnan(value) for value in values.values())


def test_doubles_are_formatted_in_shortest_form(spark):
    expected = {
        "1": "1.0",
        "12.50": "12.5",
        "1e7": "1.0E7",
        "0.0005": "5.0E-4",
        "2e23": "2.0E23",
        "1e400": "Infinity",
    }
    assert evaluate(spark, DOUBLE.canonical_text("cell"), expected) == expected


def test_formatted_doubles_round_trip_exactly(spark):
    rng = random.Random(0)
    texts = [
        repr(rng.uniform(-10, 10) * 10.0 ** rng.randint(-300, 300)) for _ in range(500)
    ]
    for text, formatted in evaluate(
        spark, DOUBLE.canonical_text("cell"), texts
    ).items():
        assert float(formatted) == float(text)


@pytest.mark.parametrize(
    "declaration",
    [
        ("decimal", "13"),
        ("decimal", "2,3"),
        ("decimal", "39,0"),
        ("date", "dd 'of"),
        ("date", "qq"),
    ],
)
def test_rejects_invalid_formats(declaration):
    with pytest.raises(ValueError, match=declaration[1]):
        resolve_cell_type(*declaration)

"""Timestamp parsing: time zones, field rollover and strict mode."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from feedgate.functions.registry import register_functions
from feedgate.functions.times import TimePattern
from tests.support import evaluate, make_df, settings

MILLIS_PATTERN = TimePattern("yyyy-MM-dd HH:mm:ss.SSS")
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_millis_with_rollover(
    year, month, day, hours=0, minutes=0, seconds=0, millis=0
):
    normalized_year, month_index = divmod(year * 12 + month - 1, 12)
    offset_in_month = timedelta(
        days=day - 1, hours=hours, minutes=minutes, seconds=seconds, milliseconds=millis
    )
    return (
        datetime(normalized_year, month_index + 1, 1, tzinfo=UTC)
        + offset_in_month
        - EPOCH
    ) // timedelta(milliseconds=1)


@pytest.mark.parametrize("field", ["zzz", "ZZZ"])
def test_time_zones_parse_to_offset_or_null(spark, field):
    offsets = {
        "UTC": 0,
        "gmt": 0,
        "EST": -300,
        "edt": -240,
        "NST": -210,
        "PSTfoo": -480,
        " \tCST": -360,
    }
    offsets |= {
        "-0500": -300,
        "-0030": -30,
        "+2359": 1439,
        "-050000": -300,
        "GMT+5:30": 330,
        "GMT-05:00": -300,
    }
    offsets |= dict.fromkeys(
        [
            "",
            "Z",
            "XYZ",
            "-05:00",
            "-05",
            "+2400",
            "-0060",
            "GMT+5",
            "GMT-0500",
            "GMT+24:00",
        ]
    )
    expected = {f"12:00 {zone}": offset for zone, offset in offsets.items()}
    assert (
        evaluate(spark, TimePattern(f"HH:mm {field}").offset_minutes("cell"), expected)
        == expected
    )


def test_out_of_range_fields_roll_over(spark):
    rng = random.Random(0)
    ranges = [
        (1700, 9000),
        (-30, 30),
        (-400, 400),
        (-50, 99),
        (0, 99),
        (0, 99),
        (0, 999_999),
    ]
    samples = [[rng.randint(*bounds) for bounds in ranges] for _ in range(300)]
    expected = {
        "{}-{}-{} {}:{}:{}.{}".format(*fields): epoch_millis_with_rollover(*fields)
        for fields in samples
    }
    expected["2020-06-31 00:00:00.5 or so"] = epoch_millis_with_rollover(
        2020, 7, 1, millis=5
    )
    expected["2020-02-29 23:59:59.999"] = epoch_millis_with_rollover(
        2020, 3, 1, millis=-1
    )
    assert evaluate(spark, MILLIS_PATTERN.lenient_millis("cell"), expected) == expected


def test_unparseable_and_out_of_bounds_timestamps_are_null(spark):
    inputs = [
        None,
        "",
        "2020-06-01",
        "1599-12-31 23:59:59.999",
        "9999-12-32 00:00:00.000",
    ]
    inputs += [
        "2020-06-01 00:00:00.1234567890",
        "999999999-999999999-999999999 999999999:0:0.0",
    ]
    assert evaluate(
        spark, MILLIS_PATTERN.lenient_millis("cell"), inputs
    ) == dict.fromkeys(inputs)


def test_strict_parsing_applies_offset_and_ignores_session_time_zone(spark):
    expected = {
        "2020-06-01 12:00:00 -0330": epoch_millis_with_rollover(2020, 6, 1, 15, 30),
        "2020-06-01 12:00:00 EST": None,
    }
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert (
            evaluate(
                spark,
                TimePattern("yyyy-MM-dd HH:mm:ss ZZZ").strict_millis("cell"),
                expected,
            )
            == expected
        )


def test_patterns_support_adjacent_fields_and_quoted_literals(spark):
    expected = {
        "20200631T05": epoch_millis_with_rollover(2020, 7, 1, 5),
        "202006T05": None,
        "20200601 05": None,
    }
    assert (
        evaluate(spark, TimePattern("yyyyMMdd'T'HH").lenient_millis("cell"), expected)
        == expected
    )


# Pattern -> input text -> (parsed timestamp fields or None on a mismatch, whether the text matches strictly).
TEXT_DATE_EXAMPLES = {
    "EEE dd-MMM-yyyy": {
        "Mon 15-Jun-2020": ((2020, 6, 15), True),
        "Tue 15-Jun-2020": ((2020, 6, 15), False),
        "MONDAY 15-JUNE-2020": ((2020, 6, 15), False),
        "Wed 31-jun-2020": ((2020, 7, 1), False),
        "Mon 15-Foo-2020": (None, False),
        "Mon 15-06-2020": (None, False),
    },
    "dd/MM/yy hh:mm a": {
        "15/06/20 12:05 AM": ((2020, 6, 15, 0, 5), True),
        "31/12/39 12:05 PM": ((2039, 12, 31, 12, 5), True),
        "01/01/40 01:05 pm": ((1940, 1, 1, 13, 5), False),
        "15/06/1820 11:00 PM": ((1820, 6, 15, 23), False),
        "29/02/21 01:00 AM": ((2021, 3, 1, 1), False),
        "15/06/20 12:05": (None, False),
    },
    "yyyy-MM-dd'T'HH:mm:ssXXX": {
        "2020-06-15T10:00:00Z": ((2020, 6, 15, 10), True),
        "2020-06-15T10:00:00-05:30": ((2020, 6, 15, 15, 30), True),
        "2020-06-15T10:00:00-0530": (None, False),
    },
    "MMMM d, yyyy H 'o''clock' X": {
        "September 3, 2020 7 o'clock +02": ((2020, 9, 3, 5), True),
        "May 03, 2020 17 o'clock Z": ((2020, 5, 3, 17), False),
    },
    "HH:mm:ss.SSSSSS": {
        "00:00:01.234567": ((1970, 1, 1, 0, 0, 1, 234), True),
        "00:00:01x234567": (None, False),
    },
}
TEXT_DATE_CASES = [
    (pattern, text, *expected)
    for pattern, examples in TEXT_DATE_EXAMPLES.items()
    for text, expected in examples.items()
]


@pytest.mark.parametrize("pattern", TEXT_DATE_EXAMPLES)
def test_parses_day_and_month_names_am_pm_two_digit_years_and_iso_offsets(
    spark, pattern
):
    time_pattern = TimePattern(pattern)
    parse_expr = f"({time_pattern.fits('cell')}, {time_pattern.lenient_millis('cell')}, {time_pattern.is_strict('cell')})"
    expected = {
        text: (
            fields is not None,
            fields and epoch_millis_with_rollover(*fields),
            is_strict,
        )
        for text, (fields, is_strict) in TEXT_DATE_EXAMPLES[pattern].items()
    }
    assert evaluate(spark, parse_expr, expected) == expected


def test_read_time_sql_function_supports_per_row_patterns(spark):
    register_functions(spark)
    df = make_df(
        spark,
        [case[:2] for case in TEXT_DATE_CASES] + [(None, "1"), ("d", None)],
        "pattern STRING, cell STRING",
    )
    actual = [
        millis
        for (millis,) in df.selectExpr(
            "unix_millis(read_time(cell, pattern))"
        ).collect()
    ]
    assert actual == [
        fields and epoch_millis_with_rollover(*fields)
        for _, _, fields, _ in TEXT_DATE_CASES
    ] + [None, None]
    with pytest.raises(Exception, match="unsupported qq"):
        spark.sql("SELECT read_time('1', 'qq')").collect()


def test_extended_time_zone_names_are_opt_in(spark):
    offsets = {
        "CET": 60,
        "cest": 120,
        "Eastern Daylight Time": -240,
        "CENTRAL EUROPEAN SUMMER TIME": 120,
    }
    offsets |= {"central standard time": -360} | dict.fromkeys(
        ["Z", "XYZ", "Europe/Paris", "Pacific/Auckland"]
    )
    expected = {f"12:00 {zone}": offset for zone, offset in offsets.items()}
    assert (
        evaluate(
            spark,
            TimePattern("HH:mm z", wide_zones=True).offset_minutes("cell"),
            expected,
        )
        == expected
    )
    assert evaluate(
        spark, TimePattern("HH:mm z").offset_minutes("cell"), expected
    ) == dict.fromkeys(expected)

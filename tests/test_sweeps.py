"""Compare cross-partition running aggregates, and the operators built on them, with brute-force results."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedgate.operators import intervals
from feedgate.operators.as_of import as_of_join
from feedgate.operators.outliers import quartile_fences
from feedgate.operators.running import OrderedGroups, running_min, running_sum
from tests.support import to_multiset, make_df

INTERVAL_SCHEMA = "track STRING, low DOUBLE, high DOUBLE"


def generate_intervals(seed, count, max_length):
    rng = random.Random(seed)
    starts = [(rng.choice("AAAABC"), rng.randint(-100, 200)) for _ in range(count)]
    return [
        (track, float(low), float(low + rng.randint(1, max_length)))
        for track, low in starts
    ]


def get_covered_miles(interval_rows):
    return {
        (track, mile)
        for track, low, high in interval_rows
        for mile in range(int(low), int(high))
    }


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_running_aggregates_match_window_functions(spark, many_tasks, hot_key):
    key_expr = f"IF(id % 2 = 0, {hot_key}, id % 15) AS key"
    input_df = spark.range(600).selectExpr(
        key_expr, "id", "nullif(id * 37 % 11, 3) AS value"
    )
    groups = OrderedGroups.of(input_df, ["key"], ["id"])
    result_df = groups.around(
        {"before": running_sum("value")}, {"after": running_min("value")}
    ).rows
    window = Window.partitionBy("key").orderBy("id")
    expected_df = input_df.select(
        "*",
        F.zeroifnull(
            F.sum("value").over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        F.min("value").over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert (
        result_df.where(f"key <=> {hot_key}").select("_slice").distinct().count() >= 4
    )
    assert to_multiset(result_df.drop("_slice")) == to_multiset(expected_df)


def test_as_of_join_matches_latest_change_at_or_before_event_time(spark, many_tasks):
    rng = random.Random(0)
    events = [
        (rng.choice("AAABCD"), rng.randint(0, 99), rng.choice([1, None]))
        for _ in range(300)
    ]
    changes = [
        (rng.choice("AAABC"), rng.randint(9, 40), rng.choice("xyz")) for _ in range(80)
    ]

    def get_status_as_of(key, event_time):
        return max(
            (
                (change_time, status)
                for change_key, change_time, status in changes
                if change_key == key and change_time <= event_time
            ),
            default=[None],
        )[-1]

    common_schema = "key STRING, at INT"
    join_inputs = make_df(spark, events, f"{common_schema}, item INT"), make_df(
        spark, changes, f"{common_schema}, status STRING"
    )
    expected = {
        (key, event_time, item, get_status_as_of(key, event_time))
        for key, event_time, item in events
    }
    assert to_multiset(as_of_join(*join_inputs, ["key"], "at")) == to_multiset(expected)


def test_merges_overlapping_and_adjacent_intervals(spark, many_tasks):
    interval_rows = generate_intervals(0, 150, 4) * 2 + [("A", 0.0, 120.0)]
    covered_miles = get_covered_miles(interval_rows)

    def find_merged_start(track, low):
        while (track, low - 1) in covered_miles:
            low -= 1
        return low

    expected = {
        (track, low, high, find_merged_start(track, low))
        for track, low, high in interval_rows
    }
    assert to_multiset(
        intervals.label_merged_intervals(
            make_df(spark, interval_rows, INTERVAL_SCHEMA), ["track"]
        )
    ) == to_multiset(expected)


def test_covered_length_counts_overlaps_once(spark, many_tasks):
    query_intervals = generate_intervals(1, 100, 60) * 2 + [("D", 0.0, 5.0)]
    covering_intervals = generate_intervals(2, 120, 6) * 2
    covered_miles = get_covered_miles(covering_intervals)
    expected = {
        (*interval, float(len(get_covered_miles([interval]) & covered_miles)))
        for interval in query_intervals
    }
    result_df = intervals.covered_length(
        *(
            make_df(spark, rows, INTERVAL_SCHEMA)
            for rows in (query_intervals, covering_intervals)
        ),
        ["track"],
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_covered_length_keeps_precision_with_very_long_interval(spark):
    query_df = make_df(spark, [("A", 0.1, 0.4), ("A", 5.0, 6.0)], INTERVAL_SCHEMA)
    covering_df = make_df(spark, [("A", -1e300, 0.2), ("A", 0.3, 1.0)], INTERVAL_SCHEMA)
    assert to_multiset(
        intervals.covered_length(query_df, covering_df, ["track"]).select("covered")
    ) == to_multiset([(0.2,), (0.0,)])


def test_outlier_fences_use_exact_quartiles(spark, many_tasks):
    rng = random.Random(0)
    values = {
        size: sorted(float(rng.randint(0, 99)) for _ in range(size))
        for size in (7, 8, 9, 10, 11, 500)
    }
    input_df = make_df(
        spark,
        [(size, value) for size in values for value in values[size]],
        "size INT, value DOUBLE",
    )

    def compute_expected_fences(size):
        q1, q3 = (
            values[size][math.ceil(size * quantile) - 1] for quantile in (0.25, 0.75)
        )
        return size, q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)

    result_df = quartile_fences(input_df, "size", "value", reach=3.0, min_count=8)
    assert to_multiset(result_df) == to_multiset(
        compute_expected_fences(size) for size in values if size >= 8
    )

"""Tests that broadcast and shuffle joins return the same rows, and that salting mitigates key skew."""

import re

import pytest
from pyspark.sql import functions as F

from feedgate.operators import joins
from feedgate.runtime import get_target_parallelism, holding
from tests.support import to_multiset, make_df, physical_plan, settings


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some keys are null."""
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id % 700 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(spark, skewed, how, either_join):
    lookup_df = spark.range(400).selectExpr("id % 350 AS key", "id AS value")
    joined_df = joins.lookup_join(skewed, lookup_df, ["key"], spread_by="id", how=how)
    assert to_multiset(joined_df) == to_multiset(skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = joins.salted_join(
            skewed, spark.range(700).toDF("key"), ["key"], spread_by="id"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 6


@pytest.mark.parametrize(
    ("limit", "broadcasts"), [(1000, True), (10, True), (1, False)]
)
def test_flag_rows_with_row_broadcast_bitmap_broadcast_or_shuffle(
    spark, monkeypatch, limit, broadcasts
):
    ids = [*range(-70, 70), 2**63 - 1, -(2**63)]
    flags = [(row_id, True, row_id % 3 == 0) for row_id in ids if row_id % 5]
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), holding() as persist:
        df = make_df(spark, [(row_id,) for row_id in ids], "row_id BIGINT")
        flagged_df = joins.flag_rows(
            df,
            make_df(spark, flags, "row_id BIGINT, a BOOLEAN, b BOOLEAN"),
            len(ids),
            persist,
        )
        assert to_multiset(flagged_df) == to_multiset(
            flags + [(row_id, False, False) for row_id in ids if not row_id % 5]
        )
        assert ("BroadcastHashJoin" in physical_plan(flagged_df)) == broadcasts


@pytest.mark.parametrize("growth", [2, 4])
def test_flag_rows_shuffle_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, growth
):
    num_partitions = growth * get_target_parallelism(spark)
    rows_per_partition = 1000
    total_rows = num_partitions * rows_per_partition
    # Space the IDs 64 apart so that no two share a bitmap word.
    df = spark.range(0, 64 * total_rows, 64, numPartitions=num_partitions).toDF(
        "row_id"
    )
    flags_df = df.where("row_id % 128 = 0").selectExpr("row_id", "true AS wins")
    monkeypatch.setattr(joins, "BROADCAST_ROWS", rows_per_partition)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), holding() as persist:
        flagged_df = joins.flag_rows(persist(df), flags_df, total_rows, persist)
        assert to_multiset(flagged_df) == to_multiset(
            df.selectExpr("row_id", "row_id % 128 = 0")
        )
        assert (
            max(to_multiset(flagged_df.select(F.spark_partition_id())).values())
            < 1.25 * rows_per_partition
        )


def test_key_range_filter_is_pushed_down_to_scan(spark, tmp_path):
    spark.range(100).selectExpr(
        "id AS post",
        "string(DATE '2020-01-01' + int(id)) AS day",
        "double('NaN') AS mile",
        "'\U0001f6e4' AS name",
    ).write.orc(str(tmp_path / "table"))
    table_df = spark.read.orc(str(tmp_path / "table"))
    key_ranges = {
        "post": (95, 98),
        "day": ("2020-04-05", "2020-04-08"),
        "mile": (0.0, 1.0),
        "name": ("é", "é"),
    }
    filtered_df = joins.filter_by_key_range(table_df, key_ranges)
    assert to_multiset(filtered_df.select("post")) == to_multiset(
        [(95,), (96,), (97,), (98,)]
    )
    pushed_filters = re.findall(
        r"GreaterThanOrEqual\((.*?)\)", physical_plan(filtered_df)
    )
    assert sorted(pushed_filters) == ["day,2020-04-05", "post,95"]


def get_shuffle_metrics(plan):
    """Yield the column names and number of records written for each shuffle in an executed physical plan."""
    if plan.nodeName() == "Exchange":
        yield list(plan.schema().fieldNames()), plan.metrics().apply(
            "shuffleRecordsWritten"
        ).value()
    for index in range(plan.children().size()):
        yield from get_shuffle_metrics(plan.children().apply(index))


def test_anti_join_does_not_shuffle_unmatched_wide_rows_above_broadcast_threshold(
    spark,
):
    df = spark.range(10_000).selectExpr("id", "repeat('x', 50) || id AS wide")
    keys_df = spark.range(0, 20_000, 200)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        unmatched_df = joins.anti_join_keys(
            df, keys_df, key_bytes=joins.BROADCAST_BYTES + 1
        )
        assert to_multiset(unmatched_df) == to_multiset(df.where("id % 200 != 0"))
        shuffles = list(
            get_shuffle_metrics(unmatched_df._jdf.queryExecution().executedPlan())
        )
    assert [count for columns, count in shuffles if "wide" in columns] == [50]

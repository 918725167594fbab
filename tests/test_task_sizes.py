"""How many validated rows each load task caches and therefore rereads in every later pass."""

import pytest
from pyspark.sql import functions as F

from feedgate import ColumnSpec, FeedContract
from feedgate.queries import drills, loads, merges
from feedgate.queries.workspace import CUTOFF, Workspace
from feedgate.runtime import holding
from feedgate.sources.snapshot import DEFECTS, RECORD_TABLES, Snapshot
from tests.support import (
    assert_cache_compressed,
    assert_cache_blocks_within_limit,
    to_multiset,
)


@pytest.mark.parametrize(
    ("split_size", "files_per_task", "files_per_plain_task"),
    [("128m", 2, 8), ("16m", 1, 1)],
)
def test_load_reads_records_in_small_splits(
    spark, tmp_path, split_size, files_per_task, files_per_plain_task
):
    source_df = spark.range(0, 160, numPartitions=16).toDF("row_id")
    source_df.write.parquet(f"{tmp_path}/{RECORD_TABLES[DEFECTS]}.parquet")
    # Count each ten-row file as 16 MB, and stop Spark from shrinking splits to increase parallelism.
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "16m")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    snapshot = Snapshot(session, str(tmp_path))

    def get_max_partition_rows(df):
        return max(to_multiset(df.select(F.spark_partition_id())).values())

    small_splits_df = snapshot.spread_records(DEFECTS)
    assert to_multiset(small_splits_df) == to_multiset(source_df)
    assert small_splits_df.sparkSession is session
    with holding() as cache:
        assert get_max_partition_rows(cache(small_splits_df)) == 10 * files_per_task
    assert (
        get_max_partition_rows(snapshot.records(DEFECTS)) == 10 * files_per_plain_task
    )


@pytest.mark.parametrize(
    ("group_rows", "is_dealt_out"), [(300_000, False), (600_000, True)]
)
def test_only_oversized_row_groups_are_repartitioned(
    spark, tmp_path, group_rows, is_dealt_out
):
    columns = [f"cell_{i}" for i in range(100)]
    contract = FeedContract(
        DEFECTS,
        tuple(ColumnSpec(name, name, "string", None, False) for name in columns),
    )
    metadata_exprs = (
        "id AS row_id",
        f"'{CUTOFF}' AS process_date",
        "'defects.CSV' AS file_name",
    )
    data_exprs = f"md5(string(id)) AS {columns[0]}", *(
        f"string(NULL) AS {name}" for name in columns[1:]
    )
    # Write one large row group plus enough small files to keep all cores busy.
    total_rows = group_rows + 1000
    num_small_files = 2 * spark.sparkContext.defaultParallelism
    ids_df = spark.range(0, group_rows, numPartitions=1).union(
        spark.range(group_rows, total_rows, numPartitions=num_small_files)
    )
    ids_df.selectExpr(*metadata_exprs, *data_exprs).write.parquet(
        f"{tmp_path}/{RECORD_TABLES[DEFECTS]}.parquet"
    )

    deliveries = Workspace(spark, str(tmp_path)).deliveries(DEFECTS)[DEFECTS]
    validated_df = deliveries.checked_rows(contract, [CUTOFF], lambda df: df)
    _, row_counts, id_sums = zip(
        *validated_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("row_id"))
        .collect()
    )
    assert (sum(row_counts), sum(id_sums)) == (total_rows, sum(range(total_rows)))
    if is_dealt_out:
        assert max(row_counts) < 250_000
    else:
        assert max(row_counts) >= group_rows


@pytest.mark.parametrize(
    "query",
    [
        merges.merge_upsert_keep_months,
        loads.ingest_all_feeds,
        drills.ingest_restart_upsert,
        loads.ingest_shared_quarantine,
        loads.ingest_with_joined_keys,
        loads.ingest_late_batches,
    ],
)
def test_load_compresses_cached_validated_rows(spark, snapshot_dir, query):
    assert_cache_compressed(lambda: query(spark, snapshot_dir))


@pytest.mark.parametrize(
    "query",
    [
        merges.merge_upsert_keep_months,
        loads.ingest_all_feeds,
        drills.ingest_restart_upsert,
        loads.ingest_shared_quarantine,
        loads.ingest_with_joined_keys,
        loads.ingest_late_batches,
    ],
)
def test_load_caches_large_row_group_in_small_blocks(spark, snapshot_dir, query):
    assert_cache_blocks_within_limit(lambda: query(spark, snapshot_dir))

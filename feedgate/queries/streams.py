"""Streaming queries that replay the snapshot and run until all available input is processed."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from feedgate.contracts import FeedContract
from feedgate.functions import lineage, reasons, sql
from feedgate.functions.times import TimePattern
from feedgate.operators.quarantine import QUARANTINE_SCHEMA
from feedgate.queries.tables import count_rows_by_file
from feedgate.queries.workspace import StreamReplaySource, Workspace
from feedgate.runtime import run_concurrently
from feedgate.sources.snapshot import (
    COMPLIANCE,
    DEFECT_KEY,
    DEFECTS,
    INSPECTIONS,
    REPAIRS,
    TEST_FEED,
)
from feedgate.sources.warehouse import QUARANTINE, UNMERGED
from feedgate.streaming.daily_counts import DailyCounts
from feedgate.streaming.increments import run_available_now
from feedgate.streaming.loads import (
    merge_landing,
    merge_stream,
    split_stream,
    get_stream_options,
    watch_landing,
)


def _run_landing_stream(
    workspace: Workspace, job: Callable[..., DataStreamWriter], *feeds: str
) -> None:
    """Restore the feeds' files to the landing zone and process them with ``job`` in two micro-batches."""
    workspace.restore_files(*feeds)
    contracts = [workspace.snapshot.contracts[feed] for feed in feeds]
    landing = workspace.landing
    file_count = sum(
        1
        for feed in feeds
        for batch in landing.batches(feed)
        for _ in landing.csv_files(feed, batch)
    )
    files_per_trigger = max(1, math.ceil(file_count / 2))
    run_available_now(
        job(
            landing,
            contracts,
            workspace.warehouse,
            workspace.position_folder,
            files_per_trigger,
        )
    )


def _with_duplicate_counts(
    df: DataFrame, workspace: Workspace, contract: FeedContract
) -> DataFrame:
    """Add a ``duplicates`` column with the number of quarantined duplicates for each key."""
    duplicates_df = workspace.quarantine().where(
        F.col("failed_reason").isin(
            reasons.DUPLICATE_IN_BATCH, reasons.DUPLICATE_IN_TABLE
        )
    )
    key_cols = [
        F.expr(contract[name].type.value(f"payload[{sql.literal(name)}]")).alias(name)
        for name in contract.key
    ]
    counts_df = duplicates_df.groupBy(*key_cols).agg(F.count("*").alias("duplicates"))
    return (
        df.join(counts_df, contract.key, "left")
        .select(*df.columns, "duplicates")
        .fillna({"duplicates": 0})
    )


def stream_csv_landing(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Validate test and compliance CSV files on arrival, and count valid and invalid records per file."""
    workspace = Workspace(spark, snapshot_dir)
    _run_landing_stream(workspace, watch_landing, TEST_FEED, COMPLIANCE)
    return count_rows_by_file(
        workspace.warehouse, [TEST_FEED, COMPLIANCE], unmerged=True
    ).selectExpr(
        *lineage.SOURCE_FILE_PARTS,
        "valid_rows AS valid_records",
        "invalid_rows AS invalid_records",
    )


def stream_csv_into_table(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Merge compliance CSV files on arrival, and return the table with each key's rejected duplicate count."""
    workspace = Workspace(spark, snapshot_dir)
    _run_landing_stream(workspace, merge_landing, COMPLIANCE)
    compliance_df = workspace.table(COMPLIANCE).drop("process_date")
    return _with_duplicate_counts(
        compliance_df, workspace, workspace.snapshot.contracts[COMPLIANCE]
    )


def stream_validate_restart(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each inspection record's destination after stopping the stream partway and restarting it."""
    workspace = Workspace(spark, snapshot_dir)
    contract = workspace.snapshot.contracts[INSPECTIONS]
    source = StreamReplaySource(workspace, workspace.snapshot.records(INSPECTIONS))
    run_available_now(
        split_stream(
            source.arrive(parts=1),
            contract,
            workspace.warehouse,
            workspace.position_folder,
        )
    )
    run_available_now(
        split_stream(
            source.arrive(), contract, workspace.warehouse, workspace.position_folder
        )
    )

    row_id_field = StructField("row_id", LongType())
    valid_df = workspace.warehouse.read(
        f"{UNMERGED}/{INSPECTIONS}", StructType([row_id_field])
    )
    invalid_df = workspace.warehouse.read(
        f"{UNMERGED}/{QUARANTINE}", StructType([row_id_field, *QUARANTINE_SCHEMA])
    )
    return valid_df.selectExpr(
        "row_id", "'table' AS destination", "'' AS failed_reason", "process_month"
    ).union(
        invalid_df.selectExpr(
            "row_id", "'quarantine'", "ingestion_header.failed_reason", "process_month"
        )
    )


def _merge_as_stream(workspace: Workspace, feed: str) -> DataFrame:
    """Stream the feed's records into its stored table, and return the merged table."""
    contract = workspace.snapshot.contracts[feed]
    source, _ = run_concurrently(
        workspace.spark,
        lambda: StreamReplaySource(workspace, workspace.snapshot.records(feed)),
        lambda: workspace.restore_table(feed),
    )
    run_available_now(
        merge_stream(
            source.arrive(), contract, workspace.warehouse, workspace.position_folder
        )
    )
    return workspace.warehouse.read(
        feed, get_stream_options(contract).table_schema(contract)
    )


def stream_upsert(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the defect table after a streaming upsert of out-of-order batches. The highest batch key wins."""
    defects_df = _merge_as_stream(Workspace(spark, snapshot_dir), DEFECTS)
    return defects_df.select(
        *DEFECT_KEY, "process_date", "process_month", "severity", "peak_value"
    )


def stream_insert_only(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each repair key with an ``is_new`` flag and its rejected duplicate count after an insert-only stream."""
    workspace = Workspace(spark, snapshot_dir)
    contract = workspace.snapshot.contracts[REPAIRS]
    keys_df = _merge_as_stream(workspace, REPAIRS).select(*contract.key)
    stored_df = workspace.snapshot.stored(REPAIRS).selectExpr(
        *contract.key, "false AS is_new"
    )
    return _with_duplicate_counts(
        keys_df.join(stored_df, contract.key, "left").fillna({"is_new": True}),
        workspace,
        contract,
    )


def stream_daily_status_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count defect rows and distinct status changes by day and status from a stream with late-arriving duplicates."""
    workspace = Workspace(spark, snapshot_dir)
    source = StreamReplaySource(
        workspace, workspace.snapshot.records(DEFECTS).select(*DEFECT_KEY)
    )
    date_expr = TimePattern("yyyy-MM-dd HH:mm:ss").strict_date("status_change_time")
    changes_df = (
        source.arrive().selectExpr(*DEFECT_KEY, f"{date_expr} AS change_date").dropna()
    )
    daily_counts = DailyCounts(
        workspace.warehouse,
        "status_counts",
        changes_df,
        "change_date",
        ["status_change"],
    )
    run_available_now(daily_counts.writer(workspace.position_folder))
    return daily_counts.read().withColumnRenamed("key_count", "change_count")

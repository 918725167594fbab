"""End-to-end loads, from reading pending batch markers to writing the target table, quarantine and ledger."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.operators.batches import resolve_state_markers, due_batches
from feedgate.plans.ingest import BatchFailed, ingest
from feedgate.queries.merges import with_outcome
from feedgate.queries.workspace import CUTOFF, Workspace
from feedgate.runtime import run_concurrently
from feedgate.sources.ledger import BatchReport, read_ledger
from feedgate.sources.snapshot import (
    COMPLIANCE,
    DEFECT_KEY,
    DEFECTS,
    INSPECTIONS,
    LOCATIONS,
    MISSING_INSPECTIONS,
    REPAIRS,
    TEST_FEED,
)
from feedgate.sources.warehouse import QUARANTINE

_log = logging.getLogger(__name__)

ALL_FEEDS = (MISSING_INSPECTIONS, REPAIRS, INSPECTIONS, LOCATIONS, COMPLIANCE, DEFECTS)


def _load_feed(
    spark: SparkSession, snapshot_dir: str, feed: str, cutoff: str, **options: bool
) -> DataFrame:
    workspace = Workspace(spark, snapshot_dir, **options)
    workspace.restore(feed)
    workspace.ingestion(feed).run([feed], cutoff)
    return workspace.table(feed)


def ingest_remedial_actions(
    spark: SparkSession, snapshot_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return the repair table after an insert-only load that quarantines rows whose key already exists."""
    return _load_feed(spark, snapshot_dir, REPAIRS, cutoff)


def ingest_inspection_records(
    spark: SparkSession, snapshot_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return the inspection table after its initial load. Miles are compared numerically, so 12.50 equals 12.5."""
    return _load_feed(spark, snapshot_dir, INSPECTIONS, cutoff)


def ingest_missing_inspections(
    spark: SparkSession, snapshot_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return the missing-inspection table after its initial load. Zoned timestamps are compared as strings."""
    return _load_feed(spark, snapshot_dir, MISSING_INSPECTIONS, cutoff)


def ingest_functional_locations(
    spark: SparkSession, snapshot_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return the table of weekly track section reports after its initial load."""
    return _load_feed(spark, snapshot_dir, LOCATIONS, cutoff)


def ingest_track_compliance_csv(
    spark: SparkSession, snapshot_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return the compliance table after an insert-only load from CSV files with header drift."""
    return _load_feed(spark, snapshot_dir, COMPLIANCE, cutoff)


def ingest_test_feed_csv(
    spark: SparkSession, snapshot_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return the test feed's table after an upsert from CSV files. This feed uses every declared type."""
    return _load_feed(spark, snapshot_dir, TEST_FEED, cutoff)


def ingest_with_joined_keys(
    spark: SparkSession, snapshot_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return the defect table after an upsert that matches on keys concatenated with '@', as legacy loads did.

    Distinct keys that concatenate to the same string overwrite each other. ``joined_key_collisions`` lists them.
    """
    return _load_feed(spark, snapshot_dir, DEFECTS, cutoff, joined_keys=True).select(
        *DEFECT_KEY, "process_date"
    )


def _ingest(
    workspace: Workspace, feeds: Sequence[str], cutoff: str, parallel_feeds: int
) -> None:
    """Run ingestion as a scheduler would, from a contract file, landing and warehouse paths, and a feed list."""
    contract_file = f"{workspace.folder}/contract.json"
    workspace.files.create(contract_file, workspace.snapshot.contracts.to_json())
    ingest(
        workspace.spark,
        contract_file,
        cutoff,
        workspace.landing.root,
        workspace.warehouse.root,
        ",".join(feeds),
        options=workspace.options,
        deliveries=workspace.deliveries(*feeds),
        parallel_feeds=parallel_feeds,
    )


def ingest_all_feeds(
    spark: SparkSession, snapshot_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Load all six feeds and return the ledger, which accounts for every row of every pending batch."""
    workspace = Workspace(spark, snapshot_dir)
    workspace.restore(*ALL_FEEDS)
    _ingest(workspace, ALL_FEEDS, cutoff, parallel_feeds=len(ALL_FEEDS))
    return read_ledger(workspace.warehouse).drop("loaded_at", "error_text")


def ingest_shared_quarantine(
    spark: SparkSession, snapshot_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Load all six feeds, appending to the existing quarantine, and count its rows by feed, month and reason."""
    workspace = Workspace(spark, snapshot_dir)
    run_concurrently(
        spark,
        lambda: workspace.restore(*ALL_FEEDS),
        lambda: workspace.restore_table(
            QUARANTINE, workspace.snapshot.table("stored_rejects")
        ),
    )
    _ingest(workspace, ALL_FEEDS, cutoff, parallel_feeds=len(ALL_FEEDS))
    groups = workspace.quarantine().groupBy(
        "table_name", "process_month", "failed_reason"
    )
    return groups.agg(F.count("*").alias("rejected_rows"))


def ingest_next_batch(
    spark: SparkSession, snapshot_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Upsert only the oldest pending defect batch, as a routine run does, and return the resulting table."""
    workspace = Workspace(spark, snapshot_dir)
    workspace.restore(DEFECTS)
    if pending_batches := workspace.landing.due_batches(DEFECTS, cutoff):
        workspace.ingestion(DEFECTS).run([DEFECTS], cutoff=pending_batches[0])
    result_df = with_outcome(
        workspace.table(DEFECTS), workspace.snapshot.stored(DEFECTS), DEFECT_KEY
    )
    return result_df.select(
        *DEFECT_KEY, "outcome", "process_month", "severity", "peak_value"
    )


def ingest_stop_on_error(
    spark: SparkSession,
    snapshot_dir: str,
    cutoff: str = CUTOFF,
    feeds: Sequence[str] = ("crewNote", TEST_FEED, "railWear", COMPLIANCE),
) -> DataFrame:
    """Load feeds in order until a batch fails, then return each pending batch's outcome and final marker."""
    workspace = Workspace(spark, snapshot_dir)
    workspace.restore(*feeds)
    pending_df = due_batches(workspace.landing.marker_listing(), cutoff)
    try:
        _ingest(workspace, feeds, cutoff, parallel_feeds=1)
    except BatchFailed as exc:
        _log.info("the load stopped: %s", exc)
    return (
        pending_df.join(
            resolve_state_markers(workspace.landing.marker_listing()),
            ["feed", "process_date"],
        )
        .join(read_ledger(workspace.warehouse), ["feed", "process_date"], "left")
        .selectExpr(
            "feed",
            "process_date",
            "coalesce(outcome, 'not_reached') AS outcome",
            "marker",
            "error_text",
        )
    )


def _run_no(first_run_reports: Sequence[BatchReport]) -> Column:
    """Return the number of the run (1 or 2) that loaded each row. Assumes no batch is in both runs."""
    batch_key = F.col("process_date")
    in_first_run = batch_key.isin([report.process_date for report in first_run_reports])
    return F.when(in_first_run, 1).when(batch_key.isNotNull(), 2).alias("run_no")


def ingest_late_batches(
    spark: SparkSession,
    snapshot_dir: str,
    cutoff: str = CUTOFF,
    first_cutoff: str = "2020072010",
    first_run_at: str = "2020-07-20 12:00:00Z",
) -> DataFrame:
    """Return the defect table after two runs, the second of which loads new and late-arriving batches.

    Upserts apply in load order, so a late batch overwrites rows that the first run loaded from higher batch keys.
    """
    workspace = Workspace(spark, snapshot_dir)
    ingestion = workspace.ingestion(DEFECTS)
    on_time_predicate = f"modified_at <= TIMESTAMP '{first_run_at}'"
    workspace.restore(DEFECTS, markers_where=on_time_predicate)
    first_run_reports = ingestion.run([DEFECTS], first_cutoff)
    workspace.restore_markers([DEFECTS], f"NOT {on_time_predicate}")
    ingestion.run([DEFECTS], cutoff)
    return workspace.table(DEFECTS).select(
        *DEFECT_KEY, _run_no(first_run_reports), "process_date"
    )


def ingest_retry_failed_batches(
    spark: SparkSession, snapshot_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return the track section table after a load and a second run that retries its failed batches.

    The load is insert-only, so a retried batch cannot overwrite a key already loaded from a later batch.
    """
    workspace = Workspace(spark, snapshot_dir)
    ingestion = workspace.ingestion(LOCATIONS)
    workspace.restore(LOCATIONS)
    first_run_reports = ingestion.run([LOCATIONS], cutoff)
    workspace.landing.release_failed(LOCATIONS, cutoff)
    ingestion.run([LOCATIONS], cutoff)
    key_columns = workspace.snapshot.contracts[LOCATIONS].key
    return workspace.table(LOCATIONS).select(
        *key_columns, _run_no(first_run_reports), "process_date", "process_month"
    )

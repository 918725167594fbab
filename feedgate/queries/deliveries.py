"""Reports on delivered batches, feed contracts and the structure of CSV files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contracts import FeedContract
from feedgate.functions import lineage, sql
from feedgate.operators import batches, contract_audit, csv_audit, csv_records
from feedgate.queries.workspace import CUTOFF, Workspace
from feedgate.runtime import run_concurrently
from feedgate.sources.deliveries import CsvDeliverySource, extract_headers
from feedgate.sources.landing import CSV_SUFFIX
from feedgate.sources.snapshot import COMPLIANCE, RECORD_TABLES, TEST_FEED, Snapshot


def pending_batches(
    spark: SparkSession, snapshot_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return the pending batches up to ``cutoff``, with their load order."""
    return batches.due_batches(
        Snapshot(spark, snapshot_dir).table("batch_markers"), cutoff
    )


def batch_status_overview(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each batch's state and file counts, to identify stuck, empty and incomplete deliveries."""
    snapshot = Snapshot(spark, snapshot_dir)
    files = snapshot.per_feed(
        RECORD_TABLES, lambda records, _: records.select("process_date", "file_name")
    )
    return batches.batch_states(
        snapshot.table("batch_markers"),
        files.union(snapshot.lines().select(*files.columns)),
    )


def contract_columns(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the effective columns, types, keys and merge mode for each feed."""
    return contract_audit.get_effective_columns(
        Snapshot(spark, snapshot_dir).contract_entries
    )


def contract_lint(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report contract errors before they cause skipped batches or rejected rows during a load."""
    return contract_audit.find_violations(
        Snapshot(spark, snapshot_dir).contract_entries
    )


def csv_header_mapping(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Map each CSV header field to its normalized name and target column."""
    return csv_audit.header_mapping(
        Snapshot(spark, snapshot_dir).lines(), contract_columns(spark, snapshot_dir)
    )


def csv_header_drift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compare each delivered file's header with its contract, to detect schema drift early."""
    return csv_audit.header_drift(
        Snapshot(spark, snapshot_dir).lines(), contract_columns(spark, snapshot_dir)
    )


def csv_ragged_records(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the malformed CSV records that a load would silently pad, truncate or split."""
    malformed_df = csv_audit.find_malformed_records(
        Snapshot(spark, snapshot_dir).lines()
    )
    return malformed_df.select(
        "feed",
        "process_date",
        "file_name",
        "line_no",
        "problem",
        "header_cells",
        "record_cells",
    )


def csv_read_records(
    spark: SparkSession, snapshot_dir: str, feed: str = TEST_FEED
) -> DataFrame:
    """Read a feed's CSV files as string columns with their target names, regardless of each file's column order."""
    workspace = Workspace(spark, snapshot_dir)
    workspace.restore_files(feed)
    contract = workspace.snapshot.contracts[feed]
    source = CsvDeliverySource(workspace.landing)
    lines = source.lines(feed, source.with_files(feed, workspace.landing.batches(feed)))
    records = csv_records.read_records(lines, contract, extract_headers(lines))
    column_exprs = (
        f"declared_cells[{index}] AS {sql.name(target)}"
        for index, target in enumerate(contract.targets)
    )
    return records.selectExpr(*lineage.SOURCE_FILE_PARTS, *column_exprs).drop("feed")


def _get_failure_reasons(snapshot: Snapshot, *feeds: str) -> DataFrame:
    def validate_feed(contract: FeedContract) -> DataFrame:
        lines = (
            snapshot.lines(contract.feed)
            .where(F.col("file_name").endswith(CSV_SUFFIX))
            .drop("process_date")
        )
        checked_df = csv_records.check_records(
            lines, contract, csv_records.file_headers(lines)
        )
        return checked_df.select(
            "feed", "process_date", "file_name", "line_no", "failed_reason"
        )

    results = run_concurrently(
        snapshot.spark,
        *(partial(validate_feed, snapshot.contracts[feed]) for feed in feeds),
    )
    return reduce(DataFrame.union, results)


def csv_validate_records(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each CSV record's first failure reason in its file's column order, including header errors."""
    return _get_failure_reasons(Snapshot(spark, snapshot_dir), TEST_FEED, COMPLIANCE)


def validate_faulty_contract(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Validate the gauge check feed, whose contract has an unknown type and missing formats. No rows are dropped."""
    return _get_failure_reasons(Snapshot(spark, snapshot_dir), "gaugeCheck").drop(
        "feed"
    )

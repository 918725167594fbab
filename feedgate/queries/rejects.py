"""Queries that write, report on and replay quarantined records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions import lineage, reasons, sql
from feedgate.functions.row_rules import RowRules
from feedgate.operators import joins, quarantine
from feedgate.operators.dedup import first_row_ids
from feedgate.operators.keys import RowKey
from feedgate.operators.validation import IS_VALID, check_records, typed_column
from feedgate.plans.export import export_rejects
from feedgate.plans.replay import replay_quarantine
from feedgate.plans.withdrawal import withdraw
from feedgate.queries.tables import count_rows_by_file
from feedgate.queries.workspace import Workspace
from feedgate.runtime import checkpoint, run_concurrently, holding
from feedgate.sources.snapshot import LOCATIONS, REPAIRS, STORED_TABLES, Snapshot
from feedgate.sources.warehouse import QUARANTINE


def quarantine_payload(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Quarantine invalid and duplicate track section rows, and return one row per payload entry."""
    workspace = Workspace(spark, snapshot_dir)
    contract = workspace.snapshot.contracts[LOCATIONS]
    key = RowKey(contract)
    reason_expr = (
        f"IF({IS_VALID}, {sql.literal(reasons.DUPLICATE_IN_BATCH)}, failed_reason)"
    )
    with workspace.warehouse.commit() as commit, holding() as persist:
        checked_df = persist(
            check_records(workspace.snapshot.records_to_hold(LOCATIONS), contract)
        )
        first_ids_df = first_row_ids(key.of_checked(checked_df), key.names).selectExpr(
            "row_id", "true AS is_first"
        )
        rejected_df = joins.flag_rows(
            checked_df, first_ids_df, checked_df.count(), persist
        ).where("NOT is_first")
        quarantine_df = quarantine.to_quarantine_rows(
            rejected_df, contract, workspace.options.loaded_at, reason_expr
        )
        commit.reject(quarantine_df)
    return workspace.quarantine().selectExpr(
        "source_file_location AS source_file",
        "process_month",
        "failed_reason",
        "explode(payload) AS (column_name, cell_text)",
    )


def quarantine_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count stored quarantine rows by feed, month, rule and column."""
    return quarantine.count_by_rule(
        Snapshot(spark, snapshot_dir).table("stored_rejects")
    )


def quarantine_replay(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Correct quarantined repair rows, then insert and return those that are now valid and not already stored."""
    workspace = Workspace(spark, snapshot_dir)
    workspace.restore_table(REPAIRS)
    contract = workspace.snapshot.contracts[REPAIRS]
    quarantine_df = workspace.snapshot.table("stored_rejects")
    recovered_df = replay_quarantine(
        workspace.warehouse, quarantine_df, contract, workspace.options.loaded_at
    )
    return recovered_df.select(
        *contract.key, "candidates", "process_month", "mile_point", "notification_date"
    )


def quarantine_drop_retry_copies(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rewrite the quarantine without duplicates appended by retries, and count kept and dropped rows per file."""
    workspace = Workspace(spark, snapshot_dir)
    with workspace.warehouse.commit() as commit, holding() as persist:
        flagged_df = quarantine.flag_retry_copies(
            workspace.snapshot.table("stored_rejects"), persist
        )
        commit.write(
            workspace.warehouse.table(QUARANTINE),
            flagged_df.where("NOT is_retry_copy").drop("is_retry_copy"),
        )
        source_file_col = F.col("ingestion_header.source_file_location").alias(
            "source_file"
        )
        counts_df = flagged_df.groupBy(
            "ingestion_header.table_name", source_file_col
        ).agg(
            F.expr("count_if(NOT is_retry_copy) AS kept_rows"),
            F.expr("count_if(is_retry_copy) AS dropped_rows"),
        )
        return checkpoint(counts_df)


def export_rejects_as_csv(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Export rejected records that senders can correct as CSV files in the source layout, and return them."""
    workspace = Workspace(spark, snapshot_dir)
    quarantine_df = workspace.snapshot.table("stored_rejects")
    return export_rejects(
        workspace.files,
        quarantine_df,
        workspace.snapshot.contracts,
        f"{workspace.folder}/export",
    )


def unresolved_rejected_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return rejected repair keys that never arrived in a valid record, so the sender can resend them."""
    snapshot = Snapshot(spark, snapshot_dir)
    contract = snapshot.contracts[REPAIRS]
    rules = RowRules(contract)
    attempts_df = (
        snapshot.records(REPAIRS)
        .where(rules.has_key)
        .selectExpr(
            *(
                typed_column(contract, column)
                for column in ["row_id", "process_date", *contract.key]
            ),
            f"{rules.first_reason} AS failed_reason",
        )
    )
    history_df = attempts_df.groupBy(*contract.key).agg(
        F.expr(f"any({IS_VALID}) AS is_resolved"),
        F.expr("count(*) AS attempts"),
        F.expr("min(process_date) AS first_batch"),
        F.expr("max(process_date) AS last_batch"),
        F.expr("max_by(failed_reason, struct(process_date, row_id)) AS last_reason"),
    )
    unresolved_df = history_df.where("NOT is_resolved").drop("is_resolved")
    return unresolved_df.join(snapshot.stored(REPAIRS), contract.key, "left_anti")


def lineage_by_source_file(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return stored and quarantined row counts, with first and last load times, for each source file."""
    snapshot = Snapshot(spark, snapshot_dir)
    lineage_cols = [
        "ingestion_header.source_file_location AS source_file",
        "ingestion_header.ingestion_time AS loaded",
    ]
    quarantine_df = snapshot.table("stored_rejects")
    lineage_df = quarantine_df.selectExpr(
        "ingestion_header.table_name AS feed", *lineage_cols, "false AS is_stored"
    )
    for feed in STORED_TABLES:
        lineage_df = lineage_df.union(
            snapshot.stored(feed).selectExpr(sql.literal(feed), *lineage_cols, "true")
        )
    return lineage_df.groupBy("feed", "source_file").agg(
        F.expr(f"{lineage.batch_key('source_file')} AS process_date"),
        F.expr("count_if(is_stored) AS stored_rows"),
        F.expr("count_if(NOT is_stored) AS rejected_rows"),
        F.expr("min(loaded) AS first_loaded"),
        F.expr("max(loaded) AS last_loaded"),
    )


def withdraw_last_batch(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Roll back the repair table's latest batch, and count the remaining stored and quarantined rows per file."""
    workspace = Workspace(spark, snapshot_dir)
    snapshot = workspace.snapshot
    batch_key_expr = lineage.batch_key("ingestion_header.source_file_location")
    (last_batch,), *_ = run_concurrently(
        spark,
        snapshot.stored(REPAIRS).selectExpr(f"max({batch_key_expr})").first,
        lambda: workspace.restore_table(REPAIRS),
        lambda: workspace.restore_table(QUARANTINE, snapshot.table("stored_rejects")),
    )
    if last_batch:
        withdraw(
            workspace.warehouse,
            snapshot.contracts[REPAIRS],
            last_batch,
            workspace.options.loaded_at,
        )
    counts_df = count_rows_by_file(workspace.warehouse, [REPAIRS])
    return counts_df.withColumnsRenamed(
        {"valid_rows": "stored_rows", "invalid_rows": "rejected_rows"}
    )

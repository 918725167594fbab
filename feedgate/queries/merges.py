"""Deduplication and merging over all batches of a feed, and dry runs that show what a merge would do."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions import lineage, reasons, sql
from feedgate.operators import dedup, joins, keys, merge
from feedgate.operators.quarantine import to_quarantine_rows
from feedgate.operators.validation import check_records, typed_column, valid_rows
from feedgate.plans.load import stage_merge
from feedgate.plans.migration import migrate
from feedgate.queries.workspace import Workspace
from feedgate.runtime import checkpoint, holding
from feedgate.sources.snapshot import (
    DEFECT_KEY,
    DEFECTS,
    INSPECTIONS,
    REPAIRS,
    Snapshot,
)


def dedup_keep_first(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the first delivered valid inspection record per batch and key, with the number of occurrences."""
    snapshot = Snapshot(spark, snapshot_dir)
    group_columns = ["process_date", *snapshot.contracts[INSPECTIONS].key]
    valid_df = snapshot.valid_rows(
        INSPECTIONS, "row_id", *group_columns, "survey_quality"
    )
    return dedup.keep_first(valid_df, group_columns, order="row_id")


def dedup_conflicts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find repair keys duplicated within a batch and the columns in which their rows differ."""
    snapshot = Snapshot(spark, snapshot_dir)
    contract = snapshot.contracts[REPAIRS]
    candidates_df = dedup.find_duplicate_candidates(snapshot.records(REPAIRS), contract)
    valid_df = valid_rows(candidates_df, contract, "process_date", *contract.targets)
    return dedup.find_conflicts(valid_df, ["process_date", *contract.key])


def _get_valid_keys(snapshot: Snapshot, feed: str) -> DataFrame:
    keys_df = snapshot.valid_rows(
        feed, "row_id", "process_date", *snapshot.contracts[feed].key
    )
    return keys_df.withColumn("position", F.col("row_id"))


def _quarantine_records(
    workspace: Workspace, feed: str, row_ids_df: DataFrame, reason: str
) -> None:
    """Quarantine the feed's records whose ``row_id`` is in ``row_ids_df``."""
    contract = workspace.snapshot.contracts[feed]
    rejected_df = check_records(
        joins.filter_by_row_ids(
            workspace.snapshot.records(feed), row_ids_df, row_ids_df.count()
        ),
        contract,
    )
    quarantine_df = to_quarantine_rows(
        rejected_df, contract, workspace.options.loaded_at, sql.literal(reason)
    )
    with workspace.warehouse.commit() as commit:
        commit.reject(quarantine_df)


def dedup_rejects(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Quarantine defect rows that duplicate a key within their batch, and return each with the retained row's ID."""
    workspace = Workspace(spark, snapshot_dir)
    with holding() as persist:
        duplicates_df = dedup.repeats(
            persist(_get_valid_keys(workspace.snapshot, DEFECTS)), DEFECT_KEY
        )
        duplicates_df = checkpoint(
            duplicates_df.selectExpr(
                "row_id", "kept_row_id", f"{lineage.MONTH} AS process_month"
            )
        )
    _quarantine_records(workspace, DEFECTS, duplicates_df, reasons.DUPLICATE_IN_BATCH)
    return duplicates_df.withColumn("failed_reason", F.lit(reasons.DUPLICATE_IN_BATCH))


def joined_key_collisions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find distinct defect keys that collide when their columns are concatenated with '@'."""
    snapshot = Snapshot(spark, snapshot_dir)
    incoming_keys_df = snapshot.records(DEFECTS).select(*DEFECT_KEY).dropna()
    return keys.find_joined_key_collisions(
        snapshot.stored(DEFECTS).select(*DEFECT_KEY).union(incoming_keys_df)
    )


def match_stored_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return whether each valid repair row's key is already stored, with the stored row's month and source file."""
    snapshot = Snapshot(spark, snapshot_dir)
    contract = snapshot.contracts[REPAIRS]
    stored_df = snapshot.stored(REPAIRS).selectExpr(
        *contract.key,
        "process_month AS stored_month",
        "ingestion_header.source_file_location AS stored_file",
    )
    # Hot key detection needs only the key columns, so it can skip validation.
    unvalidated_keys_df = snapshot.records(REPAIRS).selectExpr(
        *(typed_column(contract, target) for target in contract.key)
    )
    hot_keys = joins.find_hot_keys(unvalidated_keys_df, contract.key)
    valid_df = snapshot.valid_rows(REPAIRS, "row_id", *contract.key)
    joined_df = joins.salted_join(
        valid_df, stored_df, contract.key, spread_by="row_id", how="left", hot=hot_keys
    )
    return joined_df.selectExpr(
        "row_id", "stored_month IS NOT NULL AS is_stored", "stored_month", "stored_file"
    )


def merge_insert_only_rejects(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Quarantine repair rows rejected by an insert-only merge. ``held_by`` is null if the key was already stored."""
    workspace = Workspace(spark, snapshot_dir)
    key_columns = workspace.snapshot.contracts[REPAIRS].key
    stored_keys_df = workspace.snapshot.stored(REPAIRS).select(*key_columns)
    actions_df = merge.resolve_merge_actions(
        _get_valid_keys(workspace.snapshot, REPAIRS),
        key_columns,
        stored_keys_df,
        upsert=False,
    )
    rejected_df = checkpoint(actions_df.where("is_known"))
    _quarantine_records(workspace, REPAIRS, rejected_df, reasons.DUPLICATE_IN_TABLE)
    return rejected_df.selectExpr(
        "process_date",
        *key_columns,
        "IF(is_stored, NULL, first_batch) AS held_by",
        f"{sql.literal(reasons.DUPLICATE_IN_TABLE)} AS failed_reason",
    )


def merge_all_batches(workspace: Workspace, feed: str) -> DataFrame:
    """Merge all the feed's records into its table and return the table. Untouched rows keep their month partition."""
    contract = workspace.snapshot.contracts[feed]
    with workspace.warehouse.commit() as commit, holding() as persist:
        validated_df = persist(
            check_records(workspace.snapshot.records_to_hold(feed), contract)
        )
        stage_merge(
            commit, validated_df, contract, replace(workspace.options, restamp=False)
        )
    return workspace.table(feed)


def with_outcome(
    upserted_df: DataFrame, previous_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add an ``outcome`` column to an upserted table: ``untouched``, ``replaced`` or ``inserted``."""
    joined_df = upserted_df.join(
        previous_df.selectExpr(*key_columns, "true AS was_stored"),
        list(key_columns),
        "left",
    )
    outcome_expr = "CASE WHEN process_date IS NULL THEN 'untouched' WHEN was_stored THEN 'replaced' ELSE 'inserted' END"
    return joined_df.selectExpr("* EXCEPT (was_stored)", f"{outcome_expr} AS outcome")


def merge_upsert_keep_months(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the defect table after an upsert that moves only incoming rows to their batch's month partition."""
    workspace = Workspace(spark, snapshot_dir)
    workspace.restore_table(DEFECTS)
    result_df = with_outcome(
        merge_all_batches(workspace, DEFECTS),
        workspace.snapshot.stored(DEFECTS),
        DEFECT_KEY,
    )
    return result_df.select(
        *DEFECT_KEY,
        "outcome",
        "process_date",
        "process_month",
        "severity",
        "peak_value",
    )


def upsert_changed_cells(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the cells of stored defect rows that an upsert of all batches would populate, set to null or change."""
    snapshot = Snapshot(spark, snapshot_dir)
    return merge.find_changed_cells(
        snapshot.records(DEFECTS), snapshot.stored(DEFECTS), snapshot.contracts[DEFECTS]
    )


def migrate_table_to_new_contract(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Migrate the defect table to a new contract and return each row's destination: table or quarantine.

    The new contract casts subdivision IDs to integers and keeps one row per defect, run and status.
    """
    workspace = Workspace(spark, snapshot_dir)
    workspace.restore_table(DEFECTS)
    old_contract = workspace.snapshot.contracts[DEFECTS]
    new_contract = old_contract.revised(
        peak_sub_division_id={"declared_type": "int"},
        exc_type={"target": "defect_kind"},
        run_id={"is_key": True},
        status_change_time={"is_key": False},
    )
    migrate(
        workspace.warehouse,
        old_contract,
        new_contract,
        latest_by="status_change_time",
        migrated_at=workspace.options.loaded_at,
    )

    migrated_df = workspace.warehouse.read(
        DEFECTS, new_contract.table_schema
    ).selectExpr(
        *DEFECT_KEY,
        "run_id",
        "'table' AS destination",
        "'' AS failed_reason",
        "peak_sub_division_id",
        "defect_kind",
        "process_month",
        "ingestion_header.source_file_location AS source_file",
    )
    quarantine_df = workspace.quarantine().selectExpr(
        *(f"payload.{column}" for column in [*DEFECT_KEY, "run_id", "defect_kind"]),
        "'quarantine' AS destination",
        "failed_reason",
        "process_month",
        "source_file_location AS source_file",
    )
    return migrated_df.unionByName(quarantine_df, allowMissingColumns=True)

"""Migrate a stored table to a revised contract: rename, retype, add or drop columns, or change the primary key."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.contracts import ColumnSpec, ContractError, FeedContract
from feedgate.functions import reasons, sql
from feedgate.functions.row_rules import RowRules
from feedgate.operators import joins
from feedgate.operators.quarantine import to_quarantine_rows
from feedgate.operators.validation import IS_VALID
from feedgate.plans.load import SchemaDrift, feed_table, check_schema_drift
from feedgate.runtime import checkpoint, run_concurrently, holding, run_with_metrics
from feedgate.sources.warehouse import Warehouse


def migrate(
    warehouse: Warehouse,
    old: FeedContract,
    new: FeedContract,
    latest_by: str,
    migrated_at: int,
) -> None:
    """Rewrite the feed's table to match the ``new`` contract in a single commit.

    New columns are mapped to old ones by header name, then by target name, and are null if neither matches.
    Only retyped columns and the new key's columns are revalidated, and invalid rows are quarantined. Valid rows
    are deduplicated by key, keeping the one with the greatest ``latest_by`` value (a column of ``new``) and
    quarantining the rest. All rows keep their month and source file; retained rows also keep their ingestion time.
    """
    if old.feed != new.feed or latest_by not in new.targets:
        raise ContractError(
            f"the revised contract must be that of {old.feed}, and declare {latest_by}"
        )
    table = feed_table(warehouse, new)
    with warehouse.commit() as commit, holding() as persist:
        layouts = table.layouts()
        for layout in layouts:
            # Reading an already migrated table with the old contract would drop its renamed columns.
            if already_renamed := sorted(
                {*_renamed_targets(old, new, layout.schema.names)}
                - {*layout.schema.names}
            ):
                raise SchemaDrift(
                    f"{table.path} holds {already_renamed} under their revised names already"
                )
            check_schema_drift(table, layout.schema, old.table_schema, old.key)
        migrated_df = persist(
            _apply_revised_contract(table.read(old.table_schema), old, new)
        )
        by_key = migrated_df.where(IS_VALID).groupBy(
            *(f"row.{sql.name(target)}" for target in new.key)
        )
        latest_ids = by_key.agg(
            F.expr(
                f"max_by(row_id, struct(row.{sql.name(latest_by)} AS value, row_id)) AS _id"
            )
        )
        retained_ids, metrics = run_with_metrics(
            latest_ids.selectExpr("_id AS row_id", "true AS stays"),
            checkpoint,
            rows="count(*)",
        )
        flagged_df = joins.flag_rows(
            migrated_df, retained_ids, metrics["rows"], persist
        )
        old_paths = [path for layout in layouts for path in layout.paths]
        run_concurrently(
            warehouse.spark,
            lambda: commit.write(
                table, flagged_df.where("stays").select("row.*"), replacing=old_paths
            ),
            lambda: commit.reject(
                _build_quarantine_rows(flagged_df.where("NOT stays"), new, migrated_at)
            ),
        )


def _renamed_targets(
    old: FeedContract, new: FeedContract, stored_columns: list[str]
) -> list[str]:
    """Return the old target names of the columns whose new target names appear in ``stored_columns``."""
    old_columns = (
        _find_previous_column(column, old)
        for column in new.columns
        if column.target in stored_columns
    )
    return [old_column.target for old_column in old_columns if old_column]


def _find_previous_column(column: ColumnSpec, old: FeedContract) -> ColumnSpec | None:
    header_matches = (
        old_column for old_column in old.columns if old_column.header == column.header
    )
    return next(
        header_matches, old[column.target] if column.target in old.targets else None
    )


def _apply_revised_contract(
    stored_df: DataFrame, old: FeedContract, new: FeedContract
) -> DataFrame:
    """Return ``row_id``, ``failed_reason``, the ``row`` in the new schema and a map of its ``checked`` strings."""
    column_exprs, check_exprs = [], {}
    for column in new.columns:
        old_column = _find_previous_column(column, old)
        value = (
            f"CAST(NULL AS {column.type.data_type.simpleString()})"
            if old_column is None
            else sql.name(old_column.target)
        )
        if old_column and old_column.declaration != column.declaration:
            check_exprs[column] = old_column.type.canonical_text(value)
            value = column.type.value_if_fits(check_exprs[column])
        elif column.is_key:
            check_exprs[replace(column, declared_type="string")] = (
                column.type.canonical_text(value)
            )
        column_exprs.append(f"{value} AS {sql.name(column.target)}")
    check_contract = replace(new, columns=tuple(check_exprs))
    return stored_df.selectExpr(
        "monotonically_increasing_id() AS row_id",
        f"{RowRules(check_contract, list(check_exprs.values())).first_reason} AS failed_reason",
        f"struct(ingestion_header, {', '.join(column_exprs)}, process_month) AS row",
        f"map_from_arrays({sql.text_array(check_contract.targets)}, {sql.array(check_exprs.values())}) AS checked",
    )


def _build_quarantine_rows(
    rejected_df: DataFrame, new: FeedContract, migrated_at: int
) -> DataFrame:
    """Build quarantine rows. Revalidated cells keep their pre-cast string, since an invalid value casts to null."""

    def payload_expr(column: ColumnSpec) -> str:
        canonical_text = column.type.canonical_text(f"row.{sql.name(column.target)}")
        return f"coalesce(checked[{sql.literal(column.target)}], {canonical_text})"

    checked_df = rejected_df.selectExpr(
        "row.ingestion_header.source_file_location AS source_file",
        f"IF({IS_VALID}, {sql.literal(reasons.DUPLICATE_IN_TABLE)}, failed_reason) AS failed_reason",
        f"{sql.array(map(payload_expr, new.columns))} AS cells",
        "NULL AS cell_names",
        "row.process_month",
    )
    return to_quarantine_rows(checked_df, new, migrated_at, month="process_month")

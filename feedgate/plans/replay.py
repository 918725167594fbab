"""Replay quarantined rows: rebuild them from their payload, fix common formatting errors and insert new keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.contracts import ColumnSpec, FeedContract
from feedgate.functions import lineage, sql
from feedgate.functions.cell_types import Time, Integral
from feedgate.operators.dedup import keep_first
from feedgate.operators.validation import valid_rows
from feedgate.plans.load import feed_table
from feedgate.runtime import checkpoint
from feedgate.sources.warehouse import Warehouse


def _repair_cell(column: ColumnSpec) -> str:
    """Return SQL that fixes two common upstream errors: space-padded integers and slash-separated dates."""
    cell = f"payload[{sql.literal(column.target)}]"
    if isinstance(column.type, Integral):
        return f"trim({cell})"
    if isinstance(column.type, Time) and "/" not in column.declared_format:
        return f"replace({cell}, '/', '-')"
    return cell


def repaired_records(quarantine_df: DataFrame, contract: FeedContract) -> DataFrame:
    """Repair the feed's quarantined rows that have every declared column.

    Returns the repaired string columns with each row's source file and month.
    """
    complete_df = quarantine_df.where(
        F.col("ingestion_header.table_name") == contract.feed
    ).where(
        f"size(array_except({sql.text_array(contract.targets)}, map_keys(payload))) = 0"
    )
    return complete_df.selectExpr(
        "process_month",
        "ingestion_header.source_file_location AS source_file",
        *(
            f"{_repair_cell(column)} AS {sql.name(column.target)}"
            for column in contract.columns
        ),
    )


def replay_quarantine(
    warehouse: Warehouse,
    quarantine_df: DataFrame,
    contract: FeedContract,
    loaded_at: int,
) -> DataFrame:
    """Append one row for each key that is valid after repair and not yet in the feed's table.

    The row comes from the key's earliest month and keeps that month and its source file. Returns the inserted
    rows with ``candidates``, the number of valid repaired rows for each key. Replays are idempotent.
    """
    table = feed_table(warehouse, contract)
    repaired_df = repaired_records(quarantine_df, contract)
    valid_df = valid_rows(repaired_df, contract, *repaired_df.columns)
    deduped_df = keep_first(
        valid_df,
        contract.key,
        order=f"struct({', '.join(map(sql.name, valid_df.columns))})",
    )
    with warehouse.commit() as commit:
        inserts_df = deduped_df.join(
            table.read(contract.table_schema), contract.key, "left_anti"
        ).selectExpr(
            f"{lineage.header(loaded_at)} AS ingestion_header",
            *map(sql.name, contract.targets),
            "process_month",
            "copies AS candidates",
        )
        # Checkpoint before appending: recomputing the anti join afterwards would filter out all of these keys.
        recovered_df = checkpoint(inserts_df)
        commit.write(table, recovered_df.drop("candidates"))
    return recovered_df

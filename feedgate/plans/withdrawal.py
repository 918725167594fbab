"""Roll back the load of a batch that was delivered in error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate.contracts import ContractError, FeedContract
from feedgate.functions import lineage
from feedgate.operators.quarantine import QUARANTINE_SCHEMA
from feedgate.plans.load import feed_table
from feedgate.runtime import run_concurrently
from feedgate.sources import ledger
from feedgate.sources.ledger import BatchReport
from feedgate.sources.tables import Table, collect_file_paths
from feedgate.sources.warehouse import QUARANTINE, Commit, Warehouse


def withdraw(
    warehouse: Warehouse, contract: FeedContract, batch: str, withdrawn_at: int
) -> None:
    """Delete a batch's rows from an insert-only table and from the quarantine in a single commit.

    The batch can then be redelivered, or the quarantine replayed to load later rows that were rejected as its
    duplicates. An upsert cannot be rolled back, because the table no longer has the overwritten rows.
    """
    if contract.upsert:
        raise ContractError(
            f"{contract.feed} is upserted, so its batches cannot be withdrawn"
        )
    in_batch = F.expr(
        lineage.batch_key("ingestion_header.source_file_location")
    ).eqNullSafe(batch)
    in_feed = F.col("ingestion_header.table_name").eqNullSafe(contract.feed)
    with warehouse.commit() as commit:
        run_concurrently(
            warehouse.spark,
            lambda: _delete_rows(
                commit, feed_table(warehouse, contract), contract.table_schema, in_batch
            ),
            lambda: _delete_rows(
                commit,
                warehouse.table(QUARANTINE),
                QUARANTINE_SCHEMA,
                in_batch & in_feed,
            ),
        )
        ledger.write_reports(
            commit, [BatchReport(contract.feed, batch, "withdrawn", withdrawn_at)]
        )


def _delete_rows(
    commit: Commit, table: Table, schema: StructType, condition: Column
) -> None:
    """Delete rows matching ``condition`` by rewriting their files. Only the ingestion header of other files is read."""
    if affected_paths := collect_file_paths(
        table.read(schema).where(condition).select("_metadata.file_path")
    ):
        affected_df = table.read(
            table.merged_schema(affected_paths), only=affected_paths
        )
        commit.write(table, affected_df.where(~condition), replacing=affected_paths)

"""Row counts from output tables, used to reconcile a warehouse after a split, a restart or file corruption."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from feedgate.functions import lineage, reasons
from feedgate.queries.workspace import Workspace
from feedgate.sources.snapshot import DEFECTS
from feedgate.sources.warehouse import QUARANTINE, UNMERGED, Warehouse


def count_rows_by_file(
    warehouse: Warehouse, feeds: Iterable[str], *, unmerged: bool = False
) -> DataFrame:
    """Count ``valid_rows`` in the feed tables and ``invalid_rows`` in the quarantine by source file and month."""

    def read_lineage(name: str) -> DataFrame:
        schema = StructType().add("ingestion_header", lineage.HEADER_TYPE)
        return warehouse.read(
            f"{UNMERGED}/{name}" if unmerged else name, schema
        ).selectExpr(
            "ingestion_header.source_file_location AS source_file",
            "process_month",
            f"{name != QUARANTINE} AS is_valid",
        )

    lineage_df = reduce(DataFrame.union, map(read_lineage, [*feeds, QUARANTINE]))
    return lineage_df.groupBy("source_file", "process_month").agg(
        F.expr("count_if(is_valid) AS valid_rows"),
        F.expr("count_if(NOT is_valid) AS invalid_rows"),
    )


def count_written_rows_by_batch(workspace: Workspace, feed: str) -> DataFrame:
    """Recompute the ledger's per-batch counts for an insert-only feed from its table and the quarantine."""
    quarantine_df = workspace.quarantine().where(F.col("table_name") == feed)
    df = quarantine_df.selectExpr(
        f"{lineage.batch_key('source_file_location')} AS process_date", "failed_reason"
    )
    df = df.union(
        workspace.table(feed)
        .where("process_date IS NOT NULL")
        .selectExpr("process_date", "NULL")
    )
    reason_col = F.col("failed_reason")
    return df.groupBy("process_date").agg(
        F.count_if(
            ~reason_col.isin(reasons.DUPLICATE_IN_BATCH, reasons.DUPLICATE_IN_TABLE)
        ).alias("invalid_rows"),
        F.count_if(reason_col == reasons.DUPLICATE_IN_BATCH).alias("repeated_rows"),
        F.count_if(reason_col == reasons.DUPLICATE_IN_TABLE).alias("rejected_rows"),
        F.count_if(reason_col.isNull()).alias("inserted_rows"),
    )


def summarize_readable_defects_by_month(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct defect count and latest ingestion time per month, skipping corrupt files."""
    schema = (
        StructType()
        .add("ingestion_header", lineage.HEADER_TYPE)
        .add("defect_car_id", StringType())
    )
    return (
        warehouse.read(DEFECTS, schema, skip_corrupt_files=True)
        .groupBy("process_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("defect_car_id").alias("defect_count"),
            F.max("ingestion_header.ingestion_time").alias("last_ingestion_time"),
        )
    )

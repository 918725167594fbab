"""Format rejected rows for the quarantine, summarize them and flag duplicates from retries.

All feeds share one quarantine table, so each row is stored as a header plus a map of target name to string value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from feedgate.contracts import FeedContract
from feedgate.functions import lineage, reasons, sql
from feedgate.functions.row_rules import dispatch_by_type
from feedgate.operators.joins import lookup_join
from feedgate.operators.validation import IS_VALID
from feedgate.runtime import PersistFn

_HEADER_TYPE = StructType(
    [
        *lineage.HEADER_TYPE,
        StructField("failed_reason", StringType()),
        StructField("table_name", StringType()),
    ]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("ingestion_header", _HEADER_TYPE),
        StructField("payload", MapType(StringType(), StringType())),
    ]
)


def to_quarantine_rows(
    rejected_df: DataFrame,
    contract: FeedContract,
    loaded_at: int,
    reason: str = "failed_reason",
    carry: Sequence[str] = (),
    month: str = lineage.MONTH,
) -> DataFrame:
    """Convert checked rows to the quarantine schema. ``reason`` and ``month`` are SQL expressions.

    Invalid rows keep their raw values so that the sender can see the error. Valid rows are rejected for their
    key, so they store the canonical text of the typed values used in the comparison.
    """
    canonical_expr = dispatch_by_type(
        contract.columns, "i", lambda column_type: column_type.canonical_text("cell")
    )
    values_expr = (
        f"IF({IS_VALID}, transform(cells, (cell, i) -> {canonical_expr}), cells)"
    )
    header_expr = lineage.header(
        loaded_at, failed_reason=reason, table_name=sql.literal(contract.feed)
    )
    return rejected_df.selectExpr(
        f"{header_expr} AS ingestion_header",
        f"map_from_arrays(coalesce(cell_names, {sql.text_array(contract.targets)}), {values_expr}) AS payload",
        *carry,
        f"{month} AS process_month",
    )


def count_by_rule(quarantine_df: DataFrame) -> DataFrame:
    """Count rejected rows and distinct source files per feed, month, rule and column."""
    rejected_df = quarantine_df.select("process_month", "ingestion_header.*")
    classified_df = rejected_df.selectExpr(
        "*", f"{reasons.classify_reason('failed_reason')} AS rule"
    )
    return classified_df.groupBy(
        "table_name", "process_month", "rule.rule_name", "rule.header_name"
    ).agg(
        F.count("*").alias("rejected_rows"),
        F.count_distinct("source_file_location").alias("source_files"),
    )


def flag_retry_copies(quarantine_df: DataFrame, persist: PersistFn) -> DataFrame:
    """Add ``is_retry_copy`` to a quarantine scan, true where an earlier load wrote an identical rejected row.

    Identical rows within one load are duplicates in the source, not retry copies. Rows are compared by SHA-256
    digest, so payloads are never grouped or sorted, and only digests seen in multiple loads are joined back.
    """
    dedup_key = """struct(
        process_month, ingestion_header.table_name, ingestion_header.source_file_location,
        ingestion_header.failed_reason, sort_array(map_entries(payload))
    )"""
    loaded_at = F.col("ingestion_header.ingestion_time")
    hashed_df = quarantine_df.selectExpr(
        "*", f"unhex(sha2(to_json({dedup_key}), 256)) AS _digest"
    )
    # Duplicates differ only by their position in the scan, which is stable across task retries.
    rejected_df = persist(
        hashed_df.withColumn("_place", F.monotonically_increasing_id())
    )
    loads_df = rejected_df.groupBy("_digest").agg(
        F.min(loaded_at).alias("_first"), F.max(loaded_at).alias("_last")
    )
    retried_df = loads_df.where("_first < _last").drop("_last")
    joined_df = lookup_join(
        rejected_df, retried_df, ["_digest"], spread_by="_place", how="left"
    )
    is_retry_copy = F.coalesce(loaded_at > F.col("_first"), F.lit(False))
    return joined_df.select(
        *quarantine_df.columns, is_retry_copy.alias("is_retry_copy")
    )

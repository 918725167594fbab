"""Derive batch delivery states from a listing of the landing directory, with one ``marker_path`` per row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions import lineage
from feedgate.sources.landing import (
    BATCH_PREFIX,
    CSV_SUFFIX,
    DELIVERED,
    FAILED,
    MARKERS,
    PROCESSED,
)

_MARKER_PATH = rf"^([^/]+)/{BATCH_PREFIX}([^/]+)/({'|'.join(MARKERS)})\z"


def parse_markers(listing: DataFrame) -> DataFrame:
    """Filter the listing to marker files, and extract ``feed``, ``process_date`` and ``marker`` from each path."""
    capture_groups = enumerate(("feed", "process_date", "marker"), start=1)
    return listing.where(F.col("marker_path").rlike(_MARKER_PATH)).withColumns(
        {
            name: F.regexp_extract("marker_path", _MARKER_PATH, index)
            for index, name in capture_groups
        }
    )


def resolve_state_markers(listing: DataFrame) -> DataFrame:
    """Return the highest-precedence ``marker`` of each batch that has one. It determines the batch's state."""
    precedence = F.array_position(F.lit(list(MARKERS)), F.col("marker"))
    return (
        parse_markers(listing)
        .groupBy("feed", "process_date")
        .agg(F.min_by("marker", precedence).alias("marker"))
    )


def due_batches(listing: DataFrame, cutoff: str) -> DataFrame:
    """Return the delivered batches dated on or before ``cutoff``, numbered in load order within each feed."""
    due_df = parse_markers(listing).where(
        (F.col("marker") == DELIVERED) & (F.col("process_date") <= cutoff)
    )
    return due_df.selectExpr(
        "feed",
        "process_date",
        f"{lineage.MONTH} AS process_month",
        "row_number() OVER (PARTITION BY feed ORDER BY process_date) AS load_order",
    )


def batch_states(listing: DataFrame, files: DataFrame) -> DataFrame:
    """Return the state and file counts of each batch that has a marker or appears in ``files``."""
    distinct_files = files.select("feed", "process_date", "file_name").distinct()
    entries = resolve_state_markers(listing).unionByName(
        distinct_files, allowMissingColumns=True
    )
    is_csv = F.col("file_name").endswith(CSV_SUFFIX)
    state_sql = f"""CASE max(marker)
        WHEN '{DELIVERED}' THEN 'delivered'
        WHEN '{FAILED}' THEN 'failed'
        WHEN '{PROCESSED}' THEN 'processed'
        ELSE 'incomplete'
    END"""
    return entries.groupBy("feed", "process_date").agg(
        F.expr(state_sql).alias("batch_state"),
        F.count_if(is_csv).alias("csv_files"),
        F.count_if(~is_csv).alias("ignored_files"),
    )


def flag_failure_spikes(df: DataFrame, *, history: int, factor: int) -> DataFrame:
    """Flag batches whose invalid row rate exceeds ``factor`` times that of the feed's previous ``history`` batches.

    ``df`` must have ``feed``, ``process_date`` and ``is_valid`` columns.
    """
    counts = df.groupBy("feed", "process_date").agg(
        F.count("*").alias("row_count"),
        F.expr("sum(IF(is_valid, 0, 1)) AS invalid_rows"),
    )
    window = (
        Window.partitionBy("feed").orderBy("process_date").rowsBetween(-history, -1)
    )
    baseline_rows = F.sum("row_count").over(window)
    baseline_invalid = F.sum("invalid_rows").over(window)
    # Cross-multiply as decimals to compare the rates exactly and without overflow.
    scaled_rate = F.col("invalid_rows").cast("decimal(17,0)") * baseline_rows
    scaled_threshold = (baseline_invalid * factor).cast("decimal(17,0)") * F.col(
        "row_count"
    )
    is_spike = F.coalesce(scaled_rate > scaled_threshold, F.lit(False))
    return counts.withColumns(
        {"baseline_share": baseline_invalid / baseline_rows, "is_spike": is_spike}
    )

"""Exact and approximate column profiles for reviewing feed contracts and detecting skew early."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contracts import FeedContract
from feedgate.functions import sql
from feedgate.functions.cell_types import DOUBLE
from feedgate.operators import profiling
from feedgate.runtime import scratch_folder
from feedgate.sources.key_summary import KeySummary
from feedgate.sources.snapshot import (
    DEFECT_KEY,
    DEFECTS,
    INSPECTIONS,
    RECORD_TABLES,
    REPAIRS,
    Snapshot,
)


def column_profile(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile each defect column by month: null count, type mismatch count, maximum length and numeric range."""
    snapshot = Snapshot(spark, snapshot_dir)
    return profiling.monthly_profile(
        snapshot.spread_records(DEFECTS), snapshot.contracts[DEFECTS]
    )


def top_bad_values(spark: SparkSession, snapshot_dir: str, top: int = 3) -> DataFrame:
    """Return the most frequent values that fail type validation, per feed and column."""
    return Snapshot(spark, snapshot_dir).per_feed(
        RECORD_TABLES, partial(profiling.commonest_unfit_values, top=top)
    )


def suggest_column_types(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the inferred and declared types of each column in the inspection and repair feeds."""

    def suggest_feed_types(records_df: DataFrame, contract: FeedContract) -> DataFrame:
        types_expr = sql.text_array(column.declared_type for column in contract.columns)
        declared_type_expr = f"map_from_arrays({sql.text_array(contract.targets)}, {types_expr})[column_name] AS declared_type"
        suggestions_df = profiling.suggest_types(records_df, contract.targets)
        return suggestions_df.selectExpr(
            "column_name", declared_type_expr, "* EXCEPT (column_name)"
        )

    return Snapshot(spark, snapshot_dir).per_feed(
        [INSPECTIONS, REPAIRS], suggest_feed_types, spread=True
    )


def approx_distinct_cells(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate the distinct count of raw values per defect column, to identify candidate keys and constants."""
    values_df = (
        Snapshot(spark, snapshot_dir)
        .spread_records(DEFECTS)
        .drop("row_id", "process_date", "file_name")
    )
    return profiling.estimate_distinct(values_df, values_df.columns)


def approx_frequent_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find defect, subdivision and run IDs that occur in at least 1% of defect rows, e.g. from a stuck counter."""
    records_df = Snapshot(spark, snapshot_dir).records(DEFECTS)
    return profiling.frequent_values(
        records_df, ["defect_car_id", "peak_sub_division_id", "run_id"], share=0.01
    )


def approx_value_quantiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate quantiles of defect magnitude per batch, to detect distribution drift between batches."""
    records_df = Snapshot(spark, snapshot_dir).records(DEFECTS)
    magnitudes_df = records_df.selectExpr(
        "process_date", f"abs({DOUBLE.value_if_fits('peak_value')}) AS size"
    )
    quantiles_df = (
        magnitudes_df.where(sql.is_finite("size"))
        .groupBy("process_date")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("size", [0.5, 0.9, 0.99], 2000).alias("at"),
        )
    )
    return quantiles_df.selectExpr(
        "process_date", "value_count", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
    )


def approx_stored_key_screen(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Flag defect rows whose key may already be stored, using a saved summary of the stored keys."""
    snapshot = Snapshot(spark, snapshot_dir)
    summary = KeySummary.save(
        snapshot.stored(DEFECTS), DEFECT_KEY, scratch_folder(spark)
    )
    incoming_keys_df = snapshot.records(DEFECTS).select("row_id", *DEFECT_KEY).dropna()
    return summary.screen(incoming_keys_df).select("row_id", "maybe_stored")

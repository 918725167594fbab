"""Reports on track inspection coverage, defect rates and overdue inspections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions import lineage, sql
from feedgate.functions.cell_types import INT
from feedgate.operators import intervals
from feedgate.sources.snapshot import (
    DEFECTS,
    INSPECTIONS,
    LOCATIONS,
    MISSING_INSPECTIONS,
    Snapshot,
)

_TRACK_KEY = ["subdivision_id", "track_id"]
_TRACK_MONTH_KEY = [*_TRACK_KEY, "process_month"]


def _to_track_intervals(
    df: DataFrame, low: str, high: str, *extra_columns: str
) -> DataFrame:
    """Convert rows to intervals by track and month, dropping those without a finite, positive length."""
    intervals_df = df.selectExpr(
        *_TRACK_KEY,
        f"{lineage.MONTH} AS process_month",
        f"{low} AS low",
        f"{high} AS high",
        *extra_columns,
    )
    return intervals_df.where(
        f"low < high AND {sql.is_finite('low')} AND {sql.is_finite('high')}"
    )


def _get_inspected_intervals(snapshot: Snapshot) -> DataFrame:
    runs_df = snapshot.valid_rows(
        INSPECTIONS, *_TRACK_KEY, "process_date", "start_mile", "end_mile", "run_id"
    )
    return _to_track_intervals(
        runs_df,
        "least(start_mile, end_mile)",
        "greatest(start_mile, end_mile)",
        "run_id",
    )


def inspection_coverage(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the merged inspection intervals per track and month, with their distinct run counts."""
    labelled_df = intervals.label_merged_intervals(
        _get_inspected_intervals(Snapshot(spark, snapshot_dir)), _TRACK_MONTH_KEY
    )
    return labelled_df.groupBy(
        *_TRACK_MONTH_KEY, F.col("unbroken_low").alias("from_mile")
    ).agg(F.max("high").alias("to_mile"), F.count_distinct("run_id").alias("run_count"))


def missing_inspections_covered(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """For each interval reported as uninspected, return the miles covered by that month's inspection records."""
    snapshot = Snapshot(spark, snapshot_dir)
    reports_df = snapshot.valid_rows(
        MISSING_INSPECTIONS,
        *_TRACK_KEY,
        "process_date",
        "milepoint_from",
        "milepoint_to",
    )
    reported_intervals_df = _to_track_intervals(
        reports_df, "milepoint_from", "milepoint_to"
    )
    coverage_df = intervals.covered_length(
        reported_intervals_df, _get_inspected_intervals(snapshot), _TRACK_MONTH_KEY
    )
    return coverage_df.withColumnsRenamed(
        {"low": "milepoint_from", "high": "milepoint_to", "covered": "covered_miles"}
    )


def _deduplicate_across_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only by batch, assigning each the month of its lowest batch key."""
    group_columns = [column for column in df.columns if column != "process_date"]
    return df.groupBy(*group_columns).agg(
        F.expr(f"min({lineage.MONTH}) AS process_month")
    )


def exceptions_per_100_miles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute defects per 100 inspected miles by subdivision and month, counting redelivered records once."""
    snapshot = Snapshot(spark, snapshot_dir)
    group_columns = ["subdivision_id", "process_month"]

    runs_df = _deduplicate_across_batches(
        snapshot.valid_rows(
            INSPECTIONS, "process_date", *snapshot.contracts[INSPECTIONS].key
        )
    )
    lengths_df = runs_df.selectExpr(
        *group_columns, "abs(end_mile - start_mile) AS miles"
    ).where(sql.is_finite("miles"))
    miles_df = lengths_df.groupBy(*group_columns).agg(
        F.sum("miles").alias("inspected_miles")
    )

    defects_df = snapshot.valid_rows(
        DEFECTS, "process_date", "defect_car_id", "peak_sub_division_id"
    ).selectExpr(
        "process_date",
        "defect_car_id",
        f"{INT.value_if_fits('peak_sub_division_id')} AS subdivision_id",
    )
    defect_counts_df = (
        _deduplicate_across_batches(defects_df)
        .groupBy(*group_columns)
        .agg(F.count("*").alias("defect_count"))
    )

    totals_df = miles_df.join(defect_counts_df, group_columns, "left").fillna(
        {"defect_count": 0}
    )
    return totals_df.selectExpr(
        "*", "try_divide(100 * defect_count, inspected_miles) AS per_100_miles"
    )


def overdue_locations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each track section's latest valid report and whether its next inspection was overdue at report time."""
    snapshot = Snapshot(spark, snapshot_dir)
    contract = snapshot.contracts[LOCATIONS]
    time_columns = {
        "report_seconds": "report_creation_date",
        "deadline_seconds": "next_inspection_to_date",
    }
    reports_df = snapshot.valid_rows(
        LOCATIONS, "functional_location", "row_id", *time_columns.values()
    ).selectExpr(
        "functional_location",
        "row_id",
        *(
            f"{contract[column].type.pattern.strict_millis(column)} div 1000 AS {alias}"
            for alias, column in time_columns.items()
        ),
    )
    latest_df = (
        reports_df.where("report_seconds IS NOT NULL")
        .groupBy("functional_location")
        .agg(F.expr("max(struct(report_seconds, row_id, deadline_seconds)) AS report"))
    )
    return latest_df.selectExpr(
        "functional_location",
        "report.row_id",
        "report.report_seconds",
        "report.deadline_seconds",
        "report.deadline_seconds < report.report_seconds AS is_overdue",
    )

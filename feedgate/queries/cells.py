"""Cell-level audits: validate raw strings against their declared types and report the parsed values."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedgate.contracts import ColumnSpec, FeedContract
from feedgate.functions.cell_types import BOOLEAN, DOUBLE, INT, LONG, CellType, Time
from feedgate.functions.row_rules import dispatch_by_type
from feedgate.functions.times import TimePattern
from feedgate.operators.profiling import column_name, unpivot, value_counts
from feedgate.sources.snapshot import (
    DEFECTS,
    INSPECTIONS,
    LOCATIONS,
    MISSING_INSPECTIONS,
    REPAIRS,
    Snapshot,
)


def _validate_distinct_values(
    records: DataFrame, contract: FeedContract, kind: CellType
) -> DataFrame:
    """Validate and parse all columns of one type. The rule runs once per distinct value, not once per cell."""
    counts = value_counts(
        records, [column.target for column in contract.declared_as(kind.label)]
    )
    return counts.selectExpr(
        "* EXCEPT (_index)",
        f"{kind.fits('cell_text')} AS fits",
        f"{kind.value_if_fits('cell_text')} AS typed_value",
    )


def _unpivot_non_null_cells(
    records: DataFrame, columns: Sequence[ColumnSpec]
) -> DataFrame:
    targets = [column.target for column in columns]
    return (
        unpivot(records, targets, "row_id")
        .where("cell_text IS NOT NULL")
        .selectExpr("*", column_name(targets))
    )


def check_int_cells(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report which distinct values in the defect feed's int columns fit in 32 bits and which would need 64."""
    snapshot = Snapshot(spark, snapshot_dir)
    return _validate_distinct_values(
        snapshot.records(DEFECTS), snapshot.contracts[DEFECTS], INT
    ).selectExpr(
        "* EXCEPT (typed_value)",
        "typed_value AS int_value",
        f"{LONG.value_if_fits('cell_text')} AS long_value",
    )


def check_boolean_cells(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Validate and parse the distinct values in the defect feed's boolean columns."""
    snapshot = Snapshot(spark, snapshot_dir)
    return _validate_distinct_values(
        snapshot.records(DEFECTS), snapshot.contracts[DEFECTS], BOOLEAN
    )


def check_double_cells(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Validate and parse the distinct values in the double columns of the repair and track section feeds."""
    return Snapshot(spark, snapshot_dir).per_feed(
        [REPAIRS, LOCATIONS], partial(_validate_distinct_values, kind=DOUBLE)
    )


def check_decimal_cells(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Classify the repair feed's decimal cells as ``kept``, ``unfit`` or ``lost`` (valid, but cast to null)."""
    snapshot = Snapshot(spark, snapshot_dir)
    columns = snapshot.contracts[REPAIRS].declared_as("decimal")
    is_valid = dispatch_by_type(columns, "_index", lambda kind: kind.fits("cell_text"))
    value = dispatch_by_type(columns, "_index", lambda kind: kind.value("cell_text"))
    cells = _unpivot_non_null_cells(snapshot.records(REPAIRS), columns).selectExpr(
        "*", f"{value} AS typed_value"
    )
    outcome = f"CASE WHEN typed_value IS NOT NULL THEN 'kept' WHEN {is_valid} THEN 'lost' ELSE 'unfit' END"
    return cells.selectExpr(
        "row_id", "column_name", f"{outcome} AS outcome", "typed_value"
    )


def check_time_cells(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the inspection feed's time cells that are invalid (``unfit``) or only pass ``lenient`` parsing."""

    def verdict_expr(kind: Time) -> str:
        is_strict = kind.pattern.is_strict("cell_text")
        is_valid = kind.fits("cell_text")
        return f"CASE WHEN NOT {is_strict} THEN IF({is_valid}, 'lenient', 'unfit') END"

    snapshot = Snapshot(spark, snapshot_dir)
    columns = snapshot.contracts[INSPECTIONS].declared_as("timestamp", "date")
    classified_df = _unpivot_non_null_cells(
        snapshot.records(INSPECTIONS), columns
    ).selectExpr(
        "row_id",
        "column_name",
        "cell_text",
        f"{dispatch_by_type(columns, '_index', verdict_expr)} AS verdict",
    )
    return classified_df.where("verdict IS NOT NULL")


def check_zoned_time_cells(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Validate the distinct values in the weekly reports' zoned time columns and extract their UTC offsets."""

    def audit_feed(records: DataFrame, contract: FeedContract) -> DataFrame:
        columns = contract.declared_as("timestamp", "date")
        is_valid = dispatch_by_type(
            columns, "_index", lambda kind: kind.fits("cell_text")
        )
        offset = dispatch_by_type(
            columns, "_index", lambda kind: kind.pattern.offset_minutes("cell_text")
        )
        counts = value_counts(records, [column.target for column in columns])
        return counts.selectExpr(
            "* EXCEPT (_index)", f"{is_valid} AS fits", f"{offset} AS offset_minutes"
        )

    return Snapshot(spark, snapshot_dir).per_feed(
        [MISSING_INSPECTIONS, LOCATIONS], audit_feed
    )


def parse_timestamps_millis(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Leniently parse repair status change and notification times to epoch milliseconds; null if unparseable."""
    pattern = TimePattern("yyyy-MM-dd HH:mm:ss.SSS")
    return (
        Snapshot(spark, snapshot_dir)
        .records(REPAIRS)
        .selectExpr(
            "row_id",
            f"{pattern.lenient_millis('status_change_time')} AS status_ms",
            f"{pattern.lenient_millis('notification_date')} AS notification_ms",
        )
    )

"""Profile the columns of raw string records, to check a feed against its contract or to draft one.

Rows are unpivoted during the scan and aggregated by column, so the query plan stays small for any column count.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.contracts import FeedContract
from feedgate.functions import lineage, sql
from feedgate.functions.cell_types import BOOLEAN, DOUBLE, INT, LONG, CellType, Time
from feedgate.functions.row_rules import dispatch_by_type
from feedgate.operators.validation import failing_cells
from feedgate.runtime import get_target_parallelism


def _timestamp_types(*patterns: str) -> dict[str, CellType]:
    return {pattern: Time("timestamp", pattern) for pattern in patterns}


# Candidates for type inference, most specific first. Families are mutually exclusive, and within a family a
# value that is valid for one type is valid for all later ones.
_TYPE_FAMILIES = (
    {"boolean": BOOLEAN},
    {"int": INT, "long": LONG, "double": DOUBLE},
    _timestamp_types("yyyy-MM-dd HH:mm:ss.SSS", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd"),
    _timestamp_types("HH:mm:ss", "mm:ss"),
)

# At 128 sketch groups, a task falls back from hash-based to sort-based aggregation and sorts all its input.
_SKETCHES_PER_SCAN = 100


def unpivot(records: DataFrame, columns: Sequence[str], *id_exprs: str) -> DataFrame:
    """Return one row per cell, with ``id_exprs``, ``_index`` (the position in ``columns``) and ``cell_text``."""
    cells = f"CAST({sql.array(map(sql.name, columns))} AS ARRAY<STRING>)"
    return records.selectExpr(*id_exprs, f"{cells} AS _cells").selectExpr(
        "* EXCEPT (_cells)", "posexplode_outer(_cells) AS (_index, cell_text)"
    )


def column_name(columns: Sequence[str]) -> str:
    """Build a select expression that maps ``_index`` back to the column name."""
    return f"{sql.text_array(columns)}[_index] AS column_name"


def value_counts(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``_index``, ``column_name``, ``cell_text`` and ``cell_count`` for each distinct non-null value."""
    counts = (
        unpivot(records, columns)
        .where("cell_text IS NOT NULL")
        .groupBy("_index", "cell_text")
        .count()
    )
    return counts.selectExpr(
        "_index", column_name(columns), "cell_text", "count AS cell_count"
    )


def monthly_profile(records: DataFrame, contract: FeedContract) -> DataFrame:
    """Compute null and invalid counts, maximum length and finite numeric range for each month and column."""

    def cast_to_double(dtype: CellType) -> str:
        return (
            f"double({dtype.value('cell_text')})"
            if dtype in (INT, LONG, DOUBLE)
            else "double(NULL)"
        )

    is_valid = dispatch_by_type(
        contract.columns, "_index", lambda dtype: dtype.fits("cell_text")
    )
    cells = (
        unpivot(records, contract.targets, f"{lineage.MONTH} AS _month")
        .selectExpr("*", f"cell_text IS NULL OR {is_valid} AS passes")
        .selectExpr(
            "*",
            f"IF(passes, {dispatch_by_type(contract.columns, '_index', cast_to_double)}, NULL) AS number",
        )
    )
    finite_value = f"IF({sql.is_finite('number')}, number, NULL)"
    profile = cells.groupBy("_month", "_index").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(*) - count(cell_text) AS null_cells"),
        F.expr("count_if(NOT passes) AS unfit_cells"),
        F.expr("max(length(cell_text)) AS max_length"),
        F.expr(f"min({finite_value}) AS min_value"),
        F.expr(f"max({finite_value}) AS max_value"),
    )
    return profile.selectExpr(
        "_month AS process_month",
        column_name(contract.targets),
        "* EXCEPT (_month, _index)",
    )


def commonest_unfit_values(
    records: DataFrame, contract: FeedContract, top: int
) -> DataFrame:
    """Return the ``top`` most frequent invalid values per column. Spark applies the limit before the rank shuffle."""
    invalid_cells = failing_cells(records, contract).where("cell_text IS NOT NULL")
    counts = invalid_cells.groupBy("column_name", "cell_text").agg(
        F.count("*").alias("cell_count")
    )
    rank = F.row_number().over(
        Window.partitionBy("column_name").orderBy(F.desc("cell_count"), "cell_text")
    )
    ranked = counts.select(
        "column_name", rank.alias("value_rank"), "cell_text", "cell_count"
    )
    return ranked.where(F.col("value_rank") <= top)


def _most_specific_type(cell: str) -> str:
    """Build SQL for a cell's most specific type. Each family's widest type is checked first to short-circuit."""

    def build_when_clause(family: dict[str, CellType]) -> str:
        *narrower_types, (type_name, widest_type) = family.items()
        result = sql.literal(type_name)
        for type_name, dtype in reversed(narrower_types):
            result = f"IF({dtype.fits(cell)}, {sql.literal(type_name)}, {result})"
        return f"WHEN {widest_type.fits(cell)} THEN {result}"

    return f"CASE {' '.join(map(build_when_clause, sorted(_TYPE_FAMILIES, key=len, reverse=True)))} END"


def suggest_types(
    records: DataFrame, columns: Sequence[str], min_percent: int = 95
) -> DataFrame:
    """Infer the most specific type that matches at least ``min_percent`` of each column's non-null values."""

    def build_candidate(type_names: Sequence[str]) -> str:
        match_count = (
            f"sum(IF(array_contains({sql.text_array(type_names)}, type), count, 0))"
        )
        return f"named_struct('type', {sql.literal(type_names[-1])}, 'fitting', {match_count})"

    non_null_cells = unpivot(records, columns).where("cell_text IS NOT NULL")
    type_counts = non_null_cells.groupBy(
        "_index", F.expr(_most_specific_type("cell_text")).alias("type")
    ).count()
    candidates = sql.array(
        build_candidate(list(family)[: i + 1])
        for family in _TYPE_FAMILIES
        for i in range(len(family))
    )
    counts = type_counts.groupBy("_index").agg(
        F.sum("count").alias("filled"), F.expr(candidates).alias("choices")
    )
    best_match = f"get(filter(choices, choice -> choice.fitting * 100 >= filled * {min_percent}), 0)"
    return (
        _include_all_columns(counts, columns)
        .selectExpr("*", f"{best_match} AS best")
        .selectExpr(
            "column_name",
            "coalesce(best.type, 'string') AS suggested_type",
            "coalesce(filled, 0) AS filled_cells",
            "coalesce(best.fitting, filled, 0) AS fitting_cells",
        )
    )


def estimate_distinct(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and HyperLogLog ``distinct_estimate`` (standard error 0.8%)."""

    def estimate_batch(column_batch: Sequence[str]) -> DataFrame:
        non_null_cells = unpivot(records, column_batch).where("cell_text IS NOT NULL")
        counts = non_null_cells.groupBy("_index").agg(
            F.count("*").alias("filled"),
            # Hash the values first, because the sketch ignores empty strings.
            F.expr(
                "hll_sketch_estimate(hll_sketch_agg(xxhash64(cell_text), 14)) AS estimate"
            ),
        )
        return _include_all_columns(counts, column_batch).selectExpr(
            "column_name",
            "coalesce(filled, 0) AS filled_cells",
            "coalesce(least(estimate, filled), 0) AS distinct_estimate",
        )

    return reduce(
        DataFrame.union, map(estimate_batch, batched(columns, _SKETCHES_PER_SCAN))
    )


def _include_all_columns(column_stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``column_name`` and ensure every column has a row, even if it has no non-null values."""
    names = column_stats.sparkSession.sql(
        f"SELECT posexplode({sql.text_array(columns)}) AS (_index, column_name)"
    )
    return names.join(column_stats, "_index", "left")


def frequent_values(
    records: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find heavy hitters: every value that occurs in at least ``share`` of the rows, and none below half that.

    Each column's sketch tracks 30 times as many values as can reach that frequency, which bounds the count error
    to a tenth of ``share`` of the rows. Only the sketches are shuffled, one set per task.
    """
    top_k = int(2 / share)
    sketches = sql.array(
        f"approx_top_k({sql.name(column)}, {top_k}, {15 * top_k})" for column in columns
    )
    return (
        records.coalesce(get_target_parallelism(records.sparkSession))
        .selectExpr("count(*) AS total", f"{sketches} AS tops")
        .selectExpr("total", "posexplode(tops) AS (_index, top)")
        .selectExpr("total", "_index", "inline(top)")
        .where(f"item IS NOT NULL AND count >= total * {0.75 * share}D")
        .selectExpr(
            column_name(columns), "item AS cell_text", "count AS count_estimate"
        )
    )

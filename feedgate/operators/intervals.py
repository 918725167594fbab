"""Merge one-dimensional intervals, such as track mileage ranges, and measure their coverage of other intervals.

An interval has finite endpoints ``low`` < ``high``. Both operators run a sweep line over each group, which
avoids pairwise joins and keeps the work linear regardless of how many intervals overlap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.running import OrderedGroups, running_max, running_sum

# Lengths are summed as decimals so that differences of running sums are exact. The rare lengths too large for
# that are summed separately, so they do not cost the others precision.
_EXACT_TYPE, _EXACT_BELOW = "decimal(25,15)", 1e9


def label_merged_intervals(
    intervals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Label each distinct interval with ``unbroken_low``, the start of the merged interval that contains it.

    Intervals that overlap or touch are merged.
    """
    tiebreaker_cols = [
        column for column in intervals.columns if column not in (*group_cols, "low")
    ]
    sweep = (
        OrderedGroups.of(intervals.distinct(), group_cols, ["low", *tiebreaker_cols])
        .preceding(reach=running_max("high"))
        .with_columns(start=F.expr("IF(low <= reach, NULL, low)"))
        .preceding(last_start=running_max("start"))
    )
    return sweep.rows.select(
        *intervals.columns, F.coalesce("start", "last_start").alias("unbroken_low")
    )


def covered_length(
    query_intervals: DataFrame, covering_intervals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct ``query_intervals`` with the length ``covered`` by the union of ``covering_intervals``.

    The sweep computes cumulative coverage at both endpoints of each query interval and takes the difference.
    """
    endpoints = query_intervals.selectExpr(
        *group_cols, "low", "high", "explode(array(low, high)) AS point"
    )
    covering_starts = covering_intervals.selectExpr(
        *group_cols, "low AS point", "high AS covers_to"
    )
    points = endpoints.unionByName(covering_starts, allowMissingColumns=True).distinct()
    coverage_delta = F.expr("IF(reach > previous, least(reach, point) - previous, 0)")
    sweep = (
        OrderedGroups.of(points, group_cols, ["point", "covers_to", "low", "high"])
        .preceding(previous=running_max("point"), reach=running_max("covers_to"))
        .with_columns(
            gain=F.when(coverage_delta < _EXACT_BELOW, coverage_delta)
            .otherwise(0)
            .cast(_EXACT_TYPE),
            long_gain=F.when(coverage_delta >= _EXACT_BELOW, coverage_delta).otherwise(
                0
            ),
        )
        .preceding(gained=running_sum("gain"), long_gained=running_sum("long_gain"))
    )
    coverage_expr = """
        double(max(gained + gain) - min(gained + gain))
        + (max(long_gained + long_gain) - min(long_gained + long_gain))
    """
    grouped_endpoints = sweep.rows.where("low IS NOT NULL").groupBy(
        *group_cols, "low", "high"
    )
    return grouped_endpoints.agg(
        F.expr(f"least({coverage_expr}, high - low) AS covered")
    )

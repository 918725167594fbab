"""Compute outlier bounds (Tukey's fences) from exact quartiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.operators.running import OrderedGroups, running_sum


def quartile_fences(
    rows: DataFrame, group_col: str, value_col: str, *, reach: float, min_count: int
) -> DataFrame:
    """Return the bounds Q1 - ``reach`` * IQR and Q3 + ``reach`` * IQR for groups of at least ``min_count`` rows.

    Ranks come from running counts, because Spark's exact percentile collects a group's values in a single task.
    """
    histogram = rows.groupBy(group_col, value_col).agg(F.count("*").alias("copies"))
    ranked = OrderedGroups.of(histogram, [group_col], [value_col]).around(
        preceding={"below": running_sum("copies")},
        following={"above": running_sum("copies")},
    )

    def compute_quartile(n: int) -> Column:
        return F.expr(
            f"min({value_col}) FILTER (WHERE 4 * (below + copies) >= {n} * (below + copies + above))"
        )

    quartiles = ranked.rows.groupBy(group_col).agg(
        compute_quartile(1).alias("first"),
        compute_quartile(3).alias("third"),
        F.sum("copies").alias("total"),
    )
    margin = reach * (F.col("third") - F.col("first"))
    return quartiles.where(F.col("total") >= min_count).select(
        group_col,
        (F.col("first") - margin).alias("low_limit"),
        (F.col("third") + margin).alias("high_limit"),
    )

"""Skew-resistant running aggregates over groups of any size.

A plain window processes each group in a single task. Here, rows are first range-partitioned by the group and sort
columns into slices of roughly equal size. Windows then run per slice, and groups that span slices carry their
partial aggregates over. These few partial aggregates are precomputed, so the final plan shuffles the rows once
no matter how many aggregates are chained.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedgate.runtime import checkpoint


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` and a function that combines two partial results, either of which may be null."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Return a running sum that is zero for an empty window frame."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class OrderedGroups:
    """Range-partitioned rows with their partition ID in the ``_slice`` column."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition ``df``, which must be unique on ``group_cols`` and ``order_cols`` combined."""
        partitioned_df = df.repartitionByRange(*group_cols, *order_cols)
        # Range boundaries are sampled, so checkpoint to keep them the same for all downstream steps.
        return cls(
            checkpoint(partitioned_df.withColumn("_slice", F.spark_partition_id())),
            group_cols,
            order_cols,
        )

    def with_columns(self, **columns: Column) -> "OrderedGroups":
        return replace(self, rows=self.rows.withColumns(columns))

    def preceding(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add aggregates over the preceding rows in each row's group."""
        return self.around(aggregates, {})

    def around(
        self,
        preceding: Mapping[str, RunningAggregate],
        following: Mapping[str, RunningAggregate],
    ) -> "OrderedGroups":
        """Add aggregates over the preceding and following rows in each group, sharing one table of slice totals."""

        def build_window(
            name: str, partition_cols: Sequence[str], order_cols: Sequence[str]
        ) -> WindowSpec:
            spec = Window.partitionBy(*partition_cols).orderBy(
                *map(F.asc if name in preceding else F.desc, order_cols)
            )
            return spec.rowsBetween(Window.unboundedPreceding, -1)

        aggregates = {**preceding, **following}
        slice_cols = [*self.group, "_slice"]
        slice_totals_df = self.rows.groupBy(*slice_cols).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        # Use a struct as the join key to make the join null-safe.
        join_key = F.struct(*slice_cols).alias("_part")
        carryover_df = slice_totals_df.select(
            join_key,
            F.count("*").over(Window.partitionBy(*self.group)).alias("_slices"),
            *(
                agg.aggregate(name)
                .over(build_window(name, self.group, ["_slice"]))
                .alias(f"_{name}")
                for name, agg in aggregates.items()
            ),
        )
        # Only a slice's first and last groups can span slices, so this broadcasts at most two rows per slice.
        spanning_df = F.broadcast(
            checkpoint(carryover_df.where("_slices > 1").drop("_slices"))
        )
        local_aggs = {
            name: agg.aggregate(agg.value).over(
                build_window(name, slice_cols, self.order)
            )
            for name, agg in aggregates.items()
        }
        combined = (
            agg.combine(local_aggs[name], F.col(f"_{name}")).alias(name)
            for name, agg in aggregates.items()
        )
        df = (
            self.rows.select("*", join_key)
            .join(spanning_df, "_part", "left")
            .select(*self.rows.columns, *combined)
        )
        return replace(self, rows=df)

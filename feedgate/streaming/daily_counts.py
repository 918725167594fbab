"""Running daily counts of rows and distinct keys that stay exact with late or duplicate rows.

Without a watermark, Spark's built-in deduplication would keep every key in executor state indefinitely and send all
duplicates of a key to one task. Instead, duplicates are aggregated before the shuffle, and previously seen keys are
stored in a table partitioned by event month, so each micro-batch reads only the partitions it touches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedgate.runtime import PersistFn, materialize, run_concurrently
from feedgate.sources.warehouse import Commit, Warehouse
from feedgate.streaming.increments import commit_each_micro_batch


@dataclass(frozen=True)
class DailyCounts:
    """Counts of ``events`` per ``date`` and ``group``. All event columns form the key and must be non-null."""

    warehouse: Warehouse
    name: str
    events: DataFrame
    date: str
    group: Sequence[str]

    @property
    def _as_stored(self) -> DataFrame:
        """Events with the date cast to string, since ORC would shift the ten days missing from its calendar in 1582."""
        return self.events.withColumn(self.date, F.col(self.date).cast("string"))

    def writer(self, checkpoint_dir: str) -> DataStreamWriter:
        return commit_each_micro_batch(
            self._as_stored, self.warehouse, checkpoint_dir, self._stage
        )

    def read(self) -> DataFrame:
        """Return the current ``row_count`` and ``key_count`` per day and group."""
        schema = self._as_stored.selectExpr(
            self.date, *self.group, "0L AS row_count", "0L AS key_count"
        ).schema
        return self._add_up(self.warehouse.read(self.name, schema)).withColumn(
            self.date, F.to_date(self.date)
        )

    def _add_up(self, counts_df: DataFrame, *extra_group_cols: str) -> DataFrame:
        sum_exprs = (
            F.sum(column).alias(column) for column in ("row_count", "key_count")
        )
        return counts_df.groupBy(self.date, *self.group, *extra_group_cols).agg(
            *sum_exprs
        )

    def _stage(self, commit: Commit, batch_df: DataFrame, persist: PersistFn) -> None:
        key_cols = self.events.columns
        counts_df = batch_df.groupBy(*key_cols).agg(F.count("*").alias("row_count"))
        counts_df = persist(
            counts_df.selectExpr(
                "*", f"replace(left({self.date}, 7), '-') AS process_month"
            )
        )
        months = [
            row.process_month
            for row in counts_df.select("process_month").distinct().collect()
        ]

        keys_table = self.warehouse.table(f"{self.name}_keys")
        seen_keys_df = keys_table.read(batch_df.schema).where(
            F.col("process_month").isin(months)
        )
        flagged_df = counts_df.join(
            seen_keys_df.select(*key_cols, F.lit(0).alias("key_count")),
            key_cols,
            "left",
        )
        flagged_df = materialize(persist(flagged_df.fillna({"key_count": 1})))
        new_keys_df = flagged_df.where("key_count = 1").select(
            *key_cols, "process_month"
        )
        deltas_df = self._add_up(flagged_df, "process_month")
        # Late rows span many month partitions. Without a rebalance, every task would write a small file to each.
        run_concurrently(
            self.warehouse.spark,
            lambda: commit.write(
                keys_table, new_keys_df.hint("rebalance", "process_month")
            ),
            lambda: commit.write(
                self.warehouse.table(self.name),
                deltas_df.hint("rebalance", "process_month"),
            ),
        )

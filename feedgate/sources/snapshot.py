"""A snapshot of the track inspection feeds: one directory of Parquet tables, named ``<table>.parquet``.

===============================  ==================================================
``feed_contracts``               the feed contracts, one JSON entry per row
``batch_markers``                a listing of the landing directory's marker files
the tables in ``RECORD_TABLES``  raw records with string values, before validation
``csv_lines``                    raw CSV lines for the remaining feeds
the tables in ``STORED_TABLES``  typed tables written by previous loads
``stored_rejects``               records quarantined by previous loads
===============================  ==================================================
"""

import json
import math
from collections.abc import Callable, Iterable
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contracts import Contracts, FeedContract
from feedgate.functions import lineage
from feedgate.operators.validation import valid_rows
from feedgate.runtime import run_concurrently, read_parquet_in_splits
from feedgate.sources.files import Files

DEFECTS = "exception"
REPAIRS = "remedialAction"
INSPECTIONS = "inspectionRecord"
MISSING_INSPECTIONS = "missingInspection"
LOCATIONS = "functionalLocation"
COMPLIANCE = "trackCompliance"
TEST_FEED = "test"

RECORD_TABLES = {
    DEFECTS: "track_exceptions",
    REPAIRS: "remedial_actions",
    INSPECTIONS: "inspection_records",
    MISSING_INSPECTIONS: "missing_inspections",
    LOCATIONS: "functional_locations",
}
STORED_TABLES = {DEFECTS: "stored_exceptions", REPAIRS: "stored_actions"}

DEFECT_KEY = ["defect_car_id", "status_change", "status_change_time"]

# Parquet's default row group size, Spark's minimum file split size, and the minimum input that justifies a task.
_ROW_GROUP_BYTES = 128 << 20
_LEAST_SPLIT_BYTES = 4 << 20
_LEAST_TASK_BYTES = 256 << 10
# Validated rows are many times larger than their Parquet input, and each partition is cached as a single block.
_MAX_TASK_BYTES = 32 << 20
# A cached cell takes about 7 bytes, regardless of its size on disk.
_MOST_HELD_CELLS = 50_000_000


class Snapshot:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    @property
    def contract_entries(self) -> DataFrame:
        return self.spark.read.schema("entry_no BIGINT, entry_json STRING").parquet(
            self._path("feed_contracts")
        )

    @cached_property
    def contracts(self) -> Contracts:
        """The parsed feed contracts. Safe to collect: there is one entry per feed, regardless of data volume."""
        return Contracts(
            json.loads(entry_json)
            for _, entry_json in sorted(self.contract_entries.collect())
        )

    def records(self, feed: str) -> DataFrame:
        return self.table(RECORD_TABLES[feed])

    def spread_records(self, feed: str) -> DataFrame:
        """Return the feed's records, partitioned for CPU- or memory-intensive processing.

        Reading in small splits gives a larger table more tasks rather than larger ones. However, a row group is
        always read by a single task, so a table with too few row groups to use half the cores is repartitioned.
        Other tables are not shuffled.
        """
        path = self._path(RECORD_TABLES[feed])
        df = read_parquet_in_splits(self.spark, path, _MAX_TASK_BYTES)
        size_bytes = Files(self.spark).size(path)
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism, size_bytes // _LEAST_TASK_BYTES
        )
        if num_tasks < 2 or size_bytes > _ROW_GROUP_BYTES * num_tasks / 2:
            return df
        if (
            size_bytes > _LEAST_SPLIT_BYTES
            and df.select(F.spark_partition_id()).distinct().count() >= num_tasks / 2
        ):
            return df
        return df.repartition(
            max(num_tasks, math.ceil(size_bytes / _MAX_TASK_BYTES)), "row_id"
        )

    def records_to_hold(self, feed: str) -> DataFrame:
        """Return ``spread_records`` with each partition small enough to cache as a single block.

        Small splits do not guarantee this, since a row group can be arbitrarily large. Rows are therefore counted
        per partition, which reads no column data. If any partition exceeds the limit, the data is repartitioned
        to at most half the limit per partition.
        """
        df = self.spread_records(feed)
        size_bytes = Files(self.spark).size(self._path(RECORD_TABLES[feed]))
        if size_bytes <= _LEAST_SPLIT_BYTES:
            return df
        num_columns = len(df.columns)
        partition_counts_df = df.groupBy(F.spark_partition_id()).count()
        cell_counts = [
            row_count * num_columns for _, row_count in partition_counts_df.collect()
        ]
        if max(cell_counts, default=0) <= _MOST_HELD_CELLS:
            return df
        min_partitions = math.ceil(
            max(2 * sum(cell_counts) / _MOST_HELD_CELLS, size_bytes / _MAX_TASK_BYTES)
        )
        return df.repartition(
            max(self.spark.sparkContext.defaultParallelism, min_partitions), "row_id"
        )

    def valid_rows(self, feed: str, *columns: str) -> DataFrame:
        """Return the given columns of the feed's valid records, cast to their contract types."""
        return valid_rows(self.records(feed), self.contracts[feed], *columns)

    def stored(self, feed: str) -> DataFrame:
        return self.table(STORED_TABLES[feed])

    def stored_and_valid_rows(self, feed: str, *columns: str) -> DataFrame:
        """Union the given columns of the stored rows and the valid records, without deduplicating."""
        return self.stored(feed).select(*columns).union(self.valid_rows(feed, *columns))

    def lines(self, *feeds: str) -> DataFrame:
        """Return the CSV lines of the given feeds (all feeds by default) with a ``source_file`` column."""
        lines_df = self.table("csv_lines").selectExpr(
            "*", f"{lineage.source_file('feed')} AS source_file"
        )
        return lines_df.where(F.col("feed").isin(*feeds)) if feeds else lines_df

    def per_feed(
        self,
        feeds: Iterable[str],
        report_fn: Callable[[DataFrame, FeedContract], DataFrame],
        spread: bool = False,
    ) -> DataFrame:
        """Apply ``report_fn`` to each feed's records and union the results, with ``feed`` as the first column."""
        read_records = self.spread_records if spread else self.records

        def build_feed_report(contract: FeedContract) -> DataFrame:
            return report_fn(read_records(contract.feed), contract).select(
                F.lit(contract.feed).alias("feed"), "*"
            )

        reports = run_concurrently(
            self.spark,
            *(partial(build_feed_report, self.contracts[feed]) for feed in feeds),
        )
        return reduce(DataFrame.union, reports)

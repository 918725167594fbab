"""Delivery sources that read a feed's batches from CSV files or from a table of previously parsed records."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.contracts import FeedContract
from feedgate.functions import lineage
from feedgate.operators import csv_records
from feedgate.operators.validation import check_records
from feedgate.runtime import PersistFn, compute_metrics, pin_partitions
from feedgate.sources.landing import CSV_SUFFIX, CSV_GLOB, Landing, unescape_path_sql

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_TASK_ROW_BITS = 33


class DeliverySource(Protocol):
    def with_files(self, feed: str, batches: Sequence[str]) -> list[str]:
        """Return the batches that contain at least one .CSV file."""

    def checked_rows(
        self, contract: FeedContract, batches: Sequence[str], persist: PersistFn
    ) -> DataFrame:
        """Return the batches' .CSV rows with validation results, as described in ``feedgate.operators.validation``."""


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file and input split to each line of a batch or streaming text scan."""
    encoded_path = "substring_index(_metadata.file_path, '/', -3)"
    decoded_path = unescape_path_sql(f"url_decode(replace({encoded_path}, '+', '%2B'))")
    return text_df.selectExpr(
        f"IF(contains({encoded_path}, '%'), {decoded_path}, {encoded_path}) AS source_file",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_block_length AS split_length",
        "value AS line_text",
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` and a per-file sort key, ``line_no``, to the output of ``add_file_metadata``.

    Large files stay split across tasks, and nothing is shuffled or persisted. Text is cast to binary while the
    partitions are pinned, to preserve bytes that are not valid UTF-8.
    """
    binary_df = lines_df.selectExpr(
        "* EXCEPT (line_text)", "binary(line_text) AS bytes"
    )
    numbered_df = pin_partitions(
        binary_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    return numbered_df.selectExpr(
        "* EXCEPT (bytes)",
        "(split_start, row_id) AS line_no",
        "string(bytes) AS line_text",
    )


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header, split size (``split_bytes``) and split offset in its batch (``earlier_splits``)."""
    # A file's splits have at most two distinct lengths. Including collect_set makes Spark use a hash aggregate
    # instead of the sort aggregate it would otherwise use to select the header text.
    split_aggs = F.expr("array_max(collect_set(split_length)) AS split_bytes"), F.expr(
        "max(split_start) AS last_start"
    )
    batch_window = Window.partitionBy(F.expr(lineage.batch_key("source_file"))).orderBy(
        "source_file"
    )
    split_count = F.expr("last_start DIV split_bytes + 1")
    headers_df = csv_records.file_headers(lines_df, *split_aggs)
    return headers_df.withColumn(
        "earlier_splits", F.sum(split_count).over(batch_window) - split_count
    ).drop("last_start")


def validate_lines(
    lines_df: DataFrame, contract: FeedContract, persist: PersistFn
) -> DataFrame:
    """Parse and validate numbered lines. Within a batch, file names determine the delivery order."""
    split_index = "earlier_splits + split_start DIV split_bytes"
    row_index = f"row_id & {(1 << _TASK_ROW_BITS) - 1}"
    records = csv_records.check_records(lines_df, contract, extract_headers(lines_df))
    columns = [
        "row_id",
        "process_date",
        "source_file",
        "failed_reason",
        "cells",
        "cell_names",
    ]
    return persist(
        records.selectExpr(
            *columns,
            f"shiftleft({split_index}, {_TASK_ROW_BITS}) | ({row_index}) AS position",
        )
    )


class CsvDeliverySource:
    """Reads batches of CSV files from the landing directory, parsing each file with its own header."""

    def __init__(self, landing: Landing, skip_corrupt_files: bool = False):
        self._landing = landing
        self._skip_corrupt_files = skip_corrupt_files

    def with_files(self, feed: str, batches: Sequence[str]) -> list[str]:
        return [batch for batch in batches if any(self._landing.csv_files(feed, batch))]

    def lines(self, feed: str, batches: Sequence[str]) -> DataFrame:
        """Read the batches' .CSV files as numbered lines. Each batch must contain at least one .CSV file."""
        self._landing.bring_into_reach(
            file
            for batch in batches
            for file in self._landing.delivered_files(feed, batch)
        )
        reader = self._landing.files.spark.read.option(
            "ignoreCorruptFiles", self._skip_corrupt_files
        )
        text_df = reader.text(
            [self._landing.csv_glob(feed, batch) for batch in batches],
            pathGlobFilter=CSV_GLOB,
        )
        return add_line_numbers(add_file_metadata(text_df))

    def checked_rows(
        self, contract: FeedContract, batches: Sequence[str], persist: PersistFn
    ) -> DataFrame:
        return validate_lines(self.lines(contract.feed, batches), contract, persist)


class TableDeliverySource:
    """Reads a table of ``row_id``, ``process_date``, ``file_name`` and string columns with their target names."""

    def __init__(self, records: DataFrame):
        self._records = records.where(F.col("file_name").endswith(CSV_SUFFIX))

    def _of(self, batches: Sequence[str]) -> DataFrame:
        return self._records.where(F.col("process_date").isin(*batches))

    def with_files(self, feed: str, batches: Sequence[str]) -> list[str]:
        return sorted(
            compute_metrics(
                self._of(batches).select("process_date"),
                found="collect_set(process_date)",
            )["found"]
        )

    def checked_rows(
        self, contract: FeedContract, batches: Sequence[str], persist: PersistFn
    ) -> DataFrame:
        return persist(check_records(self._of(batches), contract))

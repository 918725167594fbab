"""Export quarantined rows as CSV files for their senders to correct and resubmit."""

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.contracts import Contracts
from feedgate.functions import csv_text, reasons, sql
from feedgate.runtime import run_concurrently, written
from feedgate.sources.files import Files
from feedgate.sources.landing import CSV_SUFFIX, write_line_files

# Each file is written by a single task, so large feeds are split into files of about this size.
FILE_BYTES = 128 * 1024 * 1024


def correctable_records(quarantine_df: DataFrame, contracts: Contracts) -> DataFrame:
    """Return the rejected rows a sender can correct, with their raw values in declared order as CSV ``record_text``.

    Excludes duplicates, which need no correction, and feeds without a contract, which have no column order.
    """
    duplicate_reasons = sql.text_array(
        [reasons.DUPLICATE_IN_BATCH, reasons.DUPLICATE_IN_TABLE]
    )
    targets = sql.case(
        "feed",
        {feed: sql.text_array(contracts[feed].targets) for feed in contracts.feeds},
        "array('')",
    )
    rejected_df = quarantine_df.selectExpr(
        "ingestion_header.table_name AS feed",
        "process_month",
        "ingestion_header.source_file_location AS source_file",
        "ingestion_header.failed_reason",
        "payload",
    )
    correctable_df = rejected_df.where(F.col("feed").isin(contracts.feeds))
    correctable_df = correctable_df.where(
        f"array_contains({duplicate_reasons}, failed_reason) IS NOT TRUE"
    )
    csv_line = csv_text.line(f"transform({targets}, target -> payload[target])")
    return correctable_df.selectExpr("* EXCEPT (payload)", f"{csv_line} AS record_text")


def export_rejects(
    files: Files,
    quarantine_df: DataFrame,
    contracts: Contracts,
    folder: str,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write the ``correctable_records`` to a new ``folder`` and return them. The quarantine is not modified.

    Each ``FEED/rejects-N.CSV`` starts with the contract's header row. The JSON Lines files in ``FEED/reasons`` give
    the source file and failure reason for each ``file_name`` and ``line_no``, counting the header as line 1.
    """
    if files.exists(folder):
        raise FileExistsError(folder)
    records_df = written(
        correctable_records(quarantine_df, contracts).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    sizes = dict(
        records_df.groupBy("feed")
        .agg(F.sum(F.octet_length("record_text") + 1))
        .collect()
    )
    file_count = sql.case(
        "feed",
        {feed: str(math.ceil(size / file_bytes)) for feed, size in sizes.items()},
        "1",
    )
    file_name = (
        f"format_string('rejects-%05d{CSV_SUFFIX}', pmod(xxhash64(id), {file_count}))"
    )
    bucketed_df = records_df.withColumn("file_name", F.expr(file_name))

    header = sql.case(
        "feed",
        {
            feed: csv_text.line(sql.text_array(contracts[feed].headers))
            for feed in sizes
        },
        "''",
    )
    headers_df = (
        bucketed_df.select("feed", "file_name")
        .distinct()
        .selectExpr("*", "-1L AS id", f"{header} AS record_text")
    )
    lines_df = headers_df.union(bucketed_df.select(headers_df.columns)).selectExpr(
        "concat(feed, '/', file_name)", "id", "record_text"
    )
    line_no = (
        F.row_number().over(Window.partitionBy("feed", "file_name").orderBy("id")) + 1
    )
    reasons_df = bucketed_df.select(
        "feed", "file_name", line_no.alias("line_no"), "source_file", "failed_reason"
    )

    def write_reasons(feed: str) -> None:
        reasons_df.where(F.col("feed") == feed).drop("feed").write.json(
            f"{folder}/{feed}/reasons"
        )

    write_records = partial(
        write_line_files,
        files,
        folder,
        lines_df.toDF("source_file", "line_no", "line_text"),
    )
    run_concurrently(
        files.spark, write_records, *(partial(write_reasons, feed) for feed in sizes)
    )
    return records_df.drop("id")

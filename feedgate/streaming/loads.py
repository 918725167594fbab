"""Validate, split and merge feeds as they arrive."""

import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedgate.contracts import FeedContract
from feedgate.operators.validation import check_records
from feedgate.plans.load import LoadOptions, stage_merge, stage_split
from feedgate.runtime import PersistFn, materialize, run_concurrently
from feedgate.sources import ledger
from feedgate.sources.deliveries import (
    validate_lines,
    add_file_metadata,
    add_line_numbers,
)
from feedgate.sources.files import escape_glob
from feedgate.sources.landing import BATCH_PREFIX, CSV_GLOB, Landing
from feedgate.sources.warehouse import Commit, Warehouse
from feedgate.streaming.increments import commit_each_micro_batch


def get_stream_options(contract: FeedContract) -> LoadOptions:
    """Return streaming load options. Rows can arrive out of order, so upserts track each row's source position."""
    return LoadOptions(restamp=False, any_order=contract.upsert)


def merge_stream(
    records: DataFrame,
    contract: FeedContract,
    warehouse: Warehouse,
    position_folder: str,
) -> DataStreamWriter:
    """Merge a stream of records into the feed's table according to its contract, and quarantine rejected records."""

    def stage_batch(commit: Commit, checked_df: DataFrame, persist: PersistFn) -> None:
        ledger.write_reports(
            commit,
            stage_merge(
                commit, persist(checked_df), contract, get_stream_options(contract)
            ),
        )

    return commit_each_micro_batch(
        check_records(records, contract), warehouse, position_folder, stage_batch
    )


def split_stream(
    records: DataFrame,
    contract: FeedContract,
    warehouse: Warehouse,
    position_folder: str,
) -> DataStreamWriter:
    """Append each record of a stream, with its ``row_id``, to the feed's unmerged table or the unmerged quarantine."""

    def stage_batch(commit: Commit, checked_df: DataFrame, persist: PersistFn) -> None:
        stage_split(
            commit, persist(checked_df), contract, int(time.time()), carry=["row_id"]
        )

    return commit_each_micro_batch(
        check_records(records, contract), warehouse, position_folder, stage_batch
    )


def watch_landing(
    landing: Landing,
    contracts: Sequence[FeedContract],
    warehouse: Warehouse,
    position_folder: str,
    files_per_increment: int = 1000,
) -> DataStreamWriter:
    """Split each feed's .CSV files into valid and invalid records exactly once, without waiting for a marker file.

    Records are written to the unmerged tables, which provides a preview of batches that are loaded later.
    """

    def stage_records(
        commit: Commit, checked_df: DataFrame, contract: FeedContract
    ) -> None:
        stage_split(commit, checked_df, contract, int(time.time()))

    return _build_landing_writer(
        landing,
        contracts,
        warehouse,
        position_folder,
        files_per_increment,
        stage_records,
    )


def merge_landing(
    landing: Landing,
    contracts: Sequence[FeedContract],
    warehouse: Warehouse,
    position_folder: str,
    files_per_increment: int = 1000,
) -> DataStreamWriter:
    """Merge each .CSV file into its feed's table on arrival, and quarantine invalid and duplicate records.

    This neither waits for nor updates marker files, so run it instead of ``ingest`` for a feed, not alongside it.
    """

    def stage_records(
        commit: Commit, checked_df: DataFrame, contract: FeedContract
    ) -> None:
        ledger.write_reports(
            commit,
            stage_merge(commit, checked_df, contract, get_stream_options(contract)),
        )

    return _build_landing_writer(
        landing,
        contracts,
        warehouse,
        position_folder,
        files_per_increment,
        stage_records,
    )


def _build_landing_writer(
    landing: Landing,
    contracts: Sequence[FeedContract],
    warehouse: Warehouse,
    position_folder: str,
    files_per_increment: int,
    stage_fn: Callable[[Commit, DataFrame, FeedContract], None],
) -> DataStreamWriter:
    """Build a stream writer that validates landing files and passes each feed's records to ``stage_fn``.

    Files whose names Spark ignores are made visible to it during setup and again on every micro-batch.
    """
    for contract in contracts:
        for batch in landing.batches(contract.feed):
            landing.bring_into_reach(landing.delivered_files(contract.feed, batch))
    feed_patterns = ",".join(escape_glob(contract.feed) for contract in contracts)
    text_stream = warehouse.spark.readStream.options(
        maxFilesPerTrigger=files_per_increment,
        pathGlobFilter=CSV_GLOB,
        # Without this, a name like report[2].CSV makes Spark read the other files in its micro-batch twice.
        recursiveFileLookup=True,
        # By default Spark ignores files a week older than the newest seen, and files copied in late keep their mtime.
        maxFileAge="36500d",
    ).text(
        f"{escape_glob(landing.root)}/{{{feed_patterns}}}/{BATCH_PREFIX}?*/{CSV_GLOB}"
    )

    def stage_batch(commit: Commit, batch_df: DataFrame, persist: PersistFn) -> None:
        lines_df = add_line_numbers(batch_df)
        if len(contracts) > 1:
            lines_df = materialize(persist(lines_df))

        def stage_feed(contract: FeedContract) -> None:
            landing.bring_into_reach(landing.hidden_csv_files(contract.feed))
            feed_lines_df = lines_df.where(
                F.col("source_file").startswith(f"{contract.feed}/")
            )
            stage_fn(commit, validate_lines(feed_lines_df, contract, persist), contract)

        run_concurrently(
            warehouse.spark, *(partial(stage_feed, contract) for contract in contracts)
        )

    return commit_each_micro_batch(
        add_file_metadata(text_stream), warehouse, position_folder, stage_batch
    )

"""End-to-end ingestion: find pending batches, merge them and update their status markers."""

import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import batched
from typing import Any

from pyspark.sql import SparkSession

from feedgate.contracts import ContractError, Contracts
from feedgate.plans.load import LoadOptions, SchemaDrift, stage_merge
from feedgate.runtime import holding, with_job_context, get_shared_dir
from feedgate.sources import ledger
from feedgate.sources.contract_file import read_contracts
from feedgate.sources.deliveries import (
    CsvDeliverySource,
    DeliverySource,
    TableDeliverySource,
)
from feedgate.sources.files import Files
from feedgate.sources.landing import DELIVERED, FAILED, PROCESSED, Landing
from feedgate.sources.ledger import BatchReport
from feedgate.sources.tables import StoredNames
from feedgate.sources.warehouse import Commit, Warehouse

_log = logging.getLogger(__name__)


class BatchFailed(Exception):
    """A batch could not be loaded. It is marked as failed, and earlier batches remain loaded."""

    def __init__(self, report: BatchReport):
        super().__init__(
            f"batch {report.process_date} of {report.feed} failed: {report.error_text}"
        )
        self.report = report


class _StagingError(Exception):
    """Reading or merging failed. Unlike a publish error, this can be attributed to a batch."""


@dataclass(frozen=True)
class Ingestion:
    """Loads pending batches from a landing folder into a warehouse.

    Attributes:
        deliveries: Sources for feeds that are not delivered as CSV files in the landing folder.
        batches_per_commit: Maximum number of batches merged in one pass over the table and published together.
        bytes_per_commit: Maximum total input size per commit, which limits the data persisted and the work lost
            if the run is interrupted. A batch over this limit is merged on its own.
        parallel_feeds: Number of feeds staged concurrently. They are published in the order listed.
        stop_on_error: Whether a failed batch aborts the run.
    """

    contracts: Contracts
    landing: Landing
    warehouse: Warehouse
    options: LoadOptions = field(default_factory=LoadOptions)
    deliveries: Mapping[str, DeliverySource] = field(default_factory=dict)
    batches_per_commit: int = 100
    bytes_per_commit: int = 256 * 1024**3
    parallel_feeds: int = 1
    stop_on_error: bool = True

    def run(self, feeds: Iterable[str], cutoff: str) -> list[BatchReport]:
        """Load the feeds in order, processing each feed's batches in key order up to ``cutoff``.

        Safe to rerun after an interruption at any point: no rows are lost or duplicated. Raises
        ``ConcurrentWrite`` if another job loads one of the feeds concurrently and publishes first.
        """
        # Fail fast on missing configuration so that it is not recorded as a failure of the first batch.
        get_shared_dir(self.warehouse.spark)
        self.warehouse.recover()
        futures: list[Future] = []
        with ThreadPoolExecutor(self.parallel_feeds) as pool:
            for feed in dict.fromkeys(feeds):
                run_feed = with_job_context(self.warehouse.spark, self._run_feed)
                futures.append(
                    pool.submit(run_feed, feed, cutoff, earlier_feeds=list(futures))
                )
        return [report for future in futures for report in future.result()]

    def _run_feed(
        self, feed: str, cutoff: str, earlier_feeds: Sequence[Future]
    ) -> list[BatchReport]:
        _await_success(future for future in earlier_feeds if future.done())
        groups = self._commit_groups(feed, self.landing.due_batches(feed, cutoff))
        return [
            report
            for batches in groups
            for report in self._load(feed, batches, earlier_feeds)
        ]

    def _commit_groups(self, feed: str, batches: Sequence[str]) -> Iterator[list[str]]:
        group, group_bytes = [], 0
        for batch in batches:
            batch_bytes = self.landing.files.size(
                self.landing.batch_folder(feed, batch)
            )
            if group and (
                len(group) == self.batches_per_commit
                or group_bytes + batch_bytes > self.bytes_per_commit
            ):
                yield group
                group, group_bytes = [], 0
            group.append(batch)
            group_bytes += batch_bytes
        if group:
            yield group

    def _load(
        self, feed: str, batches: Sequence[str], earlier_feeds: Sequence[Future]
    ) -> list[BatchReport]:
        """Load batches in one commit. If staging fails, bisect them to isolate the failing batch."""
        try:
            with self.warehouse.commit() as commit:
                try:
                    reports = self._stage(commit, feed, batches)
                except Exception as error:
                    commit.refuse_if_overtaken()
                    raise _StagingError from error
                _await_success(earlier_feeds)
                self._record(commit, reports, PROCESSED)
            return reports
        except _StagingError as staging_error:
            cause = staging_error.__cause__
        if len(batches) > 1:
            _log.warning(
                "%d batches of %s failed together and are tried in parts: %s",
                len(batches),
                feed,
                cause,
            )
            # A contract error or schema drift fails the first batch that has a file, so there is no need to bisect.
            size = (
                1
                if isinstance(cause, ContractError | SchemaDrift)
                else math.ceil(len(batches) / 2)
            )
            return [
                report
                for chunk in batched(batches, size)
                for report in self._load(feed, chunk, earlier_feeds)
            ]
        _await_success(earlier_feeds)
        report = BatchReport(
            feed, batches[0], "failed", self.options.loaded_at, error_text=str(cause)
        )
        with self.warehouse.commit() as commit:
            self._record(commit, [report], FAILED)
        if self.stop_on_error:
            raise BatchFailed(report) from cause
        return [report]

    def _stage(
        self, commit: Commit, feed: str, batches: Sequence[str]
    ) -> list[BatchReport]:
        source = self.deliveries.get(feed) or CsvDeliverySource(
            self.landing, self.options.skip_corrupt_files
        )
        reports = (
            self._merge_records(commit, source, feed, batches)
            if isinstance(source, TableDeliverySource)
            else {}
        )
        outcomes = {batch: "skipped_empty" for batch in batches if batch not in reports}
        if outcomes and (batches_with_files := source.with_files(feed, list(outcomes))):
            outcomes |= dict.fromkeys(
                batches_with_files,
                "loaded" if self.contracts[feed].key else "skipped_no_key",
            )
            reports |= self._merge(commit, source, feed, batches_with_files)
        return [
            reports.get(batch)
            or BatchReport(feed, batch, outcomes[batch], self.options.loaded_at)
            for batch in batches
        ]

    def _merge_records(
        self,
        commit: Commit,
        source: TableDeliverySource,
        feed: str,
        batches: Sequence[str],
    ) -> dict[str, BatchReport]:
        """Merge without first checking which batches have files, since a table source would scan all their records."""
        try:
            return self._merge(commit, source, feed, batches)
        except Exception:
            # Batches without files are skipped even if the contract or the target table is invalid.
            if source.with_files(feed, batches):
                raise
            return {}

    def _merge(
        self, commit: Commit, source: DeliverySource, feed: str, batches: Sequence[str]
    ) -> dict[str, BatchReport]:
        """Merge batches and return reports for the non-empty ones, by batch key. A feed without a key is not read."""
        contract = (
            self.contracts[feed].with_wide_zones()
            if self.options.wide_zones
            else self.contracts[feed]
        )
        if not contract.key:
            return {}
        with holding() as persist:
            reports = stage_merge(
                commit,
                source.checked_rows(contract, batches, persist),
                contract,
                self.options,
            )
        return {report.process_date: report for report in reports}

    def _record(
        self, commit: Commit, reports: Sequence[BatchReport], marker: str
    ) -> None:
        ledger.write_reports(commit, reports)
        for report in reports:
            _log.info("%s", report)
            commit.mark(
                self.landing.marker_move(
                    report.feed, report.process_date, DELIVERED, marker
                ),
                making_way=self.landing.outdated_marker_moves(
                    report.feed, report.process_date
                ),
            )


def _await_success(futures: Iterable[Future]) -> None:
    """Wait for earlier feeds to finish, propagating any error to the current feed."""
    for future in futures:
        future.result()


def ingest(
    spark: SparkSession,
    contract_file: str,
    cutoff: str,
    input_folder: str,
    output_folder: str,
    feeds: str,
    names: StoredNames = StoredNames(),
    **settings: Any,
) -> list[BatchReport]:
    """Load the comma-separated ``feeds`` up to the batch key ``cutoff`` and return a report for each batch.

    ``names`` sets the names used in the output folder, and ``settings`` are optional ``Ingestion`` attributes.
    Raises ``BatchFailed`` if a batch fails.
    """
    files = Files(spark)
    contracts = read_contracts(files, contract_file)
    warehouse = Warehouse(files, output_folder, names=names)
    ingestion = Ingestion(
        contracts, Landing(files, input_folder), warehouse, **settings
    )
    return ingestion.run(
        [feed.strip() for feed in feeds.split(",") if feed.strip()], cutoff
    )

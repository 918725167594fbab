"""A landing directory and warehouse restored from a snapshot, so loads can run without modifying the snapshot."""

import math
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions import lineage
from feedgate.operators.batches import parse_markers
from feedgate.operators.quarantine import QUARANTINE_SCHEMA
from feedgate.plans.ingest import Ingestion
from feedgate.plans.load import LoadOptions
from feedgate.runtime import run_concurrently, scratch_folder
from feedgate.sources.deliveries import TableDeliverySource
from feedgate.sources.files import Files, Move, escape_glob
from feedgate.sources.landing import Landing
from feedgate.sources.snapshot import RECORD_TABLES, STORED_TABLES, Snapshot
from feedgate.sources.warehouse import ORC_OPTIONS, QUARANTINE, Warehouse

# Default inclusive upper bound on the batch keys to load.
CUTOFF = "2020082410"


class Workspace:
    """An initially empty workspace in a new shared scratch directory. ``options`` are passed to ``LoadOptions``."""

    def __init__(self, spark: SparkSession, snapshot_dir: str, **options: bool):
        self.spark = spark
        self.snapshot = Snapshot(spark, snapshot_dir)
        self.files = Files(spark)
        self.folder = scratch_folder(spark)
        self.landing = Landing(self.files, f"{self.folder}/landing")
        self.warehouse = Warehouse(self.files, f"{self.folder}/warehouse")
        self.position_folder = f"{self.folder}/stream_position"
        self.options = LoadOptions(**options)

    def restore(self, *feeds: str, markers_where: str = "true") -> None:
        """Restore the markers, CSV files and existing tables needed to load the feeds."""
        tasks = [partial(self.restore_markers, feeds, markers_where)]
        tasks += [
            partial(self.restore_table, feed) for feed in feeds if feed in STORED_TABLES
        ]
        if csv_feeds := [feed for feed in feeds if feed not in RECORD_TABLES]:
            tasks.append(partial(self.restore_files, *csv_feeds))
        run_concurrently(self.spark, *tasks)

    def restore_markers(self, feeds: Sequence[str], condition: str = "true") -> None:
        markers_df = (
            parse_markers(self.snapshot.table("batch_markers"))
            .where(F.col("feed").isin(*feeds))
            .where(condition)
        )
        # Safe to collect: there are only a few rows per batch, regardless of batch size.
        rows = markers_df.select("feed", "process_date", "marker").collect()
        run_concurrently(
            self.spark, *(partial(self.landing.add_marker, *row) for row in rows)
        )

    def restore_files(self, *feeds: str) -> None:
        self.landing.write_files(self.snapshot.lines(*feeds))

    def restore_table(self, name: str, rows: DataFrame | None = None) -> None:
        """Seed a table with ``rows``, defaulting to the snapshot's stored rows for the feed ``name``."""
        rows = self.snapshot.stored(name) if rows is None else rows
        with self.warehouse.commit() as commit:
            commit.write(
                self.warehouse.table(name),
                rows.selectExpr("ingestion_header", "* EXCEPT (ingestion_header)"),
            )

    def deliveries(self, *feeds: str) -> dict[str, TableDeliverySource]:
        """Return delivery sources for the feeds that the snapshot stores as records rather than raw lines."""
        return {
            feed: TableDeliverySource(self.snapshot.records_to_hold(feed))
            for feed in feeds
            if feed in RECORD_TABLES
        }

    def ingestion(self, *feeds: str, **kwargs: Any) -> Ingestion:
        contracts = self.snapshot.contracts
        return Ingestion(
            contracts,
            self.landing,
            self.warehouse,
            self.options,
            self.deliveries(*feeds),
            **kwargs,
        )

    def table(self, feed: str) -> DataFrame:
        """Read the feed's table, adding ``source_file`` and, for rows loaded in this workspace, ``process_date``."""
        rows = self.warehouse.read(feed, self.snapshot.contracts[feed].table_schema)
        batch_key_sql = lineage.batch_key("ingestion_header.source_file_location")
        return rows.selectExpr(
            "* EXCEPT (ingestion_header, process_month)",
            f"IF(ingestion_header.ingestion_time = {self.options.loaded_at}, {batch_key_sql}, NULL) AS process_date",
            "process_month",
            "ingestion_header.source_file_location AS source_file",
        )

    def quarantine(self) -> DataFrame:
        """Read the quarantine table with ``ingestion_header`` flattened into columns."""
        rows = self.warehouse.read(QUARANTINE, QUARANTINE_SCHEMA)
        return rows.select("ingestion_header.*", "payload", "process_month")


class StreamReplaySource:
    """A streaming file source that replays a snapshot's records one part at a time.

    The newest files are read first, so the stream receives rows out of delivery order.
    """

    PARTS = 3
    # Each part is written as one file per core, unless that would leave fewer than this many rows per file.
    _LEAST_FILE_ROWS = 5000

    def __init__(self, workspace: Workspace, records: DataFrame):
        self._files = workspace.files
        self._schema = records.schema
        pending_dir = f"{workspace.folder}/waiting"
        self._arrived = f"{workspace.folder}/arrived"
        rows_per_part = math.ceil(records.count() / self.PARTS)
        files_per_part = max(
            1,
            min(
                workspace.spark.sparkContext.defaultParallelism,
                rows_per_part // self._LEAST_FILE_ROWS,
            ),
        )
        records.write.options(
            maxRecordsPerFile=math.ceil(rows_per_part / files_per_part), **ORC_OPTIONS
        ).orc(pending_dir)
        self._waiting = sorted(self._files.find(pending_dir, "*.orc"), reverse=True)
        self._files_per_part = max(1, math.ceil(len(self._waiting) / self.PARTS))

    def arrive(self, parts: int = PARTS) -> DataFrame:
        """Move the next ``parts`` parts into the input directory and return a streaming DataFrame over it."""
        num_files = parts * self._files_per_part
        next_files, self._waiting = self._waiting[:num_files], self._waiting[num_files:]
        self._files.rename_all(
            Move(file.path, f"{self._arrived}/{file.name}") for file in next_files
        )
        reader = self._files.spark.readStream.options(
            maxFilesPerTrigger=self._files_per_part, latestFirst=True
        )
        return reader.schema(self._schema).orc(f"{escape_glob(self._arrived)}/*")

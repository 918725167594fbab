"""The landing folder, where senders leave batches as ``FEED/process_date=KEY/*.CSV``.

A marker file tells a batch's state. The sender writes ``_SUCCESS`` once the batch is complete, and a load
turns it into ``_PROCESSED`` or ``_ERROR``. Batch keys are compared as text: ``20200825`` is past the cut-off
``2020082410``, although it is the smaller number.

Spark passes over files whose names start with ``_`` or ``.``, and fails on a colon. Before a batch is read, such a
file is renamed to an escaped form, like ``%escaped%_a%3Ab.CSV``. Its rows still carry the name it came with.
"""

import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame

from feedgate.functions import sql
from feedgate.runtime import get_target_parallelism
from feedgate.sources.files import FileInfo, Files, Move, StagingFolder, escape_glob

DELIVERED = "_SUCCESS"
FAILED = "_ERROR"
PROCESSED = "_PROCESSED"
# In order of precedence, for batch directories that contain several markers.
MARKERS = (DELIVERED, FAILED, PROCESSED)

BATCH_PREFIX = "process_date="
CSV_SUFFIX = ".CSV"
CSV_GLOB = f"*{CSV_SUFFIX}"

_ESCAPED_PREFIX = "%escaped%"


def _escape_file_name(path: str) -> str:
    directory, _, name = path.rpartition("/")
    return (
        f"{directory}/{_ESCAPED_PREFIX}{name.replace('%', '%25').replace(':', '%3A')}"
    )


def unescape_path_sql(path: str) -> str:
    """Return a SQL expression that restores the original file name in ``path``."""
    name = f"substring_index({path}, '/', -1)"
    unescaped = f"replace(replace(substring({name}, {len(_ESCAPED_PREFIX) + 1}), '%3A', ':'), '%25', '%')"
    directory = f"left({path}, length({path}) - length({name}))"
    return f"IF(startswith({name}, {sql.literal(_ESCAPED_PREFIX)}), concat({directory}, {unescaped}), {path})"


def _needs_escaping(name: str) -> bool:
    return ":" in name or name.startswith(("_", ".")) and name.endswith(CSV_SUFFIX)


def _build_archive_move(path: str) -> Move:
    return Move(path, f"{path}.{uuid.uuid4().hex}")


def write_line_files(files: Files, root: str, lines: DataFrame) -> None:
    """Write text files under ``root`` from rows of ``source_file``, ``line_no`` and ``line_text``.

    Each file must be written by a single task, which streams its lines from a sort that can spill to disk.
    """

    def get_destination(part: FileInfo) -> str:
        file = FileInfo(
            f"{root}/{unquote(part.folder_name.removeprefix('source_file='))}",
            part.size,
        )
        return (
            _escape_file_name(file.path)
            if file.is_hidden or ":" in file.name or _ESCAPED_PREFIX in file.name
            else file.path
        )

    staging = StagingFolder(files, root)
    partitioned_df = lines.repartition(
        get_target_parallelism(lines.sparkSession), "source_file"
    )
    sorted_df = partitioned_df.sortWithinPartitions("source_file", "line_no").select(
        "source_file", "line_text"
    )
    sorted_df.write.option("maxRecordsPerFile", 0).partitionBy("source_file").text(
        staging.path
    )
    files.rename_all(
        Move(part.path, get_destination(part))
        for part in files.find(staging.path, "source_file=*/part-*")
    )
    staging.remove()


class Landing:
    """Manages the batch directories and marker files under ``root``."""

    def __init__(self, files: Files, root: str):
        self.files = files
        self.root = files.qualified(root)

    def batch_folder(self, feed: str, batch: str) -> str:
        return f"{self.root}/{feed}/{BATCH_PREFIX}{batch}"

    def marked_batches(self, feed: str, marker: str) -> list[str]:
        """Return the sorted keys of the feed's batches that have ``marker``."""
        marker_files = self.files.find(
            f"{self.root}/{feed}", f"{BATCH_PREFIX}?*/{marker}"
        )
        return sorted(
            file.folder_name.removeprefix(BATCH_PREFIX) for file in marker_files
        )

    def due_batches(self, feed: str, cutoff: str) -> list[str]:
        """Return the sorted keys of delivered batches up to ``cutoff``, including late-arriving batches."""
        return [
            batch for batch in self.marked_batches(feed, DELIVERED) if batch <= cutoff
        ]

    def states(self, feed: str) -> dict[str, str]:
        """Return the highest-precedence marker for each of the feed's batches."""
        return {
            batch: marker
            for marker in reversed(MARKERS)
            for batch in self.marked_batches(feed, marker)
        }

    def batches(self, feed: str) -> list[str]:
        """Return the sorted keys of all the feed's batches, with or without a marker."""
        dir_names = self.files.folder_names(f"{self.root}/{feed}", f"{BATCH_PREFIX}?*")
        return sorted(dir_name.removeprefix(BATCH_PREFIX) for dir_name in dir_names)

    def delivered_files(self, feed: str, batch: str) -> Iterator[FileInfo]:
        """List a batch's files, excluding current and archived markers."""
        batch_files = self.files.children(self.batch_folder(feed, batch))
        return (
            file
            for file in batch_files
            if file.name.endswith(CSV_SUFFIX) or file.name.split(".")[0] not in MARKERS
        )

    def csv_files(self, feed: str, batch: str) -> Iterator[FileInfo]:
        return (
            file
            for file in self.delivered_files(feed, batch)
            if file.name.endswith(CSV_SUFFIX)
        )

    def hidden_csv_files(self, feed: str) -> Iterator[FileInfo]:
        return self.files.find(
            f"{self.root}/{feed}", f"{BATCH_PREFIX}?*/{{[_.]{CSV_GLOB},{CSV_SUFFIX}}}"
        )

    def bring_into_reach(self, delivered_files: Iterable[FileInfo]) -> None:
        """Escape file names that Spark cannot read. If a file is redelivered, archive the previous copy."""
        moves = [
            Move(file.path, _escape_file_name(file.path))
            for file in delivered_files
            if _needs_escaping(file.name)
        ]
        self.files.rename_all(
            _build_archive_move(path) for _, path in moves if self.files.exists(path)
        )
        self.files.rename_all(moves)

    def csv_glob(self, feed: str, batch: str) -> str:
        """Return a glob for the batch's .CSV files, so Spark handles the listing regardless of file count."""
        return f"{escape_glob(self.batch_folder(feed, batch))}/{CSV_GLOB}"

    def marker_listing(self) -> DataFrame:
        """Return the ``marker_path`` of every current marker, relative to ``root``. A batch has at most three."""
        marker_files = (
            file
            for marker in MARKERS
            for file in self.files.find(self.root, f"*/{BATCH_PREFIX}?*/{marker}")
        )
        rows = [(file.path.removeprefix(f"{self.root}/"),) for file in marker_files]
        return self.files.spark.createDataFrame(rows, "marker_path STRING")

    def file_listing(self) -> DataFrame:
        """Return the ``feed``, ``process_date`` and ``file_name`` of every delivered file."""
        rows = [
            (*batch, file.name)
            for batch in self._all_batches()
            for file in self.delivered_files(*batch)
        ]
        return self.files.spark.createDataFrame(
            rows, "feed STRING, process_date STRING, file_name STRING"
        )

    def _all_batches(self) -> list[tuple[str, str]]:
        return [
            (feed, batch)
            for feed in self.files.folder_names(self.root, "*")
            for batch in self.batches(feed)
        ]

    def add_marker(self, feed: str, batch: str, marker: str = DELIVERED) -> None:
        path = f"{self.batch_folder(feed, batch)}/{marker}"
        if not self.files.exists(path):
            self.files.create(path)

    def marker_move(
        self, feed: str, batch: str, old_marker: str, new_marker: str
    ) -> Move:
        batch_dir = self.batch_folder(feed, batch)
        return Move(f"{batch_dir}/{old_marker}", f"{batch_dir}/{new_marker}")

    def outdated_marker_moves(self, feed: str, batch: str) -> list[Move]:
        """Return the renames that archive markers from a batch's previous load attempts by adding a suffix."""
        stale_paths = (
            f"{self.batch_folder(feed, batch)}/{marker}"
            for marker in (FAILED, PROCESSED)
        )
        return [
            _build_archive_move(path) for path in stale_paths if self.files.exists(path)
        ]

    def release_failed(self, feed: str, cutoff: str) -> list[str]:
        """Mark failed batches up to ``cutoff`` for retry and return their keys."""
        failed = sorted(
            batch
            for batch, state in self.states(feed).items()
            if state == FAILED and batch <= cutoff
        )
        self.files.rename_all(
            self.marker_move(feed, batch, FAILED, DELIVERED) for batch in failed
        )
        return failed

    def write_files(self, lines: DataFrame) -> None:
        """Restore delivered files from ``lines``. See ``write_line_files`` for the expected columns."""
        write_line_files(self.files, self.root, lines)

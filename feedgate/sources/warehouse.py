"""The output directory: plain ORC tables partitioned by month and updated through atomic commits.

::

    <feed>/process_month=YYYYMM/*.orc       one table per feed, with one row per key
    quarantine/process_month=YYYYMM/*.orc   rejected records from all feeds
    unmerged/<feed>/  unmerged/quarantine/  rows split into valid and invalid, but not merged
    ledger/*.json                           one line per batch
    _staging/  _journal/  _retired/         uncommitted output, rename logs, replaced files

A job writes to a staging directory, records the renames that will publish its output in the journal, and then
applies them. If it fails before writing the journal entry, nothing has changed. If it fails afterwards, the next job
completes the renames, and until then ``Warehouse.read`` returns the committed state. If another job has modified the
same tables since the job started, the commit is rejected and nothing is published.

Requires a file system with atomic renames.
"""

import itertools
import time
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from posixpath import basename, dirname
from threading import RLock
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate.sources.files import FileInfo, Files, Move, StagingFolder
from feedgate.sources.journal import JournalEntry, Journal
from feedgate.sources.tables import StoredNames, Table, parse_write_id

QUARANTINE = "quarantine"
LEDGER = "ledger"
UNMERGED = "unmerged"

# Dictionary encoding of strings takes half the write time of a wide table and saves about a fifth of its size.
ORC_OPTIONS = {"orc.dictionary.key.threshold": "0"}

_NAMED_COMMITS_DIR = "_journal/named"
# Spark's placeholder for a null partition value in directory names.
_NULL_MONTH = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWrite(Exception):
    """Data read by a job changed before it could commit. Nothing was published, so the job is safe to retry."""


class Commit:
    """An atomic set of changes to any number of tables. Its methods may be called from multiple threads."""

    def __init__(
        self, warehouse: "Warehouse", staging: StagingFolder, began_after: int
    ):
        self.warehouse = warehouse
        self._files = warehouse.files
        self._staging = staging
        self._began_after = began_after
        self._numbers = itertools.count()
        self._claims: set[str] = set()
        self._restamps: list[Move] = []
        self._new_months: list[tuple[Move, list[FileInfo]]] = []
        self._new_texts: list[Move] = []
        self._retirements: list[Move] = []
        self._lapses: list[Move] = []
        self._marks: list[Move] = []

    def claim(self, table: Table) -> None:
        """Register the table for conflict detection: this commit fails if another that claims it is published first."""
        self._claims.add(table.path)

    def write(
        self,
        table: Table,
        rows: DataFrame,
        *,
        replacing: Sequence[str] = (),
        restamp: bool = False,
    ) -> None:
        """Claim the table, append ``rows`` to it, and remove the files in ``replacing``.

        With ``restamp``, the rows must belong to a single month, and the table's remaining files are moved to that
        partition. The month is stored only in the directory name, so those files are renamed rather than rewritten.
        """
        self.claim(table)
        partitions = self._stage(table, rows)
        restamp_moves = (
            self._gather(table, partitions[0], set(replacing))
            if restamp and partitions
            else []
        )
        self._restamps += restamp_moves
        retired_dir = f"{self.warehouse.root}/_retired/{self._staging.id}"
        moves = dict(restamp_moves)
        self._retirements += [
            Move(
                _resolve_moved_path(moves, path),
                retired_dir + path.removeprefix(self.warehouse.root),
            )
            for path in replacing
        ]

    def reject(self, rejected_df: DataFrame, quarantine: str = QUARANTINE) -> None:
        """Append to the quarantine, rebalancing by month to avoid small files. Concurrent appends do not conflict."""
        self._stage(
            self.warehouse.table(quarantine),
            rejected_df.hint("rebalance", "process_month"),
        )

    def write_text(
        self, folder: str, suffix: str, content: str, name: str | None = None
    ) -> None:
        """Add a small text file to a warehouse directory, generating a unique name by default."""
        name = (name or f"{self._staging.id}-{next(self._numbers)}") + suffix
        self._files.create(f"{self._staging.path}/{name}", content)
        self._new_texts.append(
            Move(
                f"{self._staging.path}/{name}", f"{self.warehouse.root}/{folder}/{name}"
            )
        )

    def mark(self, move: Move, *, making_way: Iterable[Move] = ()) -> None:
        """Rename a marker file outside the warehouse, after all data moves and the ``making_way`` moves complete."""
        self._lapses += making_way
        self._marks.append(move)

    def refuse_if_overtaken(self) -> None:
        journal = self.warehouse.journal
        for version in range(self._began_after + 1, journal.latest() + 1):
            if conflicting_tables := sorted(
                self._claims.intersection(journal.read(version).claims)
            ):
                raise ConcurrentWrite(
                    f"another job has changed {', '.join(conflicting_tables)}"
                )
        if missing_markers := [
            marker for marker, _ in self._marks if not self._files.exists(marker)
        ]:
            raise ConcurrentWrite(
                f"another job or the sender has taken away {', '.join(missing_markers)}"
            )

    def entry(self) -> JournalEntry:
        """Build the journal entry that publishes this commit, given the current state of the warehouse.

        Replaced files are removed last so that readers never miss a row.
        """
        destination_counts = Counter(move.destination for move, _ in self._new_months)
        destination_counts.update(
            folder for _, path in self._restamps for folder in (path, dirname(path))
        )
        additions = list(self._new_texts)
        for move, files in self._new_months:
            if destination_counts[move.destination] == 1 and not self._files.exists(
                move.destination
            ):
                additions.append(move)
            else:
                additions += [
                    Move(file.path, f"{move.destination}/{file.name}") for file in files
                ]
        steps = [self._restamps, additions, self._retirements]
        return JournalEntry(
            self._staging.id,
            int(time.time()),
            sorted(self._claims),
            steps,
            [self._lapses, self._marks],
        )

    def _stage(self, table: Table, rows: DataFrame) -> list[str]:
        """Write rows for the table to the staging directory and return their partition directory names."""
        staged = Table(self._files, f"{self._staging.path}/{next(self._numbers)}")
        table.as_stored(rows).write.options(**self.warehouse.orc_options).partitionBy(
            "process_month"
        ).orc(staged.path)
        partitions = staged.month_folders()
        for partition in partitions:
            move = Move(f"{staged.path}/{partition}", f"{table.path}/{partition}")
            self._new_months.append((move, list(staged.data_files(partition))))
        return partitions

    def _gather(
        self, table: Table, target_partition: str, replaced_paths: set[str]
    ) -> list[Move]:
        def iter_retained_files(partition: str) -> Iterator[FileInfo]:
            return (
                file
                for file in table.data_files(partition)
                if file.path not in replaced_paths
            )

        def build_target_path(file: FileInfo) -> str:
            """Generate a unique path, since a single write reuses file names across partitions."""
            name = f"part-{self._staging.id}-{next(self._numbers):05}-{parse_write_id(file) or 'moved'}.orc"
            return f"{table.path}/{target_partition}/{name}"

        partitions = table.month_folders()
        sources = [
            source
            for source in partitions
            if source != target_partition and any(iter_retained_files(source))
        ]
        if len(sources) == 1 and target_partition not in partitions:
            # Typical month rollover: a single directory rename, regardless of the number of files.
            return [
                Move(f"{table.path}/{sources[0]}", f"{table.path}/{target_partition}")
            ]
        return [
            Move(file.path, build_target_path(file))
            for source in sources
            for file in iter_retained_files(source)
        ]


def _resolve_moved_path(moves: Mapping[str, str], path: str) -> str:
    """Return a file's path after applying any move of the file or its parent directory."""
    return (
        moves.get(path) or f"{moves.get(dirname(path), dirname(path))}/{basename(path)}"
    )


class Warehouse:
    """The tables under ``root``. ``orc_options`` are passed to Spark's ORC writer."""

    def __init__(
        self,
        files: Files,
        root: str,
        orc_options: Mapping[str, str] = ORC_OPTIONS,
        names: StoredNames = StoredNames(),
    ):
        self.files = files
        self.spark = files.spark
        self.root = files.qualified(root)
        self.orc_options = orc_options
        self.names = names
        self.journal = Journal(files, f"{self.root}/_journal")
        # Serialize a job's threads so they do not redundantly replay each other's renames.
        self._turn = RLock()

    def table(self, name: str) -> Table:
        folder = self.names.quarantine if name == QUARANTINE else name
        return Table(self.files, f"{self.root}/{folder}", self.names)

    def read(
        self, name: str, schema: StructType, *, skip_corrupt_files: bool = False
    ) -> DataFrame:
        """Read a table as of the latest commit, even if that commit's renames were interrupted."""
        table = self.table(name)
        latest_version = self.journal.latest()
        steps = (
            self.journal.read(latest_version).steps
            if self.journal.is_open(latest_version)
            else []
        )
        steps = [
            [
                move
                for move in moves
                if any(path.startswith(f"{table.path}/") for path in move)
            ]
            for moves in steps
        ]
        if not any(steps):
            return table.read(schema, skip_corrupt_files=skip_corrupt_files)
        partition_dfs = (
            table.read_files(
                schema, paths, ignoreCorruptFiles=skip_corrupt_files
            ).select("*", F.lit(month))
            for month, paths in self._files_after(table, steps).items()
        )
        return reduce(DataFrame.union, partition_dfs, table.read(schema, only=[]))

    def _files_after(
        self, table: Table, steps: Sequence[Sequence[Move]]
    ) -> dict[str | None, list[str]]:
        """Return the current paths of the files the table will contain after all renames, grouped by final month."""
        pending = [
            {
                source: target
                for source, target in moves
                if not self.files.exists(target)
            }
            for moves in steps
        ]
        current_paths = {file.path for file in table.data_files()}
        for source in (
            source
            for moves in pending
            for source in moves
            if not source.startswith(f"{table.path}/")
        ):
            current_paths.update(
                file.path for file in self.files.children(source) if not file.is_hidden
            )
        paths_by_month = defaultdict(list)
        for path in sorted(current_paths):
            final_dir = dirname(
                reduce(
                    lambda acc, moves: _resolve_moved_path(moves, acc), pending, path
                )
            )
            if dirname(final_dir) == table.path:
                month = unquote(basename(final_dir).removeprefix("process_month="))
                paths_by_month[None if month == _NULL_MONTH else month].append(path)
        return paths_by_month

    def has_commit(self, name: str) -> bool:
        self.recover()
        return self.files.exists(f"{self.root}/{_NAMED_COMMITS_DIR}/{name}.done")

    @contextmanager
    def commit(self, name: str | None = None) -> Iterator[Commit]:
        """Stage changes and publish them when the block exits. Nothing is published if the block raises.

        Read any tables you intend to modify inside the block, since conflict detection starts when it is entered.
        """
        staging = StagingFolder(self.files, self.root)
        commit = Commit(self, staging, began_after=self.recover())
        try:
            yield commit
            if name:
                commit.write_text(_NAMED_COMMITS_DIR, ".done", "", name)
        except Exception:
            staging.remove()
            raise
        try:
            self._publish(commit, staging)
        except ConcurrentWrite:
            staging.remove()
            raise
        staging.remove()

    def _publish(self, commit: Commit, staging: StagingFolder) -> None:
        with self._turn:
            is_committed = False
            while not is_committed:
                latest_version = self.recover()
                commit.refuse_if_overtaken()
                is_committed = self.journal.enter(
                    latest_version + 1, commit.entry(), staging
                )
            self.recover()

    def recover(self) -> int:
        """Finish publishing any interrupted commit and return the latest commit version."""
        with self._turn:
            return self.journal.finish()

    def retired_folders(self, before: int) -> list[str]:
        """List the directories of files replaced by completed commits older than ``before`` (epoch seconds).

        They are no longer referenced and can be deleted once all queries that started earlier have finished.
        """
        remaining_ids = set(self.files.folder_names(f"{self.root}/_retired", "*"))
        expired_dirs, version = [], self.journal.latest()
        while remaining_ids and version:
            entry = self.journal.read(version)
            if (
                entry.commit_id in remaining_ids
                and entry.made_at < before
                and not self.journal.is_open(version)
            ):
                expired_dirs.append(f"{self.root}/_retired/{entry.commit_id}")
            remaining_ids.discard(entry.commit_id)
            version -= 1
        return expired_dirs[::-1]

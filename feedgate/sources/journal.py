"""The warehouse's versioned commit log, which makes commits atomic and isolates concurrent writers.

A commit takes effect when its entry, which lists the renames that publish it, is moved to the next free version.
Only one writer can claim a version, so there is no lock for a killed job to leave behind. Renames are idempotent
and can be replayed by any job. Each entry is fully applied before the next is created.
"""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError

from feedgate.sources.files import Files, Move, StagingFolder, rename_in_parallel


class JournalEntry(NamedTuple):
    """The renames that publish a commit. Renames within a step can run in any order.

    ``claims`` lists the tables whose state the commit depends on. ``marks`` lists renames of files outside the
    warehouse, which their owners may have since deleted.
    """

    commit_id: str
    made_at: int
    claims: Sequence[str]
    steps: Sequence[Sequence[Move]]
    marks: Sequence[Sequence[Move]]


class Journal:
    def __init__(self, files: Files, directory: str):
        self._files = files
        self._folder = directory

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012}"

    def latest(self) -> int:
        """Return the latest version, or 0 if the journal is empty."""
        return int(self._files.last_name(self._folder, "[0-9]*") or 0)

    def read(self, version: int) -> JournalEntry:
        return JournalEntry(
            **json.loads(self._files.read_text(f"{self._path(version)}/entry.json"))
        )

    def is_open(self, version: int) -> bool:
        return self._files.exists(f"{self._path(version)}/open")

    def enter(self, version: int, entry: JournalEntry, staging: StagingFolder) -> bool:
        """Try to commit ``entry`` as ``version`` and return whether it succeeded."""
        staged_dir = f"{staging.path}/{uuid.uuid4().hex}"
        self._files.create(f"{staged_dir}/entry.json", json.dumps(entry._asdict()))
        self._files.create(f"{staged_dir}/open")
        self._carry_out(Move(staged_dir, self._path(version)))
        # Renaming a directory onto an existing one nests it, so read the entry back to see which writer won the race.
        return self.read(version).commit_id == entry.commit_id

    def finish(self) -> int:
        """Apply any pending renames from the latest entry and return its version."""
        version = self.latest()
        if self.is_open(version):
            entry = self.read(version)
            for moves in entry.steps:
                rename_in_parallel(self._carry_out, moves)
            for moves in entry.marks:
                rename_in_parallel(
                    lambda move: self._carry_out(move, may_be_gone=True), moves
                )
            self._carry_out(
                Move(f"{self._path(version)}/open", f"{self._path(version)}/done")
            )
        return version

    def _carry_out(self, move: Move, may_be_gone: bool = False) -> None:
        source, destination = move
        try:
            self._files.rename(source, destination)
        except (OSError, Py4JJavaError):
            if not (
                self._files.exists(destination)
                or may_be_gone
                and not self._files.exists(source)
            ):
                raise

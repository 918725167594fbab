"""List and rename files through the Hadoop FileSystem API, which supports any URI Spark can read."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

_PARALLEL_RENAMES = 16


class FileInfo(NamedTuple):
    path: str
    size: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def folder_name(self) -> str:
        return self.path.rsplit("/", 2)[-2]

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip this file."""
        return self.name.startswith(("_", "."))


class Move(NamedTuple):
    source: str
    destination: str


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def rename_in_parallel(rename: Callable[[Move], None], moves: Iterable[Move]) -> None:
    """Run independent renames concurrently, since each is a remote call."""
    with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
        futures = [pool.submit(rename, move) for move in moves]
    for future in futures:
        future.result()


def _iter_regular_files(statuses: Iterable) -> Iterator[FileInfo]:
    return (
        FileInfo(status.getPath().toString(), status.getLen())
        for status in statuses
        if status.isFile()
    )


class Files:
    """File system metadata operations and I/O for small control files. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, so later runs can resolve it from any working directory."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def _glob(self, directory: str, pattern: str):
        fs, hadoop_path = self._locate(f"{escape_glob(directory)}/{pattern}")
        return fs.globStatus(hadoop_path) or ()

    def find(self, directory: str, pattern: str) -> Iterator[FileInfo]:
        """List the files under ``directory`` that match the glob ``pattern``."""
        return _iter_regular_files(self._glob(directory, pattern))

    def children(self, path: str) -> Iterator[FileInfo]:
        """List a directory's files, or ``path`` itself if it is a file. Unlike a glob, this supports colons in names."""
        fs, hadoop_path = self._locate(path)
        return _iter_regular_files(
            fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
        )

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the lexicographically last name in ``directory`` that matches the glob ``pattern``, if any."""
        sorted_statuses = self._glob(directory, pattern)
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def folder_names(self, directory: str, pattern: str) -> list[str]:
        """Return the names of the subdirectories of ``directory`` that match the glob ``pattern``."""
        return [
            status.getPath().getName()
            for status in self._glob(directory, pattern)
            if status.isDirectory()
        ]

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def create(self, path: str, content: str | bytes = "") -> None:
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)

    def rename(self, source: str, destination: str) -> None:
        fs, target_path = self._locate(destination)
        if fs.exists(target_path):
            raise FileExistsError(destination)
        checksum_fs_class = "org.apache.hadoop.fs.ChecksumFileSystem"
        if ":" in source.rpartition("/")[2] and is_instance_of(
            self.spark.sparkContext._gateway, fs, checksum_fs_class
        ):
            # Bypass checksums: Hadoop cannot build the checksum path for a file name that contains a colon.
            fs = fs.getRawFileSystem()
        if not (
            fs.mkdirs(target_path.getParent())
            and fs.rename(self._path_class(source), target_path)
        ):
            raise OSError(f"cannot rename {source} to {destination}")

    def rename_all(self, moves: Iterable[Move]) -> None:
        rename_in_parallel(lambda move: self.rename(*move), moves)


class StagingFolder:
    """A uniquely named directory for uncommitted output. The library never deletes anything else."""

    def __init__(self, files: Files, parent_dir: str):
        self._files = files
        self.id = uuid.uuid4().hex
        self.path = f"{parent_dir}/_staging/{self.id}"

    def remove(self) -> None:
        fs, hadoop_path = self._files._locate(self.path)
        fs.delete(hadoop_path, True)

"""A warehouse table: a directory of plain ORC files, partitioned by ``process_month``."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedgate.functions import sql
from feedgate.runtime import run_concurrently
from feedgate.sources.files import FileInfo, Files, escape_glob

_HEADER = "ingestion_header"


@dataclass(frozen=True)
class StoredNames:
    """On-disk names of the quarantine directory, the header column and its fields.

    Override these to adopt a directory written by another loader. Jobs always see the canonical (default) names.
    """

    quarantine: str = "quarantine"
    ingestion_header: str = _HEADER
    source_file_location: str = "source_file_location"
    ingestion_time: str = "ingestion_time"
    failed_reason: str = "failed_reason"
    table_name: str = "table_name"


class SchemaGroup(NamedTuple):
    """Files that share a schema."""

    schema: StructType
    paths: list[str]


def collect_file_paths(uris_df: DataFrame) -> list[str]:
    """Collect the distinct, decoded paths from a single-column DataFrame of ``_metadata.file_path`` values."""
    return sorted(unquote(uri) for (uri,) in uris_df.distinct().collect())


def parse_write_id(file: FileInfo) -> str | None:
    """Extract the UUID that Spark includes in the name of every file from the same write."""
    match = re.search(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", file.name)
    return match and match[0]


def _rename_schema_fields(
    schema: StructType, header: str, names: Mapping[str, str]
) -> StructType:
    def rename_struct(column: StructField) -> StructField:
        fields = [
            StructField(names.get(field.name, field.name), field.dataType)
            for field in column.dataType
        ]
        return StructField(names[header], StructType(fields))

    return StructType(
        [
            rename_struct(column) if column.name == header else column
            for column in schema
        ]
    )


def _rename_header_column(
    df: DataFrame, header: str, names: Mapping[str, str]
) -> DataFrame:
    if all(old == new for old, new in names.items()) or header not in df.columns:
        return df
    header_type = _rename_schema_fields(df.schema, header, names)[
        names[header]
    ].dataType
    return df.withColumn(
        header, F.col(sql.name(header)).cast(header_type)
    ).withColumnRenamed(header, names[header])


class Table:
    """An ORC table that maps between the canonical names used by callers and the on-disk ``names``."""

    def __init__(self, files: Files, path: str, names: StoredNames = StoredNames()):
        self._files = files
        self.path = path
        self._stored_header = names.ingestion_header
        self._stored_names = asdict(names)
        self._own_names = {
            stored: canonical for canonical, stored in self._stored_names.items()
        }

    def month_folders(self) -> list[str]:
        return self._files.folder_names(self.path, "process_month=*")

    def data_files(self, partition: str | None = None) -> Iterator[FileInfo]:
        """Yield the data files of one month partition (all partitions by default), listing each one lazily."""
        for folder in [partition] if partition else self.month_folders():
            files = self._files.find(f"{self.path}/{folder}", "*")
            yield from (file for file in files if file.size and not file.is_hidden)

    def layouts(self, skip_corrupt_files: bool = False) -> list[SchemaGroup]:
        """Return file schemas grouped by write. Files from one write share a schema, so only one footer is read."""
        paths_by_write_id = defaultdict(list)
        for file in self.data_files():
            paths_by_write_id[parse_write_id(file) or file.path].append(file.path)
        read_tasks = (
            partial(self._layout, paths, skip_corrupt_files)
            for paths in paths_by_write_id.values()
        )
        return [
            schema_group
            for schema_group in run_concurrently(self._files.spark, *read_tasks)
            if schema_group
        ]

    def _layout(self, paths: list[str], skip_corrupt_files: bool) -> SchemaGroup | None:
        for path in paths:
            try:
                return SchemaGroup(
                    self._schema([path], ignoreCorruptFiles=skip_corrupt_files), paths
                )
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
        return None

    def merged_schema(self, paths: Sequence[str]) -> StructType:
        """Merge the schemas of the given files, which may have been written under different contract versions."""
        return self._schema(paths, mergeSchema=True)

    def _schema(self, paths: Sequence[str], **options: bool) -> StructType:
        stored_schema = (
            self._files.spark.read.options(**options)
            .orc([escape_glob(path) for path in paths])
            .schema
        )
        return _rename_schema_fields(
            stored_schema, self._stored_header, self._own_names
        )

    def read(
        self,
        schema: StructType,
        *,
        only: Sequence[str] | None = None,
        skip_corrupt_files: bool = False,
    ) -> DataFrame:
        """Read the columns in ``schema``, matched by name, plus ``process_month`` as a string.

        Returns an empty DataFrame if the table does not exist. ``only`` restricts the scan to the given files.
        """
        if only is None:
            only = [self.path] if self._files.exists(self.path) else []
        read_schema = StructType([*schema, StructField("process_month", StringType())])
        options = {"basePath": self.path} if only else {}
        return self.read_files(
            read_schema, only, ignoreCorruptFiles=skip_corrupt_files, **options
        )

    def read_files(
        self, schema: StructType, paths: Sequence[str], **options: str | bool
    ) -> DataFrame:
        """Read the columns in ``schema`` from files written for this table, even those outside its directory."""
        reader = self._files.spark.read.schema(
            _rename_schema_fields(schema, _HEADER, self._stored_names)
        ).options(**options)
        return _rename_header_column(
            reader.orc([escape_glob(path) for path in paths]),
            self._stored_header,
            self._own_names,
        )

    def as_stored(self, df: DataFrame) -> DataFrame:
        return _rename_header_column(df, _HEADER, self._stored_names)

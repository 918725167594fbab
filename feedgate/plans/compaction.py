"""Compact the small files that appends leave in a table."""

import math
from collections import defaultdict
from functools import partial

from feedgate.runtime import run_concurrently
from feedgate.sources.files import FileInfo
from feedgate.sources.tables import Table
from feedgate.sources.warehouse import Commit, Warehouse

TARGET_FILE_BYTES = 256 * 1024 * 1024


def compact(
    warehouse: Warehouse, table_name: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact files smaller than half of ``target_bytes`` into files of about ``target_bytes``, per month partition.

    Large files and partitions with nothing to compact are not read. Each output file is written by one task,
    without a shuffle. All partitions are updated in a single commit.
    """
    table = warehouse.table(table_name)
    with warehouse.commit() as commit:
        small_files_by_partition = defaultdict(list)
        for file in table.data_files():
            if file.size < target_bytes / 2:
                small_files_by_partition[file.folder_name].append(file)
        file_groups = [
            files for files in small_files_by_partition.values() if len(files) > 1
        ]
        run_concurrently(
            warehouse.spark,
            *(
                partial(_merge_files, commit, table, files, target_bytes)
                for files in file_groups
            )
        )


def _merge_files(
    commit: Commit, table: Table, files: list[FileInfo], target_bytes: int
) -> None:
    paths = [file.path for file in files]
    df = table.read(table.merged_schema(paths), only=paths)
    file_count = math.ceil(sum(file.size for file in files) / target_bytes)
    commit.write(table, df.coalesce(file_count), replacing=paths)

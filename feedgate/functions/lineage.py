"""Where a row came from: its source file ``FEED/process_date=KEY/FILE_NAME``, batch key and month."""

from pyspark.sql.types import LongType, StringType, StructType

from feedgate.functions import sql

HEADER_TYPE = (
    StructType()
    .add("source_file_location", StringType())
    .add("ingestion_time", LongType())
)

# A batch key is a string such as 2020082410; its first six characters are the month (yyyyMM).
MONTH = "substring(process_date, 1, 6)"


def source_file(feed: str) -> str:
    """Return SQL that builds the source file path from the ``process_date`` and ``file_name`` columns."""
    return f"concat({feed}, '/process_date=', process_date, '/', file_name)"


def batch_key(path: str) -> str:
    """Return SQL that extracts the batch key from a path of any depth, or null if there is none."""
    return f"nullif(regexp_extract({path}, {sql.literal('/process_date=([^/]*)/')}, 1), '')"


# Select expressions that split the ``source_file`` column into its components.
SOURCE_FILE_PARTS = (
    "substring_index(source_file, '/', 1) AS feed",
    f"{batch_key('source_file')} AS process_date",
    "substring_index(source_file, '/', -1) AS file_name",
)


def header(loaded_at: int, **extra_fields: str) -> str:
    """Return SQL for the ingestion header. Requires a ``source_file`` column; ``loaded_at`` is in epoch seconds."""
    fields = {
        "source_file_location": "source_file",
        "ingestion_time": f"{loaded_at}L",
        **extra_fields,
    }
    return (
        "named_struct("
        + ", ".join(f"'{field}', {value}" for field, value in fields.items())
        + ")"
    )

"""Read the contract file as objects for loads or as rows for audits. See ``feedgate.contracts`` for the format."""

from pyspark.sql import DataFrame, SparkSession

from feedgate.contracts import Contracts
from feedgate.sources.files import Files, escape_glob


def read_contracts(files: Files, path: str) -> Contracts:
    return Contracts.from_json(files.read_text(path))


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per feed entry, valid or not, with its 1-based ``entry_no`` and its ``entry_json``."""
    text_df = spark.read.text(escape_glob(path), wholetext=True)
    entries_sql = r"from_json(btrim(value, '\uFEFF'), 'tables ARRAY<STRING>', map('mode', 'FAILFAST')).tables"
    exploded_df = text_df.selectExpr(
        f"posexplode({entries_sql}) AS (place, entry_json)"
    )
    return exploded_df.selectExpr("place + 1L AS entry_no", "entry_json")

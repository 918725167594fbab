"""Ingestion test harness with a temporary landing zone, a warehouse and a small sample feed."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedgate import Contracts, Files, Ingestion, Landing, LoadOptions, Warehouse
from feedgate.operators.quarantine import QUARANTINE_SCHEMA
from feedgate.sources.warehouse import QUARANTINE, UNMERGED
from tests.support import make_df

CUTOFF = "2020123123"
HEADER = "Track,Post,Width,Note"
COLUMNS = [
    {"name": "Track", "hiveName": "track", "colType": "string", "isPK": True},
    {"name": "Post", "hiveName": "post", "colType": "int", "isPK": True},
    {"name": "Width", "hiveName": "width", "colType": "double"},
    {"name": "Note", "hiveName": "note", "colType": "string"},
]
INSERTED = "inserted"
UPSERTED = "upserted"
KEYLESS = "keyless"
CONTRACTS = Contracts(
    [
        {"name": INSERTED, "cols": COLUMNS},
        {"name": UPSERTED, "cols": COLUMNS, "isOwerwrite": True},
        {"name": KEYLESS, "cols": [column | {"isPK": False} for column in COLUMNS]},
    ]
)
RECORD_COLUMNS = """
    row_id BIGINT, process_date STRING, file_name STRING, track STRING, post STRING, width STRING, note STRING"""


def records(
    spark: SparkSession, rows: Iterable[Sequence[str | None]], first_id: int = 0
) -> DataFrame:
    """Build a DataFrame of feed records from rows containing a batch key and four cell values."""
    rows_with_ids = [
        (row_id, batch, "a.CSV", *cells)
        for row_id, (batch, *cells) in enumerate(rows, first_id)
    ]
    return make_df(spark, rows_with_ids, RECORD_COLUMNS)


class IngestionHarness:
    def __init__(self, spark: SparkSession, folder: Path):
        self.folder = folder
        self.landing = Landing(Files(spark), str(folder / "landing"))
        self.warehouse = Warehouse(Files(spark), str(folder / "warehouse"))

    def batch_folder(self, feed: str, batch: str) -> Path:
        folder = self.folder / "landing" / feed / f"process_date={batch}"
        folder.mkdir(parents=True, exist_ok=True)
        return folder

    def deliver(
        self,
        feed: str,
        batch: str,
        *lines: str,
        name: str = "a.CSV",
        header: str = HEADER,
    ) -> None:
        folder = self.batch_folder(feed, batch)
        (folder / name).write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")
        (folder / "_SUCCESS").touch()

    def ingestion(self, contracts: Contracts = CONTRACTS, **options: Any) -> Ingestion:
        return Ingestion(
            contracts, self.landing, self.warehouse, LoadOptions(**options)
        )

    def table(
        self, feed: str, contracts: Contracts = CONTRACTS, unmerged: bool = False
    ) -> DataFrame:
        name = f"{UNMERGED}/{feed}" if unmerged else feed
        return self.warehouse.read(name, contracts[feed].table_schema).drop(
            "ingestion_header"
        )

    def rejects(self, *select_exprs: str, unmerged: bool = False) -> DataFrame:
        quarantine_df = self.warehouse.read(
            f"{UNMERGED}/{QUARANTINE}" if unmerged else QUARANTINE, QUARANTINE_SCHEMA
        )
        return quarantine_df.select(
            "ingestion_header.*", "payload", "process_month"
        ).selectExpr(*select_exprs)

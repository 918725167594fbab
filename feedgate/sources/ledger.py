"""The audit ledger of batch outcomes and row counts. Each report is committed together with its batch's data."""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame

from feedgate.sources.files import escape_glob
from feedgate.sources.warehouse import LEDGER, Commit, Warehouse


@dataclass(frozen=True)
class BatchReport:
    """The result of one load attempt for a batch. ``raw_rows`` is the sum of the other five row counts.

    ``outcome`` is ``loaded``, ``skipped_empty``, ``skipped_no_key``, ``failed`` or ``withdrawn``.
    """

    feed: str
    process_date: str
    outcome: str
    loaded_at: int
    raw_rows: int = 0
    invalid_rows: int = 0
    repeated_rows: int = 0
    rejected_rows: int = 0
    replaced_rows: int = 0
    inserted_rows: int = 0
    error_text: str | None = None


_SCHEMA = ", ".join(
    f"{field.name} {'BIGINT' if field.type is int else 'STRING'}"
    for field in fields(BatchReport)
)


def write_reports(commit: Commit, reports: Iterable[BatchReport]) -> None:
    commit.write_text(
        LEDGER,
        ".json",
        "".join(json.dumps(asdict(report)) + "\n" for report in reports),
    )


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Read all batch reports, with one column per ``BatchReport`` field."""
    ledger_dir = f"{warehouse.root}/{LEDGER}"
    return warehouse.spark.read.schema(_SCHEMA).json(
        [escape_glob(ledger_dir)] if warehouse.files.exists(ledger_dir) else []
    )

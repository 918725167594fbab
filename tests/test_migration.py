"""Tests for migrating a table to a revised contract and exporting rejected records for correction."""

import json
from dataclasses import replace

import pytest

from feedgate import ColumnSpec, SchemaDrift
from feedgate.operators.quarantine import QUARANTINE_SCHEMA
from feedgate.plans.export import export_rejects
from feedgate.plans.migration import migrate
from feedgate.sources.warehouse import QUARANTINE, Commit
from tests.site import CONTRACTS, CUTOFF, HEADER, INSERTED
from tests.support import to_multiset

JUNE, JULY = "2020060100", "2020070100"
OLD_CONTRACT = CONTRACTS[INSERTED]
NEW = OLD_CONTRACT.revised(
    post={"is_key": False},
    width={"target": "gauge"},
    note={"declared_type": "int", "is_key": True},
)
NEW = replace(NEW, columns=(*NEW.columns, ColumnSpec("Crew", "crew", "string")))


@pytest.fixture
def loaded(site):
    site.deliver(INSERTED, JUNE, "A,1,1.5,7", "A,3,,x", "A,4,,")
    site.deliver(INSERTED, JULY, "A,2,2.5,007", "B,1,3.5,7")
    site.ingestion(loaded_at=1).run([INSERTED], CUTOFF)
    return site


def test_every_row_is_migrated_or_quarantined(loaded, either_join):
    migrate(loaded.warehouse, OLD_CONTRACT, NEW, latest_by="post", migrated_at=2)
    migrated_df = loaded.warehouse.read(INSERTED, NEW.table_schema)
    assert to_multiset(
        migrated_df.selectExpr(
            "* EXCEPT (ingestion_header)", "ingestion_header.ingestion_time"
        )
    ) == to_multiset(
        [("A", 2, 2.5, 7, None, "202007", 1), ("B", 1, 3.5, 7, None, "202007", 1)]
    )
    assert to_multiset(
        loaded.rejects(
            "failed_reason", "payload.note", "payload.gauge", "process_month"
        )
    ) == to_multiset(
        [
            ("Duplicate record failure", "7", "1.5", "202006"),
            (
                "CSV template failure:Data type mismatch for Note expected int got x",
                "x",
                None,
                "202006",
            ),
            ("PK is null : Note", None, None, "202006"),
        ]
    )


def test_migration_is_atomic_and_cannot_be_reapplied(loaded, monkeypatch):
    revised_contract = OLD_CONTRACT.revised(width={"target": "gauge"})
    rows_before = to_multiset(loaded.table(INSERTED))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Commit, "reject", lambda commit, rejects: 1 / 0)
        migrate(loaded.warehouse, OLD_CONTRACT, revised_contract, "post", 2)
    assert to_multiset(loaded.table(INSERTED)) == rows_before

    migrate(loaded.warehouse, OLD_CONTRACT, revised_contract, "post", 2)
    with pytest.raises(SchemaDrift, match="width"):
        migrate(loaded.warehouse, OLD_CONTRACT, revised_contract, "post", 3)


def test_exported_rejects_can_be_corrected_and_reingested(site):
    invalid_records = [f'A,x{post},,"says ""hi"", twice"' for post in range(20)]
    site.deliver(INSERTED, JUNE, "B,1", "B,1", *invalid_records)
    site.ingestion().run([INSERTED], CUTOFF)
    quarantine_df = site.warehouse.read(QUARANTINE, QUARANTINE_SCHEMA)
    export_dir = site.folder / "export"
    export_rejects(
        site.warehouse.files, quarantine_df, CONTRACTS, str(export_dir), file_bytes=200
    )

    lines_by_file = {
        path.name: path.read_text().splitlines()
        for path in (export_dir / INSERTED).glob("*.CSV")
    }
    assert len(lines_by_file) > 1 and all(
        lines[0] == HEADER for lines in lines_by_file.values()
    )
    assert sorted(
        line for lines in lines_by_file.values() for line in lines[1:]
    ) == sorted(invalid_records)
    reason_entries = [
        json.loads(line)
        for path in export_dir.glob("*/reasons/*.json")
        for line in path.read_text().splitlines()
    ]
    assert len(reason_entries) == len(invalid_records)
    for entry in reason_entries:
        post = lines_by_file[entry["file_name"]][entry["line_no"] - 1].split(",")[1]
        assert entry["failed_reason"].endswith(f"got {post}") and entry[
            "source_file"
        ].endswith("a.CSV")

    for name, lines in lines_by_file.items():
        site.deliver(
            INSERTED,
            JULY,
            *(line.replace(",x", ",") for line in lines[1:]),
            name=name,
            header=lines[0],
        )
    assert [
        report.inserted_rows for report in site.ingestion().run([INSERTED], CUTOFF)
    ] == [len(invalid_records)]
    with pytest.raises(FileExistsError):
        export_rejects(site.warehouse.files, quarantine_df, CONTRACTS, str(export_dir))

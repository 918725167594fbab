"""Crash-safe commits, compaction and corrupt file handling."""

import itertools
import time
from contextlib import suppress
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import LongType, StringType, StructType

from feedgate import ConcurrentWrite, Files, Warehouse
from feedgate.plans.compaction import compact
from feedgate.queries.drills import run_until_crash
from feedgate.sources.deliveries import CsvDeliverySource
from feedgate.sources.files import StagingFolder
from feedgate.sources.journal import JournalEntry
from feedgate.sources.ledger import read_ledger
from tests.site import CUTOFF, INSERTED, UPSERTED, IngestionHarness
from tests.support import to_multiset

SCHEMA = StructType().add("id", LongType())


class SimulatedCrash(BaseException):
    pass


class FaultInjectingFiles(Files):
    """File system wrapper that allows `max_renames` renames, then raises SimulatedCrash on any further attempt."""

    def __init__(self, spark, max_renames):
        super().__init__(spark)
        self._left = itertools.count(max_renames, -1)

    def rename(self, source, destination):
        if next(self._left) <= 0:
            raise SimulatedCrash
        super().rename(source, destination)


def write(warehouse, ids, month, **options):
    """Write one file per ID to table `t` in a single commit."""
    df = warehouse.spark.range(ids.start, ids.stop, numPartitions=len(ids))
    with warehouse.commit() as commit:
        commit.write(
            warehouse.table("t"),
            df.selectExpr("id", f"'{month}' AS process_month"),
            **options,
        )


@pytest.mark.parametrize("renames", range(7))
@pytest.mark.parametrize(
    ("other_month", "restamp"), [("202005", True), ("202004", True), ("202004", False)]
)
def test_commit_is_atomic_when_interrupted_after_any_rename(
    spark, site, renames, other_month, restamp
):
    warehouse = site.warehouse
    write(warehouse, range(1), "202005")
    replaced_paths = [file.path for file in warehouse.table("t").data_files()]
    write(warehouse, range(1, 2), "202005")
    write(warehouse, range(2, 3), other_month)
    with suppress(SimulatedCrash):
        crashing_warehouse = Warehouse(
            FaultInjectingFiles(spark, renames), warehouse.root
        )
        write(
            crashing_warehouse,
            range(3, 5),
            "202006",
            replacing=replaced_paths,
            restamp=restamp,
        )

    before = [(0, "202005"), (1, "202005"), (2, other_month)]
    after = [
        (row_id, "202006" if restamp else month) for row_id, month in before[1:]
    ] + [(3, "202006"), (4, "202006")]
    assert to_multiset(warehouse.read("t", SCHEMA)) == to_multiset(
        after if renames else before
    )
    assert warehouse.read("other", SCHEMA).isEmpty()
    direct_read_ids = {row.id for row in warehouse.table("t").read(SCHEMA).collect()}
    assert {0, 1, 2} <= direct_read_ids or {1, 2, 3, 4} <= direct_read_ids
    warehouse.recover()
    assert to_multiset(warehouse.table("t").read(SCHEMA)) == to_multiset(
        after if renames else before
    )


class HookedDeliverySource(CsvDeliverySource):
    """Delivery source that runs a callback after a load has started."""

    def __init__(self, landing, callback):
        super().__init__(landing)
        self._meanwhile = callback

    def checked_rows(self, contract, batches, cache):
        self._meanwhile()
        return super().checked_rows(contract, batches, cache)


def test_concurrent_loads_of_same_feed_fail_on_second_commit(spark, site):
    site.deliver(INSERTED, "2020060100", "A,1")
    site.deliver(UPSERTED, "2020060100", "A,1")
    concurrent_ingestion = IngestionHarness(spark, site.folder).ingestion()
    hooked_sources = {
        INSERTED: HookedDeliverySource(
            site.landing, lambda: concurrent_ingestion.run([INSERTED], CUTOFF)
        )
    }
    with pytest.raises(ConcurrentWrite, match=INSERTED):
        replace(site.ingestion(), deliveries=hooked_sources).run([INSERTED], CUTOFF)
    assert (
        site.table(INSERTED).count(),
        site.rejects("*").count(),
        read_ledger(site.warehouse).count(),
    ) == (1, 0, 1)
    assert [
        report.feed for report in site.ingestion().run([INSERTED, UPSERTED], CUTOFF)
    ] == [UPSERTED]


def test_different_feeds_can_load_concurrently(spark, site):
    for feed in INSERTED, UPSERTED:
        site.deliver(feed, "2020060100", "A,1", "A,x")
    concurrent_ingestion = IngestionHarness(spark, site.folder).ingestion()
    hooked_sources = {
        INSERTED: HookedDeliverySource(
            site.landing, lambda: concurrent_ingestion.run([UPSERTED], CUTOFF)
        )
    }
    replace(site.ingestion(), deliveries=hooked_sources).run([INSERTED], CUTOFF)
    assert to_multiset(site.rejects("table_name")) == to_multiset(
        [(INSERTED,), (UPSERTED,)]
    )


def test_only_one_writer_can_claim_a_journal_sequence_number(site):
    journal = site.warehouse.journal
    staging = StagingFolder(site.warehouse.files, site.warehouse.root)
    assert [
        journal.enter(1, JournalEntry(name, 0, [], [], []), staging)
        for name in ("first", "second")
    ] == [True, False]


def test_batch_is_not_committed_if_success_marker_is_deleted_during_load(site):
    site.deliver(INSERTED, "2020060100", "A,1")
    marker = site.batch_folder(INSERTED, "2020060100") / "_SUCCESS"
    with pytest.raises(ConcurrentWrite, match="_SUCCESS"):
        hooked_sources = {INSERTED: HookedDeliverySource(site.landing, marker.unlink)}
        replace(site.ingestion(), deliveries=hooked_sources).run([INSERTED], CUTOFF)
    assert site.table(INSERTED).isEmpty()


def test_missing_success_marker_does_not_block_recovery(site):
    site.deliver(INSERTED, "2020060100", "A,1")
    run_until_crash(
        site.ingestion(), INSERTED, CUTOFF, lambda path: path.endswith("_SUCCESS")
    )
    (site.batch_folder(INSERTED, "2020060100") / "_SUCCESS").unlink()
    site.deliver(INSERTED, "2020060200", "A,2")
    site.ingestion().run([INSERTED], CUTOFF)
    assert to_multiset(site.table(INSERTED).select("post")) == to_multiset([(1,), (2,)])


def test_only_expired_files_replaced_by_completed_commits_are_listed_for_deletion(
    spark, site
):
    warehouse = site.warehouse
    write(warehouse, range(2), "202005")
    first_file, second_file = warehouse.table("t").data_files()
    write(warehouse, range(2, 3), "202005", replacing=[first_file.path])
    with suppress(SimulatedCrash):
        write(
            Warehouse(FaultInjectingFiles(spark, 3), warehouse.root),
            range(3, 4),
            "202005",
            replacing=[second_file.path],
        )
    (site.folder / "warehouse" / "_retired" / "kept by hand").mkdir()

    assert len(list((site.folder / "warehouse" / "_retired").iterdir())) == 3
    assert warehouse.retired_folders(before=int(time.time()) - 3600) == []
    (folder,) = warehouse.retired_folders(before=int(time.time()) + 1)
    assert [file.name for file in warehouse.files.find(folder, "*/*/*")] == [
        first_file.name
    ]


def test_error_before_commit_leaves_no_files(spark, site):
    with pytest.raises(ZeroDivisionError), site.warehouse.commit() as commit:
        commit.write(
            site.warehouse.table("t"),
            spark.range(1).selectExpr("id", "'202005' AS process_month"),
        )
        raise ZeroDivisionError
    assert not any(path.is_file() for path in site.folder.rglob("*"))


@pytest.mark.parametrize("fatal_ending", ["", ".json", "=202006", "_SUCCESS"])
def test_restarted_load_does_not_lose_or_duplicate_rows(site, fatal_ending):
    site.deliver(INSERTED, "2020060100", "A,1", "A,1", "A,x", "A,2")
    run_until_crash(
        site.ingestion(), INSERTED, CUTOFF, lambda path: path.endswith(fatal_ending)
    )
    assert site.landing.due_batches(INSERTED, CUTOFF) == ["2020060100"]

    site.ingestion().run([INSERTED], CUTOFF)
    assert to_multiset(site.table(INSERTED).select("post")) == to_multiset([(1,), (2,)])
    assert to_multiset(site.rejects("payload.post")) == to_multiset([("1",), ("x",)])
    assert read_ledger(site.warehouse).count() == 1
    assert site.landing.due_batches(INSERTED, CUTOFF) == []


def test_compaction_rewrites_only_fragmented_partitions(site):
    write(site.warehouse, range(5), "000005")
    write(site.warehouse, range(5, 6), "202006")
    *_, single_file = site.warehouse.table("t").data_files()
    before = to_multiset(site.warehouse.read("t", SCHEMA))
    compact(site.warehouse, "t")
    compacted_file, untouched_file = site.warehouse.table("t").data_files()
    assert (compacted_file.folder_name, untouched_file) == (
        "process_month=000005",
        single_file,
    )
    assert to_multiset(site.warehouse.read("t", SCHEMA)) == before


def write_corrupt_file(table_dir: Path) -> None:
    # Synthetic test data: named like a data file, but not valid ORC.
    (table_dir / "process_month=202006" / "a-part.orc").write_text(
        "cut off in transfer"
    )


def test_skipping_corrupt_files_is_opt_in(site):
    write(site.warehouse, range(2), "202006")
    write_corrupt_file(site.folder / "warehouse" / "t")
    assert len(site.warehouse.read("t", SCHEMA, skip_corrupt_files=True).collect()) == 2
    with pytest.raises(Py4JJavaError, match="a-part.orc"):
        site.warehouse.read("t", SCHEMA).collect()


def test_load_can_upsert_into_table_with_corrupt_file(site):
    site.deliver(UPSERTED, "2020060100", "A,1,,old", "A,2,,old")
    site.ingestion().run([UPSERTED], CUTOFF)
    write_corrupt_file(site.folder / "warehouse" / UPSERTED)
    site.deliver(UPSERTED, "2020060200", "A,2,,new")
    site.ingestion(skip_corrupt_files=True).run([UPSERTED], CUTOFF)
    result_df = site.warehouse.read(
        UPSERTED, StructType().add("note", StringType()), skip_corrupt_files=True
    )
    assert to_multiset(result_df) == to_multiset([("old", "202006"), ("new", "202006")])


def test_rename_does_not_overwrite_existing_file(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        Files(spark).rename(str(tmp_path / "a"), str(tmp_path / "b"))
    assert (tmp_path / "b").read_text() == "b"

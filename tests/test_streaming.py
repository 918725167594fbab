"""Tests that streaming loads produce the same tables regardless of arrival order or restarts."""

import os
from datetime import date

import pytest

from feedgate.sources.ledger import read_ledger
from feedgate.streaming.daily_counts import DailyCounts
from feedgate.streaming.increments import run_available_now
from feedgate.streaming.loads import (
    merge_landing,
    merge_stream,
    split_stream,
    watch_landing,
)
from tests.site import CONTRACTS, INSERTED, RECORD_COLUMNS, UPSERTED, records
from tests.support import to_multiset, counting_jobs

JUNE = "2020060100"
JULY = "2020070100"
AUGUST = "2020080100"


class FileStreamSource:
    """A streaming source backed by a directory of Parquet records, with a checkpoint location."""

    def __init__(self, spark, base_dir):
        self._spark = spark
        self._folder = base_dir
        self._sent = 0
        (base_dir / "inbox").mkdir()
        self.position = str(base_dir / "position")
        self.stream = spark.readStream.schema(RECORD_COLUMNS).parquet(
            str(base_dir / "inbox")
        )

    def send(self, *rows):
        records(self._spark, rows, self._sent).coalesce(1).write.parquet(
            str(self._folder / "inbox"), mode="append"
        )
        self._sent += len(rows)

    def forget_that_increment_ended(self, batch_id):
        """Delete a micro-batch's commit files to simulate a stop just after its writes, so Spark replays it."""
        for file_name in f"{batch_id}", f".{batch_id}.crc":
            (self._folder / "position" / "commits" / file_name).unlink()


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path)


def test_upsert_keeps_highest_batch_key_when_batches_arrive_out_of_order(site, inbox):
    writer = merge_stream(
        inbox.stream, CONTRACTS[UPSERTED], site.warehouse, inbox.position
    )
    inbox.send((JULY, "A", "1", None, "july"), (JULY, "A", "2", None, "july"))
    run_available_now(writer)
    inbox.send(
        (JUNE, "A", "1", None, "june"),
        (AUGUST, "A", "2", None, "august"),
        (JUNE, "A", "3", None, "june"),
    )
    run_available_now(writer)
    expected = [(1, "july", "202007"), (2, "august", "202008"), (3, "june", "202006")]
    assert to_multiset(
        site.table(UPSERTED).select("post", "note", "process_month")
    ) == to_multiset(expected)


def test_micro_batch_with_multiple_batch_keys_is_not_rescanned_for_ledger(
    spark, site, inbox
):
    writer = merge_stream(
        inbox.stream, CONTRACTS[UPSERTED], site.warehouse, inbox.position
    )
    with counting_jobs(spark) as jobs:
        inbox.send(
            (JULY, "A", "1", None, "july"),
            (JULY, "A", "1", None, "july"),
            (AUGUST, None, None, None, None),
        )
        run_available_now(writer)
        inbox.send()
        run_available_now(writer)
        inbox.send((JUNE, "A", "1", None, "june"), (AUGUST, "A", "2", None, None))
        run_available_now(writer)
    count_columns = [
        "raw_rows",
        "invalid_rows",
        "repeated_rows",
        "replaced_rows",
        "inserted_rows",
    ]
    expected = [
        (JULY, 2, 0, 1, 0, 1),
        (AUGUST, 1, 1, 0, 0, 0),
        (JUNE, 1, 0, 0, 1, 0),
        (AUGUST, 1, 0, 0, 0, 1),
    ]
    assert to_multiset(
        read_ledger(site.warehouse).select("process_date", *count_columns)
    ) == to_multiset(expected)
    assert to_multiset(site.table(UPSERTED).select("post", "note")) == to_multiset(
        [(1, "july"), (2, None)]
    )
    assert jobs == []


def test_stream_upserts_into_batch_loaded_table_without_full_rewrite(site, inbox):
    site.deliver(UPSERTED, JUNE, "A,1,,loaded")
    site.deliver(UPSERTED, JULY, "A,2,,loaded")
    site.ingestion(restamp=False).run([UPSERTED], JULY)
    june_file, _ = site.warehouse.table(UPSERTED).data_files()
    inbox.send((AUGUST, "A", "2", None, "streamed"))
    run_available_now(
        merge_stream(inbox.stream, CONTRACTS[UPSERTED], site.warehouse, inbox.position)
    )
    assert june_file in site.warehouse.table(UPSERTED).data_files()
    assert to_multiset(site.table(UPSERTED).select("post", "note")) == to_multiset(
        [(1, "loaded"), (2, "streamed")]
    )


@pytest.mark.parametrize(
    ("load", "stored", "rejected"), [(merge_stream, 1, 2), (split_stream, 2, 1)]
)
def test_micro_batch_replay_is_idempotent(site, inbox, load, stored, rejected):
    writer = load(inbox.stream, CONTRACTS[INSERTED], site.warehouse, inbox.position)
    inbox.send(
        (JUNE, "A", "1", None, None),
        (JUNE, "A", "01", None, None),
        (JUNE, "A", "x", None, None),
    )
    run_available_now(writer)
    inbox.forget_that_increment_ended(0)
    run_available_now(writer)
    read_options = {"unmerged": load is split_stream}
    assert (
        site.table(INSERTED, **read_options).count(),
        site.rejects("*", **read_options).count(),
    ) == (stored, rejected)


def test_daily_counts_include_late_and_duplicate_rows(site, inbox):
    events_df = inbox.stream.selectExpr("track", "post", "date(note) AS day")
    counts = DailyCounts(site.warehouse, "counts", events_df, "day", ["track"])
    inbox.send(
        (JUNE, "A", "1", None, "2020-06-01"), (JUNE, "A", "1", None, "2020-06-01")
    )
    run_available_now(counts.writer(inbox.position))
    assert to_multiset(counts.read()) == to_multiset([(date(2020, 6, 1), "A", 2, 1)])

    inbox.forget_that_increment_ended(0)
    inbox.send(
        *(
            (JULY, "A", post, None, day)
            for post in "12"
            for day in ("2020-06-01", "1582-10-10")
        )
    )
    run_available_now(counts.writer(inbox.position))
    assert to_multiset(counts.read()) == to_multiset(
        [(date(2020, 6, 1), "A", 4, 2), (date(1582, 10, 10), "A", 2, 2)]
    )


def test_landing_files_are_read_once_regardless_of_modification_time(site):
    writer = watch_landing(
        site.landing,
        [CONTRACTS[INSERTED]],
        site.warehouse,
        str(site.folder / "position"),
    )
    site.deliver(INSERTED, JULY, "A,1", "A,x")
    run_available_now(writer)
    site.deliver(INSERTED, JUNE, "2,B", header="Post,Track,Width,Note")
    os.utime(site.batch_folder(INSERTED, JUNE) / "a.CSV", (1e9, 1e9))
    run_available_now(writer)
    assert to_multiset(
        site.table(INSERTED, unmerged=True).select("track", "post")
    ) == to_multiset([("A", 1), ("B", 2)])
    assert to_multiset(site.rejects("payload.post", unmerged=True)) == to_multiset(
        [("x",)]
    )


def test_brackets_in_file_name_do_not_cause_duplicate_reads(site):
    site.deliver(INSERTED, JUNE, "A,1", name="report.CSV")
    site.deliver(INSERTED, JUNE, "A,2", name="report[2].CSV")
    site.deliver(INSERTED, JUNE, "A,3", name="report.CSV.tmp")
    run_available_now(
        watch_landing(
            site.landing,
            [CONTRACTS[INSERTED]],
            site.warehouse,
            str(site.folder / "position"),
        )
    )
    assert to_multiset(
        site.table(INSERTED, unmerged=True).select("post")
    ) == to_multiset([(1,), (2,)])


def test_watch_landing_does_not_affect_later_batch_load(site):
    site.deliver(INSERTED, JUNE, "A,1", "A,1", "A,x")
    run_available_now(
        watch_landing(
            site.landing,
            [CONTRACTS[INSERTED]],
            site.warehouse,
            str(site.folder / "position"),
        )
    )
    site.ingestion().run([INSERTED], JUNE)
    assert (site.table(INSERTED).count(), site.rejects("*").count()) == (1, 2)


def test_landing_files_with_hidden_file_prefixes_are_merged_once(site, inbox):
    site.deliver(INSERTED, JULY, "A,1,,first", "A,01,,repeat", name="_a:b.CSV")
    writer = merge_landing(
        site.landing, [CONTRACTS[INSERTED]], site.warehouse, inbox.position
    )
    site.deliver(
        INSERTED,
        JUNE,
        "1,A,,late",
        "2,A,,new",
        "x,A,,bad",
        header="Post,Track,Width,Note",
        name=".b.CSV",
    )
    run_available_now(writer)
    inbox.forget_that_increment_ended(0)
    run_available_now(writer)
    assert to_multiset(
        site.table(INSERTED).select("note", "process_month")
    ) == to_multiset([("first", "202007"), ("new", "202006")])
    assert to_multiset(site.rejects("payload.note")) == to_multiset(
        [("repeat",), ("late",), ("bad",)]
    )

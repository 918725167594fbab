"""End-to-end ingestion tests on small batches: merges, marker files, failures and schema evolution."""

import random
from collections import Counter
from dataclasses import astuple, replace

import pytest
from pyspark import StorageLevel

from feedgate import BatchFailed, BatchReport, Contracts, Files, StoredNames, Warehouse
from feedgate.sources.ledger import read_ledger
from tests.site import COLUMNS, CUTOFF, INSERTED, KEYLESS, UPSERTED, IngestionHarness
from tests.support import to_multiset, make_df

JUNE = "2020060100"
JULY = "2020070100"
AUGUST = "2020080100"


def generate_batches():
    """Generate batches of (track, post, note) rows. About a third share one key, and some are invalid."""
    rng = random.Random(0)

    def generate_key():
        if rng.random() < 1 / 3:
            return "A", "1"
        return rng.choice(["A", "a", "A ", "B", ""]), rng.choice(
            ["1", "01", "+2", "3", "4", "5", "6", "x"]
        )

    batches = [JUNE, "20200615", "2020061512", JULY, AUGUST]
    return {
        batch: [(*generate_key(), f"{batch}-{index}") for index in range(30)]
        for batch in batches
    }


def load_row_by_row(feed, batches):
    """Simulate a sequential load and return the expected table rows, rejects and batch reports."""
    table, rejects, reports = {}, [], []
    for batch, rows in sorted(batches.items()):
        seen_keys = set()
        counts = Counter(raw_rows=len(rows))
        for track, post, note in rows:
            key = (track, int(post)) if track and post != "x" else None
            if not track:
                outcome, reason = "invalid", "PK is null : Track"
            elif not key:
                outcome = "invalid"
                reason = "CSV template failure:Data type mismatch for Post expected int got x"
            elif key in seen_keys:
                outcome = "repeated"
                reason = "Duplicate record failure in raw"
            elif key in table and feed == INSERTED:
                outcome = "rejected"
                reason = "Duplicate record failure"
            else:
                outcome = "replaced" if key in table else "inserted"
                reason = None
                table[key] = (*key, note, batch[:6])
            seen_keys.add(key)
            counts[f"{outcome}_rows"] += 1
            if reason:
                rejects.append((reason, note, batch[:6]))
        reports.append(BatchReport(feed, batch, "loaded", 7, **counts))
    return table.values(), rejects, reports


def assert_matches_row_by_row_load(site, feed):
    batches = generate_batches()
    for batch, rows in batches.items():
        lines = [f"{track},{post},,{note}" for track, post, note in rows]
        site.deliver(feed, batch, *lines[:10], name="a.CSV")
        site.deliver(feed, batch, *lines[10:], name="b.CSV")
    reports = replace(
        site.ingestion(loaded_at=7, restamp=False), batches_per_commit=3
    ).run([feed], CUTOFF)

    expected_rows, expected_rejects, expected_reports = load_row_by_row(feed, batches)
    assert to_multiset(site.table(feed).drop("width")) == to_multiset(expected_rows)
    assert to_multiset(
        site.rejects("failed_reason", "payload.note", "process_month")
    ) == to_multiset(expected_rejects)
    assert reports == expected_reports
    assert to_multiset(read_ledger(site.warehouse)) == to_multiset(
        map(astuple, reports)
    )


@pytest.mark.parametrize("feed", [INSERTED, UPSERTED])
def test_multi_batch_merge_matches_row_by_row_load(site, feed, either_join):
    assert_matches_row_by_row_load(site, feed)


def test_ingestion_is_correct_when_all_cached_blocks_are_lost(spark, site, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_persist = dataframe_cls.persist
    monkeypatch.setattr(
        dataframe_cls,
        "persist",
        lambda df, level: original_persist(df, StorageLevel.NONE),
    )
    assert_matches_row_by_row_load(site, UPSERTED)


def test_loads_only_complete_batches_up_to_cutoff_exactly_once(site):
    for post, batch in enumerate(["20200715", "2020082410", "20200825", JUNE]):
        site.deliver(INSERTED, batch, f"A,{post}")
    (site.batch_folder(INSERTED, JUNE) / "_SUCCESS").unlink()
    ingestion = site.ingestion()
    assert [
        report.process_date for report in ingestion.run([INSERTED], "2020082410")
    ] == ["20200715", "2020082410"]
    assert ingestion.run([INSERTED], "2020082410") == []
    assert site.landing.due_batches(INSERTED, CUTOFF) == ["20200825"]


def test_writes_plain_orc_with_lineage_when_paths_contain_special_characters(
    spark, tmp_path
):
    site = IngestionHarness(spark, tmp_path / "a b [1] 5%")
    site.deliver(UPSERTED, JUNE, "A,1,,old", "B,1,,kept", name="50% +{é}.CSV")
    site.deliver(UPSERTED, JULY, "A,1,,new")
    replace(site.ingestion(loaded_at=7), batches_per_commit=1).run([UPSERTED], CUTOFF)
    table_df = spark.read.orc(f"{tmp_path}/*/warehouse/{UPSERTED}")
    assert table_df.columns == [
        "ingestion_header",
        "track",
        "post",
        "width",
        "note",
        "process_month",
    ]
    assert to_multiset(table_df.select("ingestion_header.*", "note")) == to_multiset(
        [
            (f"upserted/process_date={JUNE}/50% +{{é}}.CSV", 7, "kept"),
            (f"upserted/process_date={JULY}/a.CSV", 7, "new"),
        ]
    )


@pytest.mark.parametrize("earlier", [[JUNE], [JUNE, JULY], [JUNE, "20200801"]], ids=str)
def test_restamp_moves_all_rows_to_partition_of_latest_batch_with_valid_rows(
    site, earlier
):
    for post, batch in enumerate(earlier):
        site.deliver(UPSERTED, batch, f"A,{post}")
    site.ingestion(restamp=False).run([UPSERTED], CUTOFF)
    site.deliver(UPSERTED, AUGUST, "A,9")
    site.deliver(UPSERTED, "2020090100", "A,invalid")
    site.ingestion().run([UPSERTED], CUTOFF)
    expected = [(post, "202008") for post in [*range(len(earlier)), 9]]
    assert to_multiset(
        site.table(UPSERTED).select("post", "process_month")
    ) == to_multiset(expected)


def test_upsert_rewrites_only_files_with_updated_rows(site):
    site.deliver(UPSERTED, JUNE, "A,1")
    site.deliver(UPSERTED, JULY, "A,2")
    site.ingestion(restamp=False).run([UPSERTED], CUTOFF)
    june_file, _ = site.warehouse.table(UPSERTED).data_files()
    site.deliver(UPSERTED, AUGUST, "A,2")
    site.ingestion(restamp=False).run([UPSERTED], CUTOFF)
    unchanged_file, new_file = site.warehouse.table(UPSERTED).data_files()
    assert (unchanged_file, new_file.folder_name) == (june_file, "process_month=202008")


@pytest.mark.parametrize("upsert", [False, True])
def test_double_keys_compare_by_value(site, upsert):
    columns = [column | {"isPK": column["name"] == "Width"} for column in COLUMNS]
    contracts = Contracts([{"name": "widths", "cols": columns, "isOwerwrite": upsert}])
    site.deliver("widths", JUNE, ",,1.50,old", ",,-0.0,old", ",,NaN,old", ",,0,repeat")
    site.deliver("widths", JULY, ",,0x1.8p0,new", ",,0,new", ",,-NaN,new")
    replace(site.ingestion(contracts), batches_per_commit=1).run(["widths"], CUTOFF)
    assert to_multiset(site.table("widths", contracts).select("note")) == {
        ("new" if upsert else "old",): 3
    }


@pytest.mark.parametrize(
    "track",
    [" A", "z" * 3000, "\uffee", "\U0001f6e4"],
    ids=["padded", "long", "high", "astral"],
)
def test_data_skipping_does_not_miss_stored_keys(spark, site, track):
    stored_df = make_df(
        spark, [(" A",), ("z" * 3000,), ("\uffee",), ("\U0001f6e4",)], "track STRING"
    ).coalesce(2)
    with site.warehouse.commit() as commit:
        commit.write(
            site.warehouse.table(INSERTED),
            stored_df.selectExpr("*", "1 AS post", "'202005' AS process_month"),
        )
    site.deliver(INSERTED, JUNE, f"{track},1")
    assert [
        report.rejected_rows for report in site.ingestion().run([INSERTED], CUTOFF)
    ] == [1]


@pytest.mark.parametrize(("joined_keys", "inserted"), [(False, 2), (True, 1)])
def test_composite_keys_collide_only_when_concatenated(site, joined_keys, inserted):
    contracts = Contracts(
        [
            {
                "name": "texts",
                "cols": [column | {"colType": "string"} for column in COLUMNS],
            }
        ]
    )
    site.deliver("texts", JUNE, "a@b,c", "a,b@c")
    (report,) = site.ingestion(contracts, joined_keys=joined_keys).run(
        ["texts"], CUTOFF
    )
    assert report.inserted_rows == inserted


@pytest.mark.parametrize("parallel_feeds", [1, 4])
def test_failed_batch_gets_error_marker_and_aborts_run(site, parallel_feeds):
    for feed in KEYLESS, INSERTED, UPSERTED:
        site.deliver(feed, JUNE, "A,1")
    site.deliver("unknown", JUNE, "A,1", name="ignored.csv")
    site.deliver("unknown", JULY, "A,1")
    site.deliver("unknown", AUGUST, "A,1")
    with pytest.raises(BatchFailed, match="unknown not found in the schema"):
        replace(site.ingestion(), parallel_feeds=parallel_feeds).run(
            [KEYLESS, INSERTED, "unknown", UPSERTED], CUTOFF
        )

    outcomes = [
        (KEYLESS, "skipped_no_key"),
        (INSERTED, "loaded"),
        ("unknown", "skipped_empty"),
        ("unknown", "failed"),
    ]
    assert to_multiset(
        read_ledger(site.warehouse).select("feed", "outcome")
    ) == to_multiset(outcomes)
    assert site.landing.states("unknown") == {
        JUNE: "_PROCESSED",
        JULY: "_ERROR",
        AUGUST: "_SUCCESS",
    }
    assert site.landing.states(UPSERTED) == {JUNE: "_SUCCESS"}
    assert [site.table(feed).count() for feed in (KEYLESS, INSERTED, UPSERTED)] == [
        0,
        1,
        0,
    ]


def test_run_can_continue_on_error_and_retry_released_batch(site):
    site.deliver("late", JUNE, "A,1")
    site.deliver(KEYLESS, JUNE, "A,1")
    reports = replace(site.ingestion(), stop_on_error=False).run(
        ["late", KEYLESS], CUTOFF
    )
    assert [report.outcome for report in reports] == ["failed", "skipped_no_key"]

    retry_ingestion = site.ingestion(Contracts([{"name": "late", "cols": COLUMNS}]))
    assert retry_ingestion.run(["late"], CUTOFF) == []
    assert site.landing.release_failed("late", CUTOFF) == [JUNE]
    assert [
        report.inserted_rows for report in retry_ingestion.run(["late"], CUTOFF)
    ] == [1]


def test_redelivered_batch_is_marked_processed_again(site):
    for _ in range(2):
        site.deliver(KEYLESS, JUNE, "A,1")
        assert len(site.ingestion().run([KEYLESS], CUTOFF)) == 1
        assert site.landing.states(KEYLESS) == {JUNE: "_PROCESSED"}


def store(spark, site, *select_exprs, feed=UPSERTED):
    with site.warehouse.commit() as commit:
        commit.write(
            site.warehouse.table(feed), spark.range(1).selectExpr(*select_exprs)
        )


def test_upsert_matches_columns_by_name_and_preserves_undeclared_columns(spark, site):
    store(
        spark,
        site,
        "'old' AS note",
        "1 AS post",
        "'A' AS track",
        "'202004' AS process_month",
    )
    store(
        spark,
        site,
        "'B' AS track",
        "2 AS post",
        "'kept' AS remark",
        "'202005' AS process_month",
    )
    site.deliver(UPSERTED, JUNE, "C,3,1.5,new")
    site.ingestion().run([UPSERTED], CUTOFF)
    table_df = spark.read.orc(site.warehouse.table(UPSERTED).path).select(
        "track", "post", "width", "note", "remark"
    )
    assert to_multiset(table_df) == to_multiset(
        [
            ("A", 1, None, "old", None),
            ("B", 2, None, None, "kept"),
            ("C", 3, 1.5, "new", None),
        ]
    )


@pytest.mark.parametrize("feed", [INSERTED, UPSERTED])
@pytest.mark.parametrize(
    ("post", "message"),
    [
        ("1 AS pole", "lacks the key columns"),
        ("'1' AS post", "other types"),
        ("int(NULL) AS post", "lacks a key cell"),
    ],
)
def test_table_is_unchanged_when_last_file_violates_contract(
    spark, site, feed, post, message
):
    store(
        spark, site, "'A' AS track", "1 AS post", "'202004' AS process_month", feed=feed
    )
    store(spark, site, "'Z' AS track", post, "'202005' AS process_month", feed=feed)
    files_before = list(site.warehouse.table(feed).data_files())
    site.deliver(feed, JUNE, "A,2")
    with pytest.raises(BatchFailed, match=message):
        site.ingestion().run([feed], CUTOFF)
    assert list(site.warehouse.table(feed).data_files()) == files_before


def test_schema_evolution_rewrites_only_files_missing_declared_columns(spark, site):
    site.deliver(UPSERTED, JUNE, "A,1")
    site.ingestion(restamp=False).run([UPSERTED], CUTOFF)
    store(spark, site, "'B' AS track", "2 AS post", "'202007' AS process_month")
    full_schema_file, _ = site.warehouse.table(UPSERTED).data_files()
    site.deliver(UPSERTED, AUGUST, "C,3")
    site.ingestion(restamp=False).run([UPSERTED], CUTOFF)
    assert full_schema_file in site.warehouse.table(UPSERTED).data_files()
    assert all(
        "note" in layout.schema.names
        for layout in site.warehouse.table(UPSERTED).layouts()
    )


def test_ingests_hidden_files_and_file_names_with_special_characters(site):
    file_names = [
        "_a.CSV",
        ".b.CSV",
        "c 10:30.CSV",
        "_d:%3A%25.CSV",
        "_SUCCESS.CSV",
        ".CSV",
        "e.CSV",
    ]
    for post, name in enumerate(file_names):
        site.deliver(INSERTED, JUNE, f"A,{post}", name=name)
    site.deliver(INSERTED, JUNE, "A,98", name="notes: unread.txt")
    site.deliver(INSERTED, JULY, "A,99", name="_alone.CSV")
    assert [
        report.inserted_rows for report in site.ingestion().run([INSERTED], CUTOFF)
    ] == [len(file_names), 1]
    table_df = site.warehouse.read(
        INSERTED, site.ingestion().contracts[INSERTED].table_schema
    )
    lineage_df = table_df.selectExpr(
        "post", "substring_index(ingestion_header.source_file_location, '/', -1)"
    )
    assert to_multiset(lineage_df) == to_multiset(
        [*enumerate(file_names), (99, "_alone.CSV")]
    )

    site.deliver(INSERTED, JULY, "A,100", name="_alone.CSV")
    assert [
        (report.raw_rows, report.inserted_rows)
        for report in site.ingestion().run([INSERTED], CUTOFF)
    ] == [(1, 1)]


def test_batches_are_grouped_into_commits_by_size(site):
    for batch, line_count in (JUNE, 1), (JULY, 1), (AUGUST, 100), ("2020090100", 1):
        site.deliver(KEYLESS, batch, *["A,1"] * line_count)
    replace(site.ingestion(), bytes_per_commit=100).run([KEYLESS], CUTOFF)
    journal = site.warehouse.journal
    assert [
        len(journal.read(index + 1).marks[-1]) for index in range(journal.latest())
    ] == [2, 1, 1]


def test_wide_zones_option_controls_time_zone_parsing(site):
    timestamp_column = {
        "name": "Seen",
        "hiveName": "seen",
        "colType": "timestamp",
        "format": "HH z",
        "isPK": True,
    }
    contracts = Contracts([{"name": "zoned", "cols": [timestamp_column]}])
    for wide_zones in False, True:
        site.deliver("zoned", JUNE, "10 CET", header="Seen")
        (report,) = site.ingestion(contracts, wide_zones=wide_zones).run(
            ["zoned"], CUTOFF
        )
        assert report.inserted_rows == wide_zones


def test_legacy_warehouse_preserves_custom_names_and_lineage(spark, site):
    select_exprs = "'A' AS track", "int(id) AS post", "1.5D AS width", "'' AS note"
    legacy_df = (
        spark.range(2)
        .coalesce(1)
        .selectExpr("named_struct('from', 'old.CSV', 'at', 3L) AS Head", *select_exprs)
    )
    legacy_df.write.orc(f"{site.warehouse.root}/{UPSERTED}/process_month=202005")
    names = StoredNames("failed", "Head", "from", "at", "why", "feed")
    site.deliver(UPSERTED, JUNE, "A,1", ",2")
    legacy_warehouse = Warehouse(Files(spark), site.warehouse.root, names=names)
    replace(site.ingestion(loaded_at=7), warehouse=legacy_warehouse).run(
        [UPSERTED], CUTOFF
    )

    table_df, rejects_df = (
        spark.read.orc(f"{legacy_warehouse.root}/{name}", mergeSchema=True)
        for name in (UPSERTED, "failed")
    )
    source_file = f"upserted/process_date={JUNE}/a.CSV"
    assert table_df.columns == [*legacy_df.columns, "process_month"]
    assert to_multiset(table_df.select("Head.from", "Head.at", "post")) == to_multiset(
        [("old.CSV", 3, 0), (source_file, 7, 1)]
    )
    assert rejects_df.first().Head.asDict() == {
        "from": source_file,
        "at": 7,
        "why": "PK is null : Track",
        "feed": UPSERTED,
    }

"""Tests for loading from a records table: source scan counts and handling of empty or malformed batches."""

from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import pytest

from feedgate.plans import load
from feedgate.runtime import compute_metrics
from feedgate.sources.deliveries import TableDeliverySource
from tests.site import CUTOFF, INSERTED, KEYLESS, RECORD_COLUMNS, UPSERTED, records
from tests.support import to_multiset, counting_jobs, make_df

JUNE = "2020060100"
JULY = "2020070100"
AUGUST = "2020080100"


def load_records(site, feed, records_df, batches):
    for batch in batches:
        site.landing.add_marker(feed, batch)
    ingestion = replace(
        site.ingestion(),
        deliveries={feed: TableDeliverySource(records_df)},
        stop_on_error=False,
    )
    return ingestion.run([feed], CUTOFF)


def account(report):
    matched_rows = report.rejected_rows + report.replaced_rows
    return (
        report.outcome,
        report.raw_rows,
        report.invalid_rows,
        report.repeated_rows,
        matched_rows,
        report.inserted_rows,
    )


@pytest.mark.parametrize("empty", [[], [JULY]])
def test_file_lookup_runs_only_for_empty_batches(spark, site, empty):
    records_df = records(
        spark, [(JUNE, "A", "1", None, None), (AUGUST, "A", "2", None, None)]
    )
    with patch.object(
        TableDeliverySource,
        "with_files",
        autospec=True,
        side_effect=TableDeliverySource.with_files,
    ) as with_files_spy:
        reports = load_records(site, INSERTED, records_df, [JUNE, *empty, AUGUST])
    assert [
        report.process_date for report in reports if report.outcome != "loaded"
    ] == empty
    assert [call.args[2] for call in with_files_spy.call_args_list] == (
        [empty] if empty else []
    )


@pytest.mark.parametrize(("feed", "kept"), [(INSERTED, "first"), (UPSERTED, None)])
def test_report_counts_handle_null_duplicate_and_ignored_records(
    spark, site, feed, kept
):
    # Synthetic test data with deliberate errors.
    rows = [
        (1, JUNE, "a.CSV", "A", "1", None, "first"),
        (2, JUNE, "a.CSV", "A", "01", None, "repeat"),
        (2, JUNE, "a.CSV", "A", "01", None, "repeat"),
        (3, JUNE, "a.CSV", None, None, None, None),
        (4, JULY, "a.tmp", "A", "2", None, "other file"),
        (5, JULY, None, "A", "3", None, "no file"),
        (6, None, "a.CSV", "A", "4", None, "no batch"),
        (7, AUGUST, "a.CSV", "A", "1", None, None),
    ]
    repartitioned_df = make_df(spark, rows, RECORD_COLUMNS).repartition(2, "row_id")
    reports = load_records(site, feed, repartitioned_df, [JUNE, JULY, AUGUST])
    expected = [
        ("loaded", 4, 1, 2, 0, 1),
        ("skipped_empty", 0, 0, 0, 0, 0),
        ("loaded", 1, 0, 0, 1, 0),
    ]
    assert list(map(account, reports)) == expected
    assert to_multiset(site.table(feed).select("post", "note")) == to_multiset(
        [(1, kept)]
    )


@pytest.mark.parametrize(
    ("feed", "outcome"),
    [(KEYLESS, "skipped_no_key"), ("other", "failed"), (INSERTED, "failed")],
)
def test_skips_empty_batch_even_if_feed_cannot_be_merged(spark, site, feed, outcome):
    make_df(spark, [("A",)], "track STRING").write.orc(
        f"{site.warehouse.table(INSERTED).path}/process_month=202005"
    )
    reports = load_records(
        site, feed, records(spark, [(JULY, "A", "1", None, None)]), [JUNE, JULY]
    )
    assert [report.outcome for report in reports] == ["skipped_empty", outcome]


@pytest.mark.parametrize("feed", [INSERTED, UPSERTED])
def test_loading_only_empty_batches_leaves_table_unchanged(spark, site, feed):
    records_df = records(spark, [(JUNE, "A", "1", None, None)])
    load_records(site, feed, records_df, [JUNE])
    files_before = list(site.warehouse.table(feed).data_files())
    assert [
        report.outcome
        for report in load_records(site, feed, records_df, [JULY, AUGUST])
    ] == ["skipped_empty"] * 2
    assert list(site.warehouse.table(feed).data_files()) == files_before
    assert site.rejects("*").isEmpty()


def test_row_counts_do_not_trigger_extra_scans(spark, site, either_join):
    # Synthetic test data with deliberate errors.
    rows = [
        (JUNE, "A", "1"),
        (JUNE, "A", "1"),
        (JUNE, "A", "x"),
        (JULY, None, None),
        (AUGUST, "A", "01"),
    ]
    with counting_jobs(spark) as jobs:
        reports = load_records(
            site,
            INSERTED,
            records(spark, [(*row, "1", "") for row in rows]),
            [JUNE, JULY, AUGUST],
        )
    assert [account(report)[1:] for report in reports] == [
        (3, 1, 1, 0, 1),
        (1, 1, 0, 0, 0),
        (1, 0, 0, 1, 0),
    ]
    assert to_multiset(site.rejects("payload.post")) == to_multiset(
        [("1",), ("x",), (None,), ("1",)]
    )
    assert jobs == []


def test_reports_counts_for_batches_with_no_valid_rows(spark, site):
    records_df = records(
        spark, [(JUNE, None, "1", None, None), (JULY, "A", None, None, None)]
    )
    assert (
        list(map(account, load_records(site, UPSERTED, records_df, [JUNE, JULY])))
        == [("loaded", 1, 1, 0, 0, 0)] * 2
    )


@pytest.mark.parametrize("batches", [1, 2, 999, 1000, 5000])
def test_counts_are_exact_for_any_number_of_batches(spark, batches):
    """Use skewed data: half the rows belong to one batch, and every batch spans several partitions."""
    df = spark.range(60_000, numPartitions=7).selectExpr(
        "id % 7 = 0 AS meets",
        f"string(IF(id < 30000, id % {batches}, 0)) AS process_date",
    )
    rows = df.collect()
    total_counts = Counter(batch for _, batch in rows)
    match_counts = Counter(batch for is_match, batch in rows if is_match)
    counts = load._count_per_batch(
        df,
        "meets",
        compute_metrics(df, totals=load._totals_aggregate("meets"))["totals"],
    )
    assert counts == {
        batch: (total_counts[batch], match_counts[batch]) for batch in total_counts
    }

"""Tests for report queries on small datasets with hand-calculated expected results."""

import json
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from feedgate import ColumnSpec, FeedContract
from feedgate.operators.quarantine import QUARANTINE_SCHEMA
from feedgate.queries import (
    defects,
    deliveries,
    inspections,
    merges,
    profiles,
    rejects,
    validation,
    workspace,
)
from feedgate.sources.snapshot import (
    DEFECTS,
    INSPECTIONS,
    LOCATIONS,
    MISSING_INSPECTIONS,
    RECORD_TABLES,
    REPAIRS,
    STORED_TABLES,
)
from tests.support import to_multiset

JUNE, JULY = "2020060510", "2020070510"
DAY_1, DAY_2, DAY_3 = (f"2020-06-0{day} 00:00:00" for day in (1, 2, 3))
MS_1, MS_2, MS_3 = (f"{day}.000" for day in (DAY_1, DAY_2, DAY_3))
MISMATCH = "CSV template failure:Data type mismatch for"

_FORMATTED = {
    "time": ("timestamp", "yyyy-MM-dd HH:mm:ss"),
    "millis": ("timestamp", "yyyy-MM-dd HH:mm:ss.SSS"),
    "zoned": ("timestamp", "yyyy-MM-dd HH:mm:ss ZZZ"),
    "decimal": ("decimal", "3,0"),
}


def contract(feed, declarations):
    """Build a feed contract from ``name:type`` declarations, where a leading ``*`` marks a key column."""
    columns = (declaration.split(":") for declaration in declarations.split())
    specs = (
        ColumnSpec(
            name.strip("*"),
            name.strip("*"),
            *_FORMATTED.get(type_name, (type_name, None)),
            is_key=name[0] == "*",
        )
        for name, type_name in columns
    )
    return FeedContract(feed, tuple(specs), upsert=feed == DEFECTS)


FEEDS = {
    feed: contract(feed, declarations)
    for feed, declarations in {
        DEFECTS: """*defect_car_id:string *status_change:string *status_change_time:time peak_value:double
            peak_sub_division_id:string""",
        REPAIRS: "*car_defect_number:string *item:int *status_change_time:millis status_change:string mile:double",
        INSPECTIONS: "*subdivision_id:int *start_mile:double *end_mile:double amount:decimal seen:time",
        MISSING_INSPECTIONS: "*subdivision_id:int",
        LOCATIONS: "*functional_location:string *report_creation_date:zoned next_inspection_to_date:zoned",
    }.items()
}
GAUGE = FeedContract(
    "gauge",
    (
        ColumnSpec("Post No", "post", "int", is_key=True),
        ColumnSpec("Width", "mm", "double"),
    ),
)


class SnapshotBuilder:
    """Build a test snapshot with few columns per feed. Tables start empty, and short rows are padded with nulls."""

    def __init__(self, spark, base_dir):
        self._spark, self._folder = spark, base_dir
        entries = [
            json.dumps(feed_contract.to_entry())
            for feed_contract in (*FEEDS.values(), GAUGE)
        ]
        self._write(
            "feed_contracts",
            {"entry_no": pa.int64(), "entry_json": pa.string()},
            enumerate(entries),
        )
        for feed in RECORD_TABLES:
            self.deliver(feed)
        for feed in STORED_TABLES:
            self.store(feed)
        self.quarantine()

    def _write(self, table_name, columns, rows):
        schema = pa.schema(columns)
        row_dicts = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema),
            self._folder / f"{table_name}.parquet",
        )

    def deliver(self, feed, *rows):
        """Write raw records, each a batch key followed by cell values, assigning row IDs from 0."""
        string_columns = dict.fromkeys(
            ["file_name", "process_date", *FEEDS[feed].targets], pa.string()
        )
        indexed_rows = ((row_id, "a.CSV", *row) for row_id, row in enumerate(rows))
        self._write(
            RECORD_TABLES[feed], {"row_id": pa.int64(), **string_columns}, indexed_rows
        )

    def store(self, feed, *rows, header=("old.CSV", 1)):
        columns = [
            pa.field("process_month", pa.string()),
            *to_arrow_schema(FEEDS[feed].table_schema),
        ]
        self._write(
            STORED_TABLES[feed], columns, (("202005", header, *row) for row in rows)
        )

    def quarantine(self, *rows):
        columns = [
            pa.field("process_month", pa.string()),
            *to_arrow_schema(QUARANTINE_SCHEMA),
        ]
        self._write("stored_rejects", columns, (("202005", *row) for row in rows))

    def files(self, **lines_by_name):
        string_columns = dict.fromkeys(
            ["feed", "process_date", "file_name", "line_text"], pa.string()
        )
        rows = [
            ("other" if name == "other" else "gauge", JUNE, name, line, line_no)
            for name, lines in lines_by_name.items()
            for line_no, line in enumerate(lines)
        ]
        self._write(
            "csv_lines", {**string_columns, "line_no": pa.int64()}, reversed(rows)
        )

    def run(self, query):
        return query(self._spark, str(self._folder))


@pytest.fixture
def tables(spark, tmp_path):
    return SnapshotBuilder(spark, tmp_path)


@pytest.fixture
def written_quarantine(spark, tmp_path, monkeypatch):
    """Return a function that reads a query's quarantine output directly from its ORC files."""
    monkeypatch.setattr(
        workspace, "scratch_folder", lambda _: str(tmp_path / "scratch")
    )
    quarantine_dir = Path(tmp_path, "scratch", "warehouse", "quarantine")
    return lambda *exprs: to_multiset(
        spark.read.orc(str(quarantine_dir))
        .select("ingestion_header.*", "*")
        .selectExpr(*exprs)
    )


def test_failure_spike_requires_more_than_twice_the_five_batch_baseline(tables):
    invalid_counts = [1, 2, 0, 0, 0, 0, 1]
    rows = (
        (f"0{day}", "x" if i < invalid_count else "1")
        for day, invalid_count in enumerate(invalid_counts)
        for i in range(10)
    )
    tables.deliver(MISSING_INSPECTIONS, *rows)
    result_rows = (
        tables.run(validation.batch_failure_spikes).orderBy("process_date").collect()
    )
    assert [row.baseline_share for row in result_rows] == [
        None,
        1 / 10,
        3 / 20,
        3 / 30,
        3 / 40,
        3 / 50,
        2 / 50,
    ]
    assert [row.is_spike for row in result_rows] == [False] * 6 + [True]


def test_column_profile_min_max_use_only_valid_finite_numbers(tables):
    values = ["-2", "1e2", "NaN", "Infinity", "9,9", None]
    tables.deliver(
        DEFECTS, *((JUNE, "🚂é", "NEW", DAY_1, value) for value in values), (JULY,)
    )
    result_df = tables.run(profiles.column_profile).where(
        "column_name IN ('defect_car_id', 'peak_value')"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            ("202006", "defect_car_id", 6, 0, 0, 2, None, None),
            ("202006", "peak_value", 6, 1, 1, 8, -2.0, 100.0),
            ("202007", "defect_car_id", 1, 1, 0, None, None, None),
            ("202007", "peak_value", 1, 1, 0, None, None, None),
        ]
    )


def test_header_drift_reports_first_matching_category(tables):
    tables.files(
        same=[" ", ' Post No ,"Width"', "1,2", "", "3"],
        swapped=["Width,Post No"],
        renamed=["Post No,width"],
        longer=["Z,Post No,A"],
        blank=["\t"],
        other=["Post No,Width"],
    )
    assert to_multiset(
        tables.run(deliveries.csv_header_drift).drop("feed", "process_date")
    ) == to_multiset(
        [
            ("same", "as_declared", "", "", 2),
            ("swapped", "reordered", "", "", 0),
            ("renamed", "unknown_header", "Width", "width", 0),
            ("longer", "count_mismatch", "Width", "Z|A", 0),
        ]
    )


def test_header_mapping_normalizes_names_before_lookup(tables):
    tables.files(own=[" Post No,,a.b c,Width,WIDTH"], other=["Post No"])
    assert to_multiset(
        tables.run(deliveries.csv_header_mapping).drop("feed", "process_date")
    ) == to_multiset(
        [
            ("own", 1, " Post No", "Post No", True, "post"),
            ("own", 2, None, "_c1", False, "_c1"),
            ("own", 3, "a.b c", "a_b c", False, "a_b_c"),
            ("own", 4, "Width", "Width3", False, "Width3"),
            ("own", 5, "WIDTH", "WIDTH4", False, "WIDTH4"),
            ("other", 1, "Post No", "Post No", False, "Post_No"),
        ]
    )


def test_dedup_conflicts_ignore_number_formatting_but_distinguish_null_from_nan(tables):
    tables.deliver(
        REPAIRS,
        *(
            (JUNE, "same", item, MS_1, None, mile)
            for item, mile in [("1", "1.50"), ("01", "1.5")]
        ),
        *((JUNE, "nan", "1", MS_1, None, mile) for mile in ["NaN", "NaN", None]),
        *(
            (JUNE, "both", "1", MS_1, *cells)
            for cells in [("OPEN", "1"), ("DONE", "2"), ("DONE", "bad")]
        ),
        (JULY, "same", "1", MS_1),
    )
    result_df = tables.run(merges.dedup_conflicts).select(
        "car_defect_number", "copies", "versions", "differing_columns"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            ("same", 2, 1, ""),
            ("nan", 3, 2, "mile"),
            ("both", 2, 2, "status_change,mile"),
        ]
    )


def test_duplicates_reference_first_valid_row_and_are_quarantined(
    tables, written_quarantine
):
    values = ["bad", "1", "2", "3"]
    tables.deliver(
        DEFECTS,
        *((JUNE, "d", "NEW", DAY_1, value) for value in values),
        (JULY, "d", "NEW", DAY_1, "4"),
    )
    reason = "Duplicate record failure in raw"
    assert to_multiset(tables.run(merges.dedup_rejects)) == to_multiset(
        [(2, 1, "202006", reason), (3, 1, "202006", reason)]
    )
    assert written_quarantine(
        "table_name", "failed_reason", "payload.peak_value", "size(payload)"
    ) == to_multiset([(DEFECTS, reason, "2.0", 5), (DEFECTS, reason, "3.0", 5)])


def test_insert_only_key_conflicts_reference_original_batch_and_are_quarantined(
    tables, written_quarantine
):
    tables.store(REPAIRS, ("stored", 1, MS_1))
    june_rows = [
        (JUNE, "stored", "01", MS_1),
        (JUNE, "sent", "1", MS_1),
        (JUNE, "free", "1", MS_1, None, "bad"),
    ]
    tables.deliver(
        REPAIRS,
        *june_rows,
        *((JULY, defect_id, "1", MS_1) for defect_id in ("sent", "sent", "free")),
    )
    result_df = tables.run(merges.merge_insert_only_rejects).select(
        "process_date", "car_defect_number", "held_by"
    )
    assert to_multiset(result_df) == to_multiset(
        [(JUNE, "stored", None), (JULY, "sent", JUNE)]
    )
    assert written_quarantine(
        "failed_reason", "payload.car_defect_number"
    ) == to_multiset(
        [("Duplicate record failure", "stored"), ("Duplicate record failure", "sent")]
    )


def test_quarantine_dedup_drops_only_copies_from_later_loads(
    tables, written_quarantine
):
    loads = [(1, {"a": "1", "b": None})] * 2 + [
        (2, {"b": None, "a": "1"}),
        (3, {"a": "1"}),
        (None, {"a": "1"}),
    ]
    tables.quarantine(
        *(
            (("f.CSV", loaded_at, "why", "feed"), payload)
            for loaded_at, payload in loads
        )
    )
    assert to_multiset(tables.run(rejects.quarantine_drop_retry_copies)) == to_multiset(
        [("feed", "f.CSV", 4, 1)]
    )
    assert written_quarantine("ingestion_time") == to_multiset(
        [(1,), (1,), (3,), (None,)]
    )


def test_current_status_breaks_ties_by_max_status_and_ignores_lenient_timestamps(
    tables,
):
    tables.store(DEFECTS, ("d", "NEW", DAY_1))
    changes = [
        ("NEW", DAY_1),
        ("REVIEWED", DAY_2),
        ("CLOSED", DAY_2),
        ("LATE", "2020-06-31 00:00:00"),
    ]
    tables.deliver(
        DEFECTS,
        *((JUNE, "d", *change) for change in changes),
        (JUNE, "d", "BAD", DAY_3, "bad"),
    )
    assert to_multiset(tables.run(defects.defect_current_status)) == to_multiset(
        [("d", "REVIEWED", DAY_2, DAY_1, 3)]
    )


def test_time_to_repair_starts_when_defect_is_first_seen(tables):
    tables.store(
        DEFECTS,
        ("at once", "NEW", DAY_2),
        ("later", "NEW", DAY_2),
        ("never", "NEW", DAY_2),
    )
    tables.store(REPAIRS, ("at once", 1, MS_2, "DONE"), ("never", 1, MS_1, "DONE"))
    changes = [(MS_1, "DONE"), (MS_2, "OPEN"), (f"{DAY_2}.250", "DONE"), (MS_3, "DONE")]
    tables.deliver(REPAIRS, *((JUNE, "later", "1", *change) for change in changes))
    result_df = tables.run(defects.defect_time_to_repair).select(
        "defect_car_id", "repair_ms"
    )
    assert to_multiset(result_df) == to_multiset(
        [("at once", 0), ("later", 250), ("never", None)]
    )


def test_delivery_lag_uses_first_valid_delivery_of_each_new_key(tables):
    tables.store(REPAIRS, ("stored", 1, MS_1))
    tables.deliver(
        REPAIRS,
        *((batch, "twice", "1", MS_1) for batch in (JULY, JUNE)),
        *(
            (batch, "mended", "1", MS_3, None, mile)
            for batch, mile in [(JUNE, "bad"), (JULY, "1")]
        ),
        ("20200602", "early", "1", MS_3),
        ("20200631", "no date", "1", MS_1),
        (JUNE, "stored", "1", MS_1),
    )
    assert to_multiset(tables.run(defects.delivery_lag)) == to_multiset(
        [("202006", 4, 1), ("202007", 32, 1), ("202006", -1, 1)]
    )


def test_exception_rate_deduplicates_inputs_and_is_null_for_zero_miles(tables):
    inspection_rows = [
        (JUNE, "1", "30", "10"),
        (JULY, "1", "30.0", "10"),
        (JUNE, "1", "0", "5"),
        (JUNE, "1", "0", "Infinity"),
    ]
    tables.deliver(
        INSPECTIONS, *inspection_rows, (JULY, "1", "7", "7"), (JUNE, "2", "0", "1")
    )
    defect_rows = [
        (JUNE, "a", "1"),
        (JULY, "a", "01"),
        (JUNE, "b", "1"),
        (JULY, "c", "1"),
        (JUNE, "d", "one"),
    ]
    tables.deliver(
        DEFECTS,
        *(
            (batch, defect_id, "NEW", DAY_1, None, subdivision_id)
            for batch, defect_id, subdivision_id in defect_rows
        ),
    )
    assert to_multiset(tables.run(inspections.exceptions_per_100_miles)) == to_multiset(
        [
            (1, "202006", 25.0, 2, 8.0),
            (1, "202007", 0.0, 1, None),
            (2, "202006", 1.0, 0, 0.0),
        ]
    )


def test_joined_key_collisions_require_distinct_composite_keys(tables):
    tables.store(DEFECTS, ("a@b", "c", "t"), ("x@", "y", "t"))
    keys = [("a", "b@c", "t"), ("A", "b@c", "t"), ("x@", "y", "t"), ("a@b@c", "t")]
    tables.deliver(DEFECTS, *((JUNE, *key) for key in keys))
    assert to_multiset(tables.run(merges.joined_key_collisions)) == to_multiset(
        [("a@b", "c", "t", "a@b@c@t", 2), ("a", "b@c", "t", "a@b@c@t", 2)]
    )


def test_lineage_counts_stored_and_quarantined_rows_per_source_file(tables):
    path = f"in/process_date={JUNE}/process_date=other/a.CSV"
    tables.store(DEFECTS, ("a", "NEW", DAY_1), ("b", "NEW", DAY_1), header=(path, 5))
    tables.store(REPAIRS, ("a", 1, MS_1), header=("in/process_date=/a.CSV", None))
    tables.quarantine(((path, 9, "why", DEFECTS), {}), ((None, 3, "why", None), {}))
    assert to_multiset(tables.run(rejects.lineage_by_source_file)) == to_multiset(
        [
            (DEFECTS, path, JUNE, 2, 1, 5, 9),
            (REPAIRS, "in/process_date=/a.CSV", None, 1, 0, None, None),
            (None, None, None, 0, 1, 3, 3),
        ]
    )


def test_orphan_repairs_distinguish_rejected_from_undelivered_defects(tables):
    tables.store(DEFECTS, ("stored", "NEW", DAY_1))
    defect_rows = [
        ("stored", "bad"),
        ("mended", "bad"),
        ("mended", "1"),
        ("rejected", "bad"),
    ]
    tables.deliver(
        DEFECTS,
        *((JUNE, defect_id, "NEW", DAY_2, value) for defect_id, value in defect_rows),
    )
    tables.store(REPAIRS, ("rejected", 1, MS_1))
    repair_rows = [
        ("stored", "1"),
        ("Stored", "1"),
        ("mended", "1"),
        ("rejected", "01"),
        ("rejected", "2"),
        ("gone", "x"),
    ]
    tables.deliver(
        REPAIRS, *((JUNE, defect_id, item, MS_1) for defect_id, item in repair_rows)
    )
    assert to_multiset(tables.run(defects.orphan_remedial_actions)) == to_multiset(
        [("Stored", 1, "never_delivered"), ("rejected", 2, "defect_rejected")]
    )


def test_overdue_check_uses_latest_report_and_treats_exact_deadline_as_on_time(tables):
    hour_1 = "1970-01-01 01:00:00 +0000"
    hour_1_offset = "1970-01-01 03:00:00 +0200"
    hour_2_offset = "1970-01-01 01:00:00 -0100"
    reports = [
        ("a", hour_2_offset, hour_1),
        ("a", hour_1_offset, hour_2_offset),
        ("b", hour_1, None),
        ("b", hour_1_offset, hour_1),
    ]
    reports += [
        ("c", hour_1, "1970-01-01 00:00:00 UTC"),
        ("d", "1970-01-01 00:00:00 UTC", hour_1),
    ]
    tables.deliver(LOCATIONS, *((JUNE, *report) for report in reports))
    assert to_multiset(tables.run(inspections.overdue_locations)) == to_multiset(
        [
            ("a", 0, 7200, 3600, True),
            ("b", 3, 3600, 3600, False),
            ("c", 4, 3600, None, None),
        ]
    )


def test_type_inference_threshold_of_95_percent_is_inclusive(tables):
    typical_row = ("1", "1", DAY_1, None, "1")
    outlier_1 = ("x", "1.5", "2020-06-01", None, "x")
    outlier_2 = ("1", "3000000000", MS_1)
    tables.deliver(
        REPAIRS,
        *[(JUNE, *typical_row)] * 18,
        (JUNE, *outlier_1),
        (JUNE, *outlier_2, None, "y"),
    )
    result_df = (
        tables.run(profiles.suggest_column_types)
        .where(f"feed = '{REPAIRS}'")
        .drop("feed")
    )
    assert to_multiset(result_df) == to_multiset(
        [
            ("car_defect_number", "string", "int", 20, 19),
            ("item", "int", "long", 20, 19),
            ("status_change_time", "timestamp", "yyyy-MM-dd HH:mm:ss", 20, 19),
            ("status_change", "string", "string", 0, 0),
            ("mile", "double", "string", 20, 20),
        ]
    )


def test_top_bad_values_break_frequency_ties_by_code_point(tables):
    tables.deliver(
        MISSING_INSPECTIONS,
        *((JUNE, cell) for cell in ["z", "z", "b", "B", " 1", "1", "1", "1", None]),
    )
    result_df = tables.run(profiles.top_bad_values).select(
        "value_rank", "cell_text", "cell_count"
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, "z", 2), (2, " 1", 1), (3, "B", 1)]
    )


def test_rejected_key_is_unresolved_without_valid_row_in_any_batch_or_target_table(
    tables,
):
    tables.store(REPAIRS, ("stored", 1, MS_1))
    attempts = [
        (JULY, "open", "1", "p"),
        (JULY, "open", "01", "q"),
        (JUNE, "open", "1", "r"),
        (JUNE, "open", "x", "s"),
    ]
    attempts += [
        (JUNE, "mended", "1", "1"),
        (JULY, "mended", "1", "t"),
        (JUNE, "stored", "1", "u"),
    ]
    tables.deliver(
        REPAIRS,
        *(
            (batch, defect_id, item, MS_1, None, mile)
            for batch, defect_id, item, mile in attempts
        ),
    )
    assert to_multiset(tables.run(rejects.unresolved_rejected_keys)) == to_multiset(
        [("open", 1, MS_1, 3, JUNE, JULY, f"{MISMATCH} mile expected double got q")]
    )


def test_upsert_diff_uses_first_row_of_latest_batch_and_treats_nans_as_equal(tables):
    stored_values = {
        "nan": math.nan,
        "filled": None,
        "cleared": math.nan,
        "changed": 1.0,
        "spelled": 1.5,
    }
    tables.store(
        DEFECTS,
        *(
            (defect_id, "NEW", DAY_1, value)
            for defect_id, value in stored_values.items()
        ),
    )
    updates = [("filled", "NaN"), ("cleared", None), ("changed", "2"), ("changed", "1")]
    updates += [("nan", "NaN"), ("spelled", "1.50")]
    rows = [(JULY, defect_id, "NEW", DAY_1, value) for defect_id, value in updates]
    tables.deliver(
        DEFECTS,
        *rows,
        (JUNE, "spelled", "NEW", DAY_1, "9"),
        (JULY, "new", "NEW", DAY_1, "9"),
    )
    result_df = tables.run(merges.upsert_changed_cells).select(
        "defect_car_id", "column_name", "change_kind", "row_id"
    )
    assert to_multiset(result_df) == to_multiset(
        (kind, "peak_value", kind, row_id)
        for row_id, kind in enumerate(["filled", "cleared", "changed"])
    )


def test_strict_mode_impact_counts_only_currently_valid_rows(tables):
    rows = [
        ("999", DAY_1),
        ("1000", DAY_1),
        ("NaN", "2020-6-1 0:0:0"),
        ("1", "2020-02-30 00:00:00"),
        ("1000", "bad"),
    ]
    tables.deliver(INSPECTIONS, *((JUNE, "1", "0", "1", *row) for row in rows))
    assert to_multiset(tables.run(validation.validate_strict_impact)) == to_multiset(
        [(INSPECTIONS, "amount", 2, 2), (INSPECTIONS, "seen", 2, 1)]
    )

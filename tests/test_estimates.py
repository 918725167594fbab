"""Tests that check approximate queries against exact results and the severity model against held-out rows."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from feedgate import Files
from feedgate.operators.severity import SEVERITIES, SeverityModel
from feedgate.queries import defects, profiles
from feedgate.sources.key_summary import KeySummary
from feedgate.sources.snapshot import DEFECT_KEY, DEFECTS, Snapshot
from tests.support import to_multiset, make_df

ROWS, STORED_ROWS = 6000, 2000
UNUSABLE_VALUES = [None, "", "NaN", "-Infinity", "1e999", "1,5"]


def generate_defect(rng, index):
    """Generate a defect with severity based on its value-to-threshold ratio. Every third row shares one ID."""
    threshold = rng.choice([0.5, 1.0, 4.0])
    ratio = rng.uniform(1, 2.5)
    return {
        "defect_car_id": "stuck" if index % 3 == 0 else f"D{index}",
        "status_change": "NEW",
        "status_change_time": f"time {index}",
        "peak_sub_division_id": str(int(rng.paretovariate(1))),
        "run_id": rng.choice(["", " ", "r", "R", None, f"r{index}"]),
        "peak_value": threshold * ratio * rng.choice([-1, 1]),
        "peak_threshold_test": threshold,
        "class_test": rng.choice([1, 2, None]),
        "exc_length": None,
        "exc_type": rng.choice(["GAUGE", "TWIST", None]),
        "severity": SEVERITIES[int((ratio - 1) * 2)],
    }


@pytest.fixture(scope="module")
def delivered():
    """Return raw string records. The first 1,000 reuse stored keys, and 10% have null or invalid values."""
    rng, rows = random.Random(1), []
    for row_id in range(ROWS):
        defect = generate_defect(rng, row_id + STORED_ROWS - 1000)
        cells = {
            name: None if value is None else str(value)
            for name, value in defect.items()
        }
        if row_id % 10 == 0:
            cells |= {
                "peak_value": rng.choice(UNUSABLE_VALUES),
                "severity": rng.choice([None, "urgent"]),
            }
        if row_id % 100 == 1:
            cells["status_change"] = None
        rows.append(
            {
                "row_id": row_id,
                "process_date": str(row_id.bit_length()),
                "file_name": "a.CSV",
                **cells,
            }
        )
    return rows


@pytest.fixture(scope="module")
def small_snapshot(spark, delivered, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("snapshot")
    rng = random.Random(2)
    stored_rows = [generate_defect(rng, index) for index in range(STORED_ROWS)]
    stored_types = {
        "peak_value": "DOUBLE",
        "peak_threshold_test": "DOUBLE",
        "class_test": "INT",
        "exc_length": "INT",
    }
    for table, rows, types in ("stored_exceptions", stored_rows, stored_types), (
        "track_exceptions",
        delivered,
        {"row_id": "LONG"},
    ):
        schema = ", ".join(f"{name} {types.get(name, 'STRING')}" for name in rows[0])
        make_df(spark, [list(row.values()) for row in rows], schema).write.parquet(
            f"{output_dir}/{table}.parquet"
        )
    return str(output_dir)


def test_approx_distinct_counts_are_within_five_percent(
    spark, small_snapshot, delivered
):
    results = profiles.approx_distinct_cells(spark, small_snapshot).collect()
    assert sorted(row.column_name for row in results) == sorted(list(delivered[0])[3:])
    for column, non_null_count, estimate in results:
        values = [row[column] for row in delivered if row[column] is not None]
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05)


def test_approx_frequent_keys_includes_heavy_hitters_and_excludes_rare_keys(
    spark, small_snapshot, delivered
):
    columns = ["defect_car_id", "peak_sub_division_id", "run_id"]
    exact_counts = Counter(
        (column, row[column])
        for row in delivered
        for column in columns
        if row[column] is not None
    )
    estimates = {
        row[:2]: row.count_estimate
        for row in profiles.approx_frequent_keys(spark, small_snapshot).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= ROWS / 100
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= ROWS / 200
        assert estimate == pytest.approx(exact_counts[key], abs=ROWS / 200)


def test_approx_quantiles_are_input_values_within_rank_tolerance(
    spark, small_snapshot, delivered
):
    valid_rows = [row for row in delivered if row["peak_value"] not in UNUSABLE_VALUES]
    results = profiles.approx_value_quantiles(spark, small_snapshot).collect()
    assert {row.process_date for row in results} == {
        row["process_date"] for row in valid_rows
    }
    for batch, count, *quantiles in results:
        magnitudes = sorted(
            abs(float(row["peak_value"]))
            for row in valid_rows
            if row["process_date"] == batch
        )
        assert count == len(magnitudes)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_left(magnitudes, quantile) < bisect_right(
                magnitudes, quantile
            )
            assert bisect_right(magnitudes, quantile) == pytest.approx(
                probability * count, abs=count / 100 + 1
            )


def test_key_screen_has_no_false_negatives_and_few_false_positives(
    spark, small_snapshot, delivered, either_join
):
    results = dict(profiles.approx_stored_key_screen(spark, small_snapshot).collect())
    assert results.keys() == {
        row["row_id"] for row in delivered if row["status_change"]
    }
    assert all(
        maybe_stored for row_id, maybe_stored in results.items() if row_id < 1000
    )
    assert (
        sum(maybe_stored for row_id, maybe_stored in results.items() if row_id >= 1000)
        <= (ROWS - 1000) / 100
    )


def test_saved_summary_of_empty_table_matches_no_keys(spark, small_snapshot, tmp_path):
    snapshot = Snapshot(spark, small_snapshot)
    KeySummary.save(snapshot.stored(DEFECTS).limit(0), DEFECT_KEY, str(tmp_path))
    screened_df = KeySummary.load(Files(spark), str(tmp_path)).screen(
        snapshot.records(DEFECTS)
    )
    assert to_multiset(screened_df.select("maybe_stored")) == {(False,): ROWS}


def accuracy(predictions):
    labeled_rows = [row for row in predictions if row.given_severity]
    return sum(
        row.given_severity == row.predicted_severity for row in labeled_rows
    ) / len(labeled_rows)


def test_severity_model_is_accurate_and_handles_invalid_values(spark, small_snapshot):
    predictions = defects.learn_severity(spark, small_snapshot).collect()
    assert len(predictions) == ROWS
    assert {row.predicted_severity for row in predictions} == set(SEVERITIES)
    assert accuracy(predictions) > 0.9


def test_severity_model_beats_majority_class_baseline_on_snapshot(spark, snapshot_dir):
    predictions = defects.learn_severity(spark, snapshot_dir).collect()
    label_counts = Counter(
        row.given_severity for row in predictions if row.given_severity
    )
    assert (
        accuracy(predictions)
        >= max(label_counts.values()) / label_counts.total() + 0.15
    )


def test_predicts_lowest_severity_without_training_data(spark, small_snapshot):
    stored_df = Snapshot(spark, small_snapshot).stored(DEFECTS)
    predictions_df = SeverityModel.train(stored_df.limit(0)).predict(stored_df)
    assert to_multiset(predictions_df.select("predicted_severity")) == {
        ("Watch",): STORED_ROWS
    }

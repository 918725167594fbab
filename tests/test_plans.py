"""Tests for query plan properties that do not affect results but determine how jobs scale on a large cluster."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest

from feedgate.queries import cells, defects, deliveries, inspections, validation
from feedgate.queries.workspace import CUTOFF, Workspace
from feedgate.runtime import scratch_folder
from feedgate.sources.snapshot import DEFECT_KEY, DEFECTS
from feedgate.sources.warehouse import QUARANTINE
from tests.support import physical_plan


@pytest.mark.parametrize(
    "query",
    [
        validation.validate_first_failure,
        validation.validate_all_failures,
        deliveries.csv_validate_records,
        cells.parse_timestamps_millis,
        validation.try_draft_contract_in_sql,
    ],
)
def test_validation_uses_no_shuffles_or_python_udfs(spark, snapshot_dir, query):
    assert not re.search(
        r"\bExchange|Python", physical_plan(query(spark, snapshot_dir))
    )


def test_validation_prunes_unconstrained_columns(spark, snapshot_dir):
    plan = physical_plan(validation.validate_first_failure(spark, snapshot_dir))
    assert "peak_value" in plan
    assert "field_measurement_comment" not in plan


def test_feed_filter_is_pushed_down_to_scan(spark, snapshot_dir):
    assert "EqualTo(feed,gaugeCheck)" in physical_plan(
        deliveries.validate_faulty_contract(spark, snapshot_dir)
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_typical_batch_runs_few_jobs_and_writes_few_files_sorted_by_key(
    spark, snapshot_dir
):
    workspace = Workspace(spark, snapshot_dir)
    workspace.restore(DEFECTS)
    ingestion = workspace.ingestion(DEFECTS)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "routine")
    try:
        (report,) = ingestion.run(
            [DEFECTS], workspace.landing.due_batches(DEFECTS, CUTOFF)[0]
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert report.replaced_rows and report.invalid_rows
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("routine")) <= 13

    quarantine = workspace.warehouse.table(QUARANTINE)
    (first_file,) = quarantine.data_files()
    ingestion.run([DEFECTS], CUTOFF)
    files_per_month = Counter(
        file.folder_name for file in quarantine.data_files() if file != first_file
    )
    assert list(files_per_month.values()) == [1, 1, 1]
    for file in workspace.warehouse.table(DEFECTS).data_files():
        keys = spark.read.orc(file.path).select(DEFECT_KEY).collect()
        assert keys == sorted(keys)


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (inspections.inspection_coverage, 3),
        (inspections.missing_inspections_covered, 2),
        (defects.defect_status_periods, 1),
    ],
)
def test_sweep_line_queries_stay_within_shuffle_limit(spark, snapshot_dir, query, most):
    assert (
        len(re.findall(r"\) Exchange", physical_plan(query(spark, snapshot_dir))))
        <= most
    )

"""Crash recovery drills: inject a failure at a critical point in a load, then rerun it.

Recovery depends on the file system's rename semantics. Run these once on any new storage before using it for real data.
"""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.operators.batches import due_batches
from feedgate.plans.ingest import Ingestion
from feedgate.queries.tables import count_written_rows_by_batch
from feedgate.queries.workspace import CUTOFF, Workspace
from feedgate.runtime import checkpoint
from feedgate.sources.files import Files
from feedgate.sources.landing import DELIVERED
from feedgate.sources.snapshot import DEFECT_KEY, DEFECTS, REPAIRS
from feedgate.sources.warehouse import Warehouse


class _SimulatedCrash(BaseException):
    """Simulates a killed process. Extends ``BaseException`` to bypass cleanup in ``except Exception`` handlers."""


class _FaultInjectingFiles(Files):
    def __init__(self, spark: SparkSession, should_crash: Callable[[str], bool]):
        super().__init__(spark)
        self._is_fatal = should_crash

    def rename(self, source: str, destination: str) -> None:
        if self._is_fatal(source):
            raise _SimulatedCrash
        super().rename(source, destination)


def run_until_crash(
    ingestion: Ingestion, feed: str, cutoff: str, should_crash: Callable[[str], bool]
) -> None:
    """Run a load and simulate a crash just before it renames a path for which ``should_crash`` returns true."""
    warehouse = ingestion.warehouse
    faulty_warehouse = Warehouse(
        _FaultInjectingFiles(warehouse.spark, should_crash),
        warehouse.root,
        warehouse.orc_options,
        warehouse.names,
    )
    with suppress(_SimulatedCrash):
        replace(ingestion, warehouse=faulty_warehouse).run([feed], cutoff)


def ingest_restart_after_stop(
    spark: SparkSession, snapshot_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Crash the repair load after writing its third batch but before updating the marker, then rerun it twice.

    Returns each due batch's row counts from the table and the quarantine, to expose lost or duplicated rows.
    """
    workspace = Workspace(spark, snapshot_dir)
    workspace.restore(REPAIRS)
    ingestion = workspace.ingestion(REPAIRS)
    if first_batches := workspace.landing.due_batches(REPAIRS, cutoff)[:3]:
        marker_path = (
            f"{workspace.landing.batch_folder(REPAIRS, first_batches[-1])}/{DELIVERED}"
        )
        run_until_crash(
            replace(ingestion, batches_per_commit=3),
            REPAIRS,
            cutoff,
            lambda path: path == marker_path,
        )
    ingestion.run([REPAIRS], cutoff)
    if remaining_batches := ingestion.run([REPAIRS], cutoff):
        raise RuntimeError(f"the third run still found batches: {remaining_batches}")

    due_df = due_batches(workspace.snapshot.table("batch_markers"), cutoff).where(
        F.col("feed") == REPAIRS
    )
    return (
        due_df.select("process_date")
        .join(count_written_rows_by_batch(workspace, REPAIRS), "process_date", "left")
        .fillna(0)
    )


def ingest_restart_upsert(
    spark: SparkSession, snapshot_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Crash the defect load when its first rewrite is staged but uncommitted, read the table, then rerun.

    ``seen_after_stop`` marks the keys of the final table that were visible after the crash. That read must
    return the table as it was before the load.
    """
    workspace = Workspace(spark, snapshot_dir)
    workspace.restore(DEFECTS)
    ingestion = workspace.ingestion(DEFECTS)
    run_until_crash(
        replace(ingestion, batches_per_commit=3), DEFECTS, cutoff, lambda path: True
    )
    post_crash_keys = checkpoint(
        workspace.table(DEFECTS).selectExpr(*DEFECT_KEY, "true AS seen_after_stop")
    )
    ingestion.run([DEFECTS], cutoff)
    final_df = workspace.table(DEFECTS).select(*DEFECT_KEY, "process_date")
    return final_df.join(post_crash_keys, DEFECT_KEY, "left").fillna(
        {"seen_after_stop": False}
    )

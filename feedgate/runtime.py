"""Spark runtime helpers for sessions, shared scratch space, persistence and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any, TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedgate.sources.files import escape_glob

Result = TypeVar("Result")

# Makes a DataFrame cheap and safe to reuse: either ``checkpoint`` or the function yielded by ``holding``.
PersistFn = Callable[[DataFrame], DataFrame]

# These settings affect performance and disk usage, not results.
SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Wide feeds generate methods too large for the JVM to compile. Above this size Spark splits them instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One load roughly fills the default codegen cache, and the next load reuses the same classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.rdd.compress": "true",
    # Every merge creates a checkpoint, and Spark does not clean up unreferenced checkpoints by default.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_MAX_THREADS = 8


def session_builder(app_name: str = "feedgate") -> SparkSession.Builder:
    """Return a session builder configured with ``SPARK_CONF``. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, even if dynamic allocation has not scaled it up yet."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only in local mode may that be unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="feedgate-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/feedgate-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, truncating its lineage and giving Spark its actual size.

    Use this instead of ``checkpoint`` in loops. A checkpoint inherits its plan's size estimate, which each self-join
    squares. After about twenty iterations the estimate has millions of digits and the arithmetic stalls planning.
    """
    path = scratch_folder(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(path))


@contextmanager
def holding() -> Iterator[PersistFn]:
    """Yield a function that persists DataFrames until the context exits. Lost cache blocks are recomputed.

    Blocks are stored serialized so that ``spark.rdd.compress`` also applies in memory. Spark's columnar encodings
    skip arrays, and an array of strings takes several times the space of the raw text.
    """
    with ExitStack() as stack:

        def persist(frame: DataFrame) -> DataFrame:
            stack.callback(frame.unpersist)
            return frame.persist(StorageLevel.MEMORY_AND_DISK)

        yield persist


def materialize(persisted_df: DataFrame) -> DataFrame:
    """Eagerly fill a DataFrame's cache so concurrent readers don't each compute it on different executors."""
    persisted_df.select().write.format("noop").mode("append").save()
    return persisted_df


def run_with_metrics(
    frame: DataFrame, action: Callable[[DataFrame], Result], **aggregates: str
) -> tuple[Result, dict]:
    """Run ``action`` on ``frame`` and return its result and the observed SQL aggregates, without an extra job."""
    observation = Observation()
    result = action(
        frame.observe(
            observation,
            *(F.expr(expr).alias(name) for name, expr in aggregates.items()),
        )
    )
    return result, observation.get


def compute_metrics(frame: DataFrame, **aggregates: str) -> dict[str, Any]:
    """Compute SQL aggregates over all rows in a single job, without a shuffle."""
    return run_with_metrics(
        frame, lambda df: df.write.format("noop").mode("append").save(), **aggregates
    )[1]


def pin_partitions(frame: DataFrame) -> DataFrame:
    """Pin a scan's partitioning without persisting its rows.

    Spark recomputes file splits for every action based on the available executors. Row numbers that must be
    stable across actions therefore have to come from a pinned scan.
    """
    spark = frame.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(frame._jdf.rdd(), frame._jdf.schema()),
        spark,
    )


def read_parquet_in_splits(
    spark: SparkSession, path: str, max_split_bytes: int
) -> DataFrame:
    """Read Parquet with the split size capped at the smaller of ``max_split_bytes`` and the session's limit.

    Spark takes the split size from the session that opened the files. Using a cloned session leaves other scans
    unaffected, including those on other threads.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(
        "spark.sql.files.maxPartitionBytes",
        min(max_split_bytes, spark._jconf.filesMaxPartitionBytes()),
    )
    scan_plan = cloned_session.read.parquet(path)._jdf.logicalPlan()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, scan_plan
        ),
        spark,
    )


def with_job_context(
    spark: SparkSession, task: Callable[..., Result]
) -> Callable[..., Result]:
    """Wrap ``task`` so its jobs inherit the caller's job group, tags and scheduler pool on another thread."""
    return inheritable_thread_target(spark)(task)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run independent actions concurrently, waiting for all of them to finish before returning or raising."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [pool.submit(with_job_context(spark, task)) for task in tasks]
    return [future.result() for future in futures]

"""Helpers to evaluate expressions and to compare results."""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedgate.plans import load
from feedgate.sources import snapshot


def _normalize_value(value: object) -> object:
    """Doubles to ten digits, since sums depend on their order, and NaN as something equal to itself."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    return value


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Rows in a form that compares without regard to their order."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def make_df(spark: SparkSession, rows: Iterable[Sequence], columns: str) -> DataFrame:
    """A small DataFrame. It is handed over through Arrow, so that reading it starts no Python workers."""
    schema = StructType.fromDDL(columns)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def evaluate(spark: SparkSession, expression: str, texts: Iterable[str | None]) -> dict:
    """The value of an SQL expression over ``cell`` for each text. The shuffle makes it run as generated code."""
    cells = make_df(spark, [(text,) for text in texts], "cell STRING").repartition(1)
    return dict(cells.selectExpr("cell", expression).collect())


def physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as printed:
        rows.explain("formatted")
    return printed.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def assert_cache_compressed(run: Callable[[], object]) -> None:
    """Run loads and weigh their held rows. Uncompressed, Spark takes 16 bytes or more for a cell with any text."""
    stage, sizes = load._Merge.stage, []

    def stage_and_weigh(merge: load._Merge, checked: DataFrame) -> list:
        reports = stage(merge, checked)
        session = checked.sparkSession._jsparkSession
        cached = (
            session.sharedState()
            .cacheManager()
            .lookupCachedData(checked._jdf)
            .get()
            .cachedRepresentation()
        )
        blocks = cached.cacheBuilder().cachedColumnBuffers().id()
        context = session.sparkContext()
        context.listenerBus().waitUntilEmpty()
        (held,) = (
            stored for stored in context.getRDDStorageInfo() if stored.id() == blocks
        )
        sizes.append(
            (
                held.memSize() + held.diskSize(),
                checked.selectExpr("sum(size(cells))").first()[0],
            )
        )
        return reports

    with patch.object(load._Merge, "stage", stage_and_weigh):
        run()
    held_bytes, cells = map(sum, zip(*sizes))
    assert 0 < held_bytes / cells < 10, f"{held_bytes} bytes for {cells} cells"


def assert_cache_blocks_within_limit(
    run: Callable[[], object], most_cells: int = 60_000
) -> None:
    """Run loads of a small snapshot under a limit that its row groups exceed. Held rows are counted, not merged."""
    blocks = []

    def count_cells(merge: load._Merge, checked: DataFrame) -> list:
        if merge.contract.feed in snapshot.RECORD_TABLES:
            sizes = checked.selectExpr(
                "spark_partition_id() AS task", "size(cells) AS cells"
            )
            blocks.extend(
                cells for _, cells in sizes.groupBy("task").sum("cells").collect()
            )
        return []

    limits = patch.multiple(snapshot, _LEAST_SPLIT_BYTES=0, _MOST_HELD_CELLS=most_cells)
    with limits, patch.object(load._Merge, "stage", count_cells):
        run()
    assert max(blocks) <= most_cells < sum(blocks), f"cells per block: {blocks}"


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that, when the block ends, gets the jobs which merges ran only to count each batch's rows."""
    count = load._count_per_batch
    context = spark.sparkContext
    group = uuid.uuid4().hex
    jobs = []

    def count_in_group(rows: DataFrame, condition: str, totals: Sequence) -> dict:
        before = context.getLocalProperty("spark.jobGroup.id")
        context.setLocalProperty("spark.jobGroup.id", group)
        try:
            return count(rows, condition, totals)
        finally:
            context.setLocalProperty("spark.jobGroup.id", before)

    with patch.object(load, "_count_per_batch", count_in_group):
        yield jobs
    spark._jsparkSession.sparkContext().listenerBus().waitUntilEmpty()
    jobs.extend(context.statusTracker().getJobIdsForGroup(group))


def connect_duckdb(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in Path(snapshot_dir).glob("*.parquet"):
        connection.read_parquet(str(table)).create_view(table.stem)
    return connection


def assert_matches_sql(result: DataFrame, statement: str, snapshot_dir: str) -> None:
    with connect_duckdb(snapshot_dir) as connection:
        expected = connection.sql(statement)
        assert result.columns == expected.columns
        assert to_multiset(result) == to_multiset(expected.fetchall())

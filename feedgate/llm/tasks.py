"""Helpers for running vectorized code in Spark tasks on chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedgate.runtime import scratch_folder
from feedgate.sources.files import Files

# Vectorized code needs tens of bytes of memory per byte of text. Each row also adds a small fixed overhead.
CHUNK_BYTES = 1 << 19
_ROW_BYTES = 64
_ROWS_PER_BATCH = 256

# The JVM and Python each hold several off-heap copies of a batch. At Spark's default of 64 MB that takes
# hundreds of MB per executor, so use this smaller size unless the session sets its own.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _prepare(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors so that they can import it without installing it.

    Skipped if the package was imported from an archive, since executors already have it.
    """
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = f"{scratch_folder(spark)}.zip"
    Files(spark).create(zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)


def iter_chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield string or binary values in chunks of about ``chunk_bytes``. No value is split, and nulls become empty."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes, prepend=-1))
    for start, end in pairwise([*starts.tolist(), len(values)]):
        yield values[start:end].fill_null("")


def annotate(
    df: DataFrame,
    transform: Callable[[pa.Array], Sequence],
    schema: str,
    *,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``transform`` to chunks of ``column``, its only input."""
    _prepare(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @F.arrow_udf(output_schema)
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(transform(chunk), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Wrap the UDF in a generator so that it runs once. Otherwise a filter on its result would evaluate it again.
    return df.drop(*output_schema.names).select(
        "*", F.inline(F.array(annotate_udf(column)))
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields the columns of ``schema`` as arrays or lists."""
    _prepare(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    transform: Callable[[list[dict]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Group by ``key`` and transform each group into rows of ``schema``. The caller must bound the group size.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        groups = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()), itemgetter(key)
        )
        results = (result for _, group in groups for result in transform(list(group)))
        return (list(zip(*rows)) for rows in batched(results, _ROWS_PER_BATCH))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )

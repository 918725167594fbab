"""Count 64-bit keys across a corpus and look them up in tables of any size.

Keys represent words, n-grams or shingles, so their distribution is heavily skewed. Counts are therefore
pre-aggregated in each task before the shuffle. For lookups, a bounded number of the most frequent keys is broadcast
and only the remaining keys are joined, which keeps hot keys out of the join.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.llm.ragged import Ragged
from feedgate.llm.tasks import annotate, iter_chunks, map_batches
from feedgate.runtime import written

# Maximum number of keys broadcast per table, and of partial counts a task buffers before combining them.
BROADCAST_KEYS = 1 << 20
_MAX_PENDING_COUNTS = 1 << 20


def partial_counts(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    group: Column | None = None,
) -> DataFrame:
    """Return pre-aggregated ``group``, ``key`` and ``count`` rows for the caller to sum.

    ``group`` must be a small, non-null integer.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counter = _PartialCounter()
        for batch in batches:
            groups = batch["group"].to_numpy()
            offset = 0
            for texts in iter_chunks(batch["text"]):
                chunk_groups = groups[offset : offset + len(texts)]
                offset = offset + len(texts)
                for group_id in np.unique(chunk_groups).tolist():
                    counter.add(
                        group_id, extract_keys(texts.filter(chunk_groups == group_id))
                    )
                if (
                    counter.size > _MAX_PENDING_COUNTS
                    and counter.combine() > _MAX_PENDING_COUNTS // 2
                ):
                    yield from counter.drain()
        yield from counter.drain()

    input_df = docs.select(
        "text", (F.lit(0) if group is None else group.cast("int")).alias("group")
    )
    return map_batches(input_df, count_partition, "group INT, key BIGINT, count BIGINT")


class _PartialCounter:
    """Buffers one task's partial counts as sorted runs of keys per group."""

    def __init__(self) -> None:
        self._runs: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        self.size = 0

    def add(self, group: int, keys: np.ndarray) -> None:
        if len(keys):
            run = np.unique(keys, return_counts=True)
            self._runs.setdefault(group, []).append(run)
            self.size += len(run[0])

    def combine(self) -> int:
        """Merge each group's runs into one and return the number of remaining entries."""
        for runs in self._runs.values():
            keys, counts = map(np.concatenate, zip(*runs))
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            runs[:] = [(keys[starts], np.add.reduceat(counts[order], starts))]
        self.size = sum(len(keys) for ((keys, _),) in self._runs.values())
        return self.size

    def drain(self) -> list[Sequence]:
        self.combine()
        batches = [
            (np.full(len(keys), group), keys, counts)
            for group, ((keys, counts),) in self._runs.items()
        ]
        self._runs, self.size = {}, 0
        return batches


class KeyTable:
    """In-memory lookup table that maps unique keys to numeric values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys = keys
        self._values = np.append(values, 0)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key in the table, or -1 if it is missing."""
        return self._index.get_indexer(keys)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the value at each position, or 0 for a missing key (position -1)."""
        return self._values[positions]


def collect_most_frequent(table: DataFrame, value: Column | str) -> KeyTable:
    """Collect up to ``BROADCAST_KEYS`` of the most frequent keys from a materialized table of ``key`` and ``count``.

    To avoid sorting the table, the cutoff comes from a log-scale histogram with eight buckets per power of two.
    """
    bucket = F.floor(8 * F.log2(F.col("count") + 1))
    num_keys, cutoff_bucket = 0, -1
    for row in sorted(
        table.groupBy(bucket.alias("level")).count().collect(), reverse=True
    ):
        num_keys += row["count"]
        if num_keys > BROADCAST_KEYS:
            cutoff_bucket = row.level
            break
    top_keys = table.where(bucket > cutoff_bucket).select("key", value).toArrow()
    return KeyTable(*(column.to_numpy() for column in top_keys.columns))


class Lookup(NamedTuple):
    """A function that extracts keys from texts, and a materialized lookup table of ``key``, ``count`` and ``value``."""

    keys_of: Callable[[pa.Array], Ragged]
    table: DataFrame


def sum_lookups(docs: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Return one row per input row, with its ``doc_id`` and a struct column of totals named after each lookup.

    ``keys`` is the number of keys in the text, ``found`` the number matched in the table, and ``value`` the sum of
    the matched values.
    """
    sc = docs.sparkSession.sparkContext
    broadcasts = [
        (lookup.keys_of, sc.broadcast(collect_most_frequent(lookup.table, "value")))
        for lookup in lookups.values()
    ]

    def sum_frequent(texts: pa.Array) -> list:
        columns = []
        for extract_keys, top_keys in broadcasts:
            keys = extract_keys(texts)
            positions = top_keys.value.find(keys.values)
            rare_keys = keys.where(positions < 0)
            totals = [
                keys.lengths,
                keys.lengths - rare_keys.lengths,
                keys.sums(top_keys.value.at(positions)),
            ]
            columns += [
                pa.StructArray.from_arrays(totals, ["keys", "found", "value"]),
                rare_keys.to_lists(),
            ]
        return columns

    totals_type = "STRUCT<keys BIGINT, found BIGINT, value DOUBLE>"
    schema = ", ".join(
        f"{name} {totals_type}, {name}_rest ARRAY<BIGINT>" for name in lookups
    )
    partial_totals_df = annotate(
        docs.select("doc_id", "text"), sum_frequent, schema
    ).drop("text")
    # Row ids distinguish rows that share a doc_id. They are only stable once materialized.
    result_df = indexed_df = written(
        partial_totals_df.withColumn("row_no", F.monotonically_increasing_id())
    )
    for name, lookup in lookups.items():
        rare_df = indexed_df.select(
            "row_no", F.explode(f"{name}_rest").alias("key")
        ).join(lookup.table, "key")
        rare_totals_df = rare_df.groupBy("row_no").agg(
            F.count("*").alias("found"), F.sum("value").alias("value")
        )
        total_cols = (
            F.expr(f"{name}.{field} + coalesce({field}, 0) AS {field}")
            for field in ("found", "value")
        )
        result_df = result_df.join(rare_totals_df, "row_no", "left")
        result_df = result_df.withColumn(
            name, F.struct(f"{name}.keys", *total_cols)
        ).drop("found", "value")
    return result_df.select("doc_id", *lookups)

"""Exact top-k search by inner product over a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot. A pivot's vectors are sorted by distance and
split into annuli. The triangle inequality gives a lower bound on a query's distance to any vector in an annulus, and
hence an upper bound on its scores there. Each query scans annuli in descending order of that bound, and stops once the
bound falls below its current k-th best score.

Queries first probe their nearest pivot for a score threshold, then are routed only to pivots whose bound meets it.
Neither side is broadcast: size-bounded index partitions are cogrouped with size-bounded query blocks. On unclustered
vectors the bounds prune little, and the search degrades to a blocked scan.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.draws import bounded_sample
from feedgate.llm.ragged import Ragged
from feedgate.llm.tasks import map_batches
from feedgate.runtime import get_target_parallelism, written

# Upper limits on the average number of vector components per index partition and per query block.
PART_VALUES = 1 << 21
BLOCK_VALUES = 1 << 20

_ANNULI_PER_PART = 16
_LEAST_ANNULUS = 128
_SCORES_AT_ONCE = 1 << 21
_KMEANS_ITERATIONS = 8
_NO_SCORE = np.iinfo(np.int64).min
_HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component x of ``embedding`` to floor(scale * x), returning ``vec_id`` and ``vector``.

    Rows are dropped if the id or vector is null, if any component is null or non-finite, or if the squared norm
    would overflow a 64-bit integer.
    """
    scale_expr = f"transform(embedding, x -> {scale} * double(x))"
    scaled = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", f"{scale_expr} AS vector"
    )
    valid = scaled.where(
        "vec_id IS NOT NULL AND aggregate(vector, 0D, (sum, x) -> sum + x * x) < 9.2e18"
    )
    return valid.withColumn("vector", F.transform("vector", lambda x: F.floor(x)))


@dataclass(frozen=True)
class Annulus:
    """Bounds for a set of vectors: their minimum and maximum distance from a pivot, and their maximum norm."""

    pivot: np.ndarray
    inner: float
    outer: float
    longest: float

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with these vectors, with a margin for rounding error."""
        norms = np.linalg.norm(queries, axis=1)
        distances = np.linalg.norm(queries - self.pivot, axis=1)
        min_distances = np.maximum(
            np.maximum(distances - self.outer, self.inner - distances), 0
        )
        distance_bound = (norms**2 + self.longest**2 - min_distances**2) / 2
        direction_bound = queries @ self.pivot + norms * self.outer
        return (
            np.minimum(distance_bound, direction_bound)
            + 1e-9 * (1 + norms + self.longest + self.outer) ** 2
        )


@dataclass(frozen=True)
class PivotIndex:
    """A materialized table of ``vec_id``, ``vector``, ``pivot``, ``distance`` and ``length``, with per-pivot stats."""

    entries: DataFrame
    dimensions: int
    shells: dict[int, Annulus]
    sizes: dict[int, int]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``dimensions``."""
    rows = Ragged.of_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    rows = rows.where(rows.positions < dimensions)
    matrix = np.zeros((len(rows), dimensions), np.int64)
    matrix[np.arange(dimensions) < rows.lengths[:, None]] = rows.values
    return matrix


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return ((pivots**2).sum(axis=1) - 2.0 * vectors @ pivots.T).argmin(axis=1)


def _choose_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Run a few k-means iterations, initialized from the first rows of a random sample."""
    pivots = sample[:num_pivots].astype(np.float64)
    for _ in range(_KMEANS_ITERATIONS if len(sample) else 0):
        nearest = _nearest_pivots(sample, pivots)
        for pivot_id in np.unique(nearest):
            pivots[pivot_id] = sample[nearest == pivot_id].mean(axis=0)
    return pivots


def build_index(
    vectors: DataFrame, *, pivots: int = 64, sample_size: int = 4096
) -> PivotIndex:
    """Index every row returned by ``quantize``. Only pivot selection uses a sample, of at most ``sample_size`` rows.

    Shorter vectors are treated as zero-padded to the largest dimension.
    """
    vectors = written(
        vectors.select("vec_id", "vector", F.size("vector").alias("size"))
    )
    dimensions = vectors.selectExpr("greatest(max(size), 1)").first()[0]
    sample = bounded_sample(vectors, "vec_id", sample_size)
    centroids = _choose_pivots(
        _to_matrix(sample.toArrow()["vector"], dimensions), pivots
    )

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dimensions)
            nearest = _nearest_pivots(matrix, centroids)
            distances = np.linalg.norm(matrix - centroids[nearest], axis=1)
            yield *batch.columns, nearest, distances, np.linalg.norm(matrix, axis=1)

    schema = (
        "vec_id BIGINT, vector ARRAY<BIGINT>, pivot INT, distance DOUBLE, length DOUBLE"
    )
    entries = written(map_batches(vectors.drop("size"), assign_pivots, schema))
    extents = F.min("distance"), F.max("distance"), F.max("length")
    summary = entries.groupBy("pivot").agg(F.count("*"), *extents).collect()
    shells = {
        pivot_id: Annulus(centroids[pivot_id], *extent)
        for pivot_id, _, *extent in sorted(summary)
    }
    return PivotIndex(
        entries, dimensions, shells, {pivot_id: size for pivot_id, size, *_ in summary}
    )


def top_k(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` must come from ``quantize``. Self-matches are excluded by id, ties are broken by ascending id, and a
    query with fewer than ``k`` candidates returns all of them. Duplicate index rows produce duplicate hits. Queries
    are deduplicated by id, keeping the lexicographically smallest vector. Extra columns are ignored, and the result
    is empty if there are no vectors or no queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    hits = queries.sparkSession.createDataFrame([], _HITS_SCHEMA)
    if index.shells:
        queries = written(
            queries.groupBy(F.col("vec_id").alias("query_id")).agg(
                F.min("vector").alias("vector")
            )
        )
        thresholds = (
            _keep_top_k(_probe(index, queries, k), k)
            .where(F.col("rank") == k)
            .select("query_id", "score")
        )
        with_thresholds = queries.join(thresholds, "query_id", "left").withColumn(
            "floor", F.coalesce("score", F.lit(_NO_SCORE))
        )
        hits = _search(index, with_thresholds.drop("score"), k)
    return _keep_top_k(hits, k).select("query_id", "rank", "vec_id", "score")


def _keep_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).where(F.col("rank") <= k)


def _probe(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top hits in one partition of its nearest pivot. Each query block probes one partition."""
    pivot_ids = np.array([*index.shells])
    centroids = np.array([shell.pivot for shell in index.shells.values()])
    probe_queries = queries.withColumn("floor", F.lit(_NO_SCORE))
    routed_queries, num_blocks = _route_queries(
        index,
        probe_queries,
        lambda vectors, _: pivot_ids[_nearest_pivots(vectors, centroids), None],
    )
    entries, num_parts = _parts(index)
    probe_entries = entries.where(F.col("part") < num_blocks).withColumn(
        "block", F.explode(F.sequence("part", num_blocks - 1, num_parts))
    )
    return _search_cogroups(
        index,
        routed_queries.withColumn("part", F.col("block") % num_parts),
        probe_entries,
        k,
    )


def _search(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top hits in every partition of the pivots whose bound meets its ``floor`` threshold."""
    pivot_ids = np.array([*index.shells])
    shells = [*index.shells.values()]

    def find_candidate_pivots(
        vectors: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[np.ndarray]:
        return (
            pivot_ids[mask]
            for mask in np.array(
                [shell.best_scores(vectors) >= thresholds for shell in shells]
            ).T
        )

    routed_queries, num_blocks = _route_queries(index, queries, find_candidate_pivots)
    entries, num_parts = _parts(index)
    replicated_entries = entries.where(num_blocks > 0).withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    return _search_cogroups(
        index,
        routed_queries.withColumn(
            "part", F.explode(F.sequence(F.lit(0), num_parts - 1))
        ),
        replicated_entries,
        k,
    )


def _count_splits(
    index: PivotIndex, rows: dict[int, int], values_per_split: int
) -> Column:
    """Return the number of splits for each row's pivot, given the per-pivot row counts in ``rows``."""
    counts = [
        -(-rows.get(pivot_id, 0) * index.dimensions // values_per_split)
        for pivot_id in range(max(index.shells) + 1)
    ]
    return F.lit(counts)[F.col("pivot")].cast("bigint")


def _parts(index: PivotIndex) -> tuple[DataFrame, Column]:
    """Return the index entries with a ``part`` column, and the partition count for each row's pivot."""
    # For a small index, cap partitions at one task's share of rows so that a skewed pivot still spans many tasks.
    rows_per_task = max(
        sum(index.sizes.values()) // get_target_parallelism(index.entries.sparkSession),
        _LEAST_ANNULUS,
    )
    num_parts = _count_splits(
        index, index.sizes, min(PART_VALUES, rows_per_task * index.dimensions)
    )
    return (
        index.entries.drop("length").withColumn(
            "part", F.pmod(F.xxhash64("vec_id"), num_parts)
        ),
        num_parts,
    )


def _route_queries(
    index: PivotIndex,
    queries: DataFrame,
    route: Callable[[np.ndarray, np.ndarray], Iterable[np.ndarray]],
) -> tuple[DataFrame, Column]:
    """Return one row per query and routed ``pivot`` with its ``block``, and the block count for each row's pivot."""
    dimensions = index.dimensions

    def add_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield *batch.columns, [
                *route(
                    _to_matrix(batch["vector"], dimensions), batch["floor"].to_numpy()
                )
            ]

    routes = map_batches(
        queries,
        add_routes,
        "query_id BIGINT, vector ARRAY<BIGINT>, floor BIGINT, route ARRAY<INT>",
    )
    routed_queries = (
        written(routes).withColumn("pivot", F.explode("route")).drop("route")
    )
    num_blocks = _count_splits(
        index, dict(routed_queries.groupBy("pivot").count().collect()), BLOCK_VALUES
    )
    return (
        routed_queries.withColumn("block", F.pmod(F.xxhash64("query_id"), num_blocks)),
        num_blocks,
    )


def _search_cogroups(
    index: PivotIndex, routed_queries: DataFrame, entries: DataFrame, k: int
) -> DataFrame:
    centroids = {pivot_id: shell.pivot for pivot_id, shell in index.shells.items()}

    def search_group(key: tuple, block: pa.Table, part: pa.Table) -> pa.Table:
        hits = (
            _IndexPartition(part, centroids[key[0].as_py()]).search(block, k)
            if len(block) and len(part)
            else []
        )
        columns = np.concatenate([np.empty((3, 0), np.int64), *hits], axis=1)
        return pa.table(list(columns), names=["query_id", "vec_id", "score"])

    group_keys = ("pivot", "part", "block")
    return (
        routed_queries.groupBy(*group_keys)
        .cogroup(entries.groupBy(*group_keys))
        .applyInArrow(search_group, _HITS_SCHEMA)
    )


class _IndexPartition:
    """One partition of a pivot's vectors, sorted by distance and split into annuli."""

    def __init__(self, entries: pa.Table, pivot: np.ndarray):
        entries = entries.sort_by("distance")
        self._dimensions = len(pivot)
        self._rows = max(_LEAST_ANNULUS, -(-len(entries) // _ANNULI_PER_PART))
        self._annuli, self._members = [], []
        for start in range(0, len(entries), self._rows):
            members = entries.slice(start, self._rows).sort_by("vec_id")
            vectors = _to_matrix(members["vector"], len(pivot))
            distances = members["distance"].to_numpy()
            self._annuli.append(
                Annulus(
                    pivot,
                    distances.min(),
                    distances.max(),
                    np.linalg.norm(vectors, axis=1).max(),
                )
            )
            self._members.append((members["vec_id"].to_numpy(), vectors))

    def search(self, block: pa.Table, k: int) -> Iterator[np.ndarray]:
        """Yield each query's top ``k`` hits that meet its threshold, as 3-row arrays: query id, vector id, score."""
        for batch in block.combine_chunks().to_batches(
            max(1, _SCORES_AT_ONCE // self._rows)
        ):
            queries = _to_matrix(batch["vector"], self._dimensions)
            candidates = self._expand(
                batch["query_id"].to_numpy(), queries, batch["floor"].to_numpy(), k
            )
            hits = np.concatenate([np.empty((3, 0), np.int64), *candidates], axis=1)
            hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
            yield hits[
                :, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < k
            ]

    def _expand(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Scan annuli best-first for each query, pruning those whose bound is below its current k-th score."""
        bounds = np.array([annulus.best_scores(queries) for annulus in self._annuli])
        top_scores = np.repeat(thresholds[:, None], k, axis=1)
        for next_annuli in np.argsort(-bounds, axis=0):
            is_active = bounds[next_annuli, np.arange(len(queries))] >= top_scores[:, 0]
            for annulus_idx in np.unique(next_annuli[is_active]):
                active = np.flatnonzero(is_active & (next_annuli == annulus_idx))
                vec_ids, vectors = self._members[annulus_idx]
                scores = _products(queries[active], vectors)
                scores[query_ids[active, None] == vec_ids] = _NO_SCORE
                top_scores[active] = np.partition(
                    np.hstack([top_scores[active], scores]), -k, axis=1
                )[:, -k:]
                # Ids are sorted within an annulus, so only the first k ties with the k-th score can make the top k.
                ties = (scores == top_scores[active, :1]) & (scores != _NO_SCORE)
                rows, columns = np.nonzero(
                    (scores > top_scores[active, :1])
                    | ties & (ties.cumsum(axis=1, dtype=np.int32) <= k)
                )
                yield np.array(
                    [query_ids[active[rows]], vec_ids[columns], scores[rows, columns]]
                )


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products. Doubles are much faster than integers, and exact while sums stay below 2**53."""
    if (
        float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
        < 2**53
    ):
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
            np.int64
        )
    return queries @ vectors.T

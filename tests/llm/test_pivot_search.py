import math

import numpy as np
import pyarrow as pa
import pytest

from feedgate.llm import pivot_search, queries, queries_sql
from feedgate.llm.pivot_search import build_index, quantize, top_k
from tests.support import assert_matches_sql, to_multiset, make_df


def search(spark, rows, k, every=1, **index_options):
    embeddings = make_df(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    vectors = quantize(embeddings.selectExpr("*", "1 AS score", "2 AS pivot"))
    return top_k(
        build_index(vectors, **index_options), vectors.where(f"vec_id % {every} = 0"), k
    )


def brute_force_top_k(rows, k, every=1):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in embedding]) for vec_id, embedding in rows
    ]
    for query_id, query in dict(vectors).items():
        if query_id % every == 0:
            scores = (
                (-sum(x * y for x, y in zip(query, candidate)), vec_id)
                for vec_id, candidate in vectors
            )
            top_hits = sorted(hit for hit in scores if hit[1] != query_id)[:k]
            yield from (
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(top_hits, 1)
            )


def test_matches_brute_force_with_unequal_norms_and_ties_across_partitions_and_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(pivot_search, "PART_VALUES", 1200)
    monkeypatch.setattr(pivot_search, "BLOCK_VALUES", 60)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6, 4))[rng.integers(6, size=1500)] + rng.normal(
        0, 0.02, (1500, 4)
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    assert to_multiset(
        search(spark, rows, 7, every=10, pivots=5, sample_size=100)
    ) == to_multiset(brute_force_top_k(rows, 7, every=10))


def test_bounds_prune_most_annuli(monkeypatch):
    angles = np.linspace(0, math.pi, 4000)
    vectors = np.floor(
        10_000 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(np.int64)
    pivot = vectors[0].astype(float)
    distances = np.linalg.norm(vectors - pivot, axis=1)
    partition = pivot_search._IndexPartition(
        pa.table({"vec_id": range(4000), "vector": [*vectors], "distance": distances}),
        pivot,
    )
    scanned, products = [], pivot_search._products
    monkeypatch.setattr(
        pivot_search,
        "_products",
        lambda lhs, rhs: scanned.append(len(rhs)) or products(lhs, rhs),
    )
    (hits,) = partition.search(
        pa.table({"query_id": [-1], "vector": [vectors[1100]], "floor": [-(2**62)]}), 3
    )
    assert hits[2].tolist() == sorted(vectors @ vectors[1100], reverse=True)[:3]
    assert sum(scanned) <= 500


def test_handles_edge_case_vectors_and_skips_invalid_ones(spark):
    valid = [
        (0, [1.0, -0.001]),
        (1, [0.0, 0.0]),
        (2, []),
        (3, [2.0]),
        (4, [7654321.1, 3.3, 1.0]),
        (-5, [-7654321.7]),
    ]
    valid += [(6, [0.5, 0.5])] * 2
    invalid = [
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (11, [1e300]),
        (None, [1.0]),
    ]
    assert to_multiset(search(spark, valid + invalid, 20)) == to_multiset(
        brute_force_top_k(valid, 20)
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (3, [1.0])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_no_rows_without_queries_or_neighbours(spark, rows):
    assert search(spark, rows, 5, every=2).collect() == []


def test_nearest_vectors_match_sql(spark, snapshot_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, snapshot_dir),
        queries_sql.NEAREST_VECTORS,
        snapshot_dir,
    )

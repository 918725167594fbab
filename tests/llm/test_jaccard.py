import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from feedgate.llm import jaccard, queries, queries_sql, shingles
from feedgate.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_links
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_matches_sql, to_multiset


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold):
    pairs = ((a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] & sets[b])
    scored_pairs = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= Fraction(str(threshold))
    ]


def brute_force_clusters(texts, width, threshold):
    shingle_sets, components = [shingle_set(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b, _ in find_similar_pairs(shingle_sets, threshold):
        min_id, max_id = sorted((components[a], components[b]))
        components = [
            min_id if component == max_id else component for component in components
        ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component)
        for doc_id, component in enumerate(components)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 2)] = generate_text(
            rng, rng.randint(1, 2)
        ).split()
    return " ".join(words)


def generate_near_duplicates(rng):
    """Generate near-duplicate texts with similarities above and below any threshold.

    Includes a chain of successive edits, texts sharing a passage, and one cluster with a third of all texts.
    """
    texts = []
    for length in 3, 12, 30, 60, 150, 400:
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 30))
            for _ in range(20)
        ]
    chain_text, shared_passage, cluster_text = (
        generate_text(rng, 120),
        generate_text(rng, 80),
        generate_text(rng, 100),
    )
    texts += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(40)]
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randint(1, 30))}" for _ in range(60)
    ]
    texts += [
        apply_random_edits(rng, cluster_text, rng.randint(1, 3)) for _ in range(110)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "small_blocks"),
    [(5, 0.8, False), (3, 0.9, True), (1, 0.5, True)],
)
def test_components_match_brute_force(
    spark, monkeypatch, width, threshold, small_blocks
):
    if small_blocks:
        monkeypatch.setattr(jaccard, "BLOCK_LOAD", 3000)
        monkeypatch.setattr(jaccard, "PAIRED_BLOCK_LOAD", 20_000)
    texts = generate_near_duplicates(random.Random(width)) + EDGE_CASE_TEXTS * 2
    result_df = jaccard_components(
        documents(spark, texts), width=width, threshold=threshold
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_clusters(texts, width, threshold)
    )


def test_links_between_distinct_texts_are_returned_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PAIRED_BLOCK_LOAD", 30_000)
    texts = generate_near_duplicates(random.Random(0))
    links_df, members_df = jaccard_links(documents(spark, texts))
    class_ids = [texts.index(text) for text in texts]
    expected = find_similar_pairs([shingle_set(text, 5) for text in texts], 0.8)
    assert to_multiset(members_df.select("doc_id", "class_id")) == to_multiset(
        enumerate(class_ids)
    )
    assert to_multiset(links_df) == to_multiset(
        link for link in expected if {*link[:2]} <= {*class_ids}
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(200)]
    midpoint = len(LONG_TEXT) // 2
    texts = [
        " ".join(words[:12]),
        " ".join(words[:11]).upper(),
        " ".join(words[50:61]),
        " ".join(words[50:60]),
    ]
    texts += [
        LONG_TEXT,
        LONG_TEXT[1000:],
        LONG_TEXT[:midpoint] + LONG_TEXT[midpoint:][::-1],
    ]
    result_df = jaccard_components(documents(spark, texts), width=3, threshold=0.9)
    assert [row.component_id for row in sorted(result_df.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_bitmaps_never_underestimate_overlap_even_when_folded():
    rng = np.random.default_rng(0)
    hash_pool = rng.integers(-(2**63), 2**63, 600)
    for size in range(100, 600, 7):
        left = hash_pool[:size]
        right = hash_pool[rng.integers(20) : size + rng.integers(40)]
        overlap = len(np.intersect1d(left, right))
        similarity = shingles.Similarity(
            3, Fraction(overlap, len(left) + len(right) - overlap)
        )
        sets = enumerate((left, right))
        members = [
            {
                "component": i,
                "n_shingles": len(hashes),
                "bitmap": shingles._build_bitmap(hashes),
            }
            for i, hashes in sets
        ]
        assert shingles._Block(similarity, members).possible_partners(1).tolist() == [0]


def test_keeps_one_row_per_cluster_for_edge_case_documents(odd, either_join):
    duplicates_df = odd.where("doc_id IS NOT NULL").withColumn(
        "doc_id", odd.doc_id + 100
    )
    deduplicated_df = drop_near_duplicates(odd.union(duplicates_df))
    assert deduplicated_df.columns == odd.columns
    blank_copy_ids = [100, 101, 102]
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        zip([*range(len(EDGE_CASE_TEXTS) + 1), 50, 51, None, None, *blank_copy_ids])
    )


def test_empty_input_returns_no_rows(empty):
    assert jaccard_components(empty).collect() == []


def test_jaccard_join_matches_reference_sql(spark, snapshot_dir):
    assert_matches_sql(
        queries.jaccard_join(spark, snapshot_dir),
        queries_sql.JACCARD_JOIN,
        snapshot_dir,
    )

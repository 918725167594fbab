import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedgate.llm import counting, queries, queries_sql
from feedgate.llm.lm_scoring import score_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import connect_duckdb

END = -1


def windows(text, order):
    symbols = [END] * order + [*(text or "").encode().lower(), END]
    return [
        (tuple(symbols[i - order : i]), symbols[i]) for i in range(order, len(symbols))
    ]


def brute_force_ppm(train_texts, order):
    """Return the probability function of a textbook per-symbol PPM model with an explicit exclusion set."""
    trie = defaultdict(Counter)
    for (context, symbol), count in Counter(
        window for text in train_texts for window in windows(text, order)
    ).items():
        for start in range(order + 1):
            trie[context[start:]][symbol] += count

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            candidates = {
                other: count
                for other, count in trie[context[start:]].items()
                if other not in excluded
            }
            if symbol in candidates:
                return (
                    escape_prob
                    * candidates[symbol]
                    / (sum(candidates.values()) + len(candidates))
                )
            if candidates:
                escape_prob *= len(candidates) / (
                    sum(candidates.values()) + len(candidates)
                )
            excluded |= candidates.keys()
        return escape_prob / (256 - len(excluded))

    return probability


def log_probability(probability, text, order):
    return sum(
        count * math.log10(probability(*window))
        for window, count in Counter(windows(text, order)).items()
    )


def test_brute_force_probabilities_sum_to_one():
    probability = brute_force_ppm(["abracadabra", "cadence"], 2)
    for context in b"ab", b"ad", b"zz":
        assert sum(
            probability(tuple(context), symbol) for symbol in range(END, 255)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "broadcast_keys"), [(0, 0), (2, 40), (6, counting.BROADCAST_KEYS)]
)
def test_scores_match_brute_force_for_any_broadcast_limit(
    spark, monkeypatch, order, broadcast_keys
):
    monkeypatch.setattr(counting, "BROADCAST_KEYS", broadcast_keys)
    rng = random.Random(0)
    texts = [
        generate_text(rng, 40, rng.choice(["north", "south"])) for _ in range(20)
    ] + EDGE_CASE_TEXTS
    result = score_documents(
        documents(spark, texts), train=F.col("doc_id") % 2 == 0, order=order
    )

    probability = brute_force_ppm(texts[::2], order)
    tokens = [[*(text or "").encode().lower().split(), END] for text in texts]
    counts = Counter(token for doc_tokens in tokens[::2] for token in doc_tokens)
    for row, text, doc_tokens in zip(
        sorted(result.collect()), texts, tokens, strict=True
    ):
        assert row.score == pytest.approx(log_probability(probability, text, order))
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert row.train_tokens == counts.total()
        unigram_probs = (
            (counts[token] + 1) / (counts.total() + len(counts) + 1)
            for token in doc_tokens
        )
        assert row.base_score == pytest.approx(sum(map(math.log10, unigram_probs)))


def test_edge_case_rows_are_scored_independently(odd):
    texts = [row.text for row in odd.collect()]
    probability = brute_force_ppm(texts, 2)
    scores = sorted(row.score for row in score_documents(odd, order=2).collect())
    assert scores == pytest.approx(
        sorted(log_probability(probability, text, 2) for text in texts)
    )


def test_empty_training_set_gives_uniform_distribution(spark, empty):
    (row,) = score_documents(documents(spark, ["abc"]), train=F.lit(None)).collect()
    assert (row.n_known, row.train_tokens, row.bits_per_byte) == (
        0,
        0,
        pytest.approx(8),
    )
    assert score_documents(empty).collect() == []


def test_corpus_scores_match_sql_and_held_out_text_compresses(spark, snapshot_dir):
    result = sorted(queries.lm_scores(spark, snapshot_dir).collect())
    ids = [row.doc_id for row in result]
    with connect_duckdb(snapshot_dir) as connection:
        held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids]
        connection.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))
        expected = sorted(connection.sql(queries_sql.UNIGRAM_SCORES).fetchall())
    assert [row[:5] for row in result] == [row[:5] for row in expected]
    assert [row.base_score for row in result] == pytest.approx(
        [row[5] for row in expected]
    )
    bits = [row.bits_per_byte for row in result if row.held_out]
    assert sum(bits) / len(bits) < 3

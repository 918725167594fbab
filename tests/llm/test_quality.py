import random

import numpy as np
import pytest

from feedgate.llm import queries, queries_sql
from feedgate.llm.quality import (
    check_rules,
    extract_domain,
    fit_prior,
    evaluate_quality,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_matches_sql, to_multiset, make_df


def make_numbered_words(count, start=0):
    return " ".join(f"word{i}" for i in range(start, start + count))


def test_computes_quality_metrics(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "a b c x a b c": (7, 7, 0, 0, 6),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c A b c": (6, 6, 0, 0, 0),
        "🙂é\v<b>\xa0#": (2, 7, 3, 0, 0),
        "x\nx\n \n \nx\r\ny\nx": (5, 5, 0, 2, 0),
    }
    metrics_df = check_rules(documents(spark, expected))
    rows = metrics_df.select(
        "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert {row.text: row[1:] for row in rows} == expected


def test_value_exactly_at_threshold_passes(spark):
    expected = {
        make_numbered_words(50): (False, False),
        make_numbered_words(49): (True, True),
        f"{make_numbered_words(45)} {make_numbered_words(15)}": (False, False),
        f"{make_numbered_words(44)} {make_numbered_words(15)}": (True, True),
        make_numbered_words(100) + "#" * 25: (False, False),
        make_numbered_words(100) + "#" * 26: (False, True),
    }
    rows = (
        check_rules(documents(spark, expected))
        .select("text", "base_failed", "rule_failed")
        .collect()
    )
    assert {row.text: row[1:] for row in rows} == expected


def test_fit_prior_recovers_parameters_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 3000)
    failures = rng.binomial(sizes, rng.beta(2, 8, 3000))
    prior = fit_prior(
        make_df(
            spark,
            zip(sizes.tolist(), failures.tolist()),
            "docs BIGINT, failures BIGINT",
        )
    )
    assert prior == pytest.approx((0.2, 10), rel=0.1)


def test_low_quality_host_is_rejected_only_with_enough_documents(spark, either_join):
    rng = random.Random(0)
    hosts = {f"good{i}": (18, 2) for i in range(30)} | {
        "spam": (10, 30),
        "new": (1, 3),
        "": (1, 1),
    }
    rows = [
        (
            f"https://WWW.{host}.example/{i}" if host else "no address",
            generate_text(rng, 60 if i < good else 5),
        )
        for host, (good, bad) in hosts.items()
        for i in range(good + bad)
    ]
    docs = make_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id BIGINT, url STRING, text STRING",
    )
    accepted_df = (
        evaluate_quality(docs, extract_domain("url"))
        .where("kept")
        .select(extract_domain("url"))
    )
    expected = {
        (f"{host}.example" if host else None,): good
        for host, (good, _) in hosts.items()
        if host != "spam"
    }
    assert to_multiset(accepted_df) == expected


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    result = evaluate_quality(odd)
    assert result.count() == odd.count()
    assert to_multiset(result.where("kept").select("doc_id")) == to_multiset(
        zip([len(EDGE_CASE_TEXTS), 50, 50, 50, 51, 51, None])
    )
    assert to_multiset(result.select("host", "row").distinct()) == to_multiset(
        [("own", "own")]
    )
    assert evaluate_quality(empty).collect() == []


def test_corpus_quality_matches_sql_and_labels(spark, snapshot_dir):
    result = queries.quality_rules(spark, snapshot_dir)
    assert_matches_sql(
        result.select(result.columns[:7]), queries_sql.QUALITY_MEASURES, snapshot_dir
    )
    rows = result.join(
        spark.read.parquet(f"{snapshot_dir}/labels.parquet"), "doc_id"
    ).collect()
    assert not any(row.kept for row in rows if row.base_failed)
    label_matches = [row.kept == row.quality for row in rows if not row.base_failed]
    assert sum(label_matches) >= 0.98 * len(label_matches)

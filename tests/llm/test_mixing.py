import pytest
from pyspark.sql import functions as F

from feedgate.llm import mixing, queries
from feedgate.llm.mixing import TemperatureWeights, add_topic_and_token_count, mix
from tests.llm.corpus import documents
from tests.support import to_multiset, physical_plan

TARGETS = {
    "source": {"web": 2, "books": 1, "code": 1},
    "lang": {"north": 0.6, "south": 0.4},
    "topic": {"science": 0.5, None: 0.5},
}


@pytest.fixture
def corpus(spark):
    """Build a corpus whose columns cannot be weighted independently: most rows are "web", which is mostly "north"."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' ELSE 'code' END AS source",
        "IF(pmod(hash(id, 1), 10) < IF(id % 10 < 6, 8, 4), 'north', 'south') AS lang",
        "IF(pmod(hash(id, 2), 3) = 0, 'science', NULL) AS topic",
        "IF(id % 10 < 6, 10, 20) + pmod(hash(id, 3), 20) AS n_tokens",
    )


def sum_tokens_by(df, column, weight="probability"):
    return dict(
        df.groupBy(column).agg(F.expr(f"sum(n_tokens * double({weight}))")).collect()
    )


def test_marginals_match_targets_in_expectation_and_approximately_in_sample(corpus):
    mixed_df = mix(corpus, TARGETS, 0.25)
    assert "Exchange" not in physical_plan(mixed_df)
    budget = 0.25 * corpus.groupBy().sum("n_tokens").first()[0]
    for column, weights in TARGETS.items():
        expected = {
            level: budget * weight / sum(weights.values())
            for level, weight in weights.items()
        }
        assert sum_tokens_by(mixed_df, column) == pytest.approx(expected, rel=1e-6)
        assert sum_tokens_by(mixed_df, column, "sampled") == pytest.approx(
            expected, rel=0.06
        )


def test_scarce_level_is_fully_sampled_and_unlisted_level_is_excluded(corpus):
    totals = sum_tokens_by(corpus, "source", "1")
    mixed_df = mix(corpus, {"source": {"web": 1, "code": 1, "absent": 1}}, 0.5)
    expected = {
        "code": totals["code"],
        "web": 0.5 * sum(totals.values()) - totals["code"],
        "books": 0,
    }
    assert sum_tokens_by(mixed_df, "source") == pytest.approx(expected)


def test_first_target_takes_precedence_on_conflict(corpus):
    targets = {"lang": {"north": 1, "south": 1}, "twin": {"north": 9, "south": 1}}
    tokens_by_lang = sum_tokens_by(
        mix(corpus.withColumn("twin", F.col("lang")), targets, 0.2), "lang"
    )
    assert tokens_by_lang["north"] == pytest.approx(tokens_by_lang["south"])


@pytest.fixture(params=["collected", "tables"])
def either_rake(request, monkeypatch):
    if request.param == "tables":
        monkeypatch.setattr(mixing, "_COLLECTED_CELLS", 0)


@pytest.fixture
def hosts(spark):
    return spark.range(300).selectExpr(
        "id AS doc_id", "'' AS text", "'host' || id AS source", "1 + id AS n_tokens"
    )


@pytest.mark.parametrize("power", [0, 0.5])
def test_high_cardinality_column_meets_target_for_each_level(hosts, either_rake, power):
    totals = sum_tokens_by(hosts, "source", "1")
    scale = (
        0.005 * sum(totals.values()) / sum(tokens**power for tokens in totals.values())
    )
    expected = {source: scale * tokens**power for source, tokens in totals.items()}
    assert sum_tokens_by(
        mix(hosts, {"source": TemperatureWeights(power)}, 0.005), "source"
    ) == pytest.approx(expected)


def test_levels_missing_from_large_mapping_are_never_sampled(hosts, either_rake):
    weights = {f"host{i}": 1 for i in range(200)}
    tokens_by_source = sum_tokens_by(mix(hosts, {"source": weights}, 0.2), "source")
    assert {source for source, tokens in tokens_by_source.items() if tokens} == set(
        weights
    )
    assert sum(tokens_by_source.values()) == pytest.approx(0.2 * sum(range(301)))


def test_distributed_raking_matches_driver_raking(hosts, either_join, monkeypatch):
    docs = hosts.selectExpr(
        "*", "explode(array('north', NULL)) AS lang", "'own' AS _hash", "'own' AS row"
    )
    docs = docs.where("lang IS NULL OR doc_id % 50 > 0")
    targets = {"source": TemperatureWeights(0.5), "lang": {"north": 2, None: 1}}
    driver_result = to_multiset(mix(docs, targets, 0.01))
    monkeypatch.setattr(mixing, "_COLLECTED_CELLS", 0)
    assert to_multiset(mix(docs, targets, 0.01)) == driver_result


def test_sample_depends_on_seed_not_partitioning(corpus):
    def sample_ids(df, seed):
        return to_multiset(
            mix(df, {"lang": TemperatureWeights(0.5)}, 0.1, seed=seed)
            .where("sampled")
            .select("doc_id")
        )

    assert (
        sample_ids(corpus.repartition(3), 0)
        == sample_ids(corpus, 0)
        != sample_ids(corpus, 1)
    )


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    rows = mix(
        add_topic_and_token_count(odd, queries.TOPIC_KEYWORDS), queries.MIXTURE, 0.5
    ).collect()
    assert len(rows) == odd.count()
    assert all(0 <= row.probability <= 1 and row.sampled is not None for row in rows)
    assert len({row.sampled for row in rows if row.doc_id == 50}) == 1
    assert (
        mix(
            add_topic_and_token_count(empty, queries.TOPIC_KEYWORDS),
            queries.MIXTURE,
            0.5,
        ).collect()
        == []
    )


def test_assigns_first_topic_with_matching_keyword(spark):
    docs = documents(spark, [" cloud\ttide ", "cloud", "Cloud axb", None])
    annotated_df = add_topic_and_token_count(
        docs, {"sea": ["a.b", "tide"], "sky": ["cloud"]}, otherwise="other"
    )
    expected = [(0, "sea", 2), (1, "sky", 1), (2, "other", 2), (3, "other", 0)]
    assert to_multiset(
        annotated_df.select("doc_id", "topic", "n_tokens")
    ) == to_multiset(expected)


def test_corpus_mixture_matches_source_temperature_weights(spark, snapshot_dir):
    mixed_df = queries.mixture(spark, snapshot_dir)
    totals = sum_tokens_by(mixed_df, "source", "1")
    scale = 0.5 * sum(totals.values()) / sum(tokens**0.5 for tokens in totals.values())
    expected = {source: scale * tokens**0.5 for source, tokens in totals.items()}
    assert sum_tokens_by(mixed_df, "source") == pytest.approx(expected)

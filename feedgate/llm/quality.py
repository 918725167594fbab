"""Rule-based quality filtering at the document and host level.

If a host serves mostly low-quality documents, all of its documents are rejected. Failure rates from small samples are
noisy, so each host's rate is shrunk towards the corpus rate using a beta prior, whose strength is estimated from the
between-host variance (empirical Bayes).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.llm import text
from feedgate.llm.ragged import Ragged
from feedgate.llm.tasks import annotate
from feedgate.operators.joins import lookup_join
from feedgate.runtime import written

SYMBOLS = "#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_REPEAT_NGRAM_SIZE = 3
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_DECISION_COLUMNS = ("host_failure_rate", "host_rejected", "kept")

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. The first two fields define the base rules."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 20)
    # A host is rejected if its smoothed pass rate is below this fraction of the corpus pass rate.
    min_relative_pass_rate: float = 0.5

    def base_failed(self) -> Column:
        num_words = F.col("n_words")
        return (num_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_word_percent * num_words
        )

    def any_failed(self) -> Column:
        num_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (100 * F.col("n_symbols") > self.max_symbols_per_100_words * num_words)
            | (
                100 * F.col("n_dup_lines")
                > self.max_dup_line_percent * F.col("n_lines")
            )
            | ~F.col("word_chars").between(
                min_length * num_words, max_length * num_words
            )
        )


class BetaPrior(NamedTuple):
    """A beta prior over failure rates, parameterized by its mean and strength (a pseudo-count of documents)."""

    mean: float
    strength: float


def extract_domain(url: Column | str) -> Column:
    """Return a URL's lowercased host without the ``www.`` prefix, or null if it has none. Can be passed as ``host``."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _count_repeated_words(words: Ragged) -> np.ndarray:
    """Count the words in each text that belong to an n-gram occurring more than once in that text."""
    ends = np.flatnonzero(words.positions >= _REPEAT_NGRAM_SIZE - 1)
    ngrams = pd.DataFrame(
        {"text": words.owners[ends]}
        | {lag: words.values[ends - lag] for lag in range(_REPEAT_NGRAM_SIZE)}
    )
    repeated_ends = ends[ngrams.duplicated(keep=False).to_numpy()]
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[repeated_ends[:, None] - np.arange(_REPEAT_NGRAM_SIZE)] = True
    return words.sums(is_repeated)


def _compute_metrics(texts: pa.Array) -> list:
    words, vocabulary = text.words(texts)
    text_bytes = Ragged.of_bytes(texts)
    lines_per_doc = [
        [line for line in doc.split("\n") if line.strip(text.WHITESPACE)]
        for doc in texts.to_pylist()
    ]
    return [
        words.lengths,
        words.sums(pc.utf8_length(vocabulary).to_numpy()[words.values]),
        text_bytes.sums(_IS_SYMBOL[text_bytes.values]),
        [len(lines) for lines in lines_per_doc],
        [len(lines) - len(set(lines)) for lines in lines_per_doc],
        _count_repeated_words(words),
    ]


def check_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics for the full ``text``, and flags for failing a base rule or any rule.

    ``word_chars`` counts code points in words, ``n_symbols`` characters in ``SYMBOLS``, ``n_lines`` non-blank lines,
    ``n_dup_lines`` non-blank lines that duplicate an earlier one, and ``n_repeat_words`` words that belong to a
    repeated trigram. The flags are ``base_failed`` and ``rule_failed``.
    """
    with_metrics = annotate(
        docs, _compute_metrics, ", ".join(f"{name} BIGINT" for name in _METRIC_COLUMNS)
    )
    return with_metrics.withColumns(
        {"base_failed": rules.base_failed(), "rule_failed": rules.any_failed()}
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Estimate the prior from each host's ``docs`` and ``failures``, by the method of moments.

    The observed variance in failure rates combines sampling noise with true between-host variance. The part not
    explained by sampling noise is the prior's variance.
    """
    sum_exprs = (
        "sum(docs)",
        "sum(failures)",
        "sum(pow(docs, 2))",
        "sum(pow(failures, 2) / docs)",
    )
    num_hosts, num_docs, num_failures, squared_docs, squared_failures = (
        hosts.selectExpr("count(*)", *sum_exprs).first()
    )
    mean = num_failures / num_docs if num_hosts else 0.0
    if num_hosts < 2 or mean in (0, 1):
        return BetaPrior(mean, _STRONGEST_PRIOR)
    chi_squared = (squared_failures - num_docs * mean**2) / (mean * (1 - mean))
    excess = chi_squared - (num_hosts - 1)
    max_excess = num_docs - squared_docs / num_docs - (num_hosts - 1)
    strength = max_excess / excess - 1 if excess > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def evaluate_hosts(
    checked_docs: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Aggregate ``check_rules`` output by ``host``: ``docs``, ``failures``, smoothed failure rate and rejection flag."""
    hosts = (
        checked_docs.select(host, "rule_failed")
        .toDF("host", "failed")
        .where("host IS NOT NULL")
        .groupBy("host")
    )
    hosts = written(
        hosts.agg(F.count("*").alias("docs"), F.count_if("failed").alias("failures"))
    )
    prior = fit_prior(hosts)
    failure_rate = (F.col("failures") + prior.mean * prior.strength) / (
        F.col("docs") + prior.strength
    )
    is_rejected = 1 - failure_rate < rules.min_relative_pass_rate * (1 - prior.mean)
    return hosts.withColumns(
        {"host_failure_rate": failure_rate, "host_rejected": is_rejected}
    )


def evaluate_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``check_rules`` columns, plus ``host_failure_rate``, ``host_rejected`` and ``kept``.

    A document is kept if it passes every rule and its host is not rejected. Texts are scanned twice to avoid
    materializing them. They are shuffled only if the host table is too large to broadcast, in which case skewed
    hosts are salted.

    Null or empty text has no words and fails. Rows with a null host are evaluated on the document rules alone. A value
    exactly at a threshold passes. Duplicate rows each count towards their host's totals, existing output columns are
    overwritten, and empty input produces empty output.
    """
    checked_docs = check_rules(docs.drop(*_DECISION_COLUMNS), rules)
    host_decisions = evaluate_hosts(checked_docs, host, rules).drop("docs", "failures")
    rows = checked_docs.select(
        F.struct("*"), host, F.xxhash64("doc_id", "word_chars")
    ).toDF("row", "host", "salt")
    return lookup_join(
        rows, host_decisions, ["host"], spread_by="salt", how="left"
    ).selectExpr(
        "row.*",
        "host_failure_rate",
        "host_rejected IS TRUE AS host_rejected",
        "NOT row.rule_failed AND host_rejected IS NOT TRUE AS kept",
    )

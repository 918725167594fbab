"""Toxicity scoring of deobfuscated text.

The classifier only sees deobfuscated text. Its features are words and word prefixes, so it also learns stems.
A few insults make a text toxic regardless of its length, so features are binary (a token occurs, a token repeats)
and weights are non-negative: benign text cannot offset toxic content.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm import text
from feedgate.llm.counting import partial_counts
from feedgate.llm.deobfuscation import Deobfuscator, fit_deobfuscator, deobfuscate_text
from feedgate.llm.draws import bounded_sample
from feedgate.llm.jaccard import jaccard_components
from feedgate.llm.ragged import Ragged, distinct, hash64
from feedgate.llm.tasks import annotate, iter_chunks, map_batches
from feedgate.operators.joins import lookup_join
from feedgate.runtime import written

_SHORTEST_STEM, _LONGEST_STEM = 3, 10
# The lowest bit of a feature hash distinguishes a repeated token from its first occurrence.
_REPEAT_FLAG = 1

# Log-likelihood ratio threshold for feature selection. About one feature in ten thousand reaches it by chance.
_MIN_EVIDENCE = 8.0

# L1 penalty, L2 penalty and number of coordinate descent passes.
_SPARSITY, _RIDGE, _SWEEPS = 0.05, 0.1, 40

# Approximate number of (feature, example) pairs held in memory at a time.
_PAIRS_AT_ONCE = 1 << 24


class FeatureVocabulary:
    """An indexed set of feature hashes to look up in texts."""

    def __init__(self, features: np.ndarray):
        self._cues = pd.Index(features)
        self._spellings = pd.Index(distinct(features & ~_REPEAT_FLAG))

    def present(self, texts: pa.Array) -> Ragged:
        """Return the vocabulary indices of the features present in each text."""
        token_hashes = _spellings(texts)
        per_text = [
            *map(
                _cues,
                token_hashes.where(
                    self._spellings.get_indexer(token_hashes.values) >= 0
                ),
            )
        ]
        indices = Ragged.of_lengths(
            self._cues.get_indexer(np.concatenate(per_text)), [*map(len, per_text)]
        )
        return indices.where(indices.values >= 0)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over word and prefix features of deobfuscated text."""

    restorer: Deobfuscator
    cues: FeatureVocabulary
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        feature_indices = self.cues.present(self.restorer.restore(texts))
        return _sigmoid(
            self.bias + feature_indices.sums(self.weights[feature_indices.values])
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _spellings(texts: pa.Array) -> Ragged:
    """Return each text's token hashes: whole words, and proper prefixes within the stem length limits."""
    letters = text.letters(texts)
    runs = text.letter_runs(letters)
    positions = runs.positions
    char_hashes = hash64(positions << 32 | runs.values)
    prefix_sums = np.cumsum(char_hashes) - char_hashes
    is_end = runs.values == 0
    prefix_hashes = (
        prefix_sums - runs.spread(prefix_sums[runs.offsets[:-1]]) + is_end
    ).view(np.int64) << 1
    return letters.holding(prefix_hashes).where(
        is_end | (positions >= _SHORTEST_STEM) & (positions <= _LONGEST_STEM)
    )


def _cues(spellings: np.ndarray) -> np.ndarray:
    """Convert one text's token hashes to distinct features, adding a flagged feature for each repeated token."""
    features = np.sort(spellings)
    features[1:] |= _REPEAT_FLAG * (features[1:] == features[:-1])
    return distinct(features)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 40_000
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on the labelled subset.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Null labels and labels with no matching document are
    ignored, and an id with conflicting labels is treated as toxic. Exact and near duplicates with the same label
    count as one example. The classifier is fitted on a sample of at most ``max_examples`` examples, using every
    feature significantly associated with the toxic class. With no toxic examples, every score is near 0.
    """
    deobfuscator = fit_deobfuscator(docs)
    examples = _sample_examples(docs, labels, deobfuscator, max_examples)
    features, doc_freqs = _select_toxic_features(examples)
    sorted_labels = examples.select("doc_id", "toxic").toArrow().sort_by("doc_id")
    index = _InvertedIndex(
        examples, sorted_labels["doc_id"].to_numpy(), features, doc_freqs
    )
    weights, bias = _fit_weights(index, sorted_labels["toxic"].to_numpy())
    return ToxicityModel(
        deobfuscator,
        FeatureVocabulary(features[weights > 0]),
        weights[weights > 0],
        bias,
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, deobfuscator: Deobfuscator, size: int
) -> DataFrame:
    """Sample ``doc_id``, ``toxic`` and deobfuscated ``text``, keeping the lowest id in each duplicate cluster.

    Deduplication runs before sampling so that duplicates cannot dominate the sample. Each cluster keeps one
    example per label, since adding a single insult to a benign text produces a toxic near duplicate.
    """
    doc_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS toxic"))
    )
    labelled = lookup_join(
        docs.select("doc_id", "text"), doc_labels, ["doc_id"], spread_by="text"
    )
    labelled = written(
        deobfuscate_text(labelled, deobfuscator).selectExpr(
            "doc_id", "restored AS text"
        )
    )
    clusters = (
        jaccard_components(labelled)
        .join(doc_labels, "doc_id")
        .groupBy("component_id", "toxic")
    )
    deduplicated = written(
        clusters.agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic")
    )
    sampled = labelled.join(
        F.broadcast(bounded_sample(deduplicated, "doc_id", size)), "doc_id"
    )
    return written(sampled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")))


def _select_toxic_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return features significantly associated with toxicity, strongest first, and their document frequencies."""
    prior = examples.selectExpr("(count_if(toxic) + 1) / (count(*) + 2)").first()[0]
    counts = partial_counts(
        examples,
        lambda texts: np.concatenate([*map(_cues, _spellings(texts))]),
        F.col("toxic"),
    )
    counts = counts.groupBy("key").agg(
        F.expr("sum(count * group) AS toxic"), F.expr("sum(count) AS texts")
    )
    toxic = F.col("toxic")
    benign = F.col("texts") - F.col("toxic")
    rate = toxic / F.col("texts")
    llr = toxic * F.log(rate / prior) + F.when(
        benign > 0, benign * F.log((1 - rate) / (1 - prior))
    ).otherwise(0)
    selected = counts.where((toxic > 1) & (rate > prior) & (llr > _MIN_EVIDENCE))
    table = selected.select("key", "texts", llr.alias("evidence")).toArrow()
    table = table.sort_by([("evidence", "descending"), ("key", "ascending")])
    return table["key"].to_numpy(), table["texts"].to_numpy()


class _InvertedIndex:
    """Posting lists in feature order: the indices into the sorted ``ids`` of the examples with each feature.

    The lists are stored in a table as packed binary. If they span multiple blocks, each pass rereads them one
    block at a time.
    """

    def __init__(
        self,
        examples: DataFrame,
        ids: np.ndarray,
        features: np.ndarray,
        doc_freqs: np.ndarray,
    ):
        broadcast_lookups = examples.sparkSession.sparkContext.broadcast(
            (FeatureVocabulary(features), ids)
        )
        self._count = len(features)
        self._kind = dtype = np.min_scalar_type(len(ids))

        def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            vocabulary, sorted_ids = broadcast_lookups.value
            for batch in filter(len, batches):
                matches = [*map(vocabulary.present, iter_chunks(batch["text"]))]
                feature_indices = np.concatenate([chunk.values for chunk in matches])
                rows = np.searchsorted(sorted_ids, batch["doc_id"].to_numpy()).astype(
                    dtype
                )
                rows = rows.repeat(
                    np.concatenate([chunk.lengths for chunk in matches])
                )[np.argsort(feature_indices)]
                unique_features, lengths = np.unique(
                    feature_indices, return_counts=True
                )
                yield unique_features, [
                    postings.tobytes() for postings in Ragged.of_lengths(rows, lengths)
                ]

        partial_postings = map_batches(
            examples.select("doc_id", "text"),
            build_postings,
            "cue BIGINT, places BINARY",
        )
        concat_postings = F.expr(
            "aggregate(collect_list(places), X'', (all, more) -> concat(all, more)) AS places"
        )
        self._table = written(partial_postings.groupBy("cue").agg(concat_postings))
        block_starts = np.flatnonzero(
            np.diff(np.cumsum(doc_freqs) // _PAIRS_AT_ONCE, prepend=-1)
        )
        self._blocks = [*pairwise([*block_starts.tolist(), len(features)])]
        self._whole = self._read(0, len(features)) if len(self._blocks) == 1 else None

    def __len__(self) -> int:
        return self._count

    def __iter__(self) -> Iterator[np.ndarray]:
        for start, end in self._blocks:
            yield from self._whole or self._read(start, end)

    def _read(self, start: int, end: int) -> list[np.ndarray]:
        block = self._table.where(F.col("cue").between(start, end - 1)).toArrow()
        postings = [
            np.sort(np.frombuffer(packed.as_buffer(), self._kind))
            for packed in block["places"]
        ]
        return [postings[row] for row in np.argsort(block["cue"].to_numpy())]


def _fit_weights(
    index: _InvertedIndex, is_toxic: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit elastic-net logistic regression by coordinate descent. ``index`` lists the examples with each feature."""
    weights = np.zeros(len(index))
    bias = float(np.log((is_toxic.sum() + 0.01) / ((~is_toxic).sum() + 1)))
    logits = np.full(len(is_toxic), bias)

    def newton_step(rows: np.ndarray | slice, penalty: float) -> float:
        predicted = _sigmoid(logits[rows])
        gradient = (predicted - is_toxic[rows]).sum() + penalty
        hessian = predicted @ (1 - predicted) + _RIDGE
        return min(max(-gradient / hessian, -1.0), 1.0)

    for _ in range(_SWEEPS):
        for feature, rows in enumerate(index):
            step = max(
                newton_step(rows, _SPARSITY + _RIDGE * weights[feature]),
                -weights[feature],
            )
            weights[feature] += step
            logits[rows] += step
        step = newton_step(slice(None), 0.0)
        bias += step
        logits += step
    return weights, bias


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, computed only from the full deobfuscated ``text``, without a shuffle.

    A text with no matching features, such as a null or empty one, gets the model's minimum score. Duplicate rows
    get equal scores, an existing ``score`` column is replaced, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs, lambda texts: [broadcast_model.value.score(texts)], "score DOUBLE"
    )

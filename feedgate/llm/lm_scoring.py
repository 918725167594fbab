"""Score texts with prediction by partial matching (PPM) and a word unigram baseline.

The model is a trie of byte contexts, each with counts of the bytes that followed it in the training texts. A byte
is predicted from its longest context. If it was never seen there, the model escapes to the next shorter context and
excludes the bytes seen in the longer one. The escape count is the number of distinct non-excluded bytes (method C).

The trie is unpruned and stays distributed, as an edge table and a node table. Since the model is fixed before
scoring, a byte's code length depends only on its *window*, the n-gram of the byte and its longest context. Each
distinct n-gram is therefore looked up in the trie once, and a text's score is the sum over its n-grams.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm import text
from feedgate.llm.counting import Lookup, partial_counts, sum_lookups
from feedgate.llm.ragged import Ragged
from feedgate.operators.joins import salted_join
from feedgate.runtime import get_target_parallelism, written

# UTF-8 never contains byte 255, so each symbol is its byte value plus one, and 0 marks the start and end of a text.
_SYMBOLS = 256
# An n-gram and the leading bit that encodes its length must fit in 64 bits.
MAX_ORDER = 6


def score_documents(
    docs: DataFrame, *, train: Column | None = None, order: int = 4
) -> DataFrame:
    """Score each full ``text``, with A-Z lowercased, using models trained on all rows where ``train`` is true.

    Returns each row's ``doc_id`` and:

    * ``score``, the log10 probability of the bytes and end marker under PPM with contexts of up to ``order`` bytes,
      and ``bits_per_byte``, the corresponding average code length per symbol;
    * ``base_score``, the log10 probability of the words and end marker under a unigram model with add-one smoothing.
      ``n_tokens`` counts these tokens, ``n_known`` counts those seen in training, and ``train_tokens`` is the total
      number of training tokens. Words are compared as 64-bit hashes.

    A null text is treated as empty, so only its end marker is scored. Duplicate rows each count toward training and
    get identical scores; ids may be null or non-unique. With no training data, all symbols are equally likely. Other
    columns are ignored, and empty input gives an empty result.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    docs = docs.select(
        "doc_id",
        "text",
        (F.lit(True) if train is None else train.eqNullSafe(True)).alias("train"),
    )

    def extract_ngrams(texts: pa.Array) -> Ragged:
        text_bytes = Ragged.of_bytes(pc.ascii_lower(texts))
        symbols = Ragged.of_lengths(
            np.insert(text_bytes.values + 1, text_bytes.offsets[1:], 0),
            text_bytes.lengths + 1,
        )
        return symbols.windows(order + 1, _SYMBOLS)

    ngram_counts = partial_counts(
        docs, lambda texts: extract_ngrams(texts).values, F.col("train")
    ).groupBy("key")
    ngram_counts = written(
        ngram_counts.agg(
            F.expr("sum(count) AS count"), F.expr("sum(count * group) AS learned")
        )
    )
    word_counts = partial_counts(
        docs.where("train"), lambda texts: text.word_hashes(texts).values
    )
    word_counts = written(word_counts.groupBy("key").agg(F.sum("count").alias("count")))
    lookups = {
        "windows": Lookup(
            extract_ngrams, written(_compute_log_probs(ngram_counts, order))
        ),
        "words": Lookup(
            text.word_hashes,
            word_counts.withColumn("value", F.log10(F.col("count") + 1)),
        ),
    }

    n_train_docs = docs.where("train").count()
    n_distinct_words, n_words = word_counts.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    n_train_tokens = n_words + n_train_docs
    vocab_size = n_distinct_words + (n_train_docs > 0)
    n_tokens = F.col("words.keys") + 1
    return sum_lookups(docs, lookups).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("words.found") + int(n_train_docs > 0)).alias("n_known"),
        F.lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("words.value")
            + math.log10(n_train_docs + 1)
            - n_tokens * math.log10(n_train_tokens + vocab_size + 1)
        ).alias("base_score"),
        F.col("windows.value").alias("score"),
        (-F.col("windows.value") * math.log2(10) / F.col("windows.keys")).alias(
            "bits_per_byte"
        ),
    )


def _expand_contexts(ngram_counts: DataFrame, min_depth: str, order: int) -> DataFrame:
    """Explode each n-gram over depths ``min_depth`` to ``order``, adding its ``symbol`` and its context's ``node``.

    A node id is the context's bytes prefixed with a 1 bit. Its ``parent`` drops the earliest byte.
    """

    def build_node_expr(depth: str) -> str:
        return f"shiftleft(1L, 8 * ({depth})) + pmod(shiftright(key, 8), shiftleft(1L, 8 * ({depth})))"

    return ngram_counts.selectExpr(
        "*", f"explode(sequence({min_depth}, {order})) AS depth"
    ).selectExpr(
        "*",
        "key & 255 AS symbol",
        f"{build_node_expr('depth')} AS node",
        f"IF(depth > 0, {build_node_expr('depth - 1')}, 0) AS parent",
    )


def _build_trie(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Return one row per ``node``, with a ``followers`` map of next-symbol counts and their ``total``.

    Every symbol that follows a node also follows its parent. ``excluded`` is their total count in the parent.
    """
    edges = _expand_contexts(ngram_counts.where("learned > 0"), "0", order).groupBy(
        "node", "parent", "symbol"
    )
    edges = written(edges.agg(F.sum("learned").alias("seen")))
    parent_counts = edges.selectExpr("node AS parent", "symbol", "seen AS in_parent")
    return (
        edges.join(parent_counts, ["parent", "symbol"], "left")
        .groupBy("node")
        .agg(
            F.expr("map_from_entries(collect_list((symbol, seen))) AS followers"),
            F.expr("sum(seen) AS total"),
            F.expr("sum(in_parent) AS excluded"),
        )
    )


def _compute_log_probs(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Return ``key``, ``count`` and ``value``, the log10 probability of each n-gram's last symbol given its context."""
    spark = ngram_counts.sparkSession
    # An n-gram seen in training resolves in its longest context. Unseen ones may back off to the root, so salt the
    # root and its children to avoid join skew.
    contexts = _expand_contexts(ngram_counts, f"IF(learned > 0, {order}, 0)", order)
    salt_buckets = f"IF(id = 1, {get_target_parallelism(spark)}, {math.isqrt(get_target_parallelism(spark))})"
    hot_keys = spark.range(2 * _SYMBOLS).selectExpr(
        "xxhash64(id) AS _hash", f"{salt_buckets} AS _parts"
    )
    contexts = salted_join(
        contexts,
        _build_trie(ngram_counts, order),
        ["node"],
        spread_by="key",
        how="left",
        hot=hot_keys,
    ).selectExpr(
        "key",
        "count",
        "depth",
        "try_element_at(followers, symbol) AS seen",
        "IF(followers IS NULL, 0, size(followers)) AS kinds",
        "coalesce(total, 0) AS total",
        "coalesce(excluded, 0) AS excluded",
    )
    backoff_window = Window.partitionBy("key").orderBy(F.desc("depth"))
    backoff_steps = contexts.withColumns(
        {
            "settled": F.lag("seen").over(backoff_window).isNotNull(),
            "escapes": F.col("kinds") - F.lag("kinds", default=0).over(backoff_window),
            "on_offer": F.col("total")
            - F.lag("excluded", default=0).over(backoff_window),
        }
    )
    context_log_prob = (
        "IF(escapes = 0, 0, log10(coalesce(seen, escapes) / (on_offer + escapes)))"
    )
    unseen_log_prob = f"IF(depth = 0 AND seen IS NULL, -log10({_SYMBOLS} - kinds), 0)"
    return (
        backoff_steps.where("NOT settled")
        .groupBy("key", "count")
        .agg(F.expr(f"sum({context_log_prob} + {unseen_log_prob}) AS value"))
    )

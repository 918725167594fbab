"""Jobs that run each operator with its production settings on a folder of Parquet tables.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has ``doc_id`` and ``toxic``; and
``embeddings`` has ``vec_id`` and ``embedding``. Jobs that train a model hold out one fold of the documents and flag it
as ``held_out``, so that accuracy can be evaluated from the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm import bpe, mixing, pivot_search
from feedgate.llm.draws import in_fold
from feedgate.llm.jaccard import jaccard_components
from feedgate.llm.language_id import fit_language_filters, identify_language
from feedgate.llm.lm_scoring import score_documents
from feedgate.llm.quality import evaluate_quality
from feedgate.llm.sharding import assign_shards
from feedgate.llm.token_counts import count_tokens
from feedgate.llm.toxicity import fit_toxicity_model, score_toxicity
from feedgate.llm.vocabulary import Vocabulary
from feedgate.sources.snapshot import Snapshot

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3
SHARDS, RECORD_HEADER_BYTES = 40, 16
NEIGHBOURS, QUERY_EVERY = 5, 50

# The training mixture samples half of the tokens. It flattens the source distribution most, and topics least.
MIXTURE = {
    "source": mixing.TemperatureWeights(0.5),
    "lang": mixing.TemperatureWeights(0.7),
    "topic": mixing.TemperatureWeights(0.9),
}
MIXTURE_TOKEN_SHARE = 0.5

# Documents have no topic column, so topics are assigned by keyword matching.
TOPIC_KEYWORDS = {
    "legal": ("License", "Copyright", "rights reserved"),
    "technical": ("=", "{", "://"),
    "contact": ("@",),
}


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table("documents")


def _utf8() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the documents."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(2, 4)
    predictions = identify_language(docs, fit_language_filters(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.9."""
    return jaccard_components(_read_documents(spark, folder), width=3, threshold=0.9)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    with_counts = count_tokens(
        _read_documents(spark, folder), Vocabulary.load(TOKENIZER)
    )
    n_bytes = F.length(_utf8()).cast("bigint")
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return with_counts.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with PPM and unigram language models, training on six sevenths of the documents."""
    held_out = in_fold(2, 7)
    scores = score_documents(_read_documents(spark, folder), train=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of shards balanced by row count, with each document's shard, slot, stored size and checksum."""
    size = F.length(_utf8()).cast("bigint") + RECORD_HEADER_BYTES
    records = _read_documents(spark, folder).select(
        "doc_id", "source", size.alias("size"), F.crc32(_utf8()).alias("crc")
    )
    return assign_shards(records, SHARDS).selectExpr(
        "doc_id",
        "size",
        "crc AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, training on the labels for three quarters of the documents."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(2, 4)
    model = fit_toxicity_model(
        docs, Snapshot(spark, folder).table("labels").where(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth vector."""
    vectors = pivot_search.quantize(Snapshot(spark, folder).table("embeddings"))
    queries = vectors.where(F.col("vec_id") % QUERY_EVERY == 0)
    return pivot_search.top_k(pivot_search.build_index(vectors), queries, NEIGHBOURS)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and filtering decisions, using ``source`` as the host."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    decision_cols = (
        "base_failed",
        "kept",
        "rule_failed",
        "host_failure_rate",
        "host_rejected",
    )
    return evaluate_quality(_read_documents(spark, folder)).select(
        "doc_id", *metric_cols, *decision_cols
    )


def bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Compute SHA-256 digests of each document's token ids and decoded text, for comparison across runs and tools."""
    encoded = bpe.encode(
        _read_documents(spark, folder), Vocabulary.load(TOKENIZER), with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's training mixture probability and ``sampled`` flag, using words as a proxy for tokens."""
    mixed = mixing.mix(
        mixing.add_topic_and_token_count(
            _read_documents(spark, folder), TOPIC_KEYWORDS
        ),
        MIXTURE,
        MIXTURE_TOKEN_SHARE,
    )
    return mixed.select("doc_id", *MIXTURE, "n_tokens", "probability", "sampled")

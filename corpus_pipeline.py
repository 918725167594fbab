"""Pipeline from raw documents to training tokens: quality and toxicity filters, deduplication, mixing and encoding.

Each stage takes a SparkSession, the output of the previous stage, and the table directory. Every stage except the
last preserves its input columns, regardless of their names. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm import bpe, jaccard, mixing, queries
from feedgate.llm.quality import evaluate_quality
from feedgate.llm.toxicity import fit_toxicity_model, score_toxicity
from feedgate.llm.vocabulary import Vocabulary
from feedgate.runtime import written
from feedgate.sources.snapshot import Snapshot


def _pack_original_row(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` and pack the full row into an ``original`` struct so operators cannot overwrite it."""
    return docs.select(*required_cols, F.struct("*").alias("original"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail.

    Null and empty texts fail the rules. Duplicates are not removed.
    """
    return (
        evaluate_quality(_pack_original_row(docs, "doc_id", "text", "source"))
        .where("kept")
        .select("original.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the ``documents`` and ``labels`` tables.

    Training includes labelled documents that an earlier stage dropped. Null and empty texts get the lowest
    score, and duplicates are kept or dropped together. Nothing is dropped if there are no labels.
    """
    snapshot = Snapshot(spark, sf_dir)
    model = fit_toxicity_model(snapshot.table("documents"), snapshot.table("labels"))
    scored_df = score_toxicity(_pack_original_row(docs, "text"), model)
    return scored_df.where(F.col("score") < queries.TOXICITY_THRESHOLD).select(
        "original.*"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingles, Jaccard threshold 0.8), keeping the lowest ID in each cluster.

    Identical rows are deduplicated. Rows with no words or no ID are not clustered and are always kept.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture.

    A null source or language forms its own group. Duplicates are kept or dropped together.
    """
    annotated_df = mixing.add_topic_and_token_count(
        _pack_original_row(docs, "doc_id", "text", "source", "lang"),
        queries.TOPIC_KEYWORDS,
    )
    return (
        mixing.mix(annotated_df, queries.MIXTURE, queries.MIXTURE_TOKEN_SHARE)
        .where("sampled")
        .select("original.*")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``token_ids`` and ``decoded``. Null or empty text yields no tokens."""
    return bpe.encode(docs, Vocabulary.load(queries.TOKENIZER), with_decoded=True).drop(
        "text"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results in the shared directory."""
    docs = Snapshot(spark, sf_dir).table("documents")
    *filters, (_, encode) = STAGES
    for _, stage in filters:
        docs = written(stage(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir)

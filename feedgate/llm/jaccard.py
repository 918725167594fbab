"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated into one shingle set with a size, a hashed bitmap and a prefix of its rarest
   shingles.
2. Sets in the same size band that share a prefix shingle are grouped into a *tile*. Every matching pair shares a tile.
3. Tiles are split into blocks of bounded size. Within a block, bitmap popcounts give an upper bound on each overlap.
   Only sets that pass this filter are joined to their texts and intersected exactly, as sorted arrays. Each block
   emits only the few edges needed to connect its matches, and connected components are computed from these edges.
4. Oversized tiles are processed first, each block independently, which connects most of every large cluster.
5. The blocks of every tile are then compared pairwise, skipping pairs within the tile's largest component so far.

The cost of a large near-duplicate cluster is therefore linear in its size. Only sets that share a tile but remain
unconnected need an all-pairs comparison, which uses their bitmaps and is distributed across many tasks.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.counting import collect_most_frequent, partial_counts
from feedgate.llm.shingles import Similarity
from feedgate.llm.tasks import annotate, map_groups
from feedgate.operators.chains import connected_components
from feedgate.operators.joins import (
    adaptive_left_join,
    prefilter_by_key_hash,
    salted_join,
)
from feedgate.runtime import written

# Expected load per block, in shingles, for standalone and paired blocks. A member's load is its shingle count plus
# a fixed overhead, which bounds both the row count and the byte size of a block.
BLOCK_LOAD = 1 << 15
PAIRED_BLOCK_LOAD = 1 << 20
_MEMBER_LOAD = 1 << 10

# Skew handling: the number of sets per salt bucket of a prefix shingle, and the maximum number of shingles to salt.
_SETS_PER_PART, _HOT_SHINGLES = 100_000, 100_000


def jaccard_components(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Each text is represented by its distinct shingles of ``width`` words, with A-Z lowercased, compared as 64-bit
    hashes. A shorter text is a single shingle. Texts match if their similarity is at least ``threshold``. Texts that
    are null or have no words never match, and long texts are not truncated.

    Duplicate rows get identical results. Rows with a null id are excluded from matching and get a null component.
    Each text is identified by the minimum id among its rows, so different texts identified by the same id are
    connected. Other columns are ignored, and empty input gives an empty result.
    """
    join = _SimilarityJoin(docs, width, threshold)
    return join.per_row(
        _with_component_labels(join.sets, join.components())
    ).withColumnRenamed("class_id", "component_id")


def jaccard_links(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return the edges between classes of identical texts that define ``jaccard_components``, and the class members.

    An edge has class ids ``a`` < ``b`` and their ``similarity``. A member has ``doc_id``, ``n_shingles`` and
    ``class_id``, the minimum id with the same text. A cluster of n near-duplicates can have n * (n - 1) / 2 edges, so
    prefer ``jaccard_components`` unless every pair is needed.
    """
    join = _SimilarityJoin(docs, width, threshold)
    members = _init_components(join.tiles())
    candidates = join.suspects(_assign_block_pairs(members, members.count()))
    edges = map_groups(
        candidates,
        "block",
        join.similarity.links,
        "a BIGINT, b BIGINT, similarity DOUBLE",
    )
    return edges.distinct(), join.per_row(_init_components(join.sets))


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each component of ``jaccard_components``, preserving all columns.

    If several rows share that id, keep the one whose text sorts first. Rows with a null id are always kept.
    """
    components = jaccard_components(docs, width=width, threshold=threshold)
    canonical_ids = components.where("doc_id = component_id").select("doc_id")
    canonical_docs = docs.select(
        F.col("doc_id").cast("bigint"), F.struct("*").alias("row")
    ).join(canonical_ids, "doc_id", "left_semi")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        canonical_docs.withColumn("place", row_number)
        .where("place = 1")
        .select("row.*")
        .union(docs.where("doc_id IS NULL"))
    )


class _SimilarityJoin:
    """Stages of the Jaccard self-join.

    ``sets`` has one row per distinct text: ``digest``, minimum ``doc_id``, ``n_shingles``, ``bitmap`` and ``prefix``.
    """

    def __init__(self, docs: DataFrame, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self.similarity = Similarity(
            width, Fraction(threshold).limit_denominator(1_000_000)
        )
        digest = "unhex(sha2(coalesce(text, ''), 256))"
        self._texts = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "text", f"{digest} AS digest"
        )
        self.sets = written(_build_signatures(self._texts, self.similarity))

    def tiles(self) -> DataFrame:
        """Return one row per tile member, with ``tile``, ``doc_id`` and ``n_shingles``.

        A pair is compared in the size band of its smaller set, so each set is replicated to every band from its own
        down to that of its smallest possible match.
        """
        threshold = float(self.similarity.threshold)
        band_width = max(-2 * math.log(threshold), 0.1)
        min_match_size = F.greatest(F.floor(F.col("n_shingles") * threshold), F.lit(1))
        bands = F.sequence(
            F.floor(F.log(min_match_size) / band_width),
            F.floor(F.log("n_shingles") / band_width),
        )
        with_sizes = _find_prefix_leaders(self.sets).join(
            self.sets.select("doc_id", "n_shingles"), "doc_id"
        )
        with_bands = with_sizes.withColumn("band", F.explode(bands))
        return written(
            with_bands.select(
                F.xxhash64("leader", "band").alias("tile"), "doc_id", "n_shingles"
            )
        )

    def components(self) -> DataFrame:
        """Return ``id`` and ``least``, the component's minimum id, for every set where the two differ."""
        members = self.tiles()
        n_members = members.count()
        labels = self._connected(
            _assign_oversized_tile_blocks(_init_components(members), n_members)
        )
        merges = self._connected(
            _assign_block_pairs(
                written(_with_component_labels(members, labels)), n_members
            )
        )
        merged_labels = adaptive_left_join(
            labels,
            merges.toDF("least", "merged"),
            ["least"],
            spread_by="id",
            at_most=n_members,
        )
        return merged_labels.selectExpr("id", "coalesce(merged, least) AS least").union(
            merges
        )

    def _connected(self, blocks: DataFrame) -> DataFrame:
        return connected_components(
            map_groups(
                self.suspects(blocks),
                "block",
                self.similarity.verify,
                "a BIGINT, b BIGINT",
            )
        )

    def suspects(self, blocks: DataFrame) -> DataFrame:
        """Return the candidates that pass the bitmap filter, with their texts, in blocks of potential matches."""
        signatures = self.sets.select("doc_id", "n_shingles", "bitmap")
        members = blocks.select("block", "doc_id", "component").join(
            signatures, "doc_id"
        )
        schema = "members ARRAY<STRUCT<doc_id BIGINT, component BIGINT>>"
        candidate_groups = map_groups(
            members, "block", self.similarity.screen, schema
        ).distinct()
        candidates = written(
            candidate_groups.select(
                F.xxhash64("members").alias("block"), F.inline("members")
            )
        )
        texts = prefilter_by_key_hash(
            self._texts.select("doc_id", "text"),
            candidates,
            ["doc_id"],
            candidates.count(),
        )
        return candidates.join(
            texts.join(candidates, "doc_id", "left_semi").distinct(), "doc_id"
        )

    def per_row(self, labelled_sets: DataFrame) -> DataFrame:
        """Join each input row to its shingle count and its component, returned as ``class_id``.

        Rows with no words or a null id use their own ``doc_id`` as ``class_id``.
        """
        doc_digests = written(self._texts.drop("text"))
        digest_labels = labelled_sets.select("digest", "n_shingles", "component")
        return adaptive_left_join(
            doc_digests,
            digest_labels,
            ["digest"],
            spread_by="doc_id",
            at_most=doc_digests.count(),
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "IF(n_shingles = 0 OR doc_id IS NULL, doc_id, component) AS class_id",
        )


def _build_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    shingle_counts = written(
        partial_counts(texts, similarity.repeated_keys)
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    broadcast_frequencies = texts.sparkSession.sparkContext.broadcast(
        collect_most_frequent(shingle_counts, F.floor(F.log2("count")))
    )
    schema = "n_shingles BIGINT, bitmap BINARY, prefix ARRAY<BIGINT>"
    signatures = annotate(
        texts, lambda batch: similarity.sign(batch, broadcast_frequencies.value), schema
    )
    signature_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "bitmap", "prefix")
    )
    return signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *signature_aggs
    )


def _find_prefix_leaders(sets: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the ``leader`` (minimum id) of every prefix shingle it shares with another document.

    Near-duplicates share most of their prefixes, so grouping by leader compares them only a few times instead of
    once per shingle.
    """
    postings = sets.where("doc_id IS NOT NULL").select(
        "doc_id", F.explode("prefix").alias("shingle")
    )
    leaders = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("sets")
    )
    leaders = written(leaders.where("sets > 1"))
    skewed_shingles = (
        leaders.where(F.col("sets") > _SETS_PER_PART)
        .orderBy(F.desc("sets"))
        .limit(_HOT_SHINGLES)
    )
    hot_keys = skewed_shingles.selectExpr(
        "xxhash64(shingle) AS _hash", f"int(ceil(sets / {_SETS_PER_PART})) AS _parts"
    )
    with_leaders = salted_join(
        postings, leaders.drop("sets"), ["shingle"], spread_by="doc_id", hot=hot_keys
    )
    return with_leaders.select("leader", "doc_id").distinct()


def _load() -> Column:
    return F.sum(F.col("n_shingles") + _MEMBER_LOAD)


def _init_components(sets: DataFrame) -> DataFrame:
    return sets.withColumn("component", F.col("doc_id"))


def _with_component_labels(sets: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = sets.join(labels.toDF("doc_id", "component"), "doc_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _assign_oversized_tile_blocks(members: DataFrame, at_most: int) -> DataFrame:
    """Hash-partition oversized tiles into blocks, twice with different salts so that matches connect across blocks."""
    block_counts = written(
        members.groupBy("tile")
        .agg(F.ceil(_load() / BLOCK_LOAD).alias("blocks"))
        .where("blocks > 1")
    )
    oversized = adaptive_left_join(
        members, block_counts, ["tile"], spread_by="doc_id", at_most=at_most
    ).where("blocks > 1")
    block_id = F.expr(
        "xxhash64(tile, deal, pmod(xxhash64(tile, deal, doc_id), blocks))"
    )
    return oversized.selectExpr("*", "explode(array(1, 2)) AS deal").withColumn(
        "block", block_id
    )


def _assign_block_pairs(members: DataFrame, at_most: int) -> DataFrame:
    """Assign each tile's members to block pairs for comparison, skipping pairs within its largest component."""
    component_loads = members.groupBy("tile", "component").agg(_load().alias("load"))
    tile_plans = component_loads.groupBy("tile").agg(
        F.max_by("component", "load").alias("main"),
        F.ceil(F.max("load") / PAIRED_BLOCK_LOAD).alias("inside"),
        F.ceil((F.sum("load") - F.max("load")) / PAIRED_BLOCK_LOAD).alias("outside"),
    )
    tile_plans = written(tile_plans.where("outside > 0"))
    with_plans = adaptive_left_join(
        members, tile_plans, ["tile"], spread_by="doc_id", at_most=at_most
    ).where("outside > 0")
    paired = with_plans.selectExpr(
        "*",
        "IF(component = main, outside + pmod(xxhash64(doc_id), inside), pmod(xxhash64(doc_id), outside)) AS own",
        "explode(sequence(0, IF(component = main, outside, outside + inside) - 1)) AS partner",
    )
    pair_id = F.xxhash64(
        "tile", F.least("own", "partner"), F.greatest("own", "partner")
    )
    return paired.where("own != partner").withColumn("block", pair_id)

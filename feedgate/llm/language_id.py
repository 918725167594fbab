"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are packed together,
one bit per language in every slot, so the AND of an n-gram's slots is a bitmask of all languages that contain it.
A text is assigned the language with the highest hit rate after correcting for each filter's false positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm import text
from feedgate.llm.counting import partial_counts
from feedgate.llm.ragged import GOLDEN_RATIO_64, Ragged, hash64
from feedgate.llm.tasks import annotate, map_batches

UNDETERMINED = "und"

# With these limits the filters take 4 MB for every eight languages, and 128 MB at most.
MAX_LANGUAGES = 256
SLOT_BITS = 22

_NGRAM_SIZES = (1, 3, 5)
_NUM_HASHES = 2


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, with the most common language first.

    Bit ``n % 8`` of ``slices[n // 8, slot]`` belongs to ``languages[n]``.
    """

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its n-gram hit rate, corrected for false positives."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        letters = text.letters(texts)
        hits = sum(self._hits(letters.windows(width)) for width in _NGRAM_SIZES)
        hit_rates = hits / np.maximum(len(_NGRAM_SIZES) * letters.lengths, 1)[:, None]
        scores = (hit_rates - self.false_positive_rates) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )
        scores = scores.clip(0, 1)
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return np.where(letters.lengths > 0, predictions, UNDETERMINED), scores.max(
            axis=1
        )

    def _hits(self, ngrams: Ragged) -> np.ndarray:
        """Count Bloom filter hits per text and language."""
        slot_bits = self.slices.shape[1].bit_length() - 1
        masks = np.bitwise_and.reduce(
            [
                self.slices.take(slots, axis=1)
                for slots in _hash_slots(ngrams.values, slot_bits)
            ]
        )
        return np.column_stack(
            [
                ngrams.sums(_bits(masks, lang_index))
                for lang_index in range(len(self.languages))
            ]
        )


def _bits(slices: np.ndarray, lang_index: int) -> np.ndarray:
    return slices[lang_index // 8] >> lang_index % 8 & 1


def _hash_slots(ngrams: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
    hashes = hash64(ngrams)
    for _ in range(_NUM_HASHES):
        yield (hashes >> np.uint64(64 - slot_bits)).view(np.int64)
        hashes *= np.uint64(GOLDEN_RATIO_64)


def _char_ngrams(texts: pa.Array) -> np.ndarray:
    letters = text.letters(texts)
    return np.concatenate([letters.windows(width).values for width in _NGRAM_SIZES])


def fit_language_filters(
    docs: DataFrame, *, min_relative_rate: float = 0.2, slot_bits: int = SLOT_BITS
) -> LanguageFilters:
    """Fit the filters on the ``text`` of every row with a non-null ``lang``.

    In a large corpus, every language includes quotations from the others. An n-gram is therefore added to a
    language's filter only if its rate there is at least ``min_relative_rate`` times its highest rate in any language.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.where("lang IS NOT NULL").select(
        "text", F.col("lang").cast("string")
    )
    lang_sizes = labelled.groupBy("lang").agg(
        F.expr("greatest(sum(octet_length(text)), 1) AS size")
    )
    lang_sizes = (
        lang_sizes.orderBy(F.desc("size"), "lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [row.lang for row in lang_sizes]
    slices = np.zeros((-(-len(languages) // 8), 1 << slot_bits), np.uint8)
    if languages:
        counts = partial_counts(
            labelled,
            _char_ngrams,
            F.array_position(F.lit(languages), F.col("lang")) - 1,
        )
        rate = (
            F.sum("count")
            / F.lit([float(row.size) for row in lang_sizes])[F.col("group")]
        )
        rates = counts.groupBy("key", "group").agg(rate.alias("rate"))
        by_ngram = rates.groupBy("key").agg(
            F.max("rate").alias("top"), F.expr("collect_list((group, rate)) AS uses")
        )
        meets_min_rate = F.col("rate") >= min_relative_rate * F.col("top")
        lang_ngrams = by_ngram.select("key", "top", F.inline("uses")).where(
            meets_min_rate
        )
        for page, content in _build_filter_pages(lang_ngrams, slot_bits).collect():
            slices.reshape(-1, len(content))[page] = np.frombuffer(content, np.uint8)
    fill_ratios = np.array(
        [_bits(slices, lang_index).mean() for lang_index in range(len(languages))]
    )
    return LanguageFilters(languages, slices, fill_ratios**_NUM_HASHES)


def _build_filter_pages(lang_ngrams: DataFrame, slot_bits: int) -> DataFrame:
    """Set the bits for each n-gram (``key``) and language (``group``), and return the slices as numbered pages."""
    page_bytes = 1 << min(slot_bits, 12)

    def compute_bit_addresses(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            lang_indices = batch["group"].to_numpy().astype(np.int64)
            for slots in _hash_slots(batch["key"].to_numpy(), slot_bits):
                yield *np.divmod(
                    (lang_indices // 8 << slot_bits) + slots, page_bytes
                ), 1 << lang_indices % 8

    def build_page(bits: pa.Table) -> pa.Table:
        content = np.zeros(page_bytes, np.uint8)
        np.bitwise_or.at(
            content, bits["place"].to_numpy(), bits["bit"].to_numpy().astype(np.uint8)
        )
        return pa.table({"page": bits["page"][:1], "content": [content.tobytes()]})

    bits = map_batches(
        lang_ngrams.select("key", "group"),
        compute_bit_addresses,
        "page INT, place INT, bit INT",
    ).distinct()
    return bits.groupBy("page").applyInArrow(build_page, "page INT, content BINARY")


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, computed from the full ``text`` alone and without a shuffle.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if no language was fitted. Ties
    go to the language with the most training text. Duplicate rows get identical results, existing columns with the
    output names are overwritten, and empty input gives an empty result.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    return annotate(
        docs,
        lambda texts: broadcast_filters.value.identify(texts),
        "lang_pred STRING, score DOUBLE",
    )

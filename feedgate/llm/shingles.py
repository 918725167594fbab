"""Executor-side logic for the Jaccard join: compute text signatures and compare the members of a block."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from feedgate.llm import text
from feedgate.llm.counting import KeyTable
from feedgate.llm.ragged import GOLDEN_RATIO_64, Ragged, distinct

# A sort key packs a shingle's frequency score (commonness) above the leading bits of its hash.
_HASH_BITS, _MAX_COMMONNESS = 52, 2047
# Shingles known to repeat sort after those that merely consist of frequent words.
_REPEAT_WEIGHT = 64
_MIN_BITMAP_BITS = 256


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``."""

    width: int
    threshold: Fraction

    def shingles(self, words: Ragged, radix: int = GOLDEN_RATIO_64) -> Ragged:
        """Hash each sliding window of words, or sum it if ``radix`` is 1. A text shorter than a window yields one."""
        is_complete = words.positions >= words.spread(
            np.minimum(words.lengths, self.width) - 1
        )
        return words.windows(self.width, radix).where(is_complete)

    def suffices(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )

    def repeated_keys(self, texts: pa.Array) -> np.ndarray:
        """Return every occurrence of the word and shingle hashes that appear more than once in ``texts``."""
        words = text.word_hashes(texts)
        keys = np.concatenate([words.values, *map(distinct, self.shingles(words))])
        return keys[pd.Index(keys).duplicated(keep=False)]

    def sign(
        self, texts: pa.Array, freqs: KeyTable
    ) -> tuple[list[int], list[bytes], list[np.ndarray]]:
        """Compute each text's signature: its shingle set size, bitmap and prefix.

        The prefix contains the set's rarest shingles, one more than it can lose and still match. All sets use the
        same ordering, so the prefixes of two matching sets always overlap, however approximate ``freqs`` is.
        """
        words = text.word_hashes(texts)
        shingles = self.shingles(words)
        word_scores = self.shingles(
            words.holding(freqs.at(freqs.find(words.values))), radix=1
        ).values
        ranks = np.minimum(
            word_scores + _REPEAT_WEIGHT * freqs.at(freqs.find(shingles.values)),
            _MAX_COMMONNESS,
        )
        hash_bits = (shingles.values >> 64 - _HASH_BITS) & ((1 << _HASH_BITS) - 1)
        sizes, bitmaps, prefixes = [], [], []
        slack_numerator, slack_denominator = (1 - self.threshold).as_integer_ratio()
        for shingle_set, sort_keys in zip(
            map(distinct, shingles), shingles.holding(ranks << _HASH_BITS | hash_bits)
        ):
            sizes.append(len(shingle_set))
            bitmaps.append(_build_bitmap(shingle_set))
            prefixes.append(
                distinct(sort_keys)[
                    : len(shingle_set) * slack_numerator // slack_denominator + 1
                ]
            )
        return sizes, bitmaps, prefixes

    def screen(self, members: list[dict]) -> Iterator[tuple[list[dict]]]:
        """Split a block into groups of candidates that may match across components, using only the bitmap filter."""
        members.sort(key=lambda member: member["doc_id"])
        block = _Block(self, members)
        group_ids = np.arange(len(members))
        for i in range(1, len(members)):
            candidates = block.possible_partners(i)
            if len(candidates):
                should_merge = np.zeros(len(members), bool)
                should_merge[group_ids[candidates]] = True
                group_ids[should_merge[group_ids]] = i
        for group_id in np.flatnonzero(np.bincount(group_ids) > 1):
            group = (members[i] for i in np.flatnonzero(group_ids == group_id))
            yield (
                [
                    {"doc_id": member["doc_id"], "component": member["component"]}
                    for member in group
                ],
            )

    def verify(self, members: list[dict]) -> set[tuple[int, int]]:
        """Compare the members' texts and return (old, new) component merges, skipping already connected pairs."""
        shingle_sets, block = self._read(members)
        old_components = block.components.tolist()
        for i, shingles in enumerate(shingle_sets):
            candidates = block.possible_partners(i)
            while len(candidates):
                j, candidates = candidates[0], candidates[1:]
                if self.suffices(
                    _intersection_size(shingles, shingle_sets[j]),
                    len(shingles) + len(shingle_sets[j]),
                ):
                    merged_component = block.connect(i, j)
                    candidates = candidates[
                        block.components[candidates] != merged_component
                    ]
        return {
            (old, new)
            for old, new in zip(old_components, block.components.tolist())
            if old != new
        }

    def links(self, members: list[dict]) -> Iterator[tuple[int, int, float]]:
        """Compare the members' texts and yield (smaller id, larger id, similarity) for every matching pair."""
        shingle_sets, block = self._read(members)
        for i, shingles in enumerate(shingle_sets):
            for j in block.possible_partners(i):
                overlap = _intersection_size(shingles, shingle_sets[j])
                size_sum = len(shingles) + len(shingle_sets[j])
                if self.suffices(overlap, size_sum):
                    yield *sorted(
                        members[index]["doc_id"] for index in (i, j)
                    ), overlap / (size_sum - overlap)

    def _read(self, members: list[dict]) -> tuple[list[np.ndarray], "_Block"]:
        texts = pa.array(
            [member["text"] or "" for member in members], pa.large_string()
        )
        shingle_sets = [
            distinct(shingles) for shingles in self.shingles(text.word_hashes(texts))
        ]
        signatures = [
            row | {"n_shingles": len(s), "bitmap": _build_bitmap(s)}
            for row, s in zip(members, shingle_sets)
        ]
        return shingle_sets, _Block(self, signatures)


def _build_bitmap(shingles: np.ndarray) -> bytes:
    """Build an XOR bitmap of a shingle set.

    Each shingle flips one bit, so the Hamming distance of two bitmaps is at most the size of their sets' symmetric
    difference. The width is at least two bits per shingle, and is a power of two so that a wide bitmap can be
    XOR-folded to any narrower width.
    """
    num_bits = max(_MIN_BITMAP_BITS, 2 << len(shingles).bit_length())
    return np.packbits(
        np.bincount(shingles >> 32 & num_bits - 1, minlength=num_bits).astype(np.uint8)
        & 1
    ).tobytes()


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted, non-empty sets."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


class _Block:
    """The sizes, bitmaps and component ids of the shingle sets in one block."""

    def __init__(self, similarity: Similarity, members: Sequence[dict]):
        self._similarity = similarity
        self._sizes = np.array([member["n_shingles"] for member in members])
        self.components = np.array([member["component"] for member in members])
        bitmaps = [np.frombuffer(member["bitmap"], np.uint64) for member in members]
        min_width = min(map(len, bitmaps))
        self._bitmaps = np.array(
            [np.bitwise_xor.reduce(bitmap.reshape(-1, min_width)) for bitmap in bitmaps]
        )

    def possible_partners(self, index: int) -> np.ndarray:
        """Return earlier members of other components whose overlap upper bound with ``index`` meets the threshold."""
        candidates = np.flatnonzero(self.components[:index] != self.components[index])
        size = self._sizes[index]
        candidate_sizes = self._sizes[candidates]
        distances = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[index]
        ).sum(axis=1, dtype=np.int64)
        max_overlap = np.minimum(
            (candidate_sizes + size - distances) // 2, np.minimum(candidate_sizes, size)
        )
        return candidates[
            (max_overlap > 0)
            & self._similarity.suffices(max_overlap, candidate_sizes + size)
        ]

    def connect(self, index: int, other_index: int) -> int:
        """Merge the components of two members under the smaller component id, and return that id."""
        min_id, max_id = sorted(self.components[[index, other_index]])
        self.components[self.components == max_id] = min_id
        return min_id

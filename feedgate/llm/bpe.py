"""Vectorized byte-pair encoding (BPE) and decoding.

The symbols of all uncached words in a chunk are stored in one flat array. Each iteration merges the lowest-ranked
pair in every word, then looks up the ranks of the resulting pairs by binary search over the sorted pair keys. A very
long word would need one iteration per distinct merge, so it is split at boundaries that no merge can cross.

Token ids are stored as one binary value per text, packed as little-endian uint32, as training data loaders expect.
"""

from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedgate.llm.ragged import Ragged, distinct
from feedgate.llm.tasks import annotate
from feedgate.llm.vocabulary import Vocabulary

# The cache of encoded segments is cleared when its segment count or token id count exceeds these limits.
_CACHED_SEGMENTS, _CACHED_IDS = 1 << 19, 1 << 22

# Number of merge iterations between word splits. Typical words finish before the first split.
_STEPS_PER_CUT = 24

_ID_TYPE = np.dtype("<u4")
_NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """A vocabulary's BPE merge rules, sorted by pair."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.DataFrame({"left": left, "right": right})
        order = np.argsort(left << 32 | right)
        # Append a sentinel key so that binary search always returns a valid index.
        self._keys = np.append((left << 32 | right)[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_RANK).astype(np.int32)
        token_ranks = np.full(np.max(merges, initial=0) + 1, -1)
        np.maximum.at(token_ranks, self._merged, np.arange(len(merges)))
        # If every merge ranks after those that produce its inputs, all occurrences of a pair can merge at once.
        self._is_layered = bool(
            (
                np.maximum(token_ranks[left], token_ranks[right])
                < np.arange(len(merges))
            ).all()
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        positions = np.searchsorted(self._keys, keys)
        return np.where(self._keys[positions] == keys, self._ranks[positions], _NO_RANK)

    @cached_property
    def _joints(self) -> np.ndarray:
        """Sorted keys of all adjacent symbol pairs that can merge, either directly or as parts of larger tokens."""
        pairs = self._pairs
        for side, inner_side in ("left", "right"), ("right", "left"):
            inner_parts = pd.DataFrame(
                {side: self._merged, "part": self._pairs[inner_side]}
            )
            levels = [pairs]
            while len(levels[-1]):
                decomposed = levels[-1].merge(inner_parts, on=side).drop(columns=side)
                levels.append(
                    decomposed.rename(columns={"part": side}).drop_duplicates()
                )
            pairs = pd.concat(levels)
        return distinct(pairs["left"].to_numpy() << 32 | pairs["right"].to_numpy())

    def _cut(self, symbols: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return new word ids that split words between adjacent symbols that can never merge."""
        keys = symbols[:-1] << 32 | symbols[1:]
        positions = np.arange(len(symbols))
        is_boundary = (
            self._joints.take(np.searchsorted(self._joints, keys), mode="clip") != keys
        )
        starts_word = np.diff(word_ids, prepend=-1) > 0
        starts_part = starts_word | np.concatenate([[True], is_boundary])
        return (
            word_ids
            + np.maximum.accumulate(positions * starts_part)
            - np.maximum.accumulate(positions * starts_word)
        )

    def merge(self, words: Ragged) -> Ragged:
        """Merge each row of symbols until no rule applies. Finished rows are removed from the working array.

        A symbol's word id starts as its row's offset, which leaves gaps for numbering the row's splits in order.
        """
        symbols = words.values.astype(np.int64)
        word_ids = words.spread(words.offsets[:-1])
        ranks = np.full(len(symbols), _NO_RANK, np.int32)
        is_new = np.ones(len(symbols), bool)
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            if len(finished) % _STEPS_PER_CUT == 0:
                word_ids = self._cut(symbols, word_ids)
                ranks[np.flatnonzero(np.diff(word_ids))] = _NO_RANK
            same_word = word_ids[:-1] == word_ids[1:]
            changed = np.flatnonzero((is_new[:-1] | is_new[1:]) & same_word)
            ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])
            starts = np.concatenate([[0], np.flatnonzero(~same_word) + 1])
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            active = min_ranks != _NO_RANK
            finished.append((symbols[~active], word_ids[~active]))
            to_merge = self._without_conflicts(
                np.flatnonzero(active & (ranks == min_ranks)), word_ids
            )
            symbols[to_merge], ranks[to_merge], active[to_merge + 1] = (
                self._merged[ranks[to_merge]],
                _NO_RANK,
                False,
            )
            is_new = np.zeros(len(symbols), bool)
            is_new[to_merge] = True
            symbols = symbols[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            is_new = is_new[active]
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return Ragged(symbols[order], np.searchsorted(word_ids[order], words.offsets))

    def _without_conflicts(
        self, positions: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Select the occurrences of each word's lowest-ranked pair to merge in this iteration.

        Where occurrences overlap, as in 'aaaa', every other one is skipped.
        """
        if not self._is_layered:
            return positions[np.diff(word_ids[positions], prepend=-1) > 0]
        run_starts = np.maximum.accumulate(
            np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
        )
        return positions[(positions - run_starts) % 2 == 0]


class _IdAssigner(dict):
    """Assigns each key a sequential id on first lookup and records newly seen keys in ``new``."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self.new.append(key)
        self[key] = new_id = len(self)
        return new_id

    def number(self, rows: list[list[str]]) -> Ragged:
        ids = np.fromiter(map(self.__getitem__, chain.from_iterable(rows)), np.int32)
        return Ragged.of_lengths(ids, list(map(len, rows)))


class Codec:
    """BPE encoder and decoder that matches the output of the vocabulary's tokenizer."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merges = MergeTable(vocabulary.merges)
        self._spellings = pa.array([*vocabulary.spellings(), None], pa.large_binary())
        self._forget()

    def _forget(self) -> None:
        self._segments = _IdAssigner()
        self._encoded = Ragged.of_lengths(np.empty(0, _ID_TYPE), [])

    def encode(self, texts: pa.Array) -> Ragged:
        if (
            len(self._encoded) > _CACHED_SEGMENTS
            or len(self._encoded.values) > _CACHED_IDS
        ):
            self._forget()
        segment_ids = self._segments.number(
            [self._vocabulary.segments(text) for text in texts.to_pylist()]
        )
        cached = self._encoded
        added = self._encode_segments(self._segments.new)
        offsets = np.concatenate(
            [cached.offsets, added.offsets[1:] + len(cached.values)]
        )
        self._encoded = Ragged(
            np.concatenate([cached.values, added.values.astype(_ID_TYPE)]), offsets
        )
        self._segments.new.clear()
        return segment_ids.expand(self._encoded)

    def _encode_segments(self, segments: list[str]) -> Ragged:
        pieces = [*map(self._vocabulary.pieces, segments)]
        merged = self._merges.merge(
            self._vocabulary.symbol_rows([*chain.from_iterable(pieces)])
        )
        return Ragged(merged.values, merged.offsets[np.cumsum([0, *map(len, pieces)])])

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode token ids, skipping unknown ones. Tokens are joined with spaces if the tokenizer has no decoder."""
        tokens = self._spellings.take(np.minimum(ids.values, len(self._spellings) - 1))
        valid_ids = ids.where(tokens.is_valid().to_numpy(zero_copy_only=False))
        tokens_by_text = pa.LargeListArray.from_arrays(
            valid_ids.offsets, tokens.drop_null()
        )
        if not self._vocabulary.decodes_to_bytes:
            return pc.binary_join(tokens_by_text, pa.scalar(b" ", tokens.type)).cast(
                pa.large_string()
            )
        joined = pc.binary_join(tokens_by_text, pa.scalar(b"", tokens.type)).to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in joined], pa.large_string()
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize ``text`` and add ``n_tokens`` and ``token_ids``, plus the ``decoded`` text if ``with_decoded`` is set.

    There is no shuffle, truncation or padding, and no BOS or EOS token is added. Null or empty text has no tokens,
    and special token strings in the text are encoded as those tokens. Identical pairs merge leftmost first.
    Duplicate rows produce identical results, existing output columns are replaced, and empty input produces empty
    output.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(vocabulary))

    def encode_chunk(texts: pa.Array) -> list:
        ids = codec.value.encode(texts)
        columns = [ids.lengths, ids.to_binaries()]
        return [*columns, codec.value.decode(ids)] if with_decoded else columns

    schema = "n_tokens BIGINT, token_ids BINARY"
    return annotate(
        docs, encode_chunk, f"{schema}, decoded STRING" if with_decoded else schema
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens. Null or empty ids give empty text."""
    codec = rows.sparkSession.sparkContext.broadcast(Codec(vocabulary))

    def decode_chunk(token_ids: pa.Array) -> list:
        packed = Ragged.of_bytes(token_ids)
        return [
            codec.value.decode(
                Ragged(
                    packed.values.view(_ID_TYPE), packed.offsets // _ID_TYPE.itemsize
                )
            )
        ]

    return annotate(rows, decode_chunk, "decoded STRING", column="token_ids")

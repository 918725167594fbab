"""Token counting that applies BPE merges using a heap and a linked list, without emitting token ids."""

from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from feedgate.llm.tasks import annotate
from feedgate.llm.vocabulary import Vocabulary

# Token count cache limits: the maximum number of segments, and the maximum segment length in characters.
_CACHE_ENTRIES, _CACHED_LENGTH = 1 << 20, 64

# Sentinel placed before the first and after the last symbol. It is never merged.
_BOUNDARY = -1


class MergeRanks:
    """A vocabulary's merge ranks, indexed by left and then right symbol. Ranks start at 1."""

    def __init__(self, merges: list[tuple[int, int, int]], vocab_size: int):
        self._merged = [_BOUNDARY, *(merged_id for _, _, merged_id in merges)]
        self._ranks: list[dict[int, int]] = [{} for _ in range(vocab_size + 1)]
        for rank, (left, right, _) in enumerate(merges, 1):
            self._ranks[left][right] = rank

    def count_merged(self, symbols: list[int]) -> int:
        """Return the token count after merging ``symbols``: the number of symbols minus the merges applied.

        Each heap entry packs an adjacent pair's rank and position into one integer. An entry is stale if the rank at
        its position has since changed. Each merge unlinks one symbol, so n symbols take O(n log n) steps.
        """
        ranks = self._ranks
        merged_ids = self._merged
        count = len(symbols)
        symbols, num_pairs = [_BOUNDARY, *symbols, _BOUNDARY], count + 1
        next_links = [*range(1, num_pairs + 1)]
        prev_links = [*range(-1, num_pairs)]
        pair_ranks = [ranks[left].get(right) for left, right in pairwise(symbols)]
        heap = [rank * num_pairs + pos for pos, rank in enumerate(pair_ranks) if rank]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), num_pairs)
            if pair_ranks[pos] != rank:
                continue
            count -= 1
            prev_pos = prev_links[pos]
            right_pos = next_links[pos]
            next_links[pos] = next_pos = next_links[right_pos]
            prev_links[next_pos], pair_ranks[right_pos] = pos, None
            symbols[pos] = symbol = merged_ids[rank]
            pair_ranks[prev_pos] = prev_rank = ranks[symbols[prev_pos]].get(symbol)
            pair_ranks[pos] = next_rank = ranks[symbol].get(symbols[next_pos])
            if prev_rank:
                heappush(heap, prev_rank * num_pairs + prev_pos)
            if next_rank:
                heappush(heap, next_rank * num_pairs + pos)
        return count


class _BoundedCache(dict):
    """A memoization cache that evicts all entries when full, so that a cache hit is a plain dict lookup."""

    def __init__(self, compute: Callable[[str], int]):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str) -> int:
        result = self._compute(key)
        if len(key) <= _CACHED_LENGTH:
            if len(self) >= _CACHE_ENTRIES:
                self.clear()
            self[key] = result
        return result


class TokenCounter:
    """Counts tokens as the vocabulary's tokenizer would. Most words repeat, so counts are cached per segment."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merges = MergeRanks(vocabulary.merges, vocabulary.size)
        self._of_segment = _BoundedCache(self._count_segment)

    def _count_segment(self, segment: str) -> int:
        vocabulary = self._vocabulary
        return sum(
            [
                self._merges.count_merged(vocabulary.symbols(piece))
                for piece in vocabulary.pieces(segment)
            ]
        )

    def count(self, texts: pa.Array) -> list[int]:
        return [
            sum(map(self._of_segment.__getitem__, self._vocabulary.segments(text)))
            for text in texts.to_pylist()
        ]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, without a shuffle. BOS and EOS tokens are not added.

    A null or empty text has 0 tokens, and a special token inside a text counts as one. Among identical pairs, the
    leftmost merges first. Duplicate rows get the same count, an existing ``n_tokens`` column is replaced, and empty
    input produces empty output.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(vocabulary)
    )
    return annotate(
        docs, lambda texts: [broadcast_counter.value.count(texts)], "n_tokens BIGINT"
    )

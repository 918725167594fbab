"""Vectorized word and letter extraction. Input texts are Arrow string arrays without nulls."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from feedgate.llm.ragged import Ragged

# The characters that separate words.
WHITESPACE = " \t\n\v\f\r"


def word_counts(texts: pa.Array) -> np.ndarray:
    tokens = pc.ascii_split_whitespace(texts)
    lengths = Ragged.of_lengths(
        pc.binary_length(tokens.flatten()).to_numpy(), tokens.value_lengths().to_numpy()
    )
    return lengths.sums(lengths.values > 0)


def words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode each text's words, and return the word ids and the vocabulary they index."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    word_ids = Ragged.of_lengths(
        encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()
    )
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    return word_ids.where(is_word[word_ids.values]), encoded.dictionary


def word_hashes(texts: pa.Array) -> Ragged:
    """Return 64-bit hashes of each text's words, after ASCII lowercasing."""
    word_ids, vocabulary = words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))
    return word_ids.holding(hashes.view(np.int64)[word_ids.values])


@cache
def _is_letter() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def code_points(texts: list[str]) -> tuple[Ragged, np.ndarray]:
    """Return each text's code points with a newline appended, and a mask of those that are letters."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return Ragged.of_lengths(
        codes, [len(text) + 1 for text in texts]
    ), _is_letter().take(codes)


def letters(texts: pa.Array) -> Ragged:
    """Return the code points of each text's lowercased letters, with a single 0 terminating each run of letters."""
    codes, is_letter = code_points(pc.utf8_lower(texts).to_pylist())
    return codes.holding(codes.values * is_letter).where(
        is_letter | np.roll(is_letter, 1)
    )


def letter_runs(letter_codes: Ragged) -> Ragged:
    """Regroup the output of ``letters`` into one row per run of letters, including its terminating 0."""
    return Ragged(
        letter_codes.values,
        np.concatenate([[0], np.flatnonzero(letter_codes.values == 0) + 1]),
    )

"""Deobfuscate words disguised by homoglyphs, inserted separators or repeated characters.

Obfuscation is modeled as a noisy channel. Each run of a character has several candidate decodings, each with a
cost. The candidates form a lattice, and the Viterbi algorithm finds the path that minimizes the channel cost plus
the cost under a character language model. The original text is always one of the paths.
"""

import re
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import groupby, pairwise, zip_longest
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm import text
from feedgate.llm.counting import partial_counts
from feedgate.llm.ragged import distinct
from feedgate.llm.tasks import annotate

# Maps each digit or special character to the letters it may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}
# Characters that can separate the fragments of a spaced-out or split word.
_SEPARATORS = " \t._-*/~"
_INVISIBLE = (
    "\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}\N{WORD JOINER}"
    "\N{ZERO WIDTH NO-BREAK SPACE}"
)
_OBFUSCATION_CHARS = "".join(HOMOGLYPHS) + _INVISIBLE

# Channel costs in nats: homoglyph substitution, letter repetition, spacing out a whole word, and a literal
# obfuscation character inside a word or at its end. Trailing emphasis marks and longer trailing runs cost nothing.
_SWAPPED = 1.5
_STRETCHED = 2.0
_SPACED = 8.0
_SIGN_INSIDE = 8.0
_SIGN_AT_END = 7.0
_EMPHASIS = "!*"
# Extra cost of removing a gap next to a two-letter fragment, which may be a word in its own right.
_FRAGMENTATION_PENALTY = 2.0

# Model alphabet: 0 is the word boundary, 1 to 26 are a to z, and all other letters share five buckets.
_ORDER, _SYMBOLS = 4, 32
_STATES = _SYMBOLS ** (_ORDER - 1)

_CACHED_WORDS, _CACHED_LENGTH = 1 << 16, 64

_LETTER = r"[^\W\d_]"
_SIGN = f"[{re.escape(_OBFUSCATION_CHARS)}]"
_UNIT = f"(?:{_LETTER}|{_SIGN})"
_SEPARATOR = f"[{re.escape(_SEPARATORS.replace('*', ''))}]"
# An asterisk may be a gap or a masked vowel. Next to other separators, it is part of a gap only if all gaps match.
_GAP = rf"(?:{_SEPARATOR}++|\*(?!\*))"
_STARRED_GAP = rf"(?={_SEPARATOR}*+\*)[{re.escape(_SEPARATORS)}]{{2,3}}"
_STARRED_WORD = f"{_UNIT}(?P<ahead>{_STARRED_GAP}){_UNIT}(?P=ahead){_UNIT}"


def _fragment_pattern(prefix: str) -> str:
    """Build a regex for one or two letters or one obfuscation character, each optionally repeated.

    Capture group names start with ``prefix``.
    """
    first, second, special = (
        f"(?P<{prefix}{n}>{char_class})(?P={prefix}{n})*+"
        for n, char_class in enumerate([_LETTER, _LETTER, _SIGN])
    )
    return f"(?:{first}(?:{second})?+|{special})"


_FRAGMENT_WITH_GAP = re.compile(
    f"(?P<fragment>{_fragment_pattern('run')})(?P<gap>{_GAP})?"
)
# Spans to decode: three or more fragments separated by gaps, words that mix letters and obfuscation characters, and
# words with a letter three times in a row or with three doubled letters in a row.
_CANDIDATE_SPAN = re.compile(
    rf"""(?<![\w{_SIGN[1:]})(?:
        {_UNIT}(?!\*\*)(?P<starred>{_STARRED_GAP}){_UNIT}(?:(?P=starred){_UNIT})+(?!\*?{_LETTER}|\d)
        | (?P<spaced>{_fragment_pattern("first")}(?:{_GAP}(?!{_STARRED_WORD}){_fragment_pattern("next")}){{2,}})
          (?![{_EMPHASIS}]*+(?:{_UNIT}|\d))
        | (?:{_LETTER}++{_SIGN} | {_SIGN}++{_LETTER}){_UNIT}*+
        | {_LETTER}*?(?P<a>{_LETTER})(?P=a)(?:(?P=a)|(?P<b>{_LETTER})(?P=b)(?P<c>{_LETTER})(?P=c)){_UNIT}*+
    )""",
    re.VERBOSE,
)
_IS_OBFUSCATION_CHAR = np.isin(
    np.arange(ord(max(_OBFUSCATION_CHARS)) + 2), [*map(ord, _OBFUSCATION_CHARS)]
)


def _find_candidate_lines(lines: list[str]) -> np.ndarray:
    """Return the indices of lines that may contain a candidate span. Much cheaper than a regex scan of every line."""
    line_codes, is_letter = text.code_points(lines)
    codes = line_codes.values
    is_candidate = _IS_OBFUSCATION_CHAR.take(codes, mode="clip")
    is_doubled = is_letter & (codes == np.roll(codes, -1))
    is_candidate |= is_doubled & (
        np.roll(is_doubled, -1) | np.roll(is_doubled, -2) & np.roll(is_doubled, -4)
    )
    starts, _ = _word_bounds(is_letter)
    is_short = np.add.reduceat(is_letter & ~is_doubled, starts, dtype=np.int32) <= 2
    is_candidate[starts[:-2][is_short[:-2] & is_short[1:-1] & is_short[2:]]] = True
    return distinct(
        np.searchsorted(line_codes.offsets, np.flatnonzero(is_candidate), side="right")
        - 1
    )


def _word_bounds(is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each run of letters."""
    boundaries = np.flatnonzero(np.diff(is_letter, prepend=False))
    return boundaries[::2], boundaries[1::2]


def _to_symbols(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > ord("z"), 27 + codes % 5, codes % _SYMBOLS)


_SYMBOL_OF = _to_symbols(np.arange(sys.maxunicode + 1, dtype=np.int32)).astype(np.uint8)


class Deobfuscator:
    """Decodes obfuscated words using a within-word character n-gram model."""

    def __init__(self, counts: np.ndarray):
        """Build a Witten-Bell smoothed model from ``counts``, which has one entry per possible n-gram."""
        probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for order in range(1, _ORDER + 1):
            ngram_counts = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
            n_distinct = np.maximum(
                np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
            )
            probabilities = (ngram_counts + n_distinct * probabilities) / (
                ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
            )
        self._costs = array("f", (-np.log(probabilities)).astype(np.float32).tobytes())

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts, replace each candidate span with its most likely decoding and rejoin split words."""
        split_texts = pc.split_pattern(pc.utf8_lower(texts), "\n")
        lines = split_texts.flatten().to_pylist()
        for line_index in _find_candidate_lines(lines).tolist():
            lines[line_index] = _CANDIDATE_SPAN.sub(self._read, lines[line_index])
        self._join_split_words(lines)
        restored = [
            "\n".join(lines[start:end])
            for start, end in pairwise(split_texts.offsets.to_pylist())
        ]
        return pa.array(restored, pa.large_string())

    def _join_split_words(self, lines: list[str]) -> None:
        """Merge adjacent words in place when doing so lowers the model cost by more than the spacing cost.

        Any gap could split a word, so the joined and split alternatives are scored for all gaps in one vectorized pass.
        """
        line_codes, is_letter = text.code_points(lines)
        starts, ends = _word_bounds(is_letter)
        gaps = np.flatnonzero(self._savings(line_codes.values, starts, ends) > _SPACED)
        line_indices = np.searchsorted(line_codes.offsets, ends[gaps], side="right") - 1
        gap_spans = zip(
            line_indices,
            ends[gaps] - line_codes.offsets[line_indices],
            starts[gaps + 1] - line_codes.offsets[line_indices],
        )
        for line_index, line_gaps in groupby(gap_spans, itemgetter(0)):
            line, segments, cursor = lines[line_index], [], 0
            for _, start, end in line_gaps:
                if end < len(line) and not line[start:end].strip(_SEPARATORS):
                    segments.append(line[cursor:start])
                    cursor = end
            lines[line_index] = "".join([*segments, line[cursor:]])

    def _savings(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the cost reduction from joining each word to the next. Only n-grams that overlap the gap differ."""
        costs = np.frombuffer(self._costs, np.float32)
        lengths = ends - starts
        codes = codes.view(np.int32)
        ends = ends[:-1]
        starts = starts[1:]
        joined = split = np.zeros(len(ends), np.int32)
        for lookback in range(_ORDER - 1, 0, -1):
            joined = joined * _SYMBOLS + _SYMBOL_OF.take(
                codes.take(ends - lookback, mode="clip")
            ) * (lookback <= lengths[:-1])
        savings = costs.take(joined * _SYMBOLS)
        for lookahead in range(_ORDER - 1):
            symbols = _SYMBOL_OF.take(codes.take(starts + lookahead, mode="clip")) * (
                lookahead < lengths[1:]
            )
            joined, split = (
                (ngrams & _STATES - 1) * _SYMBOLS + symbols
                for ngrams in (joined, split)
            )
            savings += (costs.take(split) - costs.take(joined)) * (
                lookahead <= lengths[1:]
            )
        return savings

    @cached_property
    def _remembered(self) -> Callable[[str, bool, str | None], str]:
        return lru_cache(_CACHED_WORDS)(self._decode)

    def _read(self, match: re.Match) -> str:
        decode = self._remembered if len(match[0]) <= _CACHED_LENGTH else self._decode
        return decode(match[0], bool(match["spaced"]), match["starred"])

    def _decode(self, span: str, is_spaced: bool, starred_gap: str | None) -> str:
        """Return the lowest-cost decoding of ``span`` using the Viterbi algorithm.

        A state is the n-gram context plus whether a gap has been removed in the current word. Each state stores its
        best path as a linked list of backpointers.
        """
        if not any(map(str.isalpha, span)):
            return span
        paths: dict[tuple[int, bool], tuple[float, tuple | None]] = {
            (0, False): (0.0, None)
        }
        for candidates in _build_lattice(
            _split_fragments(span, is_spaced, starred_gap)
        ):
            next_paths = {}
            for (prev_state, prev_gap_removed), (
                path_cost,
                backpointer,
            ) in paths.items():
                for decoding, symbols, cost in candidates:
                    # Apply the spacing cost only once per word, at the first removed gap.
                    gap_removed = prev_gap_removed or (not symbols and cost > 0)
                    state = prev_state
                    cost = path_cost + (
                        max(cost - _SPACED, 0.0)
                        if prev_gap_removed and not symbols
                        else cost
                    )
                    for symbol in symbols:
                        ngram = state * _SYMBOLS + symbol
                        cost += self._costs[ngram] if ngram else 0.0
                        state = ngram % _STATES if symbol else 0
                    key = state, gap_removed and state > 0
                    if key not in next_paths or cost < next_paths[key][0]:
                        next_paths[key] = (cost, (decoding, backpointer))
            paths = next_paths
        best_path, backpointer = [], paths[0, False][1]
        while backpointer:
            decoding, backpointer = backpointer
            best_path.append(decoding)
        return "".join(reversed(best_path))


def _split_fragments(
    span: str, is_spaced: bool, starred_gap: str | None
) -> list[tuple[str, str | None]]:
    """Split a span into (fragment, following gap) pairs."""
    if starred_gap:
        characters = span[:: len(starred_gap) + 1]
        return [*zip_longest(characters, [starred_gap] * (len(characters) - 1))]
    return (
        [match.group("fragment", "gap") for match in _FRAGMENT_WITH_GAP.finditer(span)]
        if is_spaced
        else [(span, None)]
    )


def _build_lattice(
    fragments: list[tuple[str, str | None]],
) -> Iterator[list[tuple[str, list[int], float]]]:
    """Yield the candidate decodings for each character run, each gap and the final word boundary."""
    fragment_runs = [
        [(character, len(list(run))) for character, run in groupby(fragment)]
        for fragment, _ in fragments
    ]
    shape = "".join("1" if len(runs) == 1 else "n" for runs in fragment_runs)
    for index, (runs, (fragment, gap)) in enumerate(zip(fragment_runs, fragments)):
        if (
            len(runs) == 1
            and fragment[0] in HOMOGLYPHS
            and "111" not in shape[max(index - 2, 0) : index + 3]
        ):
            # A standalone homoglyph among short words, as in "at 5 pm", can stay literal at no cost.
            yield [(fragment, [0], 0.0), *_candidate_decodings(*runs[0], False)[1:]]
        else:
            for run_number, (character, length) in enumerate(runs, 1):
                get_candidates = (
                    _cached_candidate_decodings
                    if length <= _CACHED_LENGTH
                    else _candidate_decodings
                )
                yield get_candidates(
                    character,
                    length,
                    run_number == len(runs) and not shape.startswith("1", index + 1),
                )
        if gap:
            gap_candidates = (
                _cached_candidate_decodings(gap, 1, False)
                if gap in HOMOGLYPHS
                else [(gap, [0], 0.0)]
            )
            yield [
                *gap_candidates,
                (
                    "",
                    [],
                    _SPACED
                    + _FRAGMENTATION_PENALTY * (not shape.startswith("11", index)),
                ),
            ]
    yield [("", [0], 0.0)]


def _candidate_decodings(
    character: str, length: int, is_last: bool
) -> list[tuple[str, list[int], float]]:
    """Return the (text, symbols, channel cost) candidates for a character run, with the literal run first."""
    literal = character * length
    if character in _INVISIBLE:
        return [(literal, [0], _SIGN_INSIDE), ("", [], 0.0)]
    candidates, letters, cost = [], character, 0.0
    if character in HOMOGLYPHS:
        trailing_cost = 0.0 if character in _EMPHASIS or length > 2 else _SIGN_AT_END
        candidates.append((literal, [0], trailing_cost if is_last else _SIGN_INSIDE))
        letters, cost = HOMOGLYPHS[character], _SWAPPED
    for letter in letters:
        symbol = int(_to_symbols(np.array(ord(letter))))
        for repeats in sorted({length, min(length, 2), 1}, reverse=True):
            candidates.append(
                (
                    letter * repeats,
                    [symbol] * repeats,
                    cost + _STRETCHED * (repeats < length),
                )
            )
    return candidates


_cached_candidate_decodings = lru_cache(1 << 12)(_candidate_decodings)


def _char_ngrams(texts: pa.Array) -> np.ndarray:
    runs = text.letter_runs(text.letters(texts))
    return runs.holding(_to_symbols(runs.values)).windows(_ORDER, _SYMBOLS).values


def fit_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Fit the character model on the ``text`` column. The model has a fixed size of 4 MB."""
    ngram_counts = (
        partial_counts(docs, _char_ngrams)
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(_SYMBOLS**_ORDER)
    counts[ngram_counts["key"].to_numpy()] = ngram_counts["count"].to_numpy()
    return Deobfuscator(counts)


def deobfuscate_text(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Add a ``restored`` column with the full ``text`` lowercased and deobfuscated. Nulls become empty strings."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(deobfuscator)
    return annotate(
        docs, lambda texts: [broadcast_model.value.restore(texts)], "restored STRING"
    )

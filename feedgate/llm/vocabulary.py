"""Load a BPE vocabulary from a ``tokenizer.json`` file, and pre-tokenize text into the symbols to be merged."""

import json
import os
import re
from pathlib import Path
from typing import Self

import numpy as np
from tokenizers import Tokenizer

from feedgate.llm.ragged import Ragged

# Character classes for Unicode whitespace and for lowercase and uppercase Latin-1 letters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SMALL = "a-zß-öø-ÿ"
_CAPITAL = "A-ZÀ-ÖØ-Þ"

# A segment ends where whitespace begins, or where a period or comma follows a plain word.
_SEGMENT = re.compile(
    rf"[{_SPACE}]*+(?:[{_CAPITAL}{_SMALL}]++(?=[ .,])|[^{_SPACE}]+)|[{_SPACE}]+"
)
_PLAIN_WORD = re.compile(f" [{_CAPITAL}]?[{_SMALL}]+")
# A tokenizer is supported only if pre-tokenizing this text per segment and as a whole gives the same pieces.
_PROBE_TEXT = (
    "It's  3.14, déjà Über Maß straße!\n\n (Øre). a.b,c\t \xa0 x 12345.\r\n end "
)

# Printable Latin-1 characters represent their own byte. The other bytes map to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_OF = dict(enumerate(_UNPRINTABLE, 256))
# Within a piece, each special token is a single character. Their code points start here, after the byte alphabet.
_FIRST_SPECIAL = max(_BYTE_OF) + 1

# Tokenizer options that would affect the output and are not implemented.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class Vocabulary:
    """The tokens and ranked merges of a byte-level BPE tokenizer, with an optional end-of-word suffix.

    Everything except plain words goes through the tokenizer's own normalizer and pre-tokenizer, so characters are
    classified exactly as in the original tokenizer. Applying merges is left to the operators.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _check_supported(config)
        model = config["model"]
        self._ids: dict[str, int] = model["vocab"]
        end_of_word_suffix = model.get("end_of_word_suffix") or ""
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_pieces = {
            token: chr(code) for code, token in enumerate(self._special, _FIRST_SPECIAL)
        }
        self._inner_ids, self._last_ids = self._character_ids(""), self._character_ids(
            end_of_word_suffix
        )
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        # (left id, right id, merged id) tuples in ascending rank order.
        self.merges = [
            (self._ids[left], self._ids[right], self._ids[left + right])
            for left, right in merge_pairs
        ]
        self.size = max([*self._ids.values(), *self._special.values()]) + 1
        self.decodes_to_bytes = config["decoder"] is not None
        # Translation table from each Latin-1 character to its pre-tokenized form within a plain word.
        self._spelled = [
            "".join(self._split(f"{chr(code)}a")).removesuffix("a")
            for code in range(256)
        ]
        if [
            piece
            for segment in self.segments(_PROBE_TEXT)
            for piece in self.pieces(segment)
        ] != self._split(_PROBE_TEXT):
            raise ValueError(
                "unsupported tokenizer: it does not cut texts at the ends of words"
            )

    def _character_ids(self, suffix: str) -> dict[str, int]:
        known_chars = (
            char
            for char in map(chr, range(_FIRST_SPECIAL))
            if char + suffix in self._ids
        )
        special_ids = {
            piece: self._special[token] for token, piece in self._special_pieces.items()
        }
        return {char: self._ids[char + suffix] for char in known_chars} | special_ids

    @classmethod
    def load(cls, file_name: str, tokenizer_dir: str | None = None) -> Self:
        """Load ``file_name`` from the local ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
        if tokenizer_dir is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("pass the tokenizer's folder, or set TOKENIZER_DIR")
        return cls(
            Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name).read_text(
                encoding="utf-8"
            )
        )

    def segments(self, text: str) -> list[str]:
        """Split a text into segments that tokenize independently: special tokens, and words with leading whitespace."""
        parts = self._special_pattern.split(text)
        segments = _SEGMENT.findall(parts[0])
        for special_token, following_text in zip(parts[1::2], parts[2::2]):
            segments += [special_token, *_SEGMENT.findall(following_text)]
        return segments

    def pieces(self, segment: str) -> list[str]:
        """Pre-tokenize a segment into pieces with one character per byte. Merges never cross piece boundaries."""
        if _PLAIN_WORD.fullmatch(segment):
            return [segment.translate(self._spelled)]
        if segment in self._special:
            return [self._special_pieces[segment]]
        return self._split(segment)

    def _split(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def symbols(self, piece: str) -> list[int]:
        """Return a piece's initial symbol ids, before any merges."""
        return [
            *map(self._inner_ids.__getitem__, piece[:-1]),
            self._last_ids[piece[-1]],
        ]

    def symbol_rows(self, pieces: list[str]) -> Ragged:
        """Return the ``symbols`` of a batch of pieces, one row per piece."""
        ids = np.fromiter(map(self._inner_ids.__getitem__, "".join(pieces)), np.int64)
        rows = Ragged.of_lengths(ids, list(map(len, pieces)))
        ids[rows.offsets[1:] - 1] = [self._last_ids[piece[-1]] for piece in pieces]
        return rows

    def spellings(self) -> list[bytes | None]:
        """Return the decoded bytes of each token id, or None for unused ids."""
        bytes_by_id = {
            token_id: (
                token.translate(_BYTE_OF).encode("latin-1")
                if self.decodes_to_bytes
                else token.encode()
            )
            for token, token_id in self._ids.items()
            if token not in self._special
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        return [bytes_by_id.get(token_id) for token_id in range(self.size)]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_pre_tokenizer = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or last_pre_tokenizer.get("type") != "ByteLevel":
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported = [option for option in _MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _ADDED_TOKEN_OPTIONS
        if any(token[option] for token in config["added_tokens"])
    ]
    if last_pre_tokenizer["add_prefix_space"]:
        unsupported.append("add_prefix_space")
    if config["decoder"] is not None and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"decoder {config['decoder']['type']}")
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")

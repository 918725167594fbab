"""Test token counting, encoding and decoding against the tokenizers library."""

import hashlib
import json
import os
import random
import string
from functools import cache
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedgate.llm import bpe, queries, token_counts
from feedgate.llm.ragged import Ragged
from feedgate.llm.vocabulary import Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import to_multiset, make_df, physical_plan

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "'s",
    "'LL",
    "a",
    "aa",
    "Σ",
    "İ",
    "1",
    ".",
    "<|endoftext|>",
    "<|",
]


@cache
def tools(name):
    vocabulary = Vocabulary.load(name)
    reference = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    return reference, token_counts.TokenCounter(vocabulary), bpe.Codec(vocabulary)


def encode_with_reference(name, text):
    return tools(name)[0].encode(text or "", add_special_tokens=False).ids


def assert_matches_reference(name, texts):
    reference, counter, codec = tools(name)
    expected = [encode_with_reference(name, text) for text in texts]
    encoded = codec.encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == expected
    assert counter.count(pa.array(texts)) == list(map(len, expected))
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_text_matches_reference(name, texts):
    assert_matches_reference(name, texts)


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
def test_long_words_and_repeated_pairs_match_reference(name):
    long_word = generate_text(random.Random(0), 3000).replace(" ", "")
    assert_matches_reference(
        name,
        [
            "a" * 50_001,
            "ab" * 9_999,
            "!" * 777,
            " " * 1000,
            long_word,
            *EDGE_CASE_TEXTS[1:],
        ],
    )


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
def test_word_with_many_distinct_merges_takes_few_steps(name):
    word = "".join(random.Random(0).choices(string.ascii_lowercase, k=100_000))
    with patch.object(
        bpe.MergeTable, "_rank", autospec=True, side_effect=bpe.MergeTable._rank
    ) as rank_spy:
        assert_matches_reference(name, [f"before {word} after"])
    assert len(set(encode_with_reference(name, word))) > 1000
    assert rank_spy.call_count < 200


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
def test_splitting_words_at_every_step_matches_reference(monkeypatch, name):
    monkeypatch.setattr(bpe, "_STEPS_PER_CUT", 1)
    rng = random.Random(2)
    tokens = sorted(
        token
        for token in tools(name)[0].get_vocab()
        if token.isascii() and token.isalpha()
    )
    assert_matches_reference(
        name, [" ".join("".join(rng.choices(tokens, k=size)) for size in range(1, 150))]
    )


def test_token_produced_by_two_merge_rules_is_not_split_off(monkeypatch):
    monkeypatch.setattr(bpe, "_STEPS_PER_CUT", 1)
    a, b, c, d, ab, bc, abc, abcd = range(8)
    table = bpe.MergeTable(
        [(b, c, bc), (a, b, ab), (a, bc, abc), (ab, c, abc), (abc, d, abcd)]
    )
    merged = table.merge(
        Ragged.of_lengths(np.array([d, a, b, c, d, a, b]), [0, 6, 0, 1])
    )
    assert [ids.tolist() for ids in merged] == [[], [d, abcd, a], [], [b]]


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
def test_latin_1_characters_match_reference_at_every_word_position(name):
    assert_matches_reference(
        name,
        [f"a {ch}nd a{ch}d an{ch}, {ch}. {ch}{ch} " for ch in map(chr, range(256))],
    )


def test_matches_reference_when_caches_are_full(monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_SEGMENTS", 5)
    monkeypatch.setattr(token_counts, "_CACHE_ENTRIES", 5)
    for seed in range(3):
        assert_matches_reference(WORD_ENDS, [generate_text(random.Random(seed), 200)])


def test_merge_with_higher_priority_than_its_input_is_applied_immediately():
    a, b, ab, aba = range(4)
    merges = [(ab, a, aba), (a, b, ab)]
    (merged,) = bpe.MergeTable(merges).merge(
        Ragged.of_lengths(np.array([a, b, a, b]), [4])
    )
    assert merged.tolist() == [aba, b]
    assert token_counts.MergeRanks(merges, 4).count_merged([a, b, a, b, a]) == 3


def test_rejects_unsupported_tokenizer_options():
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], WORD_ENDS).read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(json.dumps(config))


def test_edge_case_rows_have_correct_token_counts_and_round_trip_exactly(odd):
    vocabulary = Vocabulary.load(BYTE_LEVEL)
    expected = [
        (row.doc_id, len(encode_with_reference(BYTE_LEVEL, row.text)), row.text or "")
        for row in odd.collect()
    ]
    decoded_df = bpe.decode(bpe.encode(odd, vocabulary), vocabulary)
    assert to_multiset(
        decoded_df.select("doc_id", "n_tokens", "decoded")
    ) == to_multiset(expected)
    counts_df = token_counts.count_tokens(odd, vocabulary)
    assert to_multiset(
        counts_df.selectExpr("doc_id", "n_tokens", "coalesce(text, '')")
    ) == to_multiset(expected)
    assert sorted(counts_df.columns) == sorted(odd.columns)


def test_null_and_unknown_ids_decode_to_empty_string(spark):
    df = make_df(
        spark, [(None,), (np.array([99_999, 64], "<u4").tobytes(),)], "token_ids BINARY"
    )
    assert to_multiset(
        bpe.decode(df, Vocabulary.load(WORD_ENDS)).select("decoded")
    ) == to_multiset([("",), ("a",)])


def test_empty_input_returns_no_rows(empty):
    vocabulary = Vocabulary.load(WORD_ENDS)
    assert (
        bpe.encode(empty, vocabulary).collect()
        == token_counts.count_tokens(empty, vocabulary).collect()
        == []
    )


def test_corpus_tokenization_matches_reference_without_shuffle(spark, snapshot_dir):
    counts, digests = [], []
    for doc_id, text in (
        spark.read.parquet(f"{snapshot_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ):
        ids = encode_with_reference(WORD_ENDS, text)
        contents = (
            np.array(ids, "<u4").tobytes(),
            tools(WORD_ENDS)[0].decode(ids, skip_special_tokens=False).encode(),
        )
        counts.append((doc_id, len((text or "").encode()), len(ids), len(ids) > 2048))
        digests.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    for query, expected in (queries.token_counts, counts), (
        queries.bpe_digests,
        digests,
    ):
        result = query(spark, snapshot_dir)
        assert "Exchange" not in physical_plan(result)
        assert to_multiset(result) == to_multiset(expected)

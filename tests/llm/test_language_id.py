import random
import zlib
from itertools import product

import pyarrow as pa
import pytest

from feedgate.llm import language_id, queries
from feedgate.llm.language_id import fit_language_filters, identify_language
from tests.llm.corpus import SYLLABLES, generate_text
from tests.support import to_multiset, make_df


def make_labelled_df(spark, rows):
    return make_df(spark, rows, "text STRING, lang STRING")


def test_identifies_languages_despite_mixed_language_training_data(spark):
    rng = random.Random(0)
    lang_pairs = product(SYLLABLES, repeat=2)
    rows = [
        (f"{generate_text(rng, 3000, lang)} {generate_text(rng, 60, quoted)}", lang)
        for lang, quoted in lang_pairs
    ]
    filters = fit_language_filters(make_labelled_df(spark, rows))
    languages, scores = filters.identify(
        pa.array([generate_text(rng, 5, lang).upper() for lang in SYLLABLES])
    )
    assert languages.tolist() == list(SYLLABLES)
    assert scores.min() > 0.8


def test_saturated_filter_false_positives_do_not_change_prediction(spark):
    rng = random.Random(0)
    diverse_text = " ".join(
        "".join(rng.choices("abcdefghij", k=6)) for _ in range(1500)
    )
    filters = fit_language_filters(
        make_labelled_df(
            spark, [(diverse_text, "rich"), (generate_text(rng, 6, "east"), "east")]
        ),
        slot_bits=13,
    )
    languages, scores = filters.identify(pa.array([generate_text(rng, 2000, "east")]))
    assert filters.false_positive_rates[0] > scores[0]
    assert languages.tolist() == ["east"]


def test_supports_more_languages_than_fit_in_one_byte(spark):
    rows = [(letter * 6, letter) for letter in "abcdefghijk"]
    filters = fit_language_filters(make_labelled_df(spark, rows))
    assert filters.identify(pa.array([text for text, _ in rows]))[0].tolist() == [
        lang for _, lang in rows
    ]


def test_raises_when_max_languages_exceeded(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_filters(make_labelled_df(spark, [("a", "a"), ("b", "b")]))


def test_handles_edge_case_documents(odd):
    predictions = identify_language(odd, fit_language_filters(odd)).collect()
    assert len(predictions) == odd.count()
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (("north", "south") if has_letter else ("und",))
        assert 0 <= row.score <= has_letter


def test_predicts_undetermined_without_training_data(odd, empty):
    filters = fit_language_filters(empty)
    assert to_multiset(
        identify_language(odd, filters).select("lang_pred", "score")
    ) == {("und", 0.0): odd.count()}
    assert identify_language(empty, filters).collect() == []


def test_held_out_accuracy_on_corpus(spark, snapshot_dir):
    docs_df = spark.read.parquet(f"{snapshot_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.language_id(spark, snapshot_dir).join(docs_df, "doc_id").collect()
    )
    assert len(predictions) == docs_df.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)

import random
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgate.llm import deobfuscation, queries, toxicity
from feedgate.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import LONG_TEXT, documents, generate_text
from tests.support import make_df

# The insults and their obfuscated forms are synthetic test data.
INSULTS = ["idiot", "stupid", "loser", "worthless", "fool"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "!diot": "idiot",
    "i.d.i.o.t": "idiot",
    "S T U P I D": "stupid",
    "5 7 u p 1 d": "stupid",
    "stuuuuupid": "stupid",
    "st*pid": "stupid",
    "l0s3rrrr": "loser",
    "1oser": "loser",
    "w0rthle$$": "worthless",
    "f00l": "fool",
    "foooooool": "fool",
    "w o r t h l e s s": "worthless",
    "i  d  i  o  t": "idiot",
    "s - t - u - p - 1 - d": "stupid",
    "s t * p i d": "stupid",
    "l/o/s/e/r": "loser",
    "s*t*u*p*i*d": "stupid",
    "l*s*r": "loser",
    "id\N{ZERO WIDTH SPACE}i\N{SOFT HYPHEN}ot": "idiot",
    "iiddiioott": "idiot",
    "i.d-i o.t": "idiot",
    "l * o * s * e * r": "loser",
    "f     o  o ... l": "fool",
    "s t uu p i d": "stupid",
    "st up id": "stupid",
    "stu.pid": "stupid",
    "id iot": "idiot",
    "w0rth-less": "worthless",
}
FRAGMENTS = [
    "a ",
    "é.",
    "b-",
    "a",
    "aa",
    " ",
    "🙂",
    "ab",
    "€",
    "c / ",
    "d. ",
    "bbcc",
    "\N{WORD JOINER}",
]


def labels(spark, rows):
    return make_df(spark, rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic = [doc_id % 4 == 0 for doc_id in range(400)]
    texts = [
        f"{generate_text(rng, 20)} {rng.choice(INSULTS) * is_toxic} {generate_text(rng, 20)}"
        for is_toxic in toxic
    ]
    return fit_toxicity_model(
        documents(spark, texts),
        labels(spark, enumerate(map(int, toxic))),
        max_examples=300,
    )


def test_restores_obfuscated_words(model):
    restored = model.restorer.restore(
        pa.array([f"kavi, {obfuscated} hei" for obfuscated in OBFUSCATIONS])
    )
    assert restored.to_pylist() == [
        f"kavi, {plain} hei" for plain in OBFUSCATIONS.values()
    ]


@pytest.mark.parametrize(
    "text",
    [
        "kavi, torhei!",
        "kavi!!! mar***",
        "in 2020, 1 2 3 or $15",
        "idiot$$$",
        "",
        "ka/vi - tor",
        "1/2/3 * * *",
    ],
)
def test_plain_text_is_unchanged(model, text):
    assert model.restorer.restore(pa.array([text])).to_pylist() == [text]


@pytest.mark.parametrize(
    "text",
    ["ka vi ka", "ka 5 vi", "ka vi! ka vi", "stupid idiot", "id\niot", "id, iot"],
)
def test_adjacent_words_are_not_joined(model, text):
    assert model.restorer.restore(pa.array([text])).to_pylist() == [text]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_prefilter_finds_every_line_with_candidate_span(lines):
    matching_indices = {
        i for i, line in enumerate(lines) if deobfuscation._CANDIDATE_SPAN.search(line)
    }
    assert matching_indices <= set(deobfuscation._find_candidate_lines(lines))


def test_detects_single_obfuscated_insult_even_at_end_of_long_text(model):
    rng = random.Random(1)
    toxic = [
        f"{generate_text(rng, 30)} {obfuscated}" for obfuscated in OBFUSCATIONS
    ] + [f"{LONG_TEXT} 1d10t", f"f{'o' * 99_999}l"]
    clean = [generate_text(rng, 30) for _ in range(50)] + [LONG_TEXT, "", "a1" * 5000]
    assert model.score(pa.array(toxic)).min() > 0.5
    assert model.score(pa.array(clean)).max() < 0.1


def test_fits_all_predictive_features_regardless_of_block_size(spark, monkeypatch):
    # Use random strings as 1,200 synthetic insults. Each appears in four toxic texts.
    rng = random.Random(2)
    insults = ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(1200)]
    texts = [f"{i} {insult}" for i, insult in enumerate(insults * 4 + ["hei"] * 35_000)]
    docs = documents(spark, texts)
    labels_df = labels(spark, enumerate([1] * 4800 + [0] * 35_000))
    baseline = fit_toxicity_model(docs, labels_df)
    assert (
        baseline.score(pa.array(insults)).min()
        > queries.TOXICITY_THRESHOLD
        > baseline.score(pa.array(["hei"]))[0]
    )
    monkeypatch.setattr(toxicity, "_PAIRS_AT_ONCE", 15_000)
    assert (
        fit_toxicity_model(docs, labels_df).weights.tolist()
        == baseline.weights.tolist()
    )


def test_large_group_of_labelled_duplicates_counts_as_one_example(spark):
    rng = random.Random(3)
    toxic = [doc_id % 4 == 0 for doc_id in range(400)]
    texts = [
        f"{generate_text(rng, 40)} {rng.choice(INSULTS) * is_toxic}"
        for is_toxic in toxic
    ]
    duplicate_text = generate_text(rng, 400, "south")
    texts += [f"{duplicate_text} idiot"] * 300 + [
        f"{duplicate_text} idiot {generate_text(rng, 3)}" for _ in range(300)
    ]
    labels_df = labels(spark, enumerate([*map(int, toxic), *[1] * 600]))
    fitted_model = fit_toxicity_model(
        documents(spark, texts), labels_df, max_examples=401
    )
    assert (
        fitted_model.score(
            pa.array([f"{generate_text(rng, 40)} {insult}" for insult in INSULTS * 10])
        ).min()
        > 0.5
    )
    assert (
        fitted_model.score(pa.array([duplicate_text, generate_text(rng, 40)])).max()
        < 0.1
    )


def test_handles_edge_case_rows_and_labels(spark, odd):
    labels_df = labels(
        spark, [(0, 0), (1, None), (None, 1), (50, 1), (50, 0), (51, 0), (999, 1)]
    )
    scored_rows = score_toxicity(odd, fit_toxicity_model(odd, labels_df)).collect()
    assert len(scored_rows) == odd.count()
    assert all(0 <= row.score <= 1 for row in scored_rows)


def test_untrained_model_scores_all_rows_as_non_toxic(spark, odd, empty):
    untrained_model = fit_toxicity_model(empty, labels(spark, []))
    assert (
        max(row.score for row in score_toxicity(odd, untrained_model).collect()) < 0.05
    )
    assert score_toxicity(empty, untrained_model).collect() == []


def test_held_out_accuracy_on_corpus(spark, snapshot_dir):
    labels_df = spark.read.parquet(f"{snapshot_dir}/labels.parquet")
    rows = (
        queries.toxicity(spark, snapshot_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    toxic, clean = (
        [row.predicted for row in rows if row.toxic == label] for label in (1, 0)
    )
    assert sum(toxic) >= 0.6 * len(toxic)
    assert sum(clean) <= 0.03 * len(clean)

"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING"
SYLLABLES = {
    "north": ["ka", "sky", "vi", "tor", "ø", "lund", "hei", "mar"],
    "south": ["bo", "ña", "que", "lla", "zu", "ci", "ón", "dé"],
    "east": ["да", "ми", "ро", "ск", "ый", "же", "ту", "ль"],
}


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(random.Random(0), 100_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One  TWO",
    "12 34 !!",
    "a b c a b c a b c",
    "line\nline\n \n \nline\r\nLine",
    "İstanbul ΟΔΟΣ Straße ǅ e\N{COMBINING ACUTE ACCENT} 漢字 🙂\N{ZERO WIDTH JOINER}🙂",
    "no\N{NO-BREAK SPACE}break\x1cunit\x85next\x00nul",
    "<|endoftext|>it's <|ENDOFTEXT|> x<|startoftext|> y",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    rows = [
        (doc_id, text, "north", f"source{doc_id % 3}")
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, COLUMNS).repartition(3, "doc_id")


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, duplicate rows, a duplicate ID, a very long text and collision-prone column names."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 80)
    rows = [
        (doc_id, text, "north", "main")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])
    ]
    rows += [(50, duplicate_text, "north", "main")] * 3
    rows += [
        (51, generate_text(rng, 70), None, "other"),
        (51, generate_text(rng, 60, "south"), "south", None),
    ]
    rows += [(None, generate_text(rng, 90), "north", "other"), (None, None, None, None)]
    colliding_names = """score kept n_tokens lang_pred shard slot rank size row key count group host salt place digest
        component_id probability sampled topic decoded original toxic _hash _part"""
    return make_df(spark, rows, COLUMNS).withColumns(
        dict.fromkeys([*colliding_names.split(), "a.b"], F.lit("own"))
    )

import random

import pytest

import corpus_pipeline
from feedgate.runtime import written
from tests.llm.corpus import documents, generate_text
from tests.support import to_multiset, make_df

CLEAN = range(200)
TOXIC = range(200, 240)
JUNK = range(240, 250)
COPIES = range(250, 270)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write clean, synthetic toxic and junk documents, then near-duplicates of clean ones. Label every other one."""
    rng = random.Random(0)
    texts = [generate_text(rng, 100) for _ in CLEAN]
    texts += [
        f"{generate_text(rng, 100)} {'1d10t' if doc_id % 2 else 'idiot'}"
        for doc_id in TOXIC
    ]
    texts += ["buy now " * 40 for _ in JUNK]
    texts += [f"{texts[i]} {generate_text(rng, 3)}" for i in range(len(COPIES))]
    tables_dir = tmp_path_factory.mktemp("tables")
    documents(spark, texts).write.parquet(f"{tables_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(0, len(texts), 2)]
    make_df(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    return str(tables_dir)


def run_stages(spark, docs, tables_dir):
    return [
        docs := written(stage(spark, docs, tables_dir))
        for _, stage in corpus_pipeline.STAGES
    ]


def test_each_stage_removes_only_targeted_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    results = run_stages(spark, docs, tables)
    high_quality, non_toxic, deduped, mixed, encoded = (
        {row.doc_id for row in result.collect()} for result in results
    )
    assert high_quality == {*CLEAN, *TOXIC, *COPIES}
    assert non_toxic == {*CLEAN, *COPIES}
    assert deduped == {*CLEAN}
    assert mixed < deduped and 70 < len(mixed) < 130
    assert encoded == mixed
    assert all(result.schema == docs.schema for result in results[:-1])
    assert to_multiset(corpus_pipeline.run(spark, tables)) == to_multiset(results[-1])


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, odd, tables):
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = stage(spark, odd, tables)
        assert filtered_df.columns == odd.columns
        assert to_multiset(filtered_df) <= to_multiset(odd)
    assert (
        encode(spark, odd, tables).where("token_ids IS NOT NULL").count() == odd.count()
    )


def test_stages_handle_empty_input(spark, empty, tables):
    assert [result.count() for result in run_stages(spark, empty, tables)] == [0] * 5

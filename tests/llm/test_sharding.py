import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from feedgate.llm import queries
from feedgate.llm.sharding import assign_shards, write_shards
from tests.support import to_multiset


def make_skewed_df(spark):
    """Build sources with contiguous ids: one with a third of the rows, four others, and about 600 with one row each."""
    source = "CASE WHEN id < 1000 THEN 'hot' WHEN id < 2400 THEN concat('s', id DIV 400) ELSE concat('tiny', id) END"
    return spark.range(3001).selectExpr("id AS doc_id", f"{source} AS source")


def assert_balanced_and_contiguous(rows, num_shards):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert slots.keys() <= set(range(num_shards))
    sizes = [len(slots[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_each_shard_preserves_source_proportions(spark, many_tasks):
    rows = assign_shards(make_skewed_df(spark), 7).collect()
    assert_balanced_and_contiguous(rows, 7)
    totals = Counter(
        row.source.rstrip("0123456789") if "tiny" in row.source else row.source
        for row in rows
    )
    counts = Counter(
        (row.shard, "tiny" if "tiny" in row.source else row.source) for row in rows
    )
    for shard in range(7):
        for source, total in totals.items():
            assert (
                abs(counts[shard, source] - total / 7)
                <= (0.25 if source == "tiny" else 0.08) * total / 7
            )


def test_source_counts_are_within_two_rows_of_even_split_without_tiny_sources(spark):
    rows = assign_shards(make_skewed_df(spark).where("doc_id < 2400"), 11).collect()
    totals = Counter(row.source for row in rows)
    counts = Counter((row.shard, row.source) for row in rows)
    assert all(
        abs(counts[shard, source] - total / 11) < 2
        for shard in range(11)
        for source, total in totals.items()
    )


def test_order_depends_on_seed_not_partitioning(spark):
    assignments = to_multiset(assign_shards(make_skewed_df(spark), 5))
    assert assignments == to_multiset(
        assign_shards(make_skewed_df(spark).repartition(3), 5)
    )
    assert assignments != to_multiset(assign_shards(make_skewed_df(spark), 5, seed=1))


def test_assigns_slots_to_edge_case_rows_with_more_shards_than_rows(odd, empty):
    sharded_df = assign_shards(odd, 40)
    assert_balanced_and_contiguous(sharded_df.collect(), 40)
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        odd.drop("shard", "slot")
    )
    assert assign_shards(empty, 40).collect() == []


def test_written_shards_are_in_slot_order(spark, tmp_path, many_tasks):
    write_shards(assign_shards(make_skewed_df(spark), 3), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(1000))


def test_shard_manifest_matches_corpus(spark, snapshot_dir):
    rows = queries.shards(spark, snapshot_dir).collect()
    assert_balanced_and_contiguous(rows, 40)
    docs = spark.read.parquet(f"{snapshot_dir}/documents.parquet").collect()
    contents = {doc.doc_id: (doc.text or "").encode() for doc in docs}
    expected = [
        (doc_id, len(content) + 16, zlib.crc32(content), "rows")
        for doc_id, content in contents.items()
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)

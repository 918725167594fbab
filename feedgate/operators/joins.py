"""Joins that avoid shuffling wide rows where possible and handle key skew.

Every broadcast is guarded by a row count, size estimate or fixed bound, and each join has a fallback above the limit.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions import sql
from feedgate.runtime import (
    PersistFn,
    checkpoint,
    materialize,
    get_target_parallelism,
    run_with_metrics,
)

# Explicit broadcast thresholds: in bytes for arbitrary rows, or in rows for a few fixed-width columns.
BROADCAST_BYTES = 64 * 1024 * 1024
BROADCAST_ROWS = 2_000_000

# A single task can easily handle this many narrow rows, even if they all share a key.
ONE_TASK_ROWS = 500_000

# A hot key is salted until each of its buckets holds at most 1 / _MAX_HOT_KEYS of all rows.
_MAX_HOT_KEYS = 1000

# Size, in 64-bit words, of the bitmap that approximates a large key set.
_KEY_BITMAP_WORDS = 2_000_000


def estimate_row_bytes(columns: Iterable[str]) -> str:
    """Build SQL for a conservative estimate of the bytes that ``columns`` take up in a row."""
    return f"octet_length(to_json(struct({', '.join(columns)})))"


def flag_rows(
    rows: DataFrame, flags: DataFrame, at_most: int, persist_fn: PersistFn
) -> DataFrame:
    """Join the boolean columns of ``flags`` to wide ``rows`` on ``row_id``, defaulting to false for unmatched rows.

    ``flags`` has ``at_most`` rows. If that exceeds the broadcast threshold, the flags of 64 consecutive IDs are
    packed into one bitmap word. Only if the bitmap is still too large are the wide rows shuffled, once, and then
    persisted. IDs are unique, so that shuffle cannot be skewed. It uses at least as many partitions as ``rows``
    has, so a larger input produces more partitions rather than larger ones.
    """
    flag_cols = [name for name in flags.columns if name != "row_id"]
    input_cols = [sql.name(column) for column in rows.columns]
    if at_most <= BROADCAST_ROWS:
        joined = rows.join(F.broadcast(flags), "row_id", "left")
        return joined.selectExpr(
            *input_cols, *(f"{name} IS TRUE AS {name}" for name in flag_cols)
        )

    word_index = F.expr("shiftright(row_id, 6) AS _word")
    bit_mask = "shiftleft(1L, int(row_id & 63))"
    packed_flags = (
        F.expr(f"bit_or(IF({name}, {bit_mask}, 0L)) AS {name}") for name in flag_cols
    )
    bitmap = checkpoint(flags.groupBy(word_index).agg(*packed_flags))
    can_broadcast = bitmap.count() <= BROADCAST_ROWS
    indexed = rows.select("*", word_index)
    if not can_broadcast:
        indexed = indexed.repartition(
            max(get_target_parallelism(rows.sparkSession), rows.rdd.getNumPartitions()),
            "_word",
        )
    joined = indexed.join(
        F.broadcast(bitmap) if can_broadcast else bitmap, "_word", "left"
    )
    flagged = joined.selectExpr(
        *input_cols,
        *(f"({name} & {bit_mask} != 0) IS TRUE AS {name}" for name in flag_cols),
    )
    return flagged if can_broadcast else materialize(persist_fn(flagged))


def filter_by_row_ids(rows: DataFrame, ids: DataFrame, at_most: int) -> DataFrame:
    """Return the wide ``rows`` whose ``row_id`` is in ``ids``, which has ``at_most`` rows."""
    ids = ids.select("row_id")
    return rows.join(
        F.broadcast(ids) if at_most <= BROADCAST_ROWS else ids, "row_id", "left_semi"
    )


def filter_by_key_range(rows: DataFrame, ranges: Mapping[str, Sequence]) -> DataFrame:
    """Filter ``rows`` to the min/max range of each key column to enable statistics-based data skipping.

    With time-based or sequential keys, a small batch can skip nearly all of a large table. Doubles and
    non-ASCII bounds are not used, because ORC orders NaN and some characters differently from Spark. Rows with
    a null key column match no range, but are retained so that they can be detected downstream.
    """
    dtypes = dict(rows.dtypes)
    has_null_key = F.expr(" OR ".join(f"{sql.name(name)} IS NULL" for name in ranges))
    for name, (low, high) in ranges.items():
        if dtypes[name] in ("string", "int", "bigint") and f"{low}{high}".isascii():
            rows = rows.where(
                F.col(sql.name(name)).between(F.lit(low), F.lit(high)) | has_null_key
            )
    return rows


def anti_join_keys(rows: DataFrame, keys: DataFrame, key_bytes: int) -> DataFrame:
    """Anti-join the wide ``rows`` against the materialized ``keys``, whose size is ``key_bytes``.

    If the keys are too large to broadcast, a fixed-size bitmap (a single-hash Bloom filter) is broadcast instead.
    Only possible matches are shuffled for the exact anti-join. The rest are scanned separately, without a shuffle.
    """
    if key_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(keys), keys.columns, "left_anti")
    key_hash = f"xxhash64({', '.join(map(sql.name, keys.columns))})"
    word_index = F.expr(
        f"pmod(shiftright({key_hash}, 6), {_KEY_BITMAP_WORDS}) AS _word"
    )
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = keys.groupBy(word_index).agg(F.expr(f"bit_or({bit_mask}) AS _bits"))
    with_bitmap = rows.select("*", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    may_match = F.expr(f"(_bits & {bit_mask} != 0) IS TRUE")
    unmatched = with_bitmap.where(may_match).join(keys, keys.columns, "left_anti")
    return with_bitmap.where(~may_match).unionByName(unmatched).drop("_word", "_bits")


def prefilter_by_key_hash(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], at_most: int
) -> DataFrame:
    """Reduce a large table's shuffle by dropping rows that cannot match ``lookup``, which has ``at_most`` rows.

    The lookup's key hashes are broadcast, and only rows with a matching hash are kept from the scan.
    """
    if at_most > BROADCAST_ROWS:
        return rows
    key_hash = F.xxhash64(*map(sql.name, key))
    hashes = lookup.select(key_hash.alias("_wanted_hash"))
    return rows.join(
        F.broadcast(hashes), key_hash == F.col("_wanted_hash"), "left_semi"
    )


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the hash and salt bucket count of the most frequent keys, in at most ``_MAX_HOT_KEYS`` rows.

    Uses one pass over the key columns, with one fixed-size sketch per task. Estimation errors affect only
    partition balance, not correctness.
    """
    hashes = rows.select(F.xxhash64(*key).alias("hash")).coalesce(
        get_target_parallelism(rows.sparkSession)
    )
    top_k = hashes.selectExpr(
        f"approx_top_k(hash, {_MAX_HOT_KEYS}, {5 * _MAX_HOT_KEYS}) AS top",
        "count(*) AS total",
    )
    counts = top_k.selectExpr("total", "inline(top)")
    return counts.selectExpr(
        "item AS _hash", f"int(ceil(count / total * {_MAX_HOT_KEYS})) AS _parts"
    ).where("_parts > 1")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    *,
    spread_by: Column | str,
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting hot keys to distribute their rows across tasks.

    Only the ``lookup`` rows of hot keys are replicated. ``spread_by`` must vary within a key and be deterministic
    across task retries. Pass ``hot`` if ``find_hot_keys`` can run on a cheaper source than ``rows``.
    """
    # Checkpoint the non-deterministic estimates so that both sides use the same bucket count for each key.
    salt_counts = F.broadcast(
        checkpoint(find_hot_keys(rows, key) if hot is None else hot)
    )

    def add_salt_counts(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", F.xxhash64(*key)).join(
            salt_counts, "_hash", "left"
        )

    num_salts = F.coalesce("_parts", F.lit(1))
    salted = add_salt_counts(rows).withColumn(
        "_part", F.pmod(F.hash(spread_by), num_salts)
    )
    replicated = add_salt_counts(lookup).withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = salted.drop("_hash", "_parts").join(
        replicated.drop("_hash", "_parts"), [*key, "_part"], how
    )
    return joined.drop("_part")


def adaptive_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    *,
    spread_by: Column | str,
    at_most: int,
) -> DataFrame:
    """Left-join ``at_most`` narrow ``rows`` to ``lookup``, salting unless there are too few for skew to matter."""
    if at_most <= ONE_TASK_ROWS:
        return rows.join(lookup, list(key), "left")
    return salted_join(rows, lookup, key, spread_by=spread_by, how="left")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    *,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join a typically small ``lookup``: broadcast it if it fits, otherwise use a salted join."""
    lookup, size = run_with_metrics(
        lookup,
        checkpoint,
        bytes=f"coalesce(sum({estimate_row_bytes(map(sql.name, lookup.columns))}), 0)",
    )
    if size["bytes"] <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(key), how)
    return salted_join(rows, lookup, key, spread_by=spread_by, how=how)

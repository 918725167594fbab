"""Sharding that preserves the corpus's source mixture in every shard, using proportional stratified interleaving.

The rows of each source are ranked in a seeded random order and spaced evenly over [0, 1) by fractional rank. Once
sorted by that value, any contiguous range contains every source in proportion, so shards are just contiguous ranges.

Both rankings split [0, 1) into slices and derive each slice's starting rank from the slice counts, so no task has
to process an entire source.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.draws import uniform
from feedgate.runtime import get_target_parallelism, written

_SLICES_PER_TASK = 8


def assign_shards(
    docs: DataFrame, num_shards: int, *, by: str = "source", seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the row's consecutive zero-based position within its shard.

    Shard sizes differ by at most one row, and the result does not depend on how ``docs`` is partitioned. The text is
    not used and every column is shuffled twice, so pass only the columns needed in the output.

    Null is treated as its own source. Duplicate rows and rows with a duplicate or null ``doc_id`` each get their own
    slot. If there are fewer rows than shards, some shards are empty. Existing ``shard`` and ``slot`` columns are
    replaced, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = docs.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        F.struct(by).alias("stratum"),
        uniform("doc_id", "shuffle", seed).alias("place"),
        F.col("doc_id").alias("tie"),
    )
    # Give each source its own random offset. Otherwise all small sources would end up in the middle shard.
    interleaved_df = _rank_within_strata(keyed_df).select(
        "row",
        F.lit(0).alias("stratum"),
        ((F.col("rank") + uniform("stratum", "phase", seed)) / F.col("size")).alias(
            "place"
        ),
        F.col("stratum").alias("tie"),
    )
    sharded_df = _rank_within_strata(interleaved_df).withColumn(
        "shard", F.expr(f"int(rank * {num_shards} DIV size)")
    )
    return sharded_df.selectExpr(
        "row.*",
        "shard",
        f"rank - (shard * size + {num_shards - 1}) DIV {num_shards} AS slot",
    )


def _rank_within_strata(df: DataFrame) -> DataFrame:
    """Add the ``size`` of each row's ``stratum`` and its zero-based ``rank`` in it, ordered by ``place``, ``tie``."""
    num_slices = _SLICES_PER_TASK * get_target_parallelism(df.sparkSession)
    df = written(df.withColumn("slice", F.floor(F.col("place") * num_slices)))
    stratum_window = Window.partitionBy("stratum")
    offsets_df = df.groupBy("stratum", "slice").count()
    offsets_df = offsets_df.select(
        "stratum",
        "slice",
        (F.sum("count").over(stratum_window.orderBy("slice")) - F.col("count")).alias(
            "start"
        ),
        F.sum("count").over(stratum_window).alias("size"),
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("stratum", "slice").orderBy("place", "tie")
    )
    return df.join(offsets_df, ["stratum", "slice"]).withColumn(
        "rank", F.col("start") + rank_in_slice - 1
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new ``output_dir``, as Parquet files under ``shard=N``.

    A large shard is written by multiple tasks. Reading its files in name order yields the rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)

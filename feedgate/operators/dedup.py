"""Deduplicate rows by key within a batch, and report the duplicates and their conflicts.

The first row in source order is selected with an aggregation rather than a window, so duplicates of a hot key
are combined map-side instead of being shuffled to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.contracts import FeedContract
from feedgate.functions import sql
from feedgate.operators.joins import lookup_join


def keep_first(rows: DataFrame, group_cols: Sequence[str], order: str) -> DataFrame:
    """Return each group's first row by the SQL expression ``order``, with the group's row count as ``copies``."""
    value_cols = ", ".join(
        sql.name(column) for column in rows.columns if column not in group_cols
    )
    first_rows = rows.groupBy(*map(sql.name, group_cols)).agg(
        F.expr(f"min_by(struct({value_cols}), {order}) AS _first"),
        F.count("*").alias("copies"),
    )
    return first_rows.selectExpr("*", "_first.*").selectExpr(
        *map(sql.name, rows.columns), "copies"
    )


def first_row_ids(keys: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the first ``row_id`` in source order and the row count (``copies``) for each batch and key."""
    return keys.groupBy(*key_cols, "process_date").agg(
        F.min_by("row_id", "position").alias("row_id"), F.count("*").alias("copies")
    )


def repeats(keys: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the duplicates per batch and key in the persisted ``keys``, with the first row's ID as ``kept_row_id``."""
    group_cols = ["process_date", *key_cols]
    first_rows = (
        first_row_ids(keys, key_cols)
        .where("copies > 1")
        .selectExpr(*group_cols, "row_id AS kept_row_id")
    )
    return lookup_join(keys, first_rows, group_cols, spread_by="row_id").where(
        "row_id != kept_row_id"
    )


def find_duplicate_candidates(records: DataFrame, contract: FeedContract) -> DataFrame:
    """Return records whose hash of batch and key is not unique: all duplicates, plus rare hash collisions.

    The check reads only key columns, so few rows need a full comparison.
    """
    key_sql = ", ".join(
        contract[target].type.value(sql.name(target)) for target in contract.key
    )
    hashed = records.selectExpr("*", f"xxhash64(process_date, {key_sql}) AS _group")
    duplicate_hashes = (
        hashed.groupBy("_group").count().where("count > 1").select("_group")
    )
    return lookup_join(hashed, duplicate_hashes, ["_group"], spread_by="row_id").drop(
        "_group"
    )


def find_conflicts(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``copies``, distinct ``versions`` and ``differing_columns`` for each group with more than one row."""
    value_cols = [column for column in rows.columns if column not in group_cols]
    versions = rows.groupBy(*map(sql.name, rows.columns)).agg(
        F.count("*").alias("_copies")
    )

    def build_conflict_expr(column: str) -> str:
        col = sql.name(column)
        return f"IF(min({col}) != max({col}) OR count({col}) NOT IN (0, count(*)), {sql.literal(column)}, NULL)"

    return (
        versions.groupBy(*map(sql.name, group_cols))
        .agg(
            F.sum("_copies").alias("copies"),
            F.count("*").alias("versions"),
            F.expr(
                f"concat_ws(',', {sql.array(map(build_conflict_expr, value_cols))}) AS differing_columns"
            ),
        )
        .where("copies > 1")
    )

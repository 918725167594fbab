"""Resolve the merge action for each row when merging any number of batches into a table.

The result is equivalent to loading the batches sequentially in batch key order, but the table is scanned once
and only its key columns are read. Wide rows are not involved; they are joined to their actions later by row ID.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.contracts import FeedContract
from feedgate.functions import sql
from feedgate.operators import joins
from feedgate.operators.dedup import first_row_ids
from feedgate.operators.validation import typed_cells, typed_column, valid_rows
from feedgate.runtime import checkpoint


def resolve_merge_actions(
    keys: DataFrame, key_cols: Sequence[str], stored: DataFrame | None, upsert: bool
) -> DataFrame:
    """Return a merge action for the first source row of each batch and key. Rows with no action are duplicates.

    ``stored`` holds the target table's keys. Its other columns are passed through as a set of values per key.
    In addition to the key, ``process_date`` and ``row_id``, each action has:

    * ``is_stored``: the key already exists in the table;
    * ``first_batch``: the earliest batch that contains the key;
    * ``is_known``: the key would exist in the table by the time this row's batch is loaded;
    * ``wins``: this row is in the table once all batches are loaded.
    """
    rows = first_row_ids(keys, key_cols).drop("copies")
    passthrough_cols = []
    if stored is not None:
        passthrough_cols = [name for name in stored.columns if name not in key_cols]
        rows = rows.unionByName(stored, allowMissingColumns=True)
    # After deduplication, even a hot key has at most one row per batch plus its stored row.
    key_window = Window.partitionBy(*key_cols)
    aggs = {name: F.collect_set(name) for name in passthrough_cols} | {
        "first_batch": F.min("process_date"),
        "last_batch": F.max("process_date"),
        "is_stored": F.max(F.isnull("row_id")),
    }
    incoming = rows.withColumns(
        {name: agg.over(key_window) for name, agg in aggs.items()}
    ).where("row_id IS NOT NULL")
    flagged = incoming.selectExpr(
        "*", "is_stored OR first_batch < process_date AS is_known"
    )
    write_condition = "process_date = last_batch" if upsert else "NOT is_known"
    return flagged.selectExpr("* EXCEPT (last_batch)", f"{write_condition} AS wins")


def find_changed_cells(
    records: DataFrame, stored: DataFrame, contract: FeedContract
) -> DataFrame:
    """Return the cells of ``stored`` that upserting ``records`` would change, with the source ``row_id``.

    ``change_kind`` is ``filled``, ``cleared`` or ``changed``. Comparison is null-safe, and NaN equals NaN.
    """
    key_cols = [sql.name(target) for target in contract.key]
    incoming_keys = valid_rows(
        records, contract, "row_id", "process_date", *contract.key
    )
    # Spark also applies the window group limit before the shuffle, so a hot key sends one row per task.
    rank = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(F.desc("process_date"), "row_id")
    )
    latest_keys = incoming_keys.withColumn("_rank", rank).where("_rank = 1")
    # Match on key columns first, so that only the matched wide rows need to be shuffled.
    matched_keys = checkpoint(latest_keys.join(stored, contract.key, "left_semi"))
    match_count = matched_keys.count()
    old_rows = joins.prefilter_by_key_hash(
        stored, matched_keys, contract.key, match_count
    )
    new_rows = joins.filter_by_row_ids(records, matched_keys, match_count).selectExpr(
        *(typed_column(contract, column) for column in ["row_id", *contract.key]),
        f"{sql.array(map(sql.name, contract.targets))} AS cells",
    )

    def classify_change(old: str, new: str) -> str:
        return f"IF({old} <=> {new}, NULL, IF({old} IS NULL, 'filled', IF({new} IS NULL, 'cleared', 'changed')))"

    value_exprs = {
        target: expr
        for target, expr in typed_cells(contract).items()
        if target not in contract.key
    }
    change_kinds = sql.array(
        classify_change(sql.name(target), expr) for target, expr in value_exprs.items()
    )
    joined = new_rows.join(old_rows, contract.key).selectExpr(
        *key_cols, "row_id", f"{change_kinds} AS _kinds"
    )
    changes = joined.selectExpr(
        *key_cols, "row_id", "posexplode_outer(_kinds) AS (_index, change_kind)"
    )
    return changes.where("change_kind IS NOT NULL").selectExpr(
        *key_cols,
        f"{sql.text_array(value_exprs)}[_index] AS column_name",
        "change_kind",
        "row_id",
    )

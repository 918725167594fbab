"""Stage a feed's validated rows: valid rows go to its table, and all others to quarantine."""

import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from feedgate.contracts import ContractError, FeedContract
from feedgate.functions import reasons, sql
from feedgate.operators import joins, merge
from feedgate.operators.keys import NULL_STORED_KEY, RowKey
from feedgate.operators.quarantine import to_quarantine_rows
from feedgate.operators.validation import IS_VALID, to_table_rows, typed_cells
from feedgate.runtime import (
    checkpoint,
    materialize,
    run_concurrently,
    holding,
    compute_metrics,
    run_with_metrics,
)
from feedgate.sources.ledger import BatchReport
from feedgate.sources.tables import Table
from feedgate.sources.warehouse import LEDGER, QUARANTINE, UNMERGED, Commit, Warehouse

_DELIVERY_COLUMNS = (
    StructType().add("process_date", StringType()).add("row_id", LongType())
)
# An upsert keeps the row with the highest precedence. Stored rows without these columns rank lowest.
_PRECEDENCE = "struct(process_date, ~row_id AS earliness)"
# Below this many batches, each batch gets its own counter and no extra scan is needed to count rows.
_BATCH_COUNTERS = 1000


class SchemaDrift(Exception):
    """The stored table has a missing key column, a null key value, or a column type that differs from the contract."""


@dataclass(frozen=True)
class LoadOptions:
    """Options for validating and merging rows.

    Attributes:
        loaded_at: The ingestion time on every row, in epoch seconds.
        restamp: After an upsert, move the whole table to the month partition of the last batch with a valid row.
            Otherwise each row stays in the month partition of its source batch.
        any_order: Store each row's ``process_date`` and ``row_id``, so that an upsert keeps the first row of
            the highest batch key regardless of load order. Otherwise the batch loaded last wins.
        joined_keys: Compare keys as '@'-joined strings, as legacy tables did, rather than column by column.
        skip_corrupt_files: Skip unreadable files instead of failing. Their keys are treated as not stored.
        wide_zones: Accept full and European time zone names in every time column, regardless of its contract.
    """

    loaded_at: int = field(default_factory=lambda: int(time.time()))
    restamp: bool = True
    any_order: bool = False
    joined_keys: bool = False
    skip_corrupt_files: bool = False
    wide_zones: bool = False

    def table_schema(self, contract: FeedContract) -> StructType:
        return (
            StructType([*contract.table_schema, *_DELIVERY_COLUMNS])
            if self.any_order
            else contract.table_schema
        )


def feed_table(warehouse: Warehouse, contract: FeedContract) -> Table:
    """Return the feed's target table, which has one row per key."""
    if not contract.key:
        raise ContractError(f"{contract.feed} has no key to merge by")
    return warehouse.table(_folder_name(warehouse, contract))


def _folder_name(warehouse: Warehouse, contract: FeedContract) -> str:
    reserved_names = (QUARANTINE, LEDGER, UNMERGED, warehouse.names.quarantine)
    if contract.feed in reserved_names or contract.feed.startswith(("_", ".")):
        raise ContractError(f"a feed cannot be named {contract.feed!r}")
    return contract.feed


def stage_split(
    commit: Commit,
    validated: DataFrame,
    contract: FeedContract,
    loaded_at: int,
    carry: Sequence[str] = (),
) -> None:
    """Append cached, validated rows to the feed's unmerged table or the unmerged quarantine, based only on validity."""
    warehouse = commit.warehouse
    validated = materialize(validated)
    table = warehouse.table(f"{UNMERGED}/{_folder_name(warehouse, contract)}")
    valid = to_table_rows(validated.where(IS_VALID), contract, loaded_at, carry)
    invalid = to_quarantine_rows(
        validated.where(f"NOT {IS_VALID}"), contract, loaded_at, carry=carry
    )
    run_concurrently(
        warehouse.spark,
        lambda: commit.write(table, valid),
        lambda: commit.reject(invalid, f"{UNMERGED}/{QUARANTINE}"),
    )


def stage_merge(
    commit: Commit, df: DataFrame, contract: FeedContract, options: LoadOptions
) -> list[BatchReport]:
    """Merge cached, validated rows from any number of batches into the table. Return a report per non-empty batch."""
    return _Merge(commit, contract, options).stage(df)


def check_schema_drift(
    table: Table, stored: StructType, declared: StructType, key: Sequence[str]
) -> None:
    """Raise ``SchemaDrift`` if files with the ``stored`` schema cannot be read with the ``declared`` schema."""
    stored_types = _types_by_name(stored)
    declared_types = _types_by_name(declared)
    if missing := [column for column in key if column.lower() not in stored_types]:
        raise SchemaDrift(f"{table.path} lacks the key columns {missing}")
    if mismatched := [
        name
        for name, dtype in declared_types.items()
        if stored_types.get(name, dtype) != dtype
    ]:
        raise SchemaDrift(
            f"{table.path} holds {mismatched} under other types than are declared"
        )


def _types_by_name(schema: StructType) -> dict[str, str]:
    return {column.name.lower(): column.dataType.simpleString() for column in schema}


def _totals_aggregate(condition: str) -> str:
    """Build the SQL aggregate expression that computes ``totals`` for ``_count_per_batch``."""
    counters = ", ".join(
        f"approx_top_k({batch}, {_BATCH_COUNTERS}, {_BATCH_COUNTERS})"
        for batch in ("process_date", f"IF({condition}, process_date, NULL)")
    )
    return f"struct(collect_set(process_date), count(*), count_if({condition}), {counters})"


def _count_per_batch(
    rows: DataFrame, condition: str, totals: Sequence
) -> dict[str, tuple[int, int]]:
    """Return the exact total row count and the count matching ``condition`` for each batch key.

    ``approx_top_k`` is exact until it runs out of counters, so its counts are used only when there are fewer
    distinct batch keys than counters. Otherwise the rows are scanned again.
    """
    batches, total, matched, total_by_batch, matched_by_batch = totals
    if len(batches) <= 1:
        return dict.fromkeys(batches, (total, matched))
    if len(batches) < _BATCH_COUNTERS:
        matched_by_batch = dict(matched_by_batch)
        return {
            batch: (total, matched_by_batch.get(batch, 0))
            for batch, total in total_by_batch
        }
    counts = rows.groupBy("process_date").agg(
        F.count("*"), F.count_if(F.expr(condition))
    )
    return {batch: (total, matched) for batch, total, matched in counts.collect()}


class _Merge:
    """Stages a merge. Counts, key ranges, sizes and file lists are observed on existing jobs to avoid extra scans."""

    def __init__(self, commit: Commit, contract: FeedContract, options: LoadOptions):
        self.commit = commit
        self.contract = contract
        self.options = options
        self.key = RowKey(contract, options.joined_keys)
        self.table = feed_table(commit.warehouse, contract)
        self.schema = options.table_schema(contract)
        commit.claim(self.table)
        self.layouts = self.table.layouts(options.skip_corrupt_files)
        for layout in self.layouts:
            check_schema_drift(self.table, layout.schema, self.schema, contract.key)

    def stage(self, validated: DataFrame) -> list[BatchReport]:
        row_counts, key_ranges = self._count_and_bound(validated)
        valid_count = sum(valid for _, valid in row_counts.values())
        last_batch = max(
            (batch for batch, (_, valid) in row_counts.items() if valid), default=None
        )
        decisions, metrics = self._verdicts(
            self.key.of_checked(validated), valid_count, key_ranges
        )
        flags = decisions.selectExpr("row_id", "true AS is_first", "wins")
        with holding() as cache:
            flagged = joins.flag_rows(
                validated.drop("position"), flags, valid_count, cache
            )
            jobs = [
                lambda: _count_per_batch(decisions, "is_known", metrics["totals"]),
                lambda: self._reject(flagged),
            ]
            if last_batch:
                jobs.append(
                    lambda: self._write_winners(flagged, decisions, metrics, last_batch)
                )
            key_counts, *_ = run_concurrently(validated.sparkSession, *jobs)
        return [
            self._report(batch, *row_counts[batch], *key_counts.get(batch, (0, 0)))
            for batch in sorted(row_counts)
        ]

    def _count_and_bound(
        self, df: DataFrame
    ) -> tuple[dict[str, tuple[int, int]], dict[str, Sequence]]:
        """Populate the cache. Return total and valid row counts per batch, and the min and max of each key column."""
        typed_exprs = typed_cells(self.contract)
        key_exprs = {
            f"part_{i}": typed_exprs[column]
            for i, column in enumerate(self.contract.key)
        }
        valid_key_exprs = (
            f"IF({IS_VALID}, {expr}, NULL) AS {alias}"
            for alias, expr in key_exprs.items()
        )
        range_exprs = {
            alias: f"array(min({alias}), max({alias}))" for alias in key_exprs
        }
        projected = df.selectExpr("process_date", "failed_reason", *valid_key_exprs)
        stats = compute_metrics(
            projected, totals=_totals_aggregate(IS_VALID), **range_exprs
        )
        return _count_per_batch(df, IS_VALID, stats["totals"]), dict(
            zip(self.contract.key, map(stats.get, key_exprs))
        )

    def _verdicts(
        self, keys: DataFrame, row_count: int, key_ranges: dict[str, Sequence]
    ) -> tuple[DataFrame, dict]:
        """Return the merge decisions and their metrics.

        The decisions are checkpointed so that the table, the quarantine and the ledger stay consistent.
        """
        stored_keys = (
            self._holders(keys, row_count, key_ranges)
            if self.layouts and row_count
            else None
        )
        decisions = merge.resolve_merge_actions(
            keys, self.key.names, stored_keys, self.contract.upsert
        )
        metrics = {"totals": _totals_aggregate("is_known")}
        if stored_keys is None or not self.contract.upsert:
            decisions = decisions.select("row_id", "process_date", "is_known", "wins")
        else:
            if self.options.any_order:
                is_superseded = f"(array_max(precedence) >= {_PRECEDENCE}) IS TRUE"
                decisions = decisions.withColumn(
                    "wins", F.expr(f"wins AND NOT {is_superseded}")
                )
            decisions = decisions.drop("first_batch", "precedence")
            metrics["hit_files"] = "collect_set(IF(wins, file, NULL))"
            metrics["replaced_bytes"] = (
                f"coalesce(sum(IF(wins AND is_stored, {joins.estimate_row_bytes(self.key.names)}, 0)), 0)"
            )
        try:
            return run_with_metrics(decisions, checkpoint, **metrics)
        except Exception as error:
            if NULL_STORED_KEY in str(error):
                raise SchemaDrift(f"{self.table.path}: {NULL_STORED_KEY}") from error
            raise

    def _holders(
        self, keys: DataFrame, row_count: int, key_ranges: dict[str, Sequence]
    ) -> DataFrame:
        """Return the stored keys that may match incoming keys.

        Includes ``file`` for upserts, and ``precedence`` when ``any_order`` is set.
        """
        stored = self.table.read(
            self.schema, skip_corrupt_files=self.options.skip_corrupt_files
        )
        extra_columns = ["_metadata.file_path AS file"] if self.contract.upsert else []
        if self.options.any_order:
            extra_columns.append(f"{_PRECEDENCE} AS precedence")
        # Range filtering is unsafe for joined keys: equal strings can come from very different column values.
        in_range = (
            stored
            if self.options.joined_keys
            else joins.filter_by_key_range(stored, key_ranges)
        )
        return joins.prefilter_by_key_hash(
            self.key.of_stored(in_range, *extra_columns),
            keys,
            self.key.names,
            row_count,
        )

    def _reject(self, flagged: DataFrame) -> None:
        reason = f"""CASE
            WHEN NOT {IS_VALID} THEN failed_reason
            WHEN NOT is_first THEN {sql.literal(reasons.DUPLICATE_IN_BATCH)}
            ELSE {sql.literal(reasons.DUPLICATE_IN_TABLE)}
        END"""
        # A row superseded in an upsert counts as replaced, not rejected.
        rejected = flagged.where("NOT is_first" if self.contract.upsert else "NOT wins")
        self.commit.reject(
            to_quarantine_rows(rejected, self.contract, self.options.loaded_at, reason)
        )

    def _write_winners(
        self,
        df: DataFrame,
        decisions: DataFrame,
        metrics: dict[str, Any],
        last_batch: str,
    ) -> None:
        passthrough_columns = _DELIVERY_COLUMNS.names if self.options.any_order else []
        rows = to_table_rows(
            df.where("wins"), self.contract, self.options.loaded_at, passthrough_columns
        )
        if not self.contract.upsert:
            self.commit.write(self.table, rows)
            return
        outdated = self._outdated_files(metrics.get("hit_files", []))
        if outdated:
            unchanged_rows = self._survivors(
                outdated, decisions, metrics["replaced_bytes"]
            )
            rows = rows.unionByName(unchanged_rows, allowMissingColumns=True)
        if self.options.restamp:
            rows = rows.withColumn("process_month", F.lit(last_batch[:6]))
        # Sort by key so that the next batch can skip most row groups using their statistics.
        sorted_rows = rows.sortWithinPartitions(
            "process_month", *map(sql.name, self.contract.key)
        )
        self.commit.write(
            self.table,
            sorted_rows,
            replacing=sorted(outdated),
            restamp=self.options.restamp,
        )

    def _outdated_files(self, matched_files: Sequence[Sequence[str]]) -> set[str]:
        """Return the files an upsert must rewrite: those with a replaced row or missing a declared column."""
        declared = _types_by_name(self.contract.table_schema).keys()
        old_schema_paths = (
            layout.paths
            for layout in self.layouts
            if declared - _types_by_name(layout.schema).keys()
        )
        return {unquote(uri) for uris in matched_files for uri in uris}.union(
            *old_schema_paths
        )

    def _survivors(
        self, outdated: set[str], decisions: DataFrame, replaced_bytes: int
    ) -> DataFrame:
        """Return the unchanged rows of the outdated files, preserving any columns dropped from the contract."""
        columns = {}
        for schema in self.schema, *(
            layout.schema
            for layout in self.layouts
            if outdated.intersection(layout.paths)
        ):
            for column in schema:
                columns.setdefault(column.name.lower(), column)
        skip = self.options.skip_corrupt_files
        stored = self.table.read(
            StructType([*columns.values()]),
            only=sorted(outdated),
            skip_corrupt_files=skip,
        )
        replaced = decisions.where("wins AND is_stored").select(*self.key.names)
        return joins.anti_join_keys(
            self.key.of_stored(stored, "*"), replaced, replaced_bytes
        ).drop(*self.key.names)

    def _report(
        self,
        batch: str,
        raw_count: int,
        valid_count: int,
        key_count: int,
        matched_count: int,
    ) -> BatchReport:
        return BatchReport(
            self.contract.feed,
            batch,
            "loaded",
            self.options.loaded_at,
            raw_rows=raw_count,
            invalid_rows=raw_count - valid_count,
            repeated_rows=valid_count - key_count,
            rejected_rows=0 if self.contract.upsert else matched_count,
            replaced_rows=matched_count if self.contract.upsert else 0,
            inserted_rows=key_count - matched_count,
        )

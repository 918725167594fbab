"""Register the cell-level rules as SQL functions.

These are SQL UDFs, which Spark inlines into the calling query, so no rows are serialized to Python.
"""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from feedgate.contracts import FeedContract
from feedgate.functions import late_rules, reasons, sql
from feedgate.functions.cell_types import BOOLEAN
from feedgate.functions.row_rules import RowRules
from feedgate.functions.times import TimePattern


def register_validator(spark: SparkSession, contract: FeedContract) -> None:
    """Register ``validate_<feed>(cells)``, which returns a row's first rejection reason, or an empty string if valid.

    ``cells`` is an array of the row's cells in declared order, such as ``array(* EXCEPT (row_id))``.
    """
    num_columns = len(contract.columns)
    rules = RowRules(contract, [f"get(cells, {index})" for index in range(num_columns)])
    reason = f"IF(size(cells) = {num_columns}, {rules.first_reason}, {sql.literal(reasons.COLUMN_COUNT)})"
    _register(
        spark,
        f"{sql.name('validate_' + contract.feed)}(cells ARRAY<STRING>) RETURNS STRING",
        reason,
    )


def register_functions(spark: SparkSession, usual_patterns: Iterable[str] = ()) -> None:
    """Register the SQL functions that take all their configuration as arguments.

    * ``validate_row(cells, feed, contract)`` returns a row's first rejection reason, or an empty string. ``cells``
      maps header names to cells, in any order, and ``contract`` is the JSON content of a contract file.
    * ``read_time(cell, pattern)`` parses a timestamp leniently, using a pattern that may vary per row. Any
      pattern works; those in ``usual_patterns`` are precompiled for performance.
    * ``read_boolean(cell)`` parses ``true`` and ``false`` case-insensitively.

    The parsers return null for null, empty or invalid input. ``validate_row`` and ``read_time`` also accept
    ``wide_zones => true``.
    """
    wide_zones_param = "wide_zones BOOLEAN DEFAULT false"
    reason = late_rules.first_reason("cells", "feed", "contract", "wide_zones")
    row_params = "cells MAP<STRING, STRING>, feed STRING, contract STRING"
    _register(
        spark, f"validate_row({row_params}, {wide_zones_param}) RETURNS STRING", reason
    )
    precompiled = {
        pattern: TimePattern(pattern).lenient_millis("cell")
        for pattern in usual_patterns
    }
    fallback = late_rules.lenient_millis("cell", "pattern", "wide_zones")
    millis = sql.case("IF(wide_zones, NULL, pattern)", precompiled, fallback)
    _register(
        spark,
        f"read_time(cell STRING, pattern STRING, {wide_zones_param}) RETURNS TIMESTAMP",
        f"timestamp_millis({millis})",
    )
    _register(
        spark,
        "read_boolean(cell STRING) RETURNS BOOLEAN",
        BOOLEAN.value_if_fits("cell"),
    )


def _register(spark: SparkSession, signature: str, body: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")

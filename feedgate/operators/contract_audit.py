"""Inspect and lint the contract. Each row of ``entries`` has an ``entry_no`` and one feed's ``entry_json``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from feedgate.functions import sql
from feedgate.functions.cell_types import TYPES_WITH_FORMAT, TYPES_WITHOUT_FORMAT

# Every loader of this contract format supports BASIC_TYPES; this one supports all of LOADABLE_TYPES.
BASIC_TYPES = ("string", "int", "double", "decimal", "boolean", "timestamp", "date")
LOADABLE_TYPES = (*TYPES_WITHOUT_FORMAT, *TYPES_WITH_FORMAT)

_ENTRY_TYPE = """name STRING, isOwerwrite BOOLEAN,
    cols ARRAY<STRUCT<name: STRING, colType: STRING, isPK: BOOLEAN, hiveName: STRING, format: STRING>>"""


def _parse_entries(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        "entry_no", f"from_json(entry_json, '{_ENTRY_TYPE}') AS entry"
    ).selectExpr(
        "entry_no",
        "entry.name AS feed",
        "entry.cols AS cols",
        "entry.isOwerwrite IS TRUE AS upsert",
        "entry_no > min(entry_no) OVER (PARTITION BY entry.name) AS is_shadowed",
    )


def get_effective_columns(entries: DataFrame) -> DataFrame:
    """Return one row per column of each feed's first contract entry."""
    effective_entries = _parse_entries(entries).where("NOT is_shadowed")
    return effective_entries.selectExpr(
        "feed", "upsert", "posexplode(cols) AS (place, col)"
    ).selectExpr(
        "feed",
        "place + 1 AS column_no",
        "col.name AS header_name",
        "col.hiveName AS target_name",
        "col.colType AS declared_type",
        "col.format AS declared_format",
        "col.isPK IS TRUE AS is_key",
        "IF(upsert, 'upsert', 'insert_only') AS merge_mode",
    )


def _one_of(value_expr: str, allowed_values: Iterable[str]) -> str:
    return f"array_contains({sql.text_array(allowed_values)}, {value_expr})"


_ENTRY_LINT_RULES = {
    "shadowed": "is_shadowed",
    "no_key": "exists(cols, col -> col.isPK) IS NOT TRUE",
}
_COLUMN_LINT_RULES = {
    "missing_format": _one_of("col.colType", TYPES_WITH_FORMAT)
    + " AND coalesce(col.format, '') = ''",
    "bad_format": "col.colType = 'decimal' AND NOT "
    + sql.matches("col.format", r"^([0-9]+,[0-9]+)?\z"),
    "repeated_header": "exists(slice(cols, 1, place), earlier -> earlier.name = col.name)",
    "repeated_target": "exists(slice(cols, 1, place), earlier -> lower(earlier.hiveName) = lower(col.hiveName))",
    # Normalization strips dots and surrounding whitespace from source headers, so such a name can never match.
    "unreachable_header": sql.matches("col.name", r"\.|^[\x00-\x20]|[\x00-\x20]\z"),
}


def _explode_violations(rules: dict[str, str]) -> str:
    violations = sql.array(
        f"IF({condition}, '{rule_name}', NULL)"
        for rule_name, condition in rules.items()
    )
    return f"explode(array_compact({violations})) AS fault"


def find_violations(
    entries: DataFrame, known_types: Iterable[str] = BASIC_TYPES
) -> DataFrame:
    """Return one row per lint violation across all entries. ``column_no`` is 0 for entry-level violations."""
    parsed = _parse_entries(entries)
    entry_violations = parsed.selectExpr(
        "entry_no", "0 AS column_no", _explode_violations(_ENTRY_LINT_RULES), "feed"
    )
    columns = parsed.selectExpr("*", "posexplode(cols) AS (place, col)")
    rules = {
        "unknown_type": f"{_one_of('col.colType', known_types)} IS NOT TRUE",
        **_COLUMN_LINT_RULES,
    }
    return entry_violations.union(
        columns.selectExpr("entry_no", "place + 1", _explode_violations(rules), "feed")
    )

"""Build SQL expressions that validate a row against a feed contract and report failure reasons.

One ``CASE`` branch per column would generate a method too large for the JVM to compile, and would evaluate a
regular expression for every cell. Columns are instead validated in small groups, in two steps:

1. Fast path: concatenate a group's cells and match them once against their common formats. Nearly all groups pass.
2. Fallback: validate each cell of the remaining groups against the full rules.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import batched
from typing import NamedTuple

from feedgate.contracts import ColumnSpec, FeedContract
from feedgate.functions import reasons, sql
from feedgate.functions.cell_types import STRING, CellType

_GROUP_SIZE = 16
_NO_FAILURES = (
    "CAST(array() AS ARRAY<STRUCT<index: INT, cell: STRING, reason: STRING>>)"
)


def dispatch_by_type(
    columns: Sequence[ColumnSpec], index: str, build_expr: Callable[[CellType], str]
) -> str:
    """Apply ``build_expr`` to the type of ``columns[index]``, where ``index`` is known only at run time."""
    indexes_by_expr = defaultdict(list)
    for position, column in enumerate(columns):
        indexes_by_expr[build_expr(column.type)].append(str(position))
    branches = " ".join(
        f"WHEN {index} IN ({', '.join(idxs)}) THEN {expr}"
        for expr, idxs in indexes_by_expr.items()
    )
    return f"CASE {branches} END" if branches else "NULL"


class _Check(NamedTuple):
    index: int
    column: ColumnSpec
    cell: str


class RowRules:
    """Row-level validation rules for ``contract``.

    ``cells`` holds one SQL expression per column, in declared order, and defaults to the contract's target columns.
    """

    def __init__(self, contract: FeedContract, cells: Sequence[str] | None = None):
        cells = cells or [sql.name(target) for target in contract.targets]
        # Non-key string cells cannot fail validation. Excluding them allows column pruning.
        self._checks = [
            _Check(index, column, cell)
            for index, (column, cell) in enumerate(
                zip(contract.columns, cells, strict=True)
            )
            if column.is_key or column.type is not STRING
        ]

    @property
    def failures(self) -> str:
        """An array of the failing cells in declared order, each with its column's ``index`` and its ``reason``."""
        group_exprs = (
            f"IF({_passes_fast_path(group)}, {_NO_FAILURES}, {_collect_failures(group)})"
            for group in batched(self._checks, _GROUP_SIZE)
        )
        return f"concat({', '.join(group_exprs) or _NO_FAILURES})"

    @property
    def first_reason(self) -> str:
        """The first failure reason in declared column order; an empty string, never null, for a valid row."""
        return f"coalesce(get({self.failures}, 0).reason, '')"

    @property
    def is_valid(self) -> str:
        return f"(size({self.failures}) = 0)"

    @property
    def has_key(self) -> str:
        """Whether all key cells are non-null and valid for their types, regardless of the other cells."""
        return sql.all_of(
            f"{cell} IS NOT NULL AND {column.type.fits(cell)}"
            for _, column, cell in self._checks
            if column.is_key
        )


def _passes_fast_path(checks: Sequence[_Check]) -> str:
    """Check that no key cell is null and every cell uses its common format, which implies that all are valid."""
    conditions = [f"{cell} IS NOT NULL" for _, column, cell in checks if column.is_key]
    if cell_types := {
        cell: column.type for _, column, cell in checks if column.type is not STRING
    }:
        coalesced = ", ".join(
            f"coalesce({cell}, {sql.literal(dtype.sample)})"
            for cell, dtype in cell_types.items()
        )
        regex = r"\n".join(dtype.plain for dtype in cell_types.values())
        conditions.append(sql.matches(rf"concat_ws('\n', {coalesced})", rf"^{regex}\z"))
    return sql.all_of(conditions)


def _collect_failures(checks: Sequence[_Check]) -> str:
    indexes, columns, cells = zip(*checks)
    index = f"{sql.array(map(str, indexes))}[i]"
    is_key = f"{sql.array(str(column.is_key) for column in columns)}[i]"
    header = f"{sql.text_array(column.header for column in columns)}[i]"
    is_invalid = f"IF(cell IS NULL, {is_key}, NOT {dispatch_by_type(columns, 'i', lambda dtype: dtype.fits('cell'))})"
    type_reason = dispatch_by_type(
        columns, "i", lambda dtype: dtype.reason(header, "cell")
    )
    reason = f"IF(cell IS NULL, {reasons.write(reasons.NULL_KEY, header=header)}, {type_reason})"
    failure = f"named_struct('index', {index}, 'cell', cell, 'reason', {reason})"
    return f"array_compact(transform({sql.array(cells)}, (cell, i) -> IF({is_invalid}, {failure}, NULL)))"

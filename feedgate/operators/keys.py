"""Project a feed's primary key into narrow columns with the same schema for incoming and stored rows."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.contracts import FeedContract
from feedgate.functions import sql
from feedgate.operators.validation import IS_VALID, typed_cells

NULL_STORED_KEY = "a stored row lacks a key cell"


def joined_key(key_exprs: Iterable[str]) -> str:
    """Build SQL that concatenates key values with '@'. Keys such as ('a@b', 'c') and ('a', 'b@c') collide."""
    return "concat_ws('@', " + ", ".join(f"string({expr})" for expr in key_exprs) + ")"


@dataclass(frozen=True)
class RowKey:
    """Typed key columns, or their '@' concatenation if ``joined``, aliased to avoid clashing with contract columns."""

    contract: FeedContract
    joined: bool = False

    @property
    def names(self) -> list[str]:
        return [
            f"_key_{index}"
            for index in range(1 if self.joined else len(self.contract.key))
        ]

    def _select_items(self, key_exprs: list[str]) -> list[str]:
        key_exprs = [joined_key(key_exprs)] if self.joined else key_exprs
        return [f"{expr} AS {name}" for expr, name in zip(key_exprs, self.names)]

    def of_checked(self, checked: DataFrame) -> DataFrame:
        """Select ``row_id``, ``position``, ``process_date`` and the key from the valid rows of ``checked``."""
        typed_exprs = typed_cells(self.contract)
        key_exprs = self._select_items(
            [typed_exprs[target] for target in self.contract.key]
        )
        return checked.where(IS_VALID).selectExpr(
            "row_id", "position", "process_date", *key_exprs
        )

    def of_stored(self, stored: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select ``extra_exprs`` and the key from a typed table. A null in any key column fails the job."""
        key_exprs = [
            f"coalesce({sql.name(target)}, raise_error('{NULL_STORED_KEY}'))"
            for target in self.contract.key
        ]
        return stored.selectExpr(*extra_exprs, *self._select_items(key_exprs))


def find_joined_key_collisions(keys: DataFrame) -> DataFrame:
    """Return the distinct ``keys`` that collide on ``joined_key``, with the collision count as ``keys_sharing``."""
    concatenated = keys.distinct().selectExpr(
        "*", f"{joined_key(map(sql.name, keys.columns))} AS joined_key"
    )
    # A string can be split at its separators in only a limited number of ways, so window partitions stay small.
    collision_count = F.count("*").over(Window.partitionBy("joined_key"))
    separator_count = F.length("joined_key") - F.length(
        F.replace("joined_key", F.lit("@"))
    )
    ambiguous_keys = concatenated.where(separator_count >= len(keys.columns))
    return ambiguous_keys.withColumn("keys_sharing", collision_count).where(
        "keys_sharing > 1"
    )

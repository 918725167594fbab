"""Data contracts that define each feed's columns, types, primary key and merge mode.

A contract file is JSON of this form::

    {"tables": [{"name": "gauge", "isOwerwrite": false, "cols": [
        {"name": "Check ID", "hiveName": "check_id", "colType": "int", "isPK": true},
        {"name": "Checked", "hiveName": "checked", "colType": "date", "format": "yyyy-MM-dd"}]}]}

``isOwerwrite`` is misspelled for compatibility with existing contract files; true means upsert. A column with
``"strict": true`` rejects dates and timestamps that do not match their pattern exactly, and decimals that would be
stored as null. ``"wideZones": true`` also accepts full and European time zone names. Flags default to false.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql.types import StructField, StructType

from feedgate.functions import lineage, reasons
from feedgate.functions.cell_types import CellType, resolve_cell_type


class ContractError(Exception):
    """Raised when a feed's contract is missing or invalid."""


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition that maps a source CSV ``header`` to a ``target`` table column."""

    header: str
    target: str
    declared_type: str
    declared_format: str | None = None
    is_key: bool = False
    strict: bool = False
    wide_zones: bool = False

    @classmethod
    def from_entry(cls, entry: Mapping[str, Any]) -> "ColumnSpec":
        return cls(
            header=entry["name"],
            target=entry["hiveName"],
            declared_type=entry["colType"],
            declared_format=entry.get("format"),
            is_key=bool(entry.get("isPK")),
            strict=bool(entry.get("strict")),
            wide_zones=bool(entry.get("wideZones")),
        )

    def to_entry(self) -> dict[str, Any]:
        flags = {
            "isPK": self.is_key,
            "strict": self.strict,
            "wideZones": self.wide_zones,
        }
        options = {
            option: value
            for option, value in {"format": self.declared_format, **flags}.items()
            if value
        }
        return {
            "name": self.header,
            "hiveName": self.target,
            "colType": self.declared_type,
            **options,
        }

    @property
    def declaration(self) -> tuple[str, str | None, bool, bool]:
        """The settings that determine how cells are validated and stored."""
        return (
            self.declared_type,
            self.declared_format or None,
            self.strict,
            self.wide_zones,
        )

    @cached_property
    def type(self) -> CellType:
        try:
            return resolve_cell_type(*self.declaration)
        except ValueError as error:
            raise ContractError(f"column {self.header!r}: {error}") from error


@dataclass(frozen=True)
class FeedContract:
    """A feed's columns, in declared order, and its merge mode (upsert or insert-only)."""

    feed: str
    columns: tuple[ColumnSpec, ...]
    upsert: bool = False

    @classmethod
    def from_entry(cls, entry: Mapping[str, Any]) -> "FeedContract":
        try:
            columns = tuple(map(ColumnSpec.from_entry, entry["cols"]))
        except KeyError as error:
            raise ContractError(
                f"the contract of {entry['name']} lacks the field {error}"
            ) from error
        return cls(entry["name"], columns, bool(entry.get("isOwerwrite")))

    def __post_init__(self) -> None:
        for kind, names in ("header", self.headers), (
            "target",
            [target.lower() for target in self.targets],
        ):
            if len(set(names)) < len(names):
                raise ContractError(
                    f"the contract of {self.feed} repeats a {kind} name"
                )
        if reserved := [
            target
            for target in self.targets
            if target.lower() in ("ingestion_header", "process_month")
        ]:
            raise ContractError(
                f"the contract of {self.feed} declares {reserved}, which every table has already"
            )

    def __getitem__(self, target: str) -> ColumnSpec:
        return self.columns[self.targets.index(target)]

    @property
    def headers(self) -> list[str]:
        return [column.header for column in self.columns]

    @property
    def targets(self) -> list[str]:
        return [column.target for column in self.columns]

    @property
    def key(self) -> list[str]:
        """The target names of the primary key columns."""
        return [column.target for column in self.columns if column.is_key]

    def declared_as(self, *declared_types: str) -> list[ColumnSpec]:
        return [
            column for column in self.columns if column.declared_type in declared_types
        ]

    def made_strict(self) -> "FeedContract":
        return replace(
            self, columns=tuple(replace(column, strict=True) for column in self.columns)
        )

    def with_wide_zones(self) -> "FeedContract":
        return replace(
            self,
            columns=tuple(replace(column, wide_zones=True) for column in self.columns),
        )

    def revised(self, **overrides: Mapping[str, Any]) -> "FeedContract":
        """Return a copy with the given column attribute overrides, keyed by target name."""
        if unknown := sorted(overrides.keys() - set(self.targets)):
            raise ContractError(
                f"the contract of {self.feed} does not declare {unknown}"
            )
        return replace(
            self,
            columns=tuple(
                replace(spec, **overrides.get(spec.target, {})) for spec in self.columns
            ),
        )

    def to_entry(self) -> dict[str, Any]:
        return {
            "name": self.feed,
            "isOwerwrite": self.upsert,
            "cols": [column.to_entry() for column in self.columns],
        }

    @property
    def table_schema(self) -> StructType:
        """The schema of the table's data files: the ingestion header followed by the typed columns."""
        fields = [
            StructField(column.target, column.type.data_type) for column in self.columns
        ]
        return StructType(
            [StructField("ingestion_header", lineage.HEADER_TYPE), *fields]
        )


class Contracts:
    """The contracts for all feeds. If a feed has multiple entries, the first takes precedence.

    Entries are parsed lazily on lookup, so an invalid entry does not block other feeds.
    """

    def __init__(self, entries: Iterable[Mapping[str, Any]]):
        self._entries = list(entries)

    @classmethod
    def from_json(cls, text: str) -> "Contracts":
        return cls(json.loads(text)["tables"])

    def to_json(self) -> str:
        return json.dumps({"tables": self._entries}, indent=1)

    @property
    def feeds(self) -> list[str]:
        return list(
            dict.fromkeys(entry["name"] for entry in self._entries if "name" in entry)
        )

    def errors(self) -> dict[str, str]:
        """Map each feed with an unusable contract to the error its batches would fail with."""
        errors = {}
        for feed in self.feeds:
            try:
                _ = self[feed].table_schema
            except ContractError as error:
                errors[feed] = str(error)
        return errors

    def __getitem__(self, feed: str) -> FeedContract:
        for entry in self._entries:
            if entry.get("name") == feed:
                return FeedContract.from_entry(entry)
        raise ContractError(reasons.UNKNOWN_FEED.format(feed=feed))

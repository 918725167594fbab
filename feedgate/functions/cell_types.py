"""Validation and conversion rules for the column types a contract can declare.

Spark's casts are too permissive for validation (they accept ``' 5'`` as an int, ``inf`` as a double and ``yes`` as
a boolean), so each type defines its own check and casts only for conversion. These expressions never raise an
error, regardless of the input or whether ANSI mode is enabled.
"""

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from feedgate.functions import reasons, sql
from feedgate.functions.times import TimePattern

_WHITESPACE = r"[\x00-\x20]*+"
_DECIMAL_NUMBER = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_HEX_NUMBER = (
    r"0[xX](?:[0-9a-fA-F]++\.?+[0-9a-fA-F]*+|\.[0-9a-fA-F]++)[pP][+-]?+[0-9]++"
)


class CellType:
    """Base class for declared types. Implements ``string``, which accepts any value.

    ``plain`` is a fast-path regex for the type's common format, and ``sample`` is a string that matches it.
    The regex must match only valid values, because the validator skips the full check for matching cells. It must
    also be unambiguous, because the regexes for many cells are concatenated.
    """

    label = "string"
    data_type: DataType = StringType()
    plain = ".*"
    sample = ""

    def fits(self, cell: str) -> str:
        """Return a SQL predicate that checks whether a non-null cell is valid."""
        return "true"

    def value(self, cell: str) -> str:
        """Return SQL that converts a cell to this type. The cell must be null or valid."""
        return cell

    def value_if_fits(self, cell: str) -> str:
        """Return SQL that converts a cell to this type, or to null if it is invalid."""
        return f"CASE WHEN {self.fits(cell)} THEN {self.value(cell)} END"

    def canonical_text(self, cell: str) -> str:
        """Return SQL for the value's canonical string form, e.g. ``+007`` becomes ``7``."""
        return f"string({self.value(cell)})"

    def reason(self, header: str, cell: str) -> str:
        """Return SQL for the rejection reason of an invalid cell."""
        return reasons.write(
            reasons.TYPE_MISMATCH,
            header=header,
            type=sql.literal(self.label),
            cell=cell,
        )


class Integral(CellType):
    """Accepts an optional sign followed by ASCII digits, within the range of ``data_type``."""

    plain = "[+-]?+[0-9]{1,9}+"
    sample = "0"

    def __init__(self, label: str, data_type: DataType, most_digits: int):
        self.label, self.data_type = label, data_type
        # Reject numbers with too many digits before casting, since an overflow incurs a costly internal exception.
        self._regex = rf"^[+-]?+(?=[0-9])0*+[0-9]{{0,{most_digits}}}+\z"

    def fits(self, cell: str) -> str:
        return sql.all_of(
            [sql.matches(cell, self._regex), f"{self.value(cell)} IS NOT NULL"]
        )

    def value(self, cell: str) -> str:
        return f"try_cast({cell} AS {self.data_type.simpleString()})"


class Double(CellType):
    """Accepts a Java floating-point literal with optional surrounding whitespace."""

    label = "double"
    data_type = DoubleType()
    plain = r"[+-]?[0-9]+(?:\.[0-9]*)?"
    sample = "0"

    def fits(self, cell: str) -> str:
        number_regex = f"(?:{_DECIMAL_NUMBER}|{_HEX_NUMBER})[fFdD]?+"
        return sql.matches(
            cell, rf"^{_WHITESPACE}[+-]?+(?:{number_regex}|NaN|Infinity){_WHITESPACE}\z"
        )

    def value(self, cell: str) -> str:
        return f"try_cast({cell} AS DOUBLE)"

    def canonical_text(self, cell: str) -> str:
        """The shortest text that reads back. Before Java 19 a cast gives 1.9999999999999998E23 for 2e23."""
        number, cast_text = self.value(cell), super().canonical_text(cell)
        candidates = [
            f"format_string('%.{decimals}e', {number})" for decimals in (14, 15, 16)
        ]
        branches = " ".join(
            f"WHEN {self.value(candidate)} = {number} THEN {candidate}"
            for candidate in candidates
        )
        padding_regex = sql.literal(r"(\.[0-9]+?)0*e\+?(-?)0*")
        shortest = f"regexp_replace(CASE {branches} ELSE {cast_text} END, {padding_regex}, '$1E$2')"
        return f"IF({sql.matches(cast_text, '[0-9]{15}E')}, {shortest}, {cast_text})"


class Decimal(CellType):
    """Validated like a double. Converts to null if the input is not an exact number or exceeds the precision."""

    label = "decimal"
    plain = Double.plain
    sample = Double.sample

    def __init__(self, declared_format: str):
        format_match = re.fullmatch(r" *([0-9]+) *, *([0-9]+) *", declared_format)
        precision, scale = map(int, format_match.groups()) if format_match else (0, 0)
        if not max(scale, 1) <= precision <= 38:
            raise ValueError(
                f"decimal format {declared_format!r} is not 'precision,scale'"
            )
        self.data_type = DecimalType(precision, scale)

    def fits(self, cell: str) -> str:
        return DOUBLE.fits(cell)

    def value(self, cell: str) -> str:
        is_exact = sql.matches(
            cell, rf"^{_WHITESPACE}[+-]?+{_DECIMAL_NUMBER}{_WHITESPACE}\z"
        )
        # Special-case zero: the cast returns null for 0e50 and expands 1e-999999999 digit by digit.
        text = (
            f"CASE WHEN {is_exact} THEN IF({DOUBLE.value(cell)} = 0, '0', {cell}) END"
        )
        return f"try_cast({text} AS {self.data_type.simpleString()})"


class StrictDecimal(Decimal):
    """A decimal that rejects values that would otherwise be silently converted to null."""

    def __init__(self, declared_format: str):
        super().__init__(declared_format)
        integer_digits = self.data_type.precision - self.data_type.scale
        integer_regex = f"[0-9]{{1,{integer_digits}}}+" if integer_digits else "0"
        self.plain = rf"[+-]?+{integer_regex}(?:\.[0-9]{{0,{self.data_type.scale}}}+)?+"

    def fits(self, cell: str) -> str:
        return f"({self.value(cell)} IS NOT NULL)"


class Boolean(CellType):
    """Accepts ``true`` or ``false``, case-insensitively."""

    label = "boolean"
    data_type = BooleanType()
    plain = "(?i:true|false)"
    sample = "true"

    def fits(self, cell: str) -> str:
        return sql.matches(cell, rf"^{self.plain}\z")

    def value(self, cell: str) -> str:
        return f"try_cast({cell} AS BOOLEAN)"


class Time(CellType):
    """A ``timestamp`` or ``date`` validated by a prefix match on its pattern and stored as the raw input string."""

    def __init__(
        self, declared_type: str, declared_format: str, wide_zones: bool = False
    ):
        self.label = f"{declared_type} {declared_format}"
        self.pattern = TimePattern(declared_format, wide_zones)
        self.plain, self.sample = self.pattern.plain_regex, self.pattern.sample

    def fits(self, cell: str) -> str:
        return self.pattern.fits(cell)


class StrictTime(Time):
    """Requires an exact pattern match: padded fields, a valid date and time, and any time zone given as an offset."""

    def __init__(
        self, declared_type: str, declared_format: str, wide_zones: bool = False
    ):
        super().__init__(declared_type, declared_format, wide_zones)
        self.plain, self.sample = (
            self.pattern.plain_strict_regex,
            self.pattern.strict_sample,
        )

    def fits(self, cell: str) -> str:
        return self.pattern.is_strict(cell)


class IncompleteType(CellType):
    """A declaration with an unknown type or missing format. Only rows where the column is empty can be loaded."""

    plain = "(?!)"

    def __init__(self, declared_type: str, template: str):
        self.label = declared_type
        self._template = template

    def fits(self, cell: str) -> str:
        return "false"

    def reason(self, header: str, cell: str) -> str:
        return reasons.write(
            self._template, header=header, type=sql.literal(self.label)
        )


STRING = CellType()
INT = Integral("int", IntegerType(), most_digits=10)
LONG = Integral("long", LongType(), most_digits=19)
DOUBLE = Double()
BOOLEAN = Boolean()

TYPES_WITHOUT_FORMAT = {
    cell_type.label: cell_type for cell_type in (STRING, INT, LONG, DOUBLE, BOOLEAN)
}
TYPES_WITH_FORMAT = ("decimal", "timestamp", "date")


def resolve_cell_type(
    declared_type: str,
    declared_format: str | None = None,
    strict: bool = False,
    wide_zones: bool = False,
) -> CellType:
    """Return the ``CellType`` for a declaration. Raises ``ValueError`` if the format is present but invalid."""
    if declared_type in TYPES_WITHOUT_FORMAT:
        return TYPES_WITHOUT_FORMAT[declared_type]
    if declared_type not in TYPES_WITH_FORMAT:
        return IncompleteType(declared_type, reasons.UNKNOWN_TYPE)
    if not declared_format:
        return IncompleteType(declared_type, reasons.MISSING_FORMAT)
    if declared_type == "decimal":
        return (StrictDecimal if strict else Decimal)(declared_format)
    return (StrictTime if strict else Time)(declared_type, declared_format, wide_zones)

"""Lenient and strict validation of date and time cells, and conversion to epoch milliseconds.

Feed producers rely on lenient parsing: a duration of ``75:10`` is valid for ``mm:ss``, as are unpadded
fields and trailing text. No Spark time parser policy accepts all of these, so each declared pattern is translated
to a regular expression instead. Timestamps are computed arithmetically and do not depend on the session time zone.
See ``feedgate.functions.time_fields`` for the supported pattern fields.
"""

import re
from typing import NamedTuple

from feedgate.functions import sql, time_fields
from feedgate.functions.time_fields import (
    ANY_NUMBER,
    DEFAULTS,
    MILLIS_PER_DAY,
    MILLIS_PER_UNIT,
    PADDING,
    Field,
)


class _PatternPart(NamedTuple):
    """A pattern token such as ``yyyy``, or literal text if ``field`` is None."""

    text: str
    field: Field | None = None

    @property
    def is_number(self) -> bool:
        return self.field is not None and self.field.words is None


def _split_pattern(pattern: str, wide_zones: bool) -> list[_PatternPart]:
    parts = []
    for token in re.finditer(time_fields.TOKEN, pattern):
        text, letter, quoted = token.group(0, 1, 2)
        if quoted is not None:
            parts.append(_PatternPart(quoted.replace("''", "'") or "'"))
        elif letter and (field := time_fields.field(text, wide_zones)):
            parts.append(_PatternPart(text, field))
        elif letter or text == "'":
            raise ValueError(f"unsupported {text!r} in time pattern {pattern!r}")
        else:
            parts.append(_PatternPart(text))
    return parts


class TimePattern:
    """A pattern such as ``yyyy-MM-dd HH:mm:ss zzz``, with the SQL to check and read cells by it."""

    def __init__(self, pattern: str, wide_zones: bool = False):
        self._parts = _split_pattern(pattern, wide_zones)
        self._units = [part.field.unit for part in self._parts if part.field]
        # If a unit appears more than once, use its first occurrence.
        self._fields = {
            part.field.unit: part.field for part in reversed(self._parts) if part.field
        }

    @property
    def plain_regex(self) -> str:
        """Regex for the common format: no whitespace padding, signs or trailing text. A match implies ``fits``."""
        return self._regex(number="[0-9]++", padding="", group="{}")

    @property
    def sample(self) -> str:
        """An example value that matches ``plain_regex``."""
        return "".join(
            "0" * len(part.text) if part.is_number else self._sample(part)
            for part in self._parts
        )

    @property
    def plain_strict_regex(self) -> str:
        """Regex for the strict format, limited to days 1 to 28 (valid in any month). A match implies ``is_strict``."""
        return (
            "(?!)"
            if self._names_a_dates_weekday
            else self._strict_regex(before_day="(?!0*+(?:29|3[0-9]))")
        )

    @property
    def strict_sample(self) -> str:
        """An example value in the strict format."""
        return "".join(map(self._sample, self._parts))

    def fits(self, cell: str) -> str:
        """Check whether the cell matches the pattern leniently, ignoring field ranges and trailing text."""
        return sql.matches(cell, "^" + self._regex())

    def is_strict(self, cell: str) -> str:
        """Check for an exact match: zero-padded fields, a valid date and time, and any zone given as an offset."""
        return f"({self._has_strict_shape(cell)} AND {self._strict_date(cell)} IS NOT NULL)"

    def strict_date(self, cell: str) -> str:
        """Parse the date without time zone conversion; null if the cell fails strict validation."""
        return f"CASE WHEN {self._has_strict_shape(cell)} THEN {self._strict_date(cell)} END"

    def strict_millis(self, cell: str) -> str:
        """Parse the cell to epoch milliseconds; null if it fails strict validation."""
        time_units = {
            unit: millis
            for unit, millis in MILLIS_PER_UNIT.items()
            if unit in self._fields
        }
        terms = [f"unix_date({self._strict_date(cell)}) * {MILLIS_PER_DAY}L"]
        terms += [
            f"{self._strict_value(cell, unit)} * {millis}"
            for unit, millis in time_units.items()
        ]
        return f"CASE WHEN {self._has_strict_shape(cell)} THEN {' + '.join(terms)} END"

    def lenient_millis(self, cell: str) -> str:
        """Parse the cell leniently to epoch milliseconds, rolling over out-of-range fields.

        June 31 becomes July 1, and ``SSS`` is a count of milliseconds rather than a fraction. The result is null
        for non-matching text, fields longer than nine digits and timestamps outside the years 1600 to 9999.
        """
        regex = self._regex(number=time_fields.PARSEABLE_NUMBER)
        unit_exprs = {
            unit: field.value(self._extract(cell, regex, unit))
            for unit, field in self._fields.items()
        }
        lenient_expr = f"IF({sql.matches(cell, '^' + regex)}, {time_fields.lenient_epoch_millis(unit_exprs)}, NULL)"
        return time_fields.null_if_out_of_range(
            f"coalesce({self.strict_millis(cell)}, {lenient_expr})"
        )

    def offset_minutes(self, cell: str) -> str:
        """Extract the offset in minutes east of UTC: 0 if the pattern has no zone, null if the cell does not match."""
        zone = self._fields.get("zone")
        offset = zone.value(self._extract(cell, self._regex(), "zone")) if zone else "0"
        return f"CASE WHEN {self.fits(cell)} THEN int({offset}) END"

    @staticmethod
    def _sample(part: _PatternPart) -> str:
        return part.field.sample if part.field else part.text

    @property
    def _names_a_dates_weekday(self) -> bool:
        return {"year", "month", "day", "weekday"} <= self._fields.keys()

    def _regex(
        self, number: str = ANY_NUMBER, padding: str = PADDING, group: str = "({})"
    ) -> str:
        fragments = []
        for part, next_part in zip(self._parts, [*self._parts[1:], _PatternPart("")]):
            if not part.field:
                fragments.append(re.escape(part.text))
            elif not part.is_number:
                fragments.append(padding + group.format(part.field.words))
            elif next_part.is_number:
                # Adjacent numeric fields, as in yyyyMMdd, have no delimiter and must be parsed as fixed-width.
                fragments.append(padding + group.format(f"[0-9]{{{len(part.text)}}}"))
            else:
                fragments.append(padding + group.format(number))
        return "".join(fragments)

    def _extract(self, cell: str, regex: str, unit: str) -> str:
        return f"regexp_extract({cell}, {sql.literal('^' + regex)}, {self._units.index(unit) + 1})"

    def _strict_regex(self, before_day: str = "", group: str = "{}") -> str:
        return "".join(
            (
                group.format(before_day * (field.unit == "day") + field.strict)
                if field
                else re.escape(text)
            )
            for text, field in self._parts
        )

    def _has_strict_shape(self, cell: str) -> str:
        return sql.matches(cell, rf"^{self._strict_regex()}\z")

    def _strict_value(self, cell: str, unit: str) -> str:
        """Extract a field from a strict-format cell: by substring if its offset and width are fixed, else by regex."""
        if unit not in self._fields:
            return str(DEFAULTS[unit])
        start = 1
        for part in self._parts:
            if part.field and not part.field.has_fixed_width:
                break
            if part.field and part.field.unit == unit:
                return part.field.value(
                    f"substring({cell}, {start}, {len(part.field.sample)})"
                )
            start += len(self._sample(part))
        return self._fields[unit].value(
            self._extract(cell, self._strict_regex(group="({})"), unit)
        )

    def _strict_date(self, cell: str) -> str:
        date_parts = ", '-', ".join(
            self._strict_value(cell, unit) for unit in ("year", "month", "day")
        )
        date = f"try_cast(concat('000', {date_parts}) AS DATE)"
        if self._names_a_dates_weekday:
            return f"IF(weekday({date}) + 1 = {self._strict_value(cell, 'weekday')}, {date}, NULL)"
        return date

"""Datetime pattern fields: their formats, their numeric values and their conversion to epoch milliseconds.

=================  ================================================================================
``y``  ``yy``      year; two-digit years under ``yy`` map to the range 1940 to 2039
``M``  ``MMM``     month number, or abbreviated or full English month name
``d``  ``E``       day of month, and weekday name (checked against the date only in strict mode)
``H``  ``h``       hour on the 24-hour clock, and on the 12-hour clock with ``a`` as the AM/PM marker
``m``  ``s``       minute and second
``S``              millisecond count or, with more than three letters, fractional seconds
``z``  ``Z``       time zone name, or an offset like ``-0500`` or ``GMT-5:00``
``X``              ``Z``, or an offset: ``-05`` for ``X``, ``-0530`` for ``XX``, ``-05:30`` for ``XXX``
=================  ================================================================================
"""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from feedgate.functions import sql

# Supported time zone names and their offsets in minutes east of UTC.
ZONE_OFFSETS = {
    "UTC": 0,
    "GMT": 0,
    "NST": -210,
    "NDT": -150,
    "AST": -240,
    "ADT": -180,
    "EST": -300,
    "EDT": -240,
    "CST": -360,
    "CDT": -300,
    "MST": -420,
    "MDT": -360,
    "PST": -480,
    "PDT": -420,
}

# Adds the Central European zones and all full English names, for columns that enable wide_zones.
WIDE_ZONE_OFFSETS = ZONE_OFFSETS | {
    "Coordinated Universal Time": 0,
    "Greenwich Mean Time": 0,
    "Newfoundland Standard Time": -210,
    "Newfoundland Daylight Time": -150,
    "Atlantic Standard Time": -240,
    "Atlantic Daylight Time": -180,
    "Eastern Standard Time": -300,
    "Eastern Daylight Time": -240,
    "Central Standard Time": -360,
    "Central Daylight Time": -300,
    "Mountain Standard Time": -420,
    "Mountain Daylight Time": -360,
    "Pacific Standard Time": -480,
    "Pacific Daylight Time": -420,
    "CET": 60,
    "Central European Time": 60,
    "Central European Standard Time": 60,
    "CEST": 120,
    "Central European Summer Time": 120,
}

MONTHS = "January February March April May June July August September October November December".split()
WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
LETTERS = "yMdEHhamsSzZX"

# A pattern token is a run of one letter, a quoted literal or any other single character.
TOKEN = r"(?s)([A-Za-z])\1*|'((?:[^']|'')*)'|."
PADDING = r"[ \t]*+"
ANY_NUMBER = "-?[0-9]++"
PARSEABLE_NUMBER = "-?[0-9]{1,9}+(?![0-9])"

MILLIS_PER_DAY = 86_400_000
MILLIS_PER_UNIT = {
    "half_day": 43_200_000,
    "hour": 3_600_000,
    "minute": 60_000,
    "second": 1000,
    "milli": 1,
    "zone": -60_000,
}
# Default values for units that a pattern omits.
DEFAULTS = {"year": 1970, "month": 1, "day": 1} | dict.fromkeys(MILLIS_PER_UNIT, 0)

_FIRST_TWO_DIGIT_YEAR = 1940
# Lenient parsing only returns timestamps in the years 1600 to 9999.
_FIRST_MILLIS = -11_676_096_000_000
_LAST_MILLIS = 253_402_300_799_999
# The Gregorian calendar repeats every 400 years.
_CYCLE_MONTHS, _CYCLE_DAYS = 4800, 146_097

_HOUR = "(?:[01][0-9]|2[0-3])"
_MINUTE = "[0-5][0-9]"
_OFFSET = f"[+-]{_HOUR}{_MINUTE}"


class Field(NamedTuple):
    """A datetime pattern field, such as ``yyyy`` or ``MM``.

    ``value`` builds SQL that parses the field's text to a number in ``unit`` and never fails on malformed input.
    ``strict`` is the regex for the exact format, and ``sample`` is an example that matches it. ``words`` is the
    regex for all accepted values of a text field, or None for a numeric field.
    """

    unit: str
    value: Callable[[str], str]
    strict: str
    sample: str
    words: str | None = None
    has_fixed_width: bool = True


def field(token: str, wide_zones: bool = False) -> Field | None:
    """Return the field for a pattern token such as ``yyyy``, or None if it is not supported."""
    width = len(token)
    match token[0]:
        case "y" if width == 2:
            return Field("year", _two_digit_year, "[0-9]{2}", "70")
        case "y":
            return Field(
                "year",
                _whole,
                "0" * (width - 4) + "(?!0000)[0-9]{4}",
                "1970".zfill(width),
            )
        case "M" if width > 2:
            return _text_field("month", MONTHS, in_full=width > 3)
        case "M":
            return _two_digit_field("month", width, "[1-9]", "1[0-2]")
        case "d":
            return _two_digit_field("day", width, "[1-9]", "[1-3][0-9]")
        case "E":
            return _text_field("weekday", WEEKDAYS, in_full=width > 3)
        case "H":
            return _two_digit_field("hour", width, "[0-9]", "1[0-9]|2[0-3]")
        case "h":
            return _two_digit_field("hour", width, "[1-9]", "1[0-2]")._replace(
                value=_hour_of_half_day
            )
        case "a":
            return Field(
                "half_day",
                lambda text: f"bigint(left({text}, 1) IN ('P', 'p'))",
                "[AP]M",
                "AM",
                "(?i:[AP]M)",
            )
        case "m" | "s":
            return _two_digit_field(
                "minute" if token[0] == "m" else "second", width, "[0-9]", "[1-5][0-9]"
            )
        case "S" if width <= 9:
            divisor = 10 ** max(width - 3, 0)
            return Field(
                "milli",
                lambda text: f"({_whole(text)} DIV {divisor})",
                f"[0-9]{{{width}}}",
                "0" * width,
            )
        case "z" | "Z":
            return _zone_field(WIDE_ZONE_OFFSETS if wide_zones else ZONE_OFFSETS)
        case "X" if width <= 3:
            regex = f"(?:Z|[+-]{_HOUR}{['', _MINUTE, ':' + _MINUTE][width - 1]})"
            return Field("zone", _iso_offset, regex, "Z", regex, has_fixed_width=False)
    return None


def lenient_epoch_millis(unit_exprs: Mapping[str, str]) -> str:
    """Combine per-unit SQL expressions into epoch milliseconds. Out-of-range fields roll over; overflow gives null."""
    unit_exprs = {unit: f"{default}L" for unit, default in DEFAULTS.items()} | dict(
        unit_exprs
    )
    months = f"(({unit_exprs['year']} - 2000) * 12 + {unit_exprs['month']} - 1)"
    days = (
        f"floor({months} / {_CYCLE_MONTHS}) * {_CYCLE_DAYS}"
        f" + unix_date(add_months(DATE '2000-01-01', int(pmod({months}, {_CYCLE_MONTHS}))))"
        f" + {unit_exprs['day']} - 1"
    )
    time_millis = " + ".join(
        f"{unit_exprs[unit]} * {millis}" for unit, millis in MILLIS_PER_UNIT.items()
    )
    return f"try_add(try_multiply({days}, {MILLIS_PER_DAY}L), {time_millis})"


def null_if_out_of_range(millis: str) -> str:
    """Replace epoch milliseconds outside the years 1600 to 9999 with null."""
    return f"CASE WHEN {millis} >= {_FIRST_MILLIS} AND {millis} <= {_LAST_MILLIS} THEN {millis} END"


def _whole(text: str) -> str:
    return f"try_cast({text} AS BIGINT)"


def _two_digit_year(text: str) -> str:
    full_year = (
        f"{_FIRST_TWO_DIGIT_YEAR} + pmod({_whole(text)} - {_FIRST_TWO_DIGIT_YEAR}, 100)"
    )
    return f"IF(length({text}) = 2 AND NOT startswith({text}, '-'), {full_year}, {_whole(text)})"


def _hour_of_half_day(text: str) -> str:
    return f"IF({_whole(text)} = 12, 0, {_whole(text)})"


def _two_digit_field(
    unit: str, width: int, one_digit_regex: str, two_digit_regex: str
) -> Field:
    """Build a field for a number below 100, zero-padded to ``width``."""
    strict_regex = f"{'0' * (width - 2)}(?>{two_digit_regex}|{'0' * min(width - 1, 1)}{one_digit_regex})"
    return Field(
        unit, _whole, strict_regex, "1".zfill(width), has_fixed_width=width > 1
    )


def _any_of(names: Iterable[str]) -> str:
    return f"(?>{'|'.join(sorted(set(names), key=lambda name: (-len(name), name)))})"


def _text_field(unit: str, names: list[str], in_full: bool) -> Field:
    """Build a field that parses a name to its 1-based position in ``names``.

    Lenient mode accepts short and full names case-insensitively. ``in_full`` selects the form strict mode requires.
    """
    short_names = [name[:3] for name in names]
    strict_names = names if in_full else short_names
    names_array = sql.text_array(map(str.lower, short_names))

    def parse_name(text: str) -> str:
        return f"nullif(array_position({names_array}, {sql.ascii_lower(f'left({text}, 3)')}), 0)"

    return Field(
        unit,
        parse_name,
        _any_of(strict_names),
        strict_names[0],
        f"(?i:{_any_of(names + short_names)})",
        not in_full,
    )


def _offset_minutes(text: str) -> str:
    """Convert a UTC offset, written as a sign, hours and two-digit minutes, to total minutes."""
    hhmm = _whole(f"nullif(regexp_replace({text}, '[^-0-9]', ''), '')")
    return f"({hhmm} DIV 100 * 60 + {hhmm} % 100)"


def _iso_offset(text: str) -> str:
    padded_offset = f"rpad(replace({text}, ':'), 5, '0')"
    return f"IF({text} = 'Z', 0, {_offset_minutes(padded_offset)})"


def _zone_field(offsets: Mapping[str, int]) -> Field:
    lenient_regex = f"(?i:{_OFFSET}|GMT[+-](?:{_HOUR}|[0-9]):{_MINUTE}|(?!GMT[+-]){_any_of(offsets)})"
    offset_map = f"map({', '.join(f'{sql.literal(name.lower())}, {offset}L' for name, offset in offsets.items())})"

    def parse_zone(text: str) -> str:
        return f"coalesce({_offset_minutes(text)}, try_element_at({offset_map}, {sql.ascii_lower(text)}))"

    return Field("zone", parse_zone, _OFFSET, "+0000", lenient_regex)

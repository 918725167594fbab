"""Row validation and datetime parsing for contracts and patterns that are only known at query time.

Ingestion uses ``RowRules`` and ``TimePattern``, which build their regexes once, up front. This module builds the
same regexes per row in SQL, so a draft contract or pattern can be tested without writing Python.
"""

from feedgate.functions import reasons, sql, time_fields
from feedgate.functions.cell_types import (
    DOUBLE,
    TYPES_WITH_FORMAT,
    TYPES_WITHOUT_FORMAT,
)
from feedgate.functions.time_fields import (
    ANY_NUMBER,
    DEFAULTS,
    PADDING,
    PARSEABLE_NUMBER,
    Field,
)

_MAX_FIELD_WIDTH = 9
_CONTRACT_TYPE = """tables ARRAY<STRUCT<name: STRING, cols: ARRAY<STRUCT<
    name: STRING, colType: STRING, format: STRING, isPK: BOOLEAN, strict: BOOLEAN, wideZones: BOOLEAN>>>>"""


def _fields(wide_zones: bool = False) -> dict[str, Field]:
    tokens = (
        letter * width
        for letter in time_fields.LETTERS
        for width in range(1, _MAX_FIELD_WIDTH + 1)
    )
    return {
        token: field
        for token in tokens
        if (field := time_fields.field(token, wide_zones))
    }


def _tokenize_pattern(pattern: str) -> str:
    return f"regexp_extract_all({pattern}, {sql.literal(time_fields.TOKEN)}, 0)"


def _regex(tokens: str, number: str, wide_zones: str) -> str:
    """Return SQL that builds a regex from pattern tokens, with one capture group per field."""
    default_fields = _fields()
    wide_fields = _fields(wide_zones=True)
    numeric_tokens = ", ".join(
        sql.literal(token) for token, field in default_fields.items() if not field.words
    )
    digits_regex = f"IF(get({tokens}, at + 1) IN ({numeric_tokens}), concat('[0-9]{{', length(token), '}}'), {sql.literal(number)})"

    def build_capture_group(token: str) -> str:
        field_regex = (
            sql.literal(default_fields[token].words)
            if default_fields[token].words
            else digits_regex
        )
        if wide_fields[token].words != default_fields[token].words:
            field_regex = f"IF({wide_zones}, {sql.literal(wide_fields[token].words)}, {field_regex})"
        return f"concat({sql.literal(PADDING + '(')}, {field_regex}, ')')"

    quote = sql.literal("'")
    escaped_quote = sql.literal("''")
    unquoted = f"IF(token = {escaped_quote}, {quote}, replace(substring(token, 2, length(token) - 2), {escaped_quote}, {quote}))"
    escaped = rf"regexp_replace(IF(length(token) = 1, token, {unquoted}), '[^A-Za-z0-9]', '\\\\$0')"
    unsupported_error = f"raise_error(concat('unsupported ', token, ' in time pattern ', array_join({tokens}, '')))"
    is_unsupported = sql.matches("token", r"^(?:[A-Za-z]|'\z)")
    token_regex = sql.case(
        "token",
        {token: build_capture_group(token) for token in default_fields},
        f"IF({is_unsupported}, {unsupported_error}, {escaped})",
    )
    return f"concat('^', array_join(transform({tokens}, (token, at) -> {token_regex}), ''))"


def matches_time_pattern(cell: str, pattern: str, wide_zones: str) -> str:
    """Return SQL equivalent to ``TimePattern.fits``, taking all arguments as SQL expressions."""
    return sql.let(
        "tokens",
        _tokenize_pattern(pattern),
        f"{cell} RLIKE {_regex('tokens', ANY_NUMBER, wide_zones)}",
    )


def lenient_millis(cell: str, pattern: str, wide_zones: str) -> str:
    """Return SQL equivalent to ``TimePattern.lenient_millis``, taking all arguments as SQL expressions."""
    fields = _fields(wide_zones=True)
    parts = {
        token: f"named_struct('unit', '{field.unit}', 'number', {field.value('text')})"
        for token, field in fields.items()
    }
    part = sql.let(
        "text", f"regexp_extract({cell}, regex, at + 1)", sql.case("run", parts)
    )
    field_tokens = (
        f"filter(tokens, token -> contains('{time_fields.LETTERS}', left(token, 1)))"
    )
    values = {
        unit: f"coalesce(get(parts, int(array_position(parts.unit, '{unit}')) - 1).number, {default})"
        for unit, default in DEFAULTS.items()
    }
    in_range_millis = sql.let(
        "millis",
        time_fields.lenient_epoch_millis(values),
        time_fields.null_if_out_of_range("millis"),
    )
    millis = sql.let(
        "parts", f"transform({field_tokens}, (run, at) -> {part})", in_range_millis
    )
    millis_or_null = sql.let(
        "regex",
        _regex("tokens", PARSEABLE_NUMBER, wide_zones),
        f"IF({cell} RLIKE regex, {millis}, NULL)",
    )
    return sql.let("tokens", _tokenize_pattern(pattern), millis_or_null)


def first_reason(cells: str, feed: str, contract_json: str, wide_zones: str) -> str:
    """Return SQL for the first rejection reason in a header-to-cell map, or an empty string if the row is valid."""
    tables = f"from_json({contract_json}, {sql.literal(_CONTRACT_TYPE)}).tables"
    columns = f"get({tables}, int(array_position({tables}.name, {feed})) - 1).cols"
    column_spec = f"get({columns}, int(array_position({columns}.name, entry.key)) - 1)"
    failures = f"transform(map_entries({cells}), entry -> {sql.let('col', column_spec, _cell_failure_reason(wide_zones))})"
    return f"""CASE
        WHEN {columns} IS NULL THEN {reasons.write(reasons.UNKNOWN_FEED, feed=f"coalesce({feed}, 'null')")}
        WHEN array_contains({columns}.strict, true) THEN raise_error('strict columns need a registered validator')
        WHEN {cells} IS NULL OR size({cells}) != size({columns}) THEN {sql.literal(reasons.COLUMN_COUNT)}
        ELSE coalesce(get(filter({failures}, reason -> reason IS NOT NULL), 0), '')
    END"""


def _cell_failure_reason(wide_zones: str) -> str:
    """Return SQL for the rejection reason of ``entry`` under the column spec ``col``, or null if it is valid."""
    header, cell = "entry.key", "entry.value"
    time_check = matches_time_pattern(
        cell, "col.format", f"{wide_zones} OR col.wideZones"
    )
    type_checks = {
        label: cell_type.fits(cell) for label, cell_type in TYPES_WITHOUT_FORMAT.items()
    }
    type_checks |= {
        "decimal": DOUBLE.fits(cell),
        "timestamp": time_check,
        "date": time_check,
    }
    label = "IF(col.colType IN ('timestamp', 'date'), concat(col.colType, ' ', col.format), col.colType)"
    return f"""CASE
        WHEN col IS NULL THEN {reasons.write(reasons.UNKNOWN_HEADER, header=header)}
        WHEN {cell} IS NULL THEN IF(col.isPK, {reasons.write(reasons.NULL_KEY, header=header)}, NULL)
        WHEN array_contains({sql.text_array(type_checks)}, col.colType) IS NOT TRUE
            THEN {reasons.write(reasons.UNKNOWN_TYPE, header=header, type="coalesce(col.colType, 'null')")}
        WHEN array_contains({sql.text_array(TYPES_WITH_FORMAT)}, col.colType) AND coalesce(col.format, '') = ''
            THEN {reasons.write(reasons.MISSING_FORMAT, header=header)}
        WHEN NOT {sql.case("col.colType", type_checks)}
            THEN {reasons.write(reasons.TYPE_MISMATCH, header=header, type=label, cell=cell)}
    END"""

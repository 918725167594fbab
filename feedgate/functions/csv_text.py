"""SQL expression builders for parsing and formatting CSV lines and normalizing header names.

Spark's CSV reader applies one file's header to all files and does not expose the cell count of each line. Schemas
drift between files, so lines are split into variable-length arrays here instead.
"""

from feedgate.functions import sql

# Matches from an opening quote up to, but not including, the closing quote.
_QUOTED = r'"((?:[^"]++|"")*+)'


def has_content(line: str) -> str:
    """Check whether a line is non-blank, treating characters up to U+0020 as whitespace."""
    return sql.matches(line, r"[^\x00-\x20]")


def raw_cells(line: str) -> str:
    """Split a line on commas outside quoted cells. A cell is quoted only if it starts with a quote."""
    prefixed_line = f"concat(',', {line})"
    has_quoted_comma = sql.all_of(
        [f"contains({line}, '\"')", sql.matches(prefixed_line, ',"(?:[^",]++|"")*+,')]
    )
    cell_regex = sql.literal(f",((?:{_QUOTED})?+[^,]*+)")
    return f"IF({has_quoted_comma}, regexp_extract_all({prefixed_line}, {cell_regex}, 1), split({line}, ',', -1))"


def cells(line: str) -> str:
    """Parse a line into unquoted cells. Empty cells become null and whitespace is preserved."""
    quoted_regex = sql.literal(f'^{_QUOTED}"?')
    return f"""transform({raw_cells(line)}, raw -> CASE
        WHEN NOT startswith(raw, '"') THEN IF(raw = '', NULL, raw)
        WHEN raw NOT IN ('"', '""') THEN replace(regexp_replace(raw, {quoted_regex}, '$1'), '""', '"')
    END)"""


def line(cells: str) -> str:
    """Format a cell array as a CSV line. Line breaks become spaces; only cells with a comma or quote are quoted."""
    quoted = """concat('"', replace(cell, '"', '""'), '"')"""
    escaped = f"""IF(contains(cell, ',') OR contains(cell, '"'), {quoted}, cell)"""
    return rf"replace(replace(array_join(transform({cells}, cell -> {escaped}), ',', ''), '\r', ' '), '\n', ' ')"


def has_unclosed_quote(raw_cell: str) -> str:
    """Check whether a cell has an unclosed quote, as happens when a record is split across lines."""
    return sql.matches(raw_cell, rf"^{_QUOTED}\z")


def tidy_names(header_cells: str) -> str:
    """Normalize headers: trim whitespace, replace dots with underscores, and name empty headers by position."""
    trim_regex = sql.literal(r"^[\x00-\x20]+|[\x00-\x20]+\z")
    return f"""transform({header_cells}, (cell, position) -> IF(
        {has_content("cell")}, replace(regexp_replace(cell, {trim_regex}, ''), '.', '_'), concat('_c', position)
    ))"""


def _lower(text: str) -> str:
    return f"IF(length({text}) = octet_length({text}), {sql.ascii_lower(text)}, lower({text}))"


def suffix_duplicate_names(names: str) -> str:
    """Suffix each duplicate name with its position. Names are compared case-insensitively."""
    all_unique = f"size(array_distinct(transform({names}, name -> {_lower('name')}))) = size({names})"
    return f"""IF({all_unique}, {names}, transform({names}, (name, position) -> IF(
        size(filter({names}, other -> {_lower("other")} = {_lower("name")})) > 1, concat(name, position), name
    )))"""

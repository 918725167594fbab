"""Shared CTEs and expressions for the DuckDB reference queries in the ``*_sql`` modules.

The queries are a simple, independent implementation that tests compare against. They share no logic with the
Spark code and are not designed to scale.
"""

import re

_NUMBER = r"[ \t]*(-?\d+)"
_ZONE = r"[ \t]*((?i:[+-](?:[01]\d|2[0-3])[0-5]\d|GMT[+-](?:[01]?\d|2[0-3]):[0-5]\d|GMT(?:[^+-]|$)|UTC|[NAECMP][SD]T))"
_TIME_PATTERNS = (
    "yyyy-MM-dd HH:mm:ss zzz",
    "yyyy-MM-dd HH:mm:ss ZZZ",
    "yyyy-MM-dd HH:mm:ss.SSS",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
    "HH:mm:ss",
    "mm:ss",
)
_DECIMAL = r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_HEX = r"0[xX]([[:xdigit:]]+\.?[[:xdigit:]]*|\.[[:xdigit:]]+)[pP][+-]?\d+"


def trimmed(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def time_regex(pattern: str) -> str:
    regex = re.sub(
        r"([A-Za-z])\1*",
        lambda match: _ZONE if match[1] in "zZ" else _NUMBER,
        pattern.replace(".", r"\."),
    )
    return f"'^{regex}'"


def as_whole(cell: str, sql_type: str = "INTEGER") -> str:
    return rf"CASE WHEN regexp_full_match({cell}, '[+-]?\d+') THEN TRY_CAST({cell} AS {sql_type}) END"


def is_valid_double(cell: str) -> str:
    return rf"regexp_full_match({cell}, '[\x00-\x20]*[+-]?(NaN|Infinity|({_DECIMAL}|{_HEX})[fFdD]?)[\x00-\x20]*')"


def as_double(cell: str) -> str:
    group = f"regexp_extract({cell}, '(-?)0[xX]([[:xdigit:]]*)[.]?([[:xdigit:]]*)[pP]([+-]?[0-9]+)', {{}})".format
    return rf"""CASE
        WHEN {is_valid_double(cell)} IS NOT TRUE THEN NULL
        WHEN regexp_matches({cell}, '[xX]') THEN ({group(1)} || '1')::INTEGER
            * ('0x' || {group(2)} || {group(3)})::UBIGINT * pow(2, {group(4)}::INTEGER - 4 * length({group(3)}))
        ELSE coalesce(
            TRY_CAST(rtrim({trimmed(cell)}, 'fFdD') AS DOUBLE),
            if(starts_with({trimmed(cell)}, '-'), '-inf', 'inf')::DOUBLE
        )
    END"""


def as_decimal(cell: str, digits: int = 13) -> str:
    expr = trimmed(cell)
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?{_DECIMAL}') THEN TRY_CAST({expr} AS DECIMAL({digits}, 0)) END"


def as_boolean(cell: str) -> str:
    return f"CASE lower({cell}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def strict_time(cell: str, strftime_format: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Return SQL that parses a cell as a timestamp, or yields NULL unless it matches the format exactly."""
    parsed = f"try_strptime({cell}, '{strftime_format}')"
    return f"CASE WHEN strftime({parsed}, '{strftime_format}') = {cell} AND year({parsed}) >= 1 THEN {parsed} END"


def lenient_millis(cell: str, pattern: str) -> str:
    field_exprs = [
        f"regexp_extract({cell}, {time_regex(pattern)}, {n})"
        for n in range(1, 7 + pattern.count("SSS"))
    ]
    year, month, day, hour, minute, second, *fraction = (
        f"TRY_CAST({expr} AS BIGINT)" for expr in field_exprs
    )
    first_of_month = f"TRY(make_date({year}, 1, 1) + to_months(({month} - 1)::INTEGER))"
    seconds = f"((({day} - 1) * 24 + {hour}) * 60 + {minute}) * 60 + {second}"
    return f"""CASE WHEN NOT regexp_matches(regexp_extract({cell}, {time_regex(pattern)}), '[0-9]{{10}}') THEN
        list_filter(
            [epoch_ms({first_of_month}) + ({seconds}) * 1000 + {"".join(fraction) or 0}],
            lambda ms: ms >= epoch_ms(TIMESTAMP '1600-01-01') AND ms < epoch_ms(TIMESTAMP '10000-01-01')
        )[1]
    END"""


_TIME_PATTERN_CASES = " ".join(
    f"WHEN '{p}' THEN regexp_matches(cell_text, {time_regex(p)})"
    for p in _TIME_PATTERNS
)
TYPE_CHECK = f"""CASE
    WHEN declared_type = 'string' THEN true
    WHEN declared_type = 'int' THEN {as_whole("cell_text")} IS NOT NULL
    WHEN declared_type = 'boolean' THEN {as_boolean("cell_text")} IS NOT NULL
    WHEN declared_type IN ('double', 'decimal') THEN {is_valid_double("cell_text")}
    WHEN declared_type IN ('timestamp', 'date') THEN CASE declared_format {_TIME_PATTERN_CASES} END
END"""
FAILURE_REASON = """CASE
    WHEN declared_type IS NULL THEN 'CSV template failure:Col not in schema : ' || header_name
    WHEN cell_text IS NULL THEN CASE WHEN is_key THEN 'PK is null : ' || header_name END
    WHEN declared_type IN ('decimal', 'timestamp', 'date') AND coalesce(declared_format, '') = ''
        THEN 'format is not set in the schema for ' || header_name
    WHEN fits IS NULL THEN 'CSV template failure:datatype Some((' || declared_type || ',)) not found for : '
        || header_name || ' in the schema provided'
    WHEN NOT fits THEN 'CSV template failure:Data type mismatch for ' || header_name || ' expected ' || declared_type
        || if(declared_type IN ('timestamp', 'date'), ' ' || declared_format, '') || ' got ' || cell_text
END"""
_LINEAGE = """
    feed || '/process_date=' || process_date || '/' || file_name AS source_file, process_date[:6] AS process_month"""

FILE_KEY = "feed, process_date, file_name"
DEFECT_KEY = "defect_car_id, status_change, status_change_time"
REPAIR_KEY = (
    "car_defect_number, notification_item, status_change_time, task_notification_item"
)
INSPECTION_KEY = (
    "customer_id, end_mile, inspection_code, run_id, start_mile, subdivision_id, track_id,"
    " la_start_location, la_end_location"
)
LOCATION_KEY = (
    "functional_location, report_creation_date, report_from_date, report_to_date"
)
STRETCH_REPORT_KEY = "subdivision_id, track_id, milepoint_from, milepoint_to, report_creation_date, report_from_date, report_to_date"


def _valid(
    relation: str,
    ints: str,
    doubles: str,
    decimals: str = "",
    booleans: str = "",
    **extra_casts: str,
) -> str:
    """Return SQL that selects valid rows from ``relation`` and casts the columns the reference queries use."""
    parsers = (
        (as_whole, ints),
        (as_double, doubles),
        (as_decimal, decimals),
        (as_boolean, booleans),
    )
    cast_exprs = {
        column: parse(column)
        for parse, columns in parsers
        for column in columns.split()
    } | extra_casts
    replacements = ", ".join(
        f"{expr} AS {column}" for column, expr in cast_exprs.items()
    )
    return f"SELECT * REPLACE ({replacements}) FROM {relation} WHERE failed_reason = ''"


def _build_record_ctes(prefix: str, feed: str, table: str) -> dict[str, str]:
    return {
        f"{prefix}_cells": f"""
            SELECT *, {TYPE_CHECK} AS fits, {FAILURE_REASON} AS reason
            FROM (FROM {table} UNPIVOT INCLUDE NULLS (
                cell_text FOR target_name IN (COLUMNS(* EXCLUDE (row_id, process_date, file_name)))
            ))
            JOIN (FROM declared_columns WHERE feed = '{feed}') USING (target_name)""",
        f"{prefix}_rows": f"""
            SELECT records.*, '{feed}' AS feed, {_LINEAGE}, coalesce(reason, '') AS failed_reason
            FROM {table} AS records
            LEFT JOIN (SELECT row_id, arg_min(reason, column_no) AS reason FROM {prefix}_cells GROUP BY row_id)
            USING (row_id)""",
    }


def _build_csv_rows_sql(feed: str, columns: str) -> str:
    pivot_cols = ", ".join(
        f"max(cell_text) FILTER (target_name = '{name}') AS {name}"
        for name in columns.split()
    )
    return f"""
        SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_id, process_date, file_name, {pivot_cols},
            feed, {_LINEAGE}, failed_reason
        FROM csv_cells JOIN csv_reasons USING ({FILE_KEY}, line_no)
        WHERE feed = '{feed}'
        GROUP BY {FILE_KEY}, line_no, failed_reason"""


RECORD_FEEDS = ("defect", "repair", "inspection", "missing", "location")

_SHARED_CTES = {
    "contract_entries": """
        SELECT entry_no, entry_json ->> 'name' AS feed, (entry_json ->> 'isOwerwrite') = 'true' AS upsert,
            json_extract(entry_json, '$.cols[*]') AS cols
        FROM feed_contracts""",
    "entry_columns": """
        SELECT entry_no, feed, column_no::INTEGER AS column_no, col ->> 'name' AS header_name,
            col ->> 'hiveName' AS target_name, col ->> 'colType' AS declared_type,
            col ->> 'format' AS declared_format, coalesce((col ->> 'isPK') = 'true', false) AS is_key,
            if(upsert, 'upsert', 'insert_only') AS merge_mode
        FROM (SELECT *, unnest(cols) AS col, generate_subscripts(cols, 1) AS column_no FROM contract_entries)""",
    "declared_columns": """
        SELECT * EXCLUDE (entry_no) FROM entry_columns
        WHERE entry_no IN (SELECT min(entry_no) FROM contract_entries GROUP BY feed)""",
    "marker_files": """
        SELECT split_part(marker_path, '/', 1) AS feed, split_part(marker_path, '/', 2)[14:] AS process_date,
            split_part(marker_path, '/', 3) AS marker, modified_at
        FROM batch_markers
        WHERE regexp_full_match(marker_path, '[^/]+/process_date=[^/]+/_(SUCCESS|PROCESSED|ERROR)')""",
    "due_batches": "FROM marker_files WHERE marker = '_SUCCESS' AND process_date <= '2020082410'",
    "split_lines": rf"""
        SELECT {FILE_KEY}, line_no, line_no = min(line_no) OVER (PARTITION BY {FILE_KEY}) AS is_header,
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS raw_cells,
            list_transform(raw_cells, lambda raw: nullif(if(
                starts_with(raw, '"'), replace(regexp_replace(raw, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), raw
            ), '')) AS cells
        FROM csv_lines WHERE {trimmed("line_text")} != ''""",
    "csv_headers": f"""
        SELECT {FILE_KEY}, column_no::INTEGER AS column_no, raw_header,
            if(count(*) OVER (PARTITION BY {FILE_KEY}, lower(tidy)) > 1, tidy || (column_no - 1), tidy) AS header_name
        FROM (
            SELECT *, coalesce(nullif(replace({trimmed("raw_header")}, '.', '_'), ''), '_c' || (column_no - 1)) AS tidy
            FROM (
                SELECT {FILE_KEY}, unnest(cells) AS raw_header, generate_subscripts(cells, 1) AS column_no
                FROM split_lines WHERE is_header
            )
        )""",
    "csv_cells": f"""
        SELECT {FILE_KEY}, line_no, csv_headers.column_no, target_name, cells[csv_headers.column_no] AS cell_text,
            {TYPE_CHECK} AS fits, {FAILURE_REASON} AS reason
        FROM split_lines JOIN csv_headers USING ({FILE_KEY}) LEFT JOIN declared_columns USING (feed, header_name)
        WHERE NOT is_header AND ends_with(file_name, '.CSV')""",
    "csv_reasons": f"""
        SELECT {FILE_KEY}, line_no, if(
            count(*) = width, coalesce(arg_min(reason, column_no), ''), 'Mismatch in the count of cols'
        ) AS failed_reason
        FROM csv_cells JOIN (SELECT feed, count(*) AS width FROM declared_columns GROUP BY feed) USING (feed)
        GROUP BY {FILE_KEY}, line_no, width""",
    **_build_record_ctes("defect", "exception", "track_exceptions"),
    **_build_record_ctes("repair", "remedialAction", "remedial_actions"),
    **_build_record_ctes("inspection", "inspectionRecord", "inspection_records"),
    **_build_record_ctes("missing", "missingInspection", "missing_inspections"),
    **_build_record_ctes("location", "functionalLocation", "functional_locations"),
    "all_cells": " UNION ALL ".join(f"FROM {prefix}_cells" for prefix in RECORD_FEEDS),
    "compliance_rows": _build_csv_rows_sql(
        "trackCompliance",
        """subdivision_id subdivision_name track_id track_name track_type class_of_track workcenter milepoint_from
        milepoint_to exceptions_per_100_miles exceptions_per_sub_miles fra_compliance suggested_frequency
        report_creation_date report_from_date report_to_date report_file_name""",
    ),
    "test_rows": _build_csv_rows_sql(
        "test",
        "pk_key str_1 com int_1 dbl decimal_13 decimal_14 date_zone date_micro_sec date_sec dateonly mininly booltest",
    ),
    "defect_valid": _valid(
        "defect_rows", "class_met", "peak_value", "peak_utc", "reviewed"
    ),
    "repair_valid": _valid(
        "repair_rows",
        """activity_notification_item corrective_action_number geometry_condition_length notification_item plant
        remedial_action_number remedial_action_sequence subdivision_id task_notification_item""",
        "condition_size_inch mile_point",
        "inspection_number notification",
    ),
    "inspection_valid": _valid(
        "inspection_rows",
        "class_of_track day_age duration_seconds subdivision_id",
        "end_mile start_mile la_start_location la_end_location",
        "end_utc start_utc",
    ),
    "missing_valid": _valid(
        "missing_rows", "subdivision_id class_of_track", "milepoint_from milepoint_to"
    ),
    "location_valid": _valid(
        "location_rows",
        "subdivision_id class_of_track exceptions_per_100_miles exceptions_per_sub_miles",
        "milepoint_from milepoint_to",
    ),
    "compliance_valid": _valid(
        "compliance_rows",
        "subdivision_id class_of_track",
        "milepoint_from milepoint_to exceptions_per_100_miles exceptions_per_sub_miles",
    ),
    "test_valid": _valid(
        "test_rows",
        "pk_key int_1",
        "dbl",
        "decimal_13",
        "booltest",
        decimal_14=as_decimal("decimal_14", 14),
    ),
}


def filter_pending_rows(relation: str) -> str:
    """Return a subquery that filters ``relation`` to rows from .CSV files in batches due for processing."""
    return f"(FROM {relation} SEMI JOIN due_batches USING (feed, process_date) WHERE ends_with(file_name, '.CSV'))"


def first_per_key(relation: str, key_cols: str, order_by: str) -> str:
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key_cols} ORDER BY {order_by}, row_id) = 1)"


def upserted_defects(relation: str, order_by: str = "process_date DESC") -> str:
    """Return a subquery for the stored defects after upserting ``relation``, with each row's ``outcome``."""
    columns = (
        f"{DEFECT_KEY}, severity, peak_value, class_met, tis_link_00, process_month"
    )
    return f"""(
        WITH winners AS {first_per_key(relation, DEFECT_KEY, order_by)}
        SELECT {columns}, process_date, if(was_stored, 'replaced', 'inserted') AS outcome
        FROM winners LEFT JOIN (SELECT {DEFECT_KEY}, true AS was_stored FROM stored_exceptions) USING ({DEFECT_KEY})
        UNION ALL
        SELECT {columns}, NULL, 'untouched' FROM stored_exceptions ANTI JOIN winners USING ({DEFECT_KEY})
    )"""


def statement(select_sql: str, **extra_ctes: str) -> str:
    """Prefix ``select_sql`` with a ``WITH`` clause defining the shared and extra CTEs it depends on."""
    required_ctes = []
    for cte_name, cte_sql in reversed((_SHARED_CTES | extra_ctes).items()):
        if any(
            re.search(rf"\b{cte_name}\b", query)
            for query in (select_sql, *required_ctes)
        ):
            required_ctes.insert(0, f"{cte_name} AS ({cte_sql})")
    return (
        "WITH RECURSIVE " + ",\n".join(required_ctes) + select_sql
        if required_ctes
        else select_sql
    )

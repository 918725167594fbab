"""DuckDB SQL equivalents of the queries in ``feedgate.queries.cells``."""

from feedgate.queries.terms_sql import (
    as_boolean,
    as_decimal,
    as_double,
    as_whole,
    lenient_millis,
    statement,
    strict_time,
    time_regex,
)


def _texts(declared_type: str, *cte_prefixes: str) -> str:
    return f"""(
        SELECT feed, target_name AS column_name, cell_text, count(*) AS cell_count, fits
        FROM ({" UNION ALL ".join(f"FROM {prefix}_cells" for prefix in cte_prefixes)})
        WHERE declared_type = '{declared_type}' AND cell_text IS NOT NULL GROUP BY ALL
    )"""


CHECK_INT_CELLS = statement(f"""
    SELECT * EXCLUDE (feed), {as_whole("cell_text")} AS int_value, {as_whole("cell_text", "BIGINT")} AS long_value
    FROM {_texts("int", "defect")}""")

CHECK_BOOLEAN_CELLS = statement(
    f"""
    SELECT * EXCLUDE (feed), {as_boolean("cell_text")} AS typed_value FROM {_texts("boolean", "defect")}"""
)

CHECK_DOUBLE_CELLS = statement(
    f"""
    SELECT *, {as_double("cell_text")} AS typed_value FROM {_texts("double", "repair", "location")}"""
)

CHECK_DECIMAL_CELLS = statement(f"""
    SELECT row_id, target_name AS column_name,
        CASE WHEN NOT fits THEN 'unfit' WHEN typed_value IS NULL THEN 'lost' ELSE 'kept' END AS outcome, typed_value
    FROM (
        SELECT *, {as_decimal("cell_text")} AS typed_value
        FROM repair_cells WHERE declared_type = 'decimal' AND cell_text IS NOT NULL
    )""")

CHECK_TIME_CELLS = statement(f"""
    SELECT row_id, target_name AS column_name, cell_text, if(fits, 'lenient', 'unfit') AS verdict
    FROM inspection_cells
    WHERE declared_type IN ('timestamp', 'date') AND cell_text IS NOT NULL AND CASE declared_format
        WHEN 'yyyy-MM-dd HH:mm:ss' THEN {strict_time("cell_text")}
        WHEN 'yyyy-MM-dd' THEN {strict_time("cell_text", "%Y-%m-%d")}
        WHEN 'mm:ss' THEN {strict_time("cell_text", "%M:%S")}
    END IS NULL""")

CHECK_ZONED_TIME_CELLS = statement(rf"""
    SELECT * EXCLUDE (written, digits), CASE
        WHEN NOT fits THEN NULL
        WHEN digits.sign != '' THEN (digits.sign || '1')::INTEGER * (digits.h::INTEGER * 60 + digits.m::INTEGER)
        WHEN written[:3] IN ('UTC', 'GMT') THEN 0
        ELSE [-210, -240, -300, -360, -420, -480][strpos('NAECMP', written[1])] + if(written[2] = 'D', 60, 0)
    END AS offset_minutes
    FROM (
        SELECT *, upper(regexp_extract(cell_text, {time_regex("yyyy-MM-dd HH:mm:ss zzz")}, 7)) AS written,
            regexp_extract(written, '([+-])(\d\d?):?(\d\d)', ['sign', 'h', 'm']) AS digits
        FROM {_texts("timestamp", "missing", "location")}
    )""")

PARSE_TIMESTAMPS_MILLIS = f"""
    SELECT row_id, {lenient_millis("status_change_time", "yyyy-MM-dd HH:mm:ss.SSS")} AS status_ms,
        {lenient_millis("notification_date", "yyyy-MM-dd HH:mm:ss.SSS")} AS notification_ms
    FROM remedial_actions"""

"""DuckDB reference SQL for the queries in ``feedgate.queries.validation``."""

from feedgate.queries.terms_sql import (
    TYPE_CHECK,
    FAILURE_REASON,
    RECORD_FEEDS,
    as_boolean,
    as_decimal,
    lenient_millis,
    statement,
    strict_time,
)

VALIDATE_FIRST_FAILURE = statement("SELECT row_id, failed_reason FROM defect_rows")

VALIDATE_ALL_FAILURES = statement("""
    SELECT feed, row_id, target_name AS column_name,
        (row_number() OVER (PARTITION BY feed, row_id ORDER BY column_no))::INTEGER AS failure_no,
        if(cell_text IS NULL, 'null_key', 'type_mismatch') AS failure, cell_text
    FROM all_cells WHERE reason IS NOT NULL""")

VALIDATE_STRICT_IMPACT = statement(
    rf"""
    SELECT feed, target_name AS column_name, count(*) AS failing_cells,
        count(*) FILTER (column_no = first_no) AS rejected_rows
    FROM (
        SELECT *, min(column_no) OVER (PARTITION BY feed, row_id) AS first_no
        FROM valid_cells
        WHERE cell_text IS NOT NULL AND CASE
            WHEN declared_type = 'decimal' THEN {as_decimal("cell_text")} IS NULL
            WHEN declared_type NOT IN ('timestamp', 'date') THEN false
            WHEN declared_format = 'yyyy-MM-dd' THEN {strict_time("cell_text", "%Y-%m-%d")} IS NULL
            WHEN declared_format = 'mm:ss' THEN {strict_time("cell_text", "%M:%S")} IS NULL
            WHEN {strict_time("cell_text[:19]")} IS NULL THEN true
            WHEN declared_format[20:] = '' THEN cell_text[20:] != ''
            WHEN declared_format[20:] = '.SSS' THEN NOT regexp_full_match(cell_text[20:], '\.\d\d\d')
            ELSE NOT regexp_full_match(cell_text[20:], ' [+-]([01]\d|2[0-3])[0-5]\d')
        END
    )
    GROUP BY ALL""",
    valid_cells="FROM all_cells QUALIFY count(reason) OVER (PARTITION BY feed, row_id) = 0",
)

VALIDATE_SPLIT = statement("""
    SELECT source_file, process_month, count(*) FILTER (failed_reason = '') AS valid_rows,
        count(*) FILTER (failed_reason != '') AS invalid_rows
    FROM inspection_rows GROUP BY ALL""")

VALIDATE_FROM_SQL = statement(f"""
    SELECT is_valid, flag AS reviewed, count(*) AS row_count, min(changed) AS first_ms, max(changed) AS last_ms
    FROM (
        SELECT failed_reason = '' AS is_valid, {as_boolean("reviewed")} AS flag,
            {lenient_millis("status_change_time", "yyyy-MM-dd HH:mm:ss")} AS changed
        FROM defect_rows
    )
    GROUP BY ALL""")

TRY_DRAFT_CONTRACT_IN_SQL = statement(
    f"""
    SELECT row_id, coalesce(in_force, '') AS failed_reason, coalesce(drafted, '') AS draft_reason, if(
        contains(temp_start_date, '/'),
        {lenient_millis("temp_start_date", "yyyy/MM/dd HH:mm:ss")},
        {lenient_millis("temp_start_date", "yyyy-MM-dd HH:mm:ss")}
    ) AS start_ms
    FROM inspection_records
    JOIN (SELECT row_id, arg_max(reason, column_no) AS in_force FROM inspection_cells GROUP BY row_id) USING (row_id)
    JOIN (SELECT row_id, arg_max(reason, column_no) AS drafted FROM draft_cells GROUP BY row_id) USING (row_id)""",
    draft_cells=f"""
        SELECT *, {TYPE_CHECK} AS fits, {FAILURE_REASON} AS reason
        FROM (
            SELECT row_id, column_no, header_name, cell_text, is_key OR header_name = 'Survey Quality' AS is_key,
                if(header_name = 'Day Age', 'double', declared_type) AS declared_type,
                if(header_name = 'Temp Start Date', 'yyyy-MM-dd', declared_format) AS declared_format
            FROM inspection_cells
        )""",
)

BATCH_FAILURE_SPIKES = statement(
    """
    SELECT *, sum(invalid_rows) OVER earlier / sum(row_count) OVER earlier AS baseline_share, coalesce(
        invalid_rows * sum(row_count) OVER earlier > 2 * row_count * sum(invalid_rows) OVER earlier, false
    ) AS is_spike
    FROM (
        SELECT feed, process_date, count(*) AS row_count, count(*) FILTER (failed_reason != '') AS invalid_rows
        FROM all_rows GROUP BY ALL
    )
    WINDOW earlier AS (PARTITION BY feed ORDER BY process_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)""",
    all_rows=" UNION ALL ".join(
        f"SELECT feed, process_date, failed_reason FROM {name}_rows"
        for name in RECORD_FEEDS
    ),
)

"""DuckDB reference queries for ``feedgate.queries.rejects``."""

from feedgate.queries.terms_sql import (
    TYPE_CHECK,
    LOCATION_KEY,
    REPAIR_KEY,
    as_double,
    as_whole,
    statement,
)

# The shortest string that round-trips to the double ``number``, with E notation outside [0.001, 10000000).
_DOUBLE_TEXT = r"""CASE
    WHEN isnan(number) THEN 'NaN'
    WHEN isinf(number) THEN if(number > 0, 'Infinity', '-Infinity')
    WHEN number = 0 OR abs(number) >= 0.001 AND abs(number) < 1e7 THEN number::VARCHAR
    ELSE regexp_replace(list_filter(
        list_transform(range(1, 17), lambda places: printf('%.' || places || 'e', number)),
        lambda text: text::DOUBLE = number
    )[1], 'e\+?(-?)0*', 'E\1')
END"""

QUARANTINE_PAYLOAD = statement(
    f"""
    SELECT source_file, process_month, failed_reason, target_name AS column_name, cell_text
    FROM location_rows JOIN location_cells USING (row_id) WHERE failed_reason != ''
    UNION ALL
    SELECT source_file, process_month, 'Duplicate record failure in raw', target_name, CASE declared_type
        WHEN 'int' THEN ({as_whole("cell_text")})::VARCHAR WHEN 'double' THEN {_DOUBLE_TEXT} ELSE cell_text
    END
    FROM repeats JOIN (SELECT *, {as_double("cell_text")} AS number FROM location_cells) USING (row_id)""",
    repeats=f"FROM location_valid QUALIFY row_id > min(row_id) OVER (PARTITION BY process_date, {LOCATION_KEY})",
)

QUARANTINE_REPORT = """
    SELECT table_name, process_month, rule_name, header_name, count(*) AS rejected_rows,
        count(DISTINCT source_file_location) AS source_files
    FROM (
        SELECT *,
            CASE
                WHEN failed_reason = 'Duplicate record failure in raw' THEN 'repeat_in_batch'
                WHEN failed_reason = 'Duplicate record failure' THEN 'already_stored'
                WHEN failed_reason = 'Mismatch in the count of cols' THEN 'column_count'
                WHEN failed_reason LIKE 'PK is null : %' THEN 'null_key'
                WHEN failed_reason LIKE 'CSV template failure:Col not in schema : %' THEN 'unknown_header'
                WHEN failed_reason LIKE 'CSV template failure:Data type mismatch for % expected %' THEN 'type_mismatch'
                ELSE 'other'
            END AS rule_name,
            CASE rule_name
                WHEN 'null_key' THEN failed_reason[14:]
                WHEN 'unknown_header' THEN failed_reason[42:]
                WHEN 'type_mismatch' THEN split_part(failed_reason[45:], ' expected ', 1)
                ELSE ''
            END AS header_name
        FROM (SELECT process_month, ingestion_header.* FROM stored_rejects)
    )
    GROUP BY ALL"""

QUARANTINE_REPLAY = statement(
    f"""
    SELECT {REPAIR_KEY}, count(*) OVER same_key AS candidates, process_month, mile_point, notification_date
    FROM mended ANTI JOIN stored_actions USING ({REPAIR_KEY})
    WINDOW same_key AS (PARTITION BY {REPAIR_KEY})
    QUALIFY row_number() OVER (same_key ORDER BY process_month, source_file NULLS FIRST, sort_key) = 1""",
    numbered="""
        SELECT *, row_number() OVER () AS reject_no FROM stored_rejects
        WHERE ingestion_header.table_name = 'remedialAction'""",
    mended_cells=f"""
        SELECT *, ingestion_header.source_file_location AS source_file,
            CASE
                WHEN declared_type = 'int' THEN trim(payload[target_name], ' ')
                WHEN declared_type IN ('timestamp', 'date') THEN replace(payload[target_name], '/', '-')
                ELSE payload[target_name]
            END AS cell_text,
            map_contains(payload, target_name) AND if(cell_text IS NULL, NOT is_key, {TYPE_CHECK}) AS passes,
            CASE WHEN declared_type IN ('int', 'double', 'decimal') THEN {as_double("cell_text")} END AS number
        FROM numbered JOIN declared_columns ON feed = ingestion_header.table_name""",
    mended="""
        SELECT process_month, source_file,
            list((cell_text IS NOT NULL, number, if(number IS NULL, cell_text, '')) ORDER BY column_no) AS sort_key,
            max(cell_text) FILTER (target_name = 'car_defect_number') AS car_defect_number,
            TRY_CAST(max(number) FILTER (target_name = 'notification_item') AS INTEGER) AS notification_item,
            max(cell_text) FILTER (target_name = 'status_change_time') AS status_change_time,
            TRY_CAST(max(number) FILTER (target_name = 'task_notification_item') AS INTEGER) AS task_notification_item,
            max(number) FILTER (target_name = 'mile_point') AS mile_point,
            max(cell_text) FILTER (target_name = 'notification_date') AS notification_date
        FROM mended_cells GROUP BY reject_no, process_month, source_file HAVING bool_and(passes)""",
)

QUARANTINE_DROP_RETRY_COPIES = """
    SELECT table_name, source_file_location AS source_file,
        count(*) FILTER (is_copy IS NOT TRUE) AS kept_rows, count(*) FILTER (is_copy) AS dropped_rows
    FROM (
        SELECT *, ingestion_time > min(ingestion_time) OVER (
            PARTITION BY process_month, table_name, source_file_location, failed_reason, list_sort(map_entries(payload))
        ) AS is_copy
        FROM (SELECT process_month, payload, ingestion_header.* FROM stored_rejects)
    )
    GROUP BY ALL"""

UNRESOLVED_REJECTED_KEYS = statement(
    f"""
    SELECT {REPAIR_KEY}, count(*) AS attempts, min(process_date) AS first_batch, max(process_date) AS last_batch,
        last(failed_reason ORDER BY process_date, row_id) AS last_reason
    FROM keyed ANTI JOIN repair_valid USING ({REPAIR_KEY}) ANTI JOIN stored_actions USING ({REPAIR_KEY})
    GROUP BY ALL""",
    keyed=f"""
        SELECT * REPLACE (
            {as_whole("notification_item")} AS notification_item,
            {as_whole("task_notification_item")} AS task_notification_item
        )
        FROM repair_rows WHERE row_id NOT IN (SELECT row_id FROM repair_cells WHERE is_key AND reason IS NOT NULL)""",
)

LINEAGE_BY_SOURCE_FILE = """
    SELECT table_name AS feed, source_file_location AS source_file,
        nullif(regexp_extract(source_file_location, '/process_date=([^/]*)/', 1), '') AS process_date,
        count(is_stored) AS stored_rows, count(*) - count(is_stored) AS rejected_rows,
        min(ingestion_time) AS first_loaded, max(ingestion_time) AS last_loaded
    FROM (
        SELECT ingestion_header.* FROM stored_rejects
        UNION ALL BY NAME
        SELECT ingestion_header.*, 'exception' AS table_name, true AS is_stored FROM stored_exceptions
        UNION ALL BY NAME
        SELECT ingestion_header.*, 'remedialAction' AS table_name, true AS is_stored FROM stored_actions
    )
    GROUP BY ALL"""

WITHDRAW_LAST_BATCH = statement(
    """
    SELECT source_file_location AS source_file, process_month, count(is_stored) AS stored_rows,
        count(*) - count(is_stored) AS rejected_rows
    FROM traced
    WHERE (table_name = 'remedialAction' AND batch = (SELECT max(batch) FROM traced WHERE is_stored)) IS NOT TRUE
    GROUP BY ALL""",
    traced="""
        SELECT *, nullif(regexp_extract(source_file_location, '/process_date=([^/]*)/', 1), '') AS batch
        FROM (
            SELECT process_month, ingestion_header.* FROM stored_rejects
            UNION ALL BY NAME
            SELECT process_month, ingestion_header.*, 'remedialAction' AS table_name, true AS is_stored
            FROM stored_actions
        )""",
)

EXPORT_REJECTS_AS_CSV = statement(
    r"""
    SELECT feed, process_month, ingestion_header.source_file_location AS source_file, ingestion_header.failed_reason,
        array_to_string(list_transform(
            list_transform(targets, lambda target: regexp_replace(coalesce(payload[target], ''), '[\r\n]', ' ', 'g')),
            lambda cell: if(regexp_matches(cell, '[,"]'), '"' || replace(cell, '"', '""') || '"', cell)
        ), ',') AS record_text
    FROM stored_rejects
    JOIN (SELECT feed, list(target_name ORDER BY column_no) AS targets FROM declared_columns GROUP BY feed)
        ON feed = ingestion_header.table_name
    WHERE NOT regexp_full_match(coalesce(ingestion_header.failed_reason, ''), 'Duplicate record failure( in raw)?')"""
)

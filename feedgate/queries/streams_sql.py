"""DuckDB reference queries for the final results of ``feedgate.queries.streams``, computed in a single batch."""

from feedgate.queries.terms_sql import (
    DEFECT_KEY,
    FILE_KEY,
    REPAIR_KEY,
    STRETCH_REPORT_KEY,
    statement,
    strict_time,
    upserted_defects,
)

STREAM_CSV_LANDING = statement(f"""
    SELECT {FILE_KEY}, count(*) FILTER (failed_reason = '') AS valid_records,
        count(*) FILTER (failed_reason != '') AS invalid_records
    FROM csv_reasons WHERE feed IN ('test', 'trackCompliance') GROUP BY ALL""")

# The record the stream inserts for a key depends on file arrival order, so return every candidate.
COMPLIANCE_CANDIDATES = statement(f"""
    SELECT * EXCLUDE (row_id, process_date, file_name, feed, source_file, failed_reason), source_file,
        count(*) OVER (PARTITION BY {STRETCH_REPORT_KEY}) - 1 AS duplicates
    FROM compliance_valid""")

STREAM_VALIDATE_RESTART = statement("""
    SELECT row_id, if(failed_reason = '', 'table', 'quarantine') AS destination, failed_reason, process_month
    FROM inspection_rows""")

STREAM_UPSERT = statement(
    f"""
    SELECT {DEFECT_KEY}, process_date, process_month, severity, peak_value FROM {upserted_defects("defect_valid")}"""
)

STREAM_INSERT_ONLY = statement(f"""
    SELECT {REPAIR_KEY}, bool_and(is_delivered) AS is_new, count(*) - 1 AS duplicates
    FROM (
        SELECT {REPAIR_KEY}, false AS is_delivered FROM stored_actions
        UNION ALL SELECT {REPAIR_KEY}, true FROM repair_valid
    )
    GROUP BY ALL""")

STREAM_DAILY_STATUS_COUNTS = f"""
    SELECT ({strict_time("status_change_time")})::DATE AS change_date, status_change, count(*) AS row_count,
        count(DISTINCT ({DEFECT_KEY})) AS change_count
    FROM track_exceptions
    WHERE change_date IS NOT NULL AND defect_car_id IS NOT NULL AND status_change IS NOT NULL
    GROUP BY ALL"""

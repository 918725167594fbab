"""DuckDB equivalents of the queries in ``feedgate.queries.merges``."""

from feedgate.queries.terms_sql import (
    DEFECT_KEY,
    INSPECTION_KEY,
    REPAIR_KEY,
    as_boolean,
    as_decimal,
    as_double,
    as_whole,
    first_per_key,
    statement,
    upserted_defects,
)

# Normalize a cell so that equal typed values produce equal strings. Adding zero turns -0.0 into 0.0.
_NORMALIZED_VALUE = f"""CASE
    WHEN declared_type IN ('int', 'double') THEN ({as_double("cell_text")} + 0.0)::VARCHAR
    WHEN declared_type = 'decimal' THEN ({as_decimal("cell_text")})::VARCHAR
    WHEN declared_type = 'boolean' THEN ({as_boolean("cell_text")})::VARCHAR
    ELSE cell_text
END"""

DEDUP_KEEP_FIRST = statement(f"""
    SELECT min(row_id) AS row_id, process_date, {INSPECTION_KEY},
        arg_min_null(survey_quality, row_id) AS survey_quality, count(*) AS copies
    FROM inspection_valid GROUP BY process_date, {INSPECTION_KEY}""")

DEDUP_REJECTS = statement(f"""
    SELECT row_id, min(row_id) OVER (PARTITION BY process_date, {DEFECT_KEY}) AS kept_row_id, process_month,
        'Duplicate record failure in raw' AS failed_reason
    FROM defect_valid QUALIFY row_id > kept_row_id""")

DEDUP_CONFLICTS = statement(
    f"""
    SELECT process_date, {REPAIR_KEY}, copies, len(tuples) AS versions, coalesce(array_to_string(
        list_filter(names, lambda name, n: len(list_filter(tuples, lambda t: t[n] IS DISTINCT FROM tuples[1][n])) > 0),
        ','
    ), '') AS differing_columns
    FROM (
        SELECT process_date, {REPAIR_KEY}, count(*) AS copies, list(DISTINCT tuple) AS tuples, min(names) AS names
        FROM repair_valid JOIN typed_tuples USING (row_id) GROUP BY ALL HAVING copies > 1
    )""",
    typed_tuples=f"""
        SELECT row_id, list({_NORMALIZED_VALUE} ORDER BY column_no) AS tuple, list(target_name ORDER BY column_no) AS names
        FROM repair_cells GROUP BY row_id""",
)

JOINED_KEY_COLLISIONS = f"""
    SELECT *, concat_ws('@', {DEFECT_KEY}) AS joined_key,
        count(*) OVER (PARTITION BY concat_ws('@', {DEFECT_KEY})) AS keys_sharing
    FROM (SELECT {DEFECT_KEY} FROM stored_exceptions UNION SELECT {DEFECT_KEY} FROM track_exceptions)
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY keys_sharing > 1"""

MATCH_STORED_KEYS = statement(f"""
    SELECT row_id, kept.process_month IS NOT NULL AS is_stored, kept.process_month AS stored_month,
        ingestion_header.source_file_location AS stored_file
    FROM repair_valid LEFT JOIN stored_actions AS kept USING ({REPAIR_KEY})""")

MERGE_INSERT_ONLY_REJECTS = statement(f"""
    SELECT DISTINCT process_date, {REPAIR_KEY}, if(is_stored, NULL, first_batch) AS held_by,
        'Duplicate record failure' AS failed_reason
    FROM (SELECT *, min(process_date) OVER (PARTITION BY {REPAIR_KEY}) AS first_batch FROM repair_valid)
    LEFT JOIN (SELECT {REPAIR_KEY}, true AS is_stored FROM stored_actions) USING ({REPAIR_KEY})
    WHERE is_stored OR first_batch < process_date""")

MERGE_UPSERT_KEEP_MONTHS = statement(f"""
    SELECT {DEFECT_KEY}, outcome, process_date, process_month, severity, peak_value
    FROM {upserted_defects("defect_valid")}""")

UPSERT_CHANGED_CELLS = statement(
    f"""
    SELECT {DEFECT_KEY}, target_name AS column_name,
        CASE WHEN was IS NULL THEN 'filled' WHEN becomes IS NULL THEN 'cleared' ELSE 'changed' END AS change_kind,
        row_id
    FROM (
        SELECT {DEFECT_KEY}, target_name, row_id, {_NORMALIZED_VALUE} AS becomes,
            if(declared_type IN ('int', 'double'), (stored_text::DOUBLE + 0.0)::VARCHAR, stored_text) AS was
        FROM {first_per_key("defect_valid", DEFECT_KEY, "process_date DESC")}
        JOIN stored_cells USING ({DEFECT_KEY}) JOIN defect_cells USING (row_id, target_name)
    )
    WHERE was IS DISTINCT FROM becomes""",
    stored_cells=f"""
        FROM (SELECT COLUMNS(* EXCLUDE (process_month, ingestion_header))::VARCHAR FROM stored_exceptions)
        UNPIVOT INCLUDE NULLS (stored_text FOR target_name IN (COLUMNS(* EXCLUDE ({DEFECT_KEY}))))""",
)

MIGRATE_TABLE_TO_NEW_CONTRACT = f"""
    SELECT {DEFECT_KEY}, run_id, if(reason = '', 'table', 'quarantine') AS destination, reason AS failed_reason,
        if(reason = '', number, NULL) AS peak_sub_division_id, exc_type AS defect_kind, process_month,
        ingestion_header.source_file_location AS source_file
    FROM (
        SELECT *, coalesce(fault, if(
            status_change_time = max(status_change_time) OVER same_key, '', 'Duplicate record failure'
        )) AS reason
        FROM (
            SELECT *, {as_whole("peak_sub_division_id")} AS number, CASE
                WHEN number IS NULL AND peak_sub_division_id IS NOT NULL
                    THEN 'CSV template failure:Data type mismatch for Peak Sub-Division ID expected int got '
                        || peak_sub_division_id
                WHEN run_id IS NULL THEN 'PK is null : Run ID'
            END AS fault
            FROM stored_exceptions
        )
        WINDOW same_key AS (PARTITION BY fault, defect_car_id, run_id, status_change)
    )"""

"""DuckDB SQL equivalents of the queries in ``feedgate.queries.deliveries``."""

from feedgate.queries.terms_sql import FILE_KEY, statement, trimmed

PENDING_BATCHES = statement("""
    SELECT feed, process_date, process_date[:6] AS process_month,
        (row_number() OVER (PARTITION BY feed ORDER BY process_date))::INTEGER AS load_order
    FROM due_batches""")

BATCH_STATUS_OVERVIEW = statement(
    """
    SELECT feed, process_date,
        CASE
            WHEN '_SUCCESS' IN found THEN 'delivered'
            WHEN '_ERROR' IN found THEN 'failed'
            WHEN '_PROCESSED' IN found THEN 'processed'
            ELSE 'incomplete'
        END AS batch_state,
        count(*) FILTER (ends_with(file_name, '.CSV')) AS csv_files,
        count(*) FILTER (NOT ends_with(file_name, '.CSV')) AS ignored_files
    FROM (SELECT feed, process_date, list(marker) AS found FROM marker_files GROUP BY ALL)
    FULL JOIN all_files USING (feed, process_date)
    GROUP BY ALL""",
    all_files=f"""
        SELECT {FILE_KEY} FROM csv_lines
        UNION SELECT 'exception', process_date, file_name FROM track_exceptions
        UNION SELECT 'remedialAction', process_date, file_name FROM remedial_actions
        UNION SELECT 'inspectionRecord', process_date, file_name FROM inspection_records
        UNION SELECT 'missingInspection', process_date, file_name FROM missing_inspections
        UNION SELECT 'functionalLocation', process_date, file_name FROM functional_locations""",
)

CONTRACT_COLUMNS = statement("SELECT * FROM declared_columns")

CONTRACT_LINT = statement(rf"""
    SELECT entry_no, 0 AS column_no, 'shadowed' AS fault, feed FROM contract_entries
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY entry_no) > 1
    UNION ALL
    SELECT entry_no, 0, 'no_key', feed FROM contract_entries
    WHERE entry_no NOT IN (SELECT entry_no FROM entry_columns WHERE is_key)
    UNION ALL
    SELECT entry_no, column_no, 'unknown_type', feed FROM entry_columns
    WHERE coalesce(declared_type, '') NOT IN ('string', 'int', 'double', 'decimal', 'boolean', 'timestamp', 'date')
    UNION ALL
    SELECT entry_no, column_no, 'missing_format', feed FROM entry_columns
    WHERE declared_type IN ('decimal', 'timestamp', 'date') AND coalesce(declared_format, '') = ''
    UNION ALL
    SELECT entry_no, column_no, 'bad_format', feed FROM entry_columns
    WHERE declared_type = 'decimal' AND declared_format != '' AND NOT regexp_full_match(declared_format, '\d+,\d+')
    UNION ALL
    SELECT entry_no, column_no, 'repeated_header', feed FROM entry_columns
    QUALIFY row_number() OVER (PARTITION BY entry_no, header_name ORDER BY column_no) > 1
    UNION ALL
    SELECT entry_no, column_no, 'repeated_target', feed FROM entry_columns
    QUALIFY row_number() OVER (PARTITION BY entry_no, lower(target_name) ORDER BY column_no) > 1
    UNION ALL
    SELECT entry_no, column_no, 'unreachable_header', feed FROM entry_columns
    WHERE contains(header_name, '.') OR header_name != {trimmed("header_name")}""")

CSV_READ_RECORDS = statement(
    """
    SELECT * EXCLUDE (row_id, feed, source_file, process_month, failed_reason) FROM test_rows"""
)

CSV_HEADER_MAPPING = statement("""
    SELECT csv_headers.*, known.target_name IS NOT NULL AS declared,
        coalesce(known.target_name, replace(header_name, ' ', '_')) AS target_name
    FROM csv_headers LEFT JOIN declared_columns AS known USING (feed, header_name)""")

CSV_HEADER_DRIFT = statement(
    f"""
    SELECT {FILE_KEY},
        CASE
            WHEN len(found) != len(wanted) THEN 'count_mismatch'
            WHEN NOT list_has_all(wanted, found) THEN 'unknown_header'
            WHEN found != wanted THEN 'reordered'
            ELSE 'as_declared'
        END AS verdict,
        coalesce(array_to_string(list_filter(wanted, lambda name: name NOT IN found), '|'), '') AS missing_headers,
        coalesce(array_to_string(list_filter(found, lambda name: name NOT IN wanted), '|'), '') AS unknown_headers,
        record_count
    FROM (SELECT {FILE_KEY}, list(header_name ORDER BY column_no) AS found FROM csv_headers GROUP BY ALL)
    JOIN (SELECT feed, list(header_name ORDER BY column_no) AS wanted FROM declared_columns GROUP BY ALL) USING (feed)
    JOIN (SELECT {FILE_KEY}, count(*) - 1 AS record_count FROM split_lines GROUP BY ALL) USING ({FILE_KEY})"""
)

CSV_RAGGED_RECORDS = statement(f"""
    SELECT {FILE_KEY}, line_no,
        CASE
            WHEN regexp_full_match(raw_cells[-1], '"([^"]|"")*') THEN 'open_quote'
            WHEN len(cells) < header_cells THEN 'short'
            WHEN len(cells) > header_cells THEN 'long'
        END AS problem,
        header_cells, len(cells)::INTEGER AS record_cells
    FROM split_lines
    JOIN (SELECT {FILE_KEY}, max(column_no) AS header_cells FROM csv_headers GROUP BY ALL) USING ({FILE_KEY})
    WHERE NOT is_header AND problem IS NOT NULL""")

CSV_VALIDATE_RECORDS = statement(
    "SELECT * FROM csv_reasons WHERE feed IN ('test', 'trackCompliance')"
)

VALIDATE_FAULTY_CONTRACT = statement(
    "SELECT * EXCLUDE (feed) FROM csv_reasons WHERE feed = 'gaugeCheck'"
)

"""DuckDB equivalents of the queries in ``feedgate.queries.loads``."""

from feedgate.queries.terms_sql import (
    DEFECT_KEY,
    INSPECTION_KEY,
    LOCATION_KEY,
    REPAIR_KEY,
    STRETCH_REPORT_KEY,
    filter_pending_rows,
    first_per_key,
    statement,
    upserted_defects,
)

_CELLS = "* EXCLUDE (row_id, process_date, file_name, feed, source_file, process_month, failed_reason)"


def _build_insert_only_sql(relation: str, key_columns: str) -> str:
    earliest_rows_sql = first_per_key(
        filter_pending_rows(relation), key_columns, "process_date"
    )
    return f"SELECT {_CELLS}, process_date, process_month, source_file FROM {earliest_rows_sql}"


def build_row_outcomes_sql(
    cte_prefix: str, key_columns: str, stored_table: str = "", upsert: bool = False
) -> str:
    """Build SQL that labels each pending row of a feed with its rejection reason, ``inserted`` or ``replaced``."""
    is_stored = (
        f"({key_columns}) IN (SELECT ({key_columns}) FROM {stored_table})"
        if stored_table
        else "false"
    )
    return f"""
        SELECT feed, process_date, failed_reason AS fate FROM {filter_pending_rows(f"{cte_prefix}_rows")} WHERE failed_reason != ''
        UNION ALL
        SELECT feed, process_date, CASE
            WHEN row_id > min(row_id) OVER (PARTITION BY process_date, {key_columns}) THEN 'Duplicate record failure in raw'
            WHEN process_date > min(process_date) OVER (PARTITION BY {key_columns}) OR {is_stored}
                THEN '{"replaced" if upsert else "Duplicate record failure"}'
            ELSE 'inserted'
        END
        FROM {filter_pending_rows(f"{cte_prefix}_valid")}"""


_ALL_ROW_OUTCOMES = " UNION ALL ".join(
    [
        build_row_outcomes_sql("missing", STRETCH_REPORT_KEY),
        build_row_outcomes_sql("repair", REPAIR_KEY, "stored_actions"),
        build_row_outcomes_sql("inspection", INSPECTION_KEY),
        build_row_outcomes_sql("location", LOCATION_KEY),
        build_row_outcomes_sql("compliance", STRETCH_REPORT_KEY),
        build_row_outcomes_sql("defect", DEFECT_KEY, "stored_exceptions", upsert=True),
    ]
)

INGEST_ALL_FEEDS = statement(
    """
    SELECT feed, process_date,
        if(count(fate) > 0 OR (feed, process_date) IN (
            SELECT (feed, process_date) FROM csv_lines WHERE feed = 'trackCompliance' AND ends_with(file_name, '.CSV')
        ), 'loaded', 'skipped_empty') AS outcome,
        count(fate) AS raw_rows,
        count(*) FILTER (regexp_matches(fate, '^(Mismatch|CSV|PK)')) AS invalid_rows,
        count(*) FILTER (fate = 'Duplicate record failure in raw') AS repeated_rows,
        count(*) FILTER (fate = 'Duplicate record failure') AS rejected_rows,
        count(*) FILTER (fate = 'replaced') AS replaced_rows,
        count(*) FILTER (fate = 'inserted') AS inserted_rows
    FROM due_batches LEFT JOIN fates USING (feed, process_date)
    WHERE feed IN (
        'missingInspection', 'remedialAction', 'inspectionRecord', 'functionalLocation', 'trackCompliance', 'exception'
    )
    GROUP BY feed, process_date""",
    fates=_ALL_ROW_OUTCOMES,
)

INGEST_SHARED_QUARANTINE = statement(
    """
    SELECT *, count(*) AS rejected_rows
    FROM (
        SELECT ingestion_header.table_name, process_month, ingestion_header.failed_reason FROM stored_rejects
        UNION ALL
        SELECT feed, process_date[:6], fate FROM fates WHERE fate NOT IN ('inserted', 'replaced')
    )
    GROUP BY ALL""",
    fates=_ALL_ROW_OUTCOMES,
)

INGEST_REMEDIAL_ACTIONS = statement(
    f"""
    {_build_insert_only_sql("repair_valid", REPAIR_KEY)} ANTI JOIN stored_actions USING ({REPAIR_KEY})
    UNION ALL BY NAME
    SELECT * EXCLUDE (ingestion_header), ingestion_header.source_file_location AS source_file FROM stored_actions"""
)

INGEST_INSPECTION_RECORDS = statement(
    _build_insert_only_sql("inspection_valid", INSPECTION_KEY)
)
INGEST_MISSING_INSPECTIONS = statement(
    _build_insert_only_sql("missing_valid", STRETCH_REPORT_KEY)
)
INGEST_FUNCTIONAL_LOCATIONS = statement(
    _build_insert_only_sql("location_valid", LOCATION_KEY)
)
INGEST_TRACK_COMPLIANCE_CSV = statement(
    _build_insert_only_sql("compliance_valid", STRETCH_REPORT_KEY)
)

INGEST_TEST_FEED_CSV = statement(
    f"""
    SELECT {_CELLS}, process_date, max(process_month) OVER () AS process_month, source_file
    FROM {first_per_key(filter_pending_rows("test_valid"), "pk_key, str_1", "process_date DESC")}"""
)

INGEST_WITH_JOINED_KEYS = statement(
    f"""
    SELECT {DEFECT_KEY}, process_date FROM {first_per_key("sent", "joined", "process_date DESC")}
    UNION ALL
    SELECT {DEFECT_KEY}, NULL FROM stored_exceptions
    WHERE concat_ws('@', {DEFECT_KEY}) NOT IN (SELECT joined FROM sent)""",
    sent=f"SELECT *, concat_ws('@', {DEFECT_KEY}) AS joined FROM {filter_pending_rows('defect_valid')}",
)

INGEST_NEXT_BATCH = statement(
    f"""
    SELECT {DEFECT_KEY}, outcome, coalesce((SELECT max(process_month) FROM oldest), process_month) AS process_month,
        severity, peak_value
    FROM {upserted_defects("oldest")}""",
    oldest=f"""
        FROM {filter_pending_rows("defect_valid")}
        WHERE process_date = (SELECT min(process_date) FROM due_batches WHERE feed = 'exception')""",
)

INGEST_STOP_ON_ERROR = statement(
    """
    SELECT feed, process_date, if(is_after_failure, 'not_reached', own_outcome) AS outcome,
        CASE outcome WHEN 'not_reached' THEN '_SUCCESS' WHEN 'failed' THEN '_ERROR' ELSE '_PROCESSED' END AS marker,
        CASE WHEN outcome = 'failed' THEN feed || ' not found in the schema' END AS error_text
    FROM (
        SELECT *, bool_or(own_outcome = 'failed') OVER (
            ORDER BY turn, process_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS is_after_failure
        FROM alone
    )""",
    alone="""
        SELECT feed, process_date, list_position(['crewNote', 'test', 'railWear', 'trackCompliance'], feed) AS turn,
            CASE
                WHEN (feed, process_date) NOT IN (
                    SELECT (feed, process_date) FROM csv_lines WHERE ends_with(file_name, '.CSV')
                ) THEN 'skipped_empty'
                WHEN feed NOT IN (SELECT feed FROM contract_entries) THEN 'failed'
                WHEN feed NOT IN (SELECT feed FROM declared_columns WHERE is_key) THEN 'skipped_no_key'
                ELSE 'loaded'
            END AS own_outcome
        FROM due_batches WHERE turn IS NOT NULL""",
)

INGEST_LATE_BATCHES = statement(
    f"""
    SELECT {DEFECT_KEY}, run_no, process_date
    FROM {upserted_defects("loaded_rows", "run_no DESC, process_date DESC")} LEFT JOIN runs USING (process_date)""",
    runs="""
        SELECT process_date,
            if(process_date <= '2020072010' AND modified_at <= TIMESTAMPTZ '2020-07-20 12:00:00+00', 1, 2) AS run_no
        FROM due_batches WHERE feed = 'exception'""",
    loaded_rows=f"FROM {filter_pending_rows('defect_valid')} JOIN runs USING (process_date)",
)

INGEST_RETRY_FAILED_BATCHES = statement(
    f"""
    SELECT {LOCATION_KEY}, run_no, process_date, process_month
    FROM {first_per_key("loaded_rows", LOCATION_KEY, "run_no, process_date")}""",
    runs="""
        SELECT process_date, min(if(marker = '_SUCCESS', 1, 2)) AS run_no
        FROM marker_files
        WHERE feed = 'functionalLocation' AND marker != '_PROCESSED' AND process_date <= '2020082410'
        GROUP BY process_date""",
    loaded_rows="FROM location_valid JOIN runs USING (process_date) WHERE ends_with(file_name, '.CSV')",
)

"""DuckDB SQL for the expected results of ``feedgate.queries.drills``, which match those of uninterrupted loads."""

from feedgate.queries.loads_sql import build_row_outcomes_sql
from feedgate.queries.terms_sql import (
    DEFECT_KEY,
    REPAIR_KEY,
    filter_pending_rows,
    statement,
    upserted_defects,
)

INGEST_RESTART_AFTER_STOP = statement(
    """
    SELECT process_date,
        count(*) FILTER (regexp_matches(fate, '^(CSV|PK)')) AS invalid_rows,
        count(*) FILTER (fate = 'Duplicate record failure in raw') AS repeated_rows,
        count(*) FILTER (fate = 'Duplicate record failure') AS rejected_rows,
        count(*) FILTER (fate = 'inserted') AS inserted_rows
    FROM due_batches LEFT JOIN fates USING (feed, process_date)
    WHERE feed = 'remedialAction' GROUP BY process_date""",
    fates=build_row_outcomes_sql("repair", REPAIR_KEY, "stored_actions"),
)

INGEST_RESTART_UPSERT = statement(f"""
    SELECT {DEFECT_KEY}, process_date, outcome != 'inserted' AS seen_after_stop
    FROM {upserted_defects(filter_pending_rows("defect_valid"))}""")

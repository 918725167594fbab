"""DuckDB equivalents of the queries in ``feedgate.queries.inspections``."""

from feedgate.queries.terms_sql import INSPECTION_KEY, as_whole, statement, strict_time

_TRACK_MONTH_KEY = "subdivision_id, track_id, process_month"
_MERGED_INTERVAL_CTES = {
    "runs": f"""
        SELECT {_TRACK_MONTH_KEY}, row_id, run_id, least(start_mile, end_mile) AS low, greatest(start_mile, end_mile) AS high
        FROM inspection_valid WHERE isfinite(start_mile) AND isfinite(end_mile) AND start_mile != end_mile""",
    "gaps": f"""
        SELECT *, low > max(high) OVER (
            PARTITION BY {_TRACK_MONTH_KEY} ORDER BY low, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS follows_gap
        FROM runs""",
    "unbroken": f"""
        SELECT {_TRACK_MONTH_KEY}, min(low) AS from_mile, max(high) AS to_mile, count(DISTINCT run_id) AS run_count
        FROM (
            SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY {_TRACK_MONTH_KEY} ORDER BY low, row_id) AS stretch_no
            FROM gaps
        )
        GROUP BY {_TRACK_MONTH_KEY}, stretch_no""",
}

INSPECTION_COVERAGE = statement("SELECT * FROM unbroken", **_MERGED_INTERVAL_CTES)

MISSING_INSPECTIONS_COVERED = statement(
    f"""
    SELECT {_TRACK_MONTH_KEY}, milepoint_from, milepoint_to, coalesce(
        sum(least(to_mile, milepoint_to) - greatest(from_mile, milepoint_from))
            FILTER (from_mile < milepoint_to AND to_mile > milepoint_from),
        0
    ) AS covered_miles
    FROM (
        SELECT DISTINCT {_TRACK_MONTH_KEY}, milepoint_from, milepoint_to FROM missing_valid
        WHERE isfinite(milepoint_from) AND isfinite(milepoint_to) AND milepoint_from < milepoint_to
    )
    LEFT JOIN unbroken USING ({_TRACK_MONTH_KEY})
    GROUP BY ALL""",
    **_MERGED_INTERVAL_CTES,
)

EXCEPTIONS_PER_100_MILES = statement(
    """
    SELECT subdivision_id, process_month, inspected_miles, count(defect_car_id) AS defect_count,
        100 * defect_count / nullif(inspected_miles, 0) AS per_100_miles
    FROM inspected LEFT JOIN sightings USING (subdivision_id, process_month)
    GROUP BY subdivision_id, process_month, inspected_miles""",
    inspected=f"""
        SELECT subdivision_id, process_month, sum(abs(end_mile - start_mile)) AS inspected_miles
        FROM (SELECT {INSPECTION_KEY}, min(process_date)[:6] AS process_month FROM inspection_valid GROUP BY ALL)
        WHERE isfinite(end_mile - start_mile) GROUP BY ALL""",
    sightings=f"""
        SELECT {as_whole("peak_sub_division_id")} AS subdivision_id, defect_car_id,
            min(process_date)[:6] AS process_month
        FROM defect_valid GROUP BY ALL""",
)


def _zoned_time_to_epoch_seconds(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}[20:], ' [+-]([01]\d|2[0-3])[0-5]\d') THEN
        epoch({strict_time(f"{column}[:19]")})::BIGINT
        - ({column}[21] || '60')::INTEGER * ({column}[22:23]::INTEGER * 60 + {column}[24:25]::INTEGER)
    END"""


OVERDUE_LOCATIONS = statement(
    f"""
    SELECT *, deadline_seconds < report_seconds AS is_overdue
    FROM (
        SELECT functional_location, row_id, {_zoned_time_to_epoch_seconds("report_creation_date")} AS report_seconds,
            {_zoned_time_to_epoch_seconds("next_inspection_to_date")} AS deadline_seconds
        FROM location_valid
    )
    WHERE report_seconds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY functional_location ORDER BY report_seconds DESC, row_id DESC) = 1"""
)

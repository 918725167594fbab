"""DuckDB equivalents of the exact (non-approximate) queries in ``feedgate.queries.profiles``."""

from feedgate.queries.terms_sql import (
    as_boolean,
    as_double,
    as_whole,
    is_valid_double,
    statement,
    time_regex,
)

COLUMN_PROFILE = statement(f"""
    SELECT process_date[:6] AS process_month, target_name AS column_name, count(*) AS row_count,
        count(*) - count(cell_text) AS null_cells, count(cell_text) FILTER (NOT fits) AS unfit_cells,
        max(length(cell_text))::INTEGER AS max_length,
        min(number) FILTER (isfinite(number)) AS min_value, max(number) FILTER (isfinite(number)) AS max_value
    FROM (
        SELECT *, CASE WHEN fits AND declared_type IN ('int', 'double') THEN {as_double("cell_text")} END AS number
        FROM defect_cells
    )
    GROUP BY ALL""")

TOP_BAD_VALUES = statement("""
    SELECT feed, target_name AS column_name,
        (row_number() OVER (PARTITION BY feed, target_name ORDER BY count(*) DESC, cell_text))::INTEGER AS value_rank,
        cell_text, count(*) AS cell_count
    FROM all_cells WHERE cell_text IS NOT NULL AND NOT fits
    GROUP BY feed, target_name, cell_text QUALIFY value_rank <= 3""")

_TYPE_PREDICATES = {
    "boolean": f"{as_boolean('cell_text')} IS NOT NULL",
    "int": f"{as_whole('cell_text')} IS NOT NULL",
    "long": f"{as_whole('cell_text', 'BIGINT')} IS NOT NULL",
    "double": is_valid_double("cell_text"),
    **{
        pattern: f"regexp_matches(cell_text, {time_regex(pattern)})"
        for pattern in (
            "yyyy-MM-dd HH:mm:ss.SSS",
            "yyyy-MM-dd HH:mm:ss",
            "yyyy-MM-dd",
            "HH:mm:ss",
            "mm:ss",
        )
    },
}
_TYPE_MATCH_COUNTS = ", ".join(
    f"{{'name': '{type_name}', 'cells': count(*) FILTER ({predicate})}}"
    for type_name, predicate in _TYPE_PREDICATES.items()
)

SUGGEST_COLUMN_TYPES = statement(f"""
    SELECT feed, target_name AS column_name, declared_type, coalesce(best.name, 'string') AS suggested_type,
        filled_cells, coalesce(best.cells, filled_cells) AS fitting_cells
    FROM (
        SELECT *, list_filter(fitting, lambda kind: kind.cells > 0 AND 20 * kind.cells >= 19 * filled_cells)[1] AS best
        FROM (
            SELECT feed, target_name, declared_type, count(cell_text) AS filled_cells, [{_TYPE_MATCH_COUNTS}] AS fitting
            FROM (FROM inspection_cells UNION ALL FROM repair_cells UNION ALL BY NAME FROM declared_columns)
            WHERE feed IN ('inspectionRecord', 'remedialAction') GROUP BY ALL
        )
    )""")

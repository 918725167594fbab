"""DuckDB SQL equivalents of the queries in ``feedgate.queries.defects`` that have exact results."""

from feedgate.queries.terms_sql import (
    DEFECT_KEY,
    REPAIR_KEY,
    as_double,
    statement,
    strict_time,
)

_REPAIR_TIME = strict_time("status_change_time", "%Y-%m-%d %H:%M:%S.%g")
_STATUS_CHANGES = f"""
    SELECT *, {strict_time("status_change_time")} AS changed
    FROM (SELECT {DEFECT_KEY} FROM stored_exceptions UNION SELECT {DEFECT_KEY} FROM defect_valid)
    WHERE changed IS NOT NULL"""
_DEFECT_LINKS = """
    SELECT defect_car_id AS id, reference_id AS other FROM stored_exceptions
    UNION SELECT defect_car_id, reference_id FROM track_exceptions WHERE defect_car_id IS NOT NULL"""

DEFECT_CURRENT_STATUS = statement(
    """
    SELECT defect_car_id, last(status_change ORDER BY changed, status_change) AS status_change,
        arg_max(status_change_time, changed) AS status_change_time,
        arg_min(status_change_time, changed) AS first_change_time, count(*) AS change_count
    FROM changes GROUP BY defect_car_id""",
    changes=_STATUS_CHANGES,
)

DEFECT_STATUS_PERIODS = statement(
    f"""
    SELECT {DEFECT_KEY}, row_number() OVER history AS period_no, lead(status_change_time) OVER history AS valid_to,
        date_diff('second', changed, lead(changed) OVER history) AS seconds_in_status
    FROM changes WINDOW history AS (PARTITION BY defect_car_id ORDER BY changed, status_change)""",
    changes=_STATUS_CHANGES,
)

DEFECT_STATUS_AT_REPAIR = statement(
    f"""
    SELECT {REPAIR_KEY}, defect_status, defect_status_since
    FROM steps ASOF LEFT JOIN statuses ON car_defect_number = defect_car_id AND happened >= changed""",
    statuses=f"""
        SELECT defect_car_id, changed, max(status_change) AS defect_status, status_change_time AS defect_status_since
        FROM ({_STATUS_CHANGES}) GROUP BY ALL""",
    steps=f"""
        SELECT *, {_REPAIR_TIME} AS happened
        FROM (SELECT {REPAIR_KEY} FROM stored_actions UNION SELECT {REPAIR_KEY} FROM repair_valid)
        WHERE happened IS NOT NULL""",
)

DEFECT_TIME_TO_REPAIR = statement(
    """
    SELECT defect_car_id, first_seen, arg_min(status_change_time, done) AS repaired_at,
        date_diff('millisecond', seen, min(done)) AS repair_ms
    FROM (SELECT defect_car_id, min(status_change_time) AS first_seen, min(changed) AS seen FROM changes GROUP BY ALL)
    LEFT JOIN finished ON car_defect_number = defect_car_id AND done >= seen
    GROUP BY defect_car_id, first_seen, seen""",
    changes=_STATUS_CHANGES,
    finished=f"""
        SELECT car_defect_number, status_change_time, {_REPAIR_TIME} AS done
        FROM (FROM stored_actions UNION ALL BY NAME FROM repair_valid) WHERE status_change = 'DONE'""",
)

ORPHAN_REMEDIAL_ACTIONS = statement(f"""
    SELECT car_defect_number, count(*) AS action_keys,
        if(car_defect_number IN (SELECT defect_car_id FROM track_exceptions), 'defect_rejected', 'never_delivered')
            AS cause
    FROM (SELECT {REPAIR_KEY} FROM stored_actions UNION SELECT {REPAIR_KEY} FROM repair_valid)
    WHERE car_defect_number NOT IN (
        SELECT defect_car_id FROM stored_exceptions UNION SELECT defect_car_id FROM defect_valid
    )
    GROUP BY car_defect_number""")

DELIVERY_LAG = statement(f"""
    SELECT first_batch[:6] AS process_month,
        (({strict_time("first_batch[:8]", "%Y%m%d")})::DATE - ({_REPAIR_TIME})::DATE)::INTEGER AS lag_days,
        count(*) AS key_count
    FROM (SELECT {REPAIR_KEY}, min(process_date) AS first_batch FROM repair_valid GROUP BY ALL)
    ANTI JOIN stored_actions USING ({REPAIR_KEY})
    WHERE lag_days IS NOT NULL GROUP BY ALL""")

FLAG_VALUE_OUTLIERS = statement(
    f"""
    SELECT row_id, exc_type, measured AS peak_value, q1 - 3 * (q3 - q1) AS low_limit, q3 + 3 * (q3 - q1) AS high_limit
    FROM (SELECT row_id, exc_type, {as_double("peak_value")} AS measured FROM track_exceptions)
    JOIN quartiles USING (exc_type)
    WHERE isfinite(measured) AND (abs(measured) < low_limit OR abs(measured) > high_limit)""",
    quartiles="""
        SELECT exc_type, sizes[(len(sizes) + 3) // 4] AS q1, sizes[(3 * len(sizes) + 3) // 4] AS q3
        FROM (
            SELECT exc_type, list_sort(list(abs(peak_value))) AS sizes
            FROM stored_exceptions WHERE isfinite(peak_value) GROUP BY exc_type HAVING count(*) >= 8
        )""",
)

REPEAT_DEFECT_ORIGINS = statement(
    """
    SELECT id AS defect_car_id, coalesce(ending, 'cycle') AS chain_end, origin_id, hops
    FROM parents LEFT JOIN descendants USING (id)""",
    parents=f"SELECT id, min(other) FILTER (other != id) AS parent FROM ({_DEFECT_LINKS}) GROUP BY id",
    descendants="""
        SELECT id, if(parent IS NULL, 'origin', 'dangling') AS ending, id AS origin_id, 0::BIGINT AS hops
        FROM parents WHERE parent IS NULL OR parent NOT IN (SELECT id FROM parents)
        UNION ALL
        SELECT parents.id, ending, origin_id, hops + 1 FROM descendants JOIN parents ON parent = descendants.id""",
)

REPEAT_DEFECT_GROUPS = statement(
    """
    SELECT id AS defect_car_id, min(reached) AS group_id, count(*) OVER (PARTITION BY min(reached)) AS group_size
    FROM closure GROUP BY id""",
    mentions=_DEFECT_LINKS,
    one_way="FROM mentions WHERE other IN (SELECT id FROM mentions)",
    both_ways="SELECT id, other FROM one_way UNION SELECT other, id FROM one_way",
    closure="""
        SELECT id, id AS reached FROM mentions
        UNION
        SELECT other, reached FROM closure JOIN both_ways USING (id) WHERE reached < other""",
)

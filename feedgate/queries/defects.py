"""Reports on track defects and their repairs, combining stored tables with incoming rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions import lineage, sql
from feedgate.functions.cell_types import DOUBLE, INT
from feedgate.functions.row_rules import RowRules
from feedgate.functions.times import TimePattern
from feedgate.operators import chains, joins
from feedgate.operators.as_of import as_of_join
from feedgate.operators.outliers import quartile_fences
from feedgate.operators.running import OrderedGroups, running_min, running_sum
from feedgate.operators.severity import SEVERITIES, SeverityModel
from feedgate.runtime import checkpoint, run_concurrently
from feedgate.sources.snapshot import DEFECT_KEY, DEFECTS, REPAIRS, Snapshot


def _get_change_time_pattern(snapshot: Snapshot, feed: str) -> TimePattern:
    return snapshot.contracts[feed]["status_change_time"].type.pattern


def _get_status_changes(snapshot: Snapshot, feed: str, *columns: str) -> DataFrame:
    """Return stored and valid incoming rows whose change time passes strict parsing.

    These timestamps sort chronologically when compared as strings.
    """
    rows = snapshot.stored_and_valid_rows(feed, *columns)
    return rows.where(
        _get_change_time_pattern(snapshot, feed).is_strict("status_change_time")
    )


def defect_current_status(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each defect's latest status, first-seen time and number of status changes."""
    changes = _get_status_changes(
        Snapshot(spark, snapshot_dir), DEFECTS, *DEFECT_KEY
    ).distinct()
    return changes.groupBy("defect_car_id").agg(
        F.expr(
            "max(struct(status_change_time, status_change)).status_change AS status_change"
        ),
        F.expr("max(status_change_time) AS status_change_time"),
        F.expr("min(status_change_time) AS first_change_time"),
        F.expr("count(*) AS change_count"),
    )


def defect_status_periods(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build an SCD Type 2 history for point-in-time lookups, with each defect status valid until the next change."""
    snapshot = Snapshot(spark, snapshot_dir)
    changes = _get_status_changes(snapshot, DEFECTS, *DEFECT_KEY).distinct()
    periods = OrderedGroups.of(
        changes, ["defect_car_id"], ["status_change_time", "status_change"]
    ).around(
        preceding={"earlier_changes": running_sum(F.lit(1))},
        following={"valid_to": running_min("status_change_time")},
    )
    to_millis = _get_change_time_pattern(snapshot, DEFECTS).strict_millis
    return periods.rows.selectExpr(
        *DEFECT_KEY,
        "earlier_changes + 1 AS period_no",
        "valid_to",
        f"({to_millis('valid_to')} - {to_millis('status_change_time')}) div 1000 AS seconds_in_status",
    )


def defect_status_at_repair(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """As-of join each repair step to its defect's status, to find work on closed or not yet reported defects."""
    snapshot = Snapshot(spark, snapshot_dir)
    repair_steps = _get_status_changes(
        snapshot, REPAIRS, *snapshot.contracts[REPAIRS].key
    )
    statuses = _get_status_changes(snapshot, DEFECTS, *DEFECT_KEY).selectExpr(
        "defect_car_id AS car_defect_number",
        "status_change_time",
        "status_change AS defect_status",
        "status_change_time AS defect_status_since",
    )
    return as_of_join(
        repair_steps, statuses, ["car_defect_number"], "status_change_time"
    )


def defect_time_to_repair(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the time from when each defect was first seen to the first repair completed since then, if any."""
    snapshot = Snapshot(spark, snapshot_dir)
    changes = _get_status_changes(
        snapshot, DEFECTS, "defect_car_id", "status_change_time"
    )
    repairs = _get_status_changes(
        snapshot, REPAIRS, "car_defect_number", "status_change_time", "status_change"
    )
    completions = (
        repairs.where("status_change = 'DONE'")
        .drop("status_change")
        .toDF("defect_car_id", "done_at")
    )
    defects, distinct_completions = run_concurrently(
        spark,
        lambda: checkpoint(
            changes.groupBy("defect_car_id").agg(
                F.min("status_change_time").alias("first_seen")
            )
        ),
        lambda: checkpoint(completions.distinct()),
    )
    matched_df = joins.salted_join(
        distinct_completions, defects, ["defect_car_id"], spread_by="done_at"
    ).where("done_at >= first_seen")
    first_repairs = matched_df.groupBy("defect_car_id").agg(
        F.min("done_at").alias("repaired_at")
    )
    end_ms = _get_change_time_pattern(snapshot, REPAIRS).strict_millis("repaired_at")
    start_ms = _get_change_time_pattern(snapshot, DEFECTS).strict_millis("first_seen")
    return defects.join(first_repairs, "defect_car_id", "left").selectExpr(
        "*", f"{end_ms} - {start_ms} AS repair_ms"
    )


def orphan_remedial_actions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find defect numbers in repairs that match no valid defect, labelled as rejected or never delivered."""
    snapshot = Snapshot(spark, snapshot_dir)
    repairs = snapshot.stored_and_valid_rows(
        REPAIRS, *snapshot.contracts[REPAIRS].key
    ).distinct()
    repair_counts = repairs.groupBy("car_defect_number").agg(
        F.count("*").alias("action_keys")
    )
    is_valid = RowRules(snapshot.contracts[DEFECTS]).is_valid
    incoming_df = snapshot.records(DEFECTS).selectExpr(
        "defect_car_id AS car_defect_number", f"{is_valid} AS is_valid"
    )
    all_defects = incoming_df.union(
        snapshot.stored(DEFECTS).selectExpr("defect_car_id", "true")
    )
    defects = all_defects.groupBy("car_defect_number").agg(
        F.expr("any(is_valid) AS is_known")
    )
    return (
        repair_counts.join(defects, "car_defect_number", "left")
        .where("is_known IS NOT TRUE")
        .selectExpr(
            "car_defect_number",
            "action_keys",
            "IF(is_known IS NULL, 'never_delivered', 'defect_rejected') AS cause",
        )
    )


def delivery_lag(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the monthly distribution of days between a repair status change and its first valid delivery."""
    snapshot = Snapshot(spark, snapshot_dir)
    key = snapshot.contracts[REPAIRS].key
    incoming_df = snapshot.valid_rows(REPAIRS, "process_date", *key)
    first_arrivals = incoming_df.groupBy(*key).agg(
        F.min("process_date").alias("process_date")
    )
    arrival_date = TimePattern("yyyyMMdd").strict_date("substring(process_date, 1, 8)")
    change_date = _get_change_time_pattern(snapshot, REPAIRS).strict_date(
        "status_change_time"
    )
    lags = first_arrivals.join(snapshot.stored(REPAIRS), key, "left_anti").selectExpr(
        f"{lineage.MONTH} AS process_month",
        f"date_diff({arrival_date}, {change_date}) AS lag_days",
    )
    return (
        lags.where("lag_days IS NOT NULL")
        .groupBy("process_month", "lag_days")
        .agg(F.count("*").alias("key_count"))
    )


def flag_value_outliers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return incoming measurements outside the historical IQR fences for their defect type, such as unit errors."""
    snapshot = Snapshot(spark, snapshot_dir)
    is_usable = f"exc_type IS NOT NULL AND {sql.is_finite('peak_value')}"
    history = (
        snapshot.stored(DEFECTS)
        .where(is_usable)
        .selectExpr("exc_type", "abs(peak_value) AS size")
    )
    limits = quartile_fences(history, "exc_type", "size", reach=3.0, min_count=8)
    measurements = snapshot.records(DEFECTS).selectExpr(
        "row_id", "exc_type", f"{DOUBLE.value_if_fits('peak_value')} AS peak_value"
    )
    joined_df = joins.lookup_join(
        measurements.where(is_usable), limits, ["exc_type"], spread_by="row_id"
    )
    outliers = joined_df.where(
        "abs(peak_value) < low_limit OR abs(peak_value) > high_limit"
    )
    return outliers.select(
        "row_id", "exc_type", "peak_value", "low_limit", "high_limit"
    )


def _get_defect_links(snapshot: Snapshot) -> DataFrame:
    """Return an (``id``, ``points_to``) edge for every stored or incoming row with a defect ID, valid or not."""
    columns = [
        "defect_car_id AS id",
        "nullif(reference_id, defect_car_id) AS points_to",
    ]
    rows = (
        snapshot.stored(DEFECTS)
        .selectExpr(*columns)
        .union(snapshot.records(DEFECTS).selectExpr(*columns))
    )
    return rows.where("id IS NOT NULL")


def repeat_defect_origins(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Trace each defect to the root defect at its location, flagging dangling references and cycles."""
    parents = (
        _get_defect_links(Snapshot(spark, snapshot_dir))
        .groupBy("id")
        .agg(F.min("points_to").alias("parent"))
    )
    return chains.find_roots(parents).selectExpr(
        "id AS defect_car_id", "chain_end", "last AS origin_id", "hops"
    )


def repeat_defect_groups(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Group defects into connected components, to find recurring defect locations and those merged by a reused ID."""
    links = checkpoint(_get_defect_links(Snapshot(spark, snapshot_dir)).distinct())
    defects = checkpoint(links.select("id").distinct())
    edges = joins.salted_join(
        links.dropna().toDF("a", "b"), defects.toDF("b"), ["b"], spread_by="a"
    )
    components = defects.join(chains.connected_components(edges), "id", "left")
    members = checkpoint(
        components.selectExpr("id AS defect_car_id", "coalesce(least, id) AS group_id")
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    members_with_size = joins.salted_join(
        members, group_sizes, ["group_id"], spread_by="defect_car_id"
    )
    return members_with_size.select("defect_car_id", "group_id", "group_size")


def learn_severity(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Train on stored defects and predict each incoming row's severity, alongside its reported severity if any."""
    snapshot = Snapshot(spark, snapshot_dir)
    incoming_df = snapshot.records(DEFECTS).selectExpr(
        "row_id",
        f"IF(array_contains({sql.text_array(SEVERITIES)}, severity), severity, NULL) AS given_severity",
        "exc_type",
        *(
            f"{DOUBLE.value_if_fits(column)} AS {column}"
            for column in ("peak_value", "peak_threshold_test")
        ),
        *(
            f"{INT.value_if_fits(column)} AS {column}"
            for column in ("class_test", "exc_length")
        ),
    )
    return SeverityModel.train(snapshot.stored(DEFECTS)).predict(incoming_df)

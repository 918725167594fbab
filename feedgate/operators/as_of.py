"""An as-of join that matches each event to the state in effect at its event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.running import OrderedGroups, running_max


def as_of_join(
    events: DataFrame, changes: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each distinct event to the latest change with the same ``keys`` at or before its ``time_col``.

    The change's remaining columns are added, and are null if no change matches. Among changes with the same time,
    the one with the greatest values is used. Both inputs are unioned and scanned as one timeline, which avoids
    pairing each event with every change for its key.
    """
    event_cols, state_cols = (
        [c for c in df.columns if c not in (*keys, time_col)]
        for df in (events, changes)
    )
    packed_changes = changes.select(
        *keys, time_col, F.struct(time_col, *state_cols).alias("_change")
    )
    timeline = events.unionByName(packed_changes, allowMissingColumns=True).distinct()
    timeline = timeline.withColumn("_is_event", F.isnull("_change"))
    ordered_groups = OrderedGroups.of(
        timeline, keys, [time_col, "_is_event", "_change", *event_cols]
    )
    filled_df = ordered_groups.preceding(_in_force=running_max("_change")).rows
    return filled_df.where("_is_event").select(
        *events.columns, *(F.col("_in_force")[c].alias(c) for c in state_cols)
    )

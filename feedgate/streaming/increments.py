"""Exactly-once commits for streaming micro-batches."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedgate.runtime import PersistFn, holding
from feedgate.sources.warehouse import Commit, Warehouse


def commit_each_micro_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str,
    stage_fn: Callable[[Commit, DataFrame, PersistFn], None],
) -> DataStreamWriter:
    """Publish the output of ``stage_fn`` as one commit per micro-batch, named by query ID and batch ID.

    Spark replays the last micro-batch after a restart; it is skipped if already committed.
    ``checkpoint_dir`` is the stream's checkpoint location and must be on shared storage.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(warehouse.files.read_text(f"{checkpoint_dir}/metadata"))[
            "id"
        ]
        commit_name = f"{query_id}-{batch_id}"
        if not warehouse.has_commit(commit_name):
            with warehouse.commit(commit_name) as commit, holding() as persist:
                stage_fn(commit, batch_df, persist)

    return stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        commit_batch
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a stream until it has processed all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()

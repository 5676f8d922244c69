"""Run streaming jobs, passing each micro-batch a load ID that is stable across replays."""

from collections.abc import Callable
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyloom.plans.staging import scratch_scope
from tallyloom.sources.folders import Folder
from tallyloom.sources.tables import empty_table


class RunMode(StrEnum):
    """How long a streaming job runs."""

    DRAINED = "drained"
    ONE_BATCH = "one-batch"
    STOPPED = "stopped"


_TRIGGERS = {
    RunMode.DRAINED: {"availableNow": True},
    # The first trigger fires immediately and the second never does. Spark's ``once`` would ignore the batch size limit.
    RunMode.ONE_BATCH: {"processingTime": "100000 days"},
    RunMode.STOPPED: {"processingTime": "1 minute"},
}


def run_micro_batches(
    stream: DataFrame,
    checkpoint_path: str,
    write_batch: Callable[[DataFrame, str], None],
    run_mode: RunMode = RunMode.DRAINED,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch(batch, load_id)`` for each micro-batch, and block until the run ends.

    Spark commits offsets only after ``write_batch`` returns, so a crash replays the batch. Idempotent writers
    that skip a previously seen ``load_id`` get exactly-once semantics. The load ID includes the checkpoint's
    query ID, so batch 0 of a new checkpoint is not mistaken for batch 0 of an old one.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch.sparkSession):
            write_batch(batch, f"{query_id}-{batch_id:010d}")

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    query = writer.foreachBatch(process_batch).trigger(**_TRIGGERS[run_mode]).start()
    try:
        if run_mode == RunMode.ONE_BATCH:
            _await_first_trigger(query)
        else:
            query.awaitTermination()
    finally:
        query.stop()


def run_aggregation(
    aggregation: DataFrame,
    output_path: str,
    checkpoint_path: str,
    run_mode: RunMode = RunMode.DRAINED,
) -> DataFrame:
    """Run a low-cardinality streaming aggregation, publish a full snapshot after each batch, and return the latest.

    Spark keeps the groups in its state store across restarts. Each snapshot is published atomically to the next
    numbered folder under ``output_path``, so readers use the highest. A replayed batch republishes the same snapshot.
    """
    spark = aggregation.sparkSession
    folder = Folder(spark, output_path)
    latest_version = max(map(int, folder.names()), default=0)

    def publish_snapshot(snapshot: DataFrame, load_id: str) -> None:
        nonlocal latest_version
        folder.publish(f"{latest_version + 1:010d}", snapshot.write.parquet)
        latest_version += 1

    run_micro_batches(
        aggregation, checkpoint_path, publish_snapshot, run_mode, "complete"
    )
    if not latest_version:
        return empty_table(spark, aggregation.schema)
    return spark.read.schema(aggregation.schema).parquet(
        f"{folder.path}/{latest_version:010d}"
    )


def _await_first_trigger(query: StreamingQuery) -> None:
    while query.status["message"] != "Waiting for next trigger":
        if query.awaitTermination(0.05):
            return

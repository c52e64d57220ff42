"""Run checkpointed streaming queries until all available input is processed."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.schemas import IS_REWRITTEN
from fleetlens.session import session_settings, working_tables
from fleetlens.sources.history import union_with_archive
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.tables import Load

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

BatchHandler = Callable[[DataFrame, Load], None]


def run_until_drained(spark: SparkSession, start: Callable[[], StreamingQuery]) -> None:
    """Start a self-terminating query and wait for it to finish.

    File listing parallelism is capped because Spark would otherwise launch one task per file.
    Spark reads the setting when planning each batch, so it must stay set for the whole run.
    """
    with session_settings(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    ):
        start().awaitTermination()


def process_available_batches(
    namespace: Namespace,
    job: str,
    stream: DataFrame,
    handler: BatchHandler,
    mode: str = "append",
) -> None:
    """Call `handler` on each available micro-batch, resuming from the job's checkpoint.

    After a failure, the next run retries the same batch and flags it as a replay, so `handler`
    must be idempotent.
    """
    checkpoint = namespace.checkpoint(job)
    previously_started_ids = set()

    def start_query() -> StreamingQuery:
        previously_started_ids.update(namespace.files.names(f"{checkpoint}/offsets"))
        return writer.start()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(namespace.files.read_text(f"{checkpoint}/metadata"))[
            "id"
        ]
        with working_tables(namespace.spark):
            handler(
                batch,
                Load(
                    stream_id,
                    batch_id,
                    is_replay=str(batch_id) in previously_started_ids,
                ),
            )

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    run_until_drained(namespace.spark, start_query)


def consume_bronze(namespace: Namespace, job: str, handler: BatchHandler) -> None:
    """Pass each Bronze row to `handler` once, in micro-batches."""
    process_available_batches(namespace, job, namespace.bronze.stream(), handler)


def consume_silver(namespace: Namespace, job: str, handler: BatchHandler) -> None:
    """Pass each Silver event to `handler` once, in micro-batches.

    The file source treats rewritten files as new input. Their rows are included only in a job's
    first batch, which is the initial snapshot of the table unioned with the archive.
    """

    def process_new_events(batch: DataFrame, load: Load) -> None:
        if load.batch_id > 0 and IS_REWRITTEN in batch.columns:
            batch = batch.where(F.col(IS_REWRITTEN).isNull())
        if load.batch_id == 0 and namespace.archive.exists():
            batch = union_with_archive(batch, namespace.archive.read())
        handler(batch, load)

    process_available_batches(
        namespace, job, namespace.silver.stream(), process_new_events
    )

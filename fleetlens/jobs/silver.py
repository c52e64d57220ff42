"""Silver: validated, deduplicated events enriched with truck attributes as of load time.

Each Bronze micro-batch writes to three tables: quarantine, Silver and quality metrics.
If a batch fails between writes, it is replayed and writes only the missing data.
"""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.readings import has_valid_position, rejection_reason
from fleetlens.functions.times import parse_event_time, utc_date
from fleetlens.jobs.register import seed_register, read_truck_attributes
from fleetlens.operators.dedup import COPY_COUNT_COL, drop_existing_keys, deduplicate
from fleetlens.operators.joins import lookup_join
from fleetlens.schemas import BRONZE_COLUMNS, LOAD_ID, REPRESENTED_COUNT, SILVER_COLUMNS
from fleetlens.session import run_concurrently
from fleetlens.sources import datasets
from fleetlens.sources.history import read_loaded_event_ids
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import import_bronze, replay_bronze_by_date
from fleetlens.sources.tables import Load
from fleetlens.streaming.runner import process_available_batches

log = logging.getLogger(__name__)

# Deduplication keeps the first row per event in this sort order.
ARRIVAL_ORDER = [
    "_ingest_ts",
    "_source_file",
    "truck_id",
    "event_ts",
    "lat",
    "lon",
    "speed_kmh",
]
WRITE_STAGES = ("quarantine", "silver", "metrics")
METRIC_COLUMNS = [
    "batch_id",
    "processed_count",
    "invalid_coordinate_count",
    "duplicate_count",
    "silver_inserted_count",
]
# Columns added by the load and maintenance jobs. Source fields must not override them.
_RESERVED_COLUMNS = ("event_date", "rejection_reason", "repair", REPRESENTED_COUNT)


@dataclass(frozen=True)
class SilverOptions:
    """Options for loading a namespace's Silver table.

    checkpoint: Checkpoint name. A new name reprocesses all of Bronze. Silver gets no duplicates,
        but the quarantine and metrics tables record the new pass alongside the old one.
    strict: Fail the load on a valid event with an unparseable timestamp instead of storing null.
    bytes_per_batch: Approximate bytes of Bronze files per micro-batch when processing a backlog.
    after_write: Callback invoked with the stage name after each of WRITE_STAGES. If set, writes
        run sequentially; otherwise the quarantine and Silver are written concurrently.
    """

    checkpoint: str = "silver"
    strict: bool = False
    bytes_per_batch: int | None = None
    after_write: Callable[[str], None] | None = None


def with_parsed_time(events: DataFrame, strict: bool = False) -> DataFrame:
    return events.withColumn("event_ts", parse_event_time("event_ts", strict))


def get_rejected_events(raw: DataFrame) -> DataFrame:
    """Return raw events with invalid coordinates, including duplicates, with a rejection reason.

    `_event_ts_text` preserves the raw timestamp string for debugging.
    """
    invalid = raw.where(~has_valid_position()).withColumn(
        "_event_ts_text", F.col("event_ts")
    )
    return with_parsed_time(invalid).withColumn("rejection_reason", rejection_reason())


def deduplicate_valid_events(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Keep the first valid row per id, counting valid rows in COPY_COUNT_COL. Null ids form one group."""
    valid = with_parsed_time(raw.where(has_valid_position()), strict)
    return deduplicate(valid, ["event_id"], ARRIVAL_ORDER)


def enrich_events(events: DataFrame, trucks: DataFrame) -> DataFrame:
    """Left join all register columns onto events; unregistered trucks get null attributes.

    Register columns override source fields of the same name.
    """
    events = events.drop(*trucks.columns[1:])
    return lookup_join(events, trucks, ["truck_id"]).select(
        *events.columns, *trucks.columns[1:]
    )


def import_history(namespace: Namespace, history: DataFrame) -> None:
    """Initialize a namespace's Silver table from events that were loaded elsewhere."""
    if namespace.silver.exists():
        raise ValueError(
            f"{namespace.silver.name} exists; history can only start a new table"
        )
    namespace.silver.replace(_to_silver_layout(history), "event_date")


def load_silver(namespace: Namespace, options: SilverOptions = SilverOptions()) -> None:
    """Load the Bronze rows that are new since the last run, then stop."""

    def load_batch(batch: DataFrame, load: Load) -> None:
        if not load.is_replay or namespace.metrics.appended_by(load).isEmpty():
            _load_batch(namespace, _drop_bronze_only_columns(batch), load, options)

    if not namespace.metrics.exists():
        _create_tables(namespace)
    stream = namespace.bronze.stream(options.bytes_per_batch)
    process_available_batches(namespace, options.checkpoint, stream, load_batch)


def append_to_silver(
    namespace: Namespace, events: DataFrame, raw: DataFrame, load: Load
) -> int:
    """Enrich events that have not been loaded before and append them to Silver.

    `events` has at most one row per id in `raw`. Null ids are deduplicated only against earlier
    attempts of the same load. Returns the total appended across all attempts of this load.
    """
    prior_count = 0
    if load.is_replay:
        prior_rows = namespace.silver.appended_by(load)
        prior_count, non_null_id_count = prior_rows.agg(
            F.count("*"), F.count("event_id")
        ).first()
        events = (
            events.dropna(subset=["event_id"])
            if prior_count > non_null_id_count
            else events
        )
    new_events = drop_existing_keys(
        events, read_loaded_event_ids(namespace), "event_id", source=raw
    )
    enriched = _to_silver_layout(
        enrich_events(new_events, read_truck_attributes(namespace))
    )
    return prior_count + namespace.silver.append(enriched, "event_date", load)


def _load_batch(
    namespace: Namespace, raw: DataFrame, load: Load, options: SilverOptions
) -> None:
    row_count, invalid_count, duplicate_count = _count_rows(raw)
    if not row_count:
        return
    after_write = options.after_write or (lambda stage: None)

    def write_quarantine() -> None:
        if invalid_count:
            rejected = get_rejected_events(raw)
            namespace.quarantine.append(
                rejected, "_ingest_date", load, stamp="_quarantine_ts"
            )
        after_write("quarantine")

    def write_silver() -> int:
        valid = deduplicate_valid_events(raw, options.strict).drop(COPY_COUNT_COL)
        count = (
            append_to_silver(namespace, valid, raw, load)
            if row_count > invalid_count
            else 0
        )
        after_write("silver")
        return count

    if options.after_write:
        write_quarantine()
        inserted_count = write_silver()
    else:
        _, inserted_count = run_concurrently(
            namespace.spark, write_quarantine, write_silver
        )

    counts = dict(
        zip(
            METRIC_COLUMNS,
            (load.batch_id, row_count, invalid_count, duplicate_count, inserted_count),
        )
    )
    namespace.metrics.append(
        _build_metrics_row(namespace.spark, counts), load=load, stamp="processed_ts"
    )
    after_write("metrics")
    log.info("Loaded a batch into %s: %s", namespace.silver.name, counts)


def _count_rows(raw: DataFrame) -> list[int]:
    """Count total rows, invalid rows, and valid rows that share a non-null id."""
    is_valid = has_valid_position()
    row_count = F.col("count")
    grouped = raw.groupBy(
        is_valid.alias("is_valid"), F.when(is_valid, raw.event_id).alias("id")
    )
    invalid_count = F.when(~F.col("is_valid"), row_count)
    duplicate_count = F.when(F.col("id").isNotNull() & (row_count > 1), row_count)
    return [
        total or 0
        for total in grouped.count()
        .agg(*map(F.sum, (row_count, invalid_count, duplicate_count)))
        .first()
    ]


def _drop_bronze_only_columns(raw: DataFrame) -> DataFrame:
    """Drop rescued data and source fields with unsupported or reserved names."""

    def should_keep(name: str) -> bool:
        is_valid_name = (
            re.fullmatch(r"[^\W_]\w*", name) and name.lower() not in _RESERVED_COLUMNS
        )
        return bool(is_valid_name) or name in (*BRONZE_COLUMNS, "_ingest_date")

    return raw.select(*filter(should_keep, raw.columns))


def _to_silver_layout(events: DataFrame) -> DataFrame:
    new_cols = {LOAD_ID: F.lit(None).cast("string"), "event_date": utc_date("event_ts")}
    # Without the rebalance hint, every task would write a small file to every date partition.
    return (
        events.drop("_ingest_date")
        .withColumns(new_cols)
        .hint("rebalance", "event_date")
    )


def _build_metrics_row(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    metric_exprs = (f"{counts.get(name, 0)}L AS {name}" for name in METRIC_COLUMNS)
    return spark.range(1, numPartitions=1).selectExpr(*metric_exprs)


def _create_tables(namespace: Namespace) -> None:
    """Create the three output tables so that they can be read before any events are loaded."""
    raw = _drop_bronze_only_columns(namespace.bronze.read().where(F.lit(False)))
    now = F.current_timestamp()
    rejected = get_rejected_events(raw).withColumn("_quarantine_ts", now)
    namespace.quarantine.create(rejected.schema, "_ingest_date")
    events = _to_silver_layout(
        enrich_events(with_parsed_time(raw), read_truck_attributes(namespace))
    )
    namespace.silver.create(events.schema, "event_date")
    # Imported history may predate some of the register's columns.
    namespace.silver.add_columns(events.schema)
    metrics = _build_metrics_row(namespace.spark, {}).withColumn("processed_ts", now)
    namespace.metrics.create(metrics.schema)


def create_namespace_with_history(spark: SparkSession, data_dir: str) -> Namespace:
    """Create a temporary namespace seeded with a dataset's Silver history and truck register."""
    namespace = Namespace.temporary(spark)
    import_history(namespace, datasets.load(spark, data_dir, "silver_history"))
    seed_register(namespace, datasets.load(spark, data_dir, "truck_details"))
    return namespace


def silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dataset's raw events day by day on top of its history; return the appended rows."""
    namespace = create_namespace_with_history(spark, data_dir)
    for _ in replay_bronze_by_date(
        namespace, datasets.load(spark, data_dir, "bronze_events")
    ):
        load_silver(namespace)
    return (
        namespace.silver.read()
        .where(F.col(LOAD_ID).isNotNull())
        .select(*SILVER_COLUMNS)
    )


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dataset's raw events and return the quarantine table."""
    namespace = Namespace.temporary(spark)
    import_bronze(namespace, datasets.load(spark, data_dir, "bronze_events"))
    load_silver(namespace)
    return namespace.quarantine.read().select(
        *BRONZE_COLUMNS, "rejection_reason", "_quarantine_ts"
    )


def silver_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dataset's raw events day by day on top of its history; return the metrics table."""
    namespace = Namespace.temporary(spark)
    import_history(namespace, datasets.load(spark, data_dir, "silver_history"))
    for _ in replay_bronze_by_date(
        namespace, datasets.load(spark, data_dir, "bronze_events")
    ):
        load_silver(namespace)
    return namespace.metrics.read().drop(LOAD_ID)

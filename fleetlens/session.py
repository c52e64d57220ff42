"""Spark session helpers and shared scratch storage for intermediate results."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from tempfile import gettempdir
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.files import HadoopFileSystem

# Tuning only: every job gives the same result in a session without these settings.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # These two settings let later micro-batches and loop iterations reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_working_tables: ContextVar[list[DataFrame]] = ContextVar("working_tables")


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, wait for all, then return their results or raise."""
    with ThreadPoolExecutor(len(steps)) as pool:
        targets = map(inheritable_thread_target(spark), steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Where that is unset, a local session uses the machine's temporary folder and a cluster its
    warehouse, provided that all executors can reach it.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.startswith("local"):
        return Path(gettempdir()).as_uri()
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return warehouse_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory that all executors can access and that is deleted on application exit."""
    shared_dir = get_shared_dir(spark)
    return HadoopFileSystem(spark, shared_dir).make_temporary_folder(shared_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so later joins broadcast the result only if it is small.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark)
    rows.write.mode("append").parquet(scratch_dir)
    materialized = spark.read.schema(rows.schema).parquet(scratch_dir)
    _materialized_dirs[materialized] = scratch_dir
    _working_tables.get([]).append(materialized)
    return materialized


def release_materialized(df: DataFrame) -> None:
    """Delete the files backing a `materialize` result, which must not be read afterwards."""
    if scratch_dir := _materialized_dirs.pop(df, None):
        HadoopFileSystem(df.sparkSession, scratch_dir).remove_own_folder(scratch_dir)


def materialize_iteration(previous: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the result of a loop iteration and release the previous one."""
    materialized = materialize(rows)
    release_materialized(previous)
    return materialized


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release all DataFrames materialized within a `with` block on exit.

    Shuffle files are cleaned up once they have been read. Yields a function that materializes a
    result in the enclosing scope, so that it outlives the block.
    """
    outer_scope = _working_tables.get([])
    inner_scope = []

    def materialize_in_outer_scope(rows: DataFrame) -> DataFrame:
        materialized = materialize(rows)
        inner_scope.remove(materialized)
        outer_scope.append(materialized)
        return materialized

    token = _working_tables.set(inner_scope)
    try:
        with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield materialize_in_outer_scope
    finally:
        _working_tables.reset(token)
        for materialized in inner_scope:
            release_materialized(materialized)

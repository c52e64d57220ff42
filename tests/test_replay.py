"""Tests for replaying an exported table in batches."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from fleetlens.session import session_settings
from fleetlens.sources import replay
from fleetlens.sources.tables import Table

REPLAYS = [
    replay.replay_bronze,
    replay.replay_bronze_by_date,
    replay.replay_silver,
    replay.replay_silver_by_date,
]
SMALL_TASKS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.mark.parametrize("deliver", REPLAYS)
def test_large_date_partition_is_split_across_tasks(spark, namespace, deliver):
    timestamp_exprs = (
        f"timestamp_seconds(0) AS {name}" for name in ("event_ts", "_ingest_ts")
    )
    events = spark.range(8_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS event_id", *timestamp_exprs
    )
    with session_settings(spark, SMALL_TASKS), patch.object(
        Table, "append"
    ) as mock_append:
        assert list(deliver(namespace, events)) == [1]
    counts_df = (
        mock_append.call_args.args[0].groupBy(F.col("_metadata.file_path")).count()
    )
    rows_per_file = [row["count"] for row in counts_df.collect()]
    assert sum(rows_per_file) == 8_000 and max(rows_per_file) <= 2_000

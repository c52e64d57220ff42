"""Shared helpers for reproducible training input and versioned model storage."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame

from fleetlens.sources.namespace import Namespace

_ROWS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Repartition rows by their unique key and sort each partition by it.

    MLlib's random numbers depend on partition and row position, so a seed reproduces a model only
    with the same partitioning and row order.
    """
    num_partitions = max(_MIN_PARTITIONS, df.count() // _ROWS_PER_PARTITION)
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


@contextmanager
def new_version(namespace: Namespace, model: str) -> Iterator[str]:
    """Yield a path to save a model to, and register it as the latest version on success."""
    model_dir = f"{namespace.folder}/models/{model}"
    version_id = uuid4().hex
    yield f"{model_dir}/{version_id}"
    latest_version = namespace.files.last_name(f"{model_dir}/versions", "[0-9]*") or "0"
    namespace.files.write_text(
        f"{model_dir}/versions/{int(latest_version) + 1:06d}", version_id
    )


def latest_model_path(namespace: Namespace, model: str) -> str:
    """Return the path of a model's latest version."""
    model_dir = f"{namespace.folder}/models/{model}"
    latest_version = namespace.files.last_name(f"{model_dir}/versions", "[0-9]*")
    if latest_version is None:
        raise LookupError(f"No {model} model has been trained in {namespace.name}")
    version_id = namespace.files.read_text(f"{model_dir}/versions/{latest_version}")
    return f"{model_dir}/{version_id}"

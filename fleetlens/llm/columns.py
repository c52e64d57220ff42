"""Column helpers shared by all corpus operators."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetlens.operators.joins import unique_column_name

# Small enough for a batch's intermediate arrays to fit in the CPU cache.
BATCH_SIZE = 2**18

_ARROW_MAX_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(col_name: str) -> Column:
    """Return a text column with nulls replaced by "" and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit("")))


def row_key(id_col: str, content_col: str) -> Column:
    """Build a composite row key that handles null or duplicate ids and sorts by id, nulls last."""
    return F.struct(
        F.col(id_col).isNull().alias("anonymous"),
        F.col(id_col).alias("id"),
        F.xxhash64(content_col).alias("content"),
    )


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MB, unless the session already sets a limit.

    Spark defaults to 10,000 rows per batch, and the JVM and Python each hold several copies.
    """
    if spark.conf.get(_ARROW_MAX_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_SETTING, 4 * 2**20)


def release_memory() -> None:
    """Release freed memory to the OS; otherwise an idle Python worker stays at its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_batches(values: pa.Array, batch_size: int = BATCH_SIZE) -> Iterator[pa.Array]:
    """Split texts or lists into batches of `batch_size` bytes or elements, plus at most one row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy() + 1
    batch_ids = (np.cumsum(lengths) - lengths) // batch_size
    boundaries = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(values)]
    return (values[start:end] for start, end in pairwise(boundaries))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Sequence],
    schema: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_fn` to batches of `input_col`.

    Only `input_col` is serialized to Python. Same-named columns are replaced; others are preserved.
    """
    limit_arrow_batch_bytes(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    names = result_type.names
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def compute_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for batch in iter_batches(array, batch_size):
                yield pa.StructArray.from_arrays(compute_fn(batch), names).cast(
                    arrow_type
                )
        release_memory()

    # Wrap the UDF in explode so it is evaluated once, however many filters and columns use it.
    result_col = unique_column_name(df, "computed")
    df = df.withColumn(result_col, F.explode(F.array(compute_batches(input_col))))
    return df.withColumns({name: F.col(result_col)[name] for name in names}).drop(
        result_col
    )

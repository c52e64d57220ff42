"""Skew-resistant equi-joins that distribute hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.sizing import (
    MAX_SLICES,
    fits_broadcast,
    rough_row_count,
    rows_per_slice,
)
from fleetlens.session import materialize

_SAMPLED_ROWS_PER_SALT = 50
_SCREEN_WORDS = 2**19


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lower-case `name` until it collides with no column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared keys; nulls match if `null_safe`."""
    if not null_safe:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join to a lookup table with few rows per key, broadcasting if it fits and salting if not."""
    if fits_broadcast(lookup):
        return join_on(df, F.broadcast(lookup), keys, how, null_safe)
    return salted_join(df, lookup, keys, how, null_safe)


def bloom_filter(
    df: DataFrame, build_side: DataFrame, key: str, num_words: int = _SCREEN_WORDS
) -> DataFrame:
    """Drop most rows whose key is absent from `build_side`, without shuffling `df`.

    Use this before an exact join to reduce its input. Each build-side key sets three bits in one
    of `num_words` 64-bit words, which are broadcast. There are no false negatives. The false
    positive rate is 1% at five keys per word and 10% at thirteen.
    """
    return _join_bloom_bitmap(df, build_side, key, num_words, "left_semi")


def bloom_filter_complement(
    df: DataFrame, build_side: DataFrame, key: str, num_words: int = _SCREEN_WORDS
) -> DataFrame:
    """Return exactly the rows that `bloom_filter` drops. None has a key in `build_side`."""
    return _join_bloom_bitmap(df, build_side, key, num_words, "left_anti")


def _join_bloom_bitmap(
    df: DataFrame, build_side: DataFrame, key: str, num_words: int, how: str
) -> DataFrame:
    key_hash = f"xxhash64(`{key}`)"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 18), {num_words})")
    bit_positions = (
        f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (0, 6, 12)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    word_col = unique_column_name(df, "_word")
    bits_col = unique_column_name(df, "_bits")
    bitmap = build_side.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    might_contain = (word_index == F.col(word_col)) & (
        mask.bitwiseAND(F.col(bits_col)) == mask
    )
    return df.join(F.broadcast(bitmap), might_contain, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Join with salting, limiting each task to roughly `rows_per_salt` left rows per key.

    The left rows of a hot key are distributed across several salt values, and its right rows are
    replicated for each value. Other keys are not split.
    """
    total_rows = rough_row_count(left)
    target_rows = max(
        rows_per_salt or rows_per_slice(left.sparkSession, total_rows),
        total_rows / MAX_SLICES,
    )
    if (
        total_rows <= target_rows
        or (hot_keys := _find_hot_keys(left, keys, target_rows)).isEmpty()
    ):
        return join_on(left, right, keys, how, null_safe)

    salt_col = unique_column_name(left, "_salt")
    count_col = unique_column_name(left, "_salts")
    hot_keys = F.broadcast(hot_keys.withColumnRenamed("_salts", count_col))
    num_salts = F.coalesce(count_col, F.lit(1))
    # The partition ID spreads duplicate rows across salts and, unlike a random number, is
    # deterministic across task retries.
    salt = F.pmod(F.xxhash64(F.xxhash64(left["*"]), F.spark_partition_id()), num_salts)
    salted = join_on(left, hot_keys, keys, "left", null_safe=True).withColumn(
        salt_col, salt
    )
    replicated = join_on(right, hot_keys, keys, "left", null_safe=True).withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_on(
        salted.drop(count_col),
        replicated.drop(count_col),
        [*keys, salt_col],
        how,
        null_safe,
    ).drop(salt_col)


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_salt: float
) -> DataFrame:
    """Sample `df` to find up to MAX_SLICES keys that need multiple `_salts`.

    The result is materialized because both sides of the join must see the same hot keys.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    num_salts = F.ceil(F.count("*") / (fraction * rows_per_salt)).alias("_salts")
    salt_counts = (
        df.select(*keys).sample(fraction, seed=1).groupBy(*keys).agg(num_salts)
    )
    return materialize(
        salt_counts.where("_salts > 1").orderBy(F.desc("_salts")).limit(MAX_SLICES)
    )

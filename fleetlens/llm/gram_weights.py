"""Kneser-Ney models stored as a lookup table, for models that are too large to broadcast.

Each row holds the `weights` of one `key` by language index. Its `part` is the n-gram order for a
discounted probability, or the negated order for a context's backoff weight.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import lookup_join
from fleetlens.session import materialize

# An n-gram packs ORDER 16-bit characters into one integer, with the last in the lowest bits.
ORDER, BITS = 4, 16
NGRAM_ORDERS = range(1, ORDER + 1)


def build_weight_table(counts: DataFrame) -> DataFrame:
    """Build the weight table from (`language`, `gram`, `count`) rows. Call in `working_tables`."""
    n1, n2 = (F.count_if(F.col("count") == frequency) for frequency in (1, 2))
    discount = F.when((n1 > 0) & (n2 > 0), n1 / (n1 + 2 * n2)).otherwise(0.75)
    weight_dfs = []
    for order in reversed(NGRAM_ORDERS):
        counts = materialize(counts.withColumn("context", _ngram_join_key(-order)))
        discounts = counts.groupBy("language").agg(discount.alias("discount"))
        contexts = counts.groupBy("language", "context").agg(
            F.sum("count").alias("total"), F.count("*").alias("kinds")
        )
        contexts = materialize(contexts.join(F.broadcast(discounts), "language"))
        ngrams = lookup_join(counts, contexts, ["language", "context"], "inner")
        weight_dfs += [
            ngrams.selectExpr(
                f"{order}", "gram", "language", "(count - discount) / total"
            ),
            contexts.selectExpr(
                f"{-order}", "context", "language", "discount * kinds / total"
            ),
        ]
        counts = counts.groupBy(
            "language", _ngram_join_key(order - 1).alias("gram")
        ).count()
    weights = reduce(DataFrame.union, weight_dfs).toDF(
        "part", "key", "language", "weight"
    )
    entries = F.collect_list(
        F.struct("language", F.col("weight").cast("float").alias("weight"))
    )
    return weights.groupBy("part", "key").agg(entries.alias("weights"))


def lookup_weights(ngrams: DataFrame, weights: DataFrame) -> DataFrame:
    """Join each `gram` to every weight table row that contributes to its probability."""
    join_keys = [
        F.struct(F.lit(part).alias("part"), _ngram_join_key(part).alias("key"))
        for part in _parts()
    ]
    return lookup_join(
        ngrams.select("gram", F.inline(F.array(join_keys))),
        weights,
        ["part", "key"],
        "inner",
    )


def compute_bits_by_join(
    ngrams: DataFrame, weights: DataFrame, num_languages: int
) -> DataFrame:
    """Sum each text's surprisal in `bits` per language, given (`text`, `gram`, `times`) rows."""

    def compute_surprisal(language: Column) -> Column:
        def get_weight(part: int, default: float) -> Column:
            weight = F.try_element_at(F.try_element_at("parts", F.lit(part)), language)
            return F.coalesce(weight.cast("double"), F.lit(default))

        probability = F.lit(2.0**-BITS)
        for order in NGRAM_ORDERS:
            probability = probability * get_weight(-order, 1.0) + get_weight(order, 0.0)
        return -F.log2(probability)

    # This inner join drops no n-grams, because they all match the empty context.
    lookup_df = lookup_weights(materialize(ngrams.select("gram").distinct()), weights)
    weights_by_part = F.map_from_entries(
        F.collect_list(F.struct("part", F.map_from_entries("weights")))
    )
    surprisals = F.transform(
        F.lit(list(range(num_languages))), compute_surprisal
    ).alias("surprises")
    lookup_df = materialize(
        lookup_df.groupBy("gram")
        .agg(weights_by_part.alias("parts"))
        .select("gram", surprisals)
    )
    scored = lookup_join(ngrams, lookup_df, ["gram"], "inner")
    scored = scored.select(
        "text", "times", F.posexplode("surprises").alias("language", "bits")
    )
    # Decimal sums are order-independent, which preserves ties between languages.
    total_bits = F.sum((F.col("times") * F.col("bits")).cast("decimal(28, 12)")).cast(
        "double"
    )
    totals_df = scored.groupBy("text", "language").agg(total_bits.alias("bits"))
    sorted_by_language = F.sort_array(F.collect_list(F.struct("language", "bits")))
    return totals_df.groupBy("text").agg(sorted_by_language["bits"].alias("bits"))


def _parts() -> list[int]:
    return [sign * order for order in NGRAM_ORDERS for sign in (1, -1)]


def _ngram_join_key(part: int) -> Column:
    """Return the last `abs(part)` characters of `gram`, or their context if `part` is negative."""
    mask = -1 if abs(part) == ORDER else (1 << BITS * abs(part)) - 1
    suffix = F.col("gram").bitwiseAND(F.lit(mask).cast("bigint"))
    return F.shiftrightunsigned(suffix, BITS) if part < 0 else suffix

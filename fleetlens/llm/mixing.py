"""Sample a corpus to match target token shares by source, language and topic.

Spark sums the tokens for each combination of these columns. Iterative proportional fitting, or
raking (Deming and Stephan, 1940), then adjusts one factor per source, language and topic until all
marginals match their targets. The product of a document's factors is its sampling rate.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.columns import row_key, text_or_empty, with_computed_columns
from fleetlens.llm.words import hash_words
from fleetlens.operators.joins import lookup_join, unique_column_name
from fleetlens.session import materialize

# A column's target distribution: weights by value, or an exponent applied to its current shares.
# An exponent of 1 preserves the shares and 0 makes them uniform.
Target = Mapping[object, float] | float

BALANCED_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.5}
MAX_CELLS = 1_000_000

_MIN_KEYWORD_BYTES = 6
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9
_LOG_FACTOR_LIMIT = 100


@dataclass(frozen=True)
class Mixture:
    """A fitted data mixture.

    rates       the sampling `rate` (expected copies per document) for each `cell` of column values
    shortfall   the largest gap between a marginal and its target, as a share of the token budget
    """

    columns: tuple[str, ...]
    rates: DataFrame
    shortfall: float


def with_token_count_and_topic(
    docs: DataFrame, topics: int = 8, text_col: str = "text"
) -> DataFrame:
    """Add or replace `n_tokens` and `topic`, for a corpus without this metadata.

    Tokens are whitespace-separated words. Documents with the same keyword (their most frequent long
    word, with ties broken by hash) share a topic, numbered from 1. Texts without a long word get
    topic 0. This includes null and empty texts, which also have a token count of 0.
    """

    def compute_token_count_and_topic(texts: pa.Array) -> list:
        words, lengths = hash_words(texts)
        long_words, counts = words.where(lengths >= _MIN_KEYWORD_BYTES).counted()
        keyword = long_words.reduce(
            np.maximum, counts << 32 | (long_words.values >> 32).view("i8")
        )
        return [words.lengths, np.where(keyword > 0, 1 + keyword % 2**32 % topics, 0)]

    return with_computed_columns(
        docs,
        text_or_empty(text_col),
        compute_token_count_and_topic,
        "n_tokens bigint, topic int",
    )


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target] = BALANCED_TARGETS,
    token_share: float = 0.6,
    max_copies: float = 1,
    tokens_col: str = "n_tokens",
) -> Mixture:
    """Fit sampling rates that select `token_share` of all tokens, distributed as in `targets`.

    Rates are capped at `max_copies`: a value with too few tokens is sampled at the cap, and the
    others fill the rest of the budget. `shortfall` reports the gap from capping or from conflicting
    targets. Null is treated as a regular value. Values that are missing from a mapping or have no
    tokens get zero weight. Null and negative token counts are treated as 0. Raking runs on the
    driver, over at most MAX_CELLS aggregated rows.
    """
    if not targets or token_share <= 0 or max_copies <= 0:
        raise ValueError(
            "A mixture needs a target, a positive share and a positive most of copies"
        )
    token_sum = (
        F.sum(F.greatest(F.col(tokens_col), F.lit(0))).cast("double").alias("tokens")
    )
    cell_totals = docs.groupBy(F.struct(*targets).alias("cell")).agg(token_sum)
    cells = cell_totals.limit(MAX_CELLS + 1).toArrow()
    if len(cells) > MAX_CELLS:
        raise ValueError(
            f"The target columns have more than {MAX_CELLS} combinations of values"
        )

    weights = cells["tokens"].to_numpy()
    keys = cells["cell"].combine_chunks()
    budget = token_share * weights.sum()
    marginals = []
    for values, target in zip(keys.flatten(), targets.values()):
        encoded = values.dictionary_encode(null_encoding="encode")
        codes = encoded.indices.to_numpy()
        shares = _target_shares(
            encoded.dictionary.to_pylist(), np.bincount(codes, weights), target
        )
        marginals.append((codes, budget * shares))
    rates, max_residual = fit_raking_rates(weights, marginals, token_share, max_copies)

    schema = cell_totals.withColumnRenamed("tokens", "rate").schema
    rates_df = docs.sparkSession.createDataFrame(
        pa.table({"cell": keys, "rate": rates}), schema
    )
    return Mixture(
        tuple(targets), materialize(rates_df), max_residual / budget if budget else 0.0
    )


def with_sample_counts(
    docs: DataFrame,
    mixture: Mixture,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each document's fitted sampling `rate` and its sampled integer number of `copies`.

    Sampling hashes the seed, id and text (nulls included), so it is deterministic across runs and
    identical rows get the same count. Value combinations not seen during fitting get a rate of 0.
    Existing `rate` and `copies` columns are replaced and all other columns are preserved.
    """
    cell_col = unique_column_name(docs, "cell")
    keyed_docs = docs.withColumn(cell_col, F.struct(*mixture.columns)).drop(
        "rate", "copies"
    )
    docs_with_rates = lookup_join(
        keyed_docs, mixture.rates.withColumnRenamed("cell", cell_col), [cell_col]
    ).drop(cell_col)
    rate = F.coalesce("rate", F.lit(0.0))
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(row_key(id_col, text_col), F.lit(seed)), 24)
        / 2**40
    )
    return docs_with_rates.withColumns(
        {"rate": rate, "copies": F.floor(rate + uniform_draw).cast("int")}
    )


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of `with_sample_counts`, each repeated `copies` times."""
    copy_col = unique_column_name(docs, "copy")
    docs_with_counts = with_sample_counts(docs, mixture, seed, id_col, text_col)
    return docs_with_counts.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).drop(copy_col)


def fit_raking_rates(
    weights: np.ndarray,
    marginals: list[tuple[np.ndarray, np.ndarray]],
    start: float,
    most: float,
) -> tuple[np.ndarray, float]:
    """Rake the weights to their target marginals and return the rates and the largest residual.

    Each marginal holds a category code per cell and a target total per code. Rates are capped at
    `most`: cells that hit the cap stay there, and the other cells in their marginals compensate.
    """
    log_factors = np.full(len(weights), np.log(start))

    def compute_rates() -> np.ndarray:
        return np.minimum(np.exp(log_factors), most)

    def compute_totals(codes: np.ndarray) -> np.ndarray:
        return np.bincount(codes, weights * compute_rates())

    feasible_marginals = []
    for codes, target_totals in marginals:
        log_factors[target_totals[codes] == 0] = -np.inf
        feasible_marginals.append(
            (
                codes,
                _cap_and_redistribute(
                    target_totals, most * np.bincount(codes, weights)
                ),
            )
        )
    for _ in range(_MAX_ITERATIONS):
        previous_rates = compute_rates()
        for codes, target_totals in feasible_marginals:
            totals = compute_totals(codes)
            ratios = np.divide(
                target_totals, totals, out=np.ones(len(target_totals)), where=totals > 0
            )
            log_factors = np.minimum(
                log_factors + np.log(ratios)[codes], _LOG_FACTOR_LIMIT
            )
        if np.allclose(
            previous_rates, compute_rates(), rtol=0, atol=_TOLERANCE * start
        ):
            break
    residuals = (
        np.abs(compute_totals(codes) - target_totals).max(initial=0)
        for codes, target_totals in marginals
    )
    return compute_rates(), float(max(residuals))


def _cap_and_redistribute(totals: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Cap totals at their capacity and redistribute the excess proportionally among the rest."""
    while (excess := np.maximum(totals - capacity, 0).sum()) > 0:
        totals, has_capacity = np.minimum(totals, capacity), (0 < totals) & (
            totals < capacity
        )
        totals[has_capacity] += (
            excess * totals[has_capacity] / totals[has_capacity].sum()
        )
    return totals


def _target_shares(
    values: list, token_counts: np.ndarray, target: Target
) -> np.ndarray:
    if isinstance(target, Mapping):
        weights = np.array([target.get(value, 0) for value in values], float)
    else:
        weights = np.maximum(token_counts, 1.0) ** target
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("Target weights must be finite and not negative")
    weights[token_counts == 0] = 0
    return weights / (weights.sum() or 1)

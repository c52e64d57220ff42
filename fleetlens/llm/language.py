"""Identify languages with one interpolated Kneser-Ney character model per language.

Spark counts the character 4-grams of all training texts. Each language's model consists of sorted
hash arrays with one weight per hash. A text is assigned the language with the lowest cross-entropy
per character. Held-out texts are used to calibrate the cross-entropy threshold for rejecting a
prediction and the temperature for converting log-likelihoods to probabilities.

N-grams are never pruned. Models too large for memory are estimated in Spark and stored in a table.
The in-memory arrays then cache the most frequent n-grams, and the rest are scored through a join.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    Ragged,
    to_code_points,
    matrix_to_lists,
    lists_to_matrix,
    mix64,
    concat_ranges,
)
from fleetlens.llm.columns import (
    limit_arrow_batch_bytes,
    iter_batches,
    text_or_empty,
    with_computed_columns,
)
from fleetlens.llm.gram_weights import (
    BITS,
    ORDER,
    NGRAM_ORDERS,
    build_weight_table,
    compute_bits_by_join,
    lookup_weights,
)
from fleetlens.operators.joins import lookup_join, unique_column_name
from fleetlens.session import materialize, working_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_SURROGATES = range(0xD800, 0xE000)
_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 20
_TEMPERATURES = (1, 2, 4, 8, 16)
# Above this length, cross-entropy varies more with the type of text than with sampling noise.
_STABLE_ENTROPY_CHARS = 200
_MAX_NGRAMS_IN_MEMORY = 2**20
_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class HashArray:
    """A lookup from hash to weight, backed by sorted arrays."""

    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, weights: np.ndarray) -> "HashArray":
        order = np.argsort(hashes := mix64(ngrams))
        return cls(hashes[order], weights[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default, np.float32)
        idx = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[idx] == hashes, self.weights[idx], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights per order, starting at 1."""

    shares: tuple[HashArray, ...]
    backoffs: tuple[HashArray, ...]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Estimate a model, using continuation counts for lower orders (Kneser and Ney, 1995)."""
        probs, backoffs = [], []
        for order in range(ORDER, 0, -1):
            n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
            contexts, context_idx = np.unique(ngrams >> BITS, return_inverse=True)
            totals = np.bincount(context_idx, counts)
            probs.insert(
                0, HashArray.of(ngrams, (counts - discount) / totals[context_idx])
            )
            backoffs.insert(
                0, HashArray.of(contexts, discount * np.bincount(context_idx) / totals)
            )
            ngrams, counts = np.unique(
                _truncate_ngrams(ngrams, order - 1), return_counts=True
            )
        return cls(tuple(probs), tuple(backoffs))


@dataclass(frozen=True)
class LanguageModel:
    """Character models and calibration parameters for the sorted `languages`.

    usual         each language's baseline: median bits per character on its own texts
    tolerance     rejection threshold for the length-weighted excess over that baseline
    temperature   divisor applied to log-likelihoods before converting them to probabilities
    table         full weight table, if `models` cache only the most frequent n-grams' weights
    """

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    usual: tuple[float, ...]
    tolerance: float = inf
    temperature: float = 1
    table: DataFrame | None = None

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last character | preceding characters) for each language and n-gram."""
        result = np.full((len(self.models), len(ngrams)), 2.0**-BITS)
        for level in range(ORDER):
            suffixes = _truncate_ngrams(ngrams, level + 1)
            hashes, ngram_idx = np.unique(mix64(suffixes), return_inverse=True)
            context_hashes, context_idx = np.unique(
                mix64(suffixes >> BITS), return_inverse=True
            )
            for row, model in zip(result, self.models):
                row *= model.backoffs[level].get(context_hashes, 1)[context_idx]
                row += model.shares[level].get(hashes, 0)[ngram_idx]
        return result

    def holds(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams present in any language's in-memory arrays."""
        hashes, ngram_idx = np.unique(mix64(ngrams), return_inverse=True)
        is_cached = np.zeros(len(hashes), bool)
        for model in self.models:
            is_cached |= model.shares[-1].get(hashes, -1) >= 0
        return is_cached[ngram_idx]

    def total_bits(self, texts: pa.Array, only_held: bool) -> np.ndarray:
        """Return each text's bits per language, then its length; all 0 if it has no letters."""
        totals = np.zeros((len(texts), len(self.models) + 1))
        if self.models and len(rows := np.flatnonzero(_has_letter(texts))):
            ngrams = extract_char_ngrams(texts.take(rows))
            encoded = pa.array(ngrams.values).dictionary_encode()
            distinct_ngrams = encoded.dictionary.to_numpy()
            ngram_idx = encoded.indices.to_numpy().astype(np.intp)
            surprisals = -np.log2(self.probabilities(distinct_ngrams))
            if only_held:
                surprisals *= self.holds(distinct_ngrams)
            bits = [
                ngrams.reduce(np.add, row[ngram_idx], np.float64) for row in surprisals
            ]
            totals[rows] = np.column_stack([*bits, ngrams.lengths])
        return totals


def extract_char_ngrams(texts: pa.Array) -> Ragged:
    """Return the n-gram ending at each character, with texts lowercased and left-padded with spaces."""
    chars = to_code_points(pc.utf8_lower(texts))
    codes = chars.values.astype(np.uint16)
    non_bmp_idx = np.flatnonzero(chars.values >> BITS)
    codes[non_bmp_idx] = _SURROGATES.start + chars.values[non_bmp_idx] % len(
        _SURROGATES
    )
    ngrams = np.empty((len(codes), ORDER), "<u2")
    for lag in range(ORDER):
        ngrams[:, lag] = np.roll(codes, lag)
        ngrams[
            concat_ranges(chars.offsets[:-1], np.minimum(chars.lengths, lag)), lag
        ] = ord(" ")
    return Ragged(ngrams.view("<u8")[:, 0], chars.offsets)


def fit_language_model(
    docs: DataFrame,
    false_rejection_rate: float = 0.01,
    max_grams: int = 2_000_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on the full text of every row with a language label and at least one letter.

    All n-grams are used. `max_grams` only limits how many are held in memory and does not affect
    the result; larger models reference a table that persists for the life of the application. A
    10% holdout set is scored by models trained without it to calibrate the rejection threshold to
    `false_rejection_rate`. With fewer than 20 held-out texts, that threshold is disabled. Rows are
    not deduplicated, so every occurrence is counted.
    """
    texts = docs.select(F.col(lang_col).cast("string"), text_or_empty(text_col))
    texts = texts.toDF("lang", "text").where(F.col("lang").isNotNull())
    texts = texts.withColumn(
        "aside", F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    )
    with working_tables(docs.sparkSession) as persist:
        counts = _count_ngrams(texts)
        vocab_sizes = [
            size for _, size in counts.groupBy("lang").count().take(MAX_LANGUAGES + 1)
        ]
        if len(vocab_sizes) > MAX_LANGUAGES:
            raise ValueError(
                f"The training texts have more than {MAX_LANGUAGES} languages"
            )
        if sum(vocab_sizes) <= max_grams:
            local_counts = counts.toArrow()
            model, calibration_model = _estimate_in_memory_model(
                local_counts, "total"
            ), _estimate_in_memory_model(local_counts, "without_aside")
        else:
            model = _estimate_table_model(counts, "total", max_grams, persist)
            calibration_model = _estimate_table_model(
                counts, "without_aside", max_grams, materialize
            )
        if not calibration_model.languages:
            return model
        holdout_df = texts.where(
            F.col("aside") & F.col("lang").isin(*calibration_model.languages)
        )
        return _calibrate_model(
            model, calibration_model, holdout_df, false_rejection_rate
        )


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its probability as `score`, its `cross_entropy`, and `rejected`.

    `rejected` flags texts that fit even the best language poorly, such as texts in a language
    absent from the training data. Ties are broken by language name. Null texts, texts without
    letters, and all texts scored by an empty model are rejected with "und", a score of 0 and a null
    cross-entropy. Existing columns with these four names are overwritten; all others are preserved.
    """
    languages = np.array(model.languages, object)
    baselines = np.array(model.usual)
    tolerance = model.tolerance
    temperature = model.temperature

    def predict(bits: np.ndarray, lengths: np.ndarray) -> list:
        labels = np.full(len(lengths), UNDETERMINED, object)
        scores = np.zeros(len(lengths))
        entropies = np.full(len(lengths), np.nan)
        rejected = np.ones(len(lengths), bool)
        if len(rows := np.flatnonzero(lengths)):
            bits, lengths = bits[rows], lengths[rows]
            best_idx = bits.argmin(axis=1)
            min_bits = bits.min(axis=1)
            labels[rows], entropies[rows] = languages[best_idx], min_bits
            scores[rows] = np.exp2(
                -_posterior_bits(bits, lengths, temperature).min(axis=1)
            )
            rejected[rows] = (min_bits - baselines[best_idx]) * _length_confidence(
                lengths
            ) > tolerance
        return [labels, scores, pa.array(entropies, from_pandas=True), rejected]

    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return _with_language_scores(docs, text_or_empty(text_col), model, predict, schema)


def _with_language_scores(
    df: DataFrame,
    text: Column,
    model: LanguageModel,
    output_fn: Callable[[np.ndarray, np.ndarray], list],
    schema: str,
) -> DataFrame:
    """Add the columns `output_fn` computes from per-language bits per character and text lengths.

    Texts without letters have length 0.
    """
    local_model = replace(model, table=None)
    has_table = model.table is not None

    def compute_outputs(totals: np.ndarray) -> list:
        return output_fn(totals[:, :-1] / np.maximum(totals[:, -1:], 1), totals[:, -1])

    def score_batch(texts: pa.Array) -> list:
        totals = local_model.total_bits(texts, only_held=has_table)
        return [matrix_to_lists(totals)] if has_table else compute_outputs(totals)

    def count_uncached_ngrams(texts: pa.Array) -> list:
        ngrams = extract_char_ngrams(texts)
        uncached, counts = ngrams.where(~local_model.holds(ngrams.values)).counted()
        return [
            uncached.to_lists(np.int64),
            Ragged(counts, uncached.offsets).to_lists(np.int64),
        ]

    if not has_table:
        return with_computed_columns(df, text, score_batch, schema, _BATCH_BYTES)

    key_col, cached_col, joined_col = (
        unique_column_name(df, name) for name in ("digest", "held", "joined")
    )
    digest = F.unhex(F.sha2(text, 256))
    with working_tables(df.sparkSession) as persist:
        texts = df.select(digest.alias("text"), text.alias("content")).distinct()
        ngram_schema = "gram array<bigint>, times array<bigint>"
        uncached_df = with_computed_columns(
            texts, F.col("content"), count_uncached_ngrams, ngram_schema, _BATCH_BYTES
        )
        uncached_df = materialize(
            uncached_df.select("text", F.inline(F.arrays_zip("gram", "times")))
        )
        uncached_bits = persist(
            compute_bits_by_join(uncached_df, model.table, len(model.languages)).toDF(
                key_col, joined_col
            )
        )
    df = lookup_join(df.withColumn(key_col, digest), uncached_bits, [key_col])
    df = with_computed_columns(
        df, text, score_batch, f"{cached_col} array<double>", _BATCH_BYTES
    )
    combined = F.zip_with(
        cached_col, joined_col, lambda x, y: x + F.coalesce(y, F.lit(0.0))
    )
    df = with_computed_columns(
        df,
        F.coalesce(combined, cached_col),
        lambda totals: compute_outputs(lists_to_matrix(totals)),
        schema,
    )
    return df.drop(key_col, cached_col, joined_col)


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & ((1 << BITS * order) - 1)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _length_confidence(lengths: np.ndarray) -> np.ndarray:
    """Return a weight from 0 to 1, inverse to the spread of cross-entropy at each text length."""
    return np.sqrt(lengths / (lengths + _STABLE_ENTROPY_CHARS))


def _posterior_bits(
    bits: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    """Return each language's negative log2 posterior probability, assuming uniform priors."""
    excess_bits = (
        (bits - bits.min(axis=1, keepdims=True)) * lengths[:, None] / temperature
    )
    return excess_bits + np.log2(np.exp2(-excess_bits).sum(axis=1, keepdims=True))


def _count_ngrams(texts: DataFrame) -> DataFrame:
    """Count each `gram` per `lang`, with (`total`) and without (`without_aside`) held-out texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(lambda: (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
        for batch in batches:
            batch = batch.filter(_has_letter(batch["text"]))
            rows_by_key = defaultdict(list)
            for row, key in enumerate(
                zip(batch["lang"].to_pylist(), batch["aside"].to_pylist())
            ):
                rows_by_key[key].append(row)
            for key, rows in rows_by_key.items():
                for chunk in iter_batches(batch["text"].take(rows), _BATCH_BYTES):
                    buffers[key] = _merge_ngram_counts(
                        *buffers[key], extract_char_ngrams(chunk).values
                    )
            if (
                sum(len(ngrams) for ngrams, _ in buffers.values())
                > _MAX_NGRAMS_IN_MEMORY
            ):
                yield from flush(buffers)
        yield from flush(buffers)

    def flush(buffers: dict) -> Iterator[pa.RecordBatch]:
        while buffers:
            key, (ngrams, counts) = buffers.popitem()
            columns = [
                *(pa.repeat(value, len(ngrams)) for value in key),
                ngrams.view("i8"),
                counts,
            ]
            yield pa.record_batch(columns, names=["lang", "aside", "gram", "counts"])

    limit_arrow_batch_bytes(texts.sparkSession)
    partial_counts = texts.mapInArrow(
        count_partition, "lang string, aside boolean, gram bigint, counts bigint"
    )
    return materialize(
        partial_counts.groupBy("lang", "gram").agg(
            F.sum("counts").alias("total"),
            F.sum(F.when(F.col("aside"), 0).otherwise(F.col("counts"))).alias(
                "without_aside"
            ),
        )
    )


def _merge_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray, batch_ngrams: np.ndarray
) -> tuple:
    """Merge a batch into the running counts and return sorted distinct n-grams and their counts."""
    new_ngrams, new_counts = np.unique(batch_ngrams, return_counts=True)
    ngrams = np.concatenate([ngrams, new_ngrams])
    counts = np.concatenate([counts, new_counts])
    order = np.argsort(ngrams, kind="stable")
    group_starts = np.flatnonzero(np.append(True, np.diff(ngrams[order]) != 0))
    return ngrams[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _select_top_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Select the most frequent n-grams, covering at most `max_grams` rows of `counts` in total."""
    ngrams = counts.groupBy("gram").agg(
        F.sum("count").alias("total"), F.count("*").alias("rows")
    )
    # Rank n-grams in narrow log-frequency buckets, using a hash as the tiebreaker.
    bucket = F.floor(F.log2("total") * 8) * 256 + F.pmod(F.xxhash64("gram"), F.lit(256))
    bucketed_ngrams = materialize(ngrams.withColumn("grade", bucket))
    buckets = bucketed_ngrams.groupBy("grade").agg(F.sum("rows").alias("rows"))
    buckets = buckets.withColumn(
        "so_far", F.sum("rows").over(Window.orderBy(F.desc("grade")))
    )
    buckets = materialize(buckets.where(F.col("so_far") <= max_grams))
    return materialize(lookup_join(bucketed_ngrams, buckets, ["grade"], "left_semi"))


def _estimate_table_model(
    counts: DataFrame,
    count_col: str,
    max_grams: int,
    persist: Callable[[DataFrame], DataFrame],
) -> LanguageModel:
    counts = counts.where(F.col(count_col) > 0)
    languages = sorted(
        language for (language,) in counts.select("lang").distinct().collect()
    )
    if not languages:
        return LanguageModel((), (), ())
    lang_idx = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    counts = counts.select(lang_idx, "gram", count_col).toDF(
        "language", "gram", "count"
    )
    table = persist(build_weight_table(counts))

    # An n-gram also needs weights for the languages it never occurs in, so fewer n-grams may fit.
    max_weights = 2 * ORDER * max_grams
    while True:
        weights_df = lookup_weights(_select_top_ngrams(counts, max_grams), table)
        weights_df = materialize(
            weights_df.select("part", "key", F.inline("weights")).distinct()
        )
        if max_grams <= 0 or weights_df.count() <= max_weights:
            break
        max_grams //= 2

    def collect_weights(part: int) -> list[HashArray]:
        rows = (
            weights_df.where(F.col("part") == part)
            .select("language", "key", "weight")
            .toArrow()
        )
        lang_indices, keys, weights = (values.to_numpy() for values in rows.columns)
        masks = (lang_indices == i for i in range(len(languages)))
        return [
            HashArray.of(keys[mask].view(np.uint64), weights[mask]) for mask in masks
        ]

    probs, backoffs = (
        zip(*[collect_weights(sign * order) for order in NGRAM_ORDERS])
        for sign in (1, -1)
    )
    models = tuple(map(CharacterModel, probs, backoffs))
    return LanguageModel(tuple(languages), models, (0.0,) * len(languages), table=table)


def _estimate_in_memory_model(counts: pa.Table, count_col: str) -> LanguageModel:
    counts = counts.filter(pc.field(count_col) > 0)
    languages = tuple(sorted(counts["lang"].unique().to_pylist()))
    models = tuple(
        CharacterModel.from_counts(
            lang_counts["gram"].to_numpy().view(np.uint64),
            lang_counts[count_col].to_numpy(),
        )
        for lang_counts in (
            counts.filter(pc.field("lang") == language) for language in languages
        )
    )
    return LanguageModel(languages, models, usual=(0.0,) * len(languages))


def _calibrate_model(
    model: LanguageModel,
    calibration_model: LanguageModel,
    holdout_df: DataFrame,
    false_rejection_rate: float,
) -> LanguageModel:
    """Calibrate `model` using the scores that `calibration_model` assigns to held-out texts."""

    def compute_metrics(bits: np.ndarray, lengths: np.ndarray) -> list:
        losses = np.hstack(
            [
                _posterior_bits(bits, lengths, temperature)
                for temperature in _TEMPERATURES
            ]
        )
        return [
            matrix_to_lists(bits),
            matrix_to_lists(losses),
            _length_confidence(lengths),
        ]

    schema = "bits array<double>, losses array<double>, steadiness double"
    label_idx = (
        F.array_position(F.lit(list(calibration_model.languages)), F.col("lang")) - 1
    )
    # Clip each loss at 16 bits so that one long mislabeled text cannot dominate the mean.
    losses = {
        f"loss_{temperature}": F.least(
            F.col("losses")[label_idx + i * len(calibration_model.languages)], F.lit(16)
        )
        for i, temperature in enumerate(_TEMPERATURES)
    }
    scored = _with_language_scores(
        holdout_df, F.col("text"), calibration_model, compute_metrics, schema
    )
    scored = scored.withColumns({"bits": F.col("bits")[label_idx], **losses}).drop(
        "text", "losses"
    )
    scored = materialize(scored.where("steadiness > 0"))

    # Rounding limits the number of distinct values an exact percentile must keep in memory.
    medians = dict(scored.groupBy("lang").agg(F.median(F.round("bits", 3))).collect())
    fallback = max(medians.values(), default=0.0)
    baseline = F.lit(
        [medians.get(language, fallback) for language in calibration_model.languages]
    )[label_idx]
    excess = F.round((F.col("bits") - baseline) * F.col("steadiness"), 3)
    n_texts, tolerance, *mean_losses = scored.agg(
        F.count("*"),
        F.percentile(excess, 1 - false_rejection_rate),
        *map(F.avg, losses),
    ).first()
    if n_texts < _MIN_CALIBRATION_TEXTS:
        return model
    return replace(
        model,
        usual=tuple(medians.get(language, fallback) for language in model.languages),
        tolerance=tolerance,
        temperature=_TEMPERATURES[int(np.argmin(np.round(mean_losses, 9)))],
    )

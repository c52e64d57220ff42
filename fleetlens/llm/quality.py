"""Document quality classification using regularized quadratic discriminant analysis (QDA).

Each class is a Gaussian over transformed text features. Spark aggregates their first and second
moments over all labelled documents, so driver memory is independent of the training set size. Each
covariance is shrunk towards the overall variances (Friedman, "Regularized Discriminant Analysis",
1989) and factored once; scoring a batch is then one small matrix product per class.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    to_code_points,
    matrix_to_lists,
    lists_to_matrix,
    unicode_categories,
)
from fleetlens.llm.columns import text_or_empty, with_computed_columns
from fleetlens.llm.words import hash_words
from fleetlens.operators.joins import bloom_filter

TEXT_FEATURES = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "line_breaks",
    "short_words",
    "repeated_words",
    "stuttered_words",
    "commonest_word",
)

# Punctuation found in ordinary prose; all other punctuation counts as symbols.
_PUNCTUATION = ".,;:'\"()-\u2019\u3001\u3002\uff0c"
_OTHER, _CAPITAL, _DIGIT, _SENTENCE_MARK, _SYMBOL, _LINE_BREAK = range(6)
# Smooth the ratios with pseudocounts of plain text, so that one capital letter or full stop in a
# very short text does not produce an extreme value.
_PADDING_CHARS = 60
_PADDING_WORDS = 10
_PADDING_WORD_LENGTH = 5


def _build_char_class_table() -> np.ndarray:
    categories = unicode_categories()
    char_classes = np.full(len(categories), _OTHER, np.uint8)
    char_classes[categories == "Lu"] = _CAPITAL
    char_classes[categories == "Nd"] = _DIGIT
    char_classes[np.isin(categories.astype("U1"), ["P", "S"])] = _SYMBOL
    char_classes[[ord(char) for char in _PUNCTUATION]] = _SENTENCE_MARK
    char_classes[ord("\n")] = _LINE_BREAK
    return char_classes


_CHAR_CLASSES = _build_char_class_table()


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of TEXT_FEATURES per text: log sizes and arcsine square root ratios."""
    chars = to_code_points(texts)
    char_classes = _CHAR_CLASSES.take(chars.values, mode="clip")
    words, lengths = hash_words(texts)
    vocabulary, frequencies = words.counted()
    char_counts = [
        chars.reduce(np.add, char_classes == char_class)
        for char_class in (_CAPITAL, _DIGIT, _SENTENCE_MARK, _SYMBOL, _LINE_BREAK)
    ]
    word_counts = [
        words.reduce(np.add, lengths <= 3) + _PADDING_WORDS / 3,
        words.lengths - vocabulary.lengths,
        words.reduce(np.add, ~words.changes()),
        vocabulary.reduce(np.maximum, frequencies),
    ]
    total_chars = chars.lengths + _PADDING_CHARS
    total_words = words.lengths + _PADDING_WORDS
    word_bytes = words.reduce(np.add, lengths) + _PADDING_WORDS * _PADDING_WORD_LENGTH
    log_sizes = np.log([total_words, word_bytes / total_words])
    ratios = np.vstack([char_counts / total_chars, word_counts / total_words])
    return np.vstack([log_sizes, np.arcsin(np.sqrt(ratios))]).T


@dataclass(frozen=True)
class Gaussian:
    """A class distribution. `whitening` is the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density at each point, up to a constant shared by all classes."""
        mahalanobis_sq = np.square((points - self.mean) @ self.whitening.T).sum(axis=1)
        return np.log(np.diag(self.whitening)).sum() - mahalanobis_sq / 2


@dataclass(frozen=True)
class QualityModel:
    """A fitted QDA model. `classes` is (bad, good), or empty if either class had no examples."""

    prior_log_odds: float
    classes: tuple[Gaussian, ...] = ()

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.classes:
            bad, good = self.classes
            log_odds += good.log_density(features) - bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    shrinkage: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the classifier on all documents labelled 0 (bad) or 1 (good) in `labels`.

    Other labels and null ids are ignored. Duplicate labels count once, and a document with both
    labels counts for both classes. If either class has no examples, the model scores every text
    with the smoothed fraction of good labels, which is 0.5 when there are no labels.
    """
    if not 0 < shrinkage <= 1:
        raise ValueError("The shrinkage must be above 0 and at most 1")
    targets = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    targets = targets.where(F.col("label").isin(0, 1)).distinct()
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    features = with_computed_columns(
        bloom_filter(
            texts, targets.select(F.col("id").cast(texts.schema["id"].dataType)), "id"
        ),
        F.col("text"),
        lambda batch: [matrix_to_lists(extract_text_features(batch))],
        "statistics array<double>",
    )
    moments = _class_moments(features.join(targets, "id").select("label", "statistics"))
    bad_count, good_count = moments[:, 0, 0]
    prior_log_odds = float(np.log((good_count + 1) / (bad_count + 1)))
    if not (bad_count and good_count):
        return QualityModel(prior_log_odds)

    shrinkage_target = np.diag(
        np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + 1e-3
    )
    classes = []
    for mean, covariance in map(_mean_and_covariance, moments):
        factor = np.linalg.cholesky(
            (1 - shrinkage) * covariance + shrinkage * shrinkage_target
        )
        classes.append(Gaussian(mean, np.linalg.inv(factor)))
    return QualityModel(prior_log_odds, tuple(classes))


def with_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the probability of the good class, and `predicted`, which is 1 if score >= 0.5.

    Each row is scored independently on its full text, with null treated as empty. Existing columns
    with these two names are replaced and all others are kept.
    """

    def score(texts: pa.Array) -> list[np.ndarray]:
        scores = model.probabilities(extract_text_features(texts))
        return [scores, (scores >= 0.5).astype(np.int32)]

    return with_computed_columns(
        docs, text_or_empty(text_col), score, "score double, predicted int"
    )


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer product of each (1, features) vector with itself, grouped by label."""
    dim = len(TEXT_FEATURES) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, dim, dim))
        for batch in batches:
            points = np.insert(lists_to_matrix(batch["statistics"]), 0, 1, axis=1)
            for label in (0, 1):
                class_points = points[batch["label"].to_numpy() == label]
                sums[label] += class_points.T @ class_points
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    moments = np.zeros((2, dim, dim))
    partial_sums = examples.mapInArrow(sum_partition, "cell bigint, total double")
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[cell] = total
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)

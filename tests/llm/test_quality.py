"""Test the quality classifier against a reference formula and on held-out documents."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm.quality import fit_quality_model, extract_text_features, with_quality
from fleetlens.llm.queries import quality_classifier
from tests.comparing import collect_dicts, read_stored_rows, collect_sorted_tuples
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_documents,
    with_conflicting_columns,
    random_words,
)


def labels(spark, *rows: tuple):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_scores_match_inverse_covariance_formula(spark):
    rng = Random(1)
    texts = [
        " ".join(random_words(rng, rng.randint(5, 60), "abcdE.#1")) for _ in range(90)
    ]
    targets = np.array([n % 3 > 0 for n in range(90)], int)
    features = extract_text_features(pa.array(texts))
    log_densities = []
    for class_features in (features[targets == 0], features[targets == 1]):
        covariance = 0.7 * np.cov(class_features.T, bias=True) + 0.3 * np.diag(
            features.var(axis=0) + 1e-3
        )
        centred = features - class_features.mean(axis=0)
        distances = np.sum(centred @ np.linalg.inv(covariance) * centred, axis=1)
        log_det = np.linalg.slogdet(covariance)[1]
        log_densities.append(
            np.log(len(class_features) + 1) - (distances + log_det) / 2
        )

    docs = make_documents(spark, texts)
    label_rows = list(enumerate(targets.tolist()))
    ignored_rows = [label_rows[0], (None, 0), (5, None), (6, 7), (1_000, 0)]
    model = fit_quality_model(
        with_conflicting_columns(docs), labels(spark, *label_rows, *ignored_rows), 0.3
    )
    scores = [
        score
        for _, score in sorted(
            collect_sorted_tuples(with_quality(docs, model), "doc_id", "score")
        )
    ]
    assert scores == pytest.approx(
        1 / (1 + np.exp(log_densities[0] - log_densities[1]))
    )


def test_scores_edge_case_documents(spark):
    prose = " ".join(random_words(Random(2), 300))
    train_df = make_documents(spark, [prose, None, "spam " * 300])
    model = fit_quality_model(train_df, labels(spark, (0, 1), (1, 1), (2, 0)))
    texts = [None, "", prose, prose, prose + " spam" * 500_000, "🙂\U0010ffff"]
    docs = with_conflicting_columns(make_documents(spark, texts, Score=["old"] * 6))
    rows = collect_dicts(with_quality(docs, model).sort("doc_id"))
    assert [row["predicted"] for row in rows[:5]] == [1, 1, 1, 1, 0]
    assert rows[0]["score"] == rows[1]["score"] and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert_preserves_conflicting_columns(rows)
    assert with_quality(make_documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "known, expected",
    [
        ([], (0.5, 1)),
        ([(0, 1)], (2 / 3, 1)),
        ([(0, 0)], (1 / 3, 0)),
        ([(0, 0), (0, 1)], (0.5, 1)),
    ],
)
def test_missing_or_tied_classes_fall_back_to_prior(spark, known, expected):
    docs = make_documents(spark, ["only text"])
    scored_df = with_quality(docs, fit_quality_model(docs, labels(spark, *known)))
    assert collect_sorted_tuples(scored_df, "score", "predicted") == [
        pytest.approx(expected)
    ]


def test_per_class_recall_on_held_out_documents(spark, large_dataset):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_stored_rows(large_dataset, "labels")
    }
    rows = [
        row
        for row in collect_dicts(quality_classifier(spark, large_dataset))
        if row["held_out"]
    ]
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for row in rows
            if true_labels.get(row["doc_id"]) == label
        ]
        assert len(is_correct) > 100 and np.mean(is_correct) >= 0.98

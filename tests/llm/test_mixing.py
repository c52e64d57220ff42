"""Tests that raked sampling rates satisfy all target marginals and that samples match the rates."""

from collections import Counter

import numpy as np
import pytest

from fleetlens.llm.mixing import (
    fit_mixture,
    fit_raking_rates,
    sample_mixture,
    with_sample_counts,
    with_token_count_and_topic,
)
from fleetlens.llm.queries import source_mixing
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_documents,
    with_conflicting_columns,
)


def count_tokens_by(
    rows: list[dict], group_col: str, weight_col: str | None = None
) -> dict:
    totals = Counter()
    for row in rows:
        totals[row[group_col]] += row["n_tokens"] * (
            row[weight_col] if weight_col else 1
        )
    return dict(totals)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a million-token corpus skewed to one source, with language correlated with source."""
    return spark.range(40_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 6 THEN 'hot' WHEN id % 10 < 9 THEN 'cold' END AS source",
        "IF(id % 10 < 4 OR id % 7 = 0, 'en', 'de') AS lang",
        "id % 3 AS topic",
        "IF(id < 20000, 10, 40) AS n_tokens",
    )


def test_raking_preserves_odds_ratio():
    rows = np.array([0, 0, 1, 1])
    columns = np.array([0, 1, 0, 1])
    targets = np.array([3.0, 3.0])
    weights = np.array([40.0, 10, 10, 10])
    rates, residual = fit_raking_rates(
        weights, [(rows, targets), (columns, targets)], start=0.1, most=1
    )
    assert weights * rates == pytest.approx([2, 1, 1, 2]) and residual < 1e-6


def test_rates_match_all_marginals_and_sample_is_within_tolerance(skewed):
    targets = {
        "source": {"hot": 2, "cold": 1, None: 1},
        "lang": {"en": 3, "de": 7},
        "topic": 0,
    }
    mixture = fit_mixture(skewed, targets, token_share=0.3)
    assert mixture.shortfall < 1e-6
    rows = collect_dicts(with_sample_counts(skewed, mixture))
    assert max(row["rate"] for row in rows) <= 1
    for column, expected in {
        "source": {"hot": 150_000, "cold": 75_000, None: 75_000},
        "lang": {"en": 90_000, "de": 210_000},
        "topic": dict.fromkeys(range(3), 100_000),
    }.items():
        assert count_tokens_by(rows, column, "rate") == pytest.approx(expected)
        assert count_tokens_by(rows, column, "copies") == pytest.approx(
            expected, rel=0.05
        )


def test_small_source_needs_oversampling_to_meet_target(skewed):
    targets = {"source": {"hot": 1, None: 1, "absent": 5}}
    assert fit_mixture(skewed, targets, token_share=0.4).shortfall == pytest.approx(
        0.25
    )
    sample_df = sample_mixture(
        skewed, fit_mixture(skewed, targets, token_share=0.4, max_copies=3)
    )
    expected = {"hot": 200_000, None: 200_000}
    assert count_tokens_by(collect_dicts(sample_df), "source") == pytest.approx(
        expected, rel=0.03
    )


def test_sample_depends_on_seed_but_not_partitioning(skewed):
    mixture = fit_mixture(skewed)
    sampled_ids = collect_sorted_tuples(sample_mixture(skewed, mixture), "doc_id")
    assert (
        collect_sorted_tuples(sample_mixture(skewed.repartition(5), mixture), "doc_id")
        == sampled_ids
    )
    assert (
        collect_sorted_tuples(sample_mixture(skewed, mixture, seed=1), "doc_id")
        != sampled_ids
    )


@pytest.mark.usefixtures("strained")
def test_handles_edge_case_rows(spark):
    texts = [None, "", "a b", "Rivers and rivers flooded", "rivers " * 500_000, "a b"]
    docs = make_documents(
        spark, texts, [None, 1, 2, 3, 4, 2], source=[None] * 6, lang=[None] * 6
    )
    profiled_df = with_token_count_and_topic(
        with_conflicting_columns(docs.selectExpr("*", "'old' AS rate"))
    )
    mixture = fit_mixture(
        profiled_df, {"source": 1, "lang": 1, "topic": 1}, token_share=0.5
    )
    rows = collect_dicts(with_sample_counts(profiled_df, mixture).sort("doc_id"))
    assert [row["n_tokens"] for row in rows] == [0, 0, 2, 2, 4, 500_000]
    assert {row["topic"] for row in rows[:4]} == {0} and rows[4]["topic"] == rows[5][
        "topic"
    ] > 0
    assert [row["rate"] for row in rows] == pytest.approx([0.5] * 6)
    assert rows[2] == rows[3]
    assert_preserves_conflicting_columns(rows)

    empty_mixture = fit_mixture(profiled_df.limit(0))
    assert (
        empty_mixture.shortfall == 0
        and sample_mixture(profiled_df, empty_mixture).count() == 0
    )


def test_rebalances_languages_in_sample_dataset(spark, sample_dataset):
    rows = collect_dicts(source_mixing(spark, sample_dataset))
    tokens_by_lang = count_tokens_by(rows, "lang")
    scale = (
        0.6
        * sum(tokens_by_lang.values())
        / sum(tokens**0.7 for tokens in tokens_by_lang.values())
    )
    expected = {lang: scale * tokens**0.7 for lang, tokens in tokens_by_lang.items()}
    assert count_tokens_by(rows, "lang", "rate") == pytest.approx(expected, rel=1e-4)

"""Tests for language model normalization, held-out accuracy and rejection of unknown languages."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm.language import (
    CharacterModel,
    LanguageModel,
    extract_char_ngrams,
    fit_language_model,
    with_language,
)
from fleetlens.llm.queries import language_id
from tests.comparing import collect_dicts, read_stored_rows, collect_sorted_tuples
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_documents,
    with_conflicting_columns,
    random_words,
)

ALPHABETS = {"north": "aeknrstü", "south": "aeilmnoó", "foreign": "aebgpwxz"}


def make_texts(language: str, count: int, seed: int) -> list[str]:
    rng = Random(seed)
    return [
        " ".join(random_words(rng, rng.randint(8, 80), ALPHABETS[language]))
        for _ in range(count)
    ]


def make_language_model(text: str) -> LanguageModel:
    counts = np.unique(extract_char_ngrams(pa.array([text])).values, return_counts=True)
    return LanguageModel(("only",), (CharacterModel.from_counts(*counts),), (0,))


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        *make_texts("north", 600, 1),
        *make_texts("south", 600, 2),
        None,
        "123",
        "no language",
    ]
    return make_documents(
        spark, texts, lang=[*["north"] * 600, *["south"] * 600, "x", "y", None]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(with_conflicting_columns(training))


@pytest.mark.parametrize("context", ["abr", "cad", "zra", "zzz"])
def test_conditional_probabilities_sum_to_one(context):
    context_bits = extract_char_ngrams(pa.array([context])).values[-1] << 16
    ngrams = context_bits | np.arange(2**16, dtype=np.uint64)
    assert make_language_model("abracadabra abra cadabra").probabilities(
        ngrams
    ).sum() == pytest.approx(1)


def test_unseen_context_favors_character_with_higher_continuation_count():
    unseen_ngrams = extract_char_ngrams(pa.array(["zzzx", "zzzy"])).values[[3, 7]]
    ((single_context_prob, multi_context_prob),) = make_language_model(
        "qx" * 20 + " ay by cy dy"
    ).probabilities(unseen_ngrams)
    assert multi_context_prob > 2 * single_context_prob


def test_accepts_known_languages_and_rejects_unknown_language(spark, model):
    assert model.languages == ("north", "south")
    for language in ALPHABETS:
        rows = collect_dicts(
            with_language(make_documents(spark, make_texts(language, 200, 3)), model)
        )
        n_rejected = sum(row["rejected"] for row in rows)
        if language in model.languages:
            assert {row["lang_pred"] for row in rows} == {language} and n_rejected <= 12
        else:
            assert n_rejected == 200


def test_size_limited_model_still_identifies_language(spark, training):
    bounded_model = fit_language_model(training, max_grams=600)
    assert (
        400
        < sum(len(char_model.shares[-1].hashes) for char_model in bounded_model.models)
        <= 600
    )
    result_df = with_language(
        make_documents(spark, make_texts("south", 50, 4)), bounded_model
    )
    assert set(collect_sorted_tuples(result_df, "lang_pred")) == {("south",)}


@pytest.mark.parametrize("max_grams", [0, 600])
def test_memory_limit_does_not_affect_results(spark, training, model, max_grams):
    bounded_model = fit_language_model(training, max_grams=max_grams)
    assert (
        bounded_model.languages == model.languages
        and bounded_model.usual == pytest.approx(model.usual)
    )
    assert (bounded_model.tolerance, bounded_model.temperature) == (
        model.tolerance,
        model.temperature,
    )
    texts = [text for language in ALPHABETS for text in make_texts(language, 20, 5)]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, texts[0], None, "", "12", "語語語語𐐀"])
    )
    actual, expected = (
        collect_dicts(with_language(docs, lang_model).sort("doc_id"))
        for lang_model in (bounded_model, model)
    )
    assert actual == [pytest.approx(row, abs=1e-9) for row in expected]


def test_handles_edge_case_rows(spark, model):
    mostly_south = "krüst " * 20_000 + "limón " * 300_000
    texts = [None, "", "12 + 3 🙂", "KRÜST", "KRÜST", mostly_south, "𐐀"]
    docs = with_conflicting_columns(make_documents(spark, texts, score=["old"] * 7))
    rows = collect_dicts(with_language(docs, model).sort("doc_id"))
    assert [row["lang_pred"] for row in rows[:6]] == ["und"] * 3 + [
        "north",
        "north",
        "south",
    ]
    assert rows[6]["lang_pred"] in model.languages and rows[6]["rejected"]
    assert {(row["score"], row["cross_entropy"]) for row in rows[:3]} == {(0, None)}
    assert all(0.5 <= row["score"] <= 1 for row in rows[3:])
    assert_preserves_conflicting_columns(rows)
    assert with_language(make_documents(spark, []), model).count() == 0


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    duplicate_docs = make_documents(spark, ["same", "same"], lang=["b", "a"])
    for training_df, expected in (
        (duplicate_docs, ("a", 0.5, False)),
        (duplicate_docs.limit(0), ("und", 0, True)),
    ):
        result_df = with_language(duplicate_docs, fit_language_model(training_df))
        assert (
            collect_sorted_tuples(result_df, "lang_pred", "score", "rejected")
            == [expected] * 2
        )


def test_held_out_accuracy_on_sample_dataset(spark, sample_dataset):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_stored_rows(sample_dataset, "documents")
    }
    rows = collect_dicts(language_id(spark, sample_dataset))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert (
        len(rows) == len(labels)
        and len(is_correct) > 200
        and np.mean(is_correct) >= 0.98
    )

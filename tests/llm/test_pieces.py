"""Tests that token IDs match the SentencePiece library and that decoding restores the text."""

import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from fleetlens.llm.pieces import (
    DEFAULT_MODEL,
    Tokenizer,
    load_tokenizer,
    with_decoded_text,
    with_token_ids,
)
from fleetlens.llm.queries import sentencepiece_round_trip
from fleetlens.llm.suffix_array import find_occurrences
from tests.comparing import collect_dicts, read_stored_rows, collect_sorted_tuples
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_documents,
    with_conflicting_columns,
)

FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=25, deadline=None, database=None, derandomize=True
)


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def make_toy_model(model_type: str) -> ModelProto:
    """Build a small model with tied and inverted piece scores and no byte fallback."""
    model = ModelProto()
    model.trainer_spec.model_type = getattr(model.trainer_spec, model_type)
    model.normalizer_spec.remove_extra_whitespaces = False
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    scores = {
        "a": -9,
        "b": -9.5,
        "▁": -8,
        "aa": -4,
        "ab": -4,
        "ba": -3.25,
        "aab": -1,
        "▁b": -6.125,
    }
    for piece, score in (scores | {"abab": -7.75, "bbb": -2.5, "b▁a": -5.0625}).items():
        model.pieces.add(piece=piece, score=score)
    return model


def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [ids.tolist() for ids in tokenizer.encode(pa.array(texts, pa.utf8()))]


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.text("ab", min_size=1, max_size=200),
    st.sets(st.text("ab", min_size=1, max_size=4)),
)
def test_suffix_array_finds_all_occurrences(text, short_patterns):
    text, patterns = text * 3, sorted(short_patterns | {text[:20], "a" * 9})
    occurrences = find_occurrences(
        np.frombuffer(text.encode(), np.uint8), np.array(patterns, "S")
    )
    candidates = ((pos, n) for pos in range(len(text)) for n in range(len(patterns)))
    assert sorted(zip(*occurrences)) == [
        (pos, n) for pos, n in candidates if text.startswith(patterns[n], pos)
    ]


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(st.text() | st.text(" \n=-*the", max_size=80), min_size=20, max_size=40)
)
def test_encode_and_decode_match_sentencepiece(texts):
    tokenizer = load_tokenizer()
    expected = library().encode(texts)
    assert encode_texts(tokenizer, texts) == expected
    decoded = tokenizer.decode(tokenizer.encode(pa.array(texts)))
    assert decoded.to_pylist() == [library().decode(ids) for ids in expected]


def test_concatenated_vocabulary_encoding_matches_sentencepiece():
    shuffled_ids = np.random.default_rng(1).permutation(np.arange(259, 32_000))
    texts = [
        library().decode(ids.tolist()) for ids in np.array_split(shuffled_ids, 3_000)
    ]
    assert encode_texts(load_tokenizer(), texts) == library().encode(texts)


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(st.text("aab é", max_size=30), min_size=20, max_size=40))
@pytest.mark.parametrize("kind", ["BPE", "UNIGRAM"])
def test_custom_model_encoding_matches_sentencepiece(kind, texts):
    model = make_toy_model(kind)
    expected = SentencePieceProcessor(model_proto=model.SerializeToString()).encode(
        texts
    )
    assert encode_texts(Tokenizer(model), texts) == expected


def test_rejects_model_with_text_normalization():
    model = make_toy_model("BPE")
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="supported"):
        Tokenizer(model)


def test_sample_dataset_token_ids_match_sentencepiece(spark, sample_dataset):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_stored_rows(sample_dataset, "documents")
    }
    rows = collect_dicts(sentencepiece_round_trip(spark, sample_dataset))
    assert len(rows) == len(texts)
    expected = library().encode([texts[row["doc_id"]] for row in rows])
    assert [row["token_ids"] for row in rows] == expected
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "<s>\x00🙂",
        "a▁b",
        "x" * 9_000,
        "long text " * 400_000,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids=[None, 1, 1, 2, 2, 3, 4, 5, 6])
    )
    rows = collect_dicts(
        with_token_ids(docs.selectExpr("*", "'old' AS N_Tokens"), load_tokenizer())
    )
    assert len(rows) == len(texts)
    assert_preserves_conflicting_columns(rows)
    for row in rows:
        assert row["token_ids"] == library().encode(row["text"] or "")
        assert row["n_tokens"] == len(row["token_ids"])
        assert row["round_trips"] == (row["text"] != "a▁b")
    assert with_token_ids(make_documents(spark, []), load_tokenizer()).count() == 0


def test_decodes_edge_case_token_ids(spark):
    hello_ids = library().encode("Hello")
    lead_byte_id = library().piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None],
        [*hello_ids, 32_000],
        [lead_byte_id],
    ]
    df = spark.createDataFrame(list(enumerate(id_lists)), "n int, token_ids array<int>")
    texts = [
        text
        for _, text in collect_sorted_tuples(
            with_decoded_text(df, load_tokenizer()), "n", "text"
        )
    ]
    assert texts == ["", "", "Hello", "Hello ⁇ ", "Hello ⁇ ", "�"]

"""Vectorized SentencePiece encoding and decoding for batches of texts.

The distinct words of a batch are concatenated and indexed by a suffix array. A binary search for
every piece yields its occurrences, which form the edges of each word's lattice. The edges are
sorted by position and relaxed in that order across all words at once: by score for a unigram model,
and by compatibility with the previous piece for a BPE model, which is equivalent to greedy merging.
"""

import os
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from fleetlens.llm.arrays import Ragged, concat_ranges, utf8
from fleetlens.llm.columns import iter_batches, text_or_empty, with_computed_columns
from fleetlens.llm.merges import Merges, PairCache
from fleetlens.llm.suffix_array import find_occurrences

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# Terminates each word in the indexed text. It never occurs in UTF-8, so no piece matches across it.
_WORD_END_BYTE = 0xFE
# An unknown character scores this much less than the lowest-scoring piece of a unigram model.
_UNKNOWN_PENALTY = 10
# Each distinct word is segmented once per batch, so larger batches avoid more repeated work.
_BATCH_BYTES = 3 * 2**20
# Limits the size of the in-memory lattice, even for a huge text with no repeated words.
_INDEX_BYTES = 300_000


class Tokenizer:
    """A BPE or unigram tokenizer with optional byte fallback and no text normalization."""

    def __init__(self, model: "ModelProto"):
        types = model.SentencePiece
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        if (
            trainer.model_type not in (trainer.BPE, trainer.UNIGRAM)
            or trainer.treat_whitespace_as_suffix
            or normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or any(
                piece.type in (types.USER_DEFINED, types.UNUSED)
                for piece in model.pieces
            )
        ):
            raise ValueError(
                "Only BPE and unigram models with plain pieces and text are supported"
            )
        self.prefix = " " * normalizer.add_dummy_prefix
        self.unknown = trainer.unk_id
        self.byte_ids = np.zeros(256, np.int32) if trainer.byte_fallback else None

        vocab, surfaces = {}, [b""] * len(model.pieces)
        surfaces[self.unknown] = trainer.unk_surface.encode()
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == types.NORMAL:
                text = piece.piece.replace(_SPACE_MARK, " ")
                vocab[text], surfaces[piece_id] = piece_id, text.encode()
            elif piece.type == types.BYTE:
                surfaces[piece_id] = bytes.fromhex(piece.piece[3:5])
                self.byte_ids[ord(surfaces[piece_id])] = piece_id
        self.surfaces = utf8(pa.array(surfaces))
        self.opens_word = np.isin(
            range(len(surfaces)), [vocab[s] for s in vocab if s[0] == " "]
        )
        self.spans_words = any(" " in text.lstrip(" ") for text in vocab)

        piece_ids = np.array(list(vocab.values()), np.int32)
        self.scores = np.array([piece.score for piece in model.pieces])
        self.scores[self.unknown] = self.scores[piece_ids].min() - _UNKNOWN_PENALTY
        self.merges = None
        if trainer.model_type == trainer.BPE:
            self.merges = Merges(vocab, self.scores.tolist())
            piece_ids = piece_ids[self.merges.reachable[piece_ids]]
        self.pattern_ids = np.array(sorted(piece_ids, key=surfaces.__getitem__))
        self.patterns = np.array([surfaces[piece_id] for piece_id in self.pattern_ids])

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids. An empty text produces no tokens."""
        unescaped = pc.replace_substring(texts, _SPACE_MARK, " ")
        prefixed = pc.binary_replace_slice(unescaped, 0, 0, self.prefix)
        text = utf8(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        if not len(text.values):
            return Ragged(np.zeros(0, np.int32), text.offsets)

        is_boundary = np.zeros(len(text.values) + 1, bool)
        if not self.spans_words:
            is_boundary[1:-1] = (text.values[1:] == ord(" ")) & (
                text.values[:-1] != ord(" ")
            )
        is_boundary[text.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Ragged(text.values, boundaries).to_binary().dictionary_encode()
        relax = self._relax_by_score
        if self.merges:
            relax = partial(_relax_by_merges, PairCache(self.merges))
        word_batches = map(utf8, iter_batches(words.dictionary, _INDEX_BYTES))
        id_batches = [self._segment(batch, relax) for batch in word_batches]
        ids = Ragged.of_lengths(
            np.concatenate([batch.values for batch in id_batches]),
            np.concatenate([batch.lengths for batch in id_batches]),
        ).take(words.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, text.offsets)]
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids. Out-of-vocabulary ids decode as the unknown piece."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self.surfaces))
        ids = Ragged(np.where(in_vocab, ids.values, self.unknown), ids.offsets)
        ids = ids.where((self.surfaces.lengths > 0)[ids.values])
        joined = utf8(self.surfaces.to_binary().take(ids.values))
        prefix_lengths = np.zeros(len(ids), np.int64)
        prefix_lengths[ids.lengths > 0] = self.opens_word[ids.values[ids.starts]] * len(
            self.prefix
        )
        rows = zip(Ragged(joined.values, joined.offsets[ids.offsets]), prefix_lengths)
        return pa.array(
            [str(row[start:], "utf-8", "replace") for row, start in rows], pa.utf8()
        )

    def _segment(self, words: Ragged, relax: Callable) -> Ragged:
        """Segment each word into token ids. `relax` selects the incoming edge at each position."""
        text = np.insert(words.values, words.offsets[1:], _WORD_END_BYTE)
        word_starts = words.offsets + np.arange(len(words) + 1)
        depth = concat_ranges(0, words.lengths + 1).astype(
            np.min_scalar_type(words.lengths.max())
        )

        # Backpointers: the id and start of the selected piece that ends at each position.
        last_id = np.full(len(text), self.unknown, np.int32)
        last_start = np.zeros_like(text, "i4")
        for starts, ends, ids in relax(self._edges_by_depth(text, depth), last_id):
            last_id[ends], last_start[ends] = ids, starts

        path_ids = np.full(len(text), -1, np.int32)
        ends = word_starts[1:] - 1
        while len(ends):
            starts = last_start[ends]
            path_ids[starts] = last_id[ends]
            ends = starts[depth[starts] > 0]

        unk_pos = np.flatnonzero(path_ids == self.unknown)
        if self.byte_ids is None:
            path_ids[
                unk_pos[(last_id[unk_pos] == self.unknown) & (depth[unk_pos] > 0)]
            ] = -1
        else:
            fallback_pos = concat_ranges(unk_pos, _character_lengths(text[unk_pos]))
            path_ids[fallback_pos] = self.byte_ids[text[fallback_pos]]
        return Ragged(path_ids, word_starts).where(path_ids >= 0)

    def _edges_by_depth(self, text: np.ndarray, depth: np.ndarray) -> Iterator[tuple]:
        """Yield edges as (starts, ends, ids), grouped by increasing end offset within the word."""
        starts, pattern_indices = find_occurrences(text, self.patterns)
        ids = self.pattern_ids[pattern_indices]
        lengths = self.surfaces.lengths.astype(np.int32)[ids]

        is_unknown = (text & 0xC0 != 0x80) & (text != _WORD_END_BYTE)
        is_unknown[starts[lengths == _character_lengths(text[starts])]] = False
        unk_pos = np.flatnonzero(is_unknown).astype(np.int32)
        ends = np.concatenate(
            [starts + lengths, unk_pos + _character_lengths(text[unk_pos])]
        )
        starts = np.concatenate([starts, unk_pos])
        ids = np.concatenate([ids, np.full_like(unk_pos, self.unknown)])

        order = np.argsort(depth[ends], kind="stable")
        for lo, hi in pairwise(np.unique(np.cumsum(np.bincount(depth[ends]))).tolist()):
            edge_indices = order[lo:hi]
            yield starts[edge_indices], ends[edge_indices], ids[edge_indices]

    def _relax_by_score(
        self, steps: Iterator[tuple], last_id: np.ndarray
    ) -> Iterator[tuple]:
        best_scores = np.zeros(len(last_id))
        for starts, ends, ids in steps:
            path_scores = best_scores[starts] + self.scores[ids]
            order = np.lexsort([starts, -path_scores, ends])
            best_edges = order[np.diff(ends[order], prepend=-1) != 0]
            best_scores[ends[best_edges]] = path_scores[best_edges]
            yield starts[best_edges], ends[best_edges], ids[best_edges]


def _relax_by_merges(
    pairs: PairCache, steps: Iterator[tuple], last_id: np.ndarray
) -> Iterator[tuple]:
    for starts, ends, ids in steps:
        is_compatible = pairs.stay_apart(last_id[starts], ids)
        yield starts[is_compatible], ends[is_compatible], ids[is_compatible]


def _character_lengths(first_bytes: np.ndarray) -> np.ndarray:
    return (
        np.int32(1)
        + (first_bytes >= 0xC0)
        + (first_bytes >= 0xE0)
        + (first_bytes >= 0xF0)
    )


@cache
def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from `path`, defaulting to DEFAULT_MODEL under $TOKENIZER_DIR.

    The tokenizer is serialized with the tasks, so executors do not need the model file.
    """
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return Tokenizer(ModelProto.FromString(model_path.read_bytes()))


def with_token_ids(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text without truncation and add `token_ids`, `n_tokens` and `round_trips`.

    Null or empty text produces no tokens. A text round-trips unless it contains U+2581 (the model's
    space marker) or an out-of-vocabulary character when byte fallback is disabled. Rows are encoded
    independently. Existing columns with these three names are replaced and all others are kept.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts)
        return [
            ids.to_lists(np.int32),
            ids.lengths,
            pc.equal(tokenizer.decode(ids), texts),
        ]

    schema = "token_ids array<int>, n_tokens bigint, round_trips boolean"
    return with_computed_columns(
        docs, text_or_empty(text_col), encode_batch, schema, _BATCH_BYTES
    )


def with_decoded_text(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace `text`, decoded from an array of token ids.

    A null array decodes to an empty string. Control ids are skipped, null and invalid ids decode as
    the unknown piece, and byte ids that form invalid UTF-8 decode as replacement characters.
    """

    def decode_batch(id_lists: pa.Array) -> list:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        return [tokenizer.decode(Ragged.of_lengths(ids, lengths))]

    return with_computed_columns(df, F.col(ids_col), decode_batch, "text string")

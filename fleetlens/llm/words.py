"""Compute 64-bit hashes of the words and word shingles in a batch of texts."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.llm.arrays import (
    Ragged,
    sliding_int64_windows,
    mix64,
    generate_odd_multipliers,
    concat_ranges,
    utf8,
)
from fleetlens.operators.graphs import local_connected_components

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_MATRIX_CELLS = 2**22


def word_spans(text: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split on ASCII whitespace and return word start offsets, grouped by text, and lengths."""
    data = text.values
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundary = in_word[1:] != in_word[:-1]
    boundary[text.offsets] = True
    starts = np.flatnonzero(boundary & in_word[1:])
    ends = np.flatnonzero(boundary & in_word[:-1])
    return Ragged(starts, np.searchsorted(starts, text.offsets)), ends - starts


def hash_words(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the hashes and byte lengths of each text's ASCII-lowercased words, in order."""
    text = utf8(pc.ascii_lower(texts))
    starts, lengths = word_spans(text)
    chunks = sliding_int64_windows(text.values)
    hashes = mix64(chunks[starts.values] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])

    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = chunks[starts.values[word_indices] + offsets]
    tail_chunks &= _BYTE_PREFIX_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    np.add.at(hashes, word_indices, mix64(tail_chunks ^ mix64(offsets.view(np.uint64))))
    return Ragged(mix64(hashes + lengths.view(np.uint64)), starts.offsets), lengths


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    A text with fewer than `width` words produces one shingle. A text with no words produces none.
    """
    words, _ = hash_words(texts)
    starts = words.offsets[:-1] + width * np.arange(len(words))
    size = len(words.values) + width * len(words)
    padded = np.zeros(size + width, np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.values
    shingles = np.zeros(size, np.uint64)
    for offset, multiplier in enumerate(generate_odd_multipliers(width, seed=1)):
        shingles += padded[offset : offset + size] * multiplier
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return Ragged.of_lengths(
        mix64(shingles[concat_ranges(starts, counts)]), counts
    ).counted()[0]


def as_fraction(threshold: float) -> Fraction:
    """Convert a decimal similarity threshold to a fraction for exact comparisons."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


def similar_sets(
    sets: Ragged, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (left, right, similarity) for pairs of non-empty sets with Jaccard >= `threshold`."""
    sizes = sets.lengths
    order = np.argsort(sets.values)
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_first = np.append(True, np.diff(sets.values[order]) != 0)
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = set_ids[is_shared]
    element_ids = np.cumsum(is_first[is_shared]) - 1

    intersection = np.zeros((len(sets), len(sets)), np.int64)
    num_elements = element_ids.max(initial=-1) + 1
    chunk_size = _MAX_MATRIX_CELLS // len(sets)
    for start in range(0, num_elements, chunk_size):
        chunk = slice(*np.searchsorted(element_ids, [start, start + chunk_size]))
        membership = np.zeros(
            (len(sets), min(chunk_size, num_elements - start)), np.float32
        )
        membership[set_ids[chunk], element_ids[chunk] - start] = 1
        intersection += (membership @ membership.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    pairs = np.nonzero(np.triu(is_similar, 1))
    return *pairs, intersection[pairs] / union[pairs]


def first_similar(texts: pa.Array, width: int, threshold: Fraction) -> np.ndarray:
    """Map each text with words to the lowest index in its connected component of similar texts."""
    left, right, _ = similar_sets(build_shingle_sets(texts, width), threshold)
    return local_connected_components(len(texts), left, right)

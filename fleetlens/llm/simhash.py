"""SimHash fingerprints of lines, split into blocks that can serve as join keys.

Each bit is the sign of a random projection of a line's set of words (Charikar, 2002). By the
pigeonhole principle, fingerprints whose Hamming distance is below the block count share a block.

With dense projections, changing one word of a short line flips a tenth of all bits, so only blocks
too narrow to distinguish billions of lines would still match. The projections are therefore sparse
(Achlioptas, 2003): a word has zero weight in two thirds of the blocks, so an edit leaves entire
64-bit blocks unchanged.
"""

import numpy as np
import pyarrow as pa

from fleetlens.llm.arrays import Ragged, mix64, generate_odd_multipliers, concat_ranges
from fleetlens.llm.words import hash_words

NUM_BLOCKS = 8

# A few common words do not identify a line, so sample more than a third of a short line's words.
_MIN_SAMPLED_WORDS = 5
_SAMPLING_HASH_THRESHOLD = 2**32 // 3
_LOW_BIT_OF_EACH_BYTE = 0x0101010101010101


def simhash_blocks(lines: pa.Array) -> np.ndarray:
    """Return a fingerprint matrix with NUM_BLOCKS signed 64-bit integers per line."""
    words, _ = hash_words(lines)[0].counted()
    blocks = np.empty((len(lines), NUM_BLOCKS), np.uint64)
    for block, salt in enumerate(generate_odd_multipliers(NUM_BLOCKS, seed=2)):
        sampled = words.where(
            _word_sample_mask(Ragged(words.values * salt >> 32, words.offsets))
        )
        blocks[:, block] = majority_bits(
            Ragged(mix64(sampled.values + salt), sampled.offsets)
        )
    return blocks.view(np.int64)


def _word_sample_mask(hashes: Ragged) -> np.ndarray:
    """Select words by 32-bit hash threshold, always including each line's bottom-k hashes."""
    is_sampled = hashes.values <= _SAMPLING_HASH_THRESHOLD
    undersampled = np.flatnonzero(
        hashes.reduce(np.add, is_sampled) < _MIN_SAMPLED_WORDS
    )
    lengths = hashes.lengths[undersampled]
    word_indices = concat_ranges(hashes.offsets[undersampled], lengths)
    sort_keys = np.repeat(undersampled << 32, lengths) | hashes.values[
        word_indices
    ].view(np.int64)
    cutoff_indices = (
        np.cumsum(lengths) - np.maximum(lengths - _MIN_SAMPLED_WORDS, 0) - 1
    )
    is_sampled[word_indices] = (
        sort_keys <= np.sort(sort_keys)[np.repeat(cutoff_indices, lengths)]
    )
    return is_sampled


def majority_bits(hashes: Ragged) -> np.ndarray:
    """Return the bits that are set in more than half of each row's values."""
    # Count eight bit positions at once in one-byte counters. Chunks of 255 values avoid overflow.
    chunks = Ragged.of_lengths(np.empty(0), -(-hashes.lengths // 255))
    row = np.repeat(np.arange(len(hashes)), chunks.lengths)
    chunk_starts = hashes.offsets[row] + 255 * (
        np.arange(len(row)) - chunks.offsets[row]
    )
    non_empty = hashes.lengths > 0
    thresholds = hashes.lengths[non_empty, None] // 2

    majority_bytes = np.zeros((len(thresholds), 8), np.uint8)
    for bit in range(8):
        bit_counts = np.add.reduceat(
            hashes.values >> bit & _LOW_BIT_OF_EACH_BYTE, chunk_starts
        )
        bit_counts = bit_counts.view(np.uint8).reshape(-1, 8)
        if len(bit_counts) > len(thresholds):
            bit_counts = np.add.reduceat(bit_counts, chunks.starts, dtype=np.int64)
        majority_bytes |= (bit_counts > thresholds).view(np.uint8) << bit
    result = np.zeros(len(hashes), np.uint64)
    result[non_empty] = majority_bytes.view(np.uint64)[:, 0]
    return result

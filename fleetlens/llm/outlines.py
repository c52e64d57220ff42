"""Line signatures (outlines) that use two bits per character to filter out most dissimilar pairs.

Hash collisions between characters can only reduce edit distance, so the distance between signatures
is a lower bound on that between their lines. Unrelated signatures need about 0.5 edits per character.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from fleetlens.llm.arrays import (
    Ragged,
    to_code_points,
    sliding_int64_windows,
    concat_ranges,
    utf8,
)

_SEGMENT_LENGTH = 64
_SEGMENTS_PER_BATCH = 2**13
# Fibonacci (golden ratio) hashing distributes the letters of any alphabet evenly.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


def compute_line_signatures(lines: pa.Array) -> pa.Array:
    """Hash characters to two bits, packing every eight into a low-bit byte and a high-bit byte."""
    chars = to_code_points(lines)
    plane_bytes = -(-chars.lengths // 8)
    codes = np.zeros(8 * plane_bytes.sum(), np.uint8)
    codes[concat_ranges(8 * (np.cumsum(plane_bytes) - plane_bytes), chars.lengths)] = (
        chars.values * _HASH_MULTIPLIER >> 30
    )
    planes = [np.packbits(codes & bit, bitorder="little") for bit in (1, 2)]
    return Ragged.of_lengths(
        np.column_stack(planes).ravel(), 2 * plane_bytes
    ).to_binary()


def passes_signature_filter(
    signatures: pa.Array,
    lengths: np.ndarray,
    longer: np.ndarray,
    shorter: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a mask over pairs that is False only if the edit similarity is below the threshold.

    `longer` and `shorter` index into `signatures`, and `lengths` holds the line lengths. The cost
    of each segment of the longer line is bounded below by its best match in the window of the
    shorter line that it can shift to within the edit limit.
    """
    packed = utf8(signatures)
    planes = [
        sliding_int64_windows(packed.values[plane_index::2], "<i8")
        for plane_index in range(2)
    ]
    line_starts = 4 * packed.offsets
    numerator, denominator = (1 - threshold).as_integer_ratio()
    max_edits = lengths[longer] * numerator // denominator
    length_diff = lengths[longer] - lengths[shorter]
    segment_counts = -(-lengths[longer] // _SEGMENT_LENGTH)
    lower_bounds = np.zeros(len(longer), np.int64)
    is_candidate = length_diff <= max_edits

    # Check the even segments first, since they alone rule out most pairs.
    for parity in range(2):
        offsets = np.append(
            0, np.cumsum((segment_counts + 1 - parity) // 2 * is_candidate)
        )
        for batch_start in range(0, offsets[-1], _SEGMENTS_PER_BATCH):
            segment_ids = np.arange(
                batch_start, min(batch_start + _SEGMENTS_PER_BATCH, offsets[-1])
            )
            pair_ids = np.searchsorted(offsets, segment_ids, "right") - 1
            longer_ids = longer[pair_ids]
            shorter_ids = shorter[pair_ids]
            start = (2 * (segment_ids - offsets[pair_ids]) + parity) * _SEGMENT_LENGTH
            end = np.minimum(start + _SEGMENT_LENGTH, lengths[longer_ids])
            window_start = (
                np.maximum(
                    start - (max_edits[pair_ids] + length_diff[pair_ids]) // 2, 0
                )
                // 8
                * 8
            )
            window_end = np.minimum(
                end + (max_edits[pair_ids] - length_diff[pair_ids]) // 2,
                lengths[shorter_ids],
            )
            spans = np.array(
                [
                    line_starts[longer_ids] + start,
                    end - start,
                    line_starts[shorter_ids] + window_start,
                    window_end - window_start,
                ]
            )
            order = np.argsort(window_start - window_end)
            np.add.at(
                lower_bounds,
                pair_ids[order],
                _min_edit_distances(planes, *spans[:, order]),
            )
        is_candidate &= lower_bounds <= max_edits
    return is_candidate


def _min_edit_distances(
    planes: list[np.ndarray],
    segment_starts: np.ndarray,
    segment_lengths: np.ndarray,
    window_starts: np.ndarray,
    window_lengths: np.ndarray,
) -> np.ndarray:
    """Return each segment's minimum edit distance to any substring of its window.

    Uses the bit-parallel algorithm of Myers (1999). Inputs must be sorted longest window first.
    """
    # Each segment occupies the high bits of a word; the padding bits below it match anything.
    padding = _SEGMENT_LENGTH - segment_lengths
    vertical_pos = -1 << padding
    vertical_neg = np.zeros(len(segment_starts), np.int64)
    low_bits, high_bits = (plane[segment_starts // 8] << padding for plane in planes)
    code_masks = (
        ~low_bits & ~high_bits,
        low_bits & ~high_bits,
        ~low_bits & high_bits,
        low_bits & high_bits,
    )
    masks = (np.column_stack(code_masks) | ~vertical_pos[:, None]).ravel()
    mask_offsets = 4 * np.arange(len(segment_starts))
    distances = segment_lengths.astype(np.int8)
    min_distances = segment_lengths.astype(np.int8)
    for position, num_active in enumerate(
        np.searchsorted(-window_lengths, -np.arange(window_lengths[0])).tolist()
    ):
        if not position % _SEGMENT_LENGTH:
            window_codes = _read_bit_planes(
                planes, window_starts[:num_active] + position
            )
        vertical_pos = vertical_pos[:num_active]
        vertical_neg = vertical_neg[:num_active]
        distances = distances[:num_active]
        matches = masks.take(
            mask_offsets[:num_active]
            + window_codes[position % _SEGMENT_LENGTH, :num_active],
            mode="wrap",
        )
        matches |= vertical_neg
        diagonal_zero = matches & vertical_pos
        diagonal_zero += vertical_pos
        diagonal_zero ^= vertical_pos
        diagonal_zero |= matches
        horizontal_pos = ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        horizontal_pos |= vertical_neg
        distances += (horizontal_pos < 0).view(np.int8)
        distances -= (horizontal_neg < 0).view(np.int8)
        np.minimum(
            min_distances[:num_active], distances, out=min_distances[:num_active]
        )
        horizontal_pos += horizontal_pos
        horizontal_neg += horizontal_neg
        horizontal_neg |= ~(diagonal_zero | horizontal_pos)
        horizontal_pos &= diagonal_zero
        vertical_pos = horizontal_neg
        vertical_neg = horizontal_pos
    return min_distances


def _read_bit_planes(planes: list[np.ndarray], starts: np.ndarray) -> np.ndarray:
    """Unpack the two-bit codes of the next 64 characters, with one column per start offset."""
    shifts = np.arange(8, dtype=np.uint8)[:, None]
    words = (
        plane[starts // 8].view(np.uint8).reshape(-1, 8).T.copy() for plane in planes
    )
    low_bits, high_bits = (word[:, None] >> shifts & 1 for word in words)
    return (low_bits + 2 * high_bits).reshape(_SEGMENT_LENGTH, -1)

"""Find all occurrences of many short patterns in one batch of UTF-8 text."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fleetlens.llm.arrays import sliding_int64_windows, concat_ranges


def find_occurrences(
    text: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and pattern index of every occurrence of the byte patterns in `text`.

    The suffixes that start with a pattern form a contiguous range of the suffix array, found by two
    binary searches. The text must not contain the byte 0xFF, and no pattern may end in a zero byte.
    """
    width = patterns.dtype.itemsize
    order = build_suffix_array(text, width)
    padded = np.concatenate([text, np.zeros(width, np.uint8)])
    suffixes = sliding_window_view(padded, width).view(patterns.dtype)[:, 0]

    def lower_bound(targets: np.ndarray) -> np.ndarray:
        lo = np.zeros(len(targets), np.int64)
        for bit in reversed(range(len(order).bit_length())):
            probe = np.minimum(lo + (1 << bit), len(order))
            lo = np.where(suffixes[order[probe - 1]] < targets, probe, lo)
        return lo

    starts = lower_bound(patterns)
    candidates = suffixes[order[np.minimum(starts, len(order) - 1)]]
    found = np.flatnonzero(np.char.startswith(candidates, patterns))
    counts = lower_bound(np.char.add(patterns[found], b"\xff")) - starts[found]
    return order[concat_ranges(starts[found], counts)], np.repeat(
        found.astype(np.int32), counts
    )


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a non-empty text, sorted by at least the first `depth` bytes.

    Uses prefix doubling (Manber and Myers, 1990), starting from eight bytes.
    """
    keys = sliding_int64_windows(text, ">u8").astype(np.uint64)
    prefix_length = 8
    order = np.argsort(keys)
    while prefix_length < depth:
        sorted_keys = keys[order]
        rank = np.zeros(len(text) + prefix_length, np.int64)
        rank[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
        rank[: len(text)] += 1
        keys = rank[: len(text)] << 32 | rank[prefix_length:]
        prefix_length = 2 * prefix_length
        order = order[np.argsort(keys[order], kind="stable")]
    return order.astype(np.int32)

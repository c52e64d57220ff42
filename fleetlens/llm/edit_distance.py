"""Levenshtein edit distance for strings of any length."""

from collections.abc import Iterable
from fractions import Fraction
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.llm.arrays import (
    Ragged,
    to_code_points,
    generate_odd_multipliers,
    concat_ranges,
)
from fleetlens.llm.columns import iter_batches

_SEGMENT_LENGTH = 4
_GRAM, _ZONES = 5, 63
_MAX_PAIRS_IN_MEMORY = 2**12


def is_within(one: str, other: str, edits: int) -> bool:
    """Return whether the edit distance is at most `edits`. Cheap bounds decide most cases."""
    if abs(len(one) - len(other)) > edits:
        return False
    if _word_edit_upper_bound(one, other) <= edits:
        return True
    return (
        not _exceeds_edit_budget(one, other, edits)
        and edit_distance(one, other) <= edits
    )


def may_be_similar(
    texts: pa.Array,
    longer_idx: np.ndarray,
    shorter_idx: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Prefilter index pairs into `texts`, returning False only if edit similarity < `threshold`.

    An edit changes at most five character 5-grams and shifts the rest by one position, so enough
    of the shorter text's n-grams must occur at nearby positions in the longer one (Gravano et al.,
    "Approximate String Joins in a Database (Almost) for Free", 2001).
    """
    ngrams = [row for batch in iter_batches(texts) for row in _hash_ngrams(batch)]
    numerator, denominator = (1 - threshold).as_integer_ratio()
    is_candidate = np.empty(len(longer_idx), bool)
    zones_by_hash = np.zeros(2**16, np.uint64)
    order, count = np.argsort(longer_idx), None
    for pairs in Ragged.of_lengths(order, np.unique(longer_idx, return_counts=True)[1]):
        longer = ngrams[longer_idx[pairs[0]]].astype(np.int64)
        if len(longer) != count:
            count = len(longer)
            max_edits = (count - _GRAM + 1) * numerator // denominator
            zone_bits = 1 << np.arange(count, dtype=np.uint64) * _ZONES // count
            # For each position i, a bitmask of the zones covering positions i - max_edits to i.
            masks = 2 * zone_bits - zone_bits.take(
                np.arange(count) - max_edits, mode="clip"
            )
            masks = masks.take(np.arange(count + max_edits), mode="clip")
        np.bitwise_or.at(zones_by_hash, longer, zone_bits)
        for pair in pairs.tolist():
            shorter = ngrams[shorter_idx[pair]]
            shift = (max_edits + count - len(shorter)) // 2
            hits = np.count_nonzero(
                zones_by_hash.take(shorter) & masks[shift : shift + len(shorter)]
            )
            is_candidate[pair] = hits >= count - _GRAM * max_edits
        zones_by_hash[longer] = 0
    return is_candidate


def edit_distance(one: str, other: str) -> int:
    """Return the minimum number of insertions, deletions and substitutions between two strings.

    Encodes each column of the DP matrix as two bit vectors (Myers, "A Fast Bit-Vector Algorithm
    for Approximate String Matching Based on Dynamic Programming", 1999). `vp`/`vn` and `hp`/`hn`
    mark positive/negative vertical and horizontal deltas; `d0` marks zero diagonal deltas.
    """
    for _ in range(2):
        prefix_len = len(commonprefix([one, other]))
        one = one[prefix_len:][::-1]
        other = other[prefix_len:][::-1]
    char_masks: dict[str, int] = {}
    for pos, char in enumerate(one):
        char_masks[char] = char_masks.get(char, 0) | 1 << pos

    full_mask = (1 << len(one)) - 1
    vp, vn = full_mask, 0
    for char in other:
        eq = char_masks.get(char, 0) | vn
        d0 = ((eq & vp) + vp) ^ vp | eq
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
    return len(other) + vp.bit_count() - vn.bit_count()


def edit_distances(
    texts: pa.Array, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute `edit_distance` for index pairs into `texts`, vectorized across pairs."""
    unique_idx, inverse = np.unique(np.append(left_idx, right_idx), return_inverse=True)
    texts, (left_idx, right_idx) = texts.take(unique_idx), np.split(inverse, 2)
    chars = to_code_points(texts)
    alphabet, char_ids = np.unique(chars.values, return_inverse=True)
    lengths = chars.lengths
    rows = np.repeat(np.arange(len(texts)), lengths)
    positions = concat_ranges(0, lengths)
    char_matrix = np.zeros((lengths.max(), len(texts)), np.int64)
    char_matrix[positions, rows] = char_ids
    distances = lengths[right_idx]
    order = np.argsort(-lengths[right_idx])
    for batch_start in range(0, len(order), _MAX_PAIRS_IN_MEMORY):
        pairs = order[batch_start : batch_start + _MAX_PAIRS_IN_MEMORY]
        left, right = left_idx[pairs], right_idx[pairs]
        # Pairs are sorted longest first, so those still active at a position form a prefix.
        counts = np.searchsorted(-lengths[right], -np.arange(lengths[right[0]]))
        offsets, carries = left * len(alphabet), [(1, 0)] * len(counts)
        for word in range(-(-lengths[left].max() // 64)):
            masks, in_word = (
                np.zeros(len(texts) * len(alphabet), np.uint64),
                positions // 64 == word,
            )
            bits = 1 << (positions[in_word] % 64).astype(np.uint64)
            np.bitwise_or.at(
                masks, rows[in_word] * len(alphabet) + char_ids[in_word], bits
            )
            matches = (
                masks[offsets[:n] + row[right[:n]]]
                for row, n in zip(char_matrix, counts)
            )
            vp, vn = _advance_bit_vectors(matches, carries, len(pairs))
            valid_bits = np.bitwise_or.reduce(masks.reshape(len(texts), -1), axis=1)[
                left
            ]
            distances[pairs] += np.bitwise_count(vp & valid_bits)
            distances[pairs] -= np.bitwise_count(vn & valid_bits)
    return distances


def _advance_bit_vectors(
    match_masks: Iterable[np.ndarray], carries: list[tuple], num_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Process one 64-row block of each DP matrix, updating `carries` in place for the next block."""
    all_vp = np.full(num_pairs, 2**64 - 1, np.uint64)
    all_vn = np.zeros(num_pairs, np.uint64)
    for pos, match_mask in enumerate(match_masks):
        vp = all_vp[: len(match_mask)]
        vn = all_vn[: len(match_mask)]
        hp_carry, hn_carry = carries[pos]
        eq = match_mask | vn | hn_carry
        d0 = ((eq & vp) + vp) ^ vp | eq
        hp, hn = vn | ~(d0 | vp), vp & d0
        carries[pos] = hp >= 2**63, hn >= 2**63
        hp, hn = hp << 1 | hp_carry, hn << 1 | hn_carry
        vp[:], vn[:] = hn | ~(d0 | hp), hp & d0
    return all_vp, all_vn


def _hash_ngrams(texts: pa.Array) -> Ragged:
    """Return a 16-bit hash of each character n-gram, with the texts padded at both ends."""
    pad = _GRAM - 1
    chars = to_code_points(pc.utf8_replace_slice(texts, 0, 0, "\0" * pad))
    padded = np.append(chars.values, np.zeros(pad, np.uint32))
    count = len(chars.values)
    multipliers = enumerate(generate_odd_multipliers(_GRAM, seed=5).astype(np.uint32))
    hashes = sum(
        padded[offset : offset + count] * multiplier
        for offset, multiplier in multipliers
    )
    return Ragged((hashes >> 16).astype(np.uint16), chars.offsets)


def _exceeds_edit_budget(one: str, other: str, edits: int) -> bool:
    """Return whether a lower bound on the edit distance exceeds `edits`.

    Each non-overlapping segment of `one` with no nearby match in `other` costs at least one edit.
    """
    length_diff = len(other) - len(one)
    lookback = (edits - length_diff) // 2
    lookahead = (edits + length_diff) // 2 + _SEGMENT_LENGTH
    pos = 0
    while pos + _SEGMENT_LENGTH <= len(one) and edits >= 0:
        if (
            other.find(
                one[pos : pos + _SEGMENT_LENGTH],
                max(pos - lookback, 0),
                pos + lookahead,
            )
            < 0
        ):
            pos, edits = pos + _SEGMENT_LENGTH, edits - 1
        else:
            pos += 1
    return edits < 0


def _word_edit_upper_bound(one: str, other: str) -> int:
    """Return an upper bound on the edit distance from a greedy word-level alignment."""
    left = one.split(" ")
    right = other.split(" ")
    edits = 0
    while left and right:
        if left[-1] == right[-1]:
            del left[-1], right[-1]
        elif left[-3:-1] == right[-2:]:
            edits += len(left.pop()) + 1
        elif left[-2:] == right[-3:-1]:
            edits += len(right.pop()) + 1
        else:
            edits += max(len(left.pop()), len(right.pop()))
    return edits + sum(len(word) + 1 for word in left + right)

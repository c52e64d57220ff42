"""NumPy views of text batches for vectorized processing without per-character or per-word loops."""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Last code point in the lookup tables: an ideograph that also represents all higher code points.
UNICODE_TABLE_LIMIT = 0x20000


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def starts(self) -> np.ndarray:
        """Start offsets of the non-empty rows."""
        return self.offsets[:-1][self.lengths > 0]

    def reduce(self, ufunc: np.ufunc, values: np.ndarray, dtype=np.int64) -> np.ndarray:
        """Reduce an array aligned with `self.values` per row, returning 0 for empty rows."""
        result = np.zeros(len(self), dtype)
        result[self.lengths > 0] = ufunc.reduceat(values, self.starts, dtype=dtype)
        return result

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.lengths[rows]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def changes(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        is_run_start = np.ones(len(self.values), bool)
        is_run_start[1:] = self.values[1:] != self.values[:-1]
        is_run_start[self.starts] = True
        return is_run_start

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order and their counts within the row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = sorted_rows.changes()
        return sorted_rows.where(is_first), np.diff(
            np.flatnonzero(is_first), append=len(is_first)
        )

    def to_lists(self, dtype) -> pa.Array:
        return pa.ListArray.from_arrays(
            self.offsets, self.values.astype(dtype, copy=False)
        )

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = np.cumsum(lengths)
    positions = np.repeat(starts - ends + lengths, lengths)
    positions += np.arange(len(positions))
    return positions


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd 64-bit multipliers that are deterministic across machines and releases."""
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15 + seed) | 1
    )


def hash_rows(rows: Iterable[np.ndarray]) -> pa.Array:
    """Return a 128-bit hash of each row, wide enough to make collisions negligible in any corpus."""
    return pa.array(
        [blake2b(row, digest_size=16).digest() for row in rows], pa.binary()
    )


def utf8(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def to_code_points(texts: pa.Array) -> Ragged:
    """Return the code points of each text. `texts` must not contain nulls."""
    utf32_bytes = str(utf8(texts).values, "utf-8").encode("utf-32-le")
    return Ragged.of_lengths(
        np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()
    )


def sliding_int64_windows(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the 8-byte window at each offset as one integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def unicode_categories() -> np.ndarray:
    """Return the general category, such as "Lu", of each code point up to UNICODE_TABLE_LIMIT."""
    return np.array(
        [unicodedata.category(chr(code)) for code in range(UNICODE_TABLE_LIMIT + 1)]
    )

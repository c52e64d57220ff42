"""Determine which pieces can be adjacent under byte-pair encoding (BPE).

Greedy merging produces a sequence of pieces if and only if each piece, and each adjacent pair,
tokenizes back to itself (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
Only one path through the piece lattice therefore has all adjacent pairs compatible, and it can be
found left to right, like the Viterbi path of a unigram model.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from math import inf

import numpy as np

from fleetlens.llm.arrays import mix64

_PAIR_CACHE_SIZE = 2**20


class Merges:
    """The BPE merges that build each piece from its characters. Costs are negated scores.

    The tables hold the next merge's cost and the first and last symbol, indexed by piece and step.
    Ids missing from `ids`, such as that of the unknown piece, are never merged.
    """

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self.size = len(scores)
        shape = (self.size, max(map(len, ids)))
        self.next_cost = np.full(shape, inf, np.float32)
        self.first = np.repeat(np.arange(self.size, dtype=np.int32), shape[1]).reshape(
            shape
        )
        self.last = self.first.copy()
        self.reachable = np.zeros(self.size, bool)

        costs = {piece: -scores[piece_id] for piece, piece_id in ids.items()}
        cost_by_pair = {self.size**2: inf}
        for piece, piece_id in ids.items():
            if not all(char in ids for char in piece):
                raise ValueError(
                    f"The piece {piece!r} has a character that is no piece"
                )
            self._record(piece_id, list(piece), ids, costs)
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    cost_by_pair[
                        ids[piece[:split]] * self.size + ids[piece[split:]]
                    ] = costs[piece]
        self.pair_keys = np.array(sorted(cost_by_pair))
        self.pair_costs = np.array(
            [cost_by_pair[key] for key in self.pair_keys], np.float32
        )

    def _record(
        self,
        piece_id: int,
        symbols: list[str],
        ids: Mapping[str, int],
        costs: Mapping[str, float],
    ) -> None:
        for step in range(len(symbols)):
            self.first[piece_id, step], self.last[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            merge_costs = [
                costs.get(left + right, inf) for left, right in pairwise(symbols)
            ]
            if (min_cost := min(merge_costs, default=inf)) == inf:
                break
            self.next_cost[piece_id, step], index = min_cost, merge_costs.index(
                min_cost
            )
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        self.reachable[piece_id] = len(symbols) == 1

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of each pair of pieces; return True where none crosses the boundary."""
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left, right = (ids * self.next_cost.shape[1] for ids in (left, right))
        while len(pair_indices):
            left_cost = self.next_cost.take(left)
            right_cost = self.next_cost.take(right)
            key = self.last.take(left).astype(np.int64) * self.size + self.first.take(
                right
            )
            index = np.searchsorted(self.pair_keys, key)
            boundary_cost = np.where(
                self.pair_keys[index] == key, self.pair_costs[index], inf
            )
            # Break cost ties in favor of the leftmost merge.
            crosses_boundary = (boundary_cost < left_cost) & (
                boundary_cost <= right_cost
            )
            is_compatible[pair_indices[crosses_boundary]] = False
            is_active = ~crosses_boundary & (np.minimum(left_cost, right_cost) < inf)
            left, right = left + (left_cost <= right_cost), right + (
                left_cost > right_cost
            )
            pair_indices, left, right = (
                pair_indices[is_active],
                left[is_active],
                right[is_active],
            )
        return is_compatible


class PairCache:
    """Fixed-size, direct-mapped cache of `Merges.stay_apart` results."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.slots = np.full(_PAIR_CACHE_SIZE, -2, np.int64)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.merges.size + right
        slot = mix64(keys.view(np.uint64)).view(np.int64) & (_PAIR_CACHE_SIZE - 1)
        entries = self.slots[slot]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = self.merges.stay_apart(*np.divmod(missing_keys, self.merges.size))
            self.slots[slot[misses]] = entries[misses] = (missing_keys << 1 | results)[
                inverse
            ]
        return (entries & 1).astype(bool)

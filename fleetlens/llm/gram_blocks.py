"""Character n-gram fingerprints and blocking for near-duplicate lines that share few whole words.

Each fingerprint byte comes from the n-gram with the minimum hash in that bin (Dahlgaard et al.,
"Fast Similarity Sketching", 2017), so the fraction of matching bytes approximates the Jaccard
similarity of two lines. An edit changes at most four n-grams. Even in the worst case, an edit
similarity of 0.85 therefore leaves about a quarter of the bytes equal, which determines the number
of blocks and the maximum Hamming distance.

Only short blocking keys survive that many edits, and unrelated lines collide on those too, so the
search has two levels. Lines are partitioned by single leading bytes, of which few are needed.
Within each block, a task compares the lines that also match on one of many byte pairs. Lines in
the same language often match by chance, and these false positives grow quadratically with corpus
size. The task filters them immediately using `outline` signatures, which give a lower bound on the
edit distance. Only groups that remain unresolved are shuffled with their text for a second search.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    Ragged,
    to_code_points,
    mix64,
    generate_odd_multipliers,
    concat_ranges,
    utf8,
)
from fleetlens.llm.columns import release_memory
from fleetlens.llm.edit_distance import may_be_similar
from fleetlens.llm.outlines import passes_signature_filter
from fleetlens.operators.graphs import local_connected_components
from fleetlens.operators.joins import bloom_filter
from fleetlens.session import materialize, materialize_iteration, working_tables

FINGERPRINT_BYTES = 192

_NGRAM_SIZE = 4
_DRAWS_PER_LINE = 5 * FINGERPRINT_BYTES
# N-grams are hashed with their positional zone, since long lines share most n-grams. Zones are wide
# enough that shifting n-grams across boundaries changes no more hashes than editing them directly.
_ZONES, _NARROWEST_ZONE = 6, 32
# False-negative bounds for the least similar pair that must match, with worst-case edit positions.
_CHANCE_OF_NO_BLOCK = 0.01
_CHANCE_OF_NO_PAIR = 0.1
_DEVIATIONS = 3
# With this many matching bytes, lines are too similar for an n-gram bound to reject the pair.
_HIGH_CONFIDENCE_MATCHES = FINGERPRINT_BYTES // 3
# Each pass shuffles roughly the size of the input, but small inputs do not need multiple passes.
_SMALLEST_PASS_BYTES = 2**28
_ROWS_PER_CELL, _CHARS_PER_ROW = 48_000, 1024
_HELD_ROWS = 100_000
_HELD_DRAWS = 2**15
_HELD_SEATS = 2**19
_HELD_PAIRS = 2**9
# Strips of consecutive positions are compared in tiles, sized so that a few fit in the CPU cache.
_STRIP_SEATS = 16
_TILE_DEPTHS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64)
_CACHED_SEATS = 2**10
# The highest byte of a block key stores the index of its leading fingerprint byte.
_LEADING_BYTE_SHIFT = 56
# Raw deflate (no header or checksum) with the smallest window.
_WINDOW_BITS = -9


def compute_ngram_fingerprints(lines: pa.Array) -> np.ndarray:
    """Return a matrix with one fingerprint of FINGERPRINT_BYTES bytes per line."""
    cum_hashes = np.cumsum(
        np.maximum(pc.utf8_length(lines).to_numpy(), _DRAWS_PER_LINE)
    )
    offsets = [
        *np.flatnonzero(np.diff(cum_hashes // _HELD_DRAWS, prepend=-1)).tolist(),
        len(lines),
    ]
    return np.vstack(
        [
            _compute_minhash_bytes(_hash_ngrams(lines[start:end]))
            for start, end in pairwise(offsets)
        ]
    )


def compress_lines(lines: pa.Array) -> pa.Array:
    """Compress lines to about half their size, since each may be shuffled to many blocks."""

    def compress(line: bytes) -> bytes:
        compressor = zlib.compressobj(
            wbits=_WINDOW_BITS, memLevel=5, strategy=zlib.Z_HUFFMAN_ONLY
        )
        return compressor.compress(line) + compressor.flush()

    return pa.array(map(compress, lines.cast(pa.binary()).to_pylist()), pa.binary())


def _decompress_lines(lines: pa.Array) -> pa.Array:
    if lines.type in (pa.string(), pa.large_string()):
        return lines
    return pa.array(
        [zlib.decompress(line, _WINDOW_BITS).decode() for line in lines.to_pylist()]
    )


def within_hamming_bound(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Flag fingerprint pairs within the Hamming distance allowed by an edit similarity threshold."""
    return _count_matching_bytes(left, right) >= _min_matching_bytes(threshold)


def get_blocking_byte_pairs(threshold: Fraction) -> np.ndarray:
    """Return, for each leading byte, the indices of the byte pairs used to search its blocks.

    If the threshold is so low that similar lines may share almost no n-grams, the result is empty
    and all lines are compared.
    """

    def min_trials(hit_rate: float, max_miss_rate: float) -> int:
        return next(
            (
                n
                for n in range(1, FINGERPRINT_BYTES // 4 + 1)
                if (1 - hit_rate) ** n <= max_miss_rate
            ),
            0,
        )

    match_ratio = _min_match_ratio(threshold)
    if not (num_pairs := min_trials(match_ratio**2, _CHANCE_OF_NO_PAIR)):
        return np.empty((0, 0, 2), np.int64)
    # Add one to what independent trials would need, since byte pairs overlap across leading bytes.
    num_leads = (
        min_trials(match_ratio * (1 - _CHANCE_OF_NO_PAIR), _CHANCE_OF_NO_BLOCK) + 1
    )
    sort_keys = generate_odd_multipliers(
        num_leads * (FINGERPRINT_BYTES - num_leads), seed=4
    ).reshape(num_leads, -1)
    return num_leads + np.argsort(sort_keys)[:, : 2 * num_pairs].reshape(
        num_leads, num_pairs, 2
    )


def find_candidate_buckets(
    lines: DataFrame,
    threshold: Fraction,
    load_texts: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the candidate buckets (`near`) of each `node` that has any.

    The input needs `line`, `node`, `size` and `fingerprint` columns. Lines share a bucket if they
    match on a leading byte and one of its byte pairs and have similar sizes and fingerprints,
    unless their text rules out a match. Large corpora also need an `outline` column; without it,
    every chance match is searched twice.

    `line` holds plain text, the output of `compress_lines`, or a reference if `load_texts` is
    given. That callback receives the unresolved rows and returns one row per `node`, with its text
    as `line`.
    """
    num_leads, key_width = (
        (count, 1) if (count := len(get_blocking_byte_pairs(threshold))) else (1, 0)
    )

    def assign_blocks(rows: DataFrame, lead_indices: range) -> DataFrame:
        block = _block_key(F.substring("fingerprint", F.col("lead") + 1, key_width))
        return rows.withColumn("lead", F.explode(F.lit(list(lead_indices)))).withColumn(
            "block", block
        )

    with working_tables(lines.sparkSession) as keep:
        lines = materialize(
            lines.select(*_get_comparison_columns(lines), "line").where("size > 0")
        )
        skewed_blocks = materialize(
            _find_skewed_blocks(assign_blocks(lines, range(num_leads)), threshold)
        )
        row_bytes = F.col("size") + FINGERPRINT_BYTES
        count, total_bytes = lines.agg(F.count("*"), F.sum(row_bytes)).first()
        leads_per_pass, results = (
            max(1, _SMALLEST_PASS_BYTES // (FINGERPRINT_BYTES * max(count, 1))),
            [],
        )
        for start in range(0, num_leads, leads_per_pass):
            block_rows = assign_blocks(
                lines, range(num_leads)[start : start + leads_per_pass]
            )
            results.append(
                _searched(
                    _split_skewed_blocks(block_rows, skewed_blocks, threshold),
                    threshold,
                )
            )
        fingerprint_matches = reduce(DataFrame.union, results)

        unresolved = fingerprint_matches.where("bucket IS NULL").groupBy("node")
        unresolved = materialize(unresolved.agg(F.collect_set("block").alias("blocks")))
        lines = materialize_iteration(
            lines, bloom_filter(lines, unresolved, "node").join(unresolved, "node")
        )
        shuffle_bytes = lines.agg(F.sum(row_bytes * F.size("blocks"))).first()[0] or 0
        if shuffle_bytes and load_texts:
            lines = materialize_iteration(
                lines, lines.drop("line").join(load_texts(lines), "node")
            )
        num_passes = math.ceil(
            2 * shuffle_bytes / max(total_bytes or 0, 2 * _SMALLEST_PASS_BYTES)
        )
        pass_dfs = (
            _assign_blocks_for_pass(lines, number, num_passes)
            for number in range(num_passes)
        )
        text_matches = [_searched(pass_df, threshold, "line") for pass_df in pass_dfs]

        results = reduce(
            DataFrame.union,
            text_matches,
            fingerprint_matches.where("bucket IS NOT NULL"),
        )
        return keep(
            results.groupBy("node").agg(
                F.sort_array(F.collect_set("bucket")).alias("near")
            )
        )


def _get_comparison_columns(lines: DataFrame) -> list[str]:
    return [
        name
        for name in lines.columns
        if name in ("node", "size", "fingerprint", "outline")
    ]


def _assign_blocks_for_pass(
    lines: DataFrame, number: int, num_passes: int
) -> DataFrame:
    blocks = F.filter("blocks", lambda block: block % num_passes == number)
    return lines.withColumn("block", F.explode(blocks))


def _searched(seats: DataFrame, threshold: Fraction, *text: str) -> DataFrame:
    """Repartition rows by `block`, with an optional `text` column, and bucket similar lines."""

    def bucket_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _split_blocks_into_buckets(batches, threshold)
        release_memory()

    seats = seats.select(*_get_comparison_columns(seats), "block", *text)
    seats = seats.repartition("block").sortWithinPartitions("block")
    return materialize(
        seats.mapInArrow(bucket_partition, "node binary, block bigint, bucket bigint")
    )


def _block_key(*cols: Column | str) -> Column:
    prefix = F.shiftleft(F.col("lead").cast("bigint"), _LEADING_BYTE_SHIFT)
    return prefix + F.shiftrightunsigned(
        F.xxhash64("lead", *cols), 64 - _LEADING_BYTE_SHIFT
    )


def _size_bands(threshold: Fraction) -> Column:
    """Return the log2 size bands that cover a line and any longer line it could match."""
    size_bounds = F.col("size"), F.col("size") / float(threshold) + 1
    return F.sequence(*(F.floor(F.log2(size)) for size in size_bounds))


def _find_skewed_blocks(seats: DataFrame, threshold: Fraction) -> DataFrame:
    """Return oversized blocks (at most 256 per leading byte) with each band's count of `slices`."""
    bands = seats.withColumn("band", F.explode(_size_bands(threshold))).groupBy(
        "block", "band"
    )
    bands = bands.agg(
        F.sum(F.greatest(F.col("size") / _CHARS_PER_ROW, F.lit(1))).alias("count")
    )
    band_slices = F.struct("band", F.ceil(2 * F.col("count") / _ROWS_PER_CELL))
    blocks = bands.groupBy("block").agg(
        F.sum("count").alias("seats"),
        F.map_from_entries(F.collect_list(band_slices)).alias("slices"),
    )
    return blocks.where(F.col("seats") > _ROWS_PER_CELL).drop("seats")


def _split_skewed_blocks(
    seats: DataFrame, skewed_blocks: DataFrame, threshold: Fraction
) -> DataFrame:
    """Salt skewed blocks by size band and pair of slices, without losing any candidate pair."""
    bands = F.when(F.col("slices").isNull(), F.lit([0])).otherwise(
        _size_bands(threshold)
    )
    num_slices = F.greatest(F.try_element_at("slices", "band"), F.lit(2))
    salt = F.pmod(F.xxhash64("node"), num_slices)
    offsets = F.when(num_slices == 2, F.lit([1])).otherwise(
        F.sequence(F.lit(1), num_slices - 1)
    )
    other_salt = F.pmod(salt + F.col("ahead"), num_slices)
    return (
        seats.join(F.broadcast(skewed_blocks), "block", "left")
        .withColumn("band", F.explode(bands))
        .withColumn("ahead", F.explode(offsets))
        .withColumn(
            "block",
            _block_key(
                "block", "band", F.least(salt, other_salt), F.greatest(salt, other_salt)
            ),
        )
    )


def _min_match_ratio(threshold: Fraction) -> float:
    intact_ratio = max(0.0, 1 - _NGRAM_SIZE * (1 - float(threshold)))
    return intact_ratio / (2 - intact_ratio)


def _min_matching_bytes(threshold: Fraction) -> int:
    ratio = _min_match_ratio(threshold)
    return max(
        0,
        math.ceil(
            FINGERPRINT_BYTES * ratio
            - _DEVIATIONS * math.sqrt(FINGERPRINT_BYTES * ratio * (1 - ratio))
        ),
    )


def _count_matching_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    packed_counts = np.einsum("...j->...", (left == right).view(np.uint64))
    return packed_counts * 0x0101010101010101 >> 56


def _count_sliding_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count matching bytes of `left` and `right[shift : shift + len(left)]`, one row per shift.

    Both inputs are first transposed by 8-byte word, so each step runs over long contiguous rows.
    """
    num_shifts = len(right) - len(left) + 1
    stride = 8 * left.shape[1]
    left, right = (
        np.ascontiguousarray(
            fingerprints.reshape(-1, FINGERPRINT_BYTES).view(np.uint64).T
        ).view(np.uint8)
        for fingerprints in (left, right)
    )
    is_equal = np.empty(left.shape, bool)
    counts = np.empty((num_shifts, left.shape[1]), np.uint8)
    for shift, shift_counts in enumerate(counts):
        np.equal(
            left,
            right[:, shift * stride : shift * stride + len(shift_counts)],
            out=is_equal,
        )
        np.add.reduce(is_equal.view(np.uint8), axis=0, out=shift_counts)
    return counts.view(np.uint64) * 0x0101010101010101 >> 56


def _hash_ngrams(lines: pa.Array) -> Ragged:
    """Hash each n-gram of the padded lines together with its zone and occurrence index."""
    chars = to_code_points(lines)
    pad = _NGRAM_SIZE - 1
    lengths = chars.lengths + pad
    padded = np.zeros(lengths.sum() + pad, np.uint64)
    padded[concat_ranges(np.cumsum(lengths) - chars.lengths, chars.lengths)] = (
        chars.values
    )
    factors = enumerate(generate_odd_multipliers(_NGRAM_SIZE, seed=3))
    hashes = mix64(
        sum(padded[i : len(padded) - pad + i] * factor for i, factor in factors)
    )

    # Jitter the zone boundaries per n-gram, so that no shift moves all n-grams across a boundary.
    zones = concat_ranges(-(lengths // 2), lengths).astype(np.float64)
    zones /= np.repeat(np.maximum(lengths / _ZONES, _NARROWEST_ZONE), lengths)
    zones += (hashes & 0xFFFF) / 2**16 + _ZONES
    row_prefixes = np.repeat(np.arange(len(lines), dtype=np.uint64) << 40, lengths)
    keys = np.sort(row_prefixes | (hashes >> 25) + zones.astype(np.uint64))
    run_starts = np.flatnonzero(Ragged.of_lengths(keys, lengths).changes())
    occurrences = concat_ranges(0, np.diff(run_starts, append=len(keys))).view(
        np.uint64
    )
    return Ragged.of_lengths(mix64(keys & (2**40 - 1) | occurrences << 40), lengths)


def _compute_minhash_bytes(ngrams: Ragged) -> np.ndarray:
    num_rounds = -(-_DRAWS_PER_LINE // ngrams.lengths)
    rows = np.repeat(np.arange(len(ngrams)), num_rounds)
    round_ids = concat_ranges(0, num_rounds).view(np.uint64)
    repeated = ngrams.take(rows)
    # Later rounds only fill the bins that earlier rounds left empty.
    round_prefixes = np.repeat(round_ids << 52, repeated.lengths)
    hashes = mix64(repeated.values + round_prefixes)
    bins = np.repeat(rows * FINGERPRINT_BYTES, repeated.lengths) + (
        (hashes >> 40) * FINGERPRINT_BYTES >> 24
    ).view(np.int64)
    min_hashes = np.full(len(ngrams) * FINGERPRINT_BYTES, 2**64 - 1, np.uint64)
    np.minimum.at(min_hashes, bins, hashes & (2**40 - 1) | round_prefixes)
    return min_hashes.astype(np.uint8).reshape(-1, FINGERPRINT_BYTES)


def _split_blocks_into_buckets(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Assign buckets to rows sorted by `block`. A block too large to buffer becomes one bucket."""
    buffered, oversized_block = [], None
    for batch in batches:
        is_same_block = (
            buffered
            and len(buffered[0])
            and buffered[0]["block"][0] == batch["block"][-1]
        )
        if is_same_block and sum(map(len, buffered)) + len(batch) <= _HELD_ROWS:
            buffered.append(batch)
            continue
        rows = pa.concat_batches([*buffered, batch])
        blocks = rows["block"].to_numpy()
        first_block_end = np.searchsorted(blocks, blocks[0], "right")
        if first_block_end > _HELD_ROWS or blocks[0] == oversized_block:
            oversized_block = blocks[0]
            yield rows.select(["node", "block"]).append_column("bucket", rows["block"])[
                :first_block_end
            ]
            rows = rows[first_block_end:]
            blocks = blocks[first_block_end:]
        if last_block_start := (
            np.searchsorted(blocks, blocks[-1]) if len(blocks) else 0
        ):
            yield _bucket_connected_components(rows[:last_block_start], threshold)
        buffered = [rows[last_block_start:]]
    if sum(map(len, buffered)):
        yield _bucket_connected_components(pa.concat_batches(buffered), threshold)


def _bucket_connected_components(
    rows: pa.RecordBatch, threshold: Fraction
) -> pa.RecordBatch:
    """Assign a bucket to each connected component in a block, skipping already connected pairs.

    Without a `line` column, the bucket is null for components that need a text comparison.
    """
    sizes = rows["size"].to_numpy()
    block_prefixes = np.unique(rows["block"].to_numpy(), return_inverse=True)[1] << 32
    max_sizes = sizes * threshold.denominator // max(threshold.numerator, 1)
    order = np.argsort(block_prefixes | sizes)
    upper_bounds = block_prefixes | np.minimum(max_sizes, 2**32 - 1)
    ends = np.searchsorted(
        (block_prefixes | sizes)[order], upper_bounds[order], "right"
    )
    fingerprints = utf8(rows["fingerprint"]).values.reshape(-1, FINGERPRINT_BYTES)[
        order
    ]

    def load_texts(line_ids: np.ndarray) -> pa.Array:
        return _decompress_lines(rows["line"].take(order[line_ids]))

    def filter_pairs(pairs: np.ndarray) -> np.ndarray:
        pairs = pairs[
            :, ~_compared_in_earlier_block(fingerprints, lead_indices, pairs, threshold)
        ]
        if not pairs.size or "outline" not in rows.column_names:
            return pairs
        line_ids, inverse = np.unique(order[pairs.ravel()], return_inverse=True)
        signatures = rows["outline"].take(line_ids)
        return pairs[
            :,
            passes_signature_filter(
                signatures, sizes[line_ids], *np.split(inverse, 2), threshold
            ),
        ]

    num_rows = len(rows)
    lead_indices = rows["block"].to_numpy()[order] >> _LEADING_BYTE_SHIFT
    components = _LineComponents(
        fingerprints,
        load_texts if "line" in rows.column_names else None,
        threshold,
        filter_pairs,
    )
    pair_values = _extract_byte_pair_values(fingerprints, lead_indices, threshold)
    batch_size = max(1, _HELD_SEATS // num_rows)
    for start in range(0, len(pair_values), batch_size):
        components.search(
            *_build_candidate_ranges(pair_values[start : start + batch_size], ends)
        )
    components.settle()
    roots = components.roots

    # Use the smallest node as the ID, so a component gets the same bucket in every block.
    bucket_ids = np.full(num_rows, 2**63 - 1)
    nodes = utf8(rows["node"]).values.reshape(num_rows, -1)[order].view(np.int64)
    np.minimum.at(bucket_ids, roots, nodes[:, 0])
    is_unresolved = np.isin(roots, roots[components.needs_text])
    linked = np.flatnonzero(is_unresolved | (np.bincount(roots)[roots] > 1))
    buckets = pa.array(bucket_ids[roots[linked]], mask=is_unresolved[linked])
    return (
        rows.select(["node", "block"])
        .take(order[linked])
        .append_column("bucket", buckets)
    )


def _compared_in_earlier_block(
    fingerprints: np.ndarray,
    lead_indices: np.ndarray,
    pairs: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Flag pairs that are also compared, and so resolved, in an earlier leading byte's block."""
    byte_pairs = get_blocking_byte_pairs(threshold)
    is_compared = np.zeros(pairs.shape[1], bool)
    all_leads = np.arange(len(byte_pairs))[:, None]
    for start in range(0, len(is_compared), _HELD_PAIRS):
        left, right = pairs[:, start : start + _HELD_PAIRS]
        is_equal = np.ascontiguousarray((fingerprints[left] == fingerprints[right]).T)
        is_candidate = is_equal[: len(byte_pairs)] & is_equal[byte_pairs].all(
            axis=2
        ).any(axis=1)
        is_compared[start : start + _HELD_PAIRS] = (
            is_candidate & (all_leads < lead_indices[left])
        ).any(axis=0)
    return is_compared


def _extract_byte_pair_values(
    fingerprints: np.ndarray, lead_indices: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a (byte pair, line) matrix of values. Lines must be sorted by `lead_indices`."""
    byte_pairs = get_blocking_byte_pairs(threshold)
    if not len(byte_pairs):
        return np.zeros((1, len(fingerprints)), np.uint16)
    unique_leads, starts = np.unique(lead_indices, return_index=True)
    groups = zip(np.split(fingerprints, starts[1:]), byte_pairs[unique_leads])
    return (
        np.vstack([group.take(indices.ravel(), axis=1) for group, indices in groups])
        .view(np.uint16)
        .T
    )


def _build_candidate_ranges(
    pair_values: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort lines by byte-pair value and return each position's line and candidate range end.

    The candidates of line `i` lie between `i` and `ends[i]`. Lines in no candidate pair are omitted.
    """
    keys = pair_values.astype(np.int64, order="C")
    keys += np.arange(len(pair_values))[:, None] << 16
    keys <<= 32
    keys += np.arange(len(ends))
    keys.sort()
    keys = keys.ravel()
    spans = ends - np.arange(len(ends))
    next_in_range = np.diff(keys) < spans[keys[:-1] & 0xFFFFFFFF]
    keys = keys[
        np.flatnonzero(
            np.append(next_in_range, False) | np.append(False, next_in_range)
        )
    ]
    line_ids = keys & 0xFFFFFFFF
    return line_ids, np.searchsorted(keys, keys + spans[line_ids])


class _LineComponents:
    """Tracks connected components of similar lines in `roots`. Longer candidates come later.

    Ambiguous pairs are only considered if they pass `filter_pairs`. Without `load_texts`, they
    stay unconnected and both lines are flagged in `needs_text`.
    """

    def __init__(
        self,
        fingerprints: np.ndarray,
        load_texts: Callable[[np.ndarray], pa.Array] | None,
        threshold: Fraction,
        filter_pairs: Callable[[np.ndarray], np.ndarray] = lambda pairs: pairs,
    ):
        self.roots = np.arange(len(fingerprints))
        self.needs_text = np.zeros(len(fingerprints), bool)
        self._prints = fingerprints
        self._texts_of = load_texts
        self._threshold = threshold
        self._fewest = _min_matching_bytes(threshold)
        self._narrow = filter_pairs
        self._doubtful, self._held = [], 0

    def search(self, line_ids: np.ndarray, ends: np.ndarray) -> None:
        """Compare the line at each position with the following lines up to its range end."""
        positions = np.flatnonzero(ends > np.arange(len(line_ids)) + 1)
        self._compare_neighbours(line_ids, positions)
        # Runs of near-duplicates are now connected, so comparisons within a run can be skipped.
        run_ends = self._run_ends(line_ids)
        positions = positions[
            ends[positions] > np.maximum(run_ends[positions], positions + 2)
        ]
        in_long_run = run_ends[positions] - positions > _TILE_DEPTHS[-1]
        self._search_tiles(line_ids, positions[~in_long_run], ends)
        self._search_strips(line_ids, positions[in_long_run], ends)

    def settle(self) -> None:
        """Flush the buffered ambiguous pairs, connecting those that pass the text check."""
        if not self._held:
            return
        pairs = np.array(
            np.divmod(np.unique(np.concatenate(self._doubtful)), len(self.roots))
        )
        pairs = self._narrow(pairs[:, self.roots[pairs[0]] != self.roots[pairs[1]]])
        self._doubtful, self._held = [], 0
        if not self._texts_of:
            self.needs_text[pairs] = True
        elif pairs.size:
            line_ids, inverse = np.unique(pairs.ravel(), return_inverse=True)
            is_candidate = may_be_similar(
                self._texts_of(line_ids), *np.split(inverse, 2), self._threshold
            )
            self._connect(*pairs[:, is_candidate])

    def _run_ends(self, line_ids: np.ndarray) -> np.ndarray:
        boundaries = np.append(
            np.flatnonzero(np.diff(self.roots[line_ids])) + 1, len(line_ids)
        )
        return np.repeat(boundaries, np.diff(boundaries, prepend=0))

    def _compare_neighbours(self, line_ids: np.ndarray, seats: np.ndarray) -> None:
        match_counts = np.zeros(len(line_ids), np.uint8)
        for start in range(0, len(line_ids), _HELD_PAIRS):
            fingerprints = self._prints.take(
                line_ids[start : start + _HELD_PAIRS + 1], 0
            )
            match_counts[start : start + len(fingerprints) - 1] = _count_matching_bytes(
                fingerprints[:-1], fingerprints[1:]
            )
        hits = seats[match_counts[seats] >= self._fewest]
        self._note(line_ids[hits], line_ids[hits + 1], match_counts[hits])

    def _search_tiles(
        self, line_ids: np.ndarray, seats: np.ndarray, ends: np.ndarray
    ) -> None:
        """Compare the strips covering the positions in `seats` with non-adjacent candidates."""
        depths = np.zeros(-(-len(line_ids) // _STRIP_SEATS) * _STRIP_SEATS, np.int64)
        depths[seats] = ends[seats] - seats - 2
        depths = depths.reshape(-1, _STRIP_SEATS).max(axis=1)
        max_depth = _TILE_DEPTHS[-1]
        tile_counts = -(-depths // max_depth)
        tile_starts = np.repeat(np.arange(len(depths)) * _STRIP_SEATS, tile_counts)
        depth_offsets = concat_ranges(0, tile_counts) * max_depth
        depth_indices = np.searchsorted(
            _TILE_DEPTHS[:-1], np.repeat(depths, tile_counts) - depth_offsets
        )
        for depth_index, depth in enumerate(_TILE_DEPTHS):
            tiles = np.flatnonzero(depth_indices == depth_index)
            batch_size = _CACHED_SEATS // _STRIP_SEATS
            offsets = np.arange(_STRIP_SEATS + depth - 1)[:, None]
            for start in range(0, len(tiles), batch_size):
                batch = tiles[start : start + batch_size]
                left = tile_starts[batch] + offsets[:_STRIP_SEATS]
                right = tile_starts[batch] + depth_offsets[batch] + 2 + offsets
                fingerprints = (
                    self._prints.take(line_ids.take(idx, mode="clip"), 0)
                    for idx in (left, right)
                )
                match_counts = _count_sliding_matches(*fingerprints).ravel()
                if len(hits := np.flatnonzero(match_counts >= self._fewest)):
                    shift, idx = np.divmod(hits, left.size)
                    left, right = left.take(idx), right.take(idx + shift * len(batch))
                    if (in_range := right < ends.take(left, mode="clip")).any():
                        self._note(
                            line_ids[left[in_range]],
                            line_ids[right[in_range]],
                            match_counts[hits[in_range]],
                        )

    def _search_strips(
        self, line_ids: np.ndarray, seats: np.ndarray, ends: np.ndarray
    ) -> None:
        """Compare a component's positions, strip by strip, with candidates outside the component."""
        lengths = np.unique(seats // _STRIP_SEATS, return_counts=True)[1]
        roots = self.roots[line_ids]
        for strip in Ragged.of_lengths(seats, lengths):
            first = strip[0]
            end = ends[strip[-1]]
            strip_fingerprints = self._prints[line_ids[strip], None]
            is_mixed = (roots[strip] != roots[first]).any()
            candidates = first + np.flatnonzero(
                (roots[first:end] != roots[first]) | is_mixed
            )
            for start in range(0, len(candidates), _HELD_PAIRS):
                batch = candidates[start : start + _HELD_PAIRS]
                match_counts = _count_matching_bytes(
                    strip_fingerprints, self._prints.take(line_ids[batch], 0)
                ).ravel()
                if len(hits := np.flatnonzero(match_counts >= self._fewest)):
                    left = strip[hits // len(batch)]
                    right = batch[hits % len(batch)]
                    if (in_range := (left < right) & (right < ends[left])).any():
                        self._note(
                            line_ids[left[in_range]],
                            line_ids[right[in_range]],
                            match_counts[hits[in_range]],
                        )

    def _note(
        self, shorter: np.ndarray, longer: np.ndarray, match_counts: np.ndarray
    ) -> None:
        is_disjoint = self.roots[shorter] != self.roots[longer]
        is_confident = match_counts >= _HIGH_CONFIDENCE_MATCHES
        self._connect(
            shorter[is_disjoint & is_confident], longer[is_disjoint & is_confident]
        )
        if len(
            ambiguous_pairs := (longer * len(self.roots) + shorter)[
                is_disjoint & ~is_confident
            ]
        ):
            self._doubtful.append(ambiguous_pairs)
            self._held += len(ambiguous_pairs)
        if self._held > _HELD_SEATS:
            self.settle()

    def _connect(self, left: np.ndarray, right: np.ndarray) -> None:
        if len(left):
            roots = self.roots
            self.roots = local_connected_components(
                len(roots), roots[left], roots[right]
            )[roots]

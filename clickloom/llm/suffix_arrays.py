"""Suffix array construction by induced sorting, and longest common prefix (LCP) computation.

Implements SA-IS (Nong, Zhang and Chan 2009) and the permuted LCP array of Kärkkäinen, Manzini and Puglisi (2009).
"""

from __future__ import annotations

import numpy as np

from clickloom.llm import arrays

_PENDING = -1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic suffix order. ``symbols`` must be small non-negative integers."""
    text = np.zeros(len(symbols) + 1, np.int32)
    text[:-1] = symbols
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def compute_permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the suffix array, indexed by byte position in ``data``.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position. Only the
    remaining, irreducible values are computed by direct comparison, eight bytes at a time.
    """
    size = len(data)
    positions = np.arange(size, dtype=np.int32)
    prev_suffix = np.full(size, size, np.int32)
    prev_suffix[suffixes[1:]] = suffixes[:-1]
    is_irreducible = (
        (data[prev_suffix - 1] != np.roll(data, 1))
        | (prev_suffix == 0)
        | (prev_suffix == size)
        | (positions == 0)
    )

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(size + 1, "<u8", padded, strides=(1,))
    match_ends = np.zeros(size, np.int32)
    starts = cursors = positions[is_irreducible]
    prev_cursors = prev_suffix[starts]
    while len(starts):
        diff_bits = uint64_windows[cursors] ^ uint64_windows[prev_cursors]
        n_matched = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        n_matched = np.minimum(n_matched, size - np.maximum(cursors, prev_cursors))
        match_ends[starts] = cursors + n_matched
        active = np.flatnonzero(n_matched == 8)
        starts = starts[active]
        cursors = cursors[active] + 8
        prev_cursors = prev_cursors[active] + 8
    return np.maximum.accumulate(match_ends) - positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Run SA-IS on ``text``, which must end with a unique 0 sentinel."""
    bucket_sizes = np.bincount(text)
    if bucket_sizes.max() == 1:
        suffixes = np.empty(len(text), np.int32)
        suffixes[arrays.lengths_to_offsets(bucket_sizes)[text]] = np.arange(len(text))
        return suffixes

    is_s_type = _classify_suffixes(text)
    lms_positions = (np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1).astype(
        np.int32
    )
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    lms_order = lms_indices[
        _induced_sort(
            text,
            is_s_type,
            bucket_sizes,
            lms_positions[_stable_argsort(text[lms_positions])],
        )
    ]
    lms_ranks = _rank_lms_substrings(text, lms_positions, lms_order[lms_order >= 0])
    del lms_indices, lms_order
    return _induced_sort(
        text, is_s_type, bucket_sizes, lms_positions[_sort_suffixes(lms_ranks)]
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, those smaller than the next suffix.

    All positions in a run of equal symbols share the type of the run's last position.
    """
    run_offsets = arrays.run_offsets(text)
    symbols = text[run_offsets[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(run_offsets))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, given their sorted ``order``."""
    starts = lms_positions[order]
    lengths = np.append(np.diff(lms_positions), 0)[order] + 1
    is_duplicate = np.append(False, lengths[1:] == lengths[:-1])
    candidates = np.flatnonzero(is_duplicate)
    offset = 0
    while len(candidates):
        is_match = (
            text[starts[candidates] + offset] == text[starts[candidates - 1] + offset]
        )
        is_duplicate[candidates] = is_match
        offset += 1
        candidates = candidates[is_match & (lengths[candidates] > offset)]
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(~is_duplicate) - 1
    return ranks


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    bucket_sizes: np.ndarray,
    sorted_lms: np.ndarray,
) -> np.ndarray:
    """Place the sorted LMS suffixes at their bucket tails, then induce the L-type and, from those, the S-type suffixes."""
    size = len(text)
    bucket_offsets = arrays.lengths_to_offsets(bucket_sizes)
    s_type_counts = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.column_stack(
        [bucket_sizes - s_type_counts, s_type_counts]
    ).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)

    # Fill unused slots with suffix 0, which has no predecessor to induce.
    suffixes = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    lms_counts = np.bincount(text[sorted_lms], minlength=len(bucket_sizes))
    suffixes[arrays.concat_ranges(bucket_offsets[1:] - lms_counts, lms_counts)] = (
        sorted_lms
    )

    predecessor_buckets = np.full(
        size, -1, np.int16 if len(bucket_sizes) < 1 << 15 else np.int32
    )
    predecessor_buckets[1:] = np.where(is_s_type, -1, text)[:-1]
    _scan(suffixes, predecessor_buckets, bucket_offsets[:-1].copy())

    suffixes[is_s_slot] = _PENDING
    suffixes[0] = size - 1
    predecessor_buckets[1:] = np.where(is_s_type, text, -1)[:-1]
    _scan(suffixes[::-1], predecessor_buckets, size - bucket_offsets[1:])
    return suffixes


def _scan(
    suffixes: np.ndarray, predecessor_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Append each suffix's predecessor to its bucket in place, skipping those where ``predecessor_buckets`` is -1.

    All entries before the first pending slot are final, so they are processed as one vectorized chunk.
    """
    start, chunk_size = 0, 64
    while start < len(suffixes):
        chunk = suffixes[start : start + chunk_size]
        first_pending = chunk.argmin()
        if chunk[first_pending] == _PENDING:
            chunk = chunk[:first_pending]
        start = start + len(chunk)
        chunk_size = max(chunk_size // 2, 2 * len(chunk) + 64)

        buckets = predecessor_buckets[chunk]
        active = (buckets >= 0).nonzero()[0]
        active = active[_stable_argsort(buckets[active])]
        buckets = buckets[active]
        run_offsets = arrays.run_offsets(buckets)
        distinct_buckets = buckets[run_offsets[:-1]]
        counts = run_offsets[1:] - run_offsets[:-1]
        suffixes[
            (heads[distinct_buckets] - run_offsets[:-1]).repeat(counts)
            + np.arange(len(buckets))
        ] = (chunk[active] - 1)
        heads[distinct_buckets] += counts


def _stable_argsort(buckets: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``buckets``.

    NumPy's radix sort only covers integers up to 16 bits, so wider values are sorted as packed (bucket, index) keys.
    """
    if buckets.itemsize == 2:
        return buckets.argsort(kind="stable")
    return (
        np.sort(buckets.astype(np.int64) << 32 | np.arange(len(buckets))) & 0xFFFFFFFF
    )

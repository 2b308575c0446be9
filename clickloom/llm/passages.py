"""Remove passages that also occur in an earlier document, using suffix arrays over shards of the corpus.

This follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). A large corpus doesn't fit
in one suffix array, so it is partitioned such that identical substrings land in the same shard:

1. A *window* is a substring of the minimum length. Its *anchor* is the smallest hash of its half-length substrings
   (a minimizer), so identical windows have the same anchor. Consecutive windows with the same anchor form a *fragment*.
2. Anchors are counted across the corpus. A fragment whose anchor occurs once cannot match and is not shuffled.
3. The rest are partitioned by anchor. To limit skew, windows with a hot anchor are partitioned by their own hash.
4. Each shard's suffix array puts identical windows next to each other, which gives each window's earliest document.
5. The runs of duplicate windows are shuffled back and removed from their documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from clickloom.llm import arrays
from clickloom.llm.blocks import (
    BLOCK_BYTES,
    NO_ID,
    Block,
    DocumentBlocks,
    Totals,
    pack_by_destination,
)
from clickloom.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array

_MAX_WINDOWS_PER_FRAGMENT = 64
_HASH_BATCH_SIZE = 1 << 15
_COPY_BATCH_SIZE = 1 << 17
_ARRAY_BYTES = 1 << 20
_SEPARATOR = 0xFF
_NO_DUPLICATE = -1
_RUNS_SCHEMA = "starts array<int>, windows array<smallint>, twins array<int>"
_FRAGMENTS_SCHEMA = f"shard long, {_RUNS_SCHEMA}, doc_ids array<long>, routes array<smallint>, contents array<binary>, block long"
_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Matches are found in the original input and never cross documents; repeats within one document are retained. The
    result replaces ``text`` with ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (start, end) and the
    ``kept`` bytes. Other columns are passed through, unless they have one of these names.

    A null text is treated as empty. Rows with the same id and text count once, rows that share only an id are not
    deduplicated against each other, and null ids sort last. Empty input gives empty output.

    Args:
        whole_characters: Also drop partial characters at span boundaries, so that ``kept`` is valid UTF-8.
        block_bytes: Bytes of text that a task holds at once. A task needs about 50 times as much memory.
    """
    if min_bytes < 1:
        raise ValueError("a passage must have at least one byte")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    prepared = documents.drop(*result_schema.names).select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        F.struct("*").dropFields("text").alias("row"),
    )
    blocks = DocumentBlocks.of(prepared, block_bytes)
    route = partial(
        _route_fragments,
        width=min_bytes,
        shards=blocks.count,
        frequent=block_bytes // (2 * min_bytes),
    )
    fragments = blocks.map_with_totals(
        lambda block: _split_into_fragments(block.texts, min_bytes).anchors,
        route,
        _FRAGMENTS_SCHEMA,
    )
    runs = fragments.groupBy("shard").applyInArrow(
        lambda lists: _match_shard(lists, min_bytes), f"block long, {_RUNS_SCHEMA}"
    )
    deduplicate = partial(
        _deduplicate_block, width=min_bytes, whole_characters=whole_characters
    )
    cleaned = blocks.map_with(
        runs, deduplicate, StructType([*result_schema, prepared.schema["row"]])
    )
    return cleaned.select("row.*", *result_schema.names)


class _Fragments(NamedTuple):
    """Parallel arrays of each fragment's byte offset in its block, window count and anchor."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def where(self, mask: np.ndarray) -> _Fragments:
        return _Fragments(*(column[mask] for column in self))

    def divided(self, max_windows: int) -> Iterator[_Fragments]:
        """Split into fragments of at most ``max_windows`` windows, and yield them in bounded batches."""
        split_offsets = arrays.lengths_to_offsets(-(-self.windows // max_windows))
        for batch_start in range(0, split_offsets[-1], _COPY_BATCH_SIZE):
            split_idx = np.arange(
                batch_start, min(batch_start + _COPY_BATCH_SIZE, split_offsets[-1])
            )
            parent_idx = np.searchsorted(split_offsets, split_idx, "right") - 1
            window_offsets = (split_idx - split_offsets[parent_idx]) * max_windows
            n_windows = np.minimum(
                self.windows[parent_idx] - window_offsets, max_windows
            )
            yield _Fragments(
                self.starts[parent_idx] + window_offsets,
                n_windows,
                self.anchors[parent_idx],
            )


def _split_into_fragments(texts: pa.Array, width: int) -> _Fragments:
    data, offsets = arrays.from_binary(texts)
    total_windows = max(len(data) - width + 1, 0)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = True
    anchors = [np.empty(0, np.uint64)]
    previous_hash = np.uint64(0)
    for batch_start in range(0, total_windows, _HASH_BATCH_SIZE):
        hashes = _rolling_reduce(
            data[batch_start : batch_start + _HASH_BATCH_SIZE + width - 1].astype(
                np.uint64
            ),
            width // 2 + 1,
            _hash_pair,
        )
        min_hashes = _rolling_reduce(
            hashes * np.uint64(0x9E3779B97F4A7C15), width - width // 2, np.minimum
        )
        is_start_view = is_start[batch_start : batch_start + len(min_hashes)]
        is_start_view |= min_hashes != np.append(previous_hash, min_hashes[:-1])
        anchors.append(min_hashes[is_start_view])
        previous_hash = min_hashes[-1]

    starts = np.flatnonzero(is_start[:total_windows])
    last_window_starts = np.repeat(
        offsets[1:] - width, np.diff(np.searchsorted(starts, offsets))
    )
    n_windows = (
        np.minimum(np.append(starts[1:], total_windows), last_window_starts + 1)
        - starts
    )
    in_bounds = n_windows > 0
    return _Fragments(
        starts[in_bounds],
        n_windows[in_bounds],
        arrays.mix64(np.concatenate(anchors)[in_bounds]),
    )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered range on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _route_fragments(
    block: Block, totals_of: Totals, width: int, shards: int, frequent: int
) -> pa.Table:
    """Assign a shard to each of a block's fragments whose anchor occurs more than once.

    Among identical fragments, only one canonical copy is shuffled with its content. Copies in later documents are
    known duplicates, while copies in the same document reference it through ``twins`` and inherit its match result.
    """
    data, offsets = arrays.from_binary(block.texts)

    def build_fragment_table(fragments: _Fragments) -> pa.Table:
        contents = _extract_substrings(
            data, fragments.starts, fragments.windows + width - 1
        )
        doc_ids = block.first_ids[
            np.searchsorted(offsets, fragments.starts, "right") - 1
        ]
        codes, distinct = arrays.factorize(contents)
        is_earliest = arrays.group_min(codes, doc_ids, len(distinct))[codes] == doc_ids
        canonical_starts = arrays.group_min(
            codes[is_earliest], fragments.starts[is_earliest], len(distinct)
        )[codes]
        is_canonical = canonical_starts == fragments.starts
        return pa.table(
            {
                "shard": np.where(
                    is_canonical, fragments.anchors % shards, block.number
                ).astype(np.int64),
                "starts": fragments.starts.astype(np.int32),
                "windows": fragments.windows.astype(np.int16),
                "twins": np.where(
                    is_earliest & ~is_canonical, canonical_starts, _NO_DUPLICATE
                ).astype(np.int32),
                "doc_ids": doc_ids,
                "routes": (fragments.anchors >> 49).astype(np.int16),
                "contents": pc.if_else(is_canonical, contents, None),
            }
        )

    all_fragments = _split_into_fragments(block.texts, width)
    tables = []
    for candidates in all_fragments.where(totals_of(all_fragments.anchors) > 1).divided(
        _MAX_WINDOWS_PER_FRAGMENT
    ):
        table = build_fragment_table(candidates)
        is_hot = (totals_of(candidates.anchors) > frequent) & table[
            "contents"
        ].is_valid().to_numpy()
        tables.append(table.filter(~is_hot))
        for hot_windows in candidates.where(is_hot).divided(1):
            substrings = _extract_substrings(
                data, hot_windows.starts, hot_windows.windows + width - 1
            ).to_pylist()
            tables.append(
                build_fragment_table(
                    hot_windows._replace(
                        anchors=np.fromiter(map(xxh3_64_intdigest, substrings), "u8")
                    )
                )
            )
    if not tables:
        return pa.table({})
    table = pa.concat_tables(tables)
    columns = {
        name: arrays.to_contiguous_array(table[name]) for name in table.column_names
    }
    packed = pack_by_destination("shard", columns.pop("shard").to_numpy(), columns)
    return packed.append_column("block", pa.repeat(block.number, len(packed)))


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    max_length = int(lengths.max(initial=1))
    slices = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, max_length)), max_length
    )[starts]
    return arrays.to_binary(
        slices[np.arange(max_length) < lengths[:, None]],
        arrays.lengths_to_offsets(lengths),
    )


def _match_shard(lists: pa.Table, width: int) -> pa.Table:
    """Return runs of windows that also occur in an earlier document, plus fragments without content, grouped by block."""
    starts, n_windows, canonical_starts, doc_ids, routing_keys = (
        arrays.from_lists(lists[name])[0]
        for name in ("starts", "windows", "twins", "doc_ids", "routes")
    )
    block_ids = lists["block"].to_numpy()[
        arrays.parent_indices(arrays.from_lists(lists["starts"])[1])
    ]
    contents = arrays.to_contiguous_array(lists["contents"]).flatten()
    is_copy = contents.is_null().to_numpy(zero_copy_only=False)

    matches = [
        (np.flatnonzero(is_copy), np.zeros(is_copy.sum(), np.int64), n_windows[is_copy])
    ]
    n_buckets = contents.nbytes // _ARRAY_BYTES + 1
    for bucket in range(n_buckets):
        if len(
            bucket_rows := np.flatnonzero(
                (routing_keys % n_buckets == bucket) & ~is_copy
            )
        ):
            fragment_idx, run_starts, run_ends = _find_repeated_runs(
                contents.take(bucket_rows), doc_ids[bucket_rows], width
            )
            matches.append((bucket_rows[fragment_idx], run_starts, run_ends))
    fragment_idx, run_starts, run_ends = map(np.concatenate, zip(*matches, strict=True))
    runs = {
        "starts": (starts[fragment_idx] + run_starts).astype(np.int32),
        "windows": (run_ends - run_starts).astype(np.int16),
    }
    return pack_by_destination(
        "block",
        block_ids[fragment_idx],
        runs | {"twins": canonical_starts[fragment_idx]},
    )


def _find_repeated_runs(
    contents: pa.Array, doc_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fragment index, start and end of each run of windows that also occur under a smaller document id."""
    codes, distinct = arrays.factorize(contents)
    data, offsets = arrays.from_binary(distinct)
    n_windows = np.diff(offsets) - width + 1
    data = np.insert(data, offsets[1:], _SEPARATOR)
    starts = offsets[:-1] + np.arange(len(distinct))
    min_doc_ids = np.full(len(data), NO_ID)
    min_doc_ids[arrays.concat_ranges(starts, n_windows)] = np.repeat(
        arrays.group_min(codes, doc_ids, len(distinct)), n_windows
    )

    suffix_array = build_suffix_array(data)
    interval_starts = np.flatnonzero(
        compute_permuted_lcp(data, suffix_array)[suffix_array] < width
    )
    interval_min_ids = np.minimum.reduceat(min_doc_ids[suffix_array], interval_starts)
    min_doc_ids[suffix_array] = np.repeat(
        interval_min_ids, np.diff(interval_starts, append=len(data))
    )

    # Add a False sentinel after each fragment's windows so that no run extends into the next fragment.
    padded_offsets = arrays.lengths_to_offsets(n_windows[codes] + 1)
    is_duplicate = min_doc_ids[
        arrays.concat_ranges(starts[codes], n_windows[codes] + 1)
    ] < np.repeat(doc_ids, n_windows[codes] + 1)
    is_duplicate[padded_offsets[1:] - 1] = False
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    fragment_idx = np.searchsorted(padded_offsets, run_starts, "right") - 1
    return (
        fragment_idx,
        run_starts - padded_offsets[fragment_idx],
        run_ends - padded_offsets[fragment_idx],
    )


def _deduplicate_block(
    block: Block, lists: pa.Table, width: int, whole_characters: bool
) -> pa.Table:
    """Remove the matched windows from the first copy of each text, and all windows from later copies."""
    data, offsets = arrays.from_binary(block.texts)
    spans = _runs_to_spans(lists, offsets, width)
    sizes = np.diff(offsets)
    eligible = np.flatnonzero(sizes >= width)
    variants = [
        _merge_and_remove_spans(data, offsets, *spans),
        _merge_and_remove_spans(
            data, offsets, eligible, np.zeros_like(eligible), sizes[eligible]
        ),
    ]
    is_later_copy = (
        block.rows["doc_id"].fill_null(NO_ID).to_numpy()
        > block.first_ids[block.text_numbers]
    )
    cleaned = pa.concat_tables(variants).take(
        block.text_numbers + is_later_copy * len(sizes)
    )
    if whole_characters:
        valid_utf8 = [
            text.decode(errors="ignore").encode()
            for text in cleaned["kept"].to_pylist()
        ]
        cleaned = cleaned.drop_columns("kept").append_column(
            "kept", pa.array(valid_utf8, pa.binary())
        )
    return cleaned.append_column("row", block.rows["row"])


def _runs_to_spans(
    lists: pa.Table, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert each maximal run of duplicate windows to a byte span: text index, start and end."""
    starts, n_windows, canonical_starts = (
        arrays.from_lists(lists[name])[0] for name in ("starts", "windows", "twins")
    )
    is_duplicate = np.zeros(offsets[-1], bool)
    is_reference = canonical_starts != _NO_DUPLICATE
    is_duplicate[
        arrays.concat_ranges(starts[~is_reference], n_windows[~is_reference])
    ] = True
    # Resolve single-window references first: a canonical fragment that was split into windows may itself contain some.
    for mask in (is_reference & (n_windows == 1), is_reference):
        canonical_flags = is_duplicate[
            arrays.concat_ranges(canonical_starts[mask], n_windows[mask])
        ]
        is_duplicate[arrays.concat_ranges(starts[mask], n_windows[mask])] = (
            canonical_flags
        )

    boundaries = np.union1d(arrays.run_offsets(is_duplicate), offsets)
    run_starts = boundaries[:-1][is_duplicate[boundaries[:-1]]]
    run_ends = boundaries[1:][is_duplicate[boundaries[:-1]]]
    text_idx = np.searchsorted(offsets, run_starts, "right") - 1
    return (
        text_idx,
        run_starts - offsets[text_idx],
        run_ends - offsets[text_idx] + width - 1,
    )


def _merge_and_remove_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    text_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Table:
    """Merge overlapping or adjacent spans within each text, then remove them."""
    starts = np.sort(text_idx << 32 | starts)
    ends = np.sort(text_idx << 32 | ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    (text_idx, starts), ends = (
        np.divmod(starts[is_gap[:-1]], 1 << 32),
        ends[is_gap[1:]] & 0xFFFFFFFF,
    )

    span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    n_removed = arrays.row_sums(ends - starts, span_offsets)
    boundaries = (offsets[text_idx] + np.stack([starts, ends])).T.ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    return pa.table(
        {
            "n_bytes": np.diff(offsets),
            "n_removed": n_removed,
            "spans": arrays.to_lists(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                span_offsets,
            ),
            "kept": arrays.to_binary(
                data[keep_mask], offsets - arrays.lengths_to_offsets(n_removed)
            ),
        }
    )

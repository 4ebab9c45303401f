"""Deduplicate long substrings across documents using longest previous factor (LPF) arrays.

A single suffix array would be many times the size of the corpus. Two suffixes can only match for
``min_bytes`` if they start with the same window of that many bytes, and equal windows have the same
*anchor* (minimizer): the minimum hash of the short substrings they contain. Suffixes are therefore
sharded by anchor, and each shard builds its own arrays. No match is missed, and matches are
determined by comparing bytes, not hashes.

1. Adjacent windows usually share an anchor and are shuffled together as one *segment* of text.
2. Anchors are counted across the corpus. A segment with a unique anchor cannot match and is not
   shuffled. A segment with a hot anchor is split into windows, which are sharded by content.
3. Each block or relay deduplicates segments before sending, so common passages cause no shard skew.
4. Each shard responds with a flag per window indicating whether its LPF reaches ``min_bytes``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    sliding_uint64,
    flatten_binary,
    ranges,
    run_offsets,
    splitmix64,
    segment_sums,
)
from tillhouse.llm.blocks import (
    Exchange,
    materialize_responses,
    count_blocks_and_shards,
    aggregate_corpus_counts,
    build_count_requests,
    deserialize_block,
    decode_response_counts,
    assign_shards,
    materialize_blocks,
)
from tillhouse.llm.corpus import texts
from tillhouse.llm.suffix_arrays import longest_previous_factors, suffix_array
from tillhouse.llm.words import ODD_MULTIPLIER
from tillhouse.operators.joins import union_all

_BLOCK_BYTES = 1 << 20
_WINDOW_BATCH_SIZE = 1 << 15


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 2 << 20,
    hot_anchor: int = 10_000,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, with null treated as empty. Matches are found in the original
    input and never span document boundaries. Repeats within the first document containing a
    substring are kept, as are texts shorter than ``min_bytes``. ``shard_bytes`` and ``hot_anchor``
    only affect partitioning.

    Returns per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed
    ranges as zero-based ``start`` and exclusive ``end``) and ``kept``, the remaining bytes. A span
    can end inside a multibyte character, so ``kept`` is binary.

    Rows are deduplicated by ``doc_id``, keeping the maximum text. Rows with a null ``doc_id`` and
    extra columns of any name are ignored. Empty input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    blocks = materialize_blocks(texts(docs), min(_BLOCK_BYTES, shard_bytes))
    n_blocks, n_shards = count_blocks_and_shards(blocks, shard_bytes)

    def build_match_requests(block: pa.Table, counts: pa.Table) -> pa.Table:
        segments = _select_shared_segments(
            deserialize_block(block["rows"][0]), counts, min_bytes, n_shards, hot_anchor
        )
        return segments.requests(block["block"][0].as_py())

    def deduplicate_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        rows = deserialize_block(block["rows"][0])
        is_count = pc.is_null(responses["repeated"])
        segments = _select_shared_segments(
            rows, responses.filter(is_count), min_bytes, n_shards, hot_anchor
        )
        is_duplicate = segments.verdicts(responses.filter(pc.invert(is_count)))
        return _remove_duplicate_windows(
            rows, ranges(segments.starts, segments.windows)[is_duplicate], min_bytes
        )

    anchor_counts = _count_anchors(blocks, min_bytes, n_blocks, n_shards)
    requests = (
        blocks.groupBy("block")
        .cogroup(anchor_counts.groupBy("block"))
        .applyInArrow(
            build_match_requests,
            "block long, shard long, data binary, windows binary, doc_ids binary",
        )
    )
    responses = union_all(
        [
            anchor_counts,
            materialize_responses(requests, n_blocks, _build_match_exchange(min_bytes)),
        ]
    )
    schema = (
        "doc_id long, n_bytes long, n_removed long, "
        "spans array<struct<start: long, end: long>>, kept binary"
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(deduplicate_block, schema)
    )


def _find_anchor_segments(
    rows: pa.RecordBatch, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the start, window count, anchor and row index of each run of same-anchor windows."""
    data, bounds = flatten_binary(rows["text"])
    uint64_view = sliding_uint64(np.concatenate([data, np.zeros(min_bytes, np.uint8)]))
    hashed_bytes = max(min_bytes // 16, 1) * 8
    hashes_per_window = min_bytes - hashed_bytes + 1
    anchors = np.empty(len(data), np.uint64)
    for start in range(0, len(data), _WINDOW_BATCH_SIZE):
        batch_anchors = anchors[start : start + _WINDOW_BATCH_SIZE]
        hashes = base_hashes = (
            uint64_view[start : start + len(batch_anchors) + min_bytes] * ODD_MULTIPLIER
        )
        for offset in range(8, hashed_bytes, 8):
            hashes = (hashes[:-8] ^ hashes[:-8] >> 32) * ODD_MULTIPLIER + base_hashes[
                offset:
            ]
        n_covered = 1
        while shift := min(n_covered, hashes_per_window - n_covered):
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
            n_covered += shift
        batch_anchors[:] = hashes[: len(batch_anchors)]

    start_limits = np.maximum(bounds[1:] - min_bytes + 1, bounds[:-1])
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[bounds] = is_boundary[start_limits] = True
    segment_bounds = np.flatnonzero(is_boundary)
    row_indices = np.repeat(
        np.arange(len(rows)), np.diff(np.searchsorted(segment_bounds, bounds))
    )
    valid = np.flatnonzero(segment_bounds[:-1] < start_limits[row_indices])
    starts = segment_bounds[valid]
    return (
        starts,
        segment_bounds[valid + 1] - starts,
        splitmix64(anchors[starts]),
        row_indices[valid],
    )


def _count_anchors(
    blocks: DataFrame, min_bytes: int, n_blocks: int, n_shards: int
) -> DataFrame:
    """Count segments per anchor in the corpus. Long segments of periodic text count multiple times."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch["block"].to_pylist(), batch["rows"]):
                _, windows, anchors, _ = _find_anchor_segments(
                    deserialize_block(rows), min_bytes
                )
                unique_anchors, inverse = np.unique(anchors, return_inverse=True)
                counts = {"segments": np.bincount(inverse, 1 + windows // min_bytes)}
                yield build_count_requests(
                    {"block": block}, unique_anchors, counts, n_shards
                )

    requests = blocks.mapInArrow(
        build_requests, "block long, shard long, keys binary, segments binary"
    )
    return aggregate_corpus_counts(requests, n_blocks, ["segments"])


class _Segments:
    """Segments of ``data`` routed to ``shard_ids``.

    Identical segments are deduplicated, and only the earliest document's copy is sent. Requests are
    deterministic for the same segments in the same order.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        windows: np.ndarray,
        doc_ids: np.ndarray,
        shard_ids: np.ndarray,
        min_bytes: int,
    ):
        self.starts = starts
        self.windows = windows
        self._doc_ids = doc_ids
        encoded = _build_substring_views(
            data, starts, windows + min_bytes - 1
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        doc_order = np.argsort(doc_ids, kind="stable")
        first_indices = doc_order[np.unique(codes[doc_order], return_index=True)[1]]
        shard_order = np.argsort(shard_ids[first_indices], kind="stable")
        self._sent = first_indices[shard_order]
        self._sent_as = np.argsort(shard_order)[codes]
        self._sent_texts = encoded.dictionary.cast(pa.large_binary()).take(shard_order)
        self._sent_to = shard_ids[self._sent]

    def requests(self, block: int) -> pa.Table:
        """Build one request row per destination shard."""
        bounds = run_offsets(self._sent_to)
        data, data_bounds = flatten_binary(self._sent_texts)
        return pa.table(
            {
                "block": np.full(len(bounds) - 1, block),
                "shard": self._sent_to[bounds[:-1]],
                "data": to_binary_array(data, data_bounds[bounds]),
                "windows": to_binary_array(
                    self.windows[self._sent].astype(np.int32), bounds
                ),
                "doc_ids": to_binary_array(self._doc_ids[self._sent], bounds),
            }
        )

    def verdicts(self, responses: pa.Table) -> np.ndarray:
        """Return whether each window of each segment occurs in an earlier document."""
        is_duplicate, _ = flatten_binary(responses.sort_by("shard")["repeated"], bool)
        response_indices = ranges(
            lengths_to_offsets(self.windows[self._sent])[self._sent_as], self.windows
        )
        is_later_copy = self._doc_ids > self._doc_ids[self._sent][self._sent_as]
        return is_duplicate[response_indices] | np.repeat(is_later_copy, self.windows)


def _select_shared_segments(
    rows: pa.RecordBatch,
    counts: pa.Table,
    min_bytes: int,
    n_shards: int,
    hot_anchor: int,
) -> _Segments:
    """Select a block's segments with non-unique anchors, splitting hot ones into single windows."""
    data, _ = flatten_binary(rows["text"])
    starts, windows, anchors, row_indices = _find_anchor_segments(rows, min_bytes)
    anchor_counts = decode_response_counts(counts, "segments")[
        np.unique(anchors, return_inverse=True)[1]
    ]

    n_parts = np.where(anchor_counts > hot_anchor, windows, anchor_counts > 1)
    is_split = np.repeat(anchor_counts > hot_anchor, n_parts)
    shard_keys = np.repeat(anchors, n_parts)
    starts = ranges(starts, n_parts)
    windows = np.where(is_split, 1, np.repeat(windows, n_parts))
    uint64_view = sliding_uint64(data)
    split_indices = np.flatnonzero(is_split)
    for offset in [*range(0, min_bytes - 8, 8), min_bytes - 8]:
        shard_keys[split_indices] = splitmix64(
            shard_keys[split_indices] + uint64_view[starts[split_indices] + offset]
        )
    doc_ids = np.repeat(rows["doc_id"].to_numpy()[row_indices], n_parts)
    return _Segments(
        data, starts, windows, doc_ids, assign_shards(shard_keys, n_shards), min_bytes
    )


def _build_substring_views(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Build zero-copy Arrow binary views of overlapping substrings of ``data``.

    Each view stores a length followed by either up to 12 inline bytes, or a 4-byte prefix, a buffer
    index and an offset.
    """
    uint64_view = sliding_uint64(data)
    views = np.empty((len(starts), 2), np.uint64)
    views[:, 0] = uint64_view[starts] << 32 | lengths.astype(np.uint64)
    views[:, 1] = starts << 32
    inline_indices = np.flatnonzero(lengths <= 12)
    padding_bits = (8 * (12 - lengths[inline_indices])).astype(np.uint64)
    views[inline_indices, 1] = (
        uint64_view[starts[inline_indices] + 4] << padding_bits >> padding_bits
    )
    buffers = [None, pa.py_buffer(views.ravel()), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary_view(), len(starts), buffers)


def _build_match_exchange(min_bytes: int) -> Exchange:
    def decode_requests(requests: pa.Table) -> tuple[np.ndarray, ...]:
        windows, _ = flatten_binary(requests["windows"], np.int32)
        starts = lengths_to_offsets(windows + min_bytes - 1)[:-1]
        return (
            flatten_binary(requests["data"])[0],
            starts,
            windows,
            flatten_binary(requests["doc_ids"], np.int64)[0],
        )

    def build_responses(requests: pa.Table, is_duplicate: np.ndarray) -> pa.Table:
        windows, request_bounds = flatten_binary(requests["windows"], np.int32)
        encoded_flags = to_binary_array(
            is_duplicate, lengths_to_offsets(windows)[request_bounds]
        )
        return requests.select(["block", "shard"]).append_column(
            "repeated", encoded_flags
        )

    def find_duplicate_windows(requests: pa.Table) -> pa.Table:
        """Flag duplicates, using ``doc_id`` as the suffix position to ignore same-document matches."""
        data, starts, windows, doc_ids = decode_requests(requests)
        order, lcp = suffix_array(data, ranges(starts, windows), min_bytes)
        lcp[lcp < min_bytes] = 0
        lpf = longest_previous_factors(np.repeat(doc_ids, windows)[order], lcp)
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = lpf >= min_bytes
        return build_responses(requests, is_duplicate)

    def merge_segments(requests: pa.Table) -> _Segments:
        *segment_arrays, doc_ids = decode_requests(requests)
        shard_ids = np.full(len(doc_ids), requests["shard"][0].as_py())
        return _Segments(*segment_arrays, doc_ids, shard_ids, min_bytes)

    return Exchange(
        find_duplicate_windows,
        merge=lambda requests: merge_segments(requests).requests(block=0),
        relay=lambda requests, response: build_responses(
            requests, merge_segments(requests).verdicts(response)
        ),
        reply_schema="block long, shard long, repeated binary",
    )


def _remove_duplicate_windows(
    rows: pa.RecordBatch, windows: np.ndarray, min_bytes: int
) -> pa.Table:
    """Build a block's deduplicated output from the ascending offsets of its duplicate windows."""
    data, bounds = flatten_binary(rows["text"])
    row_indices = np.repeat(
        np.arange(len(rows)), np.diff(np.searchsorted(windows, bounds))
    )
    gap_counts = np.cumsum(np.diff(windows, prepend=0) > min_bytes)
    runs = run_offsets(gap_counts + row_indices)
    starts = windows[runs[:-1]]
    ends = windows[runs[1:] - 1] + min_bytes
    row_indices = row_indices[runs[:-1]]
    span_bounds = np.searchsorted(starts, bounds)
    n_removed = segment_sums(ends - starts, span_bounds)
    interval_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    spans = pa.StructArray.from_arrays(
        [starts - bounds[row_indices], ends - bounds[row_indices]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(bounds),
            "n_removed": n_removed,
            "spans": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
            "kept": to_binary_array(
                data[keep_mask], bounds - lengths_to_offsets(n_removed)
            ),
        }
    )

"""Corpus-wide counts of high-cardinality keys, such as n-grams, without using one row per key.

Documents are stored in blocks of a few megabytes. Each block pre-aggregates its keys and requests
the total for each distinct key once, which limits even the hottest key to one entry per block. Keys
are shuffled to shards of bounded size, packed into one row per block and shard. Each shard sums the
counts and responds in request order, so the keys do not need to be shuffled back.

If even one entry per block would overload a shard, requests go through an aggregation tree of
relays, each of which merges the requests of a bounded number of blocks in the same way.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_array,
    iter_chunks,
    flatten_binary,
    run_offsets,
)
from tillhouse.llm.corpus import stored

# Parquet's defaults would buffer hundreds of these large binary values in memory at once.
LARGE_CELLS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
# Approximate maximum fan-in of a shard or relay.
_MAX_ASKERS = 100_000


class Exchange(NamedTuple):
    """Callbacks for handling one shard's requests, which have ``block`` and ``shard`` columns.

    ``answer`` returns one response per request. A relay combines its requests into one with
    ``merge``, then splits the combined response into per-request responses with ``relay``.
    """

    answer: Callable[[pa.Table], pa.Table]
    merge: Callable[[pa.Table], pa.Table]
    relay: Callable[[pa.Table, pa.Table], pa.Table]
    reply_schema: str


def materialize_blocks(
    docs: DataFrame, max_bytes: int, apart: str | None = None
) -> DataFrame:
    """Materialize ``docs`` as ``(block, kind, n_bytes, rows)``, with ``rows`` as compressed Arrow IPC.

    Each block contains whole rows and is identified by its first ``doc_id``. Rows that differ in
    the integer column named by ``apart`` go to separate blocks, with that value in ``kind``.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            kinds = batch[apart].to_numpy() if apart else np.zeros(len(batch), int)
            for kind in np.unique(kinds).tolist():
                for chunk in iter_chunks([batch.filter(kinds == kind)], max_bytes):
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(
                        sink, chunk.schema, options=options
                    ) as writer:
                        writer.write_batch(chunk)
                    block = {
                        "block": chunk["doc_id"][0].as_py(),
                        "kind": kind,
                        "n_bytes": pc.sum(pc.binary_length(chunk["text"])).as_py(),
                        "rows": sink.getvalue().to_pybytes(),
                    }
                    yield pa.RecordBatch.from_pylist([block])

    blocks = docs.mapInArrow(
        serialize_blocks, "block long, kind long, n_bytes long, rows binary"
    )
    return stored(blocks, LARGE_CELLS | {"compression": "none"})


def deserialize_block(rows: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a block's ``rows`` value into a batch of documents."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(rows.as_py(), options=options).read_next_batch()


def count_blocks_and_shards(blocks: DataFrame, bytes_per_shard: int) -> tuple[int, int]:
    """Return the block count and shard count, with one shard per ``bytes_per_shard`` of text."""
    n_blocks, n_bytes = blocks.agg(F.count("*"), F.zeroifnull(F.sum("n_bytes"))).first()
    return n_blocks, n_bytes // bytes_per_shard + 1


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition uniformly distributed 64-bit keys into shards, preserving key order."""
    return ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)


def build_count_requests(
    labels: dict[str, int],
    keys: np.ndarray,
    counts: dict[str, np.ndarray],
    n_shards: int,
) -> pa.RecordBatch:
    """Build ``(*labels, shard, keys, *counts)`` rows from one block's sorted, distinct ``keys``."""
    shard_ids = assign_shards(keys, n_shards)
    offsets = run_offsets(shard_ids)
    return pa.record_batch(
        {
            name: np.full(len(offsets) - 1, label, np.int64)
            for name, label in labels.items()
        }
        | {"shard": shard_ids[offsets[:-1]], "keys": to_binary_array(keys, offsets)}
        | {
            name: to_binary_array(count.astype(np.uint32), offsets)
            for name, count in counts.items()
        }
    )


def materialize_responses(
    requests: DataFrame, n_blocks: int, exchange: Exchange
) -> DataFrame:
    """Compute and materialize the responses to ``requests`` from ``n_blocks`` blocks."""
    answer, merge, relay, schema = exchange
    if n_blocks <= _MAX_ASKERS:
        return stored(
            requests.groupBy("shard").applyInArrow(answer, schema), LARGE_CELLS
        )

    def forward_requests(
        key: tuple[pa.Scalar, ...], relay_requests: pa.Table
    ) -> pa.Table:
        merged = merge(relay_requests.sort_by("block"))
        return merged.drop_columns("block").append_column("block", [[key[1].as_py()]])

    def fan_out_response(relay_requests: pa.Table, response: pa.Table) -> pa.Table:
        return relay(relay_requests.sort_by("block"), response)

    n_relays = -(-n_blocks // _MAX_ASKERS)
    by_relay = stored(requests, LARGE_CELLS).groupBy(
        "shard", F.pmod(F.xxhash64("block"), n_relays)
    )
    responses = materialize_responses(
        by_relay.applyInArrow(forward_requests, requests.schema), n_relays, exchange
    )
    cogrouped = by_relay.cogroup(responses.groupBy("shard", "block"))
    return stored(cogrouped.applyInArrow(fan_out_response, schema), LARGE_CELLS)


def aggregate_corpus_counts(
    requests: DataFrame, n_blocks: int, count_columns: Sequence[str]
) -> DataFrame:
    """Return the requests with ``keys`` dropped and ``count_columns`` replaced by corpus totals.

    The added column ``n_keys`` sums to the number of distinct keys with any count above zero.
    """

    def sum_by_key(
        shard_requests: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        keys, inverse = np.unique(
            flatten_binary(shard_requests["keys"], np.uint64)[0], return_inverse=True
        )
        totals = {
            name: np.bincount(
                inverse, _decode_uints(shard_requests[name], len(inverse))
            )
            for name in count_columns
        }
        return keys, inverse, totals

    def answer(shard_requests: pa.Table) -> pa.Table:
        _, inverse, totals = sum_by_key(shard_requests)
        return _build_responses(
            shard_requests, inverse, totals, np.count_nonzero(sum(totals.values()))
        )

    def merge(relay_requests: pa.Table) -> pa.Table:
        keys, _, totals = sum_by_key(relay_requests)
        request = relay_requests.drop_columns(["keys", *count_columns])[:1]
        for name, values in ({"keys": keys} | totals).items():
            request = request.append_column(
                name, [[values.astype(np.uint64).tobytes()]]
            )
        return request

    def relay(relay_requests: pa.Table, response: pa.Table) -> pa.Table:
        keys, inverse, _ = sum_by_key(relay_requests)
        totals = {
            name: _decode_uints(response[name], len(keys)) for name in count_columns
        }
        return _build_responses(
            relay_requests, inverse, totals, response["n_keys"][0].as_py()
        )

    schema = f"{requests.drop('keys').schema.toDDL()}, width long, n_keys long"
    return materialize_responses(
        requests, n_blocks, Exchange(answer, merge, relay, schema)
    )


def decode_response_counts(responses: pa.Table, name: str) -> np.ndarray:
    """Decode the totals in column ``name`` of one block's responses, in key order."""
    responses = responses.select(["shard", "width", name]).sort_by("shard")
    widths = responses["width"].to_numpy()
    width_per_key = np.repeat(
        widths, pc.binary_length(responses[name]).to_numpy() // widths
    )
    totals = np.empty(len(width_per_key), np.int64)
    for width in np.unique(widths):
        totals[width_per_key == width] = flatten_binary(
            responses[name].filter(widths == width), f"u{width}"
        )[0]
    return totals


def _decode_uints(column: pa.ChunkedArray, count: int) -> np.ndarray:
    """Decode a binary column containing a total of ``count`` unsigned integers of equal width."""
    data, _ = flatten_binary(column)
    return data.view(f"u{len(data) // count}")


def _build_responses(
    requests: pa.Table, inverse: np.ndarray, totals: dict, n_keys: int
) -> pa.Table:
    """Encode each request's totals in the smallest dtype that fits, with ``n_keys`` on the first row."""
    _, offsets = flatten_binary(requests["keys"], np.uint64)
    dtype = np.min_scalar_type(int(max(total.max() for total in totals.values())))
    return pa.table(
        {name: requests[name] for name in requests.column_names if name != "keys"}
        | {
            name: to_binary_array(total.astype(dtype)[inverse], offsets)
            for name, total in totals.items()
        }
        | {"width": np.full(len(requests), dtype.itemsize)}
        | {"n_keys": (np.arange(len(requests)) == 0) * n_keys}
    )

"""Cluster near-duplicate documents using SimHash fingerprints indexed in BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. Probing every tree
with every fingerprint would take quadratic time, so the bits are split into fields. Fingerprints
within the Hamming radius differ in at most ``radius`` fields. Each choice of that many fields to
ignore gives a set of small trees, and every pair within the radius shares at least one tree
(Manku, Jain and Das Sarma, 2007). There are no false negatives.

Trees are grouped into shards of bounded size, and a skewed shard is split into parts that are
searched by separate tasks. The shard trees are broadcast if they are small, and otherwise
shuffle-joined to their probes.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, iter_slices, ranges
from tillhouse.llm.bk_trees import build_trees, search_trees
from tillhouse.llm.corpus import stored, texts
from tillhouse.llm.links import LINKS_SCHEMA, LocalComponents, with_component_id
from tillhouse.llm.words import SPACE, Words
from tillhouse.operators.joins import join_lookup

_SEED = 42
_TARGET_TREE_SIZE = 64
# A forest is serialized as four arrays of 64-bit integers.
_FOREST_DTYPES = {
    "trees": np.int64,
    "fingerprints": np.uint64,
    "parents": np.int64,
    "doc_ids": np.int64,
}
_NODE_BYTES = 8 * len(_FOREST_DTYPES)


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed long.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles. Shingles
    are word n-grams with A-Z lowercased, including duplicates. A text shorter than
    ``shingle_words`` is a single shingle. A null text or one with no words has fingerprint zero.
    """

    @F.arrow_udf("long")
    def fingerprint(column: pa.Array) -> pa.Array:
        result = np.zeros(len(column), np.int64)
        for chunk in iter_slices(column):
            result[chunk] = _majority_bits(
                *_hash_shingles(Words(column[chunk]), shingle_words)
            )
        return pa.array(result)

    return fingerprint(text)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every document.

    Fingerprints are linked if their Hamming distance is at most ``max_bits``. ``component_id`` is
    the smallest ``doc_id`` in the connected component. Null, empty and blank texts therefore
    fall into one cluster.

    Rows are deduplicated by ``doc_id``, keeping the maximum text. Rows with a null ``doc_id`` and
    extra columns of any name are ignored. Empty input returns no rows.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return cluster_fingerprints(
        stored(texts(docs).select("doc_id", fingerprint)), max_bits
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_bits: int = 4,
    shard_nodes: int = 4096,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``component_id`` to materialized ``(doc_id, fingerprint)`` rows, which are read twice.

    ``shard_nodes`` and ``broadcast_bytes`` only affect partitioning and join strategy.
    """
    if not 0 <= max_bits < 32:
        raise ValueError("max_bits must be from 0 to 31")
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    n_distinct = distinct.count()
    masks = field_masks(n_distinct, max_bits)
    n_nodes = n_distinct * len(masks)
    forests = stored(
        _build_forests(distinct, masks, 2 * n_nodes // shard_nodes + 1, shard_nodes)
    )
    links = _search_forests(
        forests, max_bits, broadcast=n_nodes * _NODE_BYTES <= broadcast_bytes
    )
    components = with_component_id(distinct, links).select(
        "fingerprint", "component_id"
    )
    return join_lookup(fingerprints, components, ["fingerprint"])


def field_masks(n_fingerprints: int, max_bits: int) -> list[int]:
    """Return signed bit masks such that any pair within ``max_bits`` is equal under at least one.

    Using more fields produces more masks, but wider ones, keeping trees small as the corpus grows.
    """
    for n_fields in range(max_bits + 1, max_bits + 6):
        if (
            n_fingerprints
            <= _TARGET_TREE_SIZE << 64 * (n_fields - max_bits) // n_fields
        ):
            break
    field_bits = [
        sum(1 << bit for bit in range(field, 64, n_fields)) for field in range(n_fields)
    ]
    masks = map(sum, itertools.combinations(field_bits, n_fields - max_bits))
    return (
        np.fromiter(masks, np.uint64, math.comb(n_fields, max_bits))
        .view(np.int64)
        .tolist()
    )


def _hash_shingles(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count per text."""
    keep_mask = words.data != SPACE
    keep_mask[words.ends] = True
    joined = words.data[keep_mask].tobytes()
    offsets = lengths_to_offsets(words.lengths + 1)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    start_words = ranges(words.bounds[:-1], counts)
    end_words = start_words + np.repeat(np.minimum(words.counts, shingle_words), counts)
    spans = zip(offsets[start_words].tolist(), (offsets[end_words] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    return (
        np.array([digest(joined[start:end], _SEED) for start, end in spans], "<u8"),
        counts,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes from a histogram per byte position."""
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    row_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    bit_counts = [
        np.bincount(row_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _build_forests(
    distinct: DataFrame, masks: list[int], n_shards: int, shard_nodes: int
) -> DataFrame:
    """Build the BK-trees and return one row per shard part with its serialized forest."""
    tree_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    nodes = distinct.withColumn("tree", F.explode(F.array(tree_keys)))
    nodes = nodes.withColumn("shard", F.pmod("tree", n_shards))
    part_counts = nodes.groupBy("shard").agg(
        F.ceil(F.count("*") / shard_nodes).alias("parts")
    )

    def build_forest(part: pa.Table) -> pa.Table:
        part = part.sort_by([("tree", "ascending"), ("doc_id", "ascending")])
        trees = part["tree"].to_numpy()
        doc_ids = part["doc_id"].to_numpy()
        fingerprints = part["fingerprint"].to_numpy().view(np.uint64)
        arrays = [trees, fingerprints, build_trees(trees, fingerprints), doc_ids]
        forest = pa.StructArray.from_arrays(
            [[array.tobytes()] for array in arrays], list(_FOREST_DTYPES)
        )
        return (
            part[:1].select(["shard", "part", "parts"]).append_column("forest", forest)
        )

    forest_fields = ", ".join(f"{name}: binary" for name in _FOREST_DTYPES)
    return (
        join_lookup(nodes, part_counts, ["shard"])
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
        .groupBy("shard", "part")
        .applyInArrow(
            build_forest,
            f"shard long, part long, parts long, forest struct<{forest_fields}>",
        )
    )


def _search_forests(forests: DataFrame, radius: int, broadcast: bool) -> DataFrame:
    """Search each part's nodes against its own trees and those of later parts in the same shard."""

    def deserialize_forest(forest: pa.StructScalar) -> list[np.ndarray]:
        return [
            np.frombuffer(forest[name].as_py(), dtype)
            for name, dtype in _FOREST_DTYPES.items()
        ]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for forest, probe_forest in zip(batch["forest"], batch["probes"]):
                *tree_arrays, doc_ids = deserialize_forest(forest)
                probe_trees, probes, _, probe_ids = deserialize_forest(probe_forest)
                components = LocalComponents(np.concatenate([doc_ids, probe_ids]))
                for probe, node in search_trees(
                    *tree_arrays, probe_trees, probes, radius
                ):
                    components.link(len(doc_ids) + probe, node)
                yield components.stars()

    target_part = F.explode(F.sequence("part", F.col("parts") - 1))
    probes = forests.select(
        "shard", target_part.alias("part"), F.col("forest").alias("probes")
    )
    if broadcast:
        probes, forests = probes.repartition("shard", "part"), F.broadcast(forests)
    forest_pairs = probes.join(forests, ["shard", "part"])
    return forest_pairs.select("forest", "probes").mapInArrow(
        search_partition, LINKS_SCHEMA
    )

"""Cluster near-duplicate documents with MinHash and locality-sensitive hashing (LSH).

Documents whose signatures match on a full band are candidates, and are linked if the exact Jaccard
similarity of their shingles meets the threshold. Every candidate pair is either compared or
already connected, without materialising the pairs as rows:

1. Exact duplicates are merged. The remaining documents are joined on their bands and assigned a
   primary bucket (``home``), identified by the minimum id within two hops. A large cluster of near
   duplicates therefore shares one primary bucket.
2. Each primary bucket is split into tiles of bounded size, all of which include the ``home``
   document. One task verifies the candidates within a tile. A document is resolved (``settled``)
   if it links to the ``home`` document or its primary bucket fits in a single tile.
3. Parts that share a band are compared in additional tiles, unless both are resolved in the same
   primary bucket.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    iter_slices,
    ranges,
    splitmix64,
    segment_sums,
)
from tillhouse.llm.corpus import prefilter_and_join, hint_shuffle_hash, stored, texts
from tillhouse.llm.links import LINKS_SCHEMA, LocalComponents, with_component_id
from tillhouse.llm.words import Words, hash_shingles
from tillhouse.operators.joins import join_lookup

_VALUE_BYTES = 4


class MinHash(NamedTuple):
    """MinHash LSH parameters. The defaults miss 1 in 14,000 pairs with similarity 0.8."""

    shingle_words: int = 5
    bands: int = 24
    band_values: int = 5

    def signature(self, text: Column | str) -> Column:
        """Return the minimum 32-bit shingle hash under each permutation ``a * x + b``, as bytes.

        Shingles are word n-grams with A-Z lower-cased. A text shorter than ``shingle_words`` is a
        single shingle, so null, empty and blank texts all have the same signature.
        """
        shingle_words = self.shingle_words
        n_permutations = self.bands * self.band_values
        coefficients = splitmix64(
            np.arange(1, 2 * n_permutations + 1, dtype=np.uint64)
        ).astype(np.uint32)
        permutations = list(zip(coefficients[::2] | 1, coefficients[1::2]))

        @F.arrow_udf("binary")
        def compute_signatures(column: pa.Array) -> pa.Array:
            min_hashes = np.empty((len(column), n_permutations), ">u4")
            for row_slice in iter_slices(column):
                hashes, offsets = _shingles(column[row_slice], shingle_words)
                hashes = hashes.astype(np.uint32)
                for index, (a, b) in enumerate(permutations):
                    min_hashes[row_slice, index] = np.minimum.reduceat(
                        a * hashes + b, offsets[:-1]
                    )
            return to_binary_array(
                min_hashes.ravel(), np.arange(len(column) + 1) * n_permutations
            )

        return compute_signatures(text)

    def band_keys(self, signature: Column) -> Column:
        """Return one LSH bucket key per band of ``signature``."""
        band_bytes = self.band_values * _VALUE_BYTES
        starts = range(1, self.bands * band_bytes, band_bytes)
        return F.array(
            [
                F.xxhash64(F.lit(pos), F.substring(signature, pos, band_bytes))
                for pos in starts
            ]
        )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of matching values in two signatures."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_VALUE_BYTES))
    size = F.lit(_VALUE_BYTES)
    matches = F.filter(
        starts, lambda pos: left.substr(pos, size) == right.substr(pos, size)
    )
    return F.size(matches) / F.size(starts)


def cluster_duplicates(
    docs: DataFrame,
    min_jaccard: float = 0.8,
    minhash: MinHash = MinHash(),
    tile_bytes: int = 2 << 20,
) -> DataFrame:
    """Return ``(doc_id, class_id)`` for every document, labelled with its cluster's minimum id.

    Clusters are connected components of verified links. The ``min_jaccard`` threshold is inclusive.
    Texts without words form one cluster. ``tile_bytes`` only affects how the work is partitioned.

    Rows are deduplicated by ``doc_id``, keeping the maximum text. Rows with a null ``doc_id`` and
    extra columns of any name are ignored. Empty input returns no rows.
    """
    docs = texts(docs)
    sketches = stored(
        docs.withColumn("signature", minhash.signature("text")).select(
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            # The fixed per-document overhead also limits the number of short documents in a tile.
            ((F.octet_length("text") + 2048) / tile_bytes).alias("load"),
            minhash.band_keys(F.col("signature")).alias("keys"),
        )
    )
    representatives = stored(
        sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    unique_sketches = sketches.join(
        hint_shuffle_hash(representatives.select("doc_id")), "doc_id", "left_semi"
    )
    buckets = stored(_find_shared_buckets(unique_sketches))
    primary_buckets = stored(
        _assign_primary_buckets(buckets).join(
            sketches.select("doc_id", "load"), "doc_id"
        )
    )
    candidates = stored(
        prefilter_and_join(docs, primary_buckets.select("doc_id", "keys"))
    )

    def verify_candidates(tiles: DataFrame) -> DataFrame:
        def verify_tile(tile: pa.Table) -> pa.Table:
            return _find_links_in_tile(tile, minhash.shingle_words, min_jaccard)

        members = join_lookup(hint_shuffle_hash(tiles), candidates, ["doc_id"])
        return stored(members.groupBy("tile").applyInArrow(verify_tile, LINKS_SCHEMA))

    assignments = stored(_split_groups_by_load(primary_buckets.drop("keys"), ["home"]))
    primary_links = verify_candidates(_tiles_within_primary_buckets(assignments))
    cross_part_links = verify_candidates(
        _tiles_across_parts(buckets, _mark_resolved(assignments, primary_links))
    )
    clusters = with_component_id(
        representatives, primary_links.union(cross_part_links)
    ).drop("doc_id")
    members = join_lookup(sketches.select("doc_id", "digest"), clusters, ["digest"])
    return members.select("doc_id", F.col("component_id").alias("class_id"))


def _shingles(column: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words(column)
    return hash_shingles(words.hashes(), words.counts, shingle_words)


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``(doc_id, key, first)`` for shared buckets; ``first`` is the bucket's minimum id."""
    bands = sketches.select("doc_id", F.explode("keys").alias("key"))
    shared_buckets = (
        bands.groupBy("key")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    return join_lookup(bands, shared_buckets.drop("members"), ["key"])


def _assign_primary_buckets(buckets: DataFrame) -> DataFrame:
    """Return ``(doc_id, home, keys)``: each document's primary bucket and shared band keys."""
    one_hop = buckets.groupBy("doc_id").agg(
        F.min("first").alias("home"), F.collect_list("key").alias("keys")
    )
    bucket_min_ids = (
        one_hop.select(F.explode("keys").alias("key"), "home")
        .groupBy("key")
        .agg(F.min("home").alias("home"))
    )
    return (
        join_lookup(buckets, bucket_min_ids, ["key"])
        .groupBy("doc_id")
        .agg(F.min("home").alias("home"), F.collect_list("key").alias("keys"))
    )


def _split_groups_by_load(docs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Hash-partition each group into ``parts`` based on its load, and add each row's ``part``."""
    part_counts = docs.groupBy(*group_cols).agg(F.ceil(F.sum("load")).alias("parts"))
    return join_lookup(docs, part_counts, group_cols).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), "parts")
    )


def _tiles_within_primary_buckets(assignments: DataFrame) -> DataFrame:
    members = F.explode(F.array("doc_id", "home")).alias("doc_id")
    return assignments.select(
        F.xxhash64("home", "part").alias("tile"), members
    ).distinct()


def _mark_resolved(assignments: DataFrame, links: DataFrame) -> DataFrame:
    """Flag resolved documents as ``settled`` and split each ``(home, settled)`` group by load.

    Any two resolved documents in the same primary bucket are connected or already compared.
    """
    linked = links.toDF("doc_id", "home").distinct().withColumn("linked", F.lit(True))
    is_resolved = (
        (F.col("parts") == 1)
        | (F.col("doc_id") == F.col("home"))
        | F.isnotnull("linked")
    )
    docs = assignments.join(linked, ["doc_id", "home"], "left")
    docs = docs.select("doc_id", "load", "home", is_resolved.alias("settled"))
    return _split_groups_by_load(docs, ["home", "settled"]).drop("load")


def _tiles_across_parts(buckets: DataFrame, docs: DataFrame) -> DataFrame:
    """Build one tile per pair of parts, containing only their documents that share a bucket."""
    members = stored(buckets.drop("first").join(docs, "doc_id"))
    other_group = F.struct("home", "settled", "parts").alias("other")
    groups = members.select("key", other_group).distinct()
    is_pair_resolved = (
        (F.col("home") == F.col("other.home"))
        & F.col("settled")
        & F.col("other.settled")
    )
    other_part_key = F.xxhash64("other.home", "other.settled", "other_part")
    return (
        join_lookup(members, groups, ["key"])
        .filter(~is_pair_resolved)
        .select("doc_id", F.xxhash64("home", "settled", "part").alias("own"), "other")
        .distinct()
        .withColumn(
            "other_part", F.explode(F.sequence(F.lit(0), F.col("other.parts") - 1))
        )
        .select(
            F.xxhash64(F.sort_array(F.array("own", other_part_key))).alias("tile"),
            "doc_id",
        )
    )


class _HashSets:
    """Sets of hashes that support vectorised one-to-many intersection counts."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        unique_values, inverse = np.unique(values, return_inverse=True)
        set_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        packed_keys = np.sort(set_ids << 32 | inverse)
        set_ids, self._members = np.divmod(
            packed_keys[np.diff(packed_keys, prepend=-1) > 0], 1 << 32
        )
        self.sizes = np.bincount(set_ids, minlength=len(offsets) - 1)
        self._bounds = lengths_to_offsets(self.sizes)
        self._marks = np.zeros(len(unique_values), bool)

    def overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        members = self._members[self._bounds[set_id] : self._bounds[set_id + 1]]
        self._marks[members] = True
        is_shared = self._marks[
            self._members[ranges(self._bounds[other_ids], self.sizes[other_ids])]
        ]
        self._marks[members] = False
        return segment_sums(is_shared, lengths_to_offsets(self.sizes[other_ids]))


def _find_links_in_tile(
    tile: pa.Table, shingle_words: int, min_jaccard: float
) -> pa.Table:
    """Link similar documents that share a band, skipping pairs that are already connected."""
    keys = tile["keys"].combine_chunks()
    band_sets = _HashSets(keys.flatten().to_numpy(), keys.offsets.to_numpy())
    shingle_sets = _HashSets(*_shingles(tile["text"].combine_chunks(), shingle_words))
    components = LocalComponents(tile["doc_id"].to_numpy())
    for index in range(len(tile) - 1):
        labels = components.labels()
        if len(candidates := index + np.flatnonzero(labels[index:] != labels[index])):
            candidates = candidates[band_sets.overlaps(index, candidates) > 0]
            n_shared = shingle_sets.overlaps(index, candidates)
            jaccard = n_shared / (
                shingle_sets.sizes[index] + shingle_sets.sizes[candidates] - n_shared
            )
            matches = candidates[jaccard >= min_jaccard]
            components.link(np.full(len(matches), index), matches)
    return pa.table(components.stars())

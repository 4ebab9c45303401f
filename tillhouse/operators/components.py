"""Connected components of an undirected graph.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) alternate until every component is a star rooted at its minimum node. The iteration count is
logarithmic in component size, regardless of path length, and a node's neighbours are only ever
aggregated to their minimum. Between iterations each task also merges the components within its
own partition, much like a partial aggregate, which eliminates most iterations.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.workspace import materialize

# Number of Arrow batches (10,000 edges each by default) that a task processes at a time.
_BATCHES_PER_CHUNK = 50


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(name, lowest)``, mapping each non-root node to its component's minimum node.

    ``pairs`` is an edge list with two non-null columns, both strings or both integers. Edge
    direction and duplicates are ignored.
    """
    src, dst = map(F.col, pairs.columns)
    edges = pairs.where(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    while True:
        edges = materialize(_resolve_local_components(edges.distinct()))
        if _is_star_forest(edges):
            return edges.toDF("name", "lowest")
        edges = _small_star(_large_star(edges).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = join_lookup(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = join_lookup(edges, min_neighbours, ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "name")
    degrees = endpoints.groupBy("name").agg(
        F.count("*").alias("edges"),
        F.bool_or(F.col("end") == "high").alias("points_down"),
    )
    return degrees.where(F.col("points_down") & (F.col("edges") > 1)).isEmpty()


def _resolve_local_components(edges: DataFrame) -> DataFrame:
    """Replace each bounded chunk of edges with a star forest that has the same components."""

    def resolve_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(itertools.islice(batches, _BATCHES_PER_CHUNK)):
            codes, nodes = pd.factorize(pd.concat(chunk).to_numpy().ravel(), sort=True)
            endpoints = codes.reshape(-1, 2)
            root = np.arange(len(nodes))
            while len(endpoints):
                np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
                while not np.array_equal(root, root[root]):
                    root = root[root]
                endpoints = root[endpoints]
                endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
            is_leaf = root != np.arange(len(nodes))
            yield pd.DataFrame({"high": nodes[is_leaf], "low": nodes[root[is_leaf]]})

    return edges.mapInPandas(resolve_partition, edges.schema)

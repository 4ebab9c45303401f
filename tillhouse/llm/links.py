"""Group linked documents into connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import find_connected_components

LINKS_SCHEMA = "doc_id long, linked_to long"


class LocalComponents:
    """Task-local union-find. Emits one star graph per component, however many pairs are linked."""

    def __init__(self, doc_ids: np.ndarray):
        self._doc_ids, self._slots = np.unique(doc_ids, return_inverse=True)
        self._roots = np.arange(len(self._doc_ids))

    def labels(self) -> np.ndarray:
        """Return the component label of each input document."""
        return self._roots[self._slots]

    def link(self, left_indices: np.ndarray, right_indices: np.ndarray) -> None:
        """Merge the components of each pair of documents, given as indices into ``doc_ids``."""
        edges = self._slots[np.stack([left_indices, right_indices])]
        while (edges := self._roots[edges]).size:
            edges = edges[:, edges[0] != edges[1]]
            np.minimum.at(self._roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(
                self._roots, grandparents := self._roots[self._roots]
            ):
                self._roots = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return ``LINKS_SCHEMA`` edges from non-root documents to their component's minimum id."""
        is_non_root = self._roots != np.arange(len(self._roots))
        edges = {
            "doc_id": self._doc_ids[is_non_root],
            "linked_to": self._doc_ids[self._roots[is_non_root]],
        }
        return pa.record_batch(edges)


def with_component_id(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``: the minimum ``doc_id`` reachable via ``links``, including its own."""
    components = find_connected_components(links).toDF("doc_id", "component_id")
    return docs.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )

"""Learn a lexicon of abusive terms from labelled documents, and count its matches in texts.

Terms that occur almost exclusively in toxic documents ("certain") always count. Many insults also
have a harmless meaning, and a long clean text will contain a few by chance, so terms that are only
overrepresented in toxic documents ("ambiguous") count only in texts with a high density of lexicon
terms. Duplicates of one toxic text would make all its words look overrepresented, so an ambiguous
term must occur in several distinct contexts.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import iter_chunks, splitmix64, segment_sums
from tillhouse.llm.corpus import (
    prefilter_and_join,
    hint_shuffle_hash,
    sample_by_id,
    stored,
)
from tillhouse.llm.words import Terms

# For each term category: the minimum fraction of a term's documents that are toxic, and the maximum
# p-value (the probability that a neutral term would look this toxic by chance).
_CERTAIN_THRESHOLDS = 0.98, 1e-5
_AMBIGUOUS_THRESHOLDS = 0.5, 1e-3


class Lexicon(NamedTuple):
    """Abusive term hashes. Ambiguous terms count only if total match density reaches ``min_density``."""

    certain: Sequence[int] = ()
    ambiguous: Sequence[int] = ()
    min_density: float = 0.01

    def abusive_words(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the abusive terms in each text, given term hashes and per-text offsets."""
        lexicon_hashes = pa.array([*self.certain, *self.ambiguous], pa.int64())
        indices = pc.index_in(pa.array(hashes.view(np.int64)), lexicon_hashes)
        indices = indices.fill_null(len(lexicon_hashes)).to_numpy()
        certain_counts = segment_sums(indices < len(self.certain), offsets)
        match_counts = segment_sums(indices < len(lexicon_hashes), offsets)
        return np.where(
            match_counts >= self.min_density * np.diff(offsets),
            match_counts,
            certain_counts,
        )


def fit_lexicon(
    docs: DataFrame, labels: DataFrame, max_rows: int | None = None
) -> Lexicon:
    """Fit a lexicon on all labelled documents, or on a sample of ``max_rows`` if given.

    ``docs`` must be unique by ``doc_id``, and ``labels`` must have ``doc_id`` and ``toxic``. Null
    labels are ignored, and a document with multiple labels is toxic if any is true. The lexicon is
    empty unless there are both toxic and non-toxic documents.
    """
    doc_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.bool_or("toxic").alias("toxic"))
    )
    base_rate = doc_labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return Lexicon()

    doc_labels = (
        hint_shuffle_hash(doc_labels)
        if max_rows is None
        else sample_by_id(doc_labels, max_rows)
    )
    labelled_docs = prefilter_and_join(docs.select("doc_id", "text"), doc_labels)
    is_certain = _is_significantly_toxic(
        F.col("toxic"), base_rate, *_CERTAIN_THRESHOLDS
    )
    toxic_terms = stored(
        labelled_docs.mapInArrow(
            _count_terms, "term long, toxic long, others long, context long"
        )
        .groupBy("term")
        .agg(F.sum("toxic"), F.sum("others"), F.count_distinct("context"))
        .toDF("term", "toxic", "others", "contexts")
        .filter(
            is_certain
            | _is_significantly_toxic(
                F.col("contexts"), base_rate, *_AMBIGUOUS_THRESHOLDS
            )
        )
        .select("term", is_certain.alias("certain"))
    ).collect()
    return Lexicon(
        certain=sorted(row.term for row in toxic_terms if row.certain),
        ambiguous=sorted(row.term for row in toxic_terms if not row.certain),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term in a chunk, yield one row per toxic document and one counting non-toxic ones.

    For toxic documents, ``context`` is a hash of the terms adjacent to the first occurrence.
    """
    for chunk in iter_chunks(batches, 4 << 20):
        terms = Terms(chunk["text"])
        hashes = terms.hashes()
        unique_hashes, term_indices = np.unique(hashes, return_inverse=True)
        doc_term_pairs, first_positions = np.unique(
            terms.owners() << 32 | term_indices, return_index=True
        )
        doc_indices, term_indices = np.divmod(doc_term_pairs, 1 << 32)
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
        prev_hashes = hashes[np.maximum(first_positions - 1, terms.bounds[doc_indices])]
        next_hashes = hashes[
            np.minimum(first_positions + 1, terms.bounds[doc_indices + 1] - 1)
        ]
        contexts = splitmix64(splitmix64(prev_hashes) + next_hashes)[is_toxic].view(
            np.int64
        )
        yield pa.record_batch(
            {
                "term": unique_hashes[term_indices[is_toxic]].view(np.int64),
                "toxic": np.ones_like(contexts),
                "others": np.zeros_like(contexts),
                "context": contexts,
            }
        )
        non_toxic_indices, non_toxic_counts = np.unique(
            term_indices[~is_toxic], return_counts=True
        )
        yield pa.record_batch(
            {
                "term": unique_hashes[non_toxic_indices].view(np.int64),
                "toxic": np.zeros_like(non_toxic_counts),
                "others": non_toxic_counts,
                "context": pa.nulls(len(non_toxic_indices), pa.int64()),
            }
        )


def _is_significantly_toxic(
    toxic_count: Column, base_rate: float, min_rate: float, max_p_value: float
) -> Column:
    """Check that a term's toxic rate reaches ``min_rate`` and is significant by the Chernoff bound."""
    non_toxic_count = F.col("others")
    toxic_rate = toxic_count / (toxic_count + non_toxic_count)
    log_likelihood_ratio = toxic_count * F.zeroifnull(F.ln(toxic_rate / base_rate))
    log_likelihood_ratio += non_toxic_count * F.zeroifnull(
        F.ln((1 - toxic_rate) / (1 - base_rate))
    )
    return (
        (toxic_rate >= min_rate)
        & (toxic_rate > base_rate)
        & (log_likelihood_ratio >= -math.log(max_p_value))
    )

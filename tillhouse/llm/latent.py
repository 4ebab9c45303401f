"""TF-IDF weighting and a distributed randomised SVD for latent semantic analysis of passages."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    iter_chunks,
    flatten_binary,
    ranges,
    run_offsets,
)
from tillhouse.llm.words import Terms

TERM_BITS = 18
# Padding term id for short passages. Its weight is zero.
NO_TERM = 1 << TERM_BITS

_OVERSAMPLING = 16
_STRIP_ROWS = 1024
_DENSE_CELLS = 1 << 22
_STRIP_SCHEMA = "strip long, values binary"


def term_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - TERM_BITS).astype(np.int32)


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute each term id's IDF over all documents. It is positive for all but ``NO_TERM``."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NO_TERM + 1, np.int64)
        for rows in iter_chunks(batches):
            terms = Terms(rows["text"])
            doc_term_keys = np.sort(
                terms.owners() << TERM_BITS | term_ids(terms.hashes())
            )
            np.add.at(
                doc_freqs, doc_term_keys[run_offsets(doc_term_keys)[:-1]] % NO_TERM, 1
            )
            doc_freqs[NO_TERM] += len(rows)
        seen_terms = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"term": seen_terms, "holders": doc_freqs[seen_terms]})

    counts = docs.select("text").mapInArrow(count_doc_freqs, "term long, holders long")
    seen_terms, totals = counts.groupBy("term").agg(F.sum("holders")).toArrow().columns
    doc_freqs = np.bincount(seen_terms.to_numpy(), totals.to_numpy(), NO_TERM + 1)
    # Smooth the document count so that a tiny corpus does not make every term look common.
    weights = np.log((doc_freqs[NO_TERM] + 100) / (doc_freqs + 1)).astype(np.float32)
    weights[NO_TERM] = 0
    return weights


def padded(
    ids: np.ndarray, lengths: np.ndarray, padded_lengths: np.ndarray
) -> np.ndarray:
    """Right-pad consecutive segments of ``ids`` with ``NO_TERM`` to their ``padded_lengths``."""
    offsets = lengths_to_offsets(padded_lengths)
    result = np.full(offsets[-1], NO_TERM, np.int32)
    result[ranges(offsets[:-1], lengths)] = ids
    return result


def tfidf_norms(passages: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of the TF-IDF vector for each row of term ids.

    A term count ``k`` is squared by summing the first ``k`` odd numbers, one per occurrence.
    """
    terms = np.sort(passages, axis=1)
    positions = np.arange(terms.shape[1], dtype=np.int16)
    run_starts = np.zeros(terms.shape, np.int16)
    run_starts[:, 1:] = (terms[:, 1:] != terms[:, :-1]) * positions[1:]
    odd_numbers = 2 * (positions - np.maximum.accumulate(run_starts, axis=1)) + 1
    return np.sqrt((idf[terms] ** 2 * odd_numbers).sum(axis=1))


def count_sketch(
    docs: DataFrame,
    vectorize: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]],
    n_rows: int,
    n_columns: int,
) -> DataFrame:
    """Project a tall matrix ``A`` onto ``n_rows`` with CountSketch (Clarkson and Woodruff, 2013).

    ``vectorize`` maps a batch of documents to matrix rows, each a 64-bit hash, columns and values.
    The hash picks the row's sign and the sketch row it is added to, so one pass gives a matrix
    ``S`` for ``right_singular_vectors`` where ``S.T @ S`` is an unbiased estimate of ``A.T @ A``.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((n_rows, n_columns), np.float32)
        for hashes, columns, values in map(vectorize, iter_chunks(batches)):
            flat_indices = ((hashes >> 1) % n_rows).astype(np.int64)[
                :, None
            ] * n_columns + columns
            signs = 1 - 2 * (hashes & 1).astype(np.float32)
            # Without the cast, an unpickled dtype makes ``add.at`` many times slower.
            signed_values = (values * signs[:, None]).astype(np.float32)
            np.add.at(sketch.ravel(), flat_indices.ravel(), signed_values.ravel())
        if len(nonzero_rows := np.flatnonzero(sketch.any(axis=1))):
            offsets = np.arange(len(nonzero_rows) + 1) * n_columns
            yield pa.record_batch(
                {
                    "strip": nonzero_rows,
                    "values": to_binary_array(sketch[nonzero_rows].ravel(), offsets),
                }
            )

    all_columns = F.lit(np.arange(n_columns, dtype=np.int32).tobytes()).alias("columns")
    return _sum_strips(docs.mapInArrow(sketch_partition, _STRIP_SCHEMA)).select(
        all_columns, "values"
    )


def right_singular_vectors(
    matrix: DataFrame, n_columns: int, rank: int, power_iterations: int = 1
) -> np.ndarray:
    """Compute the top ``rank`` right singular vectors of a distributed sparse matrix ``A``.

    Uses randomised SVD (Halko, Martinsson and Tropp, 2011). Each row of ``matrix`` holds its
    ``columns`` (int32) and ``values`` (float32) as bytes; duplicate columns are summed. Only thin
    ``n_columns`` by ``rank`` factors are collected to the driver.
    """
    width = min(rank + _OVERSAMPLING, n_columns)
    gram_product = _multiply_gram(
        matrix, np.random.default_rng(0).normal(size=(n_columns, width))
    )
    for _ in range(power_iterations + 1):
        basis = np.linalg.qr(gram_product).Q
        gram_product = _multiply_gram(matrix, basis)
    return (
        basis @ np.linalg.eigh(basis.T @ gram_product).eigenvectors[:, ::-1][:, :rank]
    ).astype("f4")


def _multiply_gram(matrix: DataFrame, factor: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ factor`` per partition, then shuffle and sum the products by strip."""
    factor = factor.astype(np.float32)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = None
        chunk_size = _DENSE_CELLS // len(factor) + 1
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                rows = batch[start : start + chunk_size]
                columns, offsets = flatten_binary(rows["columns"], np.int32)
                dense = np.zeros((len(rows), len(factor)), np.float32)
                row_indices = np.repeat(np.arange(len(rows)), np.diff(offsets))
                np.add.at(
                    dense,
                    (row_indices, columns),
                    flatten_binary(rows["values"], np.float32)[0],
                )
                product = dense.T @ (dense @ factor) + (
                    0 if product is None else product
                )
        if product is not None:
            starts = np.arange(0, len(factor), _STRIP_ROWS)
            strips = to_binary_array(
                product.ravel(), np.append(starts, len(factor)) * factor.shape[1]
            )
            yield pa.record_batch({"strip": starts, "values": strips})

    strips = _sum_strips(matrix.mapInArrow(multiply_partition, _STRIP_SCHEMA))
    return flatten_binary(strips.toArrow().sort_by("strip")["values"], np.float32)[
        0
    ].reshape(factor.shape)


def _sum_strips(partial_sums: DataFrame) -> DataFrame:
    """Sum the per-partition float32 ``values`` for each strip (block of rows) of a matrix."""

    def sum_group(strips: pa.Table) -> pa.Table:
        total = (
            flatten_binary(strips["values"], np.float32)[0]
            .reshape(len(strips), -1)
            .sum(0, np.float64)
        )
        return pa.table(
            {"strip": strips["strip"][:1], "values": [total.astype("f4").tobytes()]}
        )

    return partial_sums.groupBy("strip").applyInArrow(sum_group, _STRIP_SCHEMA)

"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer).

    P_n(token | context) = w * count(context, token) / count(context) + (1 - w) * P_(n-1)

``P_0`` is uniform over the vocabulary and one unknown token. The weight ``w`` depends on the order
and on the log2 bucket of ``count(context)``. To fit the weights, one fold of the training documents
is deleted from the counts, and expectation-maximisation maximises that fold's likelihood, lowest
order first. Scoring then uses the counts of all training documents. No n-gram is pruned and the
counts are never collected to the driver. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, splitmix64, segment_sums
from tillhouse.llm.blocks import (
    count_blocks_and_shards,
    aggregate_corpus_counts,
    build_count_requests,
    deserialize_block,
    decode_response_counts,
    materialize_blocks,
)
from tillhouse.llm.corpus import stored, texts
from tillhouse.llm.words import ODD_MULTIPLIER, Words
from tillhouse.operators.joins import union_all

_RETAINED, _DELETED, _HELD_OUT = range(3)
_COUNTED = {"retained": _RETAINED, "deleted": _DELETED}
_START, _END = np.uint64(1), np.uint64(2)
_BUCKETS = 65
_BLOCK_BYTES = 4 << 20
_BYTES_PER_SHARD = 4 << 20
# Histogram bins per doubling of the likelihood ratio. Binning bounds what the driver collects.
_RATIO_STEPS = 32


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    delete_one_in: int = 10,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    ``held_out`` is a condition on the columns of ``docs``; null counts as false. Tokens are the
    words of a text, with A-Z lower-cased, followed by an end token, so a null or empty text has one
    token. Duplicate texts are each counted. Without training documents every score is zero.

    Returns per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under add-one unigrams),
    ``score`` (log10 probability under the model) and ``perplexity``.

    Documents are deduplicated by ``doc_id``, keeping the greatest text. Rows with a null id and
    extra columns of any name are ignored. Empty input returns no rows.
    """
    if order < 1 or delete_one_in < 2:
        raise ValueError("order must be at least 1 and delete_one_in at least 2")
    fold = (
        F.when(F.lit(False) if held_out is None else held_out, _HELD_OUT)
        .when(F.pmod(F.xxhash64("doc_id"), delete_one_in) == 0, _DELETED)
        .otherwise(_RETAINED)
    )
    docs_with_fold = texts(docs.select("doc_id", "text", fold.alias("fold")), "fold")
    blocks = materialize_blocks(docs_with_fold, _BLOCK_BYTES, apart="fold")
    n_blocks, n_shards = count_blocks_and_shards(blocks, _BYTES_PER_SHARD)
    counts_by_order = [
        _count_ngrams(blocks, n, n_blocks, n_shards) for n in range(1, order + 1)
    ]
    counts = union_all(counts_by_order)

    vocab_size, train_tokens = _count_training_tokens(counts_by_order[0])
    uniform = 1 / (vocab_size + 1)
    weights = mixture_weights(
        _predict_deleted_fold(blocks, counts, order), order, uniform
    )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        rows = deserialize_block(block["rows"][0])
        offsets, token_counts = _lookup_token_counts(
            rows, responses, order, list(_COUNTED)
        )
        probability = uniform
        for bucket_weights, (ngram_count, context_count) in zip(
            weights, token_counts, strict=True
        ):
            weight = bucket_weights[_bucket(context_count)]
            probability = (
                weight * ngram_count / np.maximum(context_count, 1)
                + (1 - weight) * probability
            )
        unigram_count = token_counts[0][0]
        base_log_prob = np.log10((unigram_count + 1) / (train_tokens + vocab_size + 1))
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "held_out": pc.equal(rows["fold"], _HELD_OUT),
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums(unigram_count > 0, offsets),
                "train_tokens": np.full(len(rows), train_tokens),
                "base_score": segment_sums(base_log_prob, offsets),
                "score": segment_sums(np.log10(probability), offsets),
            }
        )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    return _apply_with_counts(blocks, counts, score_block, schema).withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def mixture_weights(events: DataFrame, order: int, uniform: float) -> list[np.ndarray]:
    """Fit the interpolation weight for each order and context-frequency bucket.

    ``events`` has a row per held-out token, with ``bucket_<n>`` and ``estimate_<n>`` per order.
    Only a token's likelihood ratio between one order and the lower orders matters, so Spark builds
    a histogram of those ratios and expectation-maximisation runs on the histogram.
    """
    weights, lower_order_prob = [], F.lit(uniform)
    for n in range(1, order + 1):
        bucket = F.col(f"bucket_{n}")
        estimate = F.col(f"estimate_{n}")
        ratio_bin = F.round(F.log2(estimate / lower_order_prob) * _RATIO_STEPS)
        histogram = events.groupBy(
            bucket.alias("bucket"), ratio_bin.alias("step")
        ).count()
        ratio = F.zeroifnull(F.pow(2, F.col("step") / _RATIO_STEPS))
        table = histogram.select("bucket", ratio.alias("ratio"), "count").toArrow()
        table = table.sort_by([("bucket", "ascending"), ("ratio", "ascending")])
        weights.append(
            _fit_interpolation_weights(*(column.to_numpy() for column in table.columns))
        )
        weight = F.get(F.lit(weights[-1]), bucket.cast("int"))
        lower_order_prob = weight * estimate + (1 - weight) * lower_order_prob
    return weights


def _fit_interpolation_weights(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit one weight per bucket by EM, with add-one smoothing to keep it away from zero and one."""
    bucket_totals = np.bincount(buckets, token_counts, _BUCKETS)
    weights = np.full(_BUCKETS, 0.5)
    for _ in range(500):
        weighted_ratios = weights[buckets] * ratios
        responsibility = weighted_ratios / (weighted_ratios + 1 - weights[buckets])
        expected_counts = np.bincount(buckets, token_counts * responsibility, _BUCKETS)
        prev_weights = weights
        weights = (expected_counts + 1) / (bucket_totals + 2)
        if np.abs(weights - prev_weights).max() < 1e-7:
            break
    # Forward-fill buckets that have no held-out tokens from the nearest non-empty lower bucket.
    bucket_totals[0] = 0
    weights[0] = 0.5
    weights = weights[
        np.maximum.accumulate(np.where(bucket_totals > 0, np.arange(_BUCKETS), 0))
    ]
    weights[0] = 0
    return weights


def _bucket(context_count: np.ndarray) -> np.ndarray:
    """Return the log2 bucket of each context count, or 0 for an unseen context."""
    return np.frexp(context_count)[1].astype(np.int8)


def _ngrams(rows: pa.RecordBatch, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each text's token offsets and, per order, the hash of the n-gram ending at each token."""
    words = Words(rows["text"])
    tokens = np.insert(words.hashes(), words.bounds[1:], _END)
    offsets = lengths_to_offsets(words.counts + 1)
    keys = [tokens]
    for _ in range(1, order):
        context = np.roll(keys[-1], 1)
        context[offsets[:-1]] = _START
        keys.append(splitmix64(context * ODD_MULTIPLIER + tokens))
    return offsets, keys


def _count_ngrams(blocks: DataFrame, n: int, n_blocks: int, n_shards: int) -> DataFrame:
    """Count how often each block's n-grams occur in the retained and deleted folds.

    Key zero represents the empty context, which occurs once per token. ``taught`` is the number
    of training tokens in the block.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, block_fold, rows in zip(
                batch["block"], batch["kind"].to_pylist(), batch["rows"]
            ):
                offsets, keys = _ngrams(deserialize_block(rows), n)
                unique_keys, key_counts = np.unique(keys[-1], return_counts=True)
                unique_keys, key_counts = np.insert(unique_keys, 0, 0), np.insert(
                    key_counts, 0, offsets[-1]
                )
                train_tokens = offsets[-1] * (block_fold != _HELD_OUT)
                labels = {
                    "block": block.as_py(),
                    "kind": block_fold,
                    "n": n,
                    "taught": train_tokens,
                }
                counts = {
                    name: key_counts * (block_fold == fold)
                    for name, fold in _COUNTED.items()
                }
                yield build_count_requests(labels, unique_keys, counts, n_shards)

    schema = (
        "block long, kind long, n long, taught long, "
        "shard long, keys binary, retained binary, deleted binary"
    )
    return aggregate_corpus_counts(
        blocks.mapInArrow(build_requests, schema), n_blocks, list(_COUNTED)
    )


def _count_training_tokens(unigrams: DataFrame) -> tuple[int, int]:
    """Return the vocabulary size and training token count, excluding the empty-context key."""
    blocks = unigrams.groupBy("block", "taught").agg(F.sum("n_keys").alias("n_keys"))
    n_keys, n_tokens = blocks.agg(F.sum("n_keys"), F.sum("taught")).first()
    return (n_keys - 1, n_tokens) if n_tokens else (0, 0)


def _lookup_token_counts(
    rows: pa.RecordBatch, responses: pa.Table, order: int, folds: Sequence[str]
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return token offsets and, per order, each token's n-gram and context counts in ``folds``."""
    offsets, keys = _ngrams(rows, order)
    token_counts = []
    for n, ngrams in enumerate(keys, 1):
        order_responses = responses.filter(pc.equal(responses["n"], n))
        totals = sum(decode_response_counts(order_responses, fold) for fold in folds)
        if n == 1:
            context_count = np.full(len(ngrams), totals[0])
        else:
            # The context is the preceding (n-1)-gram. The start count equals the end-token count.
            context_count = np.roll(token_counts[-1][0], 1)
            context_count[offsets[:-1]] = token_counts[0][0][-1]
        token_counts.append(
            (totals[1:][np.unique(ngrams, return_inverse=True)[1]], context_count)
        )
    return offsets, token_counts


def _predict_deleted_fold(
    blocks: DataFrame, counts: DataFrame, order: int
) -> DataFrame:
    """Estimate the probability of each token in the deleted fold from the retained fold's counts."""

    def predict_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        _, token_counts = _lookup_token_counts(
            deserialize_block(block["rows"][0]), responses, order, ["retained"]
        )
        events = {}
        for n, (ngram_count, context_count) in enumerate(token_counts, start=1):
            events[f"bucket_{n}"] = _bucket(context_count)
            events[f"estimate_{n}"] = (
                ngram_count / np.maximum(context_count, 1)
            ).astype(np.float32)
        return pa.table(events)

    schema = ", ".join(
        f"bucket_{n} byte, estimate_{n} float" for n in range(1, order + 1)
    )
    is_deleted = F.col("kind") == _DELETED
    return stored(
        _apply_with_counts(
            blocks.filter(is_deleted), counts.filter(is_deleted), predict_block, schema
        )
    )


def _apply_with_counts(
    blocks: DataFrame, counts: DataFrame, func: Callable, schema: str
) -> DataFrame:
    return (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(func, schema)
    )

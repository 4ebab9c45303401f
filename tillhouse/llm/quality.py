"""Classify document quality using weak supervision instead of ground-truth quality labels.

1. Overlapping heuristic labelling functions vote on every document.
2. Expectation-maximisation over all votes estimates their accuracies (``label_model``).
3. The resulting posterior probabilities are the targets of a logistic scorer on hashed features.
   It is fitted on all documents, in random shards of bounded size whose weights are averaged.
4. Inference uses only the scorer, in a single pass with no shuffle.

Abusive text can still be well written, so a separate lexicon filter rejects it (``abuse``).
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.abuse import Lexicon, fit_lexicon
from tillhouse.llm.arrays import (
    to_binary_array,
    iter_chunks,
    flatten_binary,
    iter_slices,
    segment_sums,
)
from tillhouse.llm.corpus import sample_by_id, stored, texts
from tillhouse.llm.label_model import (
    LabelModel,
    fit_label_model,
    sigmoid,
    make_labeller,
)
from tillhouse.llm.text_profile import FEATURE_BITS, SIGNALS, TextProfile
from tillhouse.llm.words import Terms

_ROWS_PER_SHARD = 2000
_TRAINING_STEPS = 150
_L2_PENALTY = 1e-5
_SIGNALS_SCHEMA = ", ".join(
    ["doc_id long", *(f"{signal} double" for signal in SIGNALS)]
)


def prose_labellers() -> dict[str, Column]:
    """Return heuristic labelling functions over the ``SIGNALS``.

    Those that require a minimum length abstain on short texts. Passing a single check does not
    imply high quality, so a positive vote requires several signals to agree.
    """

    def reject_outside_range(
        signal: str, low: float, high: float, min_words: int = 1
    ) -> Column:
        return make_labeller(
            bad=(F.col("words") >= min_words) & ~F.col(signal).between(low, high)
        )

    def accept_if_all(*conditions: str) -> Column:
        return make_labeller(good=F.expr(" AND ".join(conditions)))

    return {
        "symbols": reject_outside_range("symbol_share", 0, 0.06),
        "shouting": reject_outside_range("capital_share", 0, 0.35, min_words=3),
        "letterless_words": reject_outside_range(
            "letterless_share", 0, 0.25, min_words=5
        ),
        "odd_words": reject_outside_range("plain_share", 0.65, 1),
        "word_length": reject_outside_range("word_length", 2.5, 15, min_words=5),
        "function_words": reject_outside_range("short_share", 0.08, 0.85, min_words=25),
        "sentence_length": reject_outside_range("stop_share", 0.005, 0.3, min_words=50),
        "stuffing": reject_outside_range("top_term_share", 0, 0.3, min_words=20),
        "loops": reject_outside_range("repeated_share", 0, 0.6, min_words=6),
        "running_text": accept_if_all("plain_share >= 0.85", "repeated_share <= 0.3"),
        "sentences": accept_if_all(
            "stop_share BETWEEN 0.02 AND 0.25",
            "symbol_share <= 0.02",
            "repeated_share <= 0.5",
        ),
        "grammar": accept_if_all(
            "short_share BETWEEN 0.2 AND 0.75",
            "plain_share >= 0.8",
            "repeated_share <= 0.5",
        ),
    }


class QualityModel(NamedTuple):
    """Quality classifier with fixed-size ``weights`` and a ``lexicon`` of abusive terms only."""

    label_model: LabelModel
    weights: np.ndarray
    lexicon: Lexicon = Lexicon()

    def verdict(
        self, text: Column | str, min_score: float = 0.5, max_abusive: int = 1
    ) -> Column:
        """Score ``text`` and return a struct of ``quality_score``, ``abusive_words`` and ``keep``.

        Null texts and texts without words score zero. The ``min_score`` threshold is inclusive.
        """
        weights, lexicon = self.weights, self.lexicon

        @F.arrow_udf("quality_score double, abusive_words long, keep boolean")
        def score_texts(column: pa.Array) -> pa.Array:
            scores = np.zeros(len(column))
            abusive_counts = np.zeros(len(column), np.int64)
            for row_slice in iter_slices(column):
                profile = TextProfile(column[row_slice])
                scores[row_slice] = sigmoid(profile.log_odds(weights)) * (
                    profile.words.counts > 0
                )
                abusive_counts[row_slice] = lexicon.abusive_words(
                    profile.term_hashes, profile.terms.bounds
                )
            keep = (scores >= min_score) & (abusive_counts <= max_abusive)
            field_names = ["quality_score", "abusive_words", "keep"]
            return pa.StructArray.from_arrays(
                [scores, abusive_counts, keep], field_names
            )

        return score_texts(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    labellers: Mapping[str, Column] | None = None,
    max_training_rows: int | None = None,
) -> QualityModel:
    """Fit the label model and the scorer on all documents, and the lexicon on all labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` columns and is used only to fit the abuse lexicon.
    Documents on which all labellers abstain are excluded from training. If none remain, every text
    with words scores 0.5. For a quick experiment, set ``max_training_rows`` to fit the scorer and
    the lexicon on a sample instead.
    """
    docs = texts(docs)
    labellers = labellers or prose_labellers()
    signals = stored(_compute_signals(docs))
    label_model = fit_label_model(signals, labellers)
    has_votes = F.exists(F.array(*labellers.values()), lambda vote: vote != 0)
    training_docs = docs
    training_ids = signals.filter(has_votes).select("doc_id")
    if max_training_rows is not None:
        training_ids = sample_by_id(training_ids, max_training_rows)
        training_docs = docs.join(training_ids, "doc_id")
    # Recompute the signals to avoid the shuffle needed to join them to the texts.
    examples = (
        training_docs.mapInArrow(
            _extract_signals_and_features,
            f"{_SIGNALS_SCHEMA}, ids binary, values binary",
        )
        .filter(has_votes)
        .select("doc_id", label_model.posterior(labellers).alias("y"), "ids", "values")
    )
    weights = _fit_scorer(examples, training_ids.count() // _ROWS_PER_SHARD + 1)
    lexicon = (
        Lexicon() if labels is None else fit_lexicon(docs, labels, max_training_rows)
    )
    return QualityModel(label_model, weights, lexicon)


def classify_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, quality_score, abusive_words, keep)`` for every document.

    Rows are deduplicated by ``doc_id``, keeping the maximum text. Rows with a null ``doc_id`` and
    extra columns of any name are ignored. Empty input returns no rows.
    """
    prediction = model.verdict("text", min_score).alias("verdict")
    return texts(docs).select("doc_id", prediction).select("doc_id", "verdict.*")


def _compute_signals(docs: DataFrame) -> DataFrame:
    def extract_signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"]} | TextProfile(chunk["text"]).signals()
            )

    return docs.mapInArrow(extract_signals, _SIGNALS_SCHEMA)


def _fit_scorer(examples: DataFrame, n_shards: int) -> np.ndarray:
    """Fit logistic regression per shard of ``(doc_id, y, ids, values)`` and average the weights."""
    mean_weights = stored(
        examples.groupBy(F.pmod(F.xxhash64("doc_id"), n_shards))
        .applyInArrow(_fit_shard, "feature long, weight double")
        .groupBy("feature")
        .agg((F.sum("weight") / n_shards).cast("float").alias("weight"))
    ).toArrow()
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[mean_weights["feature"].to_numpy()] = mean_weights["weight"].to_numpy()
    return weights


def _extract_signals_and_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        profile = TextProfile(chunk["text"])
        packed_keys = []
        frequencies = []
        for features, offsets in profile.features():
            row_indices = np.repeat(np.arange(len(chunk)), np.diff(offsets))
            packed_keys.append(row_indices << FEATURE_BITS | features)
            frequencies.append(1 / np.diff(offsets)[row_indices])
        unique_keys, inverse = np.unique(
            np.concatenate(packed_keys), return_inverse=True
        )
        row_indices, ids = np.divmod(unique_keys, 1 << FEATURE_BITS)
        offsets = np.searchsorted(row_indices, np.arange(len(chunk) + 1))
        values = np.bincount(inverse, np.concatenate(frequencies)).astype(np.float32)
        vectors = {
            "ids": to_binary_array(ids.astype(np.int32), offsets),
            "values": to_binary_array(values, offsets),
        }
        yield pa.record_batch({"doc_id": chunk["doc_id"]} | profile.signals() | vectors)


def _fit_shard(shard: pa.Table) -> pa.Table:
    """Minimise cross-entropy loss on one shard with Nesterov's accelerated gradient descent.

    The features form three L1-normalised groups, which allows a step size of one.
    """
    shard = shard.sort_by("doc_id")
    (ids, offsets), (values, _) = flatten_binary(
        shard["ids"], np.int32
    ), flatten_binary(shard["values"], np.float32)
    features, inverse = np.unique(ids, return_inverse=True)
    targets = shard["y"].to_numpy()
    lengths = np.diff(offsets)
    weights = previous_weights = np.zeros(len(features))
    for step in range(_TRAINING_STEPS):
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
        errors = (
            sigmoid(segment_sums(lookahead[inverse] * values, offsets)) - targets
        ) / len(shard)
        gradient = (
            np.bincount(inverse, np.repeat(errors, lengths) * values)
            + _L2_PENALTY * lookahead
        )
        previous_weights = weights
        weights = lookahead - gradient
    return pa.table({"feature": features.astype(np.int64), "weight": weights})

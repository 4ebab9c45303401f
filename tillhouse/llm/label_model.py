"""Estimate the reliability of overlapping labellers from their agreement alone (Dawid and Skene).

A labeller votes good (1), bad (-1) or abstains (0), at rates that depend on whether the document
is good. Abstentions must be modelled, or nothing could be learnt about a labeller that only ever
votes one way. Spark counts the vote patterns over all documents; there are at most
``3 ** labellers`` of them, and the counts are sufficient statistics for expectation-maximisation.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, BAD = 1, -1

_MAX_LABELLERS = 12
# Pseudocounts for bad votes, abstentions and good votes on good documents; reversed for bad ones.
_PRIOR = np.array([0.02, 0.3, 0.18])


def make_labeller(good: Column | None = None, bad: Column | None = None) -> Column:
    """Build a labeller from boolean conditions. It abstains where neither holds."""
    good, bad = (
        F.lit(False) if condition is None else condition for condition in (good, bad)
    )
    return F.when(bad, BAD).when(good, GOOD).otherwise(0)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class LabelModel(NamedTuple):
    """The class prior, with each labeller's accuracy and log-likelihood ratio per outcome."""

    good_share: float
    accuracies: dict[str, float]
    evidence: dict[str, list[float]]

    def posterior(self, labellers: Mapping[str, Column]) -> Column:
        """Return the probability that a document is good, given its votes."""
        log_odds = sum(
            F.get(F.lit(log_ratios), F.zeroifnull(labellers[name]).cast("int") - BAD)
            for name, log_ratios in self.evidence.items()
        )
        return 1 / (1 + F.exp(-log_odds) * (1 / self.good_share - 1))


def fit_label_model(df: DataFrame, labellers: Mapping[str, Column]) -> LabelModel:
    """Fit a ``LabelModel`` to the rows of ``df`` that have at least one vote."""
    if not 1 <= len(labellers) <= _MAX_LABELLERS:
        raise ValueError(f"Give from 1 to {_MAX_LABELLERS} labellers")
    patterns = df.groupBy(
        *(F.zeroifnull(labellers[name]).alias(name) for name in labellers)
    )
    table = (
        patterns.count().toArrow().sort_by([(name, "ascending") for name in labellers])
    )
    *vote_columns, doc_counts = (column.to_numpy() for column in table.columns)
    votes = np.column_stack(vote_columns)
    good_share, *labeller_stats = _expectation_maximisation(
        votes, doc_counts * votes.any(axis=1)
    )
    return LabelModel(
        good_share, *(dict(zip(labellers, stat.tolist())) for stat in labeller_stats)
    )


def _expectation_maximisation(votes: np.ndarray, doc_counts: np.ndarray) -> tuple:
    """Estimate the fields of a ``LabelModel``, starting from a soft majority vote."""
    outcomes = votes[:, :, None] == np.array([BAD, 0, GOOD])
    p_good = sigmoid(4 * votes.sum(axis=1))
    for _ in range(500):
        good_share = (doc_counts @ p_good + 1) / (doc_counts.sum() + 2)
        good_counts = np.tensordot(doc_counts * p_good, outcomes, 1) + _PRIOR
        bad_counts = np.tensordot(doc_counts * (1 - p_good), outcomes, 1) + _PRIOR[::-1]
        log_ratios = np.log(good_counts / good_counts[0].sum()) - np.log(
            bad_counts / bad_counts[0].sum()
        )
        log_odds = np.log(good_share / (1 - good_share)) + np.tensordot(
            outcomes, log_ratios
        )
        prev_p_good, p_good = p_good, sigmoid(log_odds)
        if np.abs(p_good - prev_p_good).max(initial=0) < 1e-9:
            break
    correct = good_counts[:, -1] + bad_counts[:, 0]
    incorrect = good_counts[:, 0] + bad_counts[:, -1]
    return float(good_share), correct / (correct + incorrect), log_ratios

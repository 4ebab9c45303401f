"""Mix data sources according to target weights, with exact word budgets.

Each source is range-sorted by a seeded hash to randomise its order, and distributed prefix sums
give each document's word offset. A source is repeated for as many full epochs as its budget allows,
then the final epoch is truncated at the budget, mid-document if necessary. Large sources span many
range partitions, and not even the list of sources is collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import WORD, stored, texts
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import RunningAggregate, with_preceding_aggregates

_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weights`` to the sources round-robin.

    Sources are ordered by code point, nulls last.
    """
    sources = docs.filter(F.col("doc_id").isNotNull()).select(
        "source", F.lit(1).alias("one")
    )
    ranked = with_preceding_aggregates(
        sources.distinct(),
        [F.asc_nulls_last("source")],
        rank=RunningAggregate(F.sum, "one"),
    )
    weight_index = (F.zeroifnull("rank") % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, weights))), weight_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the words to sample per document for a mix of ``size_ratio`` times the corpus size.

    ``docs`` must also have a ``source`` column; null is treated as a regular source. ``weights``
    has ``source`` and ``weight`` columns. Weights are summed per source, and sources without a
    positive weight are excluded. Each source is capped at ``max_epochs`` epochs, and any shortfall
    is redistributed among the others by weight. A source's budget is its target rounded to a whole
    word.

    Returns one row per document: ``doc_id``, ``size`` (word count, zero for a null text),
    ``source_size``, ``target`` (for its source), ``taken`` (sampled words, including repeats) and
    ``source``. The result depends on the ids and the ``seed``, not on input partitioning.

    Rows are deduplicated by ``doc_id``, keeping the maximum text. Rows with a null ``doc_id`` and
    extra columns of any name are ignored. Empty input returns no rows.
    """
    word_counts = stored(
        texts(docs, "source").select(
            "doc_id",
            "source",
            F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"),
        )
    )
    sort_keys = ["source", F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    prefix_sums = stored(
        with_preceding_aggregates(
            word_counts, sort_keys, before=RunningAggregate(F.sum, "size")
        ).fillna(0, "before")
    )
    sources = prefix_sums.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("before").alias("source_start")
    )
    targets = _compute_word_targets(sources, weights, size_ratio, max_epochs)

    n_words = F.col("size")
    budget = F.round("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    full_epochs = F.call_function("div", budget, source_size)
    remaining_budget = budget % source_size - (F.col("before") - F.col("source_start"))
    n_sampled = full_epochs * n_words + F.least(
        n_words, F.greatest(remaining_budget, F.lit(0))
    )
    return join_lookup(prefix_sums, targets, ["source"]).select(
        "doc_id", "size", "source_size", "target", n_sampled.alias("taken"), "source"
    )


def texts_per_epoch(text: Column, n_words: Column, n_sampled: Column) -> Column:
    """Return an array of the sampled text for each epoch. Only the last may be truncated."""
    n_words = F.greatest(n_words, F.lit(1))
    full_copies = F.array_repeat(
        text, F.call_function("div", n_sampled, n_words).cast("int")
    )
    remainder = (n_sampled % n_words).cast("int")
    prefix = F.array_join(F.slice(F.split(text, _WORD_END), 1, remainder), "")
    return F.when(remainder == 0, full_copies).otherwise(
        F.array_append(full_copies, prefix)
    )


def _compute_word_targets(
    sources: DataFrame, weights: DataFrame, size_ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate words to sources in proportion to weight, up to each one's limit (water-filling).

    With sources sorted by how soon they reach their limit, capping one raises the level (words per
    unit of weight) if it is saturated and lowers it otherwise, so the maximum level is correct.
    """
    weight, limit = F.col("weight"), F.col("limit")
    positive_weights = (
        weights.groupBy("source")
        .agg(F.sum("weight").alias("weight"))
        .filter(weight > 0)
    )
    sources = stored(
        join_lookup(sources, positive_weights, ["source"], "left")
        .withColumn("weight", F.zeroifnull(weight).cast("double"))
        .withColumn("limit", F.col("source_size") * max_epochs)
    )
    total_words, total_weight = (
        x or 0 for x in sources.agg(F.sum("source_size"), F.sum(weight)).first()
    )
    running_totals = with_preceding_aggregates(
        sources.filter(weight > 0),
        [limit / weight, "source"],
        supplied=RunningAggregate(F.sum, "limit"),
        set_aside=RunningAggregate(F.sum, "weight"),
    )
    remaining_weight = F.greatest(total_weight - F.zeroifnull("set_aside"), weight)
    candidate_levels = (
        size_ratio * total_words - F.zeroifnull("supplied")
    ) / remaining_weight
    level = running_totals.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = F.least(limit.cast("double"), weight * level)
    return sources.select(
        "source", "source_size", "source_start", target.alias("target")
    )

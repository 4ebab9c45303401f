"""Predict categories from product names for sales that arrive without one.

A name seen in training gets its most frequent category. Unseen names are classified with naive
Bayes on their words. The model counts distinct names rather than sales, so a best seller carries
the same weight as any other product. It is stored as a table joined on word, so the vocabulary
size is not limited.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.rankings import top_n_per_group
from tillhouse.workspace import materialize

# Pseudocount added to each word, distributed across categories in proportion to their priors.
# Smoothing prevents a single rare word from dominating the prediction.
_SMOOTHING_PSEUDOCOUNT = 2.0


def predict_categories(sales: DataFrame, training_filter: Column) -> DataFrame:
    """Predict a category for each product name, training on sales that match ``training_filter``.

    ``in_training`` indicates whether the name had a label in the training set. The prediction is
    null only if there is no labelled training data.
    """
    label = F.when(training_filter & (F.col("category") != ""), F.col("category"))
    label_counts = (
        sales.filter(F.col("product_name").isNotNull())
        .groupBy("product_name", label.alias("label"))
        .count()
    )
    frequency_order = [F.isnull("label"), F.desc("count"), "label"]
    names = materialize(
        top_n_per_group(label_counts, ["product_name"], frequency_order).select(
            "product_name", "label"
        )
    )
    labelled = names.filter(F.col("label").isNotNull())
    priors = labelled.groupBy("label").agg(
        (F.count("*") / labelled.count()).alias("prior")
    )
    predictions = _classify(
        names.filter(F.col("label").isNull()).drop("label"), labelled, priors
    )

    majority_label = (
        priors.orderBy(F.desc("prior"), "label").select("label").limit(1).scalar()
    )
    return names.join(predictions, "product_name", "left").select(
        "product_name",
        F.col("label").isNotNull().alias("in_training"),
        F.coalesce("label", "guess", majority_label).alias("predicted_category"),
    )


def _classify(names: DataFrame, labelled: DataFrame, priors: DataFrame) -> DataFrame:
    """Return the most probable category for each name that shares a word with a labelled name.

    A word contributes the same score to every category it never occurred in, so only observed
    (word, category) pairs need to be stored and joined.
    """
    word_counts = join_lookup(
        _tokenize_names(labelled).groupBy("word", "label").count(), priors, ["label"]
    )
    word_score = F.log1p(F.col("count") / (F.col("prior") * _SMOOTHING_PSEUDOCOUNT))
    scores = (
        join_lookup(_tokenize_names(names), word_counts, ["word"])
        .groupBy("product_name", "label")
        .agg((F.log(F.max("prior")) + F.sum(word_score)).alias("score"))
    )
    # Round scores to nine decimals so that summation order cannot break ties.
    top_scores = top_n_per_group(
        scores, ["product_name"], [F.round("score", 9).desc(), "label"]
    )
    return top_scores.select("product_name", F.col("label").alias("guess"))


def _tokenize_names(names: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return names.withColumn("word", F.explode(F.array_distinct(words)))

"""Profile raw sales for missing values, duplicates, spelling variants and partition skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.dates import parse_date_strict
from tillhouse.functions.money import is_finite
from tillhouse.functions.text import is_blank, normalize_label
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.folders import normalize_partition_values
from tillhouse.workspace import materialize

LABEL_COLUMNS = ("product_name", "category", "region")


def profile_columns(sales: DataFrame) -> DataFrame:
    """Return exact counts of rows, nulls, distinct values and unusable values for each column.

    One scan computes value counts for all columns, so validity checks run once per distinct value.
    """
    columns = schemas.SALES.names
    value_counts = sales.groupingSets([[name] for name in columns], *columns).agg(
        F.count("*").alias("rows")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("rows"))))

    # The grouping sets count each sale once per column.
    row_count = F.call_function(
        "div", count_rows_where(F.lit(True)), F.lit(len(columns))
    )
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - count_rows_where(F.col(name).isNotNull())).alias("null_count"),
            F.count(name).alias("distinct_count"),
            count_rows_where(F.col(name).isNotNull() & _is_unusable(name)).alias(
                "unusable_count"
            ),
        )
        for name in columns
    ]
    return value_counts.agg(F.array(profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def find_duplicate_ids(sales: DataFrame) -> DataFrame:
    """Return duplicate ids with their row count, version count and differing columns.

    One version means exact duplicates. Several mean that the id was reused or the sale was updated.
    Most ids are unique, so ids are counted first and full rows are compared only for duplicates.
    """
    sales_with_id = sales.filter(F.col("id").isNotNull())
    duplicate_ids = materialize(
        sales_with_id.groupBy("id").count().filter(F.col("count") > 1).select("id")
    )
    value_columns = [name for name in sales.columns if name != "id"]
    versions = (
        join_lookup(sales_with_id, duplicate_ids, ["id"], "semi")
        .groupBy("id", *value_columns)
        .count()
    )

    def has_multiple_values(name: str) -> Column:
        is_partly_null = (F.count(name) > 0) & (F.count(name) < F.count("*"))
        return is_partly_null | (F.min(name) != F.max(name))

    differing_columns = F.concat_ws(
        ",", *(F.when(has_multiple_values(name), name) for name in value_columns)
    )
    return (
        versions.groupBy("id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            differing_columns.alias("differing_columns"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_spelling_variants(
    sales: DataFrame, columns: Sequence[str] = LABEL_COLUMNS, weight: Column | int = 1
) -> DataFrame:
    """Find labels that differ from one another only in case, whitespace or Unicode form.

    ``usual_spelling`` is the most frequent variant, with ties broken by ascending sort order. For
    pre-aggregated input, ``weight`` is the number of rows that each input row represents.
    """
    spelling_counts = materialize(
        sales.select(F.lit(weight).alias("weight"), *columns)
        .unpivot("weight", list(columns), "column_name", "spelling")
        .filter(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(F.sum("weight").alias("row_count"))
        .withColumn("label", normalize_label(F.col("spelling")))
    )
    most_frequent = F.min_by("spelling", F.struct(-F.col("row_count"), "spelling"))
    labels_with_variants = (
        spelling_counts.groupBy("column_name", "label")
        .agg(most_frequent.alias("usual_spelling"), F.count("*").alias("variants"))
        .filter(F.col("variants") > 1)
    )
    return join_lookup(
        spelling_counts, labels_with_variants, ["column_name", "label"]
    ).select("column_name", "spelling", "row_count", "usual_spelling")


def measure_partition_skew(
    df: DataFrame, partition_columns: Sequence[str] = schemas.CATEGORY_REGION_COLUMNS
) -> DataFrame:
    """Return each output partition's row count, share of the total and ratio to the median."""
    partition_counts = materialize(
        normalize_partition_values(df, partition_columns)
        .groupBy(*partition_columns)
        .agg(F.count("*").alias("row_count"))
    )
    # The median buffers the distinct counts in memory; n rows yield at most sqrt(2n) of them.
    total, median = partition_counts.agg(
        F.sum("row_count"), F.median("row_count")
    ).first()
    row_count = F.col("row_count")
    return partition_counts.withColumns(
        {"row_share": row_count / total, "times_median": row_count / median}
    )


def _is_unusable(name: str) -> Column:
    value = F.col(name)
    if name in LABEL_COLUMNS:
        return is_blank(value)
    if name == "price":
        return ~is_finite(value)
    if name == "sale_date":
        return parse_date_strict(value).isNull()
    return F.lit(False)

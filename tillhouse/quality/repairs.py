"""Repair issues found by profiling: non-standard date formats and inconsistent label spellings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_date_lenient, parse_date_strict
from tillhouse.operators.joins import join_lookup
from tillhouse.quality.profiles import LABEL_COLUMNS, find_spelling_variants
from tillhouse.workspace import materialize


def repair_invalid_dates(sales: DataFrame) -> DataFrame:
    """Return the sales with a non-null but invalid date, adding a ``repaired_date`` column.

    All date-based reports exclude these sales. The repaired date is null if the format is unknown
    or the date does not exist.
    """
    raw_date = F.col("sale_date")
    invalid_sales = sales.filter(
        raw_date.isNotNull() & parse_date_strict(raw_date).isNull()
    )
    return invalid_sales.withColumn("repaired_date", parse_date_lenient(raw_date))


def normalize_spellings(
    sales: DataFrame, columns: Sequence[str] = LABEL_COLUMNS, weight: Column | int = 1
) -> DataFrame:
    """Replace each label with its most frequent case, whitespace or Unicode variant.

    The lookup tables contain only non-canonical spellings, which keeps them small.
    """
    variants = find_spelling_variants(sales, columns, weight)
    corrections = materialize(
        variants.filter(F.col("spelling") != F.col("usual_spelling"))
    )
    for column in columns:
        # Materialize per column so a large product lookup does not force a shuffle for the others.
        lookup = materialize(
            corrections.filter(F.col("column_name") == column).select(
                F.col("spelling").alias(column), "usual_spelling"
            )
        )
        sales = (
            join_lookup(sales, lookup, [column], "left")
            .withColumn(column, F.coalesce("usual_spelling", column))
            .drop("usual_spelling")
        )
    return sales

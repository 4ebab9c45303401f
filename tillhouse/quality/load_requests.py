"""Validate requests to load a CSV file into one partition of the monthly table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.workspace import materialize

_YEAR_PATTERN = "year=([0-9]{1,4})"
_MONTH_PATTERN = "month=([0-9]{1,4})"
_MONTH_SPEC_PATTERN = (
    rf"(?i)\A({_YEAR_PATTERN},{_MONTH_PATTERN}|{_MONTH_PATTERN},{_YEAR_PATTERN})\z"
)

_LEADING_ID_PATTERN = r'\A("?)([+-]?[0-9]+)\1(,|\z)'


def validate_requests(requests: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Add a ``status`` to each request, plus ``year`` and ``month`` when the status is ``ok``.

    The other statuses are ``missing_argument``, ``missing_file`` and ``bad_spec``. A valid spec
    sets only year and month, like ``year=2024,month=1``; order, case and spaces are ignored.
    """
    files = file_lines.select("file_id").distinct().withColumn("delivered", F.lit(True))
    spec = F.replace("partition_spec", F.lit(" "))
    is_missing_argument = F.col("file_id").isNull() | (
        F.coalesce("partition_spec", F.lit("")) == ""
    )
    status = (
        F.when(is_missing_argument, "missing_argument")
        .when(F.col("delivered").isNull(), "missing_file")
        .when(~spec.rlike(_MONTH_SPEC_PATTERN), "bad_spec")
        .otherwise("ok")
    )
    partition_values = {
        name: F.when(
            status == "ok", F.regexp_extract(spec, f"(?i){pattern}", 1).try_cast("int")
        )
        for name, pattern in (("year", _YEAR_PATTERN), ("month", _MONTH_PATTERN))
    }
    validated = requests.join(files, "file_id", "left").withColumns(
        {"status": status} | partition_values
    )
    return validated.drop("delivered")


def compute_id_overlap(
    existing_sales: DataFrame, requests: DataFrame, file_lines: DataFrame
) -> DataFrame:
    """Count distinct sale ids per valid request: file only, shared, and target partition only.

    An append would duplicate the ``shared_ids``, and an overwrite would delete the ``lost_ids``.
    """
    key_columns = ["file_id", *schemas.MONTH]
    validated = validate_requests(requests, file_lines)
    valid_requests = materialize(
        validated.filter(F.col("status") == "ok").select("load_id", *key_columns)
    )
    targets = valid_requests.select(key_columns).distinct()

    sale_id = F.regexp_extract("line_text", _LEADING_ID_PATTERN, 2).try_cast("long")
    incoming_ids = file_lines.select(
        "file_id", sale_id.alias("id"), F.lit(True).alias("from_file")
    )
    existing_ids = existing_sales.select(
        *schemas.MONTH, "id", F.lit(False).alias("from_file")
    )
    all_ids = union_all(
        [
            incoming_ids.join(targets, "file_id"),
            existing_ids.join(targets, list(schemas.MONTH)),
        ]
    )
    id_flags = (
        all_ids.filter(F.col("id").isNotNull())
        .groupBy(*key_columns, "id")
        .agg(
            F.bool_or("from_file").alias("in_file"),
            F.bool_and("from_file").alias("only_in_file"),
        )
    )
    counts = id_flags.groupBy(*key_columns).agg(
        F.count_if("only_in_file").alias("new_ids"),
        F.count_if(F.col("in_file") & ~F.col("only_in_file")).alias("shared_ids"),
        F.count_if(~F.col("in_file")).alias("lost_ids"),
    )
    return (
        join_lookup(valid_requests, counts, key_columns, "left")
        .drop("file_id")
        .fillna(0)
    )

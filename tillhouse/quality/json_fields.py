"""Profile the fields in JSON files. Tables silently ignore fields missing from their schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_lines import (
    json_object_or_null,
    parse_tagged_fields,
    strip_type_tag,
)
from tillhouse.functions.partition_paths import is_data_file
from tillhouse.sources.layouts import SALES_AS_JSON, Layout

# JSON types by a value's first character, after strings are tagged. Anything else is a number.
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def profile_json_fields(lines: DataFrame, layout: Layout = SALES_AS_JSON) -> DataFrame:
    """Count lines and files per top-level field and JSON type, flagging fields in the schema.

    ``lines`` contains ``(file_path, line_text)`` rows. Only complete JSON objects in the table's
    data files are counted.
    """
    field_names = F.transform(F.map_keys("fields"), strip_type_tag)
    field_types = F.transform(F.map_values("fields"), _json_type)
    # A file has few distinct record schemas, so aggregate by schema before exploding.
    schema_counts = (
        lines.filter(is_data_file(F.col("file_path"), layout.partition_columns))
        .select(
            "file_path",
            parse_tagged_fields(json_object_or_null("line_text")).alias("fields"),
        )
        .select("file_path", field_names.alias("names"), field_types.alias("kinds"))
        .groupBy("file_path", "names", "kinds")
        .agg(F.count("*").alias("lines"))
    )
    # If a record has duplicate keys, use the first occurrence.
    field_type = F.element_at(
        "kinds", F.array_position("names", F.col("field_name")).cast("int")
    )
    declared_fields = [
        name for name in layout.schema.names if name not in layout.partition_columns
    ]
    return (
        schema_counts.withColumn("field_name", F.explode(F.array_distinct("names")))
        .groupBy("field_name", field_type.alias("json_type"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_distinct("file_path").alias("file_count"),
        )
        .withColumn("is_declared", F.col("field_name").isin(declared_fields))
    )


def _json_type(value: Column) -> Column:
    types_by_prefix = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    type_name = F.coalesce(types_by_prefix[F.substring(value, 1, 1)], F.lit("number"))
    return F.when(value.isNull(), "null").otherwise(type_name)

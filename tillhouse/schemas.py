"""Explicit schema definitions. The library never infers a schema from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with new columns appended.

    Columns that already exist take the new type and keep their position.
    """
    return build_schema(**{field.name: field.dataType for field in schema} | columns)


SALES = build_schema(
    id=LongType(),
    product_name=StringType(),
    category=StringType(),
    price=DoubleType(),
    quantity=IntegerType(),
    sale_date=StringType(),
    region=StringType(),
)

ENRICHED_SALES = extend_schema(
    SALES,
    sale_date=DateType(),
    total_sale_amount=DoubleType(),
    price_category=StringType(),
)

SALES_FEED = extend_schema(SALES, feed_id=LongType(), sent_at=TimestampNTZType())

MONTHLY_SALES = build_schema(
    id=LongType(),
    product=StringType(),
    amount=DoubleType(),
    sale_date=StringType(),
    year=IntegerType(),
    month=IntegerType(),
)

CATEGORY_STATS = build_schema(
    category=StringType(),
    product_count=LongType(),
    total_quantity=LongType(),
    avg_price=DoubleType(),
    total_revenue=DoubleType(),
)

REGION_STATS = build_schema(
    region=StringType(),
    sale_count=LongType(),
    total_revenue=DoubleType(),
    avg_sale_amount=DoubleType(),
)

CATEGORY_REGION_STATS = build_schema(
    category=StringType(),
    region=StringType(),
    sale_count=LongType(),
    total_revenue=DoubleType(),
)

NUMBERED_FILE_LINES = build_schema(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)

NAMED_FILE_LINES = build_schema(
    file_path=StringType(), line_no=LongType(), line_text=StringType()
)

LOAD_REQUESTS = build_schema(
    load_id=LongType(),
    file_id=LongType(),
    partition_spec=StringType(),
    is_overwrite=BooleanType(),
)

TABLE_REQUESTS = build_schema(
    request_id=LongType(),
    database_name=StringType(),
    table_name=StringType(),
    column_list=StringType(),
    partition_list=StringType(),
    storage_format=StringType(),
    folder=StringType(),
)

# Partition columns for the warehouse's two sales partitioning schemes.
CATEGORY_REGION_COLUMNS = ("category", "region")
MONTH = ("year", "month")

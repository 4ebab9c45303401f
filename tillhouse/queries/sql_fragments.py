"""Warehouse business rules as DuckDB SQL fragments, shared by the reference queries for tests."""


def day_sql(expr: str = "sale_date") -> str:
    """Build SQL that parses a valid date in strict ``yyyy-MM-dd`` format, or else yields null."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END)"
    )


def money_sql(expr: str) -> str:
    """Build SQL that rounds to cents in decimal to match Spark; DuckDB rounds doubles in binary."""
    return f"coalesce(round(try_cast({expr} AS DECIMAL(38, 10)), 2)::DOUBLE, {expr})"


def finite_sum_sql(expr: str = "price * quantity") -> str:
    return f"coalesce(sum({expr}) FILTER (isfinite({expr})), 0)"


def field_sql(position: int, data_type: str = "VARCHAR") -> str:
    """Build SQL that extracts a typed field from ``split_lines_sql`` output, or null if invalid."""
    field = f"fields[{position}]"
    if data_type == "VARCHAR":
        return field
    double_pattern = r"NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    pattern = double_pattern if data_type == "DOUBLE" else "[+-]?[0-9]+"
    cast_expr = f"try_cast({field} AS {data_type})"
    return f"(CASE WHEN regexp_full_match({field}, '{pattern}') THEN {cast_expr} END)"


def split_lines_sql(table: str) -> str:
    """Build SQL that splits non-blank CSV lines into ``fields``, numbered per file as ``nth``."""
    return rf"""(
        SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS nth,
            list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
                lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '\"', '"'), f), '')
            ) AS fields
        FROM {table} WHERE trim(line_text, ' ') <> ''
    )"""


def enriched_sql(sales: str) -> str:
    return f"""(
        SELECT * REPLACE ({day_sql()} AS sale_date), price * quantity AS total_sale_amount,
            {PRICE_BAND} AS price_category
        FROM {sales}
    )"""


def partition_round_trip_sql(sales: str) -> str:
    """Sales as a folder partitioned by category and region gives them back."""
    return f"""(
        SELECT id, product_name, nullif(category, '') AS category, price, quantity, sale_date,
            nullif(region, '') AS region
        FROM {sales}
    )"""


def category_stats_sql(sales: str) -> str:
    return f"""
        SELECT category, count(*) AS product_count, sum(quantity)::BIGINT AS total_quantity,
            {money_sql("avg(price)")} AS avg_price, {TOTAL_REVENUE} AS total_revenue
        FROM {sales} GROUP BY category
    """


SALES_COLUMNS = "id, product_name, category, price, quantity, sale_date, region"

PRICE_BAND = "if(price >= 500, 'Expensive', if(price >= 100, 'Medium', 'Cheap'))"

TOTAL_REVENUE = money_sql("sum(price * quantity)")

FINITE_REVENUE = money_sql(finite_sum_sql())

DATED_SALES = f"""(
    SELECT * REPLACE ({day_sql()} AS sale_date) FROM sales_data WHERE {day_sql()} IS NOT NULL
)"""

HAS_USABLE_PRICE = "(product_name IS NOT NULL AND isfinite(price) AND price > 0)"

MONTHLY_ROWS = f"""(
    SELECT id, product_name AS product, price * quantity AS amount, sale_date,
        year({day_sql()})::INT AS year, month({day_sql()})::INT AS month
    FROM sales_data WHERE {day_sql()} IS NOT NULL
)"""

MERGED_SALES = f"""(
    SELECT {SALES_COLUMNS} FROM sales_data ANTI JOIN sales_feed USING (id)
    UNION ALL
    SELECT {SALES_COLUMNS} FROM sales_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, feed_id DESC) = 1
)"""

TYPED_SALES_FIELDS = f"""
    {field_sql(1, "BIGINT")} AS id, {field_sql(2)} AS product_name, {field_sql(3)} AS category,
    {field_sql(4, "DOUBLE")} AS price, {field_sql(5, "INT")} AS quantity,
    {field_sql(6)} AS sale_date, {field_sql(7)} AS region
"""

CSV_SALES = f"""(
    SELECT file_id, {TYPED_SALES_FIELDS} FROM {split_lines_sql("sales_csv_lines")} WHERE nth > 1
)"""

# Lines of the archive files that a table reads; ``object`` is null for a malformed line.
ARCHIVE_LINES = """(
    SELECT *, trim(line_text, ' ') <> '' AS filled,
        CASE WHEN json_valid(line_text) AND ltrim(line_text) LIKE '{%' THEN line_text END AS object,
        nullif(url_decode(split_part(file_path, '/', 1)[10:]), '__HIVE_DEFAULT_PARTITION__')
            AS category,
        nullif(url_decode(split_part(file_path, '/', 2)[8:]), '__HIVE_DEFAULT_PARTITION__')
            AS region
    FROM archive_json_lines
    WHERE regexp_full_match(file_path, 'category=[^/]+/region=[^/]+/[^/._][^/]*')
)"""

SPELLING_VARIANTS = r"""(
    WITH spellings AS (
        SELECT column_name, spelling, count(*) AS row_count,
            trim(regexp_replace(lower(nfc_normalize(spelling)), '[ \t\r\n]+', ' ', 'g'), ' ')
                AS label
        FROM (
            SELECT unnest(['product_name', 'category', 'region']) AS column_name,
                unnest([product_name, category, region]) AS spelling
            FROM sales_data
        )
        WHERE spelling IS NOT NULL GROUP BY column_name, spelling
    )
    SELECT column_name, spelling, row_count,
        first(spelling) OVER (PARTITION BY column_name, label ORDER BY row_count DESC, spelling)
            AS usual_spelling
    FROM spellings QUALIFY count(*) OVER (PARTITION BY column_name, label) > 1
)"""

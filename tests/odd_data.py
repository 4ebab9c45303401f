"""Small edge-case test datasets. All rows, valid or malformed, are synthetic."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.datasets import DATASETS, dataset_path

HEADER = "id,product_name,category,price,quantity,sale_date,region"

TYPICAL_NAMES = ["Desk Lamp", "Kettle", "Café Mug"]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "desk  lamp",
    " Desk\tLamp ",
    "Cafe\u0301 Mug",
    '12" Pan, "deep"',
    "two\nlines\r\n",
    "back\\slash\\",
    "\\N",
    "\uff21 wide",
    "\U0001f9f8 bear",
    "long " * 2000,
]
TYPICAL_CATEGORY_REGIONS = [
    ("Electronics", "North"),
    ("Toys, Games", "Ashvarra"),
    ("Electronics", "Ashvarra"),
]
EDGE_CASE_CATEGORY_REGIONS = [
    (None, None),
    ("", "North"),
    (None, "North"),
    ("Electronics", ""),
    ("electronics ", " "),
    ("07", "7"),
    ("7", "07"),
    ("a/b=c%2F", "it's ${x}+"),
    ("Jüngst\t[*]", "null"),
]
TYPICAL_PRICES = [8.0, 9.5, 12.25, 99.75, 100.0, 499.75, 500.0]
EDGE_CASE_PRICES = [
    None,
    None,
    0.0,
    -0.0,
    -3.5,
    0.25,
    95000.0,
    math.nan,
    math.inf,
    -math.inf,
]
TYPICAL_QUANTITIES = [1, 2, 3, 7]
EDGE_CASE_QUANTITIES = [None, 0, -2, 2**31 - 1]
TYPICAL_DATES = [
    "2023-01-31",
    "2023-12-29",
    "2024-01-01",
    "2024-01-03",
    "2024-02-29",
    "2024-12-10",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2024-1-5",
    "2024-02-30",
    " 2024-01-01",
    "2024-01-01\n",
    "2024-01-01 10:00",
    "٢٠٢٤-01-01",
    "1582-10-10",
]

CSV_FILES = {
    1: [
        "",
        "  ",
        HEADER,
        "1,Kettle,Electronics,500,2,2024-01-03,North",
        '2,"12\\" Pan, deep","Toys, Games",9.5,-1,2024-02-30,Ashvarra',
        "3, padded ,07,NaN,1,2024-1-5,7",
        "",
        HEADER,
        "4,Kettle,Electronics,$3.00,2.5,2024-01-03,North",
        "99999999999999999999,Kettle,,1e2,2147483648,,",
        "5,short",
        "6,Kettle,Electronics,8,1,2024-01-03,North,extra",
        '7,"",Electronics,"3,50",two,2024-01-03,""',
        ",,,,,,",
        "\t",
        "11,Kettle,Electronics,5d,1,2024-01-03,North",
        "12,Kettle,Electronics,12f,1,2024-01-03,North",
        "13,Kettle,Electronics,0x1p3,\u0663,2024-01-03,North",
        "#8,Kettle,Electronics,8,1,2024-01-03,North",
        "1,Kettle,Electronics,500,2,2024-01-03,North",
    ],
    2: [
        "ID, Product_Name,category,quantity,price,sale_date,region",
        "9,Mug,Food,2,9.5,x,North",
    ],
    3: [
        "10,Mug,Food,1,1,2024-01-01,North",
        "5000000000,\U0001f9f8,a/b,.5,+3,2023-12-29,North",
    ],
    -4: [HEADER],
    6: ["\t", "14,Mug,Food,1,1,2024-01-01,North", "15,Mug,Food,1,1,2024-01-01,North"],
    5000000000: ["", "   "],
}

ARCHIVE_FILES = {
    "category=Electronics/region=North/a.json": [
        '{"id":1,"product_name":"Kettle","price":8.5,"quantity":2,"sale_date":"2024-01-03"}',
        '{"id":1,"product_name":"Kettle","price":8.5,"quantity":2,"sale_date":"2024-01-03"}',
        "",
        '{"id":2,"product_name":"cut of',
        '[{"id":1},{"id":2}]',
        "[]",
        "\t",
        '{"id":3,"channel":"web"} junk',
        '{"id":8}]',
        '{"id":9,"delivery":{"days":3,"a":1,"a":2},"tags":[]}',
        '{"id":3,"price":"n/a","quantity":1,"channel":"web","tags":["a"],"gift":true}',
    ],
    "category=Electronics/region=North/b": [
        '{"id":5000000000,"channel":null,"delivery":{"d":1}}'
    ],
    "category=Electronics/region=North/.a.json.tmp": ['{"id":90}'],
    "category=Electronics/region=North/_SUCCESS": ['{"id":91}'],
    "category=Electronics/region=South/blank.json": ["", "  "],
    "category=07/region=__HIVE_DEFAULT_PARTITION__/a.json": [
        '{"product_name":""}',
        "{}",
        "words",
    ],
    "category=7/region=a%2Fb c/a.json": [
        '{"product_name":"\U0001f9f8 \\"x\\"","channel":""}'
    ],
    "category=Toys, Games/region=Jüngst/a.json": [
        '{"id":4,"price":"NaN","Channel":"x"}'
    ],
    "category=Toys%2C Games/region=J%C3%BCngst/a.json": ['{"id":7}'],
    "_temporary/0/category=Food/region=North/a.json": ['{"id":92}'],
    "category=Food/stray.json": ['{"id":93}'],
    "category=Food/region=South/deeper/a.json": ['{"id":94}'],
    "category=Food/region=South/a.json": ['{"id":6}'],
    "notes.txt": ["not a sale"],
}

LOAD_FILES = {
    1: [
        "1,Kettle,8.5,2024-01-03",
        '2,"Pan, \\"deep\\"",NaN,2024-1-5',
        "",
        "x, Mug ,$3,",
        "3",
    ]
    + ["\t", "4,Mug,5d,", "5,Mug,0x1p3,", "\ufeff6,Mug,12f,"],
    2: ["1,Kettle,9.5,2023-12-29,extra", "1,Kettle,9.5,2023-12-29,extra", '"70",,-1,'],
    3: ["", "  "],
    4: ["80,never requested,1,2024-01-01"],
}

LOAD_REQUESTS = [
    (9, 2, "year=2024,month=1", None),
    (1, 1, "year=2024,month=1", False),
    (2, 2, " MONTH = 01 , Year=2024", True),
    (3, 3, "year=2024,month=2", True),
    (4, 3, "year=2030,month=1", False),
    (5, 2, "year=0,month=9999", False),
    (6, None, "year=2024,month=1", True),
    (7, 77, "year=2024,month=1", True),
    (8, 1, "year=2024", True),
    (10, 1, "", True),
    (11, 1, " ", True),
    (12, 1, "year=2024,month=1\n", True),
    (13, 1, "year=2024,month=12345", False),
]

TABLE_REQUESTS = [
    (
        5,
        "Odd_Shop",
        "Takings",
        " ID  BigInt , note string",
        "Day int,region string",
        "ORC",
        "a/b",
    ),
    (1, "odd_shop", "takings", "id int", "year int", None, None),
    (2, "", "odd_rolls", "select double", "table string", "TextFile", ""),
    (3, None, "x; --", "id int", "year int", "parquet", None),
    (4, "odd_shop", "twice", "id int", "ID int", "parquet", None),
    (6, "odd_shop", "takings", "id dubble", "year int", "parquet", None),
    (7, "odd_shop", "sheet", "id int", "year int", "spreadsheet", None),
    (8, "odd_shop", "trailing", "id int,", "year int", "parquet", None),
    (9, "odd_shop", None, None, "", None, None),
]


def build_edge_case_datasets() -> dict[str, list[tuple]]:
    """Return deterministic rows for all eight datasets, keyed by dataset name."""
    rng = random.Random(7)

    def sample_value(typical_values: Sequence, edge_cases: Sequence) -> object:
        return rng.choice(edge_cases if rng.random() < 0.3 else typical_values)

    def generate_sale(ids: range) -> tuple:
        category, region = sample_value(
            TYPICAL_CATEGORY_REGIONS, EDGE_CASE_CATEGORY_REGIONS
        )
        return (
            sample_value(ids, [None, 1, -1, 2**63 - 1]),
            sample_value(TYPICAL_NAMES, EDGE_CASE_NAMES),
            category,
            sample_value(TYPICAL_PRICES, EDGE_CASE_PRICES),
            sample_value(TYPICAL_QUANTITIES, EDGE_CASE_QUANTITIES),
            sample_value(TYPICAL_DATES, EDGE_CASE_DATES),
            region,
        )

    def generate_timestamp() -> datetime:
        seconds = rng.choice([0, 0.5, 3599.999999, 3600, 86400 * 20])
        return datetime(2024, 1, 1, 23) + timedelta(seconds=seconds)

    def generate_monthly_sale() -> tuple:
        sale_id, name, _, amount, _, sale_date, _ = generate_sale(range(40))
        year, month = rng.choice([(2023, 13), (2024, 1), (2024, 2), (2024, 4)])
        return sale_id, name, amount, sale_date, year, month

    sales_rows = [generate_sale(range(400)) for _ in range(400)]
    feed_rows = [generate_sale(range(350, 450)) for _ in range(120)]
    monthly_rows = [generate_monthly_sale() for _ in range(150)]
    return {
        "sales_data": sales_rows + sales_rows[:20] + [(None,) * 7],
        "sales_feed": [
            (*row, 3 * n - 9, generate_timestamp())
            for n, row in enumerate(feed_rows + feed_rows[:30])
        ],
        "monthly_sales": monthly_rows + monthly_rows[:20],
        "sales_csv_lines": build_line_rows(CSV_FILES),
        "archive_json_lines": build_line_rows(ARCHIVE_FILES),
        "load_file_lines": build_line_rows(LOAD_FILES),
        "load_requests": LOAD_REQUESTS,
        "table_requests": TABLE_REQUESTS,
    }


def build_line_rows(files: Mapping[object, Sequence[str]]) -> list[tuple]:
    """Return ``(file, line_no, line_text)`` rows in reverse order, with gaps in line numbers."""
    rows = [
        (file, 10 * n, line)
        for file, lines in files.items()
        for n, line in enumerate(lines)
    ]
    return rows[::-1]


def write_datasets(data_dir: Path, datasets: Mapping[str, Sequence[tuple]]) -> str:
    """Write each dataset to ``data_dir`` as Parquet. Omitted datasets are written with no rows."""
    for name, schema in DATASETS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in datasets.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, dataset_path(str(data_dir), name))
    return str(data_dir)

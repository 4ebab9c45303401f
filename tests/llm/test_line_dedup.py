"""Tests for line deduplication against hand-computed results and reference SQL."""

import duckdb
import pytest

from tests.comparison import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    documents,
    generate_prose,
)
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps

FORTY_CHAR_LINE = "a line of exactly forty characters: 1234"


def test_drops_only_long_lines_repeated_in_five_documents(spark, assert_built_in):
    short = "é" * 39
    rare = "r" * 40
    accented = "é" * 40
    texts = {
        1: f"{FORTY_CHAR_LINE}\n{short}\n{rare}\n{rare}\n{accented}",
        2: f" \t{FORTY_CHAR_LINE.upper()}\r\n{short}\n{rare}\n{accented}",
        3: f"{short}\n{FORTY_CHAR_LINE}\n\n{FORTY_CHAR_LINE}\n{rare}\n{accented}\n",
        4: FORTY_CHAR_LINE,
        5: f"{short}\n{rare}\n{accented}",
        9: f"{FORTY_CHAR_LINE}\n{FORTY_CHAR_LINE}\n{short}\n{accented.upper()}",
        10: None,
    }
    result = drop_repeated_lines(with_edge_cases(documents(spark, texts)))
    expected = [
        (1, 5, 1, f"{short}\n{rare}\n{rare}\n{accented}"),
        (2, 4, 1, f"{short}\n{rare}\n{accented}"),
        (3, 7, 2, f"{short}\n\n{rare}\n{accented}\n"),
        (4, 1, 1, ""),
        (5, 3, 0, texts[5]),
        (9, 4, 0, texts[9]),
        (10, 1, 0, ""),
    ]
    assert_rows(result, expected)
    assert_built_in(result)


def test_bitmaps_skip_ranges_without_dropped_lines(spark):
    docs = documents(
        spark,
        [FORTY_CHAR_LINE, "\n" * 641 + FORTY_CHAR_LINE + "\n" * 126 + FORTY_CHAR_LINE],
    )
    (row,) = build_keep_bitmaps(docs, min_docs=2, keep_in="first").collect()
    assert row == (1, 2, [(10, ~2), (0, 2**63 - 1)])


@pytest.mark.parametrize("corpus", ["table", "crowded", "empty"])
def test_query_matches_reference_sql(spark, small_dir, workspace, corpus):
    repetitive_texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{FORTY_CHAR_LINE}\n{generate_prose(seed % 25, 12)}\n{generate_prose(seed, 9)}"
            for seed in range(110)
        ),
        "\n".join([FORTY_CHAR_LINE, "own", "z" * 40] * 300),
    ]
    docs = documents(spark, repetitive_texts if corpus == "crowded" else [])
    docs = read_table(spark, small_dir, "documents") if corpus == "table" else docs
    docs.write.parquet(workspace.path("documents.parquet"))
    expected = duckdb.from_arrow(docs.toArrow()).query(
        "documents", queries.REPEATED_LINES_SQL
    )
    assert_rows(queries.repeated_lines(spark, workspace.root), expected.fetchall())

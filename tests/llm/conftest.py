"""Fixtures for the corpus operators."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tillhouse import workspace
from tillhouse.llm import corpus
from tillhouse.operators import ordering


@pytest.fixture
def assert_built_in(monkeypatch, capsys) -> Callable[[DataFrame], None]:
    """Return a check that the result and all materialized steps avoid Python UDFs and cross joins."""

    def explain_and_materialize(df: DataFrame, *args) -> DataFrame:
        df.explain()
        return workspace.materialize(df, *args)

    def check_plans(result: DataFrame) -> None:
        result.explain()
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
        )

    monkeypatch.setattr(corpus, "materialize", explain_and_materialize)
    monkeypatch.setattr(ordering, "materialize", explain_and_materialize)
    return check_plans

"""Test the built-in queries against their reference SQL on the sample tables."""

from __future__ import annotations

import inspect

import pytest

from tests.helpers import assert_matches_sql
from wedgework import cli
from wedgework.queries.catalog import all_queries
from wedgework.queries.inputs import GRAPH_PROFILE_SQL

CASES = [
    pytest.param(query, sql, id=name)
    for name, query in all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    assert_matches_sql(query(spark, small_dir), sql, small_dir)


def test_cli_query_output_matches_reference_sql(spark, small_dir, tmp_path):
    assert cli.main(["query", "graph_profile", small_dir, f"{tmp_path}/out"]) == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), GRAPH_PROFILE_SQL, small_dir
    )

"""Scalability tests covering high-degree vertices, key skew, broadcasts and scratch tables."""

from __future__ import annotations

import math
from math import comb
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    FIXED_PARTITIONS_CONF,
    assert_rows_equal,
    create_df,
    max_partition_fraction,
)
from wedgework import Graph, Multigraph, settings
from wedgework.functions.counting import WIDE_INTEGER, choose2, choose3
from wedgework.operators import components, cycles, peeling, similarity, triangles
from wedgework.plans import scratch, skew
from wedgework.plans.numbering import (
    range_partition_and_sort,
    with_row_number,
    with_running_total,
)
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import (
    HotKeys,
    grid_join,
    lookup_join,
    self_join_pairs,
    with_group_size,
)
from wedgework.session import overridden


def capture_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "operator",
    [triangles.list_triangles, cycles.list_quadrilaterals, cycles.count_quadrilaterals],
)
def test_motif_plans_use_only_equi_joins_and_no_python_udfs(zoo, operator, capsys):
    plan = capture_query_plan(operator(zoo), capsys)
    assert not any(keyword in plan for keyword in ("Python", "Cartesian", "NestedLoop"))


def test_star_graph_has_no_ranked_wedges_or_long_adjacency_lists(spark):
    star = Graph.from_edges(spark.range(1, 50_001).selectExpr("0L AS src", "id AS dst"))
    assert cycles.ranked_wedges(star).count() == 0
    assert star.upper_lists.df.agg(F.max(F.size("above"))).first()[0] == 1


def test_duplicate_edges_are_not_joined_to_each_other(spark):
    edges_df = spark.range(300_000).selectExpr("1L AS src", "if(id = 0, 3L, 2L) AS dst")
    assert_rows_equal(
        Multigraph(edges_df).quadrilaterals(), [(1, 1, 2, 2), (1, 1, 2, 3)]
    )


def test_connected_components_converges_in_logarithmic_iterations(spark, monkeypatch):
    calls, coarsen = [], components.coarsen
    monkeypatch.setattr(
        components, "coarsen", lambda *args: calls.append(1) or coarsen(*args)
    )
    path = Graph.from_edges(spark.range(5000).selectExpr("id AS src", "id + 1 AS dst"))
    sizes_df = (
        components.connected_components(path).df.groupBy("root").count().drop("root")
    )
    assert_rows_equal(sizes_df, [(5001,)])
    assert len(calls) <= math.log2(5000)


def test_long_tail_is_not_peeled_vertex_by_vertex(spark):
    lollipop_df = spark.range(5001).selectExpr(
        "id AS src", "if(id < 5000, id + 1, 4900) AS dst"
    )
    cores_df = peeling.core_numbers(Graph.from_edges(lollipop_df))
    assert_rows_equal(cores_df.groupBy("core").count(), [(1, 4900), (2, 101)])


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(2000).selectExpr("id DIV 2000 AS key", "id AS x")
    right_df = df.withColumnRenamed("x", "y")
    with overridden(spark, {**FIXED_PARTITIONS_CONF, settings.HOT_KEY_ROWS: "20"}):
        hot_keys = HotKeys.among(["key"], df)
        lookup = SizedFrame(right_df.where("y = 0"))
        assert max_partition_fraction(lookup_join(df, lookup, ["key"])) == 1
        for result_df, expected_count in (
            (lookup_join(df, lookup, ["key"], hot=hot_keys), 2000),
            (with_group_size(df, ["key"], "n", hot_keys).where("n = 2000"), 2000),
            (self_join_pairs(df, ["key"], "x", hot_keys), comb(2000, 2)),
            (
                grid_join(df, right_df, ["key"], HotKeys.among(["key"], df, right_df)),
                2000**2,
            ),
            (with_row_number(df, ["key"], ["x"]).where("position = x"), 2000),
        ):
            assert result_df.count() == expected_count
            assert max_partition_fraction(result_df) < 0.3


def test_identical_rows_are_distributed_across_partitions(spark):
    df = spark.range(2000, numPartitions=40).selectExpr(
        "id DIV 2000 AS key", "map(1, 2) AS tags"
    )
    with overridden(spark, {**FIXED_PARTITIONS_CONF, settings.HOT_KEY_ROWS: "20"}):
        lookup = SizedFrame(spark.range(5).selectExpr("id AS key", "id AS y"))
        joined_df = lookup_join(df, lookup, ["key"], hot=HotKeys.among(["key"], df))
        numbered_df = with_row_number(df, ["key"], [])
        assert_rows_equal(joined_df.groupBy("y").count(), [(0, 2000)])
        assert_rows_equal(numbered_df.select("position"), zip(range(2000)))
        assert (
            max_partition_fraction(joined_df) < 0.3
            and max_partition_fraction(numbered_df) < 0.3
        )
        assert max_partition_fraction(range_partition_and_sort(df, "key")) < 0.3


def test_salted_lookup_join_allows_column_pruning(spark, capsys):
    df = scratch.store(
        spark.range(100).selectExpr("id % 2 AS key", "string(id) AS html")
    ).df
    with overridden(spark, {**FIXED_PARTITIONS_CONF, settings.HOT_KEY_ROWS: "20"}):
        lookup = SizedFrame(spark.range(5).selectExpr("id AS key", "id AS y"))
        joined_df = lookup_join(df, lookup, ["key"], hot=HotKeys.among(["key"], df))
        plan = capture_query_plan(joined_df.select("y"), capsys)
    assert "_salt" in plan and "html" not in plan


def test_running_total_distributes_hot_key_across_partitions(spark):
    df = spark.range(6000).selectExpr(
        "greatest(id DIV 25, 199) AS key", "id AS x", "3 AS amount"
    )
    expected = [
        (max(x // 25, 199), x, 3, 3 * (x if x < 5000 else x % 25) + 3)
        for x in range(6000)
    ]
    with overridden(
        spark, {**FIXED_PARTITIONS_CONF, "spark.sql.shuffle.partitions": "24"}
    ):
        totals_df = with_running_total(df, ["key"], ["x"], "amount")
        assert_rows_equal(totals_df, expected)
        assert max_partition_fraction(totals_df.where("total > 0")) < 0.3


def test_hot_key_list_is_not_truncated(spark):
    counts_df = spark.range(150_000).selectExpr("id AS key", "2000 AS n")
    assert HotKeys.counted(counts_df, ["key"], "n").df.count() == 150_000


def test_skew_is_handled_when_hot_key_list_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "SMALL_LIST_BYTES", 0)
    df = spark.range(6000).selectExpr("if(id < 4000, -1, id DIV 25) AS key", "id AS x")
    with overridden(spark, {**FIXED_PARTITIONS_CONF, settings.HOT_KEY_ROWS: "20"}):
        hot_keys = HotKeys.among(["key"], df)
        assert max_partition_fraction(hot_keys.join(df, ["key"])) < 0.3
        sizes_df = with_group_size(df, ["key"], "n", hot_keys).groupBy("n").count()
        assert_rows_equal(sizes_df, [(4000, 4000), (25, 2000)])


def test_only_tables_of_known_small_size_are_broadcast(spark):
    table = scratch.store(
        spark.range(10).selectExpr("id", "sequence(id, id + 9999) AS ids")
    )
    with overridden(spark, {settings.BROADCAST_BYTES: "100000"}):
        assert not table.is_small
        assert not table.select(renamed="ids").is_small
        assert table.select("id").is_small
        assert not SizedFrame(spark.range(1)).is_small
        assert not SizedFrame(table.df, n_rows=1).is_small


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        table = scratch.store(spark.range(5), total="sum(id)")
        files = [Path(urlparse(uri).path) for uri in table.df.inputFiles()]
        shared_dir = spark.conf.get(
            settings.SCRATCH_FOLDER, spark.sparkContext.getCheckpointDir()
        )
        assert (table.n_rows, table.metrics) == (5, {"total": 10})
        assert files and all(
            file.is_relative_to(urlparse(shared_dir).path) for file in files
        )
    assert not any(file.exists() for file in files)


def test_graph_is_reusable_across_scratch_scopes(spark):
    graph = Graph.from_edges(
        spark.range(3).selectExpr("id AS src", "(id + 1) % 3 AS dst")
    )
    for _ in range(2):
        with scratch.scratch_scope():
            assert_rows_equal(triangles.list_triangles(graph), [(0, 1, 2)])


def test_cluster_requires_shared_scratch_directory(spark, monkeypatch):
    monkeypatch.setattr(settings, "SCRATCH_FOLDER", "spark.some.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.store(spark.range(1))


def test_binomial_coefficients_are_exact_beyond_64_bits(spark):
    numbers = [*range(14), *range(10**12, 10**12 + 6)]
    result_df = create_df(spark, zip(numbers), "n bigint").select(
        choose2("n", WIDE_INTEGER), choose3("n")
    )
    assert_rows_equal(result_df, [(comb(n, 2), comb(n, 3)) for n in numbers])
    assert_rows_equal(
        spark.range(2**32, 2**32 + 1).select(choose2("id")), [(comb(2**32, 2),)]
    )

"""Find blocks of members who all joined the same groups: maximal bicliques of a membership table.

Vertices are ranked by degree, with members below groups on ties. The search is framed as closed
itemset mining: the side of a block with its lowest-ranked vertex contains the *supporting vertices*
(``holder``), and the other side contains the *items*. All items therefore appear in the short upper
adjacency list of one supporting vertex, whether the hubs are groups or members. Supporting vertices
with identical lists form an equivalence class, so each list is stored once.

A block is grown from its lowest-ranked item, the *anchor*. Supporting vertices ranked below the
anchor contribute their adjacency lists as *baskets*. Those ranked above it are only checked against
these baskets, so their own neighbors are never enumerated. Each iteration extends all open blocks
by one item and computes the closure. Extensions whose closure adds an earlier item are pruned, so
each block is visited once (Uno, Kiyomi and Arimura, "LCM ver. 2", 2004), and a block of thirty
items does not require enumerating its 2^30 subsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.rows import comma_separated, canonical_pair
from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import Graph
from wedgework.operators.two_sided import TwoSidedGraph, own_id
from wedgework.plans.scratch import (
    MaterializedTable,
    union_materialized,
    scratch_scope,
    store,
)
from wedgework.plans.skew import HotKeys, lookup_join
from wedgework.plans.tally import union_all

# A candidate is identified by a block (its anchor and items) and the item added to it.
_CANDIDATE_COLUMNS = ("anchor", "chosen", "added")
# A vertex set is summarized by its size, its minimum vertex and a 128-bit fingerprint.
_SUMMARY_AGGREGATES = {
    "n": "sum",
    "first": "min",
    "print1": "bit_xor",
    "print2": "bit_xor",
}


def lockstep_blocks(
    bipartite: TwoSidedGraph, min_groups: int = 4, min_members: int = 5
) -> DataFrame:
    """Return maximal bicliques with at least ``min_groups`` groups and ``min_members`` members.

    Output columns are (group_ids, n_groups, n_members, first_member).
    """
    if min_groups < 2 or min_members < 1:
        raise ValueError("A block needs at least two groups and one member.")
    min_items = F.expr(f"IF({_is_member('anchor')}, {min_members}, {min_groups})")
    min_support = min_groups + min_members - min_items
    with scratch_scope() as keep_result:
        adjacency = _build_upper_adjacency(bipartite, min_groups, min_members)
        vertex_classes = _group_identical_lists(adjacency, min_items)
        baskets = [
            _build_initial_baskets(
                bipartite.graph, adjacency, vertex_classes, min_items, min_support
            )
        ]
        closures = [_compute_closures(baskets[-1].df, min_support)]
        while closures[-1].metrics["n_open"]:
            baskets.append(_extend_candidates(baskets[-1].df, closures[-1]))
            closures.append(_compute_closures(baskets[-1].df, min_support))
        blocks = _filter_maximal_blocks(
            union_materialized(closures).where(F.size("closed") >= min_items)
        )
        group_anchored = blocks.df.where(f"NOT {_is_member('anchor')}").select(
            "closed", "n", "first"
        )
        member_anchored = _with_groups(
            blocks, union_materialized(baskets), vertex_classes
        )
        result = keep_result(group_anchored.union(member_anchored)).df
    return result.select(
        comma_separated(F.transform("closed", own_id)).alias("group_ids"),
        F.size("closed").alias("n_groups"),
        F.col("n").alias("n_members"),
        own_id("first").alias("first_member"),
    )


def _is_member(vertex_col: str) -> str:
    return f"({vertex_col} % 2 = 0)"


def _summarize_vertices(vertices: str) -> list[Column]:
    """Return the ``_SUMMARY_AGGREGATES`` columns for an array of vertices."""
    fingerprints = (
        f"aggregate({vertices}, 0L, (x, v) -> x ^ xxhash64({i}, v)) print{i}"
        for i in (1, 2)
    )
    return [
        *map(
            F.expr,
            (
                f"bigint(size({vertices})) n",
                f"array_min({vertices}) first",
                *fingerprints,
            ),
        )
    ]


def _merge_summaries() -> list[Column]:
    """Return aggregate expressions that merge the summaries of disjoint vertex sets."""
    return [
        F.expr(f"{aggregate}({name}) AS {name}")
        for name, aggregate in _SUMMARY_AGGREGATES.items()
    ]


def _build_upper_adjacency(
    bipartite: TwoSidedGraph, min_groups: int, min_members: int
) -> MaterializedTable:
    """Prune by degree, then list each vertex's higher-ranked neighbors in ``above``, ascending."""
    member_rank, group_rank = (
        f"({side}_degree AS degree, {side} AS id)" for side in ("member", "group")
    )
    return store(
        bipartite.graph.with_degrees(bipartite.links, "member", "group")
        .where(f"member_degree >= {min_groups} AND group_degree >= {min_members}")
        .selectExpr(
            "IF(member_degree <= group_degree, member, group) AS vertex",
            f"IF(member_degree <= group_degree, {group_rank}, {member_rank}) AS upper",
        )
        .groupBy("vertex")
        .agg(F.expr("sort_array(collect_list(upper)).id AS above"))
    )


def _group_identical_lists(
    adjacency: MaterializedTable, min_items: Column
) -> MaterializedTable:
    """Group vertices by adjacency list, collecting group IDs for the output. Skips short lists."""
    groups = F.expr(f"collect_list(IF({_is_member('vertex')}, NULL, vertex)) AS groups")
    return store(
        adjacency.df.selectExpr("*", "above[0] AS anchor")
        .where(F.size("above") >= min_items)
        .select("*", *_summarize_vertices("array(vertex)"))
        .groupBy("above")
        .agg(*_merge_summaries(), groups)
    )


def _build_initial_baskets(
    graph: Graph,
    adjacency: MaterializedTable,
    vertex_classes: MaterializedTable,
    min_items: Column,
    min_support: Column,
) -> MaterializedTable:
    """Build a basket of candidate items, from the anchor up, per anchor and supporting vertex."""
    lower_baskets = (
        vertex_classes.df.selectExpr("*", "posexplode(above) AS (i, anchor)")
        .selectExpr(
            "anchor",
            "slice(above, i + 1, size(above)) AS basket",
            "true is_low",
            *_SUMMARY_AGGREGATES,
        )
        .where(F.size("basket") >= min_items)
    )
    grouped_items = lower_baskets.selectExpr(
        "anchor", "n", "explode(basket) AS item"
    ).groupBy("anchor", "item")
    candidate_edges = store(
        graph.attach(
            grouped_items.agg(F.sum("n").alias("n")), adjacency, "anchor", above="above"
        )
        .where(F.col("n") + F.size("above") >= min_support)
        .selectExpr("anchor", "item", "explode(above) AS holder")
    ).df.select("*", *canonical_pair("item", "holder"))
    upper_baskets = (
        lookup_join(
            candidate_edges,
            graph.edges,
            EDGE_COLUMNS,
            "left_semi",
            HotKeys.sampled(EDGE_COLUMNS, candidate_edges),
        )
        .groupBy("anchor", "holder")
        .agg(F.collect_list("item").alias("basket"))
        .where(F.size("basket") >= min_items)
        .select(
            "anchor",
            "basket",
            F.lit(False).alias("is_low"),
            *_summarize_vertices("array(holder)"),
        )
    )
    empty_array = F.expr("slice(basket, 1, 0)")
    initial_columns = {
        "basket": F.sort_array("basket"),
        "chosen": empty_array,
        "added": empty_array,
    }
    return _merge_duplicate_baskets(
        union_all(lower_baskets, upper_baskets).withColumns(initial_columns)
    )


def _merge_duplicate_baskets(baskets: DataFrame) -> MaterializedTable:
    """Merge members with the same basket into one row. Groups stay separate to be listed later."""
    group_key = F.expr(f"IF({_is_member('anchor')}, first, NULL) AS apart")
    grouped = baskets.groupBy(*_CANDIDATE_COLUMNS, "basket", group_key)
    return store(
        grouped.agg(F.bool_or("is_low").alias("is_low"), *_merge_summaries()).drop(
            "apart"
        )
    )


def _compute_closures(baskets: DataFrame, min_support: Column) -> MaterializedTable:
    """Compute each candidate's closure (``closed``) and possible extension items (``open``)."""
    # The null item is a sentinel for the candidate itself, and gives its total support.
    item_support = (
        baskets.selectExpr("*", "explode(array_append(basket, NULL)) AS item")
        .groupBy(*_CANDIDATE_COLUMNS, "item")
        .agg(F.bool_or("is_low").alias("has_low"), *_merge_summaries())
        .where(F.col("has_low") & (F.col("n") >= min_support))
    )
    return store(
        item_support.groupBy(*_CANDIDATE_COLUMNS)
        .agg(
            *(
                F.expr(f"max(IF(item IS NULL, {name}, NULL)) AS {name}")
                for name in _SUMMARY_AGGREGATES
            ),
            F.expr("collect_list(IF(item IS NULL, NULL, struct(item, n))) AS counts"),
        )
        .withColumn("implied", F.expr("filter(counts, x -> x.n = n).item"))
        .where("size(added) = 0 OR array(array_min(implied)) = added")
        .selectExpr(
            *_CANDIDATE_COLUMNS,
            *_SUMMARY_AGGREGATES,
            "sort_array(concat(chosen, implied)) AS closed",
            "filter(counts, x -> x.n < n).item AS open",
        ),
        n_open="count_if(size(open) > 0 AND array(array_max(open)) > added)",
    )


def _extend_candidates(
    baskets: DataFrame, blocks: MaterializedTable
) -> MaterializedTable:
    """Build the next iteration's baskets by extending each block with one later ``open`` item."""
    hot_keys = HotKeys.counted(blocks.df, _CANDIDATE_COLUMNS, "n")
    return _merge_duplicate_baskets(
        lookup_join(
            baskets,
            blocks.select(*_CANDIDATE_COLUMNS, "closed", "open"),
            _CANDIDATE_COLUMNS,
            hot=hot_keys,
        )
        .withColumn("basket", F.array_intersect("basket", "open"))
        .selectExpr("*", "explode(basket) AS item")
        .where("array(item) > added")
        .selectExpr(
            "anchor",
            "closed AS chosen",
            "array(item) added",
            "basket",
            "is_low",
            *_SUMMARY_AGGREGATES,
        )
    )


def _filter_maximal_blocks(blocks: DataFrame) -> MaterializedTable:
    """Drop blocks that an item ranked below their anchor can extend without losing support.

    The larger block has the same supporting vertices on one side, and more vertices on the other.
    """
    side_summaries = union_all(
        blocks.selectExpr(
            *_SUMMARY_AGGREGATES,
            "size(closed) n_opposite",
            "struct(* EXCEPT (open)) AS block",
        ),
        blocks.select(*_summarize_vertices("closed"), F.col("n").alias("n_opposite")),
    )
    largest = side_summaries.groupBy(*_SUMMARY_AGGREGATES).agg(
        F.max_by("block", "n_opposite").alias("block")
    )
    return store(largest.where("block IS NOT NULL").select("block.*"))


def _with_groups(
    blocks: MaterializedTable, baskets: DataFrame, vertex_classes: MaterializedTable
) -> DataFrame:
    """Return (sorted groups, member count, first member) for blocks whose items are members."""
    supporting_groups = baskets.where(_is_member("anchor")).select(
        *_CANDIDATE_COLUMNS, "first", "is_low"
    )
    hot_keys = HotKeys.counted(blocks.df, _CANDIDATE_COLUMNS, "n")
    joined = lookup_join(
        supporting_groups,
        blocks.select(*_CANDIDATE_COLUMNS, "closed"),
        _CANDIDATE_COLUMNS,
        hot=hot_keys,
    )
    groups_by_class = vertex_classes.select("first", "groups")
    return (
        lookup_join(
            joined,
            groups_by_class,
            ["first"],
            "left",
            HotKeys.sampled(["first"], supporting_groups),
        )
        .groupBy("closed")
        .agg(
            F.expr("flatten(collect_list(IF(is_low, groups, array(first)))) AS groups")
        )
        .selectExpr("sort_array(groups)", "size(closed)", "array_min(closed)")
    )

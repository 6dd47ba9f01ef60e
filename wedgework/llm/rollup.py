"""Compute subtree sums over a forest using centroid decomposition.

In a component of n nodes, the nodes with a subtree larger than n / 2 form a path from the root to
the centroid, called the *spine*. The total of the centroid's subtree is added to every node on the
spine. Removing the centroid leaves components of at most n / 2 nodes, which are processed
recursively. Each node therefore appears in at most log2(n) + 1 levels regardless of tree shape,
even for a billion-node chain or star.

Components too large for one task are split in Spark, one level at a time. Once a component is small
enough, its remaining levels are computed within a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.llm.tasks import Batches, Columns, grouped, map_batches, rebatch_by_group
from wedgework.plans.scratch import store
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import HotKeys, lookup_join
from wedgework.plans.tally import sum_by_key, union_all

_STEP = ("path", "depth", "node", "parent")
_BATCH_NODES = 1 << 16


def subtree_sums(
    nodes: DataFrame, steps: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Return one row per ``node``, with the integer ``values`` summed over it and its descendants.

    ``steps`` (path, depth, node, parent) covers the forest with paths starting at the roots, which
    have depth 0. These paths identify descendants without traversing parent edges one at a time.
    ``nodes`` holds each node's values and its step on the smallest ``path`` that contains it. Node
    ids are binary.
    """
    max_nodes = settings.hot_key_rows(nodes.sparkSession)
    rows = _owned_path_steps(nodes.select(*_STEP, *values), steps)
    small_components = []
    partial_sums = []
    while True:
        counts = F.count_if("is_own").alias("n_nodes"), F.count("*").alias("n_rows")
        oversized = store(
            rows.groupBy("component").agg(*counts).where(F.col("n_nodes") > max_nodes)
        )
        if not oversized.n_rows:
            break
        hot_keys = HotKeys.counted(oversized.df, ["component"], "n_rows")
        with_sizes = lookup_join(
            rows,
            oversized.select("component", "n_nodes"),
            ["component"],
            "left",
            hot_keys,
        )
        small_components.append(with_sizes.where("n_nodes IS NULL"))
        rows, spine_sums = _split(
            with_sizes.where("n_nodes IS NOT NULL"), values, hot_keys
        )
        partial_sums.append(spine_sums)
    members = union_all(rows, *small_components).where("is_own")
    members = members.select(
        F.xxhash64("component").alias("group"), "node", "parent", *values
    )
    schema = ", ".join(["node binary", *(f"{name} long" for name in values)])
    local_sums = map_batches(
        grouped(members), partial(_sum_subtree_batches, values), schema
    )
    return sum_by_key(["node"], local_sums, *partial_sums)


def _owned_path_steps(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the steps of each path that owns at least one node.

    A path *owns* the nodes that no smaller ``path`` visits: those from depth ``first`` to ``last``.
    Its steps within one component form a *path segment*.
    """
    rows = union_all(
        nodes.withColumn("is_own", F.lit(True)),
        steps.select(*_STEP, F.lit(False).alias("is_own")),
    )
    owner_paths = store(
        rows.where("is_own OR depth = 0")
        .groupBy("path")
        .agg(
            F.expr("min(IF(is_own, depth, NULL)) AS first"),
            F.expr("max(depth) AS last"),
            F.expr("min_by(node, depth) AS component"),
        )
        .where("first IS NOT NULL")
    )
    hot_paths = HotKeys.sampled(["path"], rows)
    return store(
        lookup_join(rows, owner_paths, ["path"], hot=hot_paths).where(
            "is_own OR depth < first"
        )
    ).df


def _split(
    rows: DataFrame, values: Sequence[str], hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Remove each component's centroid. Return the new path segments and partial spine sums."""
    spines = store(
        rows.groupBy("component", "n_nodes", "node", "depth")
        .agg(F.expr("sum(last - greatest(first, depth) + 1) AS size"))
        .where("2 * size > n_nodes")
    )
    centroids = store(
        spines.df.groupBy("component").agg(
            F.max_by("node", "depth").alias("centroid"), F.max("depth").alias("cut")
        )
    )
    segment_keys = ["component", "path"]
    centroid_paths = (
        lookup_join(rows, centroids, ["component"], hot=hot)
        .where("centroid IN (node, parent)")
        .groupBy(*segment_keys, "cut")
        .agg(F.max_by("node", "depth").alias("branch"))
    )
    with_cuts = store(
        lookup_join(
            rows,
            SizedFrame(centroid_paths),
            segment_keys,
            "left",
            HotKeys.sampled(segment_keys, rows),
        )
    ).df
    centroid_sums = sum_by_key(
        ["component"], with_cuts.where("depth >= cut").select("component", *values)
    )
    totals = SizedFrame(centroid_sums, centroids.n_rows, centroids.column_bytes)
    spine_sums = lookup_join(spines.df, totals, ["component"], hot=hot).select(
        "node", *values
    )
    updates = {
        "component": F.expr("IF(depth > cut, branch, component)"),
        "last": F.expr("IF(depth < cut, cut - 1, last)"),
    }
    remaining = (
        with_cuts.where("NOT depth <=> cut").withColumns(updates).where("first <= last")
    )
    return remaining.drop("n_nodes", "cut", "branch"), spine_sums


def _sum_subtree_batches(values: Sequence[str], batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, _BATCH_NODES):
        parents = pc.index_in(batch["parent"], batch["node"]).fill_null(-1).to_numpy()
        node_values = np.column_stack([batch[name] for name in values])
        sums = np.zeros_like(node_values)
        for nodes, roots, on_spine, in_centroid_subtree in centroid_levels(parents):
            totals = np.zeros_like(node_values)
            np.add.at(
                totals,
                roots[in_centroid_subtree],
                node_values[nodes[in_centroid_subtree]],
            )
            sums[nodes[on_spine]] += totals[roots[on_spine]]
        yield {"node": batch["node"], **dict(zip(values, sums.T, strict=True))}


def centroid_levels(parents: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Decompose a forest where ``parents[i]`` is the parent of node i, or -1 for a root.

    Each level yields the remaining nodes and, for each one, its component's root, whether it is on
    the spine, and whether it is in the centroid's subtree.
    """
    nodes = np.arange(len(parents))
    while len(nodes):
        roots = _find_roots(parents)
        sizes = _sizes(parents)
        on_spine = 2 * sizes > sizes[roots]
        is_centroid = on_spine.copy()
        is_centroid[parents[on_spine & (parents >= 0)]] = False
        yield nodes, nodes[roots], on_spine, is_centroid[
            _find_roots(np.where(is_centroid, -1, parents))
        ]
        new_indices = np.append(
            np.where(is_centroid, -1, np.cumsum(~is_centroid) - 1), -1
        )
        nodes = nodes[~is_centroid]
        parents = new_indices[parents[~is_centroid]]


def _find_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of each node by pointer jumping."""
    ancestors = np.where(parents < 0, np.arange(len(parents)), parents)
    while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
        ancestors = next_ancestors
    return ancestors


def _sizes(parents: np.ndarray) -> np.ndarray:
    """Count the nodes in each subtree, doubling the depth covered on each iteration."""
    sizes = np.ones(len(parents), np.int64)
    ancestors = parents
    while len(active := np.flatnonzero(ancestors >= 0)):
        np.add.at(sizes, ancestors[active], sizes[active])
        ancestors = np.append(ancestors, -1)[ancestors]
    return sizes

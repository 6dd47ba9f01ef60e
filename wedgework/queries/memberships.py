"""Queries on the bipartite graph of accounts and the groups they joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators import lockstep
from wedgework.operators.two_sided import TwoSidedGraph
from wedgework.sources.tables import read_table

_MEMBERSHIP_CTES = """
links AS (
    SELECT *, count(*) OVER (PARTITION BY member_id) AS n_groups,
        count(*) OVER (PARTITION BY group_id) AS n_members
    FROM (SELECT DISTINCT member_id, group_id FROM memberships
          WHERE member_id IS NOT NULL AND group_id IS NOT NULL)),
forks AS (
    SELECT member_id, x.group_id, count(*) OVER (PARTITION BY x.group_id, y.group_id) - 1 AS n
    FROM links x JOIN links y USING (member_id) WHERE x.group_id <> y.group_id),
supports AS (
    SELECT member_id, group_id, n_groups, n_members, coalesce(sum(n), 0)::BIGINT AS support
    FROM links LEFT JOIN forks USING (member_id, group_id) GROUP BY ALL)"""


def _load_membership_graph(spark: SparkSession, data_dir: str) -> TwoSidedGraph:
    return TwoSidedGraph(read_table(spark, data_dir, "memberships"))


def membership_quadrilateral_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quadrilateral (butterfly) count and the bipartite clustering coefficient."""
    return _load_membership_graph(spark, data_dir).summary()


MEMBERSHIP_QUADRILATERAL_COUNT_SQL = f"""
WITH {_MEMBERSHIP_CTES}
SELECT count(*) AS n_memberships, coalesce(sum(support) // 4, 0)::BIGINT AS n_quadrilaterals,
    coalesce(sum((n_groups - 1) * (n_members - 1)), 0)::BIGINT AS n_paths,
    4 * n_quadrilaterals / nullif(n_paths, 0) AS clustering
FROM supports"""


def membership_quadrilaterals_per_vertex(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count the quadrilaterals per member and per group."""
    return _load_membership_graph(spark, data_dir).vertex_quadrilaterals()


MEMBERSHIP_QUADRILATERALS_PER_VERTEX_SQL = f"""
WITH {_MEMBERSHIP_CTES}
SELECT side, vertex, count(*) AS degree, (sum(support) // 2)::BIGINT AS n_quadrilaterals
FROM (SELECT unnest(['member', 'group']) AS side, unnest([member_id, group_id]) AS vertex, support
      FROM supports)
GROUP BY side, vertex"""


def group_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared member count and Jaccard similarity of each pair of overlapping groups."""
    return _load_membership_graph(spark, data_dir).group_overlaps()


GROUP_OVERLAPS_SQL = f"""
WITH {_MEMBERSHIP_CTES}
SELECT x.group_id AS group1, y.group_id AS group2, count(*) AS n_shared,
    n_shared / (max(x.n_members) + max(y.n_members) - n_shared) AS jaccard
FROM links x JOIN links y USING (member_id) WHERE x.group_id < y.group_id
GROUP BY group1, group2"""


def membership_quadrilateral_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense core (bitruss) where every membership is in at least six quadrilaterals."""
    return _load_membership_graph(spark, data_dir).quadrilateral_core(min_support=6)


def lockstep_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bicliques of five or more accounts that all joined the same four or more groups."""
    return lockstep.lockstep_blocks(
        _load_membership_graph(spark, data_dir), min_groups=4, min_members=5
    )

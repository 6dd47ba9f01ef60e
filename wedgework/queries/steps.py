"""Queries that expose the intermediate stages of motif enumeration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework import motifs
from wedgework.operators import wedges as wedge_operators
from wedgework.operators.canonical import canonicalize, format_motifs
from wedgework.operators.edges import symmetrize
from wedgework.operators.multigraph import Multigraph
from wedgework.queries.common import ACCOUNT_GRAPH_CTES, raw_graph_ctes
from wedgework.sources.tables import read_table

_MESH_CTES = raw_graph_ctes("mesh_edges")


def _mesh_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    return symmetrize(read_table(spark, data_dir, "mesh_edges"))


def symmetric_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account edge row in both directions."""
    return symmetrize(read_table(spark, data_dir, "graph_edges"))


SYMMETRIC_ARCS_SQL = (
    f"WITH {raw_graph_ctes('graph_edges')} SELECT src, dst FROM entries"
)


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mesh vertex's sorted adjacency list and degree, including duplicates."""
    return wedge_operators.adjacency(_mesh_arcs(spark, data_dir))


ADJACENCY_LISTS_SQL = f"""
WITH {_MESH_CTES}
SELECT src AS vertex, list_sort(list(dst)) AS neighbors, count(*) AS degree
FROM entries GROUP BY src"""


def wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all wedges (two-edge paths) in the mesh, including duplicates."""
    return wedge_operators.wedges(_mesh_arcs(spark, data_dir))


WEDGES_SQL = f"WITH {_MESH_CTES} SELECT * FROM raw_wedges"


def common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common neighbors of each mesh vertex pair that has at least one."""
    return wedge_operators.common_neighbors(wedges(spark, data_dir))


COMMON_NEIGHBORS_SQL = f"WITH {_MESH_CTES} SELECT * FROM raw_common"


def pair_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mesh vertex pairs within two hops, with common neighbors and an ``is_edge`` flag."""
    common_neighbors_df = common_neighbors(spark, data_dir)
    return wedge_operators.pair_closure(
        common_neighbors_df, _mesh_arcs(spark, data_dir)
    )


PAIR_CLOSURE_SQL = f"""
WITH {_MESH_CTES}
SELECT u, v, coalesce(centers, []) AS centers, links.u IS NOT NULL AS is_edge
FROM raw_common FULL JOIN links USING (u, v)"""


def shared_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account pairs with two or more common neighbors, along with those neighbors."""
    return motifs.shared_pairs(read_table(spark, data_dir, "graph_edges"))


SHARED_PAIRS_SQL = f"""
WITH {ACCOUNT_GRAPH_CTES}
SELECT u, v, list_sort(list(center)) AS centers, count(*) AS n_common
FROM wedges GROUP BY u, v HAVING count(*) > 1"""


def closed_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed wedges of the account graph, one per vertex of each triangle."""
    return motifs.closed_wedges(read_table(spark, data_dir, "graph_edges"))


CLOSED_WEDGES_SQL = f"""
WITH {ACCOUNT_GRAPH_CTES} SELECT u, v, center FROM wedges JOIN edges ON src = u AND dst = v"""


def wedge_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of mesh wedges with the same endpoints, including duplicates."""
    return motifs.wedge_pairs(read_table(spark, data_dir, "mesh_edges"), mode="raw")


WEDGE_PAIRS_SQL = f"WITH {_MESH_CTES} SELECT * FROM raw_wedge_pairs"


def canonical_wedge_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mesh quadrilateral match with sorted vertex ids, before deduplication."""
    return canonicalize(wedge_pairs(spark, data_dir), ["u", "v", "c1", "c2"])


CANONICAL_WEDGE_PAIRS_SQL = f"""
WITH {_MESH_CTES}
SELECT ids[1] AS v1, ids[2] AS v2, ids[3] AS v3, ids[4] AS v4
FROM (SELECT list_sort([u, v, c1, c2]) AS ids FROM raw_wedge_pairs)"""


def triangle_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each triangle of the account graph as a report line."""
    return format_motifs(motifs.triangles(read_table(spark, data_dir, "graph_edges")))


TRIANGLE_LINES_SQL = f"""
WITH {ACCOUNT_GRAPH_CTES} SELECT concat_ws(',', v1, v2, v3) AS line FROM triangles"""


def distinct_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct motif of the raw mesh as a report line, with its match count."""
    return Multigraph(read_table(spark, data_dir, "mesh_edges")).discoveries()


DISTINCT_MOTIFS_SQL = f"""
WITH {_MESH_CTES}
SELECT 'triangle' AS kind, array_to_string(ids, ',') AS line, n_found FROM raw_triangles
UNION ALL
SELECT 'quadrilateral', array_to_string(ids, ','), n_found FROM raw_quads"""

"""Triangle and quadrilateral analytics for large undirected graphs on Spark."""

from wedgework.motifs import (
    closed_wedges,
    quadrilateral_count,
    quadrilaterals,
    shared_pairs,
    triangle_count,
    triangles,
    wedge_pairs,
)
from wedgework.operators.canonical import canonicalize, distinct_motifs, format_motifs
from wedgework.operators.edges import simplify, symmetrize
from wedgework.operators.graph import Graph
from wedgework.operators.multigraph import Multigraph
from wedgework.operators.two_sided import TwoSidedGraph
from wedgework.operators.wedges import adjacency, common_neighbors, pair_closure, wedges
from wedgework.sources.edge_list import parse_edges, read_edge_list
from wedgework.sources.reports import write_quadrilateral_report, write_triangle_report

__all__ = [
    "Graph",
    "Multigraph",
    "TwoSidedGraph",
    "adjacency",
    "canonicalize",
    "closed_wedges",
    "common_neighbors",
    "distinct_motifs",
    "format_motifs",
    "pair_closure",
    "parse_edges",
    "read_edge_list",
    "shared_pairs",
    "simplify",
    "symmetrize",
    "wedge_pairs",
    "wedges",
    "write_quadrilateral_report",
    "write_triangle_report",
]

"""Export an edge table as normalized text with vertices renumbered from 1, and read it back."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework import filesystem
from wedgework.jobs.outputs import validate_output_paths
from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import Graph
from wedgework.plans.numbering import with_row_number
from wedgework.plans.scratch import scratch_scope, store
from wedgework.plans.sizes import SizedFrame
from wedgework.sources.edge_list import parse_edges, read_lines
from wedgework.sources.tables import get_save_mode, write_table

_PARTS = ("dictionary", "edges")
_MARKER = "_export-"


def export_edge_list(edges: DataFrame, output: str, overwrite: bool = False) -> None:
    """Write the table ``dictionary`` (vertex, number) and the text files ``edges`` into ``output``.

    Vertices are numbered consecutively in id order. Each edge of the simple graph is one line,
    smaller number first. After both writes complete, each gets an empty marker named by run id.
    """
    validate_output_paths(edges.sparkSession, edges.inputFiles(), [output], overwrite)
    with scratch_scope():
        graph = Graph.from_edges(edges)
        indexed_vertices = with_row_number(graph.degrees.df, [], ["vertex"])
        vertex_numbers = indexed_vertices.selectExpr("vertex", "position + 1 AS number")
        dictionary_df = write_table(vertex_numbers, f"{output}/dictionary", overwrite)
        encoded_edges = _translated(
            graph, SizedFrame(dictionary_df, graph.degrees.n_rows), "number"
        )
        lines = encoded_edges.select(F.concat_ws(" ", "new_src", "new_dst"))
        lines.write.mode(get_save_mode(overwrite)).text(f"{output}/edges")
    marker = f"{_MARKER}{uuid4().hex}"
    for subdir in _PARTS:
        filesystem.touch(edges.sparkSession, f"{output}/{subdir}/{marker}")


def read_exported_edges(spark: SparkSession, output: str) -> DataFrame:
    """Read each exported ``line`` with its original ids ``src < dst`` from the dictionary.

    Raises ValueError unless the dictionary and the edges come from the same completed run.
    """
    listings = (
        set(filesystem.list_names(spark, f"{output}/{subdir}")) for subdir in _PARTS
    )
    if not any(name.startswith(_MARKER) for name in set.intersection(*listings)):
        raise ValueError(f"The export in {output} is unfinished or half replaced.")
    graph = Graph(
        store(parse_edges(read_lines(spark, f"{output}/edges"), keep=["line"]))
    )
    dictionary_df = spark.read.parquet(f"{output}/dictionary")
    id_lookup = SizedFrame(dictionary_df, dictionary_df.count()).select(
        id="vertex", vertex="number"
    )
    return _translated(graph, id_lookup, "id").selectExpr(
        "line", "new_src AS src", "new_dst AS dst"
    )


def _translated(graph: Graph, lookup: SizedFrame, value_col: str) -> DataFrame:
    edges = graph.edges.df
    for endpoint in EDGE_COLUMNS:
        edges = graph.attach(edges, lookup, endpoint, **{f"new_{endpoint}": value_col})
    return edges

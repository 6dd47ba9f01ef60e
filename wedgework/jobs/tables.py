"""Jobs that write a graph and its motifs as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework import filesystem
from wedgework.jobs.outputs import validate_output_paths
from wedgework.operators.cycles import list_quadrilaterals
from wedgework.operators.edges import count_edge_multiplicities, simplify
from wedgework.operators.graph import Graph
from wedgework.operators.history import triangle_history
from wedgework.operators.triangles import list_triangles
from wedgework.operators.wedges import adjacency_blocks
from wedgework.plans.scratch import scratch_scope, store
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import HotKeys, lookup_join
from wedgework.plans.tally import union_all
from wedgework.sources.edge_list import (
    Paths,
    filter_malformed_lines,
    parse_edges,
    read_lines,
    read_lines_by_file,
    quarantine_malformed,
)
from wedgework.sources.tables import EDGE_SCHEMA, write_table

MOTIF_TABLES = {"triangles": list_triangles, "quadrilaterals": list_quadrilaterals}


def load_edge_list(
    spark: SparkSession,
    inputs: Paths,
    table_path: str,
    quarantine_path: str,
    overwrite: bool = False,
) -> DataFrame:
    """Load text files into a table (src, dst), one row per well-formed line, and return it.

    Malformed lines are written unchanged to ``quarantine_path``. A rerun never duplicates rows: it
    replaces both outputs if ``overwrite`` is set and fails otherwise.
    """
    validate_output_paths(spark, inputs, [table_path, quarantine_path], overwrite)
    edges = quarantine_malformed(read_lines(spark, inputs), quarantine_path, overwrite)
    return write_table(edges, table_path, overwrite)


def load_files_atomically(
    spark: SparkSession,
    inputs: Paths,
    table_path: str,
    skip_bad_files: bool = False,
    overwrite: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Load text files into a table (file, src, dst), each file in full or not at all.

    A malformed line fails the load without writing a table. With ``skip_bad_files``, only its file
    is rejected. Returns the table and a DataFrame with one row per rejected ``file``.
    """
    validate_output_paths(spark, inputs, [table_path], overwrite)
    lines = read_lines_by_file(spark, inputs)
    rejected_files = store(
        filter_malformed_lines(lines).select("file").distinct(), first="min(file)"
    )
    if rejected_files.n_rows and not skip_bad_files:
        first_file = rejected_files.metrics["first"]
        raise ValueError(
            f"Malformed lines in {rejected_files.n_rows} files, the first being {first_file}"
        )
    valid_lines = lookup_join(
        lines, rejected_files, ["file"], "left_anti", HotKeys.among(["file"], lines)
    )
    return (
        write_table(parse_edges(valid_lines, keep=["file"]), table_path, overwrite),
        rejected_files.df,
    )


def write_triangle_history(
    initial_edges: DataFrame,
    changes: DataFrame,
    table_path: str,
    overwrite: bool = False,
) -> DataFrame:
    """Write each triangle's validity intervals and return the table."""
    with scratch_scope():
        return write_table(
            triangle_history(initial_edges, changes), table_path, overwrite
        )


def write_simple_edge_table(
    edges: DataFrame, table_path: str, overwrite: bool = False
) -> DataFrame:
    """Write deduplicated undirected edges as (src < dst, copies) and return the table."""
    return write_table(
        count_edge_multiplicities(edges).where("src < dst"), table_path, overwrite
    )


def write_adjacency_table(
    edges: DataFrame, table_path: str, block_size: int = 1000, overwrite: bool = False
) -> DataFrame:
    """Write sorted adjacency lists in blocks of ``block_size`` and return the table."""
    with scratch_scope():
        return write_table(
            adjacency_blocks(Graph.from_edges(edges), block_size), table_path, overwrite
        )


def build_motif_tables(spark: SparkSession, inputs: Paths, output: str) -> DataFrame:
    """Build tables ``edges``, ``triangles`` and ``quadrilaterals`` in ``output`` from text files.

    Malformed lines go to the ``quarantine`` subdirectory. Rerunning into the same directory resumes
    the job: tables with a ``_SUCCESS`` marker no older than that of ``edges`` are skipped, and the
    rest are rewritten. New input needs a new directory. Returns (table_name, n_rows, n_vertices).
    """
    table_paths = {name: f"{output}/{name}" for name in ("edges", *MOTIF_TABLES)}
    quarantine_path = f"{output}/quarantine"
    validate_output_paths(
        spark, inputs, [*table_paths.values(), quarantine_path], overwrite=True
    )

    def get_commit_time(name: str) -> int | None:
        return filesystem.get_modification_time(spark, f"{table_paths[name]}/_SUCCESS")

    if get_commit_time("edges") is None:
        raw_edges = quarantine_malformed(
            read_lines(spark, inputs), quarantine_path, overwrite=True
        )
        write_table(simplify(raw_edges), table_paths["edges"], overwrite=True)
    edges = spark.read.schema(EDGE_SCHEMA).parquet(table_paths["edges"])
    with scratch_scope():
        graph = Graph(SizedFrame(edges, edges.count()))
        for name, list_motifs in MOTIF_TABLES.items():
            if get_commit_time(name) is None or get_commit_time(name) < get_commit_time(
                "edges"
            ):
                write_table(list_motifs(graph), table_paths[name], overwrite=True)
    return union_all(
        *(
            _summarize_table(name, spark.read.parquet(path))
            for name, path in table_paths.items()
        )
    )


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    vertex_counts = df.select(F.explode(F.array(*df.columns))).groupBy("col").count()
    return vertex_counts.agg(
        F.lit(name).alias("table_name"),
        F.expr(f"coalesce(sum(count), 0) DIV {len(df.columns)} AS n_rows"),
        F.count("*").alias("n_vertices"),
    )

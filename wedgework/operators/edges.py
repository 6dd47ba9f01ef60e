"""Clean and reshape edge tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wedgework.functions.rows import explode_rows, canonical_pair

EDGE_COLUMNS = ("src", "dst")


def select_valid_edges(
    edges: DataFrame, src: str = "src", dst: str = "dst", keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep``, then ``src`` and ``dst`` as bigint, dropping rows with a null endpoint."""
    for field in edges.select(src, dst).schema:
        if not isinstance(field.dataType, IntegralType):
            type_name = field.dataType.simpleString()
            raise TypeError(
                f"Vertex ids must be integers, but column {field.name} is {type_name}."
            )
    return edges.select(
        *keep,
        F.col(src).cast("bigint").alias("src"),
        F.col(dst).cast("bigint").alias("dst"),
    ).where("src IS NOT NULL AND dst IS NOT NULL")


def symmetrize(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return each edge as an arc (src, dst) in both directions, keeping duplicates and self-loops."""
    return select_valid_edges(edges, src, dst).select(
        explode_rows(EDGE_COLUMNS, ("src", "dst"), ("dst", "src"))
    )


def count_edge_multiplicities(
    edges: DataFrame, src: str = "src", dst: str = "dst", by: Sequence[str] = ()
) -> DataFrame:
    """Return each undirected edge or self-loop (src <= dst) with its row count in ``copies``."""
    canonical_edges = select_valid_edges(edges, src, dst, by).select(
        *by, *canonical_pair("src", "dst")
    )
    return canonical_edges.groupBy(*by, *EDGE_COLUMNS).agg(F.count("*").alias("copies"))


def simplify(
    edges: DataFrame, src: str = "src", dst: str = "dst", by: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated undirected edges (src < dst), without null endpoints or self-loops."""
    return (
        count_edge_multiplicities(edges, src, dst, by).where("src < dst").drop("copies")
    )

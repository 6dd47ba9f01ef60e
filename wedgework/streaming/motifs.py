"""Maintain exact motifs and per-vertex counts from a ``change_stream``, with no lateness limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.jobs.derived_tables import (
    MotifTable,
    QuadrilateralTable,
    TriangleTable,
    VertexTriangleTable,
)
from wedgework.jobs.edge_table import EdgeTable
from wedgework.operators.changes import IS_ADD
from wedgework.streaming.base import StreamJob


class _MotifStream(StreamJob):
    """Base class for append-only motif streams. The graph starts empty; removals are ignored."""

    table_type: type[MotifTable]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.motifs = self.table_type(
            EdgeTable(spark, f"{path}/edges"), f"{path}/motifs"
        )

    def process(self, batch: DataFrame, version: int) -> None:
        self.motifs.apply(batch.where(IS_ADD), version)

    def read(self) -> DataFrame:
        return self.motifs.effects().drop("effect")


class TriangleStream(_MotifStream):
    """Append each triangle (v1, v2, v3) once, in the batch that adds its last edge."""

    table_type = TriangleTable


class QuadrilateralStream(_MotifStream):
    """Append each quadrilateral (v1, ..., v4) once, in the batch that closes its first cycle."""

    table_type = QuadrilateralTable


class VertexTriangleStream(StreamJob):
    """Incrementally update (vertex, degree, n_triangles) as edges are added and removed.

    ``initial_edges`` is stored on the first run, and ignored once the job has state.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial_edges: DataFrame | None = None
    ):
        super().__init__(spark, path)
        edges = EdgeTable(spark, f"{path}/edges")
        self._counts = VertexTriangleTable(edges, f"{path}/counts")
        if initial_edges is not None:
            edges.start_from(initial_edges)
            self._counts.refresh()

    def process(self, batch: DataFrame, version: int) -> None:
        self._counts.apply(batch, version)

    def read(self) -> DataFrame:
        return self._counts.read()

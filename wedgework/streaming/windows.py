"""Count the motifs formed by added edges in sliding event-time windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.functions.time import period_number, period_start
from wedgework.operators.changes import added_edges
from wedgework.operators.cycles import count_motifs
from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import Graph
from wedgework.plans.scratch import store
from wedgework.plans.skew import HotKeys, lookup_join
from wedgework.sources.upsert_table import UpsertTable
from wedgework.streaming.base import StreamJob

_WINDOW_COUNTS_SCHEMA = "window_start timestamp, n_edges bigint, n_triangles bigint, n_quadrilaterals bigint"


class WindowMotifStream(StreamJob):
    """Count edges, triangles and quadrilaterals per window from a ``change_stream``'s add events.

    Windows have duration ``length`` and start every ``slide``, aligned to midnight UTC. Each add
    event is stored once, under the slide interval containing its event time. A batch recomputes
    only the windows affected by its add events, and late events are never dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: timedelta = timedelta(hours=24),
        slide: timedelta = timedelta(hours=6),
    ):
        if length < slide or length % slide:
            raise ValueError("A window's length must be a multiple of its slide.")
        super().__init__(spark, path)
        self._slide = slide
        self._reach = length // slide - 1
        adds_schema = "slot bigint, src bigint, dst bigint"
        self._adds = UpsertTable(
            spark,
            f"{path}/adds",
            adds_schema,
            ["slot", *EDGE_COLUMNS],
            filed_by=["slot"],
        )
        self._counts = UpsertTable(
            spark, f"{path}/counts", _WINDOW_COUNTS_SCHEMA, ["window_start"]
        )

    def process(self, batch: DataFrame, version: int) -> None:
        if self._counts.has_reached(version):
            return
        slot = period_number("changed_at", self._slide).alias("slot")
        self._adds.commit(
            version, added_edges(batch).select(slot, *EDGE_COLUMNS).distinct()
        )

        windows_expr = f"explode(sequence(slot - {self._reach}, slot)) AS window"
        affected_windows = store(
            self._adds.changes(version).df.selectExpr(windows_expr).distinct()
        )
        if not affected_windows.n_rows:
            return
        slots = affected_windows.df.selectExpr(
            f"explode(sequence(window, window + {self._reach}))"
        )
        edges = self._adds.read(near=slots).df.selectExpr(windows_expr, *EDGE_COLUMNS)
        edges = lookup_join(
            edges,
            affected_windows,
            ["window"],
            "left_semi",
            HotKeys.among(["window"], edges),
        )
        graphs = Graph.from_edges(edges, by=["window"])
        window_start = period_start(F.col("window"), self._slide)
        self._counts.commit(
            version, count_motifs(graphs).withColumn("window_start", window_start)
        )

    def read(self) -> DataFrame:
        return self._counts.read().df

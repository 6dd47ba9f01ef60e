"""Incrementally ingest edge-list text files into a deduplicated edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators.edges import EDGE_COLUMNS, count_edge_multiplicities
from wedgework.plans.scratch import store
from wedgework.plans.tally import sum_by_key
from wedgework.sources.edge_list import quarantine_malformed
from wedgework.sources.upsert_table import UpsertTable
from wedgework.streaming.base import StreamJob


class EdgeIngest(StreamJob):
    """Upsert one row (src < dst, copies) per undirected edge from a ``line_stream``.

    Self-loops are dropped. Malformed lines are written unchanged to ``<path>/quarantine``.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "src bigint, dst bigint, copies bigint"
        self._edges = UpsertTable(
            spark, f"{path}/edges", schema, EDGE_COLUMNS, filed_by=["(src, dst)"]
        )

    def process(self, batch: DataFrame, version: int) -> None:
        if self._edges.has_reached(version):
            return
        quarantine_dir = f"{self.path}/quarantine/batch={version}"
        edges = quarantine_malformed(batch, quarantine_dir, overwrite=True)
        batch_counts = store(count_edge_multiplicities(edges).where("src < dst"))
        self._edges.commit(
            version,
            sum_by_key(
                EDGE_COLUMNS, batch_counts.df, self._edges.rows_for(batch_counts).df
            ),
        )

    def read(self) -> DataFrame:
        return self._edges.read().df

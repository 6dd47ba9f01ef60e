"""Maintain a running estimate of a stream's triangle count from a sample of its edges."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.functions.randomness import random_unit
from wedgework.operators.changes import added_edges
from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import Graph, edges_to_arcs
from wedgework.operators.triangles import ranked_triangles
from wedgework.plans.scratch import MaterializedTable, store
from wedgework.plans.tally import sum_by_key, union_all
from wedgework.sources.tables import EDGE_SCHEMA
from wedgework.sources.upsert_table import UpsertTable
from wedgework.streaming.base import StreamJob

# Edges whose endpoints both exceed this degree get a proportionally higher sampling weight.
_TYPICAL_DEGREE = 16
# Sampling rates are quantized on a log2 scale, with this many steps per doubling.
_RATE_STEPS = 64


class TriangleEstimateStream(StreamJob):
    """Compute an unbiased triangle count ``estimate`` over all edges added by a ``change_stream``.

    Each sampled edge stores its inclusion probability in ``chance``, which resets to 1 in any
    batch that adds the edge one or more times. Each triangle is weighted by the inverse product of
    its edges' probabilities. After each batch, the edges are downsampled to ``min_edges`` or
    ``sample_fraction`` of the add events seen, whichever is larger. An edge's triangle count is
    bounded by its smaller endpoint degree, so its probability increases with that degree and an
    edge between two hubs is always retained.

    Only the latest sample is read. Each run deletes the older samples it wrote, and
    ``sample.superseded_folders()`` lists those left by other runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_edges: int = 20_000,
        sample_fraction: float = 0.25,
        seed: int = 0,
    ):
        super().__init__(spark, path)
        self._min_edges = min_edges
        self._share = sample_fraction
        self._seed = seed
        schema = f"{EDGE_SCHEMA}, chance double"
        self.sample = UpsertTable(
            spark, f"{path}/sample", schema, EDGE_COLUMNS, kept_snapshots=1
        )
        schema = "batch bigint, n_adds bigint, estimate double"
        self.estimates = UpsertTable(spark, f"{path}/estimates", schema, ["batch"])

    def process(self, batch: DataFrame, version: int) -> None:
        if self.sample.has_reached(version):
            return
        batch_edges = added_edges(batch).selectExpr(
            *EDGE_COLUMNS, "1D AS chance", "1 AS n_adds"
        )
        merged_edges = store(
            union_all(batch_edges, self.sample.read().df)
            .groupBy(*EDGE_COLUMNS)
            .agg(F.max("chance").alias("label"), F.sum("n_adds").alias("n_adds")),
            n_adds="coalesce(sum(n_adds), 0)",
        )
        n_adds = merged_edges.metrics["n_adds"]
        if previous_versions := self.sample.versions():
            n_adds += self.estimates.changes(previous_versions[-1]).df.first().n_adds

        graph = Graph(merged_edges.select(*EDGE_COLUMNS, "label"))
        estimate_df = ranked_triangles(graph).agg(
            F.lit(version).alias("batch"),
            F.lit(n_adds).alias("n_adds"),
            F.expr("rint(coalesce(sum(1 / (ab * ac * bc)), 0)) AS estimate"),
        )
        self.estimates.commit(version, estimate_df)
        budget = max(self._min_edges, self._share * n_adds)
        self.sample.replace(version, self._thinned(graph, budget, version))

    def read(self) -> DataFrame:
        latest_version = max(self.estimates.versions(), default=0)
        return sum_by_key(
            [], self.estimates.changes(latest_version).df.select("estimate")
        )

    def _thinned(self, graph: Graph, budget: float, version: int) -> DataFrame:
        """Sample at most ``budget`` edges, capping each probability at global rate times weight."""
        if graph.edges.n_rows <= budget:
            return graph.edges.df.withColumnRenamed("label", "chance")
        arcs = edges_to_arcs(graph.edges.df).selectExpr("vertex", "1 / label AS degree")
        degrees = store(sum_by_key(["vertex"], arcs))
        edges = graph.edges.df
        for endpoint in EDGE_COLUMNS:
            edges = graph.attach(
                edges, degrees, endpoint, **{f"{endpoint}_degree": "degree"}
            )
        weight = F.greatest(
            F.least("src_degree", "dst_degree") / _TYPICAL_DEGREE, F.lit(1)
        )
        random_value = 1 - random_unit(self._seed, F.lit(version), *EDGE_COLUMNS)
        min_step = F.ceil(F.log2(random_value * F.col("label") / weight) * _RATE_STEPS)
        candidates = store(edges.withColumns({"weight": weight, "step": min_step}))
        cutoff_step = _find_max_step_within_budget(candidates, budget)
        inclusion_prob = F.least(
            "label", F.col("weight") * 2 ** (cutoff_step / _RATE_STEPS)
        )
        return candidates.df.where(F.col("step") <= cutoff_step).withColumn(
            "chance", inclusion_prob
        )


def _find_max_step_within_budget(candidates: MaterializedTable, budget: float) -> int:
    """Return the largest sampling rate step that retains at most ``budget`` edges.

    Steps are quantized logarithms of doubles, so their histogram is small enough to collect
    regardless of the number of edges.
    """
    steps, counts = zip(*sorted(candidates.df.groupBy("step").count().collect()))
    return (
        next(step for step, total in zip(steps, accumulate(counts)) if total > budget)
        - 1
    )

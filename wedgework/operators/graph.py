"""A simple undirected graph with degree ordering to avoid skew from high-degree vertices (hubs).

Vertices are *ranked* by degree, then by id. Each vertex's adjacency list holds only its
higher-ranked neighbors. In a graph of m edges no such list is longer than sqrt(2m), and a hub's is
nearly empty. Every motif search starts from these lists, so none enumerates a hub's neighbor pairs
(Chiba and Nishizeki, "Arboricity and Subgraph Listing Algorithms", 1985).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.functions.marks import BLOOM_COLUMNS, bloom_aggregates
from wedgework.functions.rows import explode_rows
from wedgework.operators.edges import EDGE_COLUMNS, simplify
from wedgework.plans.scratch import MaterializedTable, current_scope, store
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import SMALL_LIST_BYTES, HotKeys, lookup_join

ARC_COLUMNS = ("vertex", "neighbor")
# Up to this degree, adjacency lists stay short regardless of how vertices are ranked.
_LOW_DEGREE_THRESHOLD = 64


def edges_to_arcs(edges: DataFrame) -> DataFrame:
    """Expand each edge into two arcs (vertex, neighbor), preserving its other columns."""
    other_columns = [name for name in edges.columns if name not in EDGE_COLUMNS]
    return edges.select(
        *other_columns, explode_rows(ARC_COLUMNS, ("src", "dst"), ("dst", "src"))
    )


class Graph:
    """A graph of distinct edges ``src < dst``, with lazily computed and cached derived tables.

    The edges may have a ``label`` column, which motif searches preserve.

    The grouping columns in ``by`` identify separate graphs, whose triangles, four-cycles, 4-cliques
    and quadrilaterals can be listed or counted in one run. All other operators take a single graph.

    ``edges_near`` is a callback from storage that can read the edges incident to given vertices
    without a full scan.
    """

    def __init__(
        self,
        edges: SizedFrame,
        by: Sequence[str] = (),
        edges_near: Callable[[DataFrame], SizedFrame] | None = None,
    ):
        self.edges, self._edges_near = edges, edges_near
        self.by = list(by)
        self.is_labeled = "label" in edges.df.columns
        self._scope = current_scope()

    @classmethod
    def from_edges(
        cls,
        edges: DataFrame,
        src: str = "src",
        dst: str = "dst",
        by: Sequence[str] = (),
    ) -> Graph:
        """Build a graph, ignoring edge direction, null endpoints, self-loops and duplicates."""
        return cls(store(simplify(edges, src, dst, by)), by)

    def relabeled(self, edges: SizedFrame) -> Graph:
        """Return a graph over ``edges``, which must be this graph's edges with new labels."""
        graph = Graph(edges, self.by)
        graph.degrees = self.degrees
        return graph

    def with_edge_ids(self) -> Graph:
        """Return this graph with each edge labeled by a unique id."""
        labeled_edges = self.edges.df.withColumn(
            "label", F.monotonically_increasing_id()
        )
        return self.relabeled(store(labeled_edges))

    def around(self, df: DataFrame, *vertex_columns: str) -> Graph:
        """Return a subgraph with at least the edges incident to the given vertices of ``df``."""
        if self._edges_near is None:
            return self
        return Graph(self._edges_near(df.select(F.explode(F.array(*vertex_columns)))))

    @property
    def spark(self) -> SparkSession:
        """The graph's SparkSession."""
        return self.edges.df.sparkSession

    @property
    def arcs(self) -> DataFrame:
        """Each edge in both directions, as (vertex, neighbor)."""
        return edges_to_arcs(self.edges.df)

    @cached_property
    def hub_degree(self) -> int:
        """The degree above which a vertex is a hot key."""
        return settings.hot_key_rows(self.spark)

    @cached_property
    def degrees(self) -> MaterializedTable:
        """One row (vertex, degree) per vertex. The metric ``n_hubs`` counts the hubs."""
        return self._scope.store(
            self.edges.df.selectExpr(*self.by, "explode(array(src, dst)) AS vertex")
            .groupBy(*self.by, "vertex")
            .agg(F.count("*").alias("degree")),
            n_hubs=f"count_if(degree > {self.hub_degree})",
        )

    @cached_property
    def hubs(self) -> HotKeys | None:
        """The vertices whose rows must be split across tasks, or None if there are none."""
        if not self.degrees.metrics["n_hubs"]:
            return None
        return HotKeys.counted(
            self.degrees.df, [*self.by, "vertex"], "degree", scope=self._scope
        )

    def attach(
        self,
        df: DataFrame,
        table: SizedFrame,
        on: str,
        how: str = "inner",
        **columns: str,
    ) -> DataFrame:
        """Join a per-vertex ``table`` to ``df``, using the vertex column ``on`` as the join key.

        ``columns`` maps each output name to a column of the table. Hub rows are salted.
        """
        table = table.select(*self.by, **{on: "vertex"}, **columns)
        return lookup_join(
            df, table, [*self.by, on], how, None if table.is_small else self.hubs
        )

    def with_degrees(self, df: DataFrame, *vertex_columns: str) -> DataFrame:
        """Add ``<name>_degree`` for each of the named vertex columns that lacks it."""
        for name in vertex_columns:
            if f"{name}_degree" not in df.columns:
                df = self.attach(df, self.degrees, name, **{f"{name}_degree": "degree"})
        return df

    def degrees_among(self, keys: SizedFrame) -> SizedFrame:
        """Return ``marked_degrees`` covering each ``vertex`` in ``keys``, in one scan if few."""
        if "marked_degrees" in vars(self) or not self._are_few(keys):
            return self.marked_degrees
        return store(
            self._marked(lookup_join(self.arcs, keys, ["vertex"], "left_semi"))
        )

    @cached_property
    def marked_degrees(self) -> MaterializedTable:
        """``degrees`` with a Bloom filter of each vertex's neighbors in ``BLOOM_COLUMNS``."""
        hub_count_expr = f"count_if(degree > {self.hub_degree})"
        table = self._scope.store(self._marked(self.arcs), n_hubs=hub_count_expr)
        if "degrees" not in vars(self):
            self.degrees = replace(table, df=table.df.drop(*BLOOM_COLUMNS))
        return table

    def _marked(self, arcs: DataFrame) -> DataFrame:
        degree = F.count("*").alias("degree")
        return arcs.groupBy(*self.by, "vertex").agg(
            degree, *bloom_aggregates("neighbor")
        )

    def edges_among(self, keys: SizedFrame) -> SizedFrame:
        """Return at least the edges matching (src, dst) in ``keys``. A few keys need only a scan."""
        if not self._are_few(keys):
            return self.edges
        return store(
            lookup_join(
                self.around(keys.df, "src").edges.df, keys, EDGE_COLUMNS, "left_semi"
            )
        )

    def _are_few(self, keys: SizedFrame) -> bool:
        return keys.is_small and 4 * keys.n_rows < self.edges.n_rows

    @cached_property
    def upper_lists(self) -> MaterializedTable:
        """Non-empty adjacency lists of higher-ranked neighbors (``above``), in ascending rank.

        ``degrees`` holds the neighbors' degrees, and ``labels`` the matching edge labels. The metric
        ``n_below_two_hubs`` counts the lists that end in two hubs.
        """
        label_field = ", label" if self.is_labeled else ""
        oriented_edges = self._with_ranks(self.edges.df).selectExpr(
            *self.by,
            "if(src_degree <= dst_degree, src, dst) AS vertex",
            "least(src_degree, dst_degree) AS degree",
            "struct(greatest(src_degree, dst_degree) AS degree,"
            f" if(src_degree <= dst_degree, dst, src) AS id{label_field}) AS upper",
        )
        # Repartition first, since map-side aggregation of lists would not reduce the shuffle size.
        return self._scope.store(
            oriented_edges.repartition(*self.by, "vertex")
            .groupBy(*self.by, "vertex")
            .agg(
                F.expr("max(degree) AS degree"),
                F.expr("sort_array(collect_list(upper)) AS upper"),
            )
            .selectExpr(
                *self.by,
                "vertex",
                "degree",
                "upper.id AS above",
                "upper.degree AS degrees",
                *self.if_labeled("upper.label AS labels"),
            ),
            n_below_two_hubs=f"count_if(try_element_at(degrees, -2) > {self.hub_degree})",
        )

    def _with_ranks(self, edges: DataFrame) -> DataFrame:
        return self.with_degrees(edges, *EDGE_COLUMNS)

    @cached_property
    def rising_edges(self) -> DataFrame:
        """Each edge oriented from its lower-ranked endpoint ``a`` to its higher-ranked one ``b``.

        ``a_above`` lists the neighbors of ``a`` that rank above ``b``. Also includes ``a_degree``
        and ``b_degree`` and, for labeled graphs, ``ab`` and ``a_labels``.
        """
        return self.upper_lists.df.selectExpr(
            "*", "posexplode(above) AS (i, b)"
        ).selectExpr(
            *self.by,
            "vertex AS a",
            "b",
            "degree AS a_degree",
            "degrees[i] AS b_degree",
            "slice(above, i + 2, size(above)) AS a_above",
            *self.if_labeled(
                "labels[i] AS ab", "slice(labels, i + 2, size(labels)) AS a_labels"
            ),
        )

    def with_upper_list(
        self, df: DataFrame, vertex: str, how: str = "inner"
    ) -> DataFrame:
        """Add ``<vertex>_above`` and, for labeled graphs, ``<vertex>_labels``."""
        columns = {
            f"{vertex}_{name}": name for name in ("above", *self.if_labeled("labels"))
        }
        return self.attach(df, self.upper_lists, vertex, how, **columns)

    def if_labeled(self, *expressions: str) -> tuple[str, ...]:
        """Return ``expressions`` if the edges have labels, otherwise an empty tuple."""
        return expressions if self.is_labeled else ()


class ApproxRankedGraph(Graph):
    """A view of a graph that ranks all low-degree vertices as if they had the same degree.

    It yields the same motifs in a different order. Ranking looks up only high-degree vertices,
    whose degrees can still be broadcast when the full degree table is too large.
    """

    def __init__(self, graph: Graph):
        super().__init__(graph.edges, graph.by)
        self.degrees = graph.degrees
        self.hubs = graph.hubs

    def _with_ranks(self, edges: DataFrame) -> DataFrame:
        high_degrees = self._scope.store(
            self.degrees.df.where(F.col("degree") > _LOW_DEGREE_THRESHOLD)
        )
        for endpoint in EDGE_COLUMNS:
            aliases = {f"{endpoint}_degree": "degree"}
            if high_degrees.n_bytes <= SMALL_LIST_BYTES:
                degree_lookup = high_degrees.select(
                    *self.by, **{endpoint: "vertex"}, **aliases
                ).df
                edges = edges.join(
                    F.broadcast(degree_lookup), [*self.by, endpoint], "left"
                )
            else:
                edges = self.attach(edges, high_degrees, endpoint, "left", **aliases)
        return edges.fillna(_LOW_DEGREE_THRESHOLD, ["src_degree", "dst_degree"])

"""Shared query inputs, as DataFrames and as DuckDB common table expressions (CTEs)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wedgework.operators.graph import Graph
from wedgework.sources.tables import read_table


def account_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load the ``graph_edges`` table as a simple graph."""
    return Graph.from_edges(read_table(spark, data_dir, "graph_edges"))


def simple_graph_ctes(source: str, prefix: str = "", graph_id_expr: str = "0") -> str:
    """Build the edges, arcs, degrees, triangles, cycles and quads CTEs for ``source``.

    CTE names start with ``prefix``. ``graph_id_expr`` identifies each graph, as column ``g``.
    """
    p = prefix
    return f"""
{p}edges AS MATERIALIZED (
    SELECT {graph_id_expr} AS g, least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS copies
    FROM {source} WHERE src <> dst GROUP BY ALL),
{p}arcs AS MATERIALIZED (
    SELECT g, src, dst FROM {p}edges UNION ALL SELECT g, dst, src FROM {p}edges),
{p}degrees AS (SELECT src AS vertex, count(*) AS degree FROM {p}arcs GROUP BY src),
{p}triangles AS (
    SELECT x.g, x.src AS v1, x.dst AS v2, y.dst AS v3
    FROM {p}edges x
    JOIN {p}edges y ON y.g = x.g AND y.src = x.dst
    JOIN {p}edges z ON z.g = x.g AND z.src = x.src AND z.dst = y.dst),
{p}half_cycles AS (
    SELECT x.g, x.src AS a, x.dst AS b, y.dst AS c
    FROM {p}edges x JOIN {p}arcs y ON y.g = x.g AND y.src = x.dst AND y.dst > x.src),
{p}cycles AS (
    SELECT g, a, x.b, c, y.b AS d
    FROM {p}half_cycles x JOIN {p}half_cycles y USING (g, a, c) WHERE x.b < y.b),
{p}quads AS (
    SELECT DISTINCT g, s[1] AS v1, s[2] AS v2, s[3] AS v3, s[4] AS v4
    FROM (SELECT g, list_sort([a, b, c, d]) AS s FROM {p}cycles))"""


def raw_graph_ctes(source: str) -> str:
    """Build wedge and motif CTEs by adjacency list position, keeping duplicates and self-loops."""
    return f"""
entries AS (
    SELECT *, row_number() OVER (PARTITION BY src ORDER BY dst) AS place
    FROM (SELECT src, dst FROM {source} UNION ALL SELECT dst, src FROM {source})
    WHERE src IS NOT NULL AND dst IS NOT NULL),
links AS (SELECT DISTINCT src AS u, dst AS v FROM entries),
raw_wedges AS (
    SELECT x.dst AS u, y.dst AS v, src AS center
    FROM entries x JOIN entries y USING (src) WHERE x.place < y.place),
raw_common AS (
    SELECT u, v, list_sort(list(center)) AS centers, count(*) AS n_common
    FROM raw_wedges GROUP BY u, v),
placed_wedges AS (
    SELECT u, v, unnest(centers) AS center, unnest(range(n_common)) AS place
    FROM raw_common WHERE n_common > 1),
raw_wedge_pairs AS (
    SELECT u, v, x.center AS c1, y.center AS c2
    FROM placed_wedges x JOIN placed_wedges y USING (u, v) WHERE x.place < y.place),
raw_triangles AS (
    SELECT list_sort([u, v, center]) AS ids, count(*) AS n_found
    FROM raw_wedges JOIN links USING (u, v) GROUP BY ids),
raw_quads AS (
    SELECT list_sort([u, v, c1, c2]) AS ids, count(*) AS n_found
    FROM raw_wedge_pairs GROUP BY ids)"""


def parsed_lines_cte(source: str) -> str:
    """Build the ``parsed`` CTE, adding ``src`` and ``dst`` or a rejection ``reason`` per line."""
    return f"""
fields AS (
    SELECT *, split_part(line, ' ', 1) AS x, split_part(line, ' ', 2) AS y,
        CASE WHEN NOT contains(line, ' ') THEN 'too_few_fields'
             WHEN NOT regexp_full_match(x, '[+-]?[0-9]+')
               OR NOT regexp_full_match(y, '[+-]?[0-9]+') THEN 'not_integer'
             WHEN TRY_CAST(x AS BIGINT) IS NULL
               OR TRY_CAST(y AS BIGINT) IS NULL THEN 'out_of_range'
        END AS reason
    FROM {source}),
parsed AS (
    SELECT * EXCLUDE (x, y),
        if(reason IS NULL, TRY_CAST(x AS BIGINT), NULL) AS src,
        if(reason IS NULL, TRY_CAST(y AS BIGINT), NULL) AS dst
    FROM fields)"""


ACCOUNT_GRAPH_CTES = f"""{simple_graph_ctes("graph_edges")},
corners AS (SELECT *, unnest([v1, v2, v3]) AS vertex FROM triangles),
vertex_triangles AS (
    SELECT vertex, degree, count(v1) AS n_triangles
    FROM degrees LEFT JOIN corners USING (vertex) GROUP BY vertex, degree),
wedges AS (
    SELECT x.dst AS u, y.dst AS v, src AS center
    FROM arcs x JOIN arcs y USING (src) WHERE x.dst < y.dst),
common AS (SELECT u, v, count(*) AS n_common FROM wedges GROUP BY u, v),
supports AS (
    SELECT src, dst, coalesce(n_common, 0) AS support
    FROM edges LEFT JOIN common ON u = src AND v = dst),
chorded_cycles AS (
    SELECT a, b, c, d, (x.src IS NOT NULL)::INT + (y.src IS NOT NULL)::INT AS n_chords
    FROM cycles
    LEFT JOIN edges x ON x.src = a AND x.dst = c
    LEFT JOIN edges y ON y.src = b AND y.dst = d)"""

CHANGE_CTES = """
counting_changes AS (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, op, changed_at, change_id
    FROM edge_changes
    WHERE op IN ('add', 'remove') AND changed_at IS NOT NULL AND src <> dst),
adds AS (
    SELECT DISTINCT src, dst, changed_at, epoch_us(changed_at) AS micros
    FROM counting_changes WHERE op = 'add'),
decisions AS (
    SELECT * FROM counting_changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1),
final_edges AS (
    SELECT src, dst, changed_at
    FROM (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
          FROM graph_edges WHERE src <> dst)
    FULL JOIN decisions USING (src, dst)
    WHERE op IS DISTINCT FROM 'remove')"""

"""Link prediction and neighborhood similarity queries on the account graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators import similarity
from wedgework.queries.common import ACCOUNT_GRAPH_CTES, account_graph
from wedgework.sources.tables import read_table


def link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five new links per account, ranked by how many triangles they would close."""
    return similarity.suggest_links(account_graph(spark, data_dir), per_vertex=5)


LINK_SUGGESTIONS_SQL = f"""
WITH {ACCOUNT_GRAPH_CTES},
offers AS (
    SELECT unnest([u, v]) AS vertex, unnest([v, u]) AS candidate, n_common
    FROM common ANTI JOIN edges ON src = u AND dst = v WHERE n_common > 1)
SELECT vertex,
    (row_number() OVER (PARTITION BY vertex ORDER BY n_common DESC, candidate))::INT AS place,
    candidate, n_common
FROM offers QUALIFY place <= 5"""


def candidate_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate pair by common neighbors, Jaccard, Adamic-Adar and length-3 paths."""
    candidates = read_table(spark, data_dir, "candidate_pairs").select(
        "pair_id", "u", "v"
    )
    scores = similarity.score_pairs(account_graph(spark, data_dir), candidates)
    return scores.select("pair_id", "n_common", "jaccard", "adamic_adar", "n_paths3")


CANDIDATE_PAIR_SCORES_SQL = f"""
WITH {ACCOUNT_GRAPH_CTES},
pairs AS (SELECT pair_id, u, v FROM candidate_pairs WHERE u <> v),
first_steps AS (SELECT pairs.*, dst AS x FROM pairs JOIN arcs ON src = u WHERE dst <> v),
two_steps AS (
    SELECT pair_id, count(*) AS n2, sum(1 / ln(degree)) AS weight
    FROM first_steps JOIN arcs ON src = x AND dst = v JOIN degrees ON vertex = x GROUP BY pair_id),
three_steps AS (
    SELECT pair_id, count(*) AS n3
    FROM first_steps
    JOIN arcs y ON y.src = x AND y.dst <> u
    JOIN arcs z ON z.src = y.dst AND z.dst = v GROUP BY pair_id)
SELECT pair_id, coalesce(n2, 0) AS n_common,
    coalesce(n2 / (a.degree + b.degree - n2), 0) AS jaccard,
    coalesce(weight, 0) AS adamic_adar, coalesce(n3, 0) AS n_paths3
FROM pairs LEFT JOIN two_steps USING (pair_id) LEFT JOIN three_steps USING (pair_id)
LEFT JOIN degrees a ON a.vertex = u LEFT JOIN degrees b ON b.vertex = v"""


def similar_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account pairs with two or more common neighbors and Jaccard similarity >= 0.5."""
    return similarity.similar_neighborhoods(account_graph(spark, data_dir))


SIMILAR_NEIGHBORHOODS_SQL = f"""
WITH {ACCOUNT_GRAPH_CTES}
SELECT u, v, n_common, x.degree + y.degree - n_common AS n_union, n_common / n_union AS jaccard
FROM common JOIN degrees x ON x.vertex = u JOIN degrees y ON y.vertex = v
WHERE n_common > 1 AND 2 * n_common >= n_union"""


def twin_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose neighbor set is identical to that of another account."""
    return similarity.twin_vertices(account_graph(spark, data_dir))


TWIN_VERTICES_SQL = f"""
WITH {ACCOUNT_GRAPH_CTES}
SELECT vertex, min(vertex) OVER twins AS twin_class, count(*) OVER twins AS class_size, degree
FROM (SELECT src AS vertex, list_sort(list(dst)) AS neighbors, count(*) AS degree
      FROM arcs GROUP BY src)
WINDOW twins AS (PARTITION BY neighbors) QUALIFY class_size > 1"""

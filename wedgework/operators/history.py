"""Compute when each edge and triangle existed, from an initial graph and its change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.rows import explode_rows, canonical_pair
from wedgework.operators.canonical import canonicalize
from wedgework.operators.changes import IS_ADD, valid_changes
from wedgework.operators.edges import EDGE_COLUMNS, select_valid_edges, simplify
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import EDGE_LABEL_COLUMNS, ranked_triangles
from wedgework.plans.numbering import with_row_number, with_running_total
from wedgework.plans.scratch import MaterializedTable, store
from wedgework.plans.skew import HotKeys, has_hot_keys, grid_join, lookup_join
from wedgework.plans.tally import union_all

_VERTEX_COLUMNS = ("v1", "v2", "v3")
_IS_TRANSITION = "3 IN (total, total - step)"


def edge_transitions(starting_edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return rows (src, dst, changed_at, step), with step 1 for an addition and -1 for a removal.

    Starting edges are added with a null timestamp. If an edge has several changes with the same
    timestamp, the highest ``change_id`` takes precedence.
    """
    changes = valid_changes(changes)
    states = union_all(
        simplify(starting_edges).withColumn("present", F.lit(1)),
        changes.groupBy(*EDGE_COLUMNS, "changed_at").agg(
            F.expr(f"max_by(int({IS_ADD}), change_id) AS present")
        ),
    )
    hot_edges = HotKeys.sampled(EDGE_COLUMNS, changes)
    parts = []
    if has_hot_keys(hot_edges):
        numbered_states = with_row_number(
            hot_edges.join(states, EDGE_COLUMNS, "left_semi"),
            EDGE_COLUMNS,
            ["changed_at"],
        )
        previous_states = numbered_states.selectExpr(
            *EDGE_COLUMNS, "position + 1 AS position", "present AS was_present"
        )
        parts.append(
            numbered_states.join(previous_states, [*EDGE_COLUMNS, "position"], "left")
        )
        states = hot_edges.join(states, EDGE_COLUMNS, "left_anti")
    was_present = F.lag("present").over(
        Window.partitionBy(*EDGE_COLUMNS).orderBy("changed_at")
    )
    return (
        union_all(states.withColumn("was_present", was_present), *parts)
        .selectExpr(
            *EDGE_COLUMNS, "changed_at", "present - coalesce(was_present, 0) AS step"
        )
        .where("step != 0")
    )


def triangle_history(starting_edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row (v1, v2, v3, period_no, valid_from, valid_to) per maximal validity period.

    Periods are half-open intervals [valid_from, valid_to), where null means unbounded. A single
    triangle search over all edges that ever existed covers the whole history. Only changed edges
    are sorted by time, and triangles with very many changes are split across tasks.
    """
    events = union_all(
        select_valid_edges(starting_edges)
        .where("src != dst")
        .select(*canonical_pair(*EDGE_COLUMNS)),
        valid_changes(changes).selectExpr(*EDGE_COLUMNS, f"{IS_ADD} AS is_add"),
    )
    agg_exprs = (
        "bool_or(is_add IS NULL) is_old",
        "bool_or(is_add) is_added",
        "count(is_add) > 0 label",
    )
    edges = store(
        events.groupBy(*EDGE_COLUMNS)
        .agg(*map(F.expr, agg_exprs))
        .where("is_old OR is_added")
    )
    transitions = store(edge_transitions(edges.df.where("is_old AND label"), changes))
    union_graph = Graph(edges.select(*EDGE_COLUMNS, "label"))
    triangles = canonicalize(
        store(ranked_triangles(union_graph)).df,
        "abc",
        keep=[*"abc", *EDGE_LABEL_COLUMNS],
    )
    has_changed = F.expr(" OR ".join(EDGE_LABEL_COLUMNS))
    changed = triangles.where(has_changed)
    parts = [
        triangles.where(~has_changed).selectExpr(*_VERTEX_COLUMNS, "1 AS period_no")
    ]

    hot_edges = HotKeys.sampled(EDGE_COLUMNS, transitions.df)
    if has_hot_keys(hot_edges):
        hot_triangles = hot_edges.join(
            _changed_edges(changed), EDGE_COLUMNS, "left_semi"
        )
        hot_triangles = store(hot_triangles.select(*_VERTEX_COLUMNS).distinct())
        parts.append(
            _build_validity_periods(
                _skewed_transitions(
                    lookup_join(changed, hot_triangles, _VERTEX_COLUMNS, "left_semi"),
                    transitions,
                )
            )
        )
        changed = lookup_join(changed, hot_triangles, _VERTEX_COLUMNS, "left_anti")
    return union_all(
        _build_validity_periods(_unskewed_transitions(changed, transitions)), *parts
    )


def _changed_edges(triangles: DataFrame) -> DataFrame:
    edge_rows = explode_rows(
        ("x", "y", "has_changed"), *((*edge, edge) for edge in EDGE_LABEL_COLUMNS)
    )
    changed = triangles.select(*_VERTEX_COLUMNS, edge_rows).where("has_changed")
    return changed.select(*_VERTEX_COLUMNS, *canonical_pair("x", "y"))


def _with_static_edges(deltas: DataFrame, triangles: DataFrame) -> DataFrame:
    """Add a row per triangle with a null timestamp and its number of unchanged edges as ``step``."""
    static_count_expr = " + ".join(f"int(NOT {edge})" for edge in EDGE_LABEL_COLUMNS)
    return union_all(
        deltas, triangles.selectExpr(*_VERTEX_COLUMNS, f"{static_count_expr} AS step")
    )


def _aggregate_net_changes(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy(*_VERTEX_COLUMNS, "changed_at")
        .agg(F.expr("sum(step) step"))
        .where("step != 0")
    )


def _unskewed_transitions(
    triangles: DataFrame, transitions: MaterializedTable
) -> DataFrame:
    """Return the times at which each triangle appears or disappears, numbered by ``position``."""
    edges = _changed_edges(triangles)
    deltas = lookup_join(
        edges, transitions, EDGE_COLUMNS, hot=HotKeys.sampled(EDGE_COLUMNS, edges)
    )
    window = Window.partitionBy(*_VERTEX_COLUMNS).orderBy("changed_at")
    return (
        _aggregate_net_changes(
            _with_static_edges(deltas, triangles).repartition(*_VERTEX_COLUMNS)
        )
        .withColumn("total", F.sum("step").over(window))
        .where(_IS_TRANSITION)
        .withColumn("position", F.row_number().over(window) - 1)
    )


def _skewed_transitions(
    triangles: DataFrame, transitions: MaterializedTable
) -> DataFrame:
    """Like ``_unskewed_transitions``, but no single task needs all of a triangle's changes."""
    edges = _changed_edges(triangles)
    deltas = grid_join(
        edges,
        transitions.df,
        EDGE_COLUMNS,
        HotKeys.among(EDGE_COLUMNS, edges, transitions.df),
    )
    deltas = _aggregate_net_changes(_with_static_edges(deltas, triangles))
    running_totals = with_running_total(deltas, _VERTEX_COLUMNS, ["changed_at"], "step")
    return with_row_number(
        running_totals.where(_IS_TRANSITION), _VERTEX_COLUMNS, ["changed_at"]
    )


def _build_validity_periods(triangle_transitions: DataFrame) -> DataFrame:
    """Pair each triangle's alternating appearances and disappearances into validity periods."""
    return triangle_transitions.groupBy(
        *_VERTEX_COLUMNS, F.expr("int(position DIV 2 + 1) AS period_no")
    ).agg(
        F.expr("max(IF(total = 3, changed_at, NULL)) AS valid_from"),
        F.expr("max(IF(total < 3, changed_at, NULL)) AS valid_to"),
    )


def triangles_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the triangles (v1, v2, v3) in a ``triangle_history`` that are valid at ``timestamp``."""
    is_outside_period = (F.col("valid_from") > timestamp) | (
        F.col("valid_to") <= timestamp
    )
    return history.where(~F.coalesce(is_outside_period, F.lit(False))).select(
        *_VERTEX_COLUMNS
    )

"""Reconcile reports from an earlier run against their source edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.operators.canonical import format_motifs
from wedgework.operators.cycles import list_quadrilaterals
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import list_triangles
from wedgework.plans.tally import sum_by_key
from wedgework.sources.reports import read_report

_MOTIF_ENUMERATORS = {"triangle": list_triangles, "quadrilateral": list_quadrilaterals}


def audit_reports(edges: DataFrame, report_paths: Sequence[str]) -> DataFrame:
    """Return one row (kind, line, n_listed, verdict) per reported or expected motif line.

    Each of ``report_paths`` is one report's file or directory; only those reports' motif kinds are
    audited. A motif of the simple graph is "confirmed" or "missing". Any other line is "degenerate"
    if it repeats an id and "spurious" otherwise. Raises ValueError for a malformed report.
    """
    if not report_paths:
        raise ValueError("Name at least one report to audit.")
    reported = [read_report(edges.sparkSession, path) for path in report_paths]
    graph = Graph.from_edges(edges)
    expected = (
        (kind, format_motifs(_MOTIF_ENUMERATORS[kind](graph)))
        for kind in dict(reported)
    )
    counts = sum_by_key(
        ["kind", "line"],
        *(
            df.selectExpr(f"'{kind}' AS kind", "line", "1L AS n_listed")
            for kind, df in reported
        ),
        *(
            df.selectExpr(f"'{kind}' AS kind", "line", "1L AS n_true")
            for kind, df in expected
        ),
    )
    ids = F.split("line", ",")
    verdict = (
        F.when(F.col("n_listed") == 0, "missing")
        .when(F.col("n_true") > 0, "confirmed")
        .when(F.size(F.array_distinct(ids)) < F.size(ids), "degenerate")
        .otherwise("spurious")
    )
    return counts.select("kind", "line", "n_listed", verdict.alias("verdict"))

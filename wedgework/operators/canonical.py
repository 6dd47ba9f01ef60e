"""Canonicalize, deduplicate and format motifs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def canonicalize(
    motifs: DataFrame, id_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Sort each row's ``id_cols`` into ``v1 <= v2 <= ...``, followed by the ``keep`` columns."""
    vertex_exprs = (f"_ids[{i}] AS v{i + 1}" for i in range(len(id_cols)))
    return motifs.select(
        F.sort_array(F.array(*id_cols)).alias("_ids"), *keep
    ).selectExpr(*vertex_exprs, *keep)


def distinct_motifs(
    motifs: DataFrame, id_cols: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Deduplicate motifs into one canonical row each, with the occurrence count in ``n_found``.

    Each input row counts once, or is weighted by ``count_col`` if given.
    """
    weight = F.lit(1) if count_col is None else F.col(count_col)
    canonical = canonicalize(
        motifs.withColumn("n_found", weight), id_cols, keep=["n_found"]
    )
    return canonical.groupBy(*canonical.columns[:-1]).agg(
        F.sum("n_found").alias("n_found")
    )


def format_motifs(motifs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Format the columns other than ``keep`` as one ``line`` of comma-separated decimal ids."""
    id_cols = [
        F.col(name).cast("string") for name in motifs.columns if name not in keep
    ]
    return motifs.select(F.concat_ws(",", *id_cols).alias("line"), *keep)

"""Plain-text motif reports: a header, one line per motif in arbitrary order, and any footers."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.functions.rows import comma_separated
from wedgework.operators.canonical import format_motifs
from wedgework.plans.scratch import MaterializedTable, store
from wedgework.sources.tables import get_save_mode

# Headers and footer templates for the two report formats.
TRIANGLE_HEADER = "=== Unique Triangles ==="
QUADRILATERAL_HEADER = "=== Unique Quadrilaterals ==="
COUNT_FOOTER = "quadrilateral num: {}"
TIME_FOOTER = "time cost: {}ms"
_MOTIF_TYPES_BY_HEADER = {
    TRIANGLE_HEADER: ("triangle", 3),
    QUADRILATERAL_HEADER: ("quadrilateral", 4),
}


def write_triangle_report(
    triangles: DataFrame, path: str, overwrite: bool = False, single_file: bool = True
) -> int:
    """Write a triangle report to the directory ``path`` and return the triangle count.

    The lines are materialized before writing, so a failed search leaves no partial report.
    With ``single_file``, one task writes all lines. Otherwise they are written in parallel to
    part files that form the report when read in filename order.
    """
    body = store(format_motifs(triangles))
    write_report(TRIANGLE_HEADER, body, [], path, overwrite, single_file)
    body.discard()
    return body.n_rows


def write_quadrilateral_report(
    quadrilaterals: DataFrame,
    path: str,
    overwrite: bool = False,
    single_file: bool = True,
    start_time: float | None = None,
) -> int:
    """Write a quadrilateral report with count and elapsed-time footers, and return the count.

    Elapsed time runs from ``start_time`` (a ``time.monotonic`` value, defaulting to the time of
    this call) until the lines are materialized. Otherwise behaves like ``write_triangle_report``.
    """
    start_time = time.monotonic() if start_time is None else start_time
    body = store(format_motifs(quadrilaterals))
    elapsed_ms = round(1000 * (time.monotonic() - start_time))
    footers = [COUNT_FOOTER.format(body.n_rows), TIME_FOOTER.format(elapsed_ms)]
    write_report(QUADRILATERAL_HEADER, body, footers, path, overwrite, single_file)
    body.discard()
    return body.n_rows


def read_report(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return a report's motif type ("triangle" or "quadrilateral") and its motif ``line`` rows.

    Files in a directory are ordered by name. Validates the report in one parallel scan and raises
    ValueError if it has no header, a malformed line, or a missing or wrong quadrilateral count.
    """
    position_expr = "(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"
    lines = spark.read.text(path).selectExpr(
        "value AS line", f"{position_expr} AS place"
    )
    lines = lines.withColumn("shape", _classify_line(F.col("line")))
    first_line = F.expr("min((place, line)) AS first")
    last_position = F.expr("max(place) AS last")
    summary = lines.groupBy("shape").agg(
        F.count("*").alias("n"), first_line, last_position
    )
    header, *other_sections = sorted(
        summary.collect(), key=lambda section: section.first
    ) or [None]
    if not header or header.shape not in _MOTIF_TYPES_BY_HEADER:
        raise ValueError(f"The report {path} has no header.")
    motif_type, n_ids = _MOTIF_TYPES_BY_HEADER[header.shape]
    motif_line_type = str(n_ids)
    sections_by_type = {section.shape: section for section in other_sections}
    footers = (
        (COUNT_FOOTER, TIME_FOOTER) if header.shape == QUADRILATERAL_HEADER else ()
    )
    for section in (header, *other_sections):
        if section.shape != motif_line_type and (
            section.n > 1 or section.shape not in (header.shape, *footers)
        ):
            raise ValueError(
                f"The report {path} has a malformed line: {section.first.line[:200]!r}"
            )
    if footers:
        body = sections_by_type.get(motif_line_type)
        count_footer = sections_by_type.get(COUNT_FOOTER)
        expected_footer = COUNT_FOOTER.format(body.n if body else 0)
        if (
            not count_footer
            or count_footer.first.line != expected_footer
            or count_footer.last < (body or header).last
        ):
            raise ValueError(
                f"The report {path} does not end with its count, {expected_footer!r}."
            )
    return motif_type, lines.where(F.col("shape") == motif_line_type).select("line")


def _classify_line(line: Column) -> Column:
    """Return the line type: a motif's id count, a header or footer's template, or else null."""
    ids = F.split(line, ",").try_cast("array<bigint>")
    is_motif = F.size(ids).isin(3, 4) & (comma_separated(ids) == line)
    line_type = F.when(is_motif, F.size(ids).cast("string"))
    for template in (*_MOTIF_TYPES_BY_HEADER, COUNT_FOOTER, TIME_FOOTER):
        line_type = line_type.when(
            line.rlike(rf"\A{template.format('[0-9]+')}\z"), template
        )
    return line_type


def write_report(
    header: str,
    body: MaterializedTable,
    footers: Sequence[str],
    path: str,
    overwrite: bool = False,
    single_file: bool = True,
) -> None:
    """Write the header, materialized body and footers. See ``write_triangle_report``."""
    build_report = (
        _build_single_file_report if single_file else _build_multi_file_report
    )
    lines = build_report(header, body, footers).select(F.explode("lines"))
    lines.write.option("maxRecordsPerFile", 0).mode(get_save_mode(overwrite)).text(path)


def _build_single_file_report(
    header: str, body: MaterializedTable, footers: Sequence[str]
) -> DataFrame:
    """Coalesce to one partition, adding the header to the first row and the footers to the last."""
    if not body.n_rows:
        return _single_row_df(body).select(F.lit([header, *footers]).alias("lines"))
    row_index = F.col("row")
    footer_cols = (F.when(row_index == body.n_rows - 1, footer) for footer in footers)
    boundary_lines = F.array_compact(
        F.array(F.when(row_index == 0, header), "line", *footer_cols)
    )
    lines = F.when(row_index.between(1, body.n_rows - 2), F.array("line")).otherwise(
        boundary_lines
    )
    indexed_df = body.df.coalesce(1).withColumn("row", F.monotonically_increasing_id())
    return indexed_df.select(lines.alias("lines"))


def _build_multi_file_report(
    header: str, body: MaterializedTable, footers: Sequence[str]
) -> DataFrame:
    """Hash-partition the body between a leading header partition and a trailing footer one."""
    n_partitions = settings.shuffle_partitions(body.df.sparkSession)
    report_df = body.df.selectExpr(
        f"1 + pmod(hash(line), {n_partitions}) AS part", "array(line) AS lines"
    )
    for partition_id, lines in ((0, [header]), (n_partitions + 1, list(footers))):
        report_df = report_df.union(
            _single_row_df(body).select(F.lit(partition_id), F.lit(lines))
        )
    return report_df.repartitionById(n_partitions + 2, F.col("part"))


def _single_row_df(body: MaterializedTable) -> DataFrame:
    return body.df.sparkSession.range(1, numPartitions=1)

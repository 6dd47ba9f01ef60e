"""Generate text reports of all triangles or quadrilaterals from edge-list text files."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wedgework import motifs
from wedgework.jobs.outputs import validate_output_paths
from wedgework.plans.scratch import scratch_scope
from wedgework.sources.edge_list import (
    Paths,
    read_edge_list,
    read_lines,
    quarantine_malformed,
)
from wedgework.sources.reports import write_quadrilateral_report, write_triangle_report


@dataclass(frozen=True)
class ReportOptions:
    """Input and output options for a report job.

    By default, lines are used as is (see ``wedgework.motifs`` for ``mode``), a malformed line fails
    the job and leaves no report, an existing output is an error, and the report is a single file.
    If a ``quarantine`` directory is set, malformed lines are written there and the job continues.
    """

    mode: motifs.Mode = "raw"
    quarantine: str | None = None
    overwrite: bool = False
    single_file: bool = True


def run_triangle_report(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    options: ReportOptions = ReportOptions(),
) -> int:
    """Write all distinct triangles to the ``output`` directory and return the count."""
    with scratch_scope():
        triangles = motifs.triangles(
            _read_input_edges(spark, inputs, output, options), options.mode
        )
        return write_triangle_report(
            triangles, output, options.overwrite, options.single_file
        )


def run_quadrilateral_report(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    options: ReportOptions = ReportOptions(),
) -> int:
    """Write all distinct quadrilaterals, their count and the elapsed time; return the count."""
    start_time = time.monotonic()
    with scratch_scope():
        quadrilaterals = motifs.quadrilaterals(
            _read_input_edges(spark, inputs, output, options), options.mode
        )
        return write_quadrilateral_report(
            quadrilaterals, output, options.overwrite, options.single_file, start_time
        )


def _read_input_edges(
    spark: SparkSession, inputs: Paths, output: str, options: ReportOptions
) -> DataFrame:
    if options.quarantine is None:
        validate_output_paths(spark, inputs, [output], options.overwrite)
        return read_edge_list(spark, inputs)
    validate_output_paths(
        spark, inputs, [output, options.quarantine], options.overwrite
    )
    return quarantine_malformed(
        read_lines(spark, inputs), options.quarantine, options.overwrite
    )

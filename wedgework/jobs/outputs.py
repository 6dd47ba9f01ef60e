"""Validate a job's output directories before any work starts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import SparkSession

from wedgework import filesystem
from wedgework.sources.edge_list import Paths, as_list


def validate_output_paths(
    spark: SparkSession, inputs: Paths, outputs: Sequence[str], overwrite: bool
) -> None:
    """Raise if an output contains an input or another output, or exists without ``overwrite``."""
    for output in outputs:
        if any(
            filesystem.contains_glob_match(spark, output, pattern)
            for pattern in as_list(inputs)
        ):
            raise ValueError(f"The output folder {output} holds an input of the job.")
        if not overwrite and filesystem.exists(spark, output):
            raise FileExistsError(f"The output folder {output} already exists.")
    for parent, child in permutations(outputs, 2):
        if filesystem.is_inside(spark, child, parent):
            raise ValueError(f"The output folder {child} must lie outside {parent}.")

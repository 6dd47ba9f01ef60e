"""Read text edge lists with one ``<id> <id>`` per line. See ``wedgework.functions.edge_lines``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.functions.edge_lines import parse_edge_line, reject_reason
from wedgework.sources.tables import get_save_mode

Paths = str | Sequence[str]

_IS_MALFORMED = "src IS NULL OR dst IS NULL"
_MAX_QUOTED_CHARS = 200


def as_list(paths: Paths) -> list[str]:
    """Normalize a single path or a sequence of paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text files, directories or globs into a single ``line`` column.

    Nothing is trimmed, except that Spark's reader skips a byte order mark at the start of a file.
    """
    return spark.read.text(as_list(paths)).selectExpr("value AS line")


def read_lines_by_file(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines like ``read_lines``, adding a ``file`` column with the source file URI."""
    text_df = spark.read.text(as_list(paths))
    return text_df.selectExpr("_metadata.file_path AS file", "value AS line")


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``src``, ``dst`` and ``reason`` columns. A non-null ``reason`` marks a malformed line."""
    return lines.select("*", parse_edge_line(F.col(line_col))).withColumn(
        "reason", F.when(F.expr(_IS_MALFORMED), reject_reason(F.col(line_col)))
    )


def filter_valid_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Return the valid lines with their parsed ``src`` and ``dst``."""
    return parse_lines(lines, line_col).where(f"NOT ({_IS_MALFORMED})").drop("reason")


def filter_malformed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Return the malformed lines unchanged, with their rejection ``reason``."""
    return parse_lines(lines, line_col).where(_IS_MALFORMED).drop("src", "dst")


def parse_edges(
    lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each line into (*keep, src, dst). Any action that reads a malformed line fails."""
    error_message = F.format_string(
        "Malformed edge line (%s): '%s'",
        "reason",
        F.left(line_col, F.lit(_MAX_QUOTED_CHARS)),
    )
    # Validate in a generator so that column pruning and predicate pushdown cannot skip the check.
    edge = F.when(F.col("reason").isNull(), F.array(F.struct("src", "dst")))
    validated_edge = F.inline(edge.otherwise(F.raise_error(error_message)))
    return parse_lines(lines, line_col).select(*keep, validated_edge)


def read_edge_list(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read edges (src, dst) from text files, directories or globs. Malformed lines fail the job."""
    return parse_edges(read_lines(spark, paths))


def quarantine_malformed(
    lines: DataFrame, quarantine_dir: str, overwrite: bool = False
) -> DataFrame:
    """Write malformed lines unchanged to ``quarantine_dir`` and return the valid edges."""
    filter_malformed_lines(lines).select("line").write.mode(
        get_save_mode(overwrite)
    ).text(quarantine_dir)
    return filter_valid_lines(lines).select("src", "dst")

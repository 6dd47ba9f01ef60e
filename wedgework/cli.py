"""CLI, run as ``python -m wedgework <job> <input> <output>`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import re
import sys
from collections.abc import Callable, Sequence
from typing import NoReturn

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from wedgework.jobs.audit import audit_reports
from wedgework.jobs.export import export_edge_list
from wedgework.jobs.outputs import validate_output_paths
from wedgework.jobs.reports import (
    ReportOptions,
    run_quadrilateral_report,
    run_triangle_report,
)
from wedgework.jobs.tables import (
    build_motif_tables,
    load_edge_list,
    load_files_atomically,
)
from wedgework.motifs import MODES
from wedgework.queries.catalog import all_queries
from wedgework.session import get_session
from wedgework.sources.edge_list import read_edge_list
from wedgework.sources.tables import write_table
from wedgework.streaming.base import change_stream, line_stream
from wedgework.streaming.estimate import TriangleEstimateStream
from wedgework.streaming.ingest import EdgeIngest
from wedgework.streaming.motifs import (
    QuadrilateralStream,
    TriangleStream,
    VertexTriangleStream,
)
from wedgework.streaming.windows import WindowMotifStream

REPORTS = {"triangles": run_triangle_report, "quadrilaterals": run_quadrilateral_report}
STREAMS = {
    "edges": (EdgeIngest, line_stream),
    "triangles": (TriangleStream, change_stream),
    "quadrilaterals": (QuadrilateralStream, change_stream),
    "vertex-triangles": (VertexTriangleStream, change_stream),
    "windows": (WindowMotifStream, change_stream),
    "estimate": (TriangleEstimateStream, change_stream),
}
EXIT_FAILURE = 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 0 on success and 1 on invalid arguments or job failure."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(get_session(f"wedgework {args.job}"), args)
    except (FileExistsError, ValueError, PySparkException) as error:
        print(f"wedgework {args.job}: {error}", file=sys.stderr)
        return EXIT_FAILURE
    return 0


def split_paths(paths: str) -> list[str]:
    """Split comma-separated paths, ignoring commas inside glob braces."""
    return re.split(r",(?![^{]*\})", paths)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    options = ReportOptions(
        args.mode, args.quarantine, args.overwrite, not args.many_files
    )
    n_motifs = REPORTS[args.job](spark, args.input, args.output, options)
    print(f"Wrote {n_motifs} {args.job} to {args.output}")


def _tables(spark: SparkSession, args: argparse.Namespace) -> None:
    build_motif_tables(spark, args.input, args.output).show()


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    table_path = f"{args.output}/edges"
    quarantine_path = f"{args.output}/quarantine"
    edges = load_edge_list(
        spark, args.input, table_path, quarantine_path, args.overwrite
    )
    print(f"Wrote {edges.count()} edges to {table_path}")


def _run_load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    edges, rejected_files = load_files_atomically(
        spark, args.input, args.output, args.go_on, args.overwrite
    )
    print(f"Wrote {edges.count()} edges to {args.output}")
    for (file,) in rejected_files.toLocalIterator():
        print(f"Refused {file}")


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    export_edge_list(spark.read.parquet(*args.input), args.output, args.overwrite)


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    validate_output_paths(
        spark, [*args.input, *args.reports], [args.output], args.overwrite
    )
    audit_df = audit_reports(read_edge_list(spark, args.input), args.reports)
    write_table(audit_df, args.output, args.overwrite).groupBy(
        "kind", "verdict"
    ).count().show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_cls, read_stream = STREAMS[args.result]
    stream_df = read_stream(spark, args.input, args.files_per_batch)
    job_cls(spark, args.output).start(stream_df, args.every).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    validate_output_paths(
        spark, f"{args.input}/*.parquet", [args.output], args.overwrite
    )
    result_df = all_queries()[args.name](spark, args.input)
    write_table(result_df, args.output, args.overwrite).show()


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        self.exit(EXIT_FAILURE, f"{self.prog}: {message}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(
        prog="wedgework", description="Find triangles and quadrilaterals with Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job_parser(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(name, help=help_text, description=help_text)
        cmd.add_argument(
            "input", type=split_paths, help="comma-separated files, folders or globs"
        )
        cmd.add_argument("output", help="the folder to write")
        cmd.set_defaults(run=handler)
        return cmd

    for name in REPORTS:
        cmd = add_job_parser(
            name, _run_report, f"write a text report of all distinct {name}"
        )
        cmd.add_argument(
            "--mode", choices=MODES, default="raw", help="simple drops loops, repeats"
        )
        cmd.add_argument(
            "--quarantine", metavar="FOLDER", help="keep malformed lines and go on"
        )
        cmd.add_argument(
            "--overwrite", action="store_true", help="replace existing outputs"
        )
        cmd.add_argument(
            "--many-files", action="store_true", help="write the report in parallel"
        )
    add_job_parser(
        "tables",
        _tables,
        "write edge, triangle and quadrilateral tables, or resume doing so",
    )
    cmd = add_job_parser(
        "load", _run_load, "write an edge table and a quarantine of malformed lines"
    )
    cmd.add_argument(
        "--overwrite", action="store_true", help="replace existing outputs"
    )
    cmd = add_job_parser(
        "load-files",
        _run_load_files,
        "write an edge table from wholly well-formed files",
    )
    cmd.add_argument(
        "--go-on", action="store_true", help="refuse other files instead of failing"
    )
    cmd.add_argument(
        "--overwrite", action="store_true", help="replace an existing output"
    )
    cmd = add_job_parser(
        "export", _run_export, "write a Parquet edge table as renumbered edge-list text"
    )
    cmd.add_argument(
        "--overwrite", action="store_true", help="replace an existing export"
    )
    cmd = add_job_parser(
        "audit", _run_audit, "write a table of what earlier reports got right and wrong"
    )
    cmd.add_argument(
        "--reports", type=split_paths, required=True, help="their files or folders"
    )
    cmd.add_argument(
        "--overwrite", action="store_true", help="replace an existing output"
    )

    cmd = subparsers.add_parser(
        "stream", help="keep a result current while files arrive"
    )
    cmd.add_argument("result", choices=STREAMS)
    cmd.add_argument(
        "input", help="a folder of text files (edges) or Parquet changes (the others)"
    )
    cmd.add_argument("output", help="the folder for the job's tables and checkpoint")
    cmd.add_argument(
        "--every", metavar="INTERVAL", help="keep running; else stop when caught up"
    )
    cmd.add_argument("--files-per-batch", type=int, metavar="N")
    cmd.set_defaults(run=_stream)

    query_help = (
        f"  {name}\n      {query.__doc__}" for name, query in all_queries().items()
    )
    cmd = subparsers.add_parser(
        "query",
        help="run a ready-made query and write its result as Parquet",
        epilog="\n".join(["queries:", *query_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    cmd.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of the queries below"
    )
    cmd.add_argument("input", help="the folder that holds the Parquet tables")
    cmd.add_argument("output", help="the folder to write")
    cmd.add_argument(
        "--overwrite", action="store_true", help="replace an existing output"
    )
    cmd.set_defaults(run=_run_query)
    return parser

"""Tests for edge-list parsing, text file jobs and the CLI."""

from __future__ import annotations

import gzip
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

import wedgework
from tests.helpers import (
    assert_rows_equal,
    create_edges_df,
    create_df,
    read_output_lines,
    list_part_files,
    write_lines,
)
from tests.samples import MAX_ID, MIN_ID
from wedgework import cli
from wedgework.jobs import tables
from wedgework.jobs.reports import ReportOptions, run_triangle_report
from wedgework.operators.profile import check_files, profile_edges
from wedgework.sources.edge_list import filter_malformed_lines, parse_lines

DIAMOND = ["1 2", "2 3", "3 4", "4 1", "1 3"]
DIAMOND_TRIANGLES = ["=== Unique Triangles ===", "1,2,3", "1,3,4"]

WELL_FORMED = {
    "1 2": (1, 2),
    "1 2 0.5": (1, 2),
    "1 2 ": (1, 2),
    "+1 007": (1, 7),
    "-3 -0": (-3, 0),
    "5 6  # ünïcode\t\N{LINE SEPARATOR}\x85": (5, 6),
    f"{'0' * 40}8 9 {'x' * 50_000}": (8, 9),
    f"{MIN_ID} {MAX_ID}": (MIN_ID, MAX_ID),
}
# Synthetic, intentionally malformed lines, mapped to their expected error codes.
MALFORMED = {
    **dict.fromkeys(["", "1", "1\t2", "1,2", "1\N{NO-BREAK SPACE}2"], "too_few_fields"),
    **dict.fromkeys(
        [" 1 2", "1  2", "1 ", "1 2\t", "# c", "1.5 2", "1 2e3"], "not_integer"
    ),
    **dict.fromkeys(["1 2\N{LINE SEPARATOR}", "+ 2", "1 --2", "1 2L"], "not_integer"),
    **dict.fromkeys(
        ["\N{ARABIC-INDIC DIGIT ONE} 2", "\N{MINUS SIGN}1 2"], "not_integer"
    ),
    f"{MAX_ID + 1} x": "not_integer",
    **dict.fromkeys(
        [f"{MAX_ID + 1} 1", f"1 {MIN_ID - 1}", f"1 {'9' * 60}"], "out_of_range"
    ),
}


def read_sorted_report(output_dir) -> list[str]:
    header, *body = read_output_lines(output_dir)
    return [header, *sorted(body)]


def create_lines_df(spark, lines):
    return create_df(spark, [(line,) for line in lines], "line string")


def test_line_parsing(spark):
    assert_rows_equal(
        wedgework.parse_edges(create_lines_df(spark, WELL_FORMED)), WELL_FORMED.values()
    )
    assert_rows_equal(
        filter_malformed_lines(create_lines_df(spark, [*WELL_FORMED, *MALFORMED])),
        MALFORMED.items(),
    )


def test_malformed_line_raises_even_when_filtered_out(spark, tmp_path):
    edges_df = wedgework.read_edge_list(
        spark, write_lines(tmp_path / "in", ["1 2", "3,4"])
    )
    for df in (edges_df, edges_df.where("src = 1")):
        with pytest.raises(PySparkException, match=r"too_few_fields.*'3,4'"):
            df.count()


def test_reads_files_directories_and_globs(spark, tmp_path):
    first_path = write_lines(tmp_path / "a.txt", ["1 2\r", "2 1\r"])
    (tmp_path / "b.txt").write_text("3 3")
    (tmp_path / "c.gz").write_bytes(gzip.compress(b"4 5\n"))
    a, b, c = [(1, 2), (2, 1)], [(3, 3)], [(4, 5)]
    assert_rows_equal(wedgework.read_edge_list(spark, first_path), a)
    assert_rows_equal(wedgework.read_edge_list(spark, f"{tmp_path}/*.txt"), a + b)
    assert_rows_equal(wedgework.read_edge_list(spark, str(tmp_path)), a + b + c)
    paths = cli.split_paths(f"{tmp_path}/{{a,b}}.txt,{tmp_path}/c.gz")
    assert_rows_equal(wedgework.read_edge_list(spark, paths), a + b + c)


def test_check_files_and_profile_edges(spark):
    lines = ["1 2", "x", "2 1", "+1 02", "3 3", "", "4 5", f"6 {MAX_ID + 1}"]
    rows = [("a", i, line) for i, line in enumerate(lines, 1)] + [
        ("b", 1, "2 1"),
        ("c", 1, ""),
    ]
    parsed_df = parse_lines(
        create_df(spark, rows, "file string, line_no bigint, line string")
    )
    assert_rows_equal(
        check_files(parsed_df, ["file"]),
        [
            ("a", 8, 3, 2, 1, 2, 2, 1),
            ("b", 1, 0, None, 0, 1, 0, 0),
            ("c", 1, 1, 1, 0, 0, 0, 0),
        ],
    )
    edges_df = create_edges_df(
        spark, [(1, 2), (2, 1), (2, 3), (2, 2), (9, 9), (None, 1), (None, None)]
    )
    assert_rows_equal(profile_edges(edges_df), [(7, 2, 2, 1, 2, 3, 2, 1, 1 + 10 + 1)])


@pytest.mark.parametrize("arguments", [[]])
def test_too_few_arguments(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 1
    assert capsys.readouterr().err.startswith("usage: wedgework")


def test_existing_output_is_replaced_only_with_overwrite(spark, tmp_path):
    source = write_lines(tmp_path / "in", [*DIAMOND, *MALFORMED])
    output = tmp_path / "out"
    write_lines(output / "part-old", ["an earlier report"])
    write_lines(output / "_temporary" / "0" / "part-half", ["from a stopped run"])
    with pytest.raises(FileExistsError):
        run_triangle_report(spark, source, str(output))
    with pytest.raises(PySparkException):
        run_triangle_report(spark, source, str(output), ReportOptions(overwrite=True))
    assert len(list_part_files(output)) == 2

    options = ReportOptions(quarantine=f"{tmp_path}/bad", overwrite=True)
    assert run_triangle_report(spark, source, str(output), options) == 2
    assert read_sorted_report(output) == DIAMOND_TRIANGLES
    assert sorted(read_output_lines(tmp_path / "bad")) == sorted(MALFORMED)


def test_rejects_output_path_containing_input_or_another_output(spark, tmp_path):
    source = write_lines(tmp_path / "data" / "in.txt", DIAMOND)
    with pytest.raises(ValueError, match="holds an input"):
        tables.load_edge_list(
            spark, f"{tmp_path}/*/*.txt", f"{tmp_path}/data", f"{tmp_path}/bad"
        )
    with pytest.raises(ValueError, match="must lie outside"):
        tables.load_edge_list(spark, source, f"{tmp_path}/out", f"{tmp_path}/out/bad")
    assert Path(source).exists()


def test_reload_does_not_duplicate_rows(spark, tmp_path):
    source = write_lines(tmp_path / "in", [*WELL_FORMED, *MALFORMED, "7 7"])
    assert cli.main(["load", source, f"{tmp_path}/out"]) == 0
    assert cli.main(["load", source, f"{tmp_path}/out"]) == 1
    assert cli.main(["load", source, f"{tmp_path}/out", "--overwrite"]) == 0
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/edges"), [*WELL_FORMED.values(), (7, 7)]
    )
    assert sorted(read_output_lines(tmp_path / "out" / "quarantine")) == sorted(
        MALFORMED
    )


def test_rerun_overwrites_simple_edge_table(spark, tmp_path):
    tables.write_simple_edge_table(
        create_edges_df(spark, [(8, 9)]), f"{tmp_path}/edges"
    )
    edges_df = create_edges_df(spark, [(2, 1), (1, 2), (3, 3), (None, 1), (3, 1)])
    written_df = tables.write_simple_edge_table(
        edges_df, f"{tmp_path}/edges", overwrite=True
    )
    assert_rows_equal(written_df, [(1, 2, 2), (1, 3, 1)])

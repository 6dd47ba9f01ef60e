"""Tests for all-or-nothing loading of edge-list files and for edge-list export."""

from __future__ import annotations

import pytest

from tests.helpers import (
    assert_rows_equal,
    create_edges_df,
    read_output_lines,
    write_lines,
)
from tests.samples import MAX_ID
from wedgework import cli
from wedgework.jobs import export
from wedgework.jobs.export import read_exported_edges


def test_malformed_line_fails_load_or_rejects_entire_file(spark, tmp_path, capsys):
    write_lines(tmp_path / "in" / "good.txt", ["2 1", "2 1", "3 3 note"])
    write_lines(tmp_path / "in" / "bad.txt", ["7 8", "", "8 9"])
    command = ["load-files", f"{tmp_path}/in", f"{tmp_path}/table"]
    assert cli.main(command) == 1 and not (tmp_path / "table").exists()

    assert cli.main([*command, "--go-on"]) == 0 and "bad.txt" in capsys.readouterr().out
    loaded_df = spark.read.parquet(f"{tmp_path}/table").selectExpr(
        "right(file, 8)", "src", "dst"
    )
    assert_rows_equal(
        loaded_df, [("good.txt", 2, 1), ("good.txt", 2, 1), ("good.txt", 3, 3)]
    )


def test_export_remaps_ids_and_overwrites_only_on_request(spark, tmp_path):
    rows = [(MAX_ID, -1), (-1, MAX_ID), (0, -1), (5, 5), (None, 7)]
    create_edges_df(spark, rows).write.parquet(f"{tmp_path}/table")
    command = ["export", f"{tmp_path}/table", f"{tmp_path}/out"]
    assert [
        cli.main(command),
        cli.main(command),
        cli.main([*command, "--overwrite"]),
    ] == [0, 1, 0]
    assert sorted(read_output_lines(f"{tmp_path}/out/edges")) == ["1 2", "1 3"]
    exported_df = read_exported_edges(spark, f"{tmp_path}/out")
    assert_rows_equal(exported_df, [("1 2", -1, 0), ("1 3", -1, MAX_ID)])


def test_read_preserves_raw_lines_and_rejects_interrupted_export(
    spark, tmp_path, monkeypatch
):
    output = f"{tmp_path}/out"
    export.export_edge_list(create_edges_df(spark, [(5, 7)]), output)
    write_lines(tmp_path / "out" / "edges" / "more.txt", ["+1 02 note"])
    assert_rows_equal(
        read_exported_edges(spark, output), [("1 2", 5, 7), ("+1 02 note", 5, 7)]
    )

    def raise_interrupted(*args):
        raise InterruptedError

    monkeypatch.setattr(export, "_translated", raise_interrupted)
    with pytest.raises(InterruptedError):
        export.export_edge_list(
            create_edges_df(spark, [(8, 9)]), output, overwrite=True
        )
    with pytest.raises(ValueError, match="half replaced"):
        read_exported_edges(spark, output)

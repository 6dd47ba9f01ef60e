"""Tests for reading and auditing reports. The invalid reports are synthetic."""

from __future__ import annotations

import pytest

from tests.helpers import write_lines
from wedgework.sources.reports import QUADRILATERAL_HEADER, TRIANGLE_HEADER, read_report


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        ([], "no header"),
        (["1,2,3", TRIANGLE_HEADER], "no header"),
        ([TRIANGLE_HEADER, "1,2,3,4"], "malformed"),
        ([TRIANGLE_HEADER, "1, 2,3"], "malformed"),
        ([TRIANGLE_HEADER, f"1,2,{2**63}"], "malformed"),
        ([TRIANGLE_HEADER, TRIANGLE_HEADER], "malformed"),
        ([TRIANGLE_HEADER, "quadrilateral num: 0"], "malformed"),
        ([QUADRILATERAL_HEADER, "1,2,3,4", "time cost: 5ms"], "count"),
        (
            [QUADRILATERAL_HEADER, "1,2,3,4", "quadrilateral num: 2", "time cost: 5ms"],
            "count",
        ),
        ([QUADRILATERAL_HEADER, "quadrilateral num: 1", "1,2,3,4"], "count"),
    ],
)
def test_rejects_invalid_report(spark, tmp_path, lines, complaint):
    with pytest.raises(ValueError, match=f"report .* {complaint}"):
        read_report(spark, write_lines(tmp_path / "report.txt", lines))

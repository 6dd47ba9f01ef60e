"""Test that triangle history sorts only changed edges by timestamp."""

from __future__ import annotations

from datetime import timedelta

from tests.helpers import assert_rows_equal, create_edges_df, create_df
from tests.samples import FEED_START
from wedgework.operators import history
from wedgework.sources.tables import CHANGE_SCHEMA


def test_timeline_excludes_unchanged_edges(spark, stored):
    triangle_strip = [(i, i + step) for i in range(500) for step in (1, 2)]
    changed_at = FEED_START + timedelta(hours=1)
    # Edge 0-3 is added and removed at the same timestamp, so it never exists.
    changes = [(1, 0, 1, "remove"), (2, 0, 3, "add"), (3, 3, 0, "remove")]
    feed_df = create_df(
        spark, [(*change, changed_at, changed_at) for change in changes], CHANGE_SCHEMA
    )
    result_df = history.triangle_history(
        create_edges_df(spark, triangle_strip), feed_df
    )
    assert_rows_equal(
        result_df,
        [(i, i + 1, i + 2, 1, None, None if i else changed_at) for i in range(499)],
    )
    assert (
        sum(table.n_rows for table in stored if "changed_at" in table.df.columns) < 10
    )

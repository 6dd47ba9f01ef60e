"""Shared fixtures: the Spark session, broadcast and salted join configs, and sample data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import samples
from tests.brute_force import ReferenceGraph
from tests.helpers import SALTED_JOIN_CONF, create_edges_df, read_table_rows
from wedgework import Graph
from wedgework.plans import scratch
from wedgework.session import get_session, overridden

# The tests run thousands of tiny jobs, which do not benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
)


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "wedgework tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(
    scope="module", params=[{}, SALTED_JOIN_CONF], ids=["broadcast", "salted"]
)
def plan_settings(request) -> dict:
    """Spark config overrides for each join strategy: broadcast (small data) and salted (large)."""
    return request.param


@pytest.fixture
def any_plan(spark, plan_settings):
    with overridden(spark, plan_settings):
        yield spark


@pytest.fixture
def stored(monkeypatch) -> list[scratch.MaterializedTable]:
    """Record every scratch table written during the test."""
    tables, original_write = [], scratch._write

    def spy_write(*args):
        tables.append(original_write(*args))
        return tables[-1]

    monkeypatch.setattr(scratch, "_write", spy_write)
    return tables


@pytest.fixture(scope="module")
def prepared_zoo(spark, plan_settings) -> Graph:
    return Graph.from_edges(create_edges_df(spark, samples.SAMPLE_EDGES))


@pytest.fixture
def zoo(any_plan, prepared_zoo) -> Graph:
    return prepared_zoo


@pytest.fixture(scope="session")
def plain_zoo() -> ReferenceGraph:
    return ReferenceGraph(samples.SAMPLE_EDGES)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def plain_accounts(medium_dir) -> ReferenceGraph:
    return ReferenceGraph(read_table_rows(medium_dir, "graph_edges"))

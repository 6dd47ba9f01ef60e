"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results that are reused or that end an iteration are written as Parquet. This truncates lineage,
tolerates executor loss, and collects size statistics during the write, so downstream joins can
decide whether to broadcast them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wedgework import filesystem, session
from wedgework.plans.sizes import SizedFrame, fixed_width, byte_width_expr

# Vertex ids rarely repeat within a Parquet page, and the _SUCCESS marker is never read.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Shuffle files are unused once a table is written, so cleanup need not wait for garbage collection.
# An explicit session setting is never overridden.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class MaterializedTable(SizedFrame):
    """A table written by ``store``, with its exact size and the metrics observed on write."""

    metrics: Mapping[str, Any] = field(default_factory=dict)
    _folder: str = ""

    def discard(self) -> None:
        """Delete the table's files. DataFrames that depend on it can no longer be evaluated."""
        fs, path = filesystem.resolve_path(self.df.sparkSession, self._folder)
        fs.delete(path, True)


class ScratchScope:
    """A group of tables deleted on close if ``temporary``, or otherwise when the run ends."""

    def __init__(self, temporary: bool):
        self._temporary = temporary
        self._tables: list[MaterializedTable] = []

    def store(self, df: DataFrame, **metrics: Column | str) -> MaterializedTable:
        """Materialize ``df`` for the lifetime of this scope. See the module-level ``store``."""
        table = _write(df, metrics)
        if self._temporary:
            self._tables.append(table)
        return table

    def close(self) -> None:
        """Delete the scope's temporary tables."""
        while self._tables:
            self._tables.pop().discard()


_scope = ContextVar("scratch_scope", default=ScratchScope(temporary=False))
_run_folders: dict[str, str] = {}


def store(df: DataFrame, **metrics: Column | str) -> MaterializedTable:
    """Eagerly materialize ``df``, computing the ``metrics`` aggregates in the same pass."""
    return current_scope().store(df, **metrics)


def materialize_unless_broadcastable(table: SizedFrame) -> SizedFrame:
    """Materialize ``table`` for reuse across joins, unless it is small enough to broadcast."""
    return table if table.is_small else store(table.df)


def union_materialized(tables: Sequence[MaterializedTable]) -> DataFrame:
    """Union materialized tables with the same schema in a single scan."""
    first_df = tables[0].df
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(t._folder for t in tables)
    )


def current_scope() -> ScratchScope:
    """Return the active scope. Objects that materialize lazily capture it at construction."""
    return _scope.get()


@contextmanager
def scratch_scope() -> Iterator[Callable[..., MaterializedTable]]:
    """Open a scope whose materialized tables are deleted on exit.

    Write results out before exiting, or pass them to the yielded function, which is the enclosing
    scope's ``store``.
    """
    parent_scope = current_scope()
    scope = ScratchScope(temporary=True)
    token = _scope.set(scope)
    try:
        yield parent_scope.store
    finally:
        _scope.reset(token)
        scope.close()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted when the run ends."""
    scratch_root = session.scratch_folder(spark)
    if scratch_root not in _run_folders:
        fs, path = filesystem.resolve_path(
            spark, f"{scratch_root}/wedgework-{uuid4().hex}"
        )
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        _run_folders[scratch_root] = path.toString()
    return f"{_run_folders[scratch_root]}/{name}-{uuid4().hex}"


def _write(df: DataFrame, metrics: Mapping[str, Column | str]) -> MaterializedTable:
    spark = df.sparkSession
    width_exprs = {
        column.name: byte_width_expr(f"`{column.name}`", column.dataType)
        for column in df.schema
        if not fixed_width(column.dataType)
    }
    size_metrics = {
        f"_bytes_{name}": f"coalesce(sum({width}), 0)"
        for name, width in width_exprs.items()
    }
    aggregates = (
        (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in {"_rows": "count(*)", **size_metrics, **metrics}.items()
    )
    path = new_scratch_path(spark, "table")
    observation = Observation()
    if spark.conf.get(_FREE_SHUFFLES, None) is None:
        spark.conf.set(_FREE_SHUFFLES, "true")
    df.observe(observation, *aggregates).write.options(**_WRITE_OPTIONS).parquet(path)
    observed_metrics = observation.get
    return MaterializedTable(
        df=spark.read.schema(df.schema).parquet(path),
        n_rows=observed_metrics["_rows"],
        column_bytes={name: observed_metrics[f"_bytes_{name}"] for name in width_exprs},
        metrics={name: observed_metrics[name] for name in metrics},
        _folder=path,
    )

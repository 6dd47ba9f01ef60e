"""Set up the Spark session: recommended settings and the shared scratch directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wedgework import settings

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings and any ``overrides`` applied.

    The master, memory and number of partitions are left to ``spark-submit``.
    """
    options = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def scratch_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured on a cluster.

    In local mode, a temporary directory is created if none is configured.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(settings.SCRATCH_FOLDER, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not settings.is_local(context):
        raise RuntimeError(
            f"Set {settings.SCRATCH_FOLDER} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wedgework-"))
    return context.getCheckpointDir()


@contextmanager
def overridden(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

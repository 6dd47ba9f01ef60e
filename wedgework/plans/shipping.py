"""Make the library importable in the executors' Python workers."""

from __future__ import annotations

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

import wedgework
from wedgework import filesystem
from wedgework.plans.scratch import new_scratch_path


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip the package for executors if it is a directory. Spark ships ``--py-files`` itself."""
    package_dir = Path(wedgework.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    fs, path = filesystem.resolve_path(
        spark, f"{new_scratch_path(spark, package_dir.name)}.zip"
    )
    stream = fs.create(path)
    stream.write(buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(path.toString())

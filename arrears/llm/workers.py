"""Distribute this package so that Python workers on the executors can import it."""

import shutil
from pathlib import Path
from threading import Lock

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).resolve().parents[1]

# Prevents another thread from treating a partially written archive as already distributed.
_distribution_lock = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Zip the package and ship it to the executors once per application, unless it was imported from an archive."""
    archive = Path(SparkFiles.getRootDirectory(), f"{_PACKAGE.name}-modules")
    with _distribution_lock:
        if _PACKAGE.is_dir() and not archive.with_suffix(".zip").exists():
            spark.sparkContext.addPyFile(
                shutil.make_archive(str(archive), "zip", _PACKAGE.parent, _PACKAGE.name)
            )

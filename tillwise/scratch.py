"""Shared scratch storage for intermediate tables.

Tables are written under the directory configured in ``spark.checkpoint.dir``, so they survive
executor loss.
"""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Falls back to a temp directory in local mode only."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return os.path.join(tempfile.gettempdir(), "tillwise-scratch")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory that is deleted when the application exits."""
    location = f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, path = hadoop_path(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read it back, to avoid recomputing it on reuse."""
    return _write_and_reload(rows, create_scratch_dir(rows.sparkSession, "table"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so long-running jobs don't leak files."""
    scratch_dir = create_scratch_dir(rows.sparkSession, "table")
    try:
        yield _write_and_reload(rows, scratch_dir)
    finally:
        fs, path = hadoop_path(rows.sparkSession, scratch_dir)
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)


def _write_and_reload(rows: DataFrame, empty_dir: str) -> DataFrame:
    rows.write.mode("append").parquet(empty_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_dir)

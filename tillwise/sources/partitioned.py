"""Read and write Parquet datasets with Hive-style ``<column>=<value>`` partition directories."""

import re
from collections.abc import Collection, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillwise import settings
from tillwise.functions.names import quoted
from tillwise.scaling.ranges import range_partition
from tillwise.scratch import hadoop_path

HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_OPEN_FILES_PER_TASK = 32
_ROW_GROUP_BYTES = 16 * 2**20


def write_dataset(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a new Parquet dataset, optionally partitioned by ``partition_by``.

    By default, Spark sorts each task's rows by the partition column. This uses concurrent writers
    instead, so a task buffers one row group per partition regardless of its row count. A task only
    falls back to sorting its remaining rows if it exceeds the open file limit.
    """
    spark = df.sparkSession
    writer = df.write.option("compression", settings.parquet_codec(spark))
    if partition_by is None:
        writer.parquet(path)
        return
    with settings.unless_set(spark, MAX_OPEN_FILES_CONF, _OPEN_FILES_PER_TASK):
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, partitionBy=partition_by
        )


def repartition_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Repartition ``df`` to bound the memory used by :func:`write_dataset`. Runs an eager count.

    Skips the shuffle if there are few output partitions or rows. Otherwise range-partitions the
    data, which limits how many rows a task has to sort if it exceeds the open file limit.
    """
    spark = df.sparkSession
    counts_df = df.groupBy(quoted(partition_by)).count().toDF("folder", "size")
    partition_count, row_count = counts_df.selectExpr(
        "count(*)", "zeroifnull(sum(size))"
    ).first()
    max_open_files = settings.Setting(MAX_OPEN_FILES_CONF, _OPEN_FILES_PER_TASK).value(
        spark
    )
    if (
        partition_count < max_open_files
        or row_count <= settings.SORTING_ROWS_PER_TASK.value(spark)
    ):
        return df
    return range_partition(df, [partition_by], row_count)


def read_dataset(
    spark: SparkSession,
    path: str,
    partition_by: str,
    partitions: Collection[Any] | None = None,
) -> DataFrame:
    """Read a partitioned dataset written by any tool, optionally pruned to ``partitions``.

    The partition column is read as a string, even if all its values look like numbers or dates.
    """
    inferred_schema = spark.read.parquet(_escape_glob(path)).schema
    schema = StructType(
        [
            StructField(partition_by, StringType()) if f.name == partition_by else f
            for f in inferred_schema
        ]
    )
    partition_dirs = list_subdirs(spark, path, prefix=f"{partition_by}=")
    if not partition_dirs:
        raise ValueError(f"{path} has no {partition_by}=<value> folders")
    return read_partition_dirs(
        spark, path, filter_partition_dirs(partition_dirs, partitions), schema
    )


def read_partition_dirs(
    spark: SparkSession,
    base_path: str,
    partition_dirs: Sequence[str],
    schema: StructType,
) -> DataFrame:
    """Read the given directories under ``base_path``, taking partition values from their names."""
    if not partition_dirs:
        return spark.read.schema(schema).parquet()
    reader = spark.read.schema(schema).option("basePath", base_path)
    df = reader.parquet(
        *[_escape_glob(f"{base_path}/{subdir}") for subdir in partition_dirs]
    )
    return df.select(*map(quoted, schema.names))


def filter_partition_dirs(
    partition_dirs: Sequence[str], partitions: Collection[Any] | None
) -> list[str]:
    """Return the directories matching ``partitions``, or all of them if it is ``None``.

    Empty strings and nulls both map to the Hive default partition.
    """
    if partitions is None:
        return list(partition_dirs)
    partition_values = {
        HIVE_DEFAULT_PARTITION if value in (None, "") else str(value)
        for value in partitions
    }
    return [
        subdir
        for subdir in partition_dirs
        if unquote(subdir.rpartition("=")[2]) in partition_values
    ]


def list_subdirs(spark: SparkSession, location: str, prefix: str) -> list[str]:
    """Return the sorted names of the entries under ``location`` that start with ``prefix``."""
    fs, path = hadoop_path(spark, location)
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if name.startswith(prefix))


def _escape_glob(location: str) -> str:
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", location)

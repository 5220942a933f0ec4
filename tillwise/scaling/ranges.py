"""Range partitioning and sorting with a bounded number of rows per partition.

Spark sorts with a fixed partition count, so partitions grow with the table, and all rows with the
same key land in one partition. This module scales the partition count with the row count and uses
a row hash as a tiebreaker to split hot keys across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tillwise import settings
from tillwise.functions.names import quoted

_UNHASHABLE_TYPES = ("map<", "variant")


def range_partition(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Range-partition ``row_count`` rows by ascending ``keys``. Samples ``df`` when executed."""
    spark = df.sparkSession
    rows_per_task = settings.SORTING_ROWS_PER_TASK.value(spark)
    num_partitions = max(
        -(-row_count // rows_per_task), spark.sparkContext.defaultParallelism
    )
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if not any(pattern in dtype for pattern in _UNHASHABLE_TYPES)
    ]
    return df.repartitionByRange(
        num_partitions, *map(quoted, keys), xxhash64(*map(quoted, hashable_cols))
    )


def sort_bounded(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Run ``df.orderBy(*keys)`` in bounded memory, given the ``row_count`` of ``df``."""
    if row_count <= settings.SORTING_ROWS_PER_TASK.value(df.sparkSession):
        return df.orderBy(*map(quoted, keys))
    return range_partition(df, keys, row_count).sortWithinPartitions(*map(quoted, keys))

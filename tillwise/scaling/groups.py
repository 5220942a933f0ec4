"""Aggregation by high-cardinality keys.

Spark runs a partial aggregation in each task before shuffling. When keys are nearly unique, this
does not reduce the data and each task buffers its entire input. This module shuffles first, with a
partition count that scales with the row count. Only hot keys, which could overload a single task,
still use map-side aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from tillwise import settings
from tillwise.functions.names import quoted

_SAMPLES_PER_TASK = 100


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``df.groupBy(*keys).agg(*aggregates)`` in bounded memory. Counts and samples eagerly."""
    spark = df.sparkSession
    group_cols = [quoted(key) for key in keys]
    rows_per_task = settings.GROUPING_ROWS_PER_TASK.value(spark)

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*group_cols).agg(*aggregates)

    if df.isStreaming or (row_count := df.count()) <= rows_per_task:
        return aggregate(df)
    num_partitions = max(
        -(-row_count // rows_per_task), spark.sparkContext.defaultParallelism
    )
    key_hash = xxhash64(*group_cols)
    is_hot_key = key_hash.isin(_find_hot_key_hashes(df, key_hash, rows_per_task))
    repartitioned_df = df.filter(~is_hot_key).repartition(num_partitions, *group_cols)
    return aggregate(repartitioned_df).union(aggregate(df.filter(is_hot_key)))


def _find_hot_key_hashes(
    df: DataFrame, key_hash: Column, rows_per_task: int
) -> list[int]:
    """Return key hashes estimated to exceed half of ``rows_per_task`` (at most ~2 per task)."""
    fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    counts = df.sample(fraction, seed=0).groupBy(key_hash.alias("key")).count()
    return [
        row.key
        for row in counts.filter(col("count") > fraction * rows_per_task / 2).collect()
    ]

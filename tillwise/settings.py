"""Session settings for performance tuning. None of them affects query results."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark setting and its default value."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A lookup table is broadcast only if its measured size is within both limits.
BROADCAST_MAX_ROWS = Setting("spark.tillwise.broadcast.maxRows", 200_000)
BROADCAST_MAX_BYTES = Setting("spark.tillwise.broadcast.maxBytes", 16 * 2**20)

# Tables below this row count fit in one task regardless of skew, so their groups are never sliced.
SLICING_MIN_ROWS = Setting("spark.tillwise.slicing.minRows", 100_000)

# Target rows per task for aggregations whose grouping key is nearly unique.
GROUPING_ROWS_PER_TASK = Setting("spark.tillwise.grouping.rowsPerTask", 250_000)

# Target rows per task for global sorts.
SORTING_ROWS_PER_TASK = Setting("spark.tillwise.sorting.rowsPerTask", 1_000_000)

# Number of active ``unless_set`` contexts using each override, keyed by (session, config key).
_override_ref_counts: Counter = Counter()
_override_lock = threading.Lock()


@contextmanager
def unless_set(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Temporarily set a config the user left unset, until the last concurrent context exits."""
    override_key = (spark._jsparkSession, key)
    with _override_lock:
        if (
            is_managed := override_key in _override_ref_counts
            or spark.conf.get(key, None) is None
        ):
            spark.conf.set(key, value)
            _override_ref_counts[override_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _override_lock:
                _override_ref_counts[override_key] -= 1
                if not _override_ref_counts[override_key]:
                    del _override_ref_counts[override_key]
                    spark.conf.unset(key)


def parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, defaulting to Zstandard, which compresses better than Snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))

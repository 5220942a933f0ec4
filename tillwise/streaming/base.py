"""Shared sources, checkpointing and query lifecycle for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillwise import schemas
from tillwise.sources.inputs import (
    FEED_TABLE,
    LEDGER_TABLE,
    conform_to_schema,
    table_path,
)

# State is never evicted without a watermark, so use RocksDB to keep it off the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BATCH_BYTES_PER_CORE = 64 * 2**20

# Starting a query temporarily modifies the session config, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


def stream_ledger(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the ledger as a file stream."""
    return _stream_table(
        spark, data_dir, LEDGER_TABLE, schemas.LEDGER_SCHEMA, files_per_batch
    )


def stream_feed(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the change feed as a file stream."""
    return _stream_table(
        spark, data_dir, FEED_TABLE, schemas.FEED_SCHEMA, files_per_batch
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and results under ``root``.

    A job restarted with the same root resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as the trigger interval, or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        with _QUERY_START_LOCK, _default_settings(self.spark, _ROCKSDB_STATE_CONF):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


def _stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: StructType,
    files_per_batch: int | None,
) -> DataFrame:
    """Stream a table in bounded micro-batches, so a backlog is checkpointed incrementally."""
    reader = spark.readStream.schema(
        _infer_source_schema(spark, table_path(data_dir, table)) or schema
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", _BATCH_BYTES_PER_CORE * num_cores)
    # The file source needs a directory or a glob. Braces make a glob matching a file or directory.
    return conform_to_schema(
        reader.parquet(table_path(data_dir, "{" + table + "}")), schema
    )


def _infer_source_schema(spark: SparkSession, path: str) -> StructType | None:
    """Infer the schema from existing files, if any. Forcing a schema would hide missing columns."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


@contextmanager
def _default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config on startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

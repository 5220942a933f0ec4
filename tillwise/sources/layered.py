"""Log-structured tables that streaming jobs append to, one micro-batch at a time."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, lit, row_number

from tillwise.sources.versioned import VersionedTable

_BATCH_COLUMN = "_batch"


class LayeredTable:
    """A table where each batch appends only its own rows as a layer, regardless of table size.

    Uses tiered compaction: every ``fan_in`` layers of one tier are merged into a single layer of
    the next, so both the layer count and write amplification grow logarithmically. Files are
    sorted by the ``sorted_by`` columns so that filters on them can skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fan_in: int = 8,
        sorted_by: Sequence[str] = (),
    ):
        self.layers = VersionedTable(spark, root)
        self._fan_in = fan_in
        self._sorted_by = tuple(sorted_by)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is already committed, e.g. when replayed after a restart."""
        return batch_id <= self.layers.note("batch", -1)

    def is_empty(self) -> bool:
        """Return whether no batch has been committed yet."""
        return self.layers.latest() is None

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Atomically commit a batch's rows and its ID. Batch IDs must be non-decreasing."""
        tiers = self.layers.note("tiers", [])
        while len(tiers) >= self._fan_in and tiers[-self._fan_in] == tiers[-1]:
            tiers = [*tiers[: -self._fan_in], tiers[-1] + 1]
            self.layers.rewrite_newest(
                self._fan_in,
                lambda layers_df: self._sorted(self._merged(layers_df)),
                tiers=tiers,
            )
        batch_df = df.withColumn(_BATCH_COLUMN, lit(batch_id).cast("long"))
        self.layers.append(self._sorted(batch_df), batch=batch_id, tiers=[*tiers, 0])

    def read(self) -> DataFrame:
        """Read the table as of the latest batch, merging layers on read."""
        return self._merged(self.layers.read()).drop(_BATCH_COLUMN)

    def last_batch(self) -> DataFrame:
        """Read the rows added by the latest batch."""
        return self.layers.read_newest(1).drop(_BATCH_COLUMN)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._sorted_by) if self._sorted_by else df

    def _merged(self, df: DataFrame) -> DataFrame:
        return df if len(self.layers.locations()) == 1 else self._combine(df)

    def _combine(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple layers. The default implementation keeps all rows."""
        return df


class KeyedTable(LayeredTable):
    """An upsert table where the latest row per key wins. Keys must be unique within a batch."""

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], fan_in: int = 8
    ):
        super().__init__(spark, root, fan_in)
        self._keys = tuple(keys)

    def _combine(self, df: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc(_BATCH_COLUMN))
        )
        return df.withColumn("_age", row_num).filter("_age = 1").drop("_age")


class AggregateTable(LayeredTable):
    """A table of partial aggregates, appended without reading earlier batches.

    Keys must be unique within a batch. ``merges`` maps each non-key column to the SQL aggregate
    function that merges its partial values.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        merges: Mapping[str, str],
        fan_in: int = 8,
        sorted_by: Sequence[str] = (),
    ):
        super().__init__(spark, root, fan_in, sorted_by)
        self._keys = tuple(keys)
        self._merges = {**merges, _BATCH_COLUMN: "max"}

    def _combine(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            expr(f"{agg_func}(`{name}`) AS `{name}`")
            for name, agg_func in self._merges.items()
        ]
        return df.groupBy(*self._keys).agg(*agg_exprs)

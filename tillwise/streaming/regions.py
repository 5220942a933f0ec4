"""Streaming job that maintains the region health scoreboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, expr, max_by
from pyspark.sql.streaming import DataStreamWriter

from tillwise.functions.money import money, total
from tillwise.operators.enrichment import with_revenue
from tillwise.operators.health import SCOREBOARD_COLUMNS, HealthScale, with_health
from tillwise.scratch import materialized
from tillwise.sources.versioned import VersionedTable
from tillwise.streaming.base import StreamJob


class LiveRegionHealth(StreamJob):
    """Computes cumulative region health scores, overwriting the scoreboard after each micro-batch.

    Spark's state store holds one row per region and one per (region, customer) pair, so a
    micro-batch reads and writes state only for the keys it contains. A pair is new if it was first
    and last seen in the same micro-batch, which keeps the distinct customer count exact.
    """

    def __init__(
        self, spark: SparkSession, root: str, scale: HealthScale = HealthScale()
    ):
        super().__init__(spark, root)
        self.scoreboard = VersionedTable(spark, f"{self.root}/scoreboard")
        self._scale = scale

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Aggregate each sale under its customer and under a null customer (the region rollup).
        rollup_keys = expr("explode(array_distinct(array(customer, NULL)))")
        updates_df = (
            with_revenue(stream)
            .withColumn("customer", rollup_keys)
            # In a streaming query this is the micro-batch timestamp, which is stable on replay.
            .withColumn("batch_time", current_timestamp())
            .groupBy("region", "customer")
            .agg(
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
                count("*").alias("transaction_count"),
                total("revenue_cents").alias("cents"),
            )
        )
        return updates_df.writeStream.outputMode("update").foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.scoreboard.read().select(*SCOREBOARD_COLUMNS)

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        regions_df = updates_df.groupBy("region").agg(
            expr("count_if(is_new AND customer IS NOT NULL) AS unique_customers"),
            expr("max(transaction_count) AS transaction_count"),
            expr("max(cents) FILTER (WHERE customer IS NULL) AS cents"),
        )
        # State is committed only when the batch is evaluated, so materialize replayed batches too.
        with materialized(regions_df) as changed_df:
            if batch_id > self.scoreboard.note("batch", -1):
                self._rescore(changed_df, batch_id)

    def _rescore(self, regions_df: DataFrame, batch_id: int) -> None:
        if self.scoreboard.latest():
            regions_df = regions_df.unionByName(
                self.scoreboard.read().select(*regions_df.columns)
            )
        metrics_df = (
            regions_df.groupBy("region")
            .agg(
                F.sum("unique_customers").alias("unique_customers"),
                F.max("transaction_count").alias("transaction_count"),
                max_by("cents", "transaction_count").alias("cents"),
            )
            .withColumn("total_revenue", money("cents"))
        )
        scoreboard_df = with_health(metrics_df, scale=self._scale).select(
            *SCOREBOARD_COLUMNS, "cents"
        )
        self.scoreboard.replace(scoreboard_df, batch=batch_id)

"""Streaming jobs that consume the change feed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tillwise.functions.money import money, total
from tillwise.functions.stats import z_score
from tillwise.jobs.ledger_table import LedgerTable
from tillwise.operators import anomalies
from tillwise.operators.changes import filter_new_purchases
from tillwise.operators.enrichment import enrich, drop_null_rows, with_revenue
from tillwise.scaling.joins import join_lookup
from tillwise.schemas import FEED_SCHEMA
from tillwise.scratch import materialized
from tillwise.sources.layered import LayeredTable, AggregateTable
from tillwise.sources.versioned import VersionedTable
from tillwise.streaming.base import StreamJob


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages by ``change_id`` with no watermark, keeping one ID each in state.

    Streaming deduplication shuffles all duplicates of a message to one task. Duplicates are
    therefore dropped within each Arrow batch before the shuffle, so a repeatedly redelivered
    message cannot stall the micro-batch. That step serializes rows through Arrow, so callers should
    first select only the columns they store.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["change_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return messages_df.mapInArrow(
        deduplicate_arrow_batches, messages_df.schema
    ).dropDuplicates(["change_id"])


class PurchaseDataset(StreamJob):
    """Enriches new purchases and appends them exactly once to Parquet, partitioned by region."""

    _COLUMNS = {
        "change_id": "long",
        "id": "long",
        "transaction_id": "string",
        "customer": "string",
        "category": "string",
        "region": "string",
        "revenue": "double",
        "event_time": "timestamp_ntz",
    }

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        purchases_df = deduplicate_messages(
            enrich(filter_new_purchases(stream)).select(*self._COLUMNS)
        )
        # Empty and null regions share a partition directory, so normalize to null before writing.
        output_df = purchases_df.withColumn("region", expr("nullif(region, '')"))
        return (
            output_df.writeStream.format("parquet")
            .partitionBy("region")
            .option("path", self._path)
        )

    def result(self) -> DataFrame:
        return _read_parquet_sink(self.spark, self._path, self._COLUMNS)

    @property
    def _path(self) -> str:
        return f"{self.root}/purchases"


class LedgerUpserts(StreamJob):
    """Merges each micro-batch of messages into the ledger table. The merge is idempotent."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.ledger = LedgerTable(spark, f"{self.root}/ledger")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda batch_df, _: self.ledger.merge(batch_df)
        )

    def result(self) -> DataFrame:
        return self.ledger.read()


class HourlyRevenue(StreamJob):
    """Aggregates revenue by region and hour. Late purchases are counted and stored separately.

    Lateness is measured from a message's event time to its ``sent_at``, so it does not depend on
    processing time.
    """

    def __init__(self, spark: SparkSession, root: str, late_after_hours: int = 24):
        super().__init__(spark, root)
        self.totals = AggregateTable(
            spark,
            f"{self.root}/totals",
            keys=["region", "hour_start"],
            merges={"transaction_count": "sum", "cents": "sum", "late_count": "sum"},
        )
        self.late_messages = LayeredTable(spark, f"{self.root}/late_messages")
        self._is_late = expr(
            f"sent_at - event_time > INTERVAL {late_after_hours} HOURS"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        purchases_df = drop_null_rows(
            enrich(filter_new_purchases(stream)), "event_time"
        ).select(
            *("change_id", "region", "revenue_cents"),
            expr(
                "cast(left(timestamp, 13) || ':00:00' AS timestamp_ntz) AS hour_start"
            ),
            self._is_late.alias("is_late"),
            when(self._is_late, struct(*FEED_SCHEMA.names)).alias("late_message"),
        )
        return deduplicate_messages(purchases_df).writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        revenue = money("cents").alias("total_revenue")
        return self.totals.read().select(
            "region", "hour_start", "transaction_count", revenue, "late_count"
        )

    def _store(self, purchases_df: DataFrame, batch_id: int) -> None:
        # Stateful deduplication must run exactly once per batch, however many writes remain.
        with materialized(purchases_df) as batch_df:
            if not self.late_messages.has_batch(batch_id):
                self.late_messages.add(
                    batch_df.filter("is_late").select("late_message.*"), batch_id
                )
            if not self.totals.has_batch(batch_id):
                hourly_df = batch_df.groupBy("region", "hour_start").agg(
                    expr("count_if(NOT is_late) AS transaction_count"),
                    total("if(is_late, NULL, revenue_cents)").alias("cents"),
                    expr("count_if(is_late) AS late_count"),
                )
                self.totals.add(hourly_df, batch_id)


class AnomalyAlerts(StreamJob):
    """Flags new purchases that are outliers against the ledger baseline, overall or by category."""

    _COLUMNS = {
        "change_id": "long",
        "id": "long",
        "customer": "string",
        "category": "string",
        "revenue": "double",
        "z": "double",
        "category_z": "double",
    }

    def __init__(
        self, spark: SparkSession, root: str, threshold: float = anomalies.THRESHOLD
    ):
        super().__init__(spark, root)
        self.baseline = VersionedTable(spark, f"{self.root}/baseline")
        self._path = f"{self.root}/alerts"
        self._threshold = threshold

    def fix_baseline(self, transactions_df: DataFrame) -> None:
        """Persist the baseline statistics for scoring, if absent. They are kept across restarts."""
        if not self.baseline.latest():
            (overall_stats,) = anomalies.revenue_moments(
                transactions_df, "overall"
            ).first()
            category_stats_df = anomalies.revenue_moments(
                transactions_df, "in_category", "category"
            )
            self.baseline.replace(category_stats_df, overall=overall_stats.asDict())

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        purchases_df = with_revenue(filter_new_purchases(stream))
        overall_stats_cols = [
            lit(value).cast("double").alias(name)
            for name, value in self.baseline.note("overall").items()
        ]
        scored_df = (
            join_lookup(
                purchases_df,
                self.baseline.read(),
                ["category"],
                spread_by=["change_id"],
            )
            .withColumn("overall", struct(*overall_stats_cols))
            .withColumn("z", z_score("revenue_cents", "overall"))
            .withColumn("category_z", z_score("revenue_cents", "in_category"))
        )
        alerts_df = scored_df.filter(
            anomalies.exceeds_threshold(self._threshold)
            | anomalies.exceeds_threshold(self._threshold, "category_z")
        ).withColumns(
            {name: anomalies.round_score(name) for name in ("z", "category_z")}
        )
        # Deduplicate after filtering so that state is kept only for alerts.
        deduplicated_df = deduplicate_messages(alerts_df.select(*self._COLUMNS))
        return deduplicated_df.writeStream.format("parquet").option("path", self._path)

    def result(self) -> DataFrame:
        return _read_parquet_sink(self.spark, self._path, self._COLUMNS)


def _read_parquet_sink(
    spark: SparkSession, path: str, column_types: dict[str, str]
) -> DataFrame:
    """Read a Parquet sink's committed files, using an explicit schema in case there are none."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return spark.read.schema(schema).parquet(path).select(*column_types)

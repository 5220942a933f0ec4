"""Queries that run a streaming job over all available input and return its persisted output.

When rerun with the same ``output_dir``, each query processes only files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.base import resolve_job_dir, read_enriched_transactions
from tillwise.sources.inputs import read_ledger
from tillwise.streaming import customers, feed, regions
from tillwise.streaming.base import stream_feed, stream_ledger


def stream_feed_to_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each new purchase in the feed exactly once to a dataset partitioned by region."""
    job = feed.PurchaseDataset(
        spark, resolve_job_dir(spark, output_dir, "live_purchases")
    )
    return job.catch_up(stream_feed(spark, data_dir))


def stream_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed's inserts, corrections and voids to the stored ledger as they arrive."""
    job = feed.LedgerUpserts(spark, resolve_job_dir(spark, output_dir, "live_ledger"))
    job.ledger.create(read_ledger(spark, data_dir))
    return job.catch_up(stream_feed(spark, data_dir))


def stream_hourly_region_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate hourly revenue per region from the feed, dropping purchases over a day late."""
    job = feed.HourlyRevenue(
        spark, resolve_job_dir(spark, output_dir, "live_hourly_revenue")
    )
    return job.catch_up(stream_feed(spark, data_dir))


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit alerts for incoming purchases that are anomalous relative to the ledger baseline."""
    job = feed.AnomalyAlerts(
        spark, resolve_job_dir(spark, output_dir, "live_anomalies")
    )
    job.fix_baseline(read_enriched_transactions(spark, data_dir))
    return job.catch_up(stream_feed(spark, data_dir))


def stream_rfm_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's recency, frequency and monetary value."""
    job = customers.LiveRfmValues(
        spark, resolve_job_dir(spark, output_dir, "live_rfm_values")
    )
    return job.catch_up(stream_ledger(spark, data_dir))


def stream_latest_purchase_change(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track whether each customer's latest purchase is up or down, handling out-of-order events."""
    job = customers.LatestPurchaseChange(
        spark, resolve_job_dir(spark, output_dir, "live_changes")
    )
    return job.catch_up(stream_ledger(spark, data_dir))


def stream_shopping_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's purchases into shopping visits."""
    job = customers.CustomerSessions(
        spark, resolve_job_dir(spark, output_dir, "live_visits")
    )
    return job.catch_up(stream_ledger(spark, data_dir))


def stream_purchase_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit alerts for five or more credit card purchases by one customer within ten minutes."""
    job = customers.PurchaseBursts(
        spark, resolve_job_dir(spark, output_dir, "live_bursts")
    )
    return job.catch_up(stream_ledger(spark, data_dir))


def stream_region_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the region health scores."""
    job = regions.LiveRegionHealth(
        spark, resolve_job_dir(spark, output_dir, "live_region_health")
    )
    return job.catch_up(stream_ledger(spark, data_dir))

"""Anomaly detection queries for transactions and daily revenue."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import (
    anomalies,
    clipping,
    distributions,
    drift,
    histories,
    trends,
)
from tillwise.plans.base import deliver, write_outputs, read_enriched_transactions
from tillwise.sources.inputs import read_reviews


def revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall mean and standard deviation of revenue."""
    return anomalies.revenue_stats(read_enriched_transactions(spark, data_dir))


def anomaly_detection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each transaction against the global and per-category revenue baselines."""
    stats, scored, report = anomalies.detect(
        read_enriched_transactions(spark, data_dir)
    )
    outliers = anomalies.materialize_outliers(scored)
    write_outputs(
        output_dir,
        revenue_stats=stats,
        global_anomalies=anomalies.global_anomalies(outliers),
        global_anomaly_count=outliers.selectExpr("count(*) AS anomaly_count"),
    )
    return report


def global_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions more than two standard deviations from the mean revenue."""
    return anomalies.global_anomalies(
        anomalies.materialize_outliers(_load_scored_transactions(spark, data_dir))
    )


def most_extreme_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 transactions farthest from the mean revenue."""
    return anomalies.top_outliers(_load_scored_transactions(spark, data_dir))


def anomaly_threshold_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the anomalies at each of four z-score thresholds."""
    outliers = anomalies.materialize_outliers(
        _load_scored_transactions(spark, data_dir), min(anomalies.SWEEP_THRESHOLDS)
    )
    deliver(
        output_dir, "anomalies_by_threshold", anomalies.threshold_sweep_rows(outliers)
    )
    return anomalies.threshold_sweep(outliers)


def anomalies_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalous transactions at each of four z-score thresholds."""
    return anomalies.threshold_sweep_rows(_load_scored_transactions(spark, data_dir))


def anomaly_threshold_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the effect of lowering the anomaly threshold from 2.0 to 1.5."""
    outliers = anomalies.materialize_outliers(
        _load_scored_transactions(spark, data_dir), anomalies.LOWERED_THRESHOLD
    )
    at_new_threshold = anomalies.threshold_sweep_rows(
        outliers, [anomalies.LOWERED_THRESHOLD]
    )
    deliver(output_dir, "anomalies_at_new_threshold", at_new_threshold)
    return anomalies.threshold_comparison(outliers)


def anomaly_threshold_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each threshold's precision and recall against the audit review labels."""
    return anomalies.threshold_precision(
        _load_scored_transactions(spark, data_dir), read_reviews(spark, data_dir)
    )


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each region's daily revenue against a trailing four-week baseline."""
    return trends.daily_anomalies(read_enriched_transactions(spark, data_dir))


def customer_history_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous purchases using only the customer's prior purchases as the baseline."""
    return histories.history_anomalies(read_enriched_transactions(spark, data_dir))


def robust_category_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect revenue outliers per category using median-based scores."""
    return distributions.robust_anomalies(read_enriched_transactions(spark, data_dir))


def sigma_clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's baseline revenue by sigma clipping until no outliers remain."""
    return clipping.sigma_clipped_baselines(read_enriched_transactions(spark, data_dir))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the last 90 days and earlier data."""
    return drift.feature_drift(read_enriched_transactions(spark, data_dir))


def _load_scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.with_zscores(read_enriched_transactions(spark, data_dir))

"""Queries that train a model, apply it and report its evaluation metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillwise.models import (
    clusters,
    customer_outlook,
    faults,
    forecast,
    high_value,
    recommendations,
)
from tillwise.plans.base import deliver, read_enriched_transactions
from tillwise.scratch import materialize
from tillwise.sources.inputs import read_reviews

_log = logging.getLogger(__name__)


def rfm_customer_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    clustered = clusters.cluster_customers(read_enriched_transactions(spark, data_dir))
    _report("cluster_profiles", clusters.cluster_profiles(clustered), output_dir)
    return clustered


def churn_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each customer's 90-day churn probability, evaluated on the last 90 days."""
    predictions = customer_outlook.predict_churn(
        read_enriched_transactions(spark, data_dir)
    )
    _report("churn_quality", customer_outlook.churn_quality(predictions), output_dir)
    return predictions


def customer_spend_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each customer's 90-day spending, evaluated on the last 90 days."""
    predictions = customer_outlook.predict_spending(
        read_enriched_transactions(spark, data_dir)
    )
    _report(
        "spending_quality", customer_outlook.spending_quality(predictions), output_dir
    )
    return predictions


def high_value_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict whether each purchase in the last 90 days is high value, without using its price."""
    predictions = materialize(
        high_value.predict_high_value(read_enriched_transactions(spark, data_dir))
    )
    _report(
        "high_value_quality", high_value.high_value_quality(predictions), output_dir
    )
    return predictions


def reviewed_anomaly_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each transaction's fault probability with a model trained on audit review labels."""
    tx = read_enriched_transactions(spark, data_dir)
    reviews = read_reviews(spark, data_dir)
    predictions = materialize(faults.predict_faults(tx, reviews))
    _report("fault_quality", faults.fault_quality(predictions), output_dir)
    return predictions


def multivariate_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute unsupervised transaction anomaly scores from price, quantity, time and payment."""
    tx = read_enriched_transactions(spark, data_dir)
    reviews = read_reviews(spark, data_dir)
    scores = materialize(faults.anomaly_scores(tx, reviews))
    _report("anomaly_score_quality", faults.anomaly_score_quality(scores), output_dir)
    return scores


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each region's daily revenue four weeks ahead, backtested on the last four weeks."""
    forecasts = materialize(
        forecast.forecast_revenue(read_enriched_transactions(spark, data_dir))
    )
    _report("forecast_quality", forecast.forecast_quality(forecasts), output_dir)
    return forecasts.drop("naive_revenue")


def category_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend three categories per customer, evaluated on the last 90 days."""
    counts = recommendations.purchase_counts(
        read_enriched_transactions(spark, data_dir)
    )
    recommendations_df = materialize(recommendations.recommend_categories(counts))
    metrics = recommendations.recommendation_quality(recommendations_df, counts)
    _report("recommendation_quality", metrics, output_dir)
    return recommendations_df


def _report(name: str, metrics: DataFrame, output_dir: str | None) -> None:
    """Write and log a model's metrics, which must be small enough to collect to the driver."""
    for row in deliver(output_dir, name, metrics).read().collect():
        _log.info("%s: %s", name, row.asDict())

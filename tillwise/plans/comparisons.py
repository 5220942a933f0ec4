"""Queries that compare groups of purchases and test for statistical significance."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import comparisons, inference
from tillwise.plans.base import deliver, read_enriched_transactions


def payment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize credit card and cash purchases, one row each."""
    return comparisons.payment_comparison(read_enriched_transactions(spark, data_dir))


def credit_card_vs_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in average revenue between credit card and cash purchases."""
    return comparisons.payment_gap(read_enriched_transactions(spark, data_dir))


def weekend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weekend and weekday purchases, one row each."""
    return comparisons.weekend_comparison(read_enriched_transactions(spark, data_dir))


def weekend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in average revenue between weekend and weekday purchases."""
    return comparisons.weekend_gap(read_enriched_transactions(spark, data_dir))


def quantity_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by payment method and high-quantity flag, in long format."""
    return comparisons.quantity_payment_counts(
        read_enriched_transactions(spark, data_dir)
    )


def high_quantity_by_payment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count normal and high-quantity purchases per payment method, with the high-quantity share."""
    counts = quantity_payment_counts(spark, data_dir)
    counts_table = deliver(output_dir, "quantity_payment_counts", counts)
    return comparisons.high_quantity_share(counts_table.read())


def revenue_gap_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the significance of the card vs. cash and weekend vs. weekday revenue differences."""
    return inference.revenue_gap_significance(
        read_enriched_transactions(spark, data_dir)
    )


def quantity_payment_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between high-quantity purchases and payment method."""
    return inference.quantity_payment_independence(
        read_enriched_transactions(spark, data_dir)
    )


def revenue_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress revenue on weekend, credit card and high-quantity flags, controlling for category."""
    return inference.revenue_regression(read_enriched_transactions(spark, data_dir))

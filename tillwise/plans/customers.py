"""Queries for customer value, customer behavior and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import baskets, customers, sketches
from tillwise.plans.base import deliver, read_enriched_transactions


def customer_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers sorted by total spending descending."""
    return customers.customer_spending(read_enriched_transactions(spark, data_dir))


def avg_customer_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average total spending per customer."""
    return customers.avg_customer_spending(read_enriched_transactions(spark, data_dir))


def customer_value_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's total spending, classified as high value if above average."""
    classified = customers.customer_value_class(
        read_enriched_transactions(spark, data_dir)
    )
    deliver(
        output_dir, "high_value_customers", customers.high_value_customers(classified)
    )
    return classified


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with above-average spending, sorted by total spending descending."""
    classified = customers.customer_value_class(
        read_enriched_transactions(spark, data_dir)
    )
    return customers.high_value_customers(classified)


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers ordered by spending, with their cumulative share of revenue."""
    return customers.revenue_concentration(read_enriched_transactions(spark, data_dir))


def top_customers_per_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spending per region and month."""
    return customers.top_customers_per_region_month(
        read_enriched_transactions(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spending for each first-purchase-month cohort."""
    return customers.cohort_retention(read_enriched_transactions(spark, data_dir))


def customer_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of behavioral features with one row per customer."""
    return customers.customer_features(read_enriched_transactions(spark, data_dir))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of categories that are bought together, with confidence and lift."""
    return baskets.category_affinity(read_enriched_transactions(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of categories bought by at least 5% of customers."""
    return baskets.frequent_category_sets(read_enriched_transactions(spark, data_dir))


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with a disproportionate share of transactions (heavy hitters)."""
    return sketches.frequent_customers(read_enriched_transactions(spark, data_dir))


def approx_unique_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers by region and month from stored HyperLogLog sketches."""
    sketches_df = sketches.customer_sketches(
        read_enriched_transactions(spark, data_dir)
    )
    return sketches.unique_customers(
        deliver(output_dir, "customer_sketches", sketches_df).read()
    )

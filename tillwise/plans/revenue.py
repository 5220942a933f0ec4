"""Revenue queries: totals, breakdowns and trends."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import (
    distributions,
    health,
    pivots,
    pricing,
    sketches,
    summaries,
    trends,
)
from tillwise.plans.base import deliver, write_outputs, read_enriched_transactions
from tillwise.scratch import materialize

# Categories included in the standard revenue pivot table.
MAIN_CATEGORIES = (
    *("Appliances", "Audio", "Bakery", "Books", "Furniture", "Garden"),
    *("Pantry", "Pets", "Pharmacy", "Shoes", "Toys"),
)


def transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions in the ledger."""
    return summaries.transaction_count(read_enriched_transactions(spark, data_dir))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min and max of unit price, quantity and revenue."""
    return summaries.summary_stats(read_enriched_transactions(spark, data_dir))


def descriptive_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report revenue, average purchase, transactions and units by category, region and overall."""
    transactions = read_enriched_transactions(spark, data_dir)
    deliver(output_dir, "summary_statistics", summaries.summary_stats(transactions))
    return summaries.descriptive_report(transactions)


def diagnostic_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report revenue by region and category, by month and by payment method."""
    transactions = read_enriched_transactions(spark, data_dir)
    base_aggregates = materialize(summaries.build_base_aggregates(transactions))
    write_outputs(
        output_dir,
        region_category_pivot_discovered=pivots.pivot_aggregates(base_aggregates),
        region_drill_down=summaries.drill_down(transactions, store=True),
    )
    return summaries.diagnostic_report(base_aggregates)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category, sorted by revenue descending."""
    return summaries.revenue_by_category(read_enriched_transactions(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per region, sorted by revenue descending."""
    return summaries.revenue_by_region(read_enriched_transactions(spark, data_dir))


def revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per payment method, sorted by average purchase descending."""
    return summaries.revenue_by_payment(read_enriched_transactions(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and transaction count per month."""
    return summaries.monthly_trend(read_enriched_transactions(spark, data_dir))


def region_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue by region, with one column per main category."""
    column_aliases = {category: category.lower() for category in MAIN_CATEGORIES}
    return pivots.revenue_pivot(
        read_enriched_transactions(spark, data_dir), values=column_aliases
    )


def region_category_pivot_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue by region, with one column per category found in the ledger."""
    return pivots.revenue_pivot(read_enriched_transactions(spark, data_dir))


def region_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions in the North region, sorted by revenue descending."""
    return summaries.drill_down(read_enriched_transactions(spark, data_dir))


def top_region_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions in the highest-revenue region, sorted by revenue descending."""
    return summaries.drill_down_top_value(read_enriched_transactions(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by region, category, payment method and month, with all subtotals."""
    return summaries.revenue_cube(read_enriched_transactions(spark, data_dir))


def revenue_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue per unit of each transaction."""
    return pricing.revenue_per_unit(read_enriched_transactions(spark, data_dir))


def category_price_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categories within each region by average revenue per unit."""
    return pricing.category_rank(read_enriched_transactions(spark, data_dir))


def priciest_category_per_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the category with the highest average revenue per unit in each region."""
    transactions = read_enriched_transactions(spark, data_dir)
    deliver(output_dir, "revenue_per_unit", pricing.revenue_per_unit(transactions))
    ranks = deliver(
        output_dir, "category_price_ranks", pricing.category_rank(transactions)
    )
    return pricing.top_category_per_region(ranks.read())


def revenue_decile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and total of each exact revenue decile per category."""
    return distributions.revenue_deciles(read_enriched_transactions(spark, data_dir))


def approx_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate revenue quartiles and tail percentiles per category."""
    return sketches.revenue_percentiles(read_enriched_transactions(spark, data_dir))


def monthly_region_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per region with month-over-month and year-over-year growth."""
    return trends.monthly_growth(read_enriched_transactions(spark, data_dir))


def revenue_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's monthly sales change into volume, price and category mix effects."""
    return trends.change_breakdown(read_enriched_transactions(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's sales activity by day of week and hour."""
    return trends.weekday_hour_profile(read_enriched_transactions(spark, data_dir))


def region_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each region on revenue, activity and customer reach."""
    return health.region_health(read_enriched_transactions(spark, data_dir))


def monthly_region_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly region health scores and the change in each score."""
    return health.monthly_region_health(read_enriched_transactions(spark, data_dir))

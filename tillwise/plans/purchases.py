"""Transaction-level queries: enrichment, features, rankings and purchase history."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import (
    features,
    histories,
    quality,
    rankings,
    sampling,
    summaries,
)
from tillwise.operators.enrichment import enrich, with_revenue
from tillwise.plans.base import deliver, read_enriched_transactions
from tillwise.schemas import ENRICHED_COLUMNS
from tillwise.sources.inputs import read_ledger
from tillwise.sources.order_warehouse import read_order_lines


def load_enriched_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the ledger with its declared schema and add revenue and event time.

    With ``strict``, a malformed timestamp fails the load instead of producing a null event time.
    """
    tx = enrich(read_ledger(spark, data_dir), strict=strict)
    if strict:
        # Eagerly parse every timestamp so that the load fails before any output is written.
        tx.selectExpr("count(event_time)").first()
    deliver(output_dir, "transaction_count", summaries.transaction_count(tx))
    return tx.select(*ENRICHED_COLUMNS)


def star_schema_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map order lines from the normalized order warehouse to transactions."""
    return with_revenue(read_order_lines(spark, data_dir)).drop("revenue_cents")


def drop_resent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ledger rows that were loaded more than once."""
    return quality.deduplicate_transactions(read_ledger(spark, data_dir))


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date parts and weekend, value and quantity flags to each transaction."""
    return features.transaction_features(read_enriched_transactions(spark, data_dir))


def transaction_window_analytics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each transaction's regional rank and running total, quartile and prior purchase."""
    analytics, top_per_region, _ = rankings.window_analytics(
        read_enriched_transactions(spark, data_dir)
    )
    deliver(output_dir, "top_transactions_per_region", top_per_region)
    return analytics


def rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transactions by revenue within each region."""
    ranked = rankings.rank_in_group(read_enriched_transactions(spark, data_dir))
    return ranked.select(
        "id", "region", "transaction_id", "customer", "revenue", "revenue_rank"
    )


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of regional revenue at each transaction."""
    running_totals = rankings.running_revenue(
        read_enriched_transactions(spark, data_dir)
    )
    return running_totals.select(
        "id", "region", "transaction_id", "event_time", "revenue", "running_revenue"
    )


def revenue_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction its exact global revenue quartile."""
    quartiles = rankings.revenue_quartiles(read_enriched_transactions(spark, data_dir))
    return quartiles.select(
        "id", "transaction_id", "customer", "revenue", "revenue_quartile"
    )


def previous_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the revenue of the customer's previous purchase."""
    lagged = rankings.previous_purchase(read_enriched_transactions(spark, data_dir))
    return lagged.select(
        "id", "customer", "transaction_id", "event_time", "revenue", "prev_revenue"
    )


def top_transactions_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two transactions by revenue per region, including ties."""
    return rankings.top_k_per_group(read_enriched_transactions(spark, data_dir))


def purchase_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each purchase increased or decreased from the customer's previous one."""
    return histories.purchase_change(read_enriched_transactions(spark, data_dir))


def trailing_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's recency, frequency and 30-day spending just before each purchase."""
    return histories.trailing_spend(read_enriched_transactions(spark, data_dir))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted sample of 50 transactions per region and category."""
    return sampling.stratified_sample(read_ledger(spark, data_dir))

"""Queries for RFM (recency, frequency, monetary value) scoring and customer segmentation."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import rfm, segment_trends, segments
from tillwise.plans.base import deliver, read_enriched_transactions
from tillwise.scratch import materialize
from tillwise.sources.inputs import read_segment_rules


def rfm_reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference date used to calculate recency."""
    return rfm.rfm_reference_date(read_enriched_transactions(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM values and exact quartile scores."""
    return rfm.rfm_scores(read_enriched_transactions(spark, data_dir))


def regional_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer RFM scores within each region."""
    return rfm.grouped_rfm_scores(read_enriched_transactions(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate thresholds, so equal values get equal scores."""
    return rfm.approx_rfm_scores(read_enriched_transactions(spark, data_dir))


def rfm_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's RFM values, scores and segment name."""
    rfm_df = rfm.rfm_values(read_enriched_transactions(spark, data_dir))
    deliver(
        output_dir, "rfm_reference_date", rfm_df.selectExpr("max(max_date) AS max_date")
    )
    return segments.rfm_segments(rfm.with_scores(rfm_df))


def rfm_marketing_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign list: each customer's segment and recommended marketing action."""
    return segments.marketing_actions(
        segments.with_segment(rfm_scores(spark, data_dir))
    )


def at_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valuable but lapsed customers that the default rules still classify as loyal."""
    return segments.at_risk_customers(rfm_scores(spark, data_dir))


def rfm_rule_retuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's segment under both the default and the retuned rules."""
    retuned_df = materialize(_load_retuned_segments(spark, data_dir))
    deliver(output_dir, "segment_counts", segments.segment_counts(retuned_df))
    deliver(output_dir, "segment_changes", segments.segment_changes(retuned_df))
    deliver(
        output_dir, "segment_change_count", segments.segment_change_count(retuned_df)
    )
    return retuned_df


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per segment under both rule sets, and those leaving each segment."""
    return segments.segment_counts(_load_retuned_segments(spark, data_dir))


def retuned_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per segment under the retuned rules, sorted by count descending."""
    return segments.retuned_segment_counts(_load_retuned_segments(spark, data_dir))


def segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose segment changes under the retuned rules."""
    return segments.segment_changes(_load_retuned_segments(spark, data_dir))


def segment_change_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers whose segment changes under the retuned rules."""
    return segments.segment_change_count(_load_retuned_segments(spark, data_dir))


def rule_set_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment under every stored analyst-defined rule set."""
    rules = read_segment_rules(spark, data_dir)
    return segments.rule_set_segments(rfm_scores(spark, data_dir), rules)


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer count, transaction count and revenue per segment and category."""
    return segment_trends.segment_category_mix(
        read_enriched_transactions(spark, data_dir)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer transitions between segments over the last 90 days."""
    return segment_trends.segment_migration(read_enriched_transactions(spark, data_dir))


def monthly_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each segment as of the end of each month."""
    return segment_trends.monthly_segment_history(
        read_enriched_transactions(spark, data_dir)
    )


def _load_retuned_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.retune_segments(segments.with_segment(rfm_scores(spark, data_dir)))

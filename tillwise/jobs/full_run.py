"""End-to-end batch pipeline that writes every report and verifies the feature dataset."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit

from tillwise.functions.times import truncate_to_month
from tillwise.jobs import feature_dataset
from tillwise.jobs.publishing import read_report, get_report_table, run_concurrently
from tillwise.operators import (
    anomalies,
    comparisons,
    customers,
    features,
    health,
    histories,
    pricing,
    rankings,
    rfm,
    segments,
    summaries,
)
from tillwise.operators.enrichment import enrich, with_revenue
from tillwise.operators.quality import PASSED
from tillwise.operators.tallies import aggregate_transactions
from tillwise.schemas import ENRICHED_COLUMNS
from tillwise.scratch import materialize
from tillwise.sources.inputs import read_ledger
from tillwise.sources.versioned import VerificationFailed

FEATURE_DATASET = "feature_dataset"

_ENRICHED_REPORT_NAME = "load_enriched_transactions"

ReportBuilders = dict[str, Callable[[], DataFrame]]


def run_all_reports(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write each report under ``output_dir`` and return its read-back ``row_count``.

    The enriched ledger is written first, and all reports read that copy. Each report atomically
    overwrites its previous output, so rerunning after an interruption creates no duplicates. Raises
    :class:`VerificationFailed` if the feature dataset fails round-trip verification.
    """
    load_report = partial(read_report, spark, output_dir)

    def write_report(name: str, builder: Callable[[], DataFrame]) -> int:
        table = get_report_table(spark, output_dir, name)
        table.replace(builder())
        return table.read().count()

    enriched_df = enrich(read_ledger(spark, data_dir)).select(*ENRICHED_COLUMNS)
    row_counts = {
        _ENRICHED_REPORT_NAME: write_report(_ENRICHED_REPORT_NAME, lambda: enriched_df)
    }
    tx = with_revenue(load_report(_ENRICHED_REPORT_NAME))
    for builders in (
        _build_transaction_reports(tx),
        _build_derived_reports(tx, load_report, output_dir),
        _build_feature_dataset_reports(spark, output_dir),
    ):
        tasks = {
            name: partial(write_report, name, builder)
            for name, builder in builders.items()
        }
        row_counts |= run_concurrently(spark, tasks)

    round_trip = feature_dataset.verify_roundtrip(
        load_report("feature_dataset_round_trip")
    ).first()
    if round_trip.status != PASSED:
        raise VerificationFailed(
            f"The feature dataset did not read back whole: {round_trip}"
        )
    counts_map = create_map(
        *[lit(item) for entry in row_counts.items() for item in entry]
    )
    return spark.tvf.explode(counts_map).selectExpr(
        "key AS report", "bigint(value) AS row_count"
    )


def _build_transaction_reports(tx: DataFrame) -> ReportBuilders:
    """Eagerly compute shared intermediate results once, and return the report builders.

    The slowest reports are listed first, so that faster ones can use idle capacity as they run.
    """
    shared_tasks = {
        "windows": partial(rankings.window_analytics, tx),
        "detection": partial(anomalies.detect, tx),
        "cells": partial(_aggregate_by_purchase_attributes, tx),
        "buyers": partial(_aggregate_by_region_and_customer, tx),
    }
    windows, detection, attribute_agg_df, customer_agg_df = run_concurrently(
        tx.sparkSession, shared_tasks
    ).values()
    min_threshold = min(
        *anomalies.SWEEP_THRESHOLDS, anomalies.THRESHOLD, anomalies.LOWERED_THRESHOLD
    )
    outliers_df = anomalies.materialize_outliers(detection.scored, min_threshold)
    return {
        "transaction_window_analytics": lambda: windows.standings,
        "rfm_segmentation": lambda: segments.rfm_segments(
            rfm.rfm_scores(customer_agg_df)
        ),
        "anomaly_detection": lambda: detection.report,
        "transaction_features": lambda: features.transaction_features(
            tx, attribute_agg_df
        ),
        "customer_value_classes": lambda: customers.customer_value_class(
            customer_agg_df
        ),
        "top_transactions_per_region": lambda: rankings.top_k_per_group(
            windows.shortlist
        ),
        "region_health": lambda: health.region_health(customer_agg_df),
        "summary_statistics": lambda: summaries.summary_stats(tx),
        "descriptive_report": lambda: summaries.descriptive_report(attribute_agg_df),
        "diagnostic_report": lambda: summaries.diagnostic_report(
            summaries.build_base_aggregates(attribute_agg_df)
        ),
        "priciest_category_per_region": lambda: pricing.top_category_per_region(
            pricing.category_rank(attribute_agg_df)
        ),
        "credit_card_vs_cash": lambda: comparisons.payment_gap(attribute_agg_df),
        "weekend_effect": lambda: comparisons.weekend_gap(attribute_agg_df),
        "high_quantity_by_payment": lambda: comparisons.high_quantity_share(
            comparisons.quantity_payment_counts(attribute_agg_df)
        ),
        "global_anomalies": lambda: anomalies.global_anomalies(outliers_df),
        "anomaly_threshold_sweep": lambda: anomalies.threshold_sweep(outliers_df),
        "anomalies_by_threshold": lambda: anomalies.threshold_sweep_rows(outliers_df),
        "anomaly_threshold_comparison": lambda: anomalies.threshold_comparison(
            outliers_df
        ),
    }


def _build_derived_reports(
    tx: DataFrame, load_report: Callable[[str], DataFrame], output_dir: str
) -> ReportBuilders:
    """Return builders for reports that reuse stored features, window analytics and segments."""
    return {
        "feature_dataset_round_trip": lambda: feature_dataset.store_and_verify(
            load_report("transaction_features"), f"{output_dir}/{FEATURE_DATASET}"
        ),
        "purchase_change": lambda: histories.purchase_change(
            tx, load_report("transaction_window_analytics")
        ),
        "rfm_marketing_actions": lambda: segments.marketing_actions(
            load_report("rfm_segmentation")
        ),
        "rfm_rule_retuning": lambda: segments.retune_segments(
            load_report("rfm_segmentation")
        ),
        "segment_counts": lambda: segments.segment_counts(
            segments.retune_segments(load_report("rfm_segmentation"))
        ),
    }


def _build_feature_dataset_reports(
    spark: SparkSession, output_dir: str
) -> ReportBuilders:
    """Return the drill-down builder, which needs only one region's feature dataset partition."""
    read_features = partial(
        feature_dataset.read_partitioned, spark, f"{output_dir}/{FEATURE_DATASET}"
    )
    return {"region_drill_down": lambda: summaries.drill_down(read_features())}


def _aggregate_by_purchase_attributes(tx: DataFrame) -> DataFrame:
    """Materialize aggregates by every grouping key of the revenue, price and comparison reports.

    All purchases in a group share a month, day type and quantity flag, so any of their timestamps
    and quantities (here the maximum) assigns the aggregate to the correct group in each report.
    """
    group_keys = (
        *("region", "category", "payment_method"),
        truncate_to_month().alias("month"),
        comparisons.day_type(),
        features.is_high_quantity().alias("is_high_quantity"),
    )
    representative_values = [
        F.max(name).alias(name) for name in ("event_time", "quantity")
    ]
    priced_df = pricing.with_unit_cents(tx)
    return materialize(
        aggregate_transactions(
            priced_df,
            *group_keys,
            extra=[*representative_values, *pricing.unit_revenue_aggregates()],
        )
    )


def _aggregate_by_region_and_customer(tx: DataFrame) -> DataFrame:
    """Materialize aggregates by region and customer, including the latest purchase time."""
    latest_event_time = F.max("event_time").alias("event_time")
    return materialize(
        aggregate_transactions(tx, "region", "customer", extra=[latest_event_time])
    )

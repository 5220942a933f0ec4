"""Queries that run a batch job and read back its persisted output."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx

from tillwise.jobs import feature_dataset
from tillwise.jobs.backfill import MonthlyBackfill
from tillwise.jobs.full_run import FEATURE_DATASET, run_all_reports
from tillwise.jobs.intake import LedgerValidation, TillIngestion
from tillwise.jobs.ledger_history import LedgerHistory
from tillwise.jobs.ledger_table import LedgerTable
from tillwise.jobs.monthly_revenue import MonthlyRevenue
from tillwise.jobs.segment_table import SegmentTable
from tillwise.operators import spellings
from tillwise.operators.changes import apply_feed
from tillwise.operators.enrichment import enrich
from tillwise.operators.features import transaction_features
from tillwise.operators.quality import reconcile_exports
from tillwise.plans.base import deliver, resolve_job_dir, read_enriched_transactions
from tillwise.scaling.ranges import sort_bounded
from tillwise.scratch import materialize, create_scratch_dir
from tillwise.sources.inputs import (
    LEDGER_TABLE,
    read_feed,
    read_ledger,
    read_till_lines,
)
from tillwise.sources.till_exports import parse_export_lines

_log = logging.getLogger(__name__)


def full_analytics_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all 25 standard reports and the feature dataset, and return row counts per report."""
    return run_all_reports(
        spark, data_dir, output_dir or create_scratch_dir(spark, "reports")
    )


def feature_dataset_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table partitioned by region, read it back and compare counts per region."""
    features = transaction_features(read_enriched_transactions(spark, data_dir))
    path = resolve_job_dir(spark, output_dir, FEATURE_DATASET)
    region_counts = materialize(feature_dataset.store_and_verify(features, path))
    deliver(
        output_dir, "verify_roundtrip", feature_dataset.verify_roundtrip(region_counts)
    )
    return region_counts


def verify_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table, read it back and return a single-row completeness check."""
    return feature_dataset.verify_roundtrip(feature_dataset_round_trip(spark, data_dir))


def feature_dataset_region_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table partitioned by region and read back only the North partition."""
    path = resolve_job_dir(spark, output_dir, FEATURE_DATASET)
    feature_dataset.write_partitioned(
        transaction_features(read_enriched_transactions(spark, data_dir)), path
    )
    north_df = feature_dataset.read_partitioned(spark, path, "North")
    return north_df.select(*feature_dataset.OUTPUT_COLUMNS)


def publish_feature_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expire: bool = False,
) -> DataFrame:
    """Publish the feature table as plain Parquet partitioned by region and read it back by path."""
    features = transaction_features(read_enriched_transactions(spark, data_dir))
    target_dir = resolve_job_dir(spark, output_dir, FEATURE_DATASET)
    path = feature_dataset.publish_features(features, target_dir, expire=expire)
    _log.info("Published the feature dataset at %s", path)
    return feature_dataset.read_partitioned(spark, path).select(*features.columns)


def list_feature_dataset(
    spark: SparkSession, dataset: str, output_dir: str | None = None
) -> DataFrame:
    """List the transactions in the region-partitioned dataset at the path ``dataset``."""
    df = feature_dataset.read_partitioned(spark, dataset)
    schema_col = lit(df.schema.simpleString()).alias("schema")
    summary = df.agg(schema_col, count("*").alias("row_count"))
    row_count = deliver(output_dir, "dataset_summary", summary).read().first().row_count
    output_df = df.select(*feature_dataset.OUTPUT_COLUMNS)
    return sort_bounded(output_df, ["region", "transaction_id"], row_count)


def unify_ledger_spellings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger with normalized spellings to a directory other queries can use as input."""
    ledger = read_ledger(spark, data_dir)
    replacements = deliver(
        output_dir, "replaced_spellings", spellings.find_replacements(ledger)
    )
    normalized_df = spellings.apply_replacements(ledger, replacements.read())
    return deliver(output_dir, f"unified/{LEDGER_TABLE}.parquet", normalized_df).read()


def ingest_till_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse till CSV exports, write valid rows, quarantine the rest and return all outcomes."""
    ingestion = TillIngestion(spark, resolve_job_dir(spark, output_dir, "till_intake"))
    ingestion.ingest(read_till_lines(spark, data_dir))
    return ingestion.outcomes()


def reconcile_till_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per export file, the purchases that match, differ from or are not in the ledger."""
    parsed_lines = parse_export_lines(read_till_lines(spark, data_dir))
    return reconcile_exports(parsed_lines, read_ledger(spark, data_dir))


def validate_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid rows, quarantine invalid rows and count them by rejection reason."""
    validation = LedgerValidation(
        spark, resolve_job_dir(spark, output_dir, "validated_ledger")
    )
    validation.validate(read_ledger(spark, data_dir))
    return validation.summary()


def merge_transaction_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new, corrected and voided transactions into the stored ledger."""
    ledger_table = LedgerTable(spark, resolve_job_dir(spark, output_dir, "ledger"))
    ledger_table.create(read_ledger(spark, data_dir))
    ledger_table.merge(read_feed(spark, data_dir))
    return ledger_table.read()


def incremental_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly revenue per region, then apply the feed in two incremental batches."""
    revenue = MonthlyRevenue(
        spark, resolve_job_dir(spark, output_dir, "monthly_revenue")
    )
    revenue.create(read_ledger(spark, data_dir))
    for batch in _split_feed(read_feed(spark, data_dir)):
        revenue.apply(batch)
    return revenue.read()


def ledger_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger, apply the feed in two batches and return all transaction versions."""
    history = LedgerHistory(spark, resolve_job_dir(spark, output_dir, "ledger_history"))
    history.create(read_ledger(spark, data_dir))
    for batch in _split_feed(read_feed(spark, data_dir)):
        history.apply(batch)
    return history.versions()


def segment_changes_after_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the segment table after applying the feed and return the customers that changed."""
    ledger = read_ledger(spark, data_dir)
    segment_table = SegmentTable(
        spark, resolve_job_dir(spark, output_dir, "customer_segments")
    )
    segment_table.create(enrich(ledger))
    return segment_table.refresh(enrich(apply_feed(ledger, read_feed(spark, data_dir))))


def resumable_monthly_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the first 12 months of history, then resume in a second run for the rest."""
    ledger = read_ledger(spark, data_dir)
    job_dir = resolve_job_dir(spark, output_dir, "monthly_history")
    MonthlyBackfill(spark, job_dir).run(ledger, max_months=12)
    resumed_backfill = MonthlyBackfill(spark, job_dir)
    resumed_backfill.run(ledger)
    return resumed_backfill.summary()


def _split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    (median_change_id,) = feed.agg(percentile_approx("change_id", 0.5, 100)).first()
    is_older = col("change_id") <= lit(median_change_id)
    return feed.filter(is_older), feed.filter(~is_older)

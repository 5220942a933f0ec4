"""Tests for the CLI and the additional output tables that reports write."""

import pytest

from tests.support import assert_matches_sql
from tillwise.cli import main
from tillwise.jobs import feature_dataset
from tillwise.jobs.publishing import read_report
from tillwise.plans.catalog import all_queries, has_plain_sql

pytestmark = pytest.mark.usefixtures("spark")

EXTRA_OUTPUTS = {
    "load_enriched_transactions": {"transaction_count"},
    "descriptive_report": {"summary_statistics"},
    "diagnostic_report": {"region_category_pivot_discovered", "region_drill_down"},
    "priciest_category_per_region": {"revenue_per_unit", "category_price_ranks"},
    "high_quantity_by_payment": {"quantity_payment_counts"},
    "transaction_window_analytics": {"top_transactions_per_region"},
    "customer_value_classes": {"high_value_customers"},
    "rfm_segmentation": {"rfm_reference_date"},
    "rfm_rule_retuning": {"segment_counts", "segment_changes", "segment_change_count"},
    "anomaly_detection": {"revenue_stats", "global_anomalies", "global_anomaly_count"},
    "anomaly_threshold_sweep": {"anomalies_by_threshold"},
    "anomaly_threshold_comparison": {"anomalies_at_new_threshold"},
    "feature_dataset_round_trip": {"feature_dataset", "verify_roundtrip"},
}


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_queries())


@pytest.mark.parametrize("query", EXTRA_OUTPUTS)
def test_run_writes_report_and_extra_outputs(spark, awkward_dir, tmp_path, query):
    assert main(["run", query, "--input", awkward_dir, "--output", str(tmp_path)]) == 0
    output_tables = {path.name for path in tmp_path.iterdir()}
    assert output_tables == {query} | EXTRA_OUTPUTS[query]
    for name in filter(has_plain_sql, output_tables):
        assert_matches_sql(read_report(spark, str(tmp_path), name), name, awkward_dir)


def test_run_fails_on_missing_input(tmp_path):
    assert main(["run", "--input", str(tmp_path)]) == 1


def test_strict_load_fails_on_malformed_timestamp(awkward_dir):
    assert (
        main(["run", "load_enriched_transactions", "--strict", "--input", awkward_dir])
        == 1
    )


def test_run_fails_when_dataset_write_drops_rows(awkward_dir, monkeypatch):
    original_write = feature_dataset.write_partitioned
    monkeypatch.setattr(
        feature_dataset,
        "write_partitioned",
        lambda df, path: original_write(df.limit(9), path),
    )
    assert main(["run", "--input", awkward_dir]) == 1

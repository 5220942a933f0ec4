"""Test physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from tillwise import settings
from tillwise.plans import base
from tillwise.plans.catalog import all_queries
from tillwise.sources.inputs import read_ledger


@pytest.fixture
def plan_of(spark, typical_dir, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(query_name):
        all_queries()[query_name](spark, typical_dir).explain()
        return capsys.readouterr().out

    return explain


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "EqualNullSafe(region,North)" in plan_of("region_drill_down")
    assert "In(payment_method, [cash,credit_card])" in plan_of("credit_card_vs_cash")


def test_unused_columns_are_pruned(plan_of):
    assert "struct<region:string,unit_price:double,quantity:int>" in plan_of(
        "revenue_by_region"
    )
    assert "struct<quantity:int,payment_method:string>" in plan_of(
        "quantity_payment_counts"
    )


@pytest.mark.parametrize(
    "name, broadcast_rows, most",
    [
        ("revenue_cube", 1000, 1),
        ("region_health", 1000, 1),
        ("descriptive_report", 1000, 2),
        ("diagnostic_report", 1000, 2),
        ("anomaly_threshold_sweep", 1000, 2),
        ("anomaly_threshold_comparison", 1000, 2),
        ("anomaly_detection", 1000, 3),
        ("transaction_window_analytics", 1000, 5),
        ("transaction_window_analytics", 0, 5),
    ],
)
def test_ledger_scan_count_per_query_is_bounded(
    spark, awkward_dir, configure, monkeypatch, name, broadcast_rows, most
):
    configure(settings.BROADCAST_MAX_ROWS.key, broadcast_rows)
    ledger_df = read_ledger(spark, awkward_dir)
    scan_count = spark.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    instrumented_df = ledger_df.coalesce(1).mapInArrow(count_scan, ledger_df.schema)
    monkeypatch.setattr(base, "read_ledger", lambda *_: instrumented_df)
    all_queries()[name](spark, awkward_dir).collect()
    assert 0 < scan_count.value <= most


def test_filtered_timestamp_is_parsed_once(plan_of):
    assert plan_of("weekday_hour_profile").count("as timestamp_ntz") == 1


@pytest.mark.parametrize(
    "name",
    [
        "transaction_features",
        "anomaly_detection",
        "rank_in_group",
        "top_transactions_per_region",
    ],
)
def test_row_level_scoring_avoids_shuffle(plan_of, name):
    assert not re.search("Exchange (hash|range)partitioning", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "transaction_window_analytics",
        "trailing_customer_spend",
        "customer_history_anomalies",
        "customer_revenue_concentration",
        "rfm_segmentation",
        "revenue_decile_summary",
    ],
)
def test_window_queries_use_only_sliced_windows(plan_of, name):
    plan = plan_of(name)
    windows = re.findall(r"Window \[.*", plan)
    assert windows and all("_slice#" in window for window in windows)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)

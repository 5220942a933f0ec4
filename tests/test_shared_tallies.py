"""Reports that share scans in the full analytics run match their standalone queries."""

import pytest

from tests.support import make_purchase, collect_records, write_table
from tillwise import schemas
from tillwise.jobs.publishing import read_report
from tillwise.plans import storage
from tillwise.plans.catalog import all_queries

SHARED_AGGREGATE_REPORTS = [
    "descriptive_report",
    "diagnostic_report",
    "priciest_category_per_region",
    "credit_card_vs_cash",
    "weekend_effect",
    "high_quantity_by_payment",
    "transaction_features",
    "rfm_segmentation",
    "customer_value_classes",
    "region_health",
    "top_transactions_per_region",
    "region_drill_down",
    "purchase_change",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Run all analytics on nulls, empty strings, extreme amounts and duplicate rows (same id)."""
    # The malformed timestamp is synthetic test data.
    timestamps = [
        "2025-01-04 23:59:59",
        "2025-01-06 00:00:00",
        "2025-02-02 08:00:00",
        "soon",
        None,
    ]
    rows = [
        make_purchase(
            id,
            customer=("Ada", "Bo", "", None)[id % 4],
            region=("North", "North", "north", "North ", "South", "", None)[id % 7],
            category=("Books", None)[id // 50 % 2],
            unit_price=id % 13 + 0.335 if id % 17 else None,
            quantity=(None, -2, 0, 1, 3, 4, 9)[id // 3 % 7],
            timestamp=timestamps[id % 5],
            payment_method=("cash", "credit_card", None)[id % 3],
        )
        for id in range(400)
    ]
    rows += [
        make_purchase(400, unit_price=3e7, quantity=2**31 - 1),
        make_purchase(
            401,
            customer="Bo",
            region="South",
            unit_price=-26666666666666.67,
            quantity=3,
        ),
        make_purchase(
            402,
            customer="Cy",
            region="West",
            unit_price=float("nan"),
            transaction_id=None,
        ),
    ]
    data_dir = tmp_path_factory.mktemp("shared")
    write_table(
        data_dir, "retail_transactions", rows + rows[::8], schemas.LEDGER_SCHEMA
    )
    storage.full_analytics_run(spark, str(data_dir), str(data_dir / "out"))
    return data_dir


@pytest.mark.parametrize("name", SHARED_AGGREGATE_REPORTS)
def test_stored_report_matches_standalone_query(spark, folder, name):
    stored_df = read_report(spark, str(folder / "out"), name)
    standalone_df = all_queries()[name](spark, str(folder))
    assert stored_df.dtypes == standalone_df.dtypes
    assert sorted(map(repr, collect_records(stored_df))) == sorted(
        map(repr, collect_records(standalone_df))
    )


def test_empty_reports_are_listed_with_zero_row_count(spark, empty_dir, tmp_path):
    row_counts = dict(
        storage.full_analytics_run(spark, empty_dir, str(tmp_path)).collect()
    )
    assert len(row_counts) == 25
    assert (row_counts["region_drill_down"], row_counts["descriptive_report"]) == (0, 1)
    assert row_counts == {
        name: read_report(spark, str(tmp_path), name).count() for name in row_counts
    }

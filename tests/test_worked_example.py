"""End-to-end tests on a ledger of twenty purchases with known results."""

import csv

import pytest

from tests.support import collect_records, write_table
from tillwise import schemas
from tillwise.jobs.publishing import read_report
from tillwise.plans import storage

# Nine customers in four regions, over two months.
LEDGER_CSV = """\
1,T001,Alice,North,Electronics,899.99,2,2024-01-05 10:30:00,credit_card
2,T002,Bob,South,Clothing,45.00,3,2024-01-06 11:00:00,cash
3,T003,Charlie,East,Electronics,199.50,1,2024-01-06 14:20:00,debit_card
4,T004,Alice,North,Food,12.50,5,2024-01-07 09:15:00,cash
5,T005,David,West,Electronics,450.00,1,2024-01-08 16:45:00,credit_card
6,T006,Eve,South,Food,22.00,4,2024-01-08 18:00:00,credit_card
7,T007,Frank,North,Clothing,75.00,2,2024-01-09 13:30:00,debit_card
8,T008,Grace,East,Food,33.00,3,2024-01-10 10:00:00,cash
9,T009,Heidi,West,Electronics,600.00,1,2024-02-01 12:00:00,credit_card
10,T010,Ivan,South,Clothing,110.00,2,2024-02-02 15:30:00,debit_card
11,T011,Alice,North,Electronics,250.00,1,2024-02-03 09:00:00,credit_card
12,T012,Bob,South,Food,18.00,6,2024-02-04 17:00:00,cash
13,T013,Charlie,East,Clothing,95.00,1,2024-02-05 11:45:00,credit_card
14,T014,David,West,Food,8.50,2,2024-02-06 08:30:00,debit_card
15,T015,Eve,South,Electronics,320.00,1,2024-02-07 14:00:00,credit_card
16,T016,Frank,North,Food,55.00,3,2024-03-01 10:15:00,cash
17,T017,Grace,East,Electronics,780.00,2,2024-03-02 16:00:00,credit_card
18,T018,Heidi,West,Clothing,200.00,1,2024-03-03 12:30:00,debit_card
19,T019,Ivan,South,Food,40.00,5,2024-03-04 09:45:00,cash
20,T020,Alice,North,Electronics,999.99,1,2024-03-05 11:00:00,credit_card
"""


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Run the full pipeline once and return a function that reads report columns as tuples."""
    rows = [
        row | {"id": int(row["id"]), "unit_price": float(row["unit_price"])}
        for row in csv.DictReader(LEDGER_CSV.splitlines(), schemas.LEDGER_COLUMNS)
    ]
    rows = [row | {"quantity": int(row["quantity"])} for row in rows]
    data_dir = tmp_path_factory.mktemp("example")
    write_table(data_dir, "retail_transactions", rows, schemas.LEDGER_SCHEMA)
    storage.full_analytics_run(spark, str(data_dir), str(data_dir / "out"))

    def read_rows(name, *columns, where="true"):
        report_df = read_report(spark, str(data_dir / "out"), name).filter(where)
        return {
            tuple(row.values()) for row in collect_records(report_df.select(*columns))
        }

    return read_rows


def test_revenue_by_category_and_region(report):
    assert report("descriptive_report", "member", "total_revenue") == {
        ("Electronics", 6179.47),
        ("Clothing", 800.00),
        ("Food", 739.50),
        ("North", 3427.47),
        ("East", 1953.50),
        ("West", 1267.00),
        ("South", 1071.00),
        (None, 7718.97),
    }


def test_average_revenue_by_payment_method(report):
    section_filter = "section = 'payment_method'"
    assert report(
        "diagnostic_report", "payment_method", "avg_revenue", where=section_filter
    ) == {
        ("credit_card", 684.77),
        ("debit_card", 157.30),
        ("cash", 128.25),
    }


def test_previous_purchase_revenue(report):
    actual = report(
        "transaction_window_analytics",
        "transaction_id",
        "prev_revenue",
        where="customer = 'Alice'",
    )
    assert actual == {
        ("T001", None),
        ("T004", 1799.98),
        ("T011", 62.50),
        ("T020", 250.00),
    }


def test_rfm_scores_and_segments(report):
    columns = (
        "customer",
        "recency_days",
        "frequency",
        "monetary",
        "rfm_cell",
        "segment",
    )
    assert report("rfm_segmentation", *columns) == {
        ("Alice", 0, 4, 3112.47, "R4F4M4", "Champions"),
        ("Ivan", 1, 2, 420.00, "R4F1M2", "New / Promising"),
        ("Heidi", 2, 2, 800.00, "R4F1M3", "Potential Loyalist"),
        ("Grace", 3, 2, 1659.00, "R3F1M4", "Potential Loyalist"),
        ("Frank", 4, 2, 315.00, "R3F2M1", "New / Promising"),
        ("Eve", 27, 2, 408.00, "R2F2M2", "Hibernating / Lost"),
        ("David", 28, 2, 467.00, "R2F3M3", "Loyal"),
        ("Charlie", 29, 2, 294.50, "R1F3M1", "Hibernating / Lost"),
        ("Bob", 30, 2, 243.00, "R1F4M1", "Hibernating / Lost"),
    }


def test_rule_retuning_reassigns_three_customers(report):
    assert report(
        "rfm_rule_retuning", "customer", "retuned_segment", where="changed"
    ) == {
        ("Bob", "Loyal"),
        ("Charlie", "Loyal"),
        ("Ivan", "Potential Loyalist"),
    }


def test_anomalies(report):
    assert report("global_anomalies", "transaction_id", "z") == {
        ("T001", 2.843),
        ("T017", 2.360),
    }
    assert report("anomaly_threshold_sweep", "*") == {
        (1.5, 2),
        (2.0, 2),
        (2.5, 1),
        (3.0, 0),
    }
    assert report("anomaly_threshold_comparison", "*") == {(2, 2, 0, "same")}


def test_feature_dataset_round_trip(report):
    assert report(
        "feature_dataset_round_trip", "region", "parquet_count", "status"
    ) == {
        ("North", 6, "PASSED"),
        ("South", 6, "PASSED"),
        ("East", 4, "PASSED"),
        ("West", 4, "PASSED"),
    }


def test_highest_priced_category_per_region(report):
    assert report("priciest_category_per_region", "*") == {
        ("East", "Electronics", 489.75),
        ("North", "Electronics", 716.66),
        ("South", "Electronics", 320.00),
        ("West", "Electronics", 525.00),
    }


def test_payment_method_and_weekend_comparisons(report):
    by_payment = report(
        "credit_card_vs_cash", "credit_avg", "cash_avg", "difference", "higher"
    )
    assert by_payment == {(684.77, 128.25, 556.52, "credit_card")}
    by_day_type = report(
        "weekend_effect", "weekend_avg", "weekday_avg", "difference", "higher"
    )
    assert by_day_type == {(359.29, 400.31, -41.02, "Weekday")}


def test_high_quantity_shares(report):
    assert report("high_quantity_by_payment", "*") == {
        ("cash", 3, 3, 6, 50.00),
        ("credit_card", 8, 1, 9, 11.11),
        ("debit_card", 5, 0, 5, 0.00),
    }


def test_region_health(report):
    columns = (
        "transaction_count",
        "unique_customers",
        "region_health_score",
        "health_status",
    )
    assert report("region_health", "region", *columns) == {
        ("North", 6, 2, 11, "Strong"),
        ("South", 6, 3, 9, "Moderate"),
        ("East", 4, 2, 9, "Moderate"),
        ("West", 4, 2, 8, "Moderate"),
    }

"""Query tests on small inputs with hand-computed results, independent of the reference SQL."""

from datetime import date, datetime
from math import sqrt

import pytest

from tests.support import make_purchase, make_purchases, collect_records, write_table
from tillwise import schemas
from tillwise.jobs.publishing import read_report
from tillwise.plans.catalog import all_queries

# Nine sales of 10 and one of 110: the mean is 20 and the standard deviation is sqrt(1000).
ONE_OUTLIER = [10.0] * 9 + [110.0]

# D ranks best on recency, frequency and monetary value, and A worst, so D scores 4, 4, 4, C scores
# 3, 3, 3, and so on. As of 90 days before the latest purchase, only A and B have transactions.
FOUR_CUSTOMERS = {
    "customer": list("ABBCCCDDDD"),
    "timestamp": [
        f"2025-{day} 12:00:00"
        for day in ["01-05"] + ["01-09"] * 2 + ["06-01"] * 3 + ["06-02"] * 4
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on a ledger built from column values, as row tuples."""

    def run_query(query_name, *args, **columns):
        write_table(
            tmp_path,
            "retail_transactions",
            make_purchases(**columns),
            schemas.LEDGER_SCHEMA,
        )
        return collect_tuples(all_queries()[query_name](spark, str(tmp_path), *args))

    return run_query


def collect_tuples(df):
    return [tuple(row.values()) for row in collect_records(df)]


def approx_rows(*rows):
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


def noon_timestamps(*days):
    return [day and f"{day} 12:00:00" for day in days]


def test_summary_statistics(run):
    result = run(
        "summary_statistics", unit_price=[1.0, 3.0, 5.0, None], quantity=[2, 2, 2, 6]
    )
    assert result == approx_rows(
        ("count", 3, 4, 3),
        ("mean", 3.0, 3.0, 6.0),
        ("stddev", 2.0, 2.0, 4.0),
        ("min", 1, 2, 2),
        ("max", 5, 6, 10),
    )


def test_monthly_trend(run):
    timestamps = noon_timestamps("2025-03-01", "2024-12-31", "2025-03-31", None)
    result = run("monthly_trend", timestamp=timestamps, unit_price=[1.0, 2.0, 4.0, 8.0])
    assert result == [(None, 8, 1), ("2024-12", 2, 1), ("2025-03", 5, 2)]


def test_revenue_cube(run):
    result = run("revenue_cube", region=["North", None], unit_price=[1.0, 2.01])
    assert len(result) == 8 * 2 + 8
    assert (15, None, None, None, None, 3.01, 1.51, 2, 2) in result
    assert (7, None, None, None, None, 2.01, 2.01, 1, 1) in result
    assert (6, "North", None, None, "2025-01", 1, 1, 1, 1) in result


def test_revenue_decile_summary(run):
    result = sorted(
        run("revenue_decile_summary", unit_price=[1.0, 2.0, 2.0, *range(4, 13), None])
    )
    assert result[:3] == [
        ("Books", 1, 2, 1, 2, 3),
        ("Books", 2, 2, 2, 4, 6),
        ("Books", 3, 1, 5, 5, 5),
    ]
    assert result[9:] == [("Books", 10, 1, 12, 12, 12)]


def test_monthly_region_growth(run):
    timestamps = noon_timestamps("2024-01-09", "2024-02-09", "2025-01-09")
    result = sorted(
        run(
            "monthly_region_growth", timestamp=timestamps, unit_price=[-10.0, 5.0, 30.0]
        )
    )
    assert [row[1:] for row in result[:3] + result[12:]] == [
        ("2024-01", -10, None, None),
        ("2024-02", 5, 1.5, None),
        ("2024-03", 0, -1, None),
        ("2025-01", 30, None, 4),
    ]


def test_top_region_drill_down(run):
    result = run(
        "top_region_drill_down", region=list("abb"), unit_price=[10.0, 4.0, 7.0]
    )
    assert [(row[0], row[1], row[5]) for row in result] == [("b", 3, 7), ("b", 2, 4)]


def test_avg_customer_spending(run):
    result = run(
        "avg_customer_spending",
        customer=list("aabc"),
        unit_price=[1.0, 2.0, 4.01, None],
    )
    assert result == [(3.505,)]


def test_cohort_retention(run):
    timestamps = noon_timestamps(
        "2024-12-01", "2025-02-01", "2025-02-02", "2024-12-31", "2025-02-01"
    )
    assert sorted(
        run("cohort_retention", customer=list("aaabc"), timestamp=timestamps)
    ) == [
        ("2024-12", 0, 2, 2, 1, 20),
        ("2024-12", 2, 2, 1, 0.5, 20),
        ("2025-02", 0, 1, 1, 1, 10),
    ]


def test_customer_feature_table(run):
    result = run(
        "customer_feature_table",
        timestamp=noon_timestamps("2025-01-04", "2025-01-04", "2025-01-06", None),
        category=["Toys", "Books", None, None],
        quantity=[4, 4, 40, 1],
    )
    first_purchase = datetime(2025, 1, 4, 12)
    last_purchase = datetime(2025, 1, 6, 12)
    assert result == [
        ("Ada", 4, first_purchase, last_purchase, 490, 2, "Books", 0.5, 0.25, 0.75)
    ]


def test_customer_revenue_concentration(run):
    customers = ["b", "a", "c", None]
    prices = [6.0, 6.0, -2.0, 99.0]
    assert sorted(
        run("customer_revenue_concentration", customer=customers, unit_price=prices)
    ) == [
        ("a", 6, 1, 6, 0.6),
        ("b", 6, 2, 12, 1.2),
        ("c", -2, 3, 10, 1),
    ]


def test_category_affinity(run):
    result = run("category_affinity", customer=list("aaabc"), category=list("XXYXZ"))
    assert sorted(result) == [("X", "Y", 1, 0.5, 1.5), ("Y", "X", 1, 1, 1.5)]


def test_at_risk_customers(run):
    timestamps = noon_timestamps(
        "2025-06-02", *["2025-06-01"] * 2, *["2025-01-09"] * 3, *["2025-01-05"] * 4
    )
    result = run("at_risk_customers", customer=list("ABBCCCDDDD"), timestamp=timestamps)
    assert [row[:4] for row in result] == [("D", 148, 4, 40), ("C", 144, 3, 30)]


def test_rule_set_segments(run, tmp_path):
    rules = [
        {"rule_id": 1, "rule_set": "s", "priority": 2, "min_r": 2, "segment": "Active"},
        {"rule_id": 3, "rule_set": "s", "priority": 1, "min_m": 3, "segment": "Big"},
        {
            "rule_id": 2,
            "rule_set": "s",
            "priority": 1,
            "min_f": 4,
            "max_f": 4,
            "segment": "Best",
        },
    ]
    write_table(tmp_path, "segment_rules", rules, schemas.SEGMENT_RULES_SCHEMA)
    assert sorted(run("rule_set_segments", **FOUR_CUSTOMERS)) == [
        ("s", "A", 1, 1, 1, None, "Needs Attention"),
        ("s", "B", 2, 2, 2, 1, "Active"),
        ("s", "C", 3, 3, 3, 3, "Big"),
        ("s", "D", 4, 4, 4, 2, "Best"),
    ]


def test_segment_migration(run):
    """The earlier snapshot has two customers: B has RFM scores 4, 2, 2 and A has 3, 1, 1."""
    assert set(run("segment_migration", **FOUR_CUSTOMERS)) == {
        ("New / Promising", "Hibernating / Lost", 1),
        ("Potential Loyalist", "Hibernating / Lost", 1),
        (None, "Loyal", 1),
        (None, "Champions", 1),
    }


def test_monthly_segment_history(run):
    assert sorted(run("monthly_segment_history", **FOUR_CUSTOMERS)) == [
        ("2025-01", "New / Promising", 1),
        ("2025-01", "Potential Loyalist", 1),
        ("2025-06", "Champions", 1),
        ("2025-06", "Hibernating / Lost", 2),
        ("2025-06", "Loyal", 1),
    ]


def test_most_extreme_transactions(run):
    result = run("most_extreme_transactions", unit_price=[*[10.0] * 31, 2.0, 18.0])
    assert [(*row[:2], *row[-2:]) for row in result] == [
        (1, 32, -4, True),
        (2, 33, 4, True),
        *[(row_id + 2, row_id, 0, False) for row_id in range(1, 19)],
    ]


def test_stddev_rounds_half_cent_up(run):
    result = run("anomaly_detection", unit_price=[10.0, 10.0, 10.0, 12.01])
    assert {row[7:9] for row in result} == {(10.5, 1.01)}


def test_anomaly_counts_and_lists(spark, run, tmp_path):
    """With mean 10 and stddev 2, the last four sales have z-scores -2.5, 2.5, -2 and 2."""
    prices = [*[10.0] * 16, 9.0, 11.0, 5.0, 15.0, 6.0, 14.0]
    output_dir = str(tmp_path / "output")
    run("anomaly_detection", output_dir, unit_price=prices)
    assert read_report(spark, output_dir, "global_anomaly_count").collect() == [(2,)]
    assert run("anomaly_threshold_comparison", output_dir, unit_price=prices) == [
        (2, 4, 2, "more")
    ]
    anomalies_df = read_report(spark, output_dir, "anomalies_at_new_threshold").select(
        "threshold", "id", "z"
    )
    assert sorted(anomalies_df.collect()) == [
        (1.5, 19, -2.5),
        (1.5, 20, 2.5),
        (1.5, 21, -2),
        (1.5, 22, 2),
    ]


def test_robust_category_anomalies(run):
    result = run(
        "robust_category_anomalies", unit_price=[1.0, 2.0, 3.0, 4.0, 5.0, 50.0]
    )
    assert result == approx_rows((6, "Books", 50, 3.5, 1.5, 46.5 / (1.4826 * 1.5)))


def test_daily_revenue_anomalies(run):
    """Daily revenue alternates between 10 and 0 for 28 days, so each day is 5 from the mean of 5."""
    timestamps = noon_timestamps(*[f"2025-01-{day:02d}" for day in range(1, 30, 2)])
    result = sorted(
        run(
            "daily_revenue_anomalies",
            timestamp=timestamps,
            unit_price=[10.0] * 14 + [20.0],
        )
    )
    stddev = sqrt(28 * 25 / 27)
    assert result[27:] == approx_rows(
        ("North", date(2025, 1, 28), 0, None, None, None, None),
        ("North", date(2025, 1, 29), 20, 5, stddev, 15 / stddev, True),
    )


def test_customer_history_anomalies(run):
    """The first five purchases have mean 10 and stddev 2.

    The last two share a timestamp, so neither is included in the other's baseline.
    """
    timestamps = noon_timestamps(*[f"2025-01-0{day}" for day in (1, 2, 3, 4, 5, 6, 6)])
    prices = [8.0, 12.0, 8.0, 12.0, 10.0, 14.0, 15.0]
    result = run("customer_history_anomalies", timestamp=timestamps, unit_price=prices)
    assert result == [(7, "Ada", datetime(2025, 1, 6, 12), 15, 5, 2.5)]


def test_anomaly_threshold_precision(run, tmp_path):
    labels = [(10, 0), (10, 1), (10, None), (1, 1), (2, 0), (99, 1)]
    reviews = [
        {
            "review_id": i,
            "id": row_id,
            "reviewed_at": datetime(2025, 2, 1 + i),
            "is_faulty": is_faulty,
        }
        for i, (row_id, is_faulty) in enumerate(labels)
    ]
    write_table(tmp_path, "anomaly_reviews", reviews, schemas.REVIEWS_SCHEMA)
    assert run("anomaly_threshold_precision", unit_price=ONE_OUTLIER) == [
        *[(threshold, 1, 2, 1, 1, 0.5) for threshold in (1.5, 2, 2.5)],
        (3, 0, 2, 0, None, 0),
    ]


def test_revenue_gap_significance(run):
    methods = ["credit_card", "credit_card", "cash", "cash"]
    result = run(
        "revenue_gap_significance",
        payment_method=methods,
        unit_price=[17.0, 23.0, 6.0, 14.0],
    )
    assert result == approx_rows(
        ("payment", 2, 2, 10.0, 5.0, 2.0), ("weekend", 0, 4, None, None, None)
    )


def test_quantity_payment_independence(run):
    """Each contingency table cell has an expected count of 2 and an observed count of 1 or 3."""
    methods = list("aaaabbbb")
    quantities = [4, 4, 4, 3, 4, 1, 1, None]
    result = run(
        "quantity_payment_independence", payment_method=methods, quantity=quantities
    )
    assert result == [(8, 2, 1, 0.5)]


def test_star_schema_transactions(spark, awkward_dir):
    result = collect_tuples(
        all_queries()["star_schema_transactions"](spark, awkward_dir)
    )
    event_time = datetime(2025, 3, 9, 2, 30)
    assert sorted(result, key=lambda row: row[0]) == [
        ("1-1--2", "Ada", "EAST", "SMALL", None, -2, event_time, "credit_card", None),
        *[
            (
                "1-1-1-1-2",
                "Ada",
                "EAST",
                "SMALL",
                1.005,
                2,
                event_time,
                "credit_card",
                2.01,
            )
        ]
        * 2,
        ("2-1-2-1", None, "EAST", None, 5, None, None, None, None),
        ("2-2-2-1", None, "EAST", None, 5, None, None, None, None),
        (
            "5-1-1-1-2147483647",
            "Ada",
            "EAST",
            "SMALL",
            0.01,
            2**31 - 1,
            event_time,
            None,
            21474836.47,
        ),
    ]


def test_reconcile_till_exports(run, tmp_path):
    # The malformed line is synthetic test data.
    matching = "1,T1,,,,10.0,1,,"
    mismatched = "1,T1,,,,10.0,2,,"
    unmatched = "2,T9,,,,10.0,1,,"
    files = {
        "good": ["header", matching, matching],
        "bad": ["header", matching, mismatched, unmatched, "1,T"],
    }
    lines = [
        {
            "line_id": 10 * len(name) + line_no,
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
        }
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    write_table(tmp_path, "till_export_lines", lines, schemas.TILL_LINES_SCHEMA)
    assert sorted(run("reconcile_till_exports", quantity=[1])) == [
        ("bad", 4, 1, 1, 1, 1, "FAILED"),
        ("good", 2, 0, 2, 0, 0, "PASSED"),
    ]


def test_drop_resent_transactions(run):
    result = run(
        "drop_resent_transactions",
        transaction_id=["T"] * 3,
        region=[None, "North", None],
    )
    assert sorted(result) == [
        (*make_purchase(1, transaction_id="T", region=None).values(), 2),
        (*make_purchase(2, transaction_id="T").values(), 1),
    ]

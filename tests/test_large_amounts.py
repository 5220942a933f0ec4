"""Extreme prices are processed like any other value. All prices here are synthetic test data."""

import math

import pytest

from tests.support import (
    column,
    make_purchases,
    collect_records,
    make_transactions_df,
    write_table,
)
from tillwise import schemas
from tillwise.operators import (
    anomalies,
    clipping,
    distributions,
    features,
    histories,
    rankings,
    rfm,
    summaries,
)
from tillwise.plans import streams

LARGE_AMOUNTS = {"unit_price": [3e7, 3e7], "quantity": [2**31 - 1] * 2}
# The tolerances are one ULP: adjacent doubles at these magnitudes differ by 8 and 16.
ONE = pytest.approx(3e7 * (2**31 - 1), abs=8)
BOTH = pytest.approx(6e7 * (2**31 - 1), abs=16)


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def days(count):
    return [f"2025-01-{day + 1:02d} 12:00:00" for day in range(count)]


def test_sums_beyond_64_bits_do_not_overflow(spark, any_ansi_mode, tmp_path):
    tx = make_transactions_df(spark, **LARGE_AMOUNTS)
    assert summaries.revenue_by_region(tx).first()[1:3] == (BOTH, ONE)
    assert anomalies.revenue_stats(tx).first() == (ONE, 0)
    assert rfm.rfm_values(tx).first().monetary == BOTH
    assert column(rankings.running_revenue(tx), "running_revenue") == [ONE, BOTH]

    data_dir = write_table(
        tmp_path,
        "retail_transactions",
        make_purchases(**LARGE_AMOUNTS),
        schemas.LEDGER_SCHEMA,
    )
    assert streams.stream_rfm_values(spark, data_dir).first().monetary == BOTH
    assert streams.stream_shopping_visits(spark, data_dir).first().total_revenue == BOTH


@pytest.mark.parametrize("price", [1e17, 1e300])
def test_extreme_price_is_flagged_as_anomaly(spark, price):
    tx = make_transactions_df(
        spark, unit_price=[*range(1, 16), price], timestamp=days(16)
    )
    *inliers, outlier = collect_records(anomalies.detect(tx).report.orderBy("id"))
    assert (outlier["revenue"], outlier["z"], outlier["category_z"]) == (
        price,
        3.75,
        3.75,
    )
    assert outlier["category_stddev"] == pytest.approx(price / 4)
    assert outlier["is_anomaly"] and not any(row["is_anomaly"] for row in inliers)
    assert column(features.with_high_value_flag(tx), "is_high_value") == [0] * 15 + [1]
    assert column(distributions.robust_anomalies(tx), "id") == [16]
    assert column(histories.history_anomalies(tx), "z") == [
        pytest.approx(price / math.sqrt(20))
    ]
    assert summaries.summary_stats(tx).collect()[2].revenue == pytest.approx(price / 4)
    assert clipping.sigma_clipped_baselines(tx).first()[1:5] == (1, 15, 1, 8.0)


def test_extreme_sale_and_return_cancel_without_precision_loss(spark):
    tx = make_transactions_df(
        spark,
        unit_price=[1e17, 0.01, 1e17, 12345.67],
        quantity=[1, 1, -1, 1],
        region=list("aabb"),
    )
    overall = summaries.descriptive_report(tx).filter("dimension = 'all'").first()
    assert (overall.total_revenue, overall.avg_revenue) == (12345.68, 3086.42)


def test_sliding_sum_is_exact_after_extreme_sale_leaves_window(spark):
    timestamps = [*days(2), "2025-01-25 12:00:00", "2025-02-10 12:00:00"]
    tx = make_transactions_df(
        spark, unit_price=[1e300, 7e250, 98765.43, 1.0], timestamp=timestamps
    )
    spending = column(histories.trailing_spend(tx), "spending_30d")
    assert spending == [0, pytest.approx(1e300), pytest.approx(1e300), 98765.43]


def test_amount_near_max_double_overflows_total_to_infinity(spark):
    tx = make_transactions_df(spark, unit_price=[1.0, 1e308])
    assert column(tx, "revenue") == [1.0, 1e308]
    assert summaries.revenue_by_region(tx).first()[1:3] == (math.inf, math.inf)


def test_summary_stats_handle_int32_quantity_bounds(spark):
    stats_df = summaries.summary_stats(
        make_transactions_df(spark, quantity=[-(2**31), 2**31 - 1])
    )
    assert [row.quantity for row in stats_df.collect()[3:]] == [-(2**31), 2**31 - 1]

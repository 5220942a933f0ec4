"""Tests for ties, boundary values and empty groups, using small hand-computed examples."""

from datetime import date

from tests.support import column, make_transactions_df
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


def test_tied_revenues_share_rank_and_top_k_includes_ties(spark):
    df = make_transactions_df(spark, unit_price=[10.0, 9.0, 9.0, 8.0, None, None])
    assert column(rankings.rank_in_group(df), "revenue_rank") == [1, 2, 2, 4, 5, 5]
    assert column(rankings.top_k_per_group(df), "id") == [1, 2, 3]
    tied_first_df = make_transactions_df(spark, unit_price=[10.0, 10.0, 9.0])
    assert column(rankings.top_k_per_group(tied_first_df), "id") == [1, 2]


def test_running_revenue_breaks_timestamp_ties_by_transaction_id_then_id(spark):
    df = make_transactions_df(
        spark, transaction_id=["B", "A", "A", None], unit_price=[1.0, 2.0, 4.0, None]
    )
    assert column(rankings.running_revenue(df), "running_revenue") == [
        7.0,
        2.0,
        6.0,
        None,
    ]


def test_purchase_after_null_price_is_labelled_first_purchase(spark):
    changes_df = histories.purchase_change(
        make_transactions_df(spark, unit_price=[10.0, None, 20.0, 5.0])
    )
    trends = column(changes_df, "purchase_trend")
    assert trends == ["First Purchase", "No Change", "First Purchase", "Decrease"]


def test_trailing_window_includes_lower_bound_and_excludes_same_timestamp(spark):
    timestamps = [
        "2025-03-01 00:00:00",
        *["2025-03-31 00:00:00"] * 2,
        "2025-03-31 00:00:01",
    ]
    trailing_df = histories.trailing_spend(
        make_transactions_df(spark, timestamp=timestamps)
    )
    result = (
        trailing_df.orderBy("id")
        .select("count_30d", "seconds_since_previous")
        .collect()
    )
    assert result == [(0, None), (1, 720 * 3600), (1, 720 * 3600), (2, 1)]


def test_rfm_scores_for_single_customer(spark):
    assert (
        rfm.rfm_scores(make_transactions_df(spark, customer=["Ada"])).first().rfm_cell
        == "R4F1M1"
    )


def test_segment_counts_across_all_64_score_combinations(spark):
    scores_df = spark.range(64).selectExpr(
        "id AS customer",
        "id div 16 + 1 AS r",
        "id div 4 % 4 + 1 AS f",
        "id % 4 + 1 AS m",
    )
    segmented_df = segments.with_segment(
        scores_df.selectExpr("*", "r + f + m AS rfm_sum")
    )
    assert segments.segment_counts(
        segments.retune_segments(segmented_df)
    ).collect() == [
        ("Loyal", 23, 20, 13),
        ("Hibernating / Lost", 20, 16, 6),
        ("Potential Loyalist", 14, 16, 4),
        ("New / Promising", 6, 4, 2),
        ("Champions", 1, 8, 0),
    ]


def test_recency_counts_calendar_days(spark):
    timestamps = ["2025-01-01 23:59:00", "2025-01-02 00:01:00"]
    df = make_transactions_df(spark, customer=["Ada", "Bo"], timestamp=timestamps)
    assert column(rfm.rfm_values(df), "recency_days", "customer") == [1, 0]
    as_of_df = rfm.rfm_values(df, as_of=date(2025, 1, 11))
    assert column(as_of_df, "recency_days", "customer") == [10, 9]


def test_custom_segment_rules_and_default_marketing_action(spark):
    scores_df = spark.sql("""
        SELECT *, 0 AS recency_days, 1 AS frequency, 1.0 AS monetary, r + f + m AS rfm_sum
        FROM VALUES ('a', 1, 4, 4), ('b', 4, 4, 4), ('c', 1, 1, 1) AS t(customer, r, f, m)
        """)
    rules = segments.SegmentRules(
        [("r <= 2 AND fm >= 3", "At Risk"), ("fm >= 3", "Loyal")]
    )
    actions_df = segments.marketing_actions(segments.with_segment(scores_df, rules))
    assert [
        (row.customer, row.segment, row.marketing_action)
        for row in actions_df.collect()
    ] == [
        ("b", "Loyal", "Loyalty rewards and cross-sell offers"),
        ("a", "At Risk", "General marketing campaign"),
        ("c", "Needs Attention", "General marketing campaign"),
    ]


def test_values_equal_to_threshold_are_not_flagged(spark):
    df = make_transactions_df(
        spark, customer=["a", "b", "c"], unit_price=[0.1] * 3, quantity=[2, 3, 4]
    )
    features_df = features.transaction_features(df)
    assert (
        column(features_df, "is_high_value")
        == column(features_df, "high_quantity")
        == [0, 0, 1]
    )
    customer_types = column(
        customers.customer_value_class(df), "customer_type", "customer"
    )
    assert customer_types == ["Regular", "Regular", "High Value"]


def test_high_value_flag_uses_unrounded_negative_mean(spark):
    df = make_transactions_df(spark, unit_price=[-0.01, -0.02])
    assert column(features.with_high_value_flag(df), "is_high_value") == [1, 0]


def test_zscore_of_exactly_two_is_not_an_anomaly(spark):
    df = make_transactions_df(spark, unit_price=[0.1, 1.3] + [0.7] * 7).repartition(3)
    scored_df = anomalies.with_zscores(df)
    assert column(scored_df, "z")[:2] == [-2.0, 2.0]
    assert column(
        anomalies.threshold_sweep(scored_df), "anomaly_count", "threshold"
    ) == [2, 0, 0, 0]


def test_zscore_is_null_for_constant_and_single_row_groups(spark):
    df = make_transactions_df(
        spark, category=["a"] * 49 + ["b"], unit_price=[0.1] * 50
    ).repartition(7)
    columns = ("category", "z", "is_anomaly", "category_stddev", "category_anomaly")
    assert set(anomalies.detect(df).report.select(*columns).collect()) == {
        ("a", None, None, 0.0, None),
        ("b", None, None, None, None),
    }


def test_revenue_per_unit_is_null_for_zero_quantity(spark):
    df = make_transactions_df(spark, unit_price=[99.0, 0.01, 0.02], quantity=[0, 5, 1])
    assert column(pricing.revenue_per_unit(df), "revenue_per_unit") == [
        None,
        0.01,
        0.02,
    ]
    assert pricing.avg_unit_revenue(df).first().avg_revenue_per_unit == 0.02


def test_empty_comparison_group_average_defaults_to_zero(spark):
    df = make_transactions_df(spark, payment_method=["cash", "Credit_Card"])
    assert comparisons.payment_gap(df).first() == (
        0.0,
        None,
        0,
        10.0,
        10.0,
        1,
        -10.0,
        "cash",
    )
    assert comparisons.weekend_gap(df).first()[:4] == (0.0, None, 0, None)


def test_health_scores_go_negative_beyond_five_regions(spark):
    regions = [f"R{size}" for size in range(1, 7) for _ in range(size)]
    df = make_transactions_df(
        spark, region=regions, customer=[str(i) for i in range(len(regions))]
    )
    result = health.region_health(df).collect()
    assert [row.region_health_score for row in result] == [12, 9, 6, 3, 0, -3]
    assert [row.health_status for row in result[:3]] == [
        "Strong",
        "Moderate",
        "Needs Attention",
    ]


def test_summaries_sort_by_revenue_descending_nulls_last(spark):
    df = make_transactions_df(
        spark, category=["a", "b", "c", "d"], unit_price=[2.0, None, 3.0, -1.0]
    )
    assert [row.id for row in summaries.drill_down(df).collect()] == [3, 1, 4, 2]
    assert [
        row.category for row in summaries.revenue_by_category(df).collect()
    ] == list("cadb")

"""Compare queries that have no SQL equivalent against brute-force Python implementations."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from operator import itemgetter
from statistics import fmean, mean, stdev, variance

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    column,
    query_duckdb,
    collect_records,
    make_transactions_df,
)
from tillwise.operators import baskets, clipping, inference, pivots, sampling
from tillwise.plans import base, customers, revenue, segments
from tillwise.plans.catalog import load_reference_sql


@pytest.fixture(scope="module", params=["typical_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ledger(data_dir):
    return query_duckdb(load_reference_sql("shared/transactions"), data_dir)


@pytest.fixture(scope="module")
def tx(spark, data_dir):
    return base.read_enriched_transactions(spark, data_dir)


def group_values(rows, key_columns, value_column):
    """Group the non-null values of `value_column` by the space-separated `key_columns`."""
    groups = defaultdict(list)
    get_key = itemgetter(*key_columns.split())
    for row in rows:
        if row[value_column] is not None:
            groups[get_key(row)].append(row[value_column])
    return groups


def expected_clipped_stats(category, amounts):
    values, rounds = [Fraction(cents) for cents in amounts], 0
    while len(values) > 1:
        centre, max_squared_deviation = mean(values), 9 * variance(values)
        inliers = [
            cents for cents in values if (cents - centre) ** 2 <= max_squared_deviation
        ]
        if len(inliers) == len(values):
            break
        values, rounds = inliers, rounds + 1
    return {
        "category": category,
        "rounds": rounds,
        "kept_count": len(values),
        "dropped_count": len(amounts) - len(values),
        "clipped_mean": float(mean(values)) / 100,
        "clipped_stddev": stdev(values) / 100 if len(values) > 1 else None,
    }


def test_sigma_clipping(tx, ledger):
    expected = [
        expected_clipped_stats(*group)
        for group in group_values(ledger, "category", "cents").items()
    ]
    assert_same_rows(collect_records(clipping.sigma_clipped_baselines(tx)), expected)


def test_sigma_clipping_over_multiple_passes(spark):
    cents = [*range(-20, 21), 44, -45, 300, -5_000, 90_000]
    tx = make_transactions_df(spark, unit_price=[amount / 100 for amount in cents])
    actual = collect_records(clipping.sigma_clipped_baselines(tx, edge_cents=3))
    assert actual[0]["rounds"] >= 3
    assert_same_rows(actual, [expected_clipped_stats("Books", cents)])


def test_frequent_category_sets(tx, ledger):
    categories_by_customer = group_values(ledger, "customer", "category")
    customer_baskets = [
        set(categories)
        for name, categories in categories_by_customer.items()
        if name is not None
    ]
    counts = Counter(
        subset
        for categories in customer_baskets
        for size in range(1, len(categories) + 1)
        for subset in combinations(sorted(categories), size)
    )
    expected = [
        {
            "categories": list(s),
            "set_size": len(s),
            "customers": n,
            "support": n / len(customer_baskets),
        }
        for s, n in counts.items()
        if 20 * n >= len(customer_baskets)
    ]
    assert_same_rows(collect_records(baskets.frequent_category_sets(tx)), expected)


def test_minimum_support_threshold_is_inclusive(spark):
    names = [str(number) for number in range(60)]
    tx = make_transactions_df(
        spark, customer=names, category=["a"] * 55 + ["b"] * 3 + ["c"] * 2
    )
    assert column(baskets.frequent_category_sets(tx), "categories", "categories") == [
        ["a"],
        ["b"],
    ]


def test_regression_matches_least_squares_with_dummy_variables(tx, ledger):
    rows = [row for row in ledger if row["revenue"] is not None]
    actual = collect_records(inference.revenue_regression(tx))
    if not rows:
        assert [(row["coefficient"], row["flagged_rows"]) for row in actual] == [
            (None, 0)
        ] * 3
        return
    categories = list({row["category"] for row in rows})
    design_matrix = np.array(
        [
            [
                bool(row["event_time"] and row["event_time"].weekday() >= 5),
                row["payment_method"] == "credit_card",
                (row["quantity"] or 0) > 3,
                *[row["category"] == category for category in categories],
            ]
            for row in rows
        ],
        dtype=float,
    )
    expected_coefficients = np.linalg.lstsq(
        design_matrix, [row["revenue"] for row in rows]
    )[0]
    assert [row["coefficient"] for row in actual] == pytest.approx(
        expected_coefficients[:3], rel=1e-9
    )
    assert [row["flagged_rows"] for row in actual] == list(
        design_matrix[:, :3].sum(axis=0)
    )


def test_regression_returns_null_coefficients_for_collinear_terms(spark):
    saturday = "2025-01-04 10:00:00"
    monday = "2025-01-06 10:00:00"
    tx = make_transactions_df(
        spark,
        timestamp=[saturday, monday, monday] * 7,
        payment_method=["cash", "credit_card", "credit_card"] * 7,
        quantity=list(range(21)),
    )
    assert [row.coefficient for row in inference.revenue_regression(tx).collect()] == [
        None
    ] * 3


def test_dynamic_pivot(tx, ledger):
    categories = sorted(
        {row["category"] for row in ledger}, key=lambda c: (c is not None, c)
    )
    cells = group_values(ledger, "region category", "cents")
    pivot_df = pivots.revenue_pivot(tx)
    assert len({name.lower() for name in pivot_df.columns}) == 1 + len(categories)
    assert {row[0]: list(row[1:]) for row in pivot_df.collect()} == {
        region: [
            sum(cells[region, c]) / 100 if cells[region, c] else None
            for c in categories
        ]
        for region in {row["region"] for row in ledger}
    }


def test_percentile_estimates_are_within_error_bound(spark, data_dir, ledger):
    amounts = group_values(ledger, "category", "revenue")
    estimates = collect_records(revenue.approx_revenue_percentiles(spark, data_dir))
    assert len(estimates) == 5 * len(amounts)
    for row in estimates:
        values = np.array(amounts[row["category"]])
        n = row["value_count"]
        assert n == len(values) and row["revenue_at"] in values
        assert (values < row["revenue_at"]).sum() <= (row["fraction"] + 0.001) * n + 1
        assert (values <= row["revenue_at"]).sum() >= (row["fraction"] - 0.001) * n - 1


def test_distinct_customer_estimates_are_within_error_bound(spark, data_dir, ledger):
    customers_by_group = defaultdict(set, {("all", None, None): set()})
    for row in ledger:
        if row["customer"] is not None:
            region, month = row["region"], row["month"]
            keys_by_grain = {"region_month": (region, month), "region": (region, None)}
            for grain, key in (
                keys_by_grain | {"month": (None, month), "all": (None, None)}
            ).items():
                customers_by_group[grain, *key].add(row["customer"])
    result_rows = customers.approx_unique_customers(spark, data_dir).collect()
    estimates = {row[:3]: row.unique_customers for row in result_rows}
    assert estimates == pytest.approx(
        {key: len(names) for key, names in customers_by_group.items()}, rel=0.05
    )


def test_frequent_customers(spark, data_dir, ledger):
    counts = Counter(row["customer"] for row in ledger if row["customer"] is not None)
    expected = {name: n for name, n in counts.items() if 1000 * n > counts.total()}
    assert (
        dict(customers.approx_frequent_customers(spark, data_dir).collect()) == expected
    )


def test_approximate_rfm_scores_are_monotonic_quartiles(spark, data_dir):
    rows = collect_records(segments.approx_rfm_scores(spark, data_dir))
    for measure, score in (
        ("recency_days", "r"),
        ("frequency", "f"),
        ("monetary", "m"),
    ):
        values = np.array([row[measure] for row in rows])
        quartiles = np.array(
            [5 - row[score] if score == "r" else row[score] for row in rows]
        )
        for quartile in (1, 2, 3) if rows else ():
            cutoff = values[quartiles <= quartile].max()
            assert ((values <= cutoff) == (quartiles <= quartile)).all()
            assert (values < cutoff).sum() <= (quartile / 4 + 0.01) * len(rows) + 1
            assert (values <= cutoff).sum() >= (quartile / 4 - 0.01) * len(rows) - 1


def test_stratified_sample_is_complete_weighted_and_unbiased(tx, ledger):
    strata = {
        key: sorted(ids)
        for key, ids in group_values(ledger, "region category", "id").items()
    }
    sample = collect_records(sampling.stratified_sample(tx))
    sampled_ids = group_values(sample, "region category", "id")
    assert {key: len(set(ids)) for key, ids in sampled_ids.items()} == {
        key: min(len(ids), 50) for key, ids in strata.items()
    }
    assert sum(row["weight"] for row in sample) == pytest.approx(len(ledger))
    relative_ranks = [
        (ids.index(id) + 0.5) / len(ids)
        for key, ids in strata.items()
        for id in sampled_ids[key]
    ]
    assert fmean(relative_ranks or [0.5]) == pytest.approx(0.5, abs=0.03)


def test_stratified_sample_is_unaffected_by_row_order_or_insufficient_oversampling(
    spark, awkward_dir
):
    tx = base.read_enriched_transactions(spark, awkward_dir)
    resampled_df = sampling.stratified_sample(
        tx.repartition(5, "customer"), size=3, oversampling=0.5
    )
    assert_same_rows(
        collect_records(resampled_df),
        collect_records(sampling.stratified_sample(tx, size=3)),
    )

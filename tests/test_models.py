"""Evaluate models on holdout data, using independently computed metrics."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import column, query_duckdb, make_transactions_df, write_table
from tillwise import schemas
from tillwise.jobs.publishing import read_report
from tillwise.models.clusters import cluster_customers
from tillwise.plans import predictions
from tillwise.plans.catalog import load_reference_sql

# Model name -> (key columns, prediction column).
MODELS = {
    "rfm_customer_clusters": (["customer"], "cluster"),
    "churn_prediction": (["customer"], "churn_probability"),
    "customer_spend_prediction": (["customer"], "predicted_spending"),
    "high_value_prediction": (["id"], "probability"),
    "reviewed_anomaly_classifier": (["id"], "fault_probability"),
    "multivariate_anomaly_scores": (["id"], "anomaly_score"),
    "daily_revenue_forecast": (["region", "sale_date"], "forecast_revenue"),
    "category_recommendations": (["customer", "place"], "category"),
}


def run_models(spark, model_names, data_dir, output_dir=None):
    def run_model(name):
        result_df = getattr(predictions, name)(spark, data_dir, output_dir)
        return result_df.orderBy(*MODELS[name][0]).toArrow().to_pandas()

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(model_names, pool.map(run_model, model_names)))


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def typical(spark, typical_dir, output_dir):
    return run_models(spark, MODELS, typical_dir, output_dir)


@pytest.fixture(scope="module")
def all_models_on(spark):
    return cache(lambda data_dir: run_models(spark, MODELS, data_dir))


@pytest.fixture(scope="module")
def ledger(typical_dir):
    transactions = pd.DataFrame(
        query_duckdb(load_reference_sql("shared/transactions"), typical_dir)
    )
    dates = transactions.event_time.dt.normalize()
    return transactions.assign(age=(dates.max() - dates).dt.days)


def auc(scores, labels):
    positive_count = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - positive_count * (positive_count + 1) / 2
    )
    return u_statistic / positive_count / (len(labels) - positive_count)


@pytest.fixture(scope="module")
def reported(spark, typical, output_dir):
    """Return a function that reads a model's stored metrics report as a list of tuples."""
    return lambda name: [
        tuple(row) for row in read_report(spark, output_dir, name).collect()
    ]


def expected_ranking_metrics(scores, labels):
    """Return approximate metrics, since reported scores are binned to four decimal places."""
    return pytest.approx(
        (len(labels), labels.mean(), scores.mean(), auc(scores, labels)), abs=1e-3
    )


def test_churn_prediction_quality(spark, typical, ledger, output_dir):
    result = typical["churn_prediction"]
    assert set(result.customer) == set(ledger[ledger.age >= 90].customer.dropna())
    assert (
        result.churned == ~result.customer.isin(ledger[ledger.age < 90].customer)
    ).all()
    auc_score = auc(result.churn_probability, result.churned)
    assert auc_score >= 0.88
    assert result.churn_probability.mean() == pytest.approx(
        result.churned.mean(), abs=0.05
    )
    reported_metrics = read_report(spark, output_dir, "churn_quality").first()
    assert reported_metrics.auc == pytest.approx(auc_score, abs=1e-3)


def test_spending_prediction_quality(typical, ledger, reported):
    result = typical["customer_spend_prediction"].set_index("customer")
    actual = ledger[ledger.age < 90].groupby("customer").revenue.sum()
    assert np.allclose(
        result.actual_spending, actual.reindex(result.index, fill_value=0)
    )
    inliers = result.drop(ledger.customer.value_counts().idxmax())
    inlier_mse = ((inliers.predicted_spending - inliers.actual_spending) ** 2).mean()
    assert inlier_mse <= 0.7 * inliers.actual_spending.var(ddof=0)
    assert result.predicted_spending.min() >= 0
    errors = result.predicted_spending - result.actual_spending
    mse = (errors**2).mean()
    relative_mse = mse / result.actual_spending.var(ddof=0)
    expected_metrics = (len(result), errors.abs().mean(), mse**0.5, relative_mse)
    assert reported("spending_quality") == [pytest.approx(expected_metrics)]


def test_high_value_prediction_quality(typical, ledger, reported):
    result = typical["high_value_prediction"]
    holdout = ledger[ledger.age < 90].sort_values("id")
    assert list(result.id) == list(holdout.id)
    train_mean = ledger[ledger.age >= 90].revenue.mean()
    assert list(result.is_high_value) == list(holdout.revenue > train_mean)
    assert auc(result.probability, result.is_high_value) >= 0.93
    expected_metrics = expected_ranking_metrics(
        result.probability, result.is_high_value
    )
    assert reported("high_value_quality") == [expected_metrics]


def test_fault_classifier_holds_out_last_90_days(typical, ledger, reported):
    result = typical["reviewed_anomaly_classifier"]
    assert list(result.held_out) == list(ledger.sort_values("id").age < 90)
    labeled = result[result.held_out].dropna()
    assert reported("fault_quality") == [
        expected_ranking_metrics(labeled.fault_probability, labeled.verdict)
    ]


def test_fault_classifier_holdout_auc(spark, data_root):
    """The labels are noisy, so a reliable AUC estimate needs about 1,000 of them."""
    name = "reviewed_anomaly_classifier"
    result = run_models(spark, [name], str(data_root / "sf0.1"))[name]
    labeled = result[result.held_out].dropna()
    assert len(labeled) >= 1000
    assert auc(labeled.fault_probability, labeled.verdict) >= 0.82


def test_unsupervised_anomaly_score_quality(typical, ledger, typical_dir, reported):
    result = typical["multivariate_anomaly_scores"]
    labeled = result.dropna()
    verdicts = query_duckdb(load_reference_sql("shared/verdicts"), typical_dir)
    ledger_ids = set(ledger.id)
    expected_labels = {
        row["id"]: row["verdict"] for row in verdicts if row["id"] in ledger_ids
    }
    assert dict(zip(labeled.id, labeled.verdict)) == expected_labels
    assert auc(labeled.anomaly_score, labeled.verdict) >= 0.85
    expected_metrics = expected_ranking_metrics(labeled.anomaly_score, labeled.verdict)
    assert reported("anomaly_score_quality") == [expected_metrics]
    duplicate_groups = result.merge(ledger, on="id").groupby(
        list(schemas.PURCHASE_COLUMNS), dropna=False
    )
    assert duplicate_groups.anomaly_score.nunique().max() == 1


def test_forecast_beats_seasonal_naive_baseline(typical, ledger, reported):
    result = typical["daily_revenue_forecast"]
    daily_revenue = Counter()
    for row in ledger.dropna(subset=["event_time", "revenue"]).itertuples():
        daily_revenue[row.region, row.event_time.date()] += row.revenue
    start = result.sale_date.min()
    keys = list(zip(result.region, result.sale_date))
    naive = [
        daily_revenue[region, start + timedelta((day - start).days % 7 - 7)]
        for region, day in keys
    ]
    assert len(result) == 28 * ledger.region.nunique(dropna=False)
    assert np.allclose(result.actual_revenue, [daily_revenue[key] for key in keys])
    model_error = (result.forecast_revenue - result.actual_revenue).abs().sum()
    naive_error = (result.actual_revenue - naive).abs().sum()
    assert model_error <= 0.9 * naive_error
    expected_metrics = (
        len(result),
        model_error / len(result),
        model_error / naive_error,
    )
    assert reported("forecast_quality") == [pytest.approx(expected_metrics)]


def test_recommendations_beat_popularity_baseline(typical, ledger, reported):
    result = typical["category_recommendations"]
    interactions = ledger.dropna(subset=["customer", "category"])
    train = interactions[interactions.age >= 90]
    holdout = interactions[interactions.age < 90]
    purchased = set(zip(holdout.customer, holdout.category))
    top_categories = train.groupby("category").customer.nunique().nlargest(3).index
    recommended = set(zip(result.customer, result.category))
    assert len(recommended) == 3 * train.customer.nunique()
    baseline = {
        (customer, category)
        for customer in set(train.customer)
        for category in top_categories
    }
    hits = len(recommended & purchased)
    baseline_hits = len(baseline & purchased)
    assert hits >= 1.2 * baseline_hits
    assert reported("recommendation_quality") == [
        (hits, baseline_hits, hits / baseline_hits)
    ]


def test_clusters_have_low_inertia(typical, reported):
    result = typical["rfm_customer_clusters"]
    points = np.log1p(result[["recency_days", "frequency", "monetary"]].clip(lower=0))
    points = (points - points.mean()) / points.std()
    centroids = points.groupby(result.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.cluster).mean() >= 0.97
    assert (
        squared_distances[result.index, result.cluster].sum()
        <= 0.32 * (points.values**2).sum()
    )
    log_features = np.log1p(
        result[["recency_days", "frequency", "monetary"]].clip(lower=0)
    )
    by_cluster = log_features.groupby(result.cluster)
    expected_profiles = np.column_stack(
        [centroids.index, by_cluster.size(), np.expm1(by_cluster.mean())]
    )
    assert np.allclose(sorted(reported("cluster_profiles")), expected_profiles)


@pytest.mark.parametrize(
    "prices, expected",
    [([5.0], [0]), ([5.0, 5.0], [0, 0]), ([5.0, 90.0, 5.0], [1, 0, 1])],
)
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, prices, expected
):
    tx = make_transactions_df(
        spark, customer=list("abc")[: len(prices)], unit_price=prices
    )
    assert column(cluster_customers(tx), "cluster", "customer") == expected


def assert_same_predictions(actual, expected):
    for name, result in actual.items():
        key_cols, prediction_col = MODELS[name]
        columns = [*key_cols, prediction_col]
        pd.testing.assert_frame_equal(result[columns], expected[name][columns])


def test_holdout_purchases_do_not_leak_into_predictions(
    spark, typical, typical_dir, ledger, tmp_path
):
    holdout_ids = set(ledger[ledger.age < 28].id)
    rows = pq.read_table(f"{typical_dir}/retail_transactions.parquet").to_pylist()
    overrides = {"unit_price": 777.0, "customer": rows[0]["customer"]}
    rows = [row | overrides if row["id"] in holdout_ids else row for row in rows]
    write_table(tmp_path, "retail_transactions", rows, schemas.LEDGER_SCHEMA)
    predictive_suffixes = ("prediction", "forecast", "recommendations")
    model_names = [name for name in MODELS if name.endswith(predictive_suffixes)]
    assert_same_predictions(run_models(spark, model_names, str(tmp_path)), typical)


def test_holdout_labels_do_not_leak_into_scores(
    spark, typical, typical_dir, ledger, tmp_path
):
    holdout_ids = set(ledger[ledger.age < 90].id)
    reviews = pq.read_table(f"{typical_dir}/anomaly_reviews.parquet").to_pylist()
    reviews = [
        row | {"is_faulty": 1} if row["id"] in holdout_ids else row for row in reviews
    ]
    write_table(tmp_path, "anomaly_reviews", reviews, schemas.REVIEWS_SCHEMA)
    ledger_file = "retail_transactions.parquet"
    (tmp_path / ledger_file).symlink_to(f"{typical_dir}/{ledger_file}")
    model_names = [name for name in MODELS if "anomaly" in name]
    assert_same_predictions(run_models(spark, model_names, str(tmp_path)), typical)


@pytest.mark.parametrize("name", MODELS)
def test_edge_case_data_yields_one_finite_prediction_per_key(
    all_models_on, awkward_dir, name
):
    result, (key_cols, prediction_col) = all_models_on(awkward_dir)[name], MODELS[name]
    assert len(result) and not result.duplicated(key_cols).any()
    assert (
        result[prediction_col].notna().all()
        and not result[prediction_col].isin([np.inf, -np.inf]).any()
    )


@pytest.mark.parametrize("name", MODELS)
def test_empty_ledger_yields_no_predictions(all_models_on, empty_dir, name):
    assert all_models_on(empty_dir)[name].empty

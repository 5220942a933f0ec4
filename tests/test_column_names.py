"""Tests that operators accept caller-supplied column names containing special characters."""

import pytest

from tests.support import make_transactions_df
from tillwise import settings
from tillwise.operators import (
    anomalies,
    clipping,
    distributions,
    pivots,
    rankings,
    rfm,
    sketches,
    summaries,
)

OPERATORS = {
    "rank": rankings.rank_in_group,
    "running": rankings.running_revenue,
    "top": rankings.top_k_per_group,
    "zscores": anomalies.group_zscores,
    "pivot": pivots.revenue_pivot,
    "deciles": distributions.revenue_deciles,
    "robust": distributions.robust_anomalies,
    "clipped": clipping.sigma_clipped_baselines,
    "percentiles": sketches.revenue_percentiles,
    "scores": rfm.grouped_rfm_scores,
    "statistics": lambda df, col_name: summaries.summary_stats(df, [col_name]),
}


@pytest.fixture(scope="module")
def tx(spark):
    df = make_transactions_df(spark, unit_price=[1.0, 2.0, 4.0, 8.0, 8.0])
    return df.selectExpr("*", "id % 2 AS store")


@pytest.mark.parametrize("operator", OPERATORS)
def test_supports_column_name_with_space_dot_and_backtick(tx, configure, operator):
    transform = OPERATORS[operator]
    col_name = "store no.`1"
    baseline_df = transform(tx, "store")
    configure(settings.BROADCAST_MAX_ROWS.key, 0)
    renamed_df = transform(tx.withColumnRenamed("store", col_name), col_name)
    assert renamed_df.columns == [
        column.replace("store", col_name) for column in baseline_df.columns
    ]
    assert sorted(renamed_df.collect()) == sorted(baseline_df.collect())

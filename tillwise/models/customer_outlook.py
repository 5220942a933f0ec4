"""Predict customer churn and spending.

Both models are trained on a customer snapshot taken one horizon before the holdout, labelled with
the following horizon's outcomes, and then score the snapshot at the start of the holdout. Activity
is measured in *visits* (distinct purchase dates), which keeps a shared point-of-sale account from
dominating the fit.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, least, lit

from tillwise.functions.money import money
from tillwise.models.common import HOLDOUT_DAYS, age_in_days, fit_glm, evaluate_ranking
from tillwise.operators.enrichment import drop_null_rows
from tillwise.operators.tallies import aggregate_transactions
from tillwise.scaling.joins import with_summary_columns
from tillwise.scratch import materialize

_LOOKBACK_DAYS = (30, 90, 270)

_FEATURES = (
    "ln(recency)",
    "ln(tenure)",
    "ln(visits)",
    "visits = 1",
    "log1p(recency * visits / tenure)",
    *(f"log1p(visits_{days})" for days in _LOOKBACK_DAYS),
)

# Prior weight, in visits, for smoothing a customer's spend per visit towards the overall mean.
_PRIOR_VISITS = 5


def predict_churn(tx: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return each customer's probability of no purchase in the last ``days``, with the label."""
    training, holdout = _build_customer_snapshots(tx, days)
    churned = "int(next_visits = 0)"
    return holdout.select(
        "customer",
        fit_glm(training, _FEATURES, churned).alias("churn_probability"),
        expr(churned).alias("churned"),
    )


def churn_quality(predictions: DataFrame) -> DataFrame:
    """Compute ranking and calibration metrics for churn probabilities against actual churn."""
    return evaluate_ranking(predictions, "churn_probability", "churned")


def predict_spending(tx: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return each customer's predicted and actual spending in the last ``days``.

    The prediction is the expected number of visits times the customer's smoothed spend per visit.
    """
    training, holdout = _build_customer_snapshots(tx, days)
    expected_visits = fit_glm(
        training, _FEATURES, "next_visits", "poisson", without_examples=1.0
    )
    overall_mean = holdout.agg(expr("avg(cents / visits) AS typical_cents"))
    cents_per_visit = expr(
        f"greatest(cents + {_PRIOR_VISITS} * typical_cents, 0) / (visits + {_PRIOR_VISITS})"
    )
    return with_summary_columns(holdout, overall_mean).select(
        "customer",
        money(least(expected_visits, lit(days)) * cents_per_visit).alias(
            "predicted_spending"
        ),
        money("next_cents").alias("actual_spending"),
    )


def spending_quality(predictions: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and the squared error relative to always predicting the actual mean."""
    error = "(predicted_spending - actual_spending)"
    return predictions.selectExpr(
        "count(*) AS customers",
        f"avg(abs({error})) AS mean_absolute_error",
        f"sqrt(avg(pow({error}, 2))) AS root_mean_squared_error",
        f"try_divide(avg(pow({error}, 2)), var_pop(actual_spending)) AS relative_squared_error",
    )


def _build_customer_snapshots(tx: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Return customer features as of two horizons and one horizon ago, with next-horizon labels."""
    visits = aggregate_transactions(
        drop_null_rows(tx, "customer", "event_time"),
        "customer",
        age_in_days(tx).alias("age"),
    )
    visits_by_cutoff = (
        visits.withColumn("cutoff", explode(lit([2 * days, days])))
        .withColumn("ago", expr("age - cutoff + 1"))
        .filter(col("ago") > -days)
    )
    history_aggs = {
        "recency": "min(ago)",
        "tenure": "max(ago)",
        "visits": "count(*)",
        "cents": "sum(coalesce(cents, 0))",
        **{
            f"visits_{decay_days}": f"sum(exp(-ago / {decay_days}))"
            for decay_days in _LOOKBACK_DAYS
        },
    }
    snapshots = materialize(
        visits_by_cutoff.groupBy("cutoff", "customer")
        .agg(
            *[
                expr(f"{sql} FILTER (WHERE ago > 0) AS {name}")
                for name, sql in history_aggs.items()
            ],
            expr("count_if(ago <= 0) AS next_visits"),
            expr("coalesce(sum(cents) FILTER (WHERE ago <= 0), 0) AS next_cents"),
        )
        .filter("visits > 0")
    )
    return snapshots.filter(col("cutoff") > days), snapshots.filter(
        col("cutoff") == days
    )

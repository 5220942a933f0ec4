"""Predict whether a purchase is high-value without using its price as a feature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillwise.functions.labels import to_flag
from tillwise.functions.money import floored_mean
from tillwise.functions.times import to_calendar_date
from tillwise.models.common import HOLDOUT_DAYS, age_in_days, fit_glm, evaluate_ranking
from tillwise.operators.enrichment import drop_null_rows
from tillwise.operators.features import with_high_quantity_flag, with_time_features
from tillwise.operators.tallies import aggregate_transactions
from tillwise.scaling.joins import join_lookup, with_summary_columns
from tillwise.scratch import materialize

_INPUT_COLUMNS = ("category", "quantity", "high_quantity", "is_weekend", "hour")

_CATEGORY_ODDS = "coalesce(category_odds, overall_odds, 0)"
_LOG_QUANTITY = "ln(greatest(quantity, 1))"
_FEATURES = (
    _CATEGORY_ODDS,
    _LOG_QUANTITY,
    f"{_CATEGORY_ODDS} * {_LOG_QUANTITY}",
    "coalesce(quantity, 0) <= 0",
    "high_quantity",
    "is_weekend",
    "hour < 6",
)


def predict_high_value(tx: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Predict the probability that each purchase in the last ``days`` exceeds the training mean.

    The features have low cardinality, so the model is fitted on grouped rows weighted by count.
    Categories are target-encoded as log-odds, with the overall log-odds for unseen categories.
    """
    daily = materialize(
        aggregate_transactions(tx, to_calendar_date().alias("event_time"))
    )
    is_training = age_in_days(daily) >= days
    mean_cents = daily.filter(is_training).agg(
        floored_mean(F.sum("cents"), F.sum("priced_count"))
    )
    with_features = with_high_quantity_flag(
        with_time_features(drop_null_rows(tx, "event_time"))
    )
    labelled = with_features.withColumn(
        "is_high_value", to_flag(col("revenue_cents") > mean_cents.scalar())
    )
    training_counts = materialize(
        labelled.filter(is_training).groupBy(*_INPUT_COLUMNS, "is_high_value").count()
    )

    log_odds = "ln((sum(count * is_high_value) + 0.5D) / (sum(count * (1 - is_high_value)) + 0.5D))"

    def with_log_odds(df: DataFrame) -> DataFrame:
        by_category = training_counts.groupBy("category").agg(
            expr(f"{log_odds} AS category_odds")
        )
        joined = join_lookup(df, by_category, ["category"], spread_by=_INPUT_COLUMNS)
        return with_summary_columns(
            joined, training_counts.agg(expr(f"{log_odds} AS overall_odds"))
        )

    probability = fit_glm(
        with_log_odds(training_counts), _FEATURES, "is_high_value", weight="count"
    )
    holdout = with_log_odds(labelled.filter(~is_training))
    return holdout.select("id", probability.alias("probability"), "is_high_value")


def high_value_quality(predictions: DataFrame) -> DataFrame:
    """Compute ranking metrics for the probabilities against the actual high-value labels."""
    return evaluate_ranking(predictions, "probability", "is_high_value")

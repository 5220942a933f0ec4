"""Detect faulty transactions, such as data entry errors and card misuse, with or without labels.

The baseline distributions come from the ledger itself: price and quantity per category, and hour
of day per payment method. A transaction's *surprisal* on each dimension is the log ratio of the
most frequent bin's count to the count of its own bin.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, log

from tillwise.models.common import HOLDOUT_DAYS, age_in_days, fit_glm, evaluate_ranking
from tillwise.operators.anomalies import latest_verdicts
from tillwise.scaling.joins import join_lookup
from tillwise.scratch import materialize

# Maps each dimension to its conditioning column and bin expression. Amounts are binned by powers
# of two to keep cardinality low. Missing or invalid values get a null bin.
_SURPRISAL_DIMENSIONS = {
    "price": ("category", "try_cast(floor(log2(nanvl(unit_price, NULL))) AS int)"),
    "quantity": ("category", "int(floor(log2(abs(double(quantity)))))"),
    "hour": ("payment_method", "hour(event_time)"),
}

_FEATURES = (
    *(f"{dimension}_surprise" for dimension in _SURPRISAL_DIMENSIONS),
    *(f"greatest({dimension}_surprise - 4, 0)" for dimension in ("price", "quantity")),
    "coalesce(hour_bin < 5, false)",
    "coalesce(hour_bin < 5 AND payment_method = 'credit_card', false)",
    "coalesce(log1p(abs(revenue)), 0)",
)


def with_surprisal_scores(df: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``price_surprise``, ``quantity_surprise`` and ``hour_surprise``, defaulting to 0."""
    bins = {
        f"{name}_bin": expr(sql) for name, (_, sql) in _SURPRISAL_DIMENSIONS.items()
    }
    group_cols = sorted({group_col for group_col, _ in _SURPRISAL_DIMENSIONS.values()})
    counts = materialize(baseline.withColumns(bins).groupBy(*group_cols, *bins).count())
    df = df.withColumns(bins)
    for name, (group_col, _) in _SURPRISAL_DIMENSIONS.items():
        bin_count = F.sum("count")
        surprisal = log(
            F.max(bin_count).over(Window.partitionBy(group_col)) / bin_count
        )
        surprisal_by_bin = (
            counts.filter(f"{name}_bin IS NOT NULL")
            .groupBy(group_col, f"{name}_bin")
            .agg(surprisal.alias(f"{name}_surprise"))
        )
        df = join_lookup(df, surprisal_by_bin, [group_col, f"{name}_bin"])
    return df.fillna(0.0, [f"{name}_surprise" for name in _SURPRISAL_DIMENSIONS])


def anomaly_scores(tx: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each transaction's unsupervised ``anomaly_score`` and latest audit verdict, if any.

    The score is the Euclidean norm of the surprisals, so one large value outweighs several small
    ones.
    """
    sum_of_squares = " + ".join(
        f"pow({dimension}_surprise, 2)" for dimension in _SURPRISAL_DIMENSIONS
    )
    scores = with_surprisal_scores(tx, tx).selectExpr(
        "id", f"sqrt({sum_of_squares}) AS anomaly_score"
    )
    return scores.join(latest_verdicts(reviews), "id", "left")


def anomaly_score_quality(scores: DataFrame) -> DataFrame:
    """Compute ranking metrics for the anomaly scores against the audit verdicts."""
    return evaluate_ranking(scores, "anomaly_score", "verdict")


def predict_faults(
    tx: DataFrame, reviews: DataFrame, days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Predict every row's ``fault_probability``, training on rows before the last ``days``."""
    held_out = coalesce(age_in_days(tx) < days, lit(False))
    with_verdicts = tx.join(latest_verdicts(reviews), "id", "left")
    with_features = with_surprisal_scores(with_verdicts, baseline=tx).withColumn(
        "held_out", held_out
    )
    training = with_features.filter("verdict IS NOT NULL AND NOT held_out")
    probability = fit_glm(training, _FEATURES, "verdict")
    return with_features.select(
        "id", "verdict", "held_out", probability.alias("fault_probability")
    )


def fault_quality(predictions: DataFrame) -> DataFrame:
    """Compute ranking metrics for the fault probabilities on the holdout set."""
    return evaluate_ranking(
        predictions.filter("held_out"), "fault_probability", "verdict"
    )

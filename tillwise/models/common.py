"""Shared helpers for holdout splits, generalised linear models and model evaluation."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, expr, lit

from tillwise.functions.stats import round_half_up
from tillwise.operators.rfm import latest_time_literal

HOLDOUT_DAYS = 90

_INVERSE_LINKS = {"binomial": "1 / (1 + exp(-({})))", "poisson": "exp({})"}


def age_in_days(tx: DataFrame) -> Column:
    """Return each row's age in days as of the latest event. An n-day holdout has ages below n."""
    return datediff(latest_time_literal(tx, "event_time"), "event_time")


def fit_glm(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    family: str = "binomial",
    weight: str = "1",
    without_examples: float = 0.5,
) -> Column:
    """Fit a logistic or Poisson regression, and return its prediction as a column expression.

    Features, label and weight are non-null SQL expressions. Iteratively reweighted least squares
    needs only a few passes, and scoring with a native expression benefits from code generation.
    """
    training = examples.select(
        array_to_vector(array(*[expr(f"double({sql})") for sql in features])).alias(
            "features"
        ),
        expr(f"double({label}) AS label"),
        expr(f"double({weight}) AS weight"),
    ).persist()
    try:
        min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return lit(without_examples if min_label is None else min_label)
        model = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=1e-4, maxIter=15, tol=1e-3
        ).fit(training)
    finally:
        training.unpersist()
    terms = [
        f"{float(c)!r}D * double({sql})" for c, sql in zip(model.coefficients, features)
    ]
    return expr(
        _INVERSE_LINKS[family].format(" + ".join([f"{model.intercept!r}D", *terms]))
    )


def evaluate_ranking(
    predictions: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    """Summarise labelled rows as ``rows``, ``positive_share``, ``mean_score`` and ``auc``.

    Scores are binned to four decimal places, so the score range bounds the size of the global sort.
    """
    bins = (
        predictions.filter(col(label_col).isNotNull())
        .groupBy(round_half_up(score_col, 4).alias("bin"))
        .agg(
            expr(f"sum({label_col}) AS positives"),
            expr(f"sum(1 - {label_col}) AS negatives"),
        )
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("bin")) - col("negatives") / 2
    )
    return bins.withColumn("beaten", negatives_below).selectExpr(
        "coalesce(sum(positives + negatives), 0) AS rows",
        "sum(positives) / sum(positives + negatives) AS positive_share",
        "sum(bin * (positives + negatives)) / sum(positives + negatives) AS mean_score",
        "try_divide(sum(positives * beaten), double(sum(positives)) * sum(negatives)) AS auc",
    )

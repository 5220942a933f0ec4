"""Recommend product categories for each customer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, count_if, desc, expr, try_divide

from tillwise.models.common import HOLDOUT_DAYS, age_in_days
from tillwise.operators.enrichment import drop_null_rows
from tillwise.scaling.joins import join_lookup, with_summary_columns
from tillwise.scratch import materialize

# Prior weight, in purchases, for smoothing a customer's counts towards overall popularity.
_PRIOR_PURCHASES = 5


def purchase_counts(tx: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Count purchases per customer and category: ``before`` the last ``days`` and ``held_out``."""
    is_training = age_in_days(tx) >= days
    return materialize(
        drop_null_rows(tx, "customer", "category", "event_time")
        .groupBy("customer", "category")
        .agg(
            count_if(is_training).alias("before"),
            count_if(~is_training).alias("held_out"),
        )
    )


def recommend_categories(counts: DataFrame, top_k: int = 3) -> DataFrame:
    """Return the ``top_k`` categories each customer is most likely to buy, from pre-holdout counts.

    A category's score is the customer's purchase count plus a popularity prior, so customers with
    sparse history fall back on overall popularity. Categories that a customer never bought are
    scored by the prior alone, so only the most popular ones need to be candidates.
    """
    training_counts = counts.filter("before > 0")
    priors = _compute_category_priors(training_counts)
    customer_candidates = (
        join_lookup(
            training_counts, priors, ["category"], "inner", spread_by=["customer"]
        )
        .groupBy("customer")
        .agg(expr("collect_list(struct(-before - prior AS rank, category)) AS own"))
    )
    popular_candidates = _top_categories(priors, top_k).agg(
        expr("collect_list(struct(-prior AS rank, category)) AS popular")
    )
    top_k_sql = (
        f"slice(array_distinct(sort_array(concat(own, popular)).category), 1, {top_k})"
    )
    return (
        with_summary_columns(customer_candidates, popular_candidates)
        .selectExpr("customer", f"posexplode({top_k_sql}) AS (index, category)")
        .selectExpr("customer", "index + 1 AS place", "category")
    )


def recommendation_quality(
    recommendations: DataFrame, counts: DataFrame, top_k: int = 3
) -> DataFrame:
    """Count recommendation hits in the holdout and compute the lift over a popularity baseline."""
    popular = _top_categories(
        _compute_category_priors(counts.filter("before > 0")), top_k
    )
    recommended = recommendations.groupBy("customer").agg(
        collect_list("category").alias("offered")
    )
    holdout = counts.filter("held_out > 0").join(recommended, "customer")
    return (
        with_summary_columns(
            holdout, popular.agg(collect_list("category").alias("popular"))
        )
        .selectExpr(
            "count_if(array_contains(offered, category)) AS hits",
            "count_if(array_contains(popular, category)) AS popular_hits",
        )
        .withColumn("lift", try_divide("hits", "popular_hits"))
    )


def _compute_category_priors(counts: DataFrame) -> DataFrame:
    buyer_counts = with_summary_columns(
        counts.groupBy("category").count(), counts.agg(count("*").alias("total"))
    )
    return buyer_counts.selectExpr(
        "category", f"{_PRIOR_PURCHASES} * count / total AS prior"
    )


def _top_categories(priors: DataFrame, top_k: int) -> DataFrame:
    return priors.orderBy(desc("prior"), "category").limit(top_k)

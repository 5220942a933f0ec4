"""Feature drift metrics, used to decide when models need retraining."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    datediff,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillwise.functions.money import finite_or_null
from tillwise.functions.names import quoted
from tillwise.operators.enrichment import drop_null_rows
from tillwise.operators.features import with_time_features
from tillwise.operators.rfm import latest_time_literal
from tillwise.scaling.slices import Ordering
from tillwise.scaling.windows import sliced_windows
from tillwise.scratch import materialize

NUMERIC_FEATURES = ("unit_price", "quantity", "revenue")
CATEGORICAL_FEATURES = ("region", "category", "payment_method", "hour", "dayofweek")


def feature_drift(
    tx: DataFrame,
    recent_days: int = 90,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Compute each feature's exact ``distance`` between the last ``recent_days`` and earlier data.

    Numeric features use the Kolmogorov-Smirnov statistic, ignoring null and non-finite values.
    Categorical features use total variation distance, treating null as a category. The distance
    ranges from 0 to 1 and is null if either period has no values. Value counts for all features
    are computed in a single pass.
    """
    is_recent = (
        datediff(latest_time_literal(tx, "event_time"), "event_time") < recent_days
    )
    feature_structs = [
        *[
            _feature_value_struct(name, number=finite_or_null(name))
            for name in numeric_cols
        ],
        *[
            _feature_value_struct(name, label=col(quoted(name)))
            for name in categorical_cols
        ],
    ]
    value_counts = materialize(
        with_time_features(drop_null_rows(tx, "event_time"))
        .withColumn("is_recent", is_recent)
        .select("is_recent", inline(array(*feature_structs)))
        .filter(col("number").isNotNull() | col("feature").isin(*categorical_cols))
        .groupBy("feature", "number", "label")
        .agg(
            expr("count_if(NOT is_recent) AS baseline"),
            expr("count_if(is_recent) AS recent"),
        )
    )
    all_features = tx.sparkSession.tvf.explode(
        lit([*numeric_cols, *categorical_cols])
    ).toDF("feature")
    sample_sizes = (
        all_features.unionByName(value_counts, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            *[
                zeroifnull(F.sum(period)).alias(f"{period}_count")
                for period in ("baseline", "recent")
            ]
        )
    )

    numeric_counts = value_counts.filter("number IS NOT NULL")
    (window,) = sliced_windows(
        numeric_counts,
        Ordering(["feature"], ["number"]),
        identity=["feature", "number"],
    )
    cumulative_counts = window.running_sums(
        numeric_counts, baseline="baseline", recent="recent"
    )
    abs_diff = F.abs(
        try_divide("baseline", "baseline_count") - try_divide("recent", "recent_count")
    )
    distance = when(col("feature").isin(*numeric_cols), F.max(abs_diff)).otherwise(
        F.sum(abs_diff) / 2
    )
    # sample_sizes has one row per feature, so it is safe to broadcast.
    return (
        cumulative_counts.unionByName(value_counts.filter("number IS NULL"))
        .unionByName(all_features, allowMissingColumns=True)
        .join(broadcast(sample_sizes), "feature")
        .groupBy(*sample_sizes.columns)
        .agg(when(distance > 1, 1.0).otherwise(distance).alias("distance"))
    )


def _feature_value_struct(
    feature: str, number: Column | None = None, label: Column | None = None
) -> Column:
    return struct(
        lit(feature).alias("feature"),
        lit(number).cast("double").alias("number"),
        lit(label).cast("string").alias("label"),
    )

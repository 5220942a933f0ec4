"""Z-score anomaly detection on revenue, computed globally or per category.

Flags and counts always use the unrounded score and a strict comparison. If the revenue is null or
the standard deviation is zero or undefined, the score is null and is never treated as an anomaly.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    first,
    grouping,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
)

from tillwise.functions.labels import label_by_sign
from tillwise.functions.money import money, divide_half_up
from tillwise.functions.names import quoted
from tillwise.functions.stats import (
    mean_from_moments,
    aggregate_moments,
    round_half_up,
    stddev_from_moments,
    z_score,
)
from tillwise.operators.rankings import top_n_rows
from tillwise.scaling.joins import join_lookup, with_summary_columns
from tillwise.scratch import materialize

THRESHOLD = 2.0
LOWERED_THRESHOLD = 1.5
SWEEP_THRESHOLDS = (1.5, 2.0, 2.5, 3.0)

_OUTPUT_COLUMNS = ("id", "transaction_id", "customer", "category", "revenue")


class AnomalyDetectionResult(NamedTuple):
    """The outputs of :func:`revenue_stats` and :func:`with_zscores`, plus the full report."""

    stats: DataFrame
    scored: DataFrame
    report: DataFrame


def revenue_moments(tx: DataFrame, output_col: str, *by: str) -> DataFrame:
    """Aggregate the revenue moments of each group into ``output_col``."""
    return tx.groupBy(*map(quoted, by)).agg(aggregate_moments().alias(output_col))


def revenue_stats(tx: DataFrame) -> DataFrame:
    """Return the global mean and sample standard deviation of revenue as a single row."""
    return _moments_to_stats(revenue_moments(tx, "_moments"))


def with_zscores(tx: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add the unrounded global z-score ``z`` and the ``is_anomaly`` flag."""
    return _with_global_zscore(tx, revenue_moments(tx, "_moments"), threshold)


def group_zscores(
    tx: DataFrame, by: str = "category", threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``<by>_mean``, ``<by>_stddev``, the unrounded ``<by>_z`` and ``<by>_anomaly``.

    The mean and standard deviation are computed per group and rounded to the cent for display.
    """
    return _with_group_zscore(tx, revenue_moments(tx, "_moments", by), by, threshold)


def exceeds_threshold(threshold: float | Column, score_col: str = "z") -> Column:
    """Return whether the absolute score is strictly greater than the threshold."""
    return F.abs(quoted(score_col)) > threshold


def round_score(score_col: str = "z") -> Column:
    """Round a score to three decimal places for reporting."""
    return round_half_up(quoted(score_col), 3).alias(score_col)


def detect(tx: DataFrame, threshold: float = THRESHOLD) -> AnomalyDetectionResult:
    """Score transactions globally and per category, fitting both baselines in one eager pass."""
    grouping_level = grouping("category").alias("level")
    rollup_moments = materialize(
        tx.rollup("category").agg(grouping_level, aggregate_moments().alias("_moments"))
    )
    global_moments = rollup_moments.filter("level = 1").agg(
        first("_moments").alias("_moments")
    )
    scored = _with_global_zscore(tx, global_moments, threshold)
    category_scored = _with_group_zscore(
        scored, rollup_moments.filter("level = 0").drop("level"), "category", threshold
    )
    report = category_scored.select(
        *(*_OUTPUT_COLUMNS, round_score(), "is_anomaly"),
        *(
            "category_mean",
            "category_stddev",
            round_score("category_z"),
            "category_anomaly",
        ),
    )
    return AnomalyDetectionResult(_moments_to_stats(global_moments), scored, report)


def materialize_outliers(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Materialize the rows that exceed the threshold, for reuse in sorts and counts."""
    return materialize(
        scored.filter(exceeds_threshold(threshold)).select(
            *_OUTPUT_COLUMNS, "z", "is_anomaly"
        )
    )


def global_anomalies(scored: DataFrame) -> DataFrame:
    """Return the rows flagged by :func:`with_zscores`, sorted by revenue descending."""
    return (
        scored.filter("is_anomaly")
        .select(*_OUTPUT_COLUMNS, round_score())
        .orderBy(desc("revenue"), "id")
    )


def top_outliers(scored: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` transactions by absolute rounded z-score."""
    rounded = scored.select(*_OUTPUT_COLUMNS, round_score(), "is_anomaly")
    return top_n_rows(rounded, [F.abs("z").desc(), "id"], n)


def threshold_sweep(
    scored: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the anomalies at each threshold in a single pass."""
    return _aggregate_per_threshold(scored, thresholds, anomaly_count=count_if)


def threshold_sweep_rows(
    scored: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Return one row per transaction and exceeded threshold."""
    return (
        scored.filter(exceeds_threshold(min(thresholds)))
        .withColumn("threshold", explode(lit([float(value) for value in thresholds])))
        .filter(exceeds_threshold(col("threshold")))
        .select("threshold", *_OUTPUT_COLUMNS, round_score())
    )


def threshold_comparison(
    scored: DataFrame,
    old_threshold: float = THRESHOLD,
    new_threshold: float = LOWERED_THRESHOLD,
) -> DataFrame:
    """Compare the anomaly counts at two thresholds, returning a single row."""
    old_count = count_if(exceeds_threshold(old_threshold))
    new_count = count_if(exceeds_threshold(new_threshold))
    return scored.agg(
        old_count.alias("original_count"),
        new_count.alias("new_count"),
        (new_count - old_count).alias("additional"),
        label_by_sign(new_count - old_count, "more", "fewer", "same").alias("outcome"),
    )


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the ``verdict`` of the latest conclusive review per ``id`` (1 faulty, 0 valid)."""
    return (
        reviews.filter("is_faulty IN (0, 1)")
        .groupBy("id")
        .agg(max_by("is_faulty", struct("reviewed_at", "review_id")).alias("verdict"))
    )


def threshold_precision(
    scored: DataFrame,
    reviews: DataFrame,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compute precision and recall per threshold over the transactions that have a verdict."""
    is_faulty = col("verdict") == 1
    return _aggregate_per_threshold(
        scored.join(latest_verdicts(reviews), "id"),
        thresholds,
        flagged=count_if,
        faulty=lambda _: count_if(is_faulty),
        caught=lambda is_flagged: count_if(is_flagged & is_faulty),
    ).withColumns(
        {
            "precision": try_divide("caught", "flagged"),
            "recall": try_divide("caught", "faulty"),
        }
    )


def _moments_to_stats(global_moments: DataFrame) -> DataFrame:
    return global_moments.select(
        mean_from_moments("_moments").alias("mean_revenue"),
        stddev_from_moments("_moments").alias("stddev_revenue"),
    )


def _with_global_zscore(
    tx: DataFrame, global_moments: DataFrame, threshold: float
) -> DataFrame:
    return (
        with_summary_columns(tx, global_moments)
        .withColumn("z", z_score("revenue_cents", "_moments"))
        .withColumn("is_anomaly", exceeds_threshold(threshold))
        .drop("_moments")
    )


def _with_group_zscore(
    tx: DataFrame, group_moments: DataFrame, by: str, threshold: float
) -> DataFrame:
    stat_columns = {
        f"{by}_mean": money(divide_half_up(col("_moments.total"), col("_moments.n"))),
        f"{by}_stddev": F.round(stddev_from_moments("_moments"), 2),
    }
    return (
        join_lookup(tx, group_moments.withColumns(stat_columns), [by])
        .withColumn(f"{by}_z", z_score("revenue_cents", "_moments"))
        .withColumn(f"{by}_anomaly", exceeds_threshold(threshold, f"{by}_z"))
        .drop("_moments")
    )


def _aggregate_per_threshold(
    scored: DataFrame, thresholds: Sequence[float], **agg_funcs
) -> DataFrame:
    """Apply the aggregates to each threshold's flag: one row per threshold, even on empty input."""
    threshold_structs = [
        struct(
            lit(float(threshold)).alias("threshold"),
            *[
                agg_func(exceeds_threshold(threshold)).alias(name)
                for name, agg_func in agg_funcs.items()
            ],
        )
        for threshold in thresholds
    ]
    return scored.agg(array(*threshold_structs).alias("rows")).select(inline("rows"))

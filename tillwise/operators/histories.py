"""Operators that compare each purchase with the same customer's purchase history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when, zeroifnull

from tillwise.functions.evaluation import with_pushdown_barrier
from tillwise.functions.labels import label_by_sign
from tillwise.functions.money import (
    MAX_EXACT_CENTS,
    MAX_ROUND_TRIP_AMOUNT,
    to_cents,
    money,
    split_cents_sql,
)
from tillwise.functions.stats import moments_from_sums, squared_terms_sql, z_score
from tillwise.functions.times import epoch_seconds
from tillwise.operators.anomalies import THRESHOLD, exceeds_threshold
from tillwise.operators.enrichment import drop_null_rows
from tillwise.operators.rankings import previous_purchase
from tillwise.scaling.joins import join_lookup
from tillwise.scaling.slices import Ordering
from tillwise.scaling.windows import sliced_windows

_CUSTOMER_TIME_ORDERING = Ordering(["customer"], ["second"])
_OUTPUT_COLUMNS = ("id", "customer", "transaction_id", "event_time", "revenue")


def purchase_change(tx: DataFrame, standings: DataFrame | None = None) -> DataFrame:
    """Compare each purchase's revenue with that of the customer's previous purchase.

    The ``standings`` from ``window_analytics(tx)`` already include the previous revenue. If they
    are materialized, pass them in to avoid shuffling the ledger by customer a second time.
    """
    lagged = (
        previous_purchase(tx)
        if standings is None
        else _reuse_previous_revenue(standings, tx)
    )
    changes = with_trend(lagged)
    return changes.select(
        *_OUTPUT_COLUMNS, "previous_revenue", "revenue_change", "purchase_trend"
    )


def with_trend(df: DataFrame) -> DataFrame:
    """Add ``previous_revenue``, ``revenue_change`` and ``purchase_trend``, given ``prev_cents``.

    A purchase that follows one with null revenue is also labeled ``First Purchase``.
    """
    previous = col("prev_cents")
    change = col("revenue_cents") - previous
    trend = when(previous.isNull(), "First Purchase").otherwise(
        label_by_sign(change, "Increase", "Decrease", "No Change")
    )
    return df.withColumns(
        {
            "previous_revenue": money(previous),
            "revenue_change": money(change),
            "purchase_trend": trend,
        }
    )


def trailing_spend(tx: DataFrame, days: int = 30) -> DataFrame:
    """Compute the customer's recency, frequency and spending just before each purchase.

    Only strictly earlier purchases count, which prevents look-ahead leakage. Each purchase emits an
    entry event at its timestamp and an exit event ``days`` later, turning the sliding window into a
    running sum. Amounts too large to add exactly are summed separately, so that no rounding error
    remains after they exit the window.
    """

    def to_events(df: DataFrame) -> DataFrame:
        return (
            drop_null_rows(df, "customer", "event_time")
            .withColumn("bought_at", epoch_seconds())
            .withColumn("step", expr("explode(array(1, -1))"))
            .withColumn("second", expr(f"bought_at + if(step = 1, 0, {days * 86_400})"))
        )

    (window,) = sliced_windows(tx, _CUSTOMER_TIME_ORDERING, prepare=to_events)
    is_oversized = f"abs(revenue_cents) > {MAX_EXACT_CENTS}"
    prior_totals = window.strictly_earlier(
        window.source,
        purchases=("sum", "step"),
        last_second=("max", "if(step = 1, second, NULL)"),
        vast_purchases=("sum", f"if({is_oversized}, step, 0)"),
        vast=("sum", f"if({is_oversized}, step * revenue_cents, 0)"),
        **_sum_aggregates(
            split_cents_sql(f"if({is_oversized}, 0, step * revenue_cents)")
        ),
    )
    cents = expr("coarse + fine + if(vast_purchases > 0, vast, 0)")
    return prior_totals.filter("step = 1").select(
        *("id", "customer", "event_time"),
        expr("second - last_second AS seconds_since_previous"),
        zeroifnull("purchases").alias(f"count_{days}d"),
        money(zeroifnull(cents)).alias(f"spending_{days}d"),
    )


def history_anomalies(
    tx: DataFrame, threshold: float = THRESHOLD, min_history: int = 5
) -> DataFrame:
    """Return revenue outliers by z-score against the customer's strictly earlier purchases."""

    def prepare_purchases(df: DataFrame) -> DataFrame:
        non_null = drop_null_rows(df, "customer", "revenue_cents", "event_time")
        return non_null.withColumn("second", epoch_seconds())

    (window,) = sliced_windows(tx, _CUSTOMER_TIME_ORDERING, prepare=prepare_purchases)
    prior_totals = window.strictly_earlier(
        window.source,
        history_count=("sum", "1"),
        **_sum_aggregates(
            split_cents_sql("revenue_cents") | squared_terms_sql("revenue_cents")
        ),
    )
    return (
        prior_totals.filter(col("history_count") >= min_history)
        .withColumn(
            "history",
            with_pushdown_barrier(moments_from_sums("history_count", "coarse + fine")),
        )
        .withColumn("z", z_score("revenue_cents", "history"))
        .filter(exceeds_threshold(threshold))
        .select("id", "customer", "event_time", "revenue", "history_count", "z")
    )


def _reuse_previous_revenue(standings: DataFrame, tx: DataFrame) -> DataFrame:
    """Reuse ``prev_revenue``, recomputing it for customers with amounts too large to round-trip."""
    # Unlike abs, a range predicate lets Parquet skip row groups with no oversized amounts.
    is_oversized = ~col("revenue").between(
        -MAX_ROUND_TRIP_AMOUNT, MAX_ROUND_TRIP_AMOUNT
    )
    affected_customers = standings.filter(is_oversized).select("customer").distinct()
    reused = join_lookup(standings, affected_customers, ["customer"], "anti").select(
        *_OUTPUT_COLUMNS,
        to_cents("revenue").alias("revenue_cents"),
        to_cents("prev_revenue").alias("prev_cents"),
    )
    recomputed = previous_purchase(
        join_lookup(tx, affected_customers, ["customer"], "semi")
    )
    return reused.union(recomputed.select(*reused.columns))


def _sum_aggregates(expressions: dict[str, str]) -> dict[str, tuple[str, str]]:
    return {name: ("sum", sql) for name, sql in expressions.items()}

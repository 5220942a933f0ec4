"""Derive the revenue and event time columns that all downstream analyses use."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when

from tillwise.functions.evaluation import with_pushdown_barrier
from tillwise.functions.money import MAX_EXACT_CENTS, line_total_cents, money
from tillwise.functions.times import LEDGER_TIME_FORMAT, parse_time

_DERIVED_COLUMNS = ("revenue_cents", "event_time")


def enrich(
    ledger: DataFrame, time_format: str = LEDGER_TIME_FORMAT, strict: bool = False
) -> DataFrame:
    """Add revenue and a timezone-naive ``event_time``, leaving the other columns unchanged.

    A malformed timestamp yields a null ``event_time``. With ``strict``, it raises an error when
    the column is evaluated.
    """
    enriched = with_revenue(ledger).withColumn(
        "event_time", parse_time("timestamp", time_format)
    )
    if not strict:
        return enriched
    parse_error = raise_error(concat(lit("Malformed timestamp: "), "timestamp"))
    return enriched.withColumn(
        "event_time",
        when(has_malformed_time(), parse_error).otherwise(col("event_time")),
    )


def with_revenue(purchases: DataFrame) -> DataFrame:
    """Add price times quantity, as exact ``revenue_cents`` and as ``revenue`` for display."""
    exceeds_exact_range = F.abs("revenue_cents") > MAX_EXACT_CENTS
    display_revenue = when(
        exceeds_exact_range, expr("unit_price * quantity")
    ).otherwise(money("revenue_cents"))
    with_cents = purchases.withColumn(
        "revenue_cents", line_total_cents("unit_price", "quantity")
    )
    return with_cents.withColumn("revenue", display_revenue)


def has_malformed_time() -> Column:
    """Return whether the timestamp is non-empty but failed to parse."""
    return (col("timestamp") != "") & col("event_time").isNull()


def drop_null_rows(tx: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, without evaluating derived columns twice."""
    for name in columns:
        if name in _DERIVED_COLUMNS:
            tx = tx.withColumn(name, with_pushdown_barrier(name))
    return tx.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))

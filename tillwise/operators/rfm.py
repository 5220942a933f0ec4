"""Recency, frequency and monetary (RFM) values per customer, and their scores from 1 to 4.

The steps are ``customer_activity`` (additive totals), ``with_recency`` (days before a date) and
``with_scores`` (exact quartiles). They are separate so that snapshots and streams can reuse them.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, get, lit, percentile_approx

from tillwise.functions.labels import to_flag
from tillwise.functions.money import money, total
from tillwise.functions.names import quoted
from tillwise.operators.enrichment import drop_null_rows
from tillwise.operators.tallies import sum_measure
from tillwise.scaling.joins import with_summary_columns
from tillwise.scaling.quantiles import with_ntiles
from tillwise.scaling.slices import Ordering
from tillwise.scratch import materialize

TOP_SCORE = 4

VALUE_COLUMNS = ("recency_days", "frequency", "monetary")
SCORE_COLUMNS = ("r", "f", "m")

# Many customers tie on each measure. Ties are broken by the columns listed after that measure.
_TIEBREAK_COLUMNS = ("cents", "frequency", "recency_days", "customer")
_SCORED_MEASURES = {"r": "recency_days", "f": "frequency", "m": "cents"}


def rfm_reference_date(tx: DataFrame) -> DataFrame:
    """Return the reference time for recency: the latest event time, not the wall-clock time."""
    return tx.agg(F.max("event_time").alias("max_date"))


def customer_activity(tx: DataFrame, *by: Column | str) -> DataFrame:
    """Aggregate ``last_purchase``, ``frequency`` and ``cents`` by customer and any extra keys.

    ``tx`` may be pre-aggregated, provided each row has its group's latest ``event_time``.
    """
    return tx.groupBy(*by, "customer").agg(
        F.max("event_time").alias("last_purchase"),
        sum_measure(tx, "transaction_count").alias("frequency"),
        sum_measure(tx, "cents").alias("cents"),
    )


def merge_activity(activity: GroupedData) -> DataFrame:
    """Merge grouped rows of :func:`customer_activity` into one per group."""
    return activity.agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("frequency").alias("frequency"),
        total("cents").alias("cents"),
    )


def with_recency(activity: DataFrame, as_of: Column) -> DataFrame:
    """Add ``max_date``, ``recency_days`` (calendar days up to ``as_of``) and ``monetary``."""
    return activity.withColumns(
        {
            "max_date": as_of,
            "recency_days": datediff(as_of, "last_purchase"),
            "monetary": money("cents"),
        }
    )


def latest_time_literal(df: DataFrame, column: str) -> Column:
    """Collect a column's latest timestamp as a literal, so later passes need not recompute it."""
    (latest,) = df.agg(F.max(column).cast("string")).first()
    return lit(latest).cast("timestamp_ntz")


def rfm_values(
    tx: DataFrame, by: Sequence[str] = (), as_of: date | None = None
) -> DataFrame:
    """Eagerly compute the RFM values per customer. ``as_of`` defaults to the latest purchase."""
    activity = materialize(customer_activity(tx, *map(quoted, by)))
    if as_of is None:
        return with_recency(activity, latest_time_literal(activity, "last_purchase"))
    return with_recency(activity, lit(as_of.isoformat()).cast("timestamp_ntz"))


def complete_rfm_values(tx: DataFrame) -> DataFrame:
    """Compute non-null :func:`rfm_values` by dropping rows with a null customer, revenue or time."""
    return rfm_values(drop_null_rows(tx, "customer", "revenue_cents", "event_time"))


def with_scores(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``r``, ``f`` and ``m`` as equal-count quartiles, their sum, and a label like ``R4F1M2``.

    The most recent, most frequent and highest-spending quartile of each group scores 4.
    """
    bucketed = with_ntiles(
        values, Ordering(by, _TIEBREAK_COLUMNS), _SCORED_MEASURES, TOP_SCORE
    )
    return bucketed.withColumn("r", TOP_SCORE + 1 - col("r")).withColumns(
        {
            "rfm_sum": expr("r + f + m"),
            "rfm_cell": expr("concat('R', r, 'F', f, 'M', m)"),
        }
    )


def rfm_scores(tx: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each customer's RFM values and exact scores, ready for segmentation."""
    return with_scores(rfm_values(tx, as_of=as_of)).select(
        "customer", "max_date", *VALUE_COLUMNS, *SCORE_COLUMNS, "rfm_sum", "rfm_cell"
    )


def grouped_rfm_scores(tx: DataFrame, by: str = "region") -> DataFrame:
    """Score customers within each ``by`` group, using only their purchases in that group."""
    scores = with_scores(rfm_values(tx, [by]), [by])
    return scores.select(quoted(by), "customer", *VALUE_COLUMNS, *SCORE_COLUMNS)


def approx_rfm_scores(tx: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Score by approximate quartile cutoffs. Equal values share a score; buckets may be uneven."""
    values = complete_rfm_values(tx)
    percentiles = [index / TOP_SCORE for index in range(1, TOP_SCORE)]
    cutoffs = values.agg(
        *[
            percentile_approx(name, percentiles, accuracy).alias(f"{name}_cuts")
            for name in VALUE_COLUMNS
        ]
    )
    recency_bucket, frequency_bucket, monetary_bucket = (
        sum(
            to_flag(col(name) > get(f"{name}_cuts", index))
            for index in range(len(percentiles))
        )
        for name in VALUE_COLUMNS
    )
    return with_summary_columns(values, cutoffs).select(
        "customer",
        *VALUE_COLUMNS,
        (TOP_SCORE - recency_bucket).alias("r"),
        (1 + frequency_bucket).alias("f"),
        (1 + monetary_bucket).alias("m"),
    )

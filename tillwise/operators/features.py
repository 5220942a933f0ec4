"""Per-transaction features for reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofmonth, dayofweek, hour, month

from tillwise.functions.labels import to_flag
from tillwise.functions.money import floored_mean
from tillwise.functions.times import is_weekend_day
from tillwise.operators.tallies import sum_measure
from tillwise.schemas import ENRICHED_COLUMNS

HIGH_QUANTITY_ABOVE = 3

FEATURE_COLUMNS = (
    *ENRICHED_COLUMNS,
    *(
        "hour",
        "day",
        "dayofweek",
        "month",
        "is_weekend",
        "is_high_value",
        "high_quantity",
    ),
)


def is_high_quantity(threshold: int = HIGH_QUANTITY_ABOVE) -> Column:
    """Return whether the quantity exceeds ``threshold``, or null if the quantity is null."""
    return col("quantity") > threshold


def with_time_features(tx: DataFrame) -> DataFrame:
    """Add ``hour``, ``day``, ``dayofweek`` (Sunday 1 to Saturday 7), ``month``, ``is_weekend``."""
    return tx.withColumns(
        {
            "hour": hour("event_time"),
            "day": dayofmonth("event_time"),
            "dayofweek": dayofweek("event_time"),
            "month": month("event_time"),
            "is_weekend": to_flag(is_weekend_day()),
        }
    )


def with_high_value_flag(
    tx: DataFrame, aggregates: DataFrame | None = None
) -> DataFrame:
    """Add ``is_high_value``: 1 if revenue is above the unrounded mean of all transactions.

    Pass materialized ``aggregates`` of ``tx``, if available, to avoid an extra scan for the mean.
    """
    source = tx if aggregates is None else aggregates
    mean = source.agg(
        floored_mean(sum_measure(source, "cents"), sum_measure(source, "priced_count"))
    )
    return tx.withColumn("is_high_value", to_flag(col("revenue_cents") > mean.scalar()))


def with_high_quantity_flag(
    tx: DataFrame, threshold: int = HIGH_QUANTITY_ABOVE
) -> DataFrame:
    """Add ``high_quantity``: 1 if the quantity exceeds ``threshold``."""
    return tx.withColumn("high_quantity", to_flag(is_high_quantity(threshold)))


def transaction_features(
    tx: DataFrame, aggregates: DataFrame | None = None
) -> DataFrame:
    """Build the feature table: each transaction with its time features and three binary flags."""
    return with_high_quantity_flag(
        with_time_features(with_high_value_flag(tx, aggregates))
    ).select(*FEATURE_COLUMNS)

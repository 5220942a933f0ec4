"""Purchase comparisons by payment method, day of the week and quantity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, when, zeroifnull

from tillwise.functions.labels import label_by_sign
from tillwise.functions.money import money, divide_half_up
from tillwise.functions.times import is_weekend_day
from tillwise.operators.features import HIGH_QUANTITY_ABOVE, with_high_quantity_flag
from tillwise.operators.summaries import revenue_by_payment
from tillwise.operators.tallies import (
    mean_cents,
    revenue_by,
    sum_measure,
    aggregate_transactions,
)

# The two groups to compare, as a mapping from output column prefix to filter value.
ComparisonGroups = Mapping[str, str]

CARD_AND_CASH: ComparisonGroups = {"credit": "credit_card", "cash": "cash"}
WEEKEND_AND_WEEKDAY: ComparisonGroups = {"weekend": "Weekend", "weekday": "Weekday"}


def day_type() -> Column:
    """Label each row ``Weekend`` or ``Weekday``. A null event time defaults to ``Weekday``."""
    return when(is_weekend_day(), "Weekend").otherwise("Weekday").alias("day_type")


def payment_comparison(
    tx: DataFrame, groups: ComparisonGroups = CARD_AND_CASH
) -> DataFrame:
    """Return one row for each of two payment methods, sorted by average revenue descending."""
    return revenue_by_payment(_filter_payment_methods(tx, groups))


def payment_gap(tx: DataFrame, groups: ComparisonGroups = CARD_AND_CASH) -> DataFrame:
    """Pivot two payment methods into one row, with the difference between their averages."""
    pivoted = _pivot_comparison(
        aggregate_transactions(_filter_payment_methods(tx, groups), "payment_method"),
        "payment_method",
        groups,
    )
    return pivoted.drop(*[f"{prefix}_units" for prefix in groups])


def weekend_comparison(tx: DataFrame) -> DataFrame:
    """Return one row each for weekends and weekdays, sorted by average revenue descending."""
    return (
        revenue_by(tx, day_type())
        .select(
            "day_type",
            "avg_revenue",
            "total_revenue",
            "transaction_count",
            "units_sold",
        )
        .orderBy(desc("avg_revenue"), "day_type")
    )


def weekend_gap(tx: DataFrame) -> DataFrame:
    """Pivot weekend and weekday metrics into one row, with the difference between their averages."""
    return _pivot_comparison(
        aggregate_transactions(tx, day_type()), "day_type", WEEKEND_AND_WEEKDAY
    )


def quantity_payment_counts(
    tx: DataFrame, threshold: int = HIGH_QUANTITY_ABOVE
) -> DataFrame:
    """Count transactions for each observed pair of payment method and ``high_quantity`` flag."""
    group_keys = ("payment_method", "high_quantity")
    count = sum_measure(tx, "transaction_count").alias("count")
    return (
        with_high_quantity_flag(tx, threshold)
        .groupBy(*group_keys)
        .agg(count)
        .orderBy(*group_keys)
    )


def quantity_payment_crosstab(counts: DataFrame) -> DataFrame:
    """Pivot :func:`quantity_payment_counts` to wide format, filling missing pairs with 0."""
    return counts.groupBy("payment_method").agg(
        expr("sum(count * (1 - high_quantity)) AS normal_quantity"),
        expr("sum(count * high_quantity) AS high_quantity"),
    )


def high_quantity_share(counts: DataFrame) -> DataFrame:
    """Return the crosstab with each method's total count and high-quantity percentage."""
    high_count = col("high_quantity")
    total_count = col("normal_quantity") + high_count
    return quantity_payment_crosstab(counts).withColumns(
        {
            "transaction_count": total_count,
            "high_pct": divide_half_up(high_count * 10_000, total_count) / 100,
        }
    )


def _filter_payment_methods(tx: DataFrame, groups: ComparisonGroups) -> DataFrame:
    return tx.filter(col("payment_method").isin(*groups.values()))


def _pivot_comparison(
    aggregates: DataFrame, group_col: str, groups: ComparisonGroups
) -> DataFrame:
    """Pivot two groups into one row and compare their rounded averages (0 if there is no revenue)."""
    columns, averages = [], []
    for prefix, value in groups.items():
        in_group = col(group_col) == value
        mean, cents, count, units = (
            F.max(when(in_group, col(name)))
            for name in ("mean", "cents", "transaction_count", "units_sold")
        )
        averages.append(zeroifnull(mean))
        columns += [
            money(averages[-1]).alias(f"{prefix}_avg"),
            money(cents).alias(f"{prefix}_total"),
            zeroifnull(count).alias(f"{prefix}_count"),
            units.alias(f"{prefix}_units"),
        ]
    first_avg, second_avg = averages
    return aggregates.withColumn("mean", mean_cents()).agg(
        *columns,
        money(first_avg - second_avg).alias("difference"),
        label_by_sign(first_avg - second_avg, *groups.values(), "equal").alias(
            "higher"
        ),
    )

"""Additive revenue aggregates and the measures shared by most reports.

The aggregates hold only sums and counts, so they can be rolled up to any coarser grain. Multi-level
reports scan and shuffle the transactions once, at the finest grain. Several reports can share that
pass: a report that only aggregates its input also accepts finer-grained aggregates in place of
transactions, provided they include its grouping and filter columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillwise.functions.money import money, split_cents_sql, divide_half_up
from tillwise.functions.names import quoted

_AGGREGATE_EXPRS = {
    **{name: f"sum({part})" for name, part in split_cents_sql("revenue_cents").items()},
    "priced_count": "count(revenue_cents)",
    "transaction_count": "count(*)",
    "units_sold": "sum(quantity)",
}

MEASURES = ("total_revenue", "avg_revenue", "transaction_count", "units_sold")


def aggregate_transactions(
    tx: DataFrame, *keys: Column | str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``cents``, ``priced_count``, ``transaction_count`` and ``units_sold`` per group.

    ``extra`` aggregates are computed in the same pass. If there are none, input that is already
    aggregated by the same keys is returned unchanged.
    """
    if not extra and _is_aggregated_by(tx, keys):
        return tx
    grouped = tx.groupBy(
        *[quoted(key) if isinstance(key, str) else key for key in keys]
    )
    return _with_cents(
        grouped.agg(
            *[sum_measure(tx, name).alias(name) for name in _AGGREGATE_EXPRS], *extra
        )
    )


def is_aggregated(df: DataFrame) -> bool:
    """Return whether ``df`` holds aggregates rather than individual transactions."""
    return "revenue_cents" not in df.columns and set(_AGGREGATE_EXPRS) <= set(
        df.columns
    )


def sum_measure(df: DataFrame, name: str) -> Column:
    """Build the aggregate expression for one measure, over raw or pre-aggregated input."""
    if name == "cents":
        return sum_measure(df, "coarse") + sum_measure(df, "fine")
    return F.sum(name) if is_aggregated(df) else expr(_AGGREGATE_EXPRS[name])


def add_up(grouped: GroupedData, *extra: Column) -> DataFrame:
    """Roll up partial aggregates into one row per group."""
    return _with_cents(
        grouped.agg(
            *[expr(f"sum({name}) AS {name}") for name in _AGGREGATE_EXPRS], *extra
        )
    )


def mean_cents() -> Column:
    """Return the mean revenue of an aggregated row, rounded to whole cents."""
    return divide_half_up(col("cents"), col("priced_count"))


def with_measures(aggregates: DataFrame) -> DataFrame:
    """Add ``total_revenue`` and ``avg_revenue``; both are null for a group without revenue."""
    return aggregates.withColumns(
        {"total_revenue": money("cents"), "avg_revenue": money(mean_cents())}
    )


def revenue_by(tx: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the ``MEASURES`` grouped by ``keys``."""
    aggregates = aggregate_transactions(tx, *keys)
    return with_measures(aggregates).select(
        *map(quoted, aggregates.columns[: len(keys)]), *MEASURES
    )


def _is_aggregated_by(df: DataFrame, keys: Sequence[Column | str]) -> bool:
    if not is_aggregated(df) or any(isinstance(key, Column) for key in keys):
        return False
    return df.columns[: len(keys) + len(_AGGREGATE_EXPRS)] == [*keys, *_AGGREGATE_EXPRS]


def _with_cents(aggregates: DataFrame) -> DataFrame:
    return aggregates.selectExpr("*", "coarse + fine AS cents")

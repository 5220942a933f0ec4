"""Descriptive and diagnostic reports: revenue totals and breakdowns by dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    grouping_id,
    inline,
    lit,
    struct,
)

from tillwise.functions.labels import label_by_first_match
from tillwise.functions.money import finite_or_null
from tillwise.functions.names import quoted
from tillwise.functions.stats import sample_stddev_sql
from tillwise.functions.times import format_month, truncate_to_month
from tillwise.operators.tallies import (
    MEASURES,
    add_up,
    revenue_by,
    aggregate_transactions,
    with_measures,
)
from tillwise.scratch import materialize

_STATISTICS = {
    "count": "count({0})",
    "mean": "avg({0})",
    "stddev": sample_stddev_sql("{0}"),
    "min": "min({0})",
    "max": "max({0})",
}


def transaction_count(tx: DataFrame) -> DataFrame:
    """Return the number of transactions as a single-row DataFrame."""
    return tx.agg(count("*").alias("transaction_count"))


def summary_stats(
    tx: DataFrame, columns: Sequence[str] = ("unit_price", "quantity", "revenue")
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max of finite values per column."""
    finite_df = tx.select(
        *[finite_or_null(name).cast("double").alias(name) for name in columns]
    )
    stat_structs = [
        struct(
            lit(statistic).alias("summary"),
            *[
                expr(f"double({sql.format(quoted(name))})").alias(name)
                for name in columns
            ],
        )
        for statistic, sql in _STATISTICS.items()
    ]
    return finite_df.agg(array(*stat_structs).alias("rows")).select(inline("rows"))


def revenue_by_category(tx: DataFrame) -> DataFrame:
    """Aggregate the revenue ``MEASURES`` per category, sorted by total revenue descending."""
    return revenue_by(tx, "category").orderBy(desc("total_revenue"), "category")


def revenue_by_region(tx: DataFrame) -> DataFrame:
    """Aggregate the revenue ``MEASURES`` per region, sorted by total revenue descending."""
    return revenue_by(tx, "region").orderBy(desc("total_revenue"), "region")


def revenue_by_payment(tx: DataFrame) -> DataFrame:
    """Aggregate revenue and transaction count per payment method, highest average revenue first."""
    return (
        revenue_by(tx, "payment_method")
        .select("payment_method", "avg_revenue", "total_revenue", "transaction_count")
        .orderBy(desc("avg_revenue"), "payment_method")
    )


def monthly_trend(tx: DataFrame) -> DataFrame:
    """Aggregate revenue and transaction count for each month present, in chronological order."""
    return (
        revenue_by(tx, truncate_to_month().alias("month"))
        .select(
            format_month("month").alias("month"), "total_revenue", "transaction_count"
        )
        .orderBy("month")
    )


def drill_down(
    tx: DataFrame,
    dimension: str = "region",
    value: str | None = "North",
    store: bool = False,
) -> DataFrame:
    """Return the transactions where ``dimension`` equals ``value``, sorted by revenue descending.

    A global sort reads its input twice. Set ``store`` to eagerly materialize the filtered rows so
    that the sort does not recompute them.
    """
    filtered = tx.filter(col(quoted(dimension)).eqNullSafe(value)).select(
        "id", "transaction_id", "customer", "category", "revenue", "event_time"
    )
    return (materialize(filtered) if store else filtered).orderBy(desc("revenue"), "id")


def drill_down_top_value(tx: DataFrame, dimension: str = "region") -> DataFrame:
    """Run :func:`drill_down` on the dimension value with the most revenue, breaking ties by name.

    The value is collected to the driver first so that the filter can be pushed down to the scan.
    """
    totals = aggregate_transactions(tx, dimension).orderBy(
        desc("cents"), quoted(dimension)
    )
    top_value = next((row[dimension] for row in totals.take(1)), None)
    dimension_col = lit(top_value).cast(tx.schema[dimension].dataType).alias(dimension)
    return drill_down(tx, dimension, top_value).select(dimension_col, "*")


def descriptive_report(tx: DataFrame) -> DataFrame:
    """Aggregate the measures per category, per region and overall, labeled by ``dimension``."""
    stacked = aggregate_transactions(tx, "category", "region").selectExpr(
        "stack(3, 'category', category, 'region', region, 'all', NULL) AS (dimension, member)",
        "*",
    )
    # Emit the overall row even when the input is empty.
    overall = tx.sparkSession.sql("SELECT 'all' AS dimension, 0L AS transaction_count")
    grouped = stacked.unionByName(overall, allowMissingColumns=True).groupBy(
        "dimension", "member"
    )
    return (
        with_measures(add_up(grouped))
        .select("dimension", "member", *MEASURES)
        .orderBy("dimension", desc("total_revenue"), "member")
    )


def diagnostic_report(base_aggregates: DataFrame) -> DataFrame:
    """Roll up revenue by region and category, by month and by payment method.

    Takes the output of :func:`build_base_aggregates`. The ``section`` column identifies the
    grouping set. Months are sorted chronologically, payment methods by average revenue descending.
    """
    keys = ("region", "category", "month", "payment_method")
    grouped = base_aggregates.groupingSets(
        [("region", "category"), ("month",), ("payment_method",)], *keys
    )
    section = label_by_first_match(
        [("grouping(region) = 0", "region_category"), ("grouping(month) = 0", "month")],
        "payment_method",
    )
    return (
        with_measures(add_up(grouped, section.alias("section")))
        .select("section", *keys, "total_revenue", "avg_revenue", "transaction_count")
        .orderBy(
            "section",
            "region",
            "category",
            "month",
            desc("avg_revenue"),
            "payment_method",
        )
    )


def revenue_cube(tx: DataFrame) -> DataFrame:
    """Compute a cube of the measures over region, category, payment method and month.

    ``rolled_up`` is the grouping ID: a bitmask of the dimensions aggregated over (8, 4, 2 and 1
    respectively). It distinguishes a subtotal from a group whose key is null.
    """
    keys = ("region", "category", "payment_method", "month")
    cube = add_up(
        build_base_aggregates(tx).cube(*keys),
        grouping_id().cast("int").alias("rolled_up"),
    )
    return with_measures(cube).select("rolled_up", *keys, *MEASURES)


def build_base_aggregates(tx: DataFrame) -> DataFrame:
    """Pre-aggregate by region, category, payment method and month for coarser reports to roll up.

    Grouping sets duplicate each input row once per set, so they run on these aggregates rather
    than on raw transactions.
    """
    aggregates = aggregate_transactions(
        tx, "region", "category", "payment_method", truncate_to_month().alias("month")
    )
    return aggregates.withColumn("month", format_month("month"))

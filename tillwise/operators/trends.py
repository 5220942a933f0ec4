"""Time series analysis of regional revenue.

Windows run over one row per region and period, so the number of periods bounds partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofweek,
    explode,
    expr,
    grouping,
    hour,
    lag,
    try_divide,
    when,
    zeroifnull,
)

from tillwise.functions.money import money, divide_half_up, total
from tillwise.functions.stats import (
    mean_from_moments,
    moments_from_sums,
    squared_terms_sql,
    stddev_from_moments,
    z_score,
)
from tillwise.functions.times import (
    to_calendar_date,
    format_month,
    truncate_to_month,
    calendar_months_between,
)
from tillwise.operators.anomalies import THRESHOLD, exceeds_threshold
from tillwise.operators.enrichment import drop_null_rows
from tillwise.operators.tallies import add_up, aggregate_transactions
from tillwise.scratch import materialize

# Generate every period from first to last, using date arithmetic to stay time zone independent.
_DATE_SEQUENCE_SQL = (
    "transform(sequence(0, datediff(last, first)), n -> date_add(first, n))"
)
_MONTH_SEQUENCE_SQL = "transform(sequence(0, int(months_between(last, first))), n -> add_months(first, n))"


def monthly_growth(tx: DataFrame) -> DataFrame:
    """Compute monthly revenue per region with month-over-month and year-over-year growth."""
    window = Window.partitionBy("region").orderBy("period")

    def growth_rate(lag_months: int) -> Column:
        prev_cents = lag("cents", lag_months).over(window)
        return try_divide(col("cents") - prev_cents, F.abs(prev_cents))

    return _gap_filled_revenue(tx, truncate_to_month(), _MONTH_SEQUENCE_SQL).select(
        "region",
        format_month("period").alias("month"),
        money("cents").alias("total_revenue"),
        growth_rate(1).alias("month_growth"),
        growth_rate(12).alias("year_growth"),
    )


def change_breakdown(tx: DataFrame) -> DataFrame:
    """Decompose each region's month-over-month revenue change into price, volume and mix effects.

    The *base* of a region or category is this month's units at last month's revenue per unit. The
    volume effect is the region's base minus last month's revenue. The price effect is this month's
    revenue minus the base, summed over categories sold in both months. The mix effect is the
    residual. Returns and rows with a null revenue or event time are excluded.
    """
    sales = drop_null_rows(tx.filter("quantity > 0"), "revenue_cents", "event_time")
    keys = ("region", "month", "category")
    aggregates = aggregate_transactions(
        sales, "region", truncate_to_month().alias("month"), "category"
    )
    is_region = (grouping("category") == 1).alias("is_region")
    window = Window.partitionBy("region", "is_region", "category").orderBy("month")
    prev_cents, prev_units, units = map(
        col, ("cents_before", "units_sold_before", "units_sold")
    )
    # Divide before multiplying to keep the product within the range a double represents exactly.
    remainder = prev_cents % prev_units
    base = units * ((prev_cents - remainder) / prev_units) + divide_half_up(
        units * remainder, prev_units
    )
    revenue_change = total("if(is_region, cents - cents_before, 0)")
    volume_effect = total("if(is_region, base - cents_before, 0)")
    price_effect = total("if(is_region, 0, cents - base)")
    return (
        add_up(aggregates.groupingSets([keys, keys[:2]], *keys), is_region)
        .withColumns(
            {
                f"{n}_before": lag(n).over(window)
                for n in ("month", "cents", "units_sold")
            }
        )
        .filter(calendar_months_between("month", "month_before") == 1)
        .withColumn("base", base)
        .groupBy("region", format_month("month").alias("month"))
        .agg(
            money(revenue_change).alias("revenue_change"),
            money(volume_effect).alias("volume_effect"),
            money(price_effect).alias("price_effect"),
            money(revenue_change - volume_effect - price_effect).alias("mix_effect"),
        )
    )


def daily_anomalies(
    tx: DataFrame, window_days: int = 28, threshold: float = THRESHOLD
) -> DataFrame:
    """Flag anomalous daily revenue per region by z-score against the previous ``window_days``."""
    window = (
        Window.partitionBy("region").orderBy("period").rowsBetween(-window_days, -1)
    )
    baseline = when(col("n") == window_days, moments_from_sums("n", "total"))
    return (
        _gap_filled_revenue(tx, to_calendar_date(), _DATE_SEQUENCE_SQL)
        .withColumns(
            {
                "n": F.count("*").over(window),
                "total": F.sum("cents").over(window),
                **{
                    name: F.sum(expr(sql)).over(window)
                    for name, sql in squared_terms_sql("cents").items()
                },
            }
        )
        .withColumn("baseline", baseline)
        .select(
            "region",
            col("period").alias("sale_date"),
            money("cents").alias("total_revenue"),
            mean_from_moments("baseline").alias("baseline_mean"),
            stddev_from_moments("baseline").alias("baseline_stddev"),
            z_score("cents", "baseline").alias("z"),
        )
        .withColumn("is_anomaly", exceeds_threshold(threshold))
    )


def weekday_hour_profile(tx: DataFrame) -> DataFrame:
    """Aggregate sales by region, day of week and hour, with the share of regional transactions."""
    hourly = aggregate_transactions(
        drop_null_rows(tx, "event_time"),
        "region",
        dayofweek("event_time").alias("dayofweek"),
        hour("event_time").alias("hour"),
    )
    count = col("transaction_count")
    return hourly.select(
        *("region", "dayofweek", "hour", count),
        money("cents").alias("total_revenue"),
        (count / F.sum(count).over(Window.partitionBy("region"))).alias("region_share"),
    )


def _gap_filled_revenue(tx: DataFrame, period: Column, sequence_sql: str) -> DataFrame:
    """Sum ``cents`` per region and ``period`` over the full date range, filling gaps with 0."""
    aggregates = aggregate_transactions(
        drop_null_rows(tx, "event_time"), "region", period.alias("period")
    )
    totals = materialize(aggregates.select("region", "period", "cents"))
    bounds = totals.selectExpr("min(period) AS first", "max(period) AS last")
    periods = bounds.selectExpr(sequence_sql).scalar()
    date_spine = (
        totals.select("region").distinct().withColumn("period", explode(periods))
    )
    return (
        totals.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("region", "period")
        .agg(zeroifnull(F.sum("cents")).alias("cents"))
    )

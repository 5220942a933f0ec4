"""Forecast daily revenue per region."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    expr,
    get,
    pmod,
    posexplode,
    zeroifnull,
)

from tillwise.functions.money import money
from tillwise.functions.times import to_calendar_date
from tillwise.operators.enrichment import drop_null_rows
from tillwise.operators.rfm import latest_time_literal
from tillwise.operators.tallies import aggregate_transactions
from tillwise.scaling.joins import with_summary_columns, null_safe_join
from tillwise.scratch import materialize

# The level's exponential decay time constant, and a one-year lag in whole weeks to align weekdays.
_DECAY_DAYS = 56
_YEAR_LAG_DAYS = 364


def forecast_revenue(tx: DataFrame, days: int = 28) -> DataFrame:
    """Return forecast and actual daily revenue per region, holding out the last ``days``.

    A forecast is the region's exponentially weighted level times day-of-week and annual seasonal
    factors. The factors come from transaction counts across all regions, which are far less noisy
    than one region's revenue. ``naive_revenue`` is a baseline that repeats the last observed week.
    """
    daily = materialize(
        aggregate_transactions(
            drop_null_rows(tx, "event_time"),
            "region",
            to_calendar_date().alias("sale_date"),
        )
    )
    cutoff_date = date_sub(latest_time_literal(daily, "sale_date"), days)
    history = daily.withColumn("ago", datediff(cutoff_date, "sale_date")).filter(
        "ago >= 0"
    )

    last_week = ", ".join(f"sum(cents) FILTER (WHERE ago = {lag})" for lag in range(7))
    levels = history.groupBy("region").agg(
        expr(f"coalesce(sum(cents * {_decay_weight('ago')}), 0) AS faded_cents"),
        expr(f"array({last_week}) AS last_week"),
    )
    days_ahead = col("index") + 1
    forecasts = (
        with_summary_columns(levels, _compute_forecast_factors(history, days))
        .select("*", posexplode("factors").alias("index", "factor"))
        .select(
            "region",
            date_add(cutoff_date, days_ahead).alias("sale_date"),
            money(expr("faded_cents * factor")).alias("forecast_revenue"),
            money(zeroifnull(get("last_week", pmod(-days_ahead, 7)))).alias(
                "naive_revenue"
            ),
        )
    )
    return null_safe_join(forecasts, daily, ["region", "sale_date"]).select(
        *forecasts.columns, money(zeroifnull("cents")).alias("actual_revenue")
    )


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error and its ratio to that of the seasonal naive baseline."""
    mae, naive_mae = (
        f"avg(abs({name}_revenue - actual_revenue))" for name in ("forecast", "naive")
    )
    return forecasts.selectExpr(
        "count(*) AS forecasts",
        f"{mae} AS mean_absolute_error",
        f"try_divide({mae}, {naive_mae}) AS relative_absolute_error",
    )


def _decay_weight(lag: str) -> str:
    """Return SQL for exponential decay weights that sum to 1 over an infinite history."""
    return f"exp(-({lag}) / {_DECAY_DAYS}) * (1 - exp(-1 / {_DECAY_DAYS}))"


def _compute_forecast_factors(history: DataFrame, days: int) -> DataFrame:
    """Return one row of multipliers for a region's smoothed revenue, one per forecast day."""
    count_col = "transaction_count"
    weekday_counts = [
        f"sum(if(ago % 7 = {day_index}, {count_col}, 0))" for day_index in range(7)
    ]
    prior_year_week_counts = [
        f"sum(if(abs(ago - {_YEAR_LAG_DAYS - days_ahead}) <= 3, {count_col}, 0))"
        for days_ahead in range(1, days + 1)
    ]
    totals = history.selectExpr(
        "max(ago) + 1 AS span",
        f"sum({count_col}) AS total",
        f"array({', '.join(weekday_counts)}) AS weekdays",
        f"array({', '.join(prior_year_week_counts)}) AS weeks",
        f"sum({count_col} * {_decay_weight(f'ago - {_YEAR_LAG_DAYS}')}) FILTER (WHERE ago >= {_YEAR_LAG_DAYS}) AS faded_then",
    )
    day_index = "pmod(-index - 1, 7)"
    weekday_factor = f"try_divide(weekdays[{day_index}], ceil((span - {day_index}) / 7)) / (total / span)"
    prior_year_level = (
        f"faded_then / (1 - exp(({_YEAR_LAG_DAYS} - span) / {_DECAY_DAYS}))"
    )
    seasonal_factor = f"if(span >= {_YEAR_LAG_DAYS + _DECAY_DAYS}, try_divide(week / 7, {prior_year_level}), NULL)"
    return totals.selectExpr(f"""
        transform(weeks, (week, index) ->
                  coalesce({weekday_factor}, 1) * least(greatest(coalesce({seasonal_factor}, 1), 0.5), 2)
                  / (1 - exp(-span / {_DECAY_DAYS}))) AS factors
        """)

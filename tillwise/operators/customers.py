"""Customer value and behaviour metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    grouping,
    rank,
    try_divide,
    when,
)

from tillwise.functions.labels import label_by_first_match
from tillwise.functions.money import floored_mean, money, split_cents_sql, total
from tillwise.functions.times import (
    to_calendar_date,
    format_month,
    truncate_to_month,
    calendar_months_between,
    is_weekend_day,
)
from tillwise.operators.enrichment import drop_null_rows
from tillwise.operators.features import with_high_value_flag, is_high_quantity
from tillwise.operators.tallies import mean_cents, aggregate_transactions
from tillwise.scaling.joins import with_summary_columns
from tillwise.scaling.slices import Ordering
from tillwise.scaling.windows import sliced_windows
from tillwise.scratch import materialize

HIGH_VALUE, REGULAR = "High Value", "Regular"

_SPENDING_COLUMNS = (
    "customer",
    "total_spending",
    "transaction_count",
    "avg_transaction",
)


def customer_spending(tx: DataFrame) -> DataFrame:
    """Return each customer's total, transaction count and average, sorted by total descending."""
    return (
        _aggregate_spending(tx)
        .select(*_SPENDING_COLUMNS)
        .orderBy(desc("total_spending"), "customer")
    )


def avg_customer_spending(tx: DataFrame) -> DataFrame:
    """Return the unrounded ``average`` of total spending per customer as a single row."""
    return _aggregate_avg_spending(_aggregate_spending(tx)).selectExpr(
        "avg_customer_spending AS average"
    )


def customer_value_class(tx: DataFrame) -> DataFrame:
    """Classify each customer by whether their total spending is above the customer average."""
    spending = materialize(_aggregate_spending(tx))
    return with_summary_columns(spending, _aggregate_avg_spending(spending)).select(
        *_SPENDING_COLUMNS,
        "avg_customer_spending",
        label_by_first_match([("cents > floored_mean", HIGH_VALUE)], REGULAR).alias(
            "customer_type"
        ),
    )


def high_value_customers(value_classes: DataFrame) -> DataFrame:
    """Filter :func:`customer_value_class` to ``High Value`` rows, sorted by total descending."""
    return value_classes.filter(col("customer_type") == HIGH_VALUE).orderBy(
        desc("total_spending"), "customer"
    )


def revenue_concentration(tx: DataFrame) -> DataFrame:
    """Rank non-null customers by spending descending, with their cumulative share of the total."""
    spending = aggregate_transactions(
        drop_null_rows(tx, "customer"), "customer"
    ).filter("cents IS NOT NULL")
    totals = materialize(spending.select("customer", "cents"))
    (window,) = sliced_windows(
        totals.withColumn("largest_first", -col("cents")),
        Ordering([], ["largest_first", "customer"]),
        identity=["customer"],
    )
    running_totals = window.running_sums(
        window.source, place="1", **split_cents_sql("cents")
    )
    cumulative_cents = expr("coarse + fine")
    return with_summary_columns(
        running_totals, totals.agg(total("cents").alias("overall"))
    ).select(
        "customer",
        money("cents").alias("total_spending"),
        "place",
        money(cumulative_cents).alias("cumulative_spending"),
        try_divide(cumulative_cents, "overall").alias("cumulative_share"),
    )


def top_customers_per_region_month(tx: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by spending per region and month, including ties."""
    valid_tx = drop_null_rows(tx, "customer", "revenue_cents", "event_time")
    rank_window = Window.partitionBy("region", "month").orderBy(desc("cents"))
    return (
        aggregate_transactions(
            valid_tx, "region", truncate_to_month().alias("month"), "customer"
        )
        .withColumn("spending_rank", rank().over(rank_window))
        .filter(col("spending_rank") <= k)
        .select(
            "region",
            format_month("month").alias("month"),
            "customer",
            money("cents").alias("total_spending"),
            "transaction_count",
            "spending_rank",
        )
    )


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase.

    Both windows have at most one row per month in each partition, regardless of purchase volume.
    """
    monthly_activity = aggregate_transactions(
        drop_null_rows(tx, "customer", "event_time"),
        "customer",
        truncate_to_month().alias("month"),
    )
    cohorts = (
        monthly_activity.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer"))
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), total("cents").alias("cents"))
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return cohorts.select(
        format_month("cohort").alias("cohort_month"),
        calendar_months_between("month", "cohort").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        money("cents").alias("total_revenue"),
    )


def customer_features(tx: DataFrame) -> DataFrame:
    """Build one row of behavioural features per customer, for campaigns and models.

    Active days require grouping by date, and the top category requires grouping by category. Two
    grouping sets compute both in one scan, and neither grows with the customer's transaction count.
    """
    partial_aggregates = (
        with_high_value_flag(tx)
        .withColumn("date", to_calendar_date())
        .groupingSets(
            [("customer", "date"), ("customer", "category")],
            "customer",
            "date",
            "category",
        )
        .agg(
            (grouping("date") == 0).alias("by_date"),
            count("*").alias("rows"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            total("revenue_cents").alias("cents"),
            F.sum("is_high_value").alias("high_value"),
            count_if(is_high_quantity()).alias("high_quantity"),
        )
    )
    tx_count, total_cents, high_value_count, high_quantity_count = (
        expr(f"sum({name}) FILTER (WHERE by_date)")
        for name in ("rows", "cents", "high_value", "high_quantity")
    )
    weekend_count = F.sum(when(is_weekend_day("date"), col("rows")).otherwise(0))
    top_category = expr(
        "min(struct(-rows, category)) FILTER (WHERE category IS NOT NULL)"
    )
    return partial_aggregates.groupBy("customer").agg(
        tx_count.alias("transaction_count"),
        F.min("first").alias("first_purchase"),
        F.max("last").alias("last_purchase"),
        money(total_cents).alias("total_spending"),
        count("date").alias("active_days"),
        top_category["category"].alias("top_category"),
        (weekend_count / tx_count).alias("weekend_share"),
        (high_value_count / tx_count).alias("high_value_share"),
        (high_quantity_count / tx_count).alias("high_quantity_share"),
    )


def _aggregate_spending(tx: DataFrame) -> DataFrame:
    return aggregate_transactions(tx, "customer").select(
        "customer",
        "cents",
        money("cents").alias("total_spending"),
        "transaction_count",
        money(mean_cents()).alias("avg_transaction"),
    )


def _aggregate_avg_spending(spending: DataFrame) -> DataFrame:
    return spending.agg(
        try_divide(total("cents"), count("cents") * 100).alias("avg_customer_spending"),
        floored_mean(total("cents"), count("cents")).alias("floored_mean"),
    )

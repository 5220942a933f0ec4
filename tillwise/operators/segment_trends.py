"""Category mix, migration and monthly history of customer segments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    last_day,
    lead,
    lit,
    size,
    sort_array,
    when,
)

from tillwise.functions.money import money, total
from tillwise.functions.times import format_month, truncate_to_month
from tillwise.operators import rfm
from tillwise.operators.enrichment import drop_null_rows
from tillwise.operators.segments import DEFAULT_RULES, SegmentRules, with_segment
from tillwise.scaling.joins import null_safe_join
from tillwise.scratch import materialize


def segment_category_mix(
    tx: DataFrame, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate customers, transactions and revenue by segment and category.

    Transactions are pre-aggregated to one row per customer and category. Segments are derived from
    that table and joined back to it, so a high-volume customer does not skew the join.
    """
    category_activity = materialize(rfm.customer_activity(tx, "category"))
    activity = materialize(rfm.merge_activity(category_activity.groupBy("customer")))
    values = rfm.with_recency(
        activity, rfm.latest_time_literal(activity, "last_purchase")
    )
    segments = with_segment(rfm.with_scores(values), rules).select(
        "customer", "segment"
    )
    return (
        null_safe_join(category_activity, segments, ["customer"], "inner")
        .groupBy("segment", "category")
        .agg(
            count("*").alias("customers"),
            F.sum("frequency").alias("transaction_count"),
            money(total("cents")).alias("total_revenue"),
        )
    )


def segment_migration(
    tx: DataFrame, days: int = 90, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Count customers by segment transition over the last ``days`` days of data.

    ``from_segment`` is null for customers with no purchases as of the earlier snapshot.
    """
    as_of = rfm.latest_time_literal(tx, "event_time")
    in_prior_snapshot = datediff(as_of, "event_time") >= days
    snapshots = when(col("old"), lit(["from", "to"])).otherwise(lit(["to"]))
    activity = materialize(
        rfm.merge_activity(
            rfm.customer_activity(tx, in_prior_snapshot.alias("old"))
            .withColumn("snapshot", explode(snapshots))
            .groupBy("snapshot", "customer")
        )
    )
    # Scores depend only on the order of recencies, so both snapshots can share a reference date.
    scores = rfm.with_scores(rfm.with_recency(activity, as_of), ["snapshot"])
    return (
        with_segment(scores, rules)
        .groupBy("customer")
        .agg(
            expr("max(segment) FILTER (WHERE snapshot = 'from') AS from_segment"),
            expr("max(segment) FILTER (WHERE snapshot = 'to') AS to_segment"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customers"))
    )


def monthly_segment_history(
    tx: DataFrame, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Count customers per segment as of the end of every month with sales.

    A customer's cumulative totals are materialized once per active month and forward-filled until
    their next active month. All months are then scored together, partitioned by month.
    """
    monthly = rfm.customer_activity(
        drop_null_rows(tx, "event_time"), truncate_to_month().alias("since")
    )
    customer_window = Window.partitionBy("customer").orderBy("since")
    cumulative = materialize(
        monthly.withColumns(
            {
                "frequency": F.sum("frequency").over(customer_window),
                "cents": F.sum("cents").over(customer_window),
                "until": lead("since").over(customer_window),
            }
        )
    )
    (months,) = cumulative.agg(
        sort_array(collect_set("since")).cast("array<string>")
    ).first()
    month_spine = lit(months).cast("array<date>")
    start = array_position(month_spine, col("since"))
    end = coalesce(array_position(month_spine, col("until")), size(month_spine) + 1)
    snapshots = cumulative.withColumn(
        "month", explode(F.slice(month_spine, start, end - start))
    )
    scores = rfm.with_scores(rfm.with_recency(snapshots, last_day("month")), ["month"])
    return (
        with_segment(scores, rules)
        .groupBy("month", "segment")
        .agg(count("*").alias("customers"))
        .withColumn("month", format_month("month"))
    )

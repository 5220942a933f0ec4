"""Region health: a composite score of revenue, transaction count and distinct customers.

The ranking windows run after aggregation, over one row per region.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import add_months, col, count, dense_rank, desc, lag, when

from tillwise.functions.labels import label_by_first_match
from tillwise.functions.times import format_month, truncate_to_month
from tillwise.operators.enrichment import drop_null_rows
from tillwise.operators.tallies import add_up, aggregate_transactions, with_measures

_KPI_COLUMNS = {
    "revenue": "total_revenue",
    "transaction": "transaction_count",
    "customer": "unique_customers",
}

SCOREBOARD_COLUMNS = (
    "region",
    *_KPI_COLUMNS.values(),
    "region_health_score",
    "health_status",
)


@dataclass(frozen=True)
class HealthScale:
    """Scoring parameters. The health score is the sum of ``base - rank`` over the three KPIs.

    The defaults assume four regions. With more, the lowest ranks score zero or less.
    """

    base: int = 5
    strong: int = 10
    moderate: int = 7


def region_metrics(tx: DataFrame, *by: Column | str) -> DataFrame:
    """Aggregate total and average revenue, transactions and exact distinct customers per region."""
    per_customer = aggregate_transactions(tx, *by, "region", "customer")
    group_keys = per_customer.columns[: len(by) + 1]
    per_region = add_up(
        per_customer.groupBy(*group_keys), count("customer").alias("unique_customers")
    )
    return with_measures(per_region).select(
        *group_keys, *_KPI_COLUMNS.values(), "avg_revenue"
    )


def region_kpi_ranks(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a descending dense rank for each KPI, with nulls last."""
    return metrics.withColumns(
        {
            f"{name}_rank": dense_rank().over(
                Window.partitionBy(*by).orderBy(desc(metric))
            )
            for name, metric in _KPI_COLUMNS.items()
        }
    )


def with_health(
    metrics: DataFrame, by: Sequence[str] = (), scale: HealthScale = HealthScale()
) -> DataFrame:
    """Add the KPI ranks and scores, ``region_health_score`` and ``health_status``."""
    scores = {
        f"{name}_score": scale.base - col(f"{name}_rank") for name in _KPI_COLUMNS
    }
    total_score = sum(scores.values())
    status_rules = [
        (total_score >= scale.strong, "Strong"),
        (total_score >= scale.moderate, "Moderate"),
    ]
    status = label_by_first_match(status_rules, "Needs Attention")
    return region_kpi_ranks(metrics, by).withColumns(
        {**scores, "region_health_score": total_score, "health_status": status}
    )


def region_health(tx: DataFrame, scale: HealthScale = HealthScale()) -> DataFrame:
    """Return each region's metrics, ranks, score and status, sorted by score descending."""
    scored = with_health(region_metrics(tx), scale=scale)
    return scored.orderBy(desc("region_health_score"), "region")


def monthly_region_health(
    tx: DataFrame, scale: HealthScale = HealthScale()
) -> DataFrame:
    """Score region health per calendar month, with the month-over-month change."""
    metrics = region_metrics(
        drop_null_rows(tx, "event_time"), truncate_to_month().alias("month")
    )
    region_window = Window.partitionBy("region").orderBy("month")
    score = col("region_health_score")
    is_consecutive_month = lag("month").over(region_window) == add_months("month", -1)
    return (
        with_health(metrics, ["month"], scale)
        .withColumn(
            "score_change",
            when(is_consecutive_month, score - lag(score).over(region_window)),
        )
        .select(
            format_month("month").alias("month"), *SCOREBOARD_COLUMNS, "score_change"
        )
    )

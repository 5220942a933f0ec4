"""Revenue per unit and category price rankings by region."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, rank

from tillwise.functions.money import money, split_cents_sql, divide_half_up, total
from tillwise.operators.tallies import is_aggregated


def revenue_per_unit(tx: DataFrame) -> DataFrame:
    """Return each transaction's revenue per unit, rounded to cents; null if quantity is zero."""
    return tx.select(
        *("id", "transaction_id", "region", "category", "revenue", "quantity"),
        money(_unit_cents()).alias("revenue_per_unit"),
    )


def with_unit_cents(tx: DataFrame) -> DataFrame:
    """Add ``unit_cents``, the revenue per unit in whole cents."""
    return tx.withColumn("unit_cents", _unit_cents())


def unit_revenue_aggregates() -> list[Column]:
    """Return the ``unit_cents`` aggregates that :func:`avg_unit_revenue` needs in aggregated input."""
    sums = [
        expr(f"sum({part}) AS unit_{name}")
        for name, part in split_cents_sql("unit_cents").items()
    ]
    return [*sums, F.count("unit_cents").alias("unit_count")]


def avg_unit_revenue(tx: DataFrame) -> DataFrame:
    """Compute mean revenue per unit by region and category, weighting transactions equally.

    ``tx`` may be pre-aggregated with :func:`unit_revenue_aggregates`.
    """
    if is_aggregated(tx):
        df = tx
        cents = F.sum("unit_coarse") + F.sum("unit_fine")
        count = F.sum("unit_count")
    else:
        df = with_unit_cents(tx)
        cents = total("unit_cents")
        count = F.count("unit_cents")
    mean = divide_half_up(cents, count)
    return df.groupBy("region", "category").agg(
        money(mean).alias("avg_revenue_per_unit")
    )


def category_rank(tx: DataFrame) -> DataFrame:
    """Rank each region's categories by mean revenue per unit; ties share a rank."""
    price_window = Window.partitionBy("region").orderBy(desc("avg_revenue_per_unit"))
    ranked = avg_unit_revenue(tx).withColumn("category_rank", rank().over(price_window))
    return ranked.orderBy("region", "category_rank", "category")


def top_category_per_region(ranks: DataFrame) -> DataFrame:
    """Select each region's most expensive category from :func:`category_rank`, including ties."""
    return (
        ranks.filter("category_rank = 1")
        .drop("category_rank")
        .orderBy("region", "category")
    )


def _unit_cents() -> Column:
    return divide_half_up(col("revenue_cents"), col("quantity"))

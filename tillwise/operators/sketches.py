"""Approximate aggregations using fixed-size sketches, to avoid the shuffle cost of exact ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
)

from tillwise.functions.money import money
from tillwise.functions.names import quoted
from tillwise.functions.times import format_month, truncate_to_month
from tillwise.operators.enrichment import drop_null_rows
from tillwise.scaling.joins import with_summary_columns

PERCENTILES = (0.25, 0.5, 0.75, 0.95, 0.99)


def customer_sketches(tx: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of distinct customers per region and month.

    The default precision uses at most 16 kB per sketch, with a standard error of 0.8%. Customer
    names are hashed first because the sketch would otherwise ignore empty strings.
    """
    return (
        drop_null_rows(tx, "customer")
        .groupBy("region", truncate_to_month().alias("month"))
        .agg(hll_sketch_agg(xxhash64("customer"), precision).alias("sketch"))
        .withColumn("month", format_month("month"))
    )


def unique_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers by region-month, region, month and overall."""
    sketches_by_grain = sketches.selectExpr(
        """
        stack(4, 'region_month', region, month, 'region', region, NULL, 'month', NULL, month,
                 'all', NULL, NULL) AS (grain, region, month)
        """,
        "sketch",
    )
    # Emit the overall row even when there are no customers.
    overall = sketches.sparkSession.sql("SELECT 'all' AS grain")
    return (
        sketches_by_grain.unionByName(overall, allowMissingColumns=True)
        .groupBy("grain", "region", "month")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("unique_customers"))
    )


def revenue_percentiles(
    tx: DataFrame,
    by: str = "category",
    fractions: Sequence[float] = PERCENTILES,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate revenue percentiles per group, with relative rank error at most ``1 / accuracy``."""
    return (
        tx.groupBy(quoted(by))
        .agg(
            count("revenue_cents").alias("value_count"),
            percentile_approx("revenue_cents", list(fractions), accuracy).alias(
                "estimates"
            ),
        )
        .select(
            quoted(by), "value_count", posexplode("estimates").alias("index", "cents")
        )
        .select(
            quoted(by),
            get(lit(list(fractions)), "index").alias("fraction"),
            "value_count",
            money("cents").alias("revenue_at"),
        )
    )


def frequent_customers(tx: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find customers with more than ``min_share`` of the transactions with a non-null customer.

    Shared till accounts are a typical example. A frequent-items sketch yields at most
    ``2 / min_share`` candidates with no false negatives. Only the candidates are then counted, so
    the long tail of infrequent customers is never shuffled.
    """
    customers = drop_null_rows(tx, "customer").select("customer")
    candidates = customers.freqItems(["customer"], min_share / 2).select(
        explode("customer_freqItems").alias("customer")
    )
    counts = (
        customers.join(broadcast(candidates), "customer", "semi")
        .groupBy("customer")
        .count()
    )
    return (
        with_summary_columns(counts, customers.agg(count("*").alias("all_rows")))
        .filter(col("count") > col("all_rows") * min_share)
        .select("customer", col("count").alias("estimated_count"))
    )

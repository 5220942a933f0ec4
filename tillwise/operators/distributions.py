"""Exact order statistics of revenue per category.

Because prices repeat, these analyses aggregate the ledger into a histogram of distinct amounts in
one scan and sort only the histogram.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from tillwise.functions.money import money, total
from tillwise.functions.names import quoted
from tillwise.operators.enrichment import drop_null_rows
from tillwise.scaling.joins import join_lookup, null_safe_join
from tillwise.scaling.quantiles import (
    doubled_medians,
    ntile_at_position,
    ntile_end_position,
)
from tillwise.scaling.slices import Ordering
from tillwise.scaling.windows import sliced_windows
from tillwise.scratch import materialize

# Scales the median absolute deviation to the standard deviation of normally distributed data.
MAD_TO_STDDEV = 1.4826


def revenue_histogram(tx: DataFrame, by: str) -> DataFrame:
    """Materialize the ``count`` of each distinct non-null ``revenue_cents`` value per group."""
    return materialize(
        drop_null_rows(tx, "revenue_cents").groupBy(quoted(by), "revenue_cents").count()
    )


def revenue_deciles(tx: DataFrame, by: str = "category", tiles: int = 10) -> DataFrame:
    """Return the count, range and total of each equal-frequency revenue decile per group.

    Tied amounts that span a decile boundary are split across the deciles they overlap.
    """
    (window,) = sliced_windows(
        revenue_histogram(tx, by),
        Ordering([by], ["revenue_cents"]),
        identity=[by, "revenue_cents"],
    )
    first_tile, last_tile = (
        ntile_at_position(pos, "group_size", tiles)
        for pos in ("position", "position + count - 1")
    )
    tile_start, tile_end = (
        ntile_end_position(tile, "group_size", tiles)
        for tile in ("decile - 1", "decile")
    )
    return (
        window.positions("count")
        .withColumn("decile", expr(f"explode(sequence({first_tile}, {last_tile}))"))
        .withColumn(
            "part",
            expr(
                f"least(position + count, {tile_end}) - greatest(position, {tile_start})"
            ),
        )
        .groupBy(quoted(by), "decile")
        .agg(
            F.sum("part").alias("transaction_count"),
            money(F.min("revenue_cents")).alias("min_revenue"),
            money(F.max("revenue_cents")).alias("max_revenue"),
            money(total("part * revenue_cents")).alias("total_revenue"),
        )
    )


def robust_anomalies(
    tx: DataFrame, by: str = "category", threshold: float = 3.0
) -> DataFrame:
    """Detect outliers by median and median absolute deviation (MAD), both robust to extreme values.

    A group in which most amounts are equal has a MAD of zero and yields no outliers. Medians are
    stored in half cents and MADs in quarter cents to keep both exact.
    """
    histogram = revenue_histogram(tx, by)
    medians = materialize(
        doubled_medians(histogram, [by], "revenue_cents", "median_halves")
    )
    doubled_deviation = 2 * col("revenue_cents") - col("median_halves")
    deviation_histogram = materialize(
        join_lookup(histogram, medians, [by], spread_by=["revenue_cents"])
        .groupBy(quoted(by), F.abs(doubled_deviation).alias("distance"))
        .agg(F.sum("count").alias("count"))
    )
    mads = doubled_medians(deviation_histogram, [by], "distance", "mad_quarters")
    baselines = null_safe_join(medians, mads.filter("mad_quarters > 0"), [by], "inner")
    robust_z = try_divide(2 * doubled_deviation, MAD_TO_STDDEV * col("mad_quarters"))
    return (
        join_lookup(tx, baselines, [by], "inner")
        .filter(F.abs(robust_z) > threshold)
        .select(
            *("id", quoted(by), "revenue"),
            (col("median_halves") / 200).alias(f"{by}_median"),
            (col("mad_quarters") / 400).alias(f"{by}_mad"),
            robust_z.alias("robust_z"),
        )
    )

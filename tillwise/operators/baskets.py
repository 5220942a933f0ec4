"""Market basket analysis on product categories.

A basket is a set of categories, so its size is bounded by the catalogue, not by purchase volume.
"""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    explode,
    lit,
    size,
    sort_array,
    try_divide,
)

from tillwise import settings
from tillwise.functions.times import to_calendar_date
from tillwise.operators.enrichment import drop_null_rows
from tillwise.scaling.joins import with_summary_columns
from tillwise.scratch import materialize


def category_affinity(tx: DataFrame) -> DataFrame:
    """Compute confidence and lift for each ordered category pair, with a basket per customer-day.

    Identical baskets are pre-aggregated, so only distinct baskets are exploded into pairs.
    """
    basket_counts = materialize(
        drop_null_rows(tx, "customer", "category", "event_time")
        .groupBy("customer", to_calendar_date())
        .agg(sort_array(collect_set("category")).alias("basket"))
        .groupBy("basket")
        .count()
    )
    basket_items = basket_counts.withColumn("category", explode("basket"))
    category_counts = basket_items.groupBy("category").agg(
        F.sum("count").alias("baskets")
    )
    pair_counts = (
        basket_items.withColumn(
            "other_category", explode(array_remove("basket", col("category")))
        )
        .groupBy("category", "other_category")
        .agg(F.sum("count").alias("baskets_both"))
        .join(category_counts, "category")
        .join(category_counts.toDF("other_category", "other_baskets"), "other_category")
    )
    return with_summary_columns(
        pair_counts, basket_counts.agg(F.sum("count").alias("all_baskets"))
    ).selectExpr(
        *("category", "other_category", "baskets_both"),
        "baskets_both / baskets AS confidence",
        "double(baskets_both) * all_baskets / (double(baskets) * other_baskets) AS lift",
    )


def frequent_category_sets(tx: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Find category itemsets of any size bought by at least a ``min_support`` share of customers."""
    baskets = materialize(
        drop_null_rows(tx, "customer", "category")
        .groupBy("customer")
        .agg(collect_set("category").alias("items"))
        .select("items")
    )
    customer_count = baskets.count()
    if customer_count:
        # FPGrowth computes ceil(support * count) in floating point, where 0.05 * 60 exceeds 3.
        min_count = ceil(Fraction(str(min_support)) * customer_count)
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / customer_count,
            numPartitions=settings.shuffle_partitions(tx.sparkSession),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    else:
        itemsets = baskets.withColumn("freq", lit(0).cast("long"))
    return itemsets.select(
        sort_array("items").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("customers"),
        try_divide("freq", lit(customer_count)).alias("support"),
    )

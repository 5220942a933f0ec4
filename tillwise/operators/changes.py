"""Change data capture (CDC) semantics for the change feed.

For each id, the change with the highest ``change_id`` wins: a void deletes the row, and any other
change upserts the full row. Out-of-order and duplicate messages therefore do not affect the result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from tillwise.schemas import LEDGER_COLUMNS

NEW, VOID = "new", "void"


def filter_new_purchases(feed: DataFrame) -> DataFrame:
    """Filter the feed to new purchases, excluding corrections and voids."""
    return feed.filter(col("change_type") == NEW)


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest ledger columns for each id, with ``last_change_id`` and ``is_void``.

    Spark deduplicates map-side, so each task shuffles only its latest change per id.
    """
    latest_first_window = Window.partitionBy("id").orderBy(desc("change_id"))
    return (
        feed.withColumn("age", row_number().over(latest_first_window))
        .filter("age = 1")
        .select(
            *LEDGER_COLUMNS,
            col("change_id").alias("last_change_id"),
            (col("change_type") == VOID).alias("is_void"),
        )
    )


def apply_feed(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the ledger with all upserts and deletes applied, without persisting anything."""
    upserts = get_latest_changes(feed).filter("NOT is_void").select(*LEDGER_COLUMNS)
    unchanged = ledger.select(*LEDGER_COLUMNS).join(
        feed.select("id").distinct(), "id", "anti"
    )
    return unchanged.unionByName(upserts)

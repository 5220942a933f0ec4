"""Streaming jobs that compute per-customer purchase metrics.

Rows are partially aggregated within each task before the shuffle, so a skewed key (such as a
shared till account with a large share of all purchases) sends only a few rows to its state.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    lag,
    lit,
    struct,
    unix_date,
    window,
)
from pyspark.sql.internal import InternalFunction
from pyspark.sql.streaming import DataStreamWriter

from tillwise.functions.money import money, total
from tillwise.functions.times import to_calendar_date
from tillwise.operators import rfm
from tillwise.operators.enrichment import enrich, drop_null_rows
from tillwise.operators.histories import with_trend
from tillwise.operators.rankings import TIME_ORDER
from tillwise.scaling.joins import null_safe_join
from tillwise.sources.layered import KeyedTable, AggregateTable
from tillwise.streaming.base import StreamJob

_PURCHASE_FIELDS = (*TIME_ORDER, "revenue_cents")
_WINDOW_KEYS = ("customer", "window_start")


def _upsert_into(table: KeyedTable, aggregated_df: DataFrame) -> DataStreamWriter:
    """Upsert the groups updated by each micro-batch into ``table``. Replays are idempotent."""
    return aggregated_df.writeStream.outputMode("update").foreachBatch(table.add)


class LiveRfmValues(StreamJob):
    """Maintains recency, frequency and monetary (RFM) values for each customer.

    Recency is computed at read time, because storing it would mean updating every customer daily.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.customers = KeyedTable(spark, f"{self.root}/customers", ["customer"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return _upsert_into(self.customers, rfm.customer_activity(enrich(stream)))

    def result(self) -> DataFrame:
        activity_df = self.customers.read()
        rfm_df = rfm.with_recency(
            activity_df, rfm.latest_time_literal(activity_df, "last_purchase")
        )
        return rfm_df.select("customer", "last_purchase", *rfm.VALUE_COLUMNS)


class LatestPurchaseChange(StreamJob):
    """Tracks the revenue change between each customer's latest and previous purchase.

    The state holds each customer's last two purchases by event time, so late rows are ordered
    correctly. It is kept in Spark's state store, so a micro-batch reads and writes state only for
    the customers it contains.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.customers = KeyedTable(spark, f"{self.root}/customers", ["customer"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_df = drop_null_rows(
            enrich(stream), "customer", "revenue_cents", "event_time"
        )
        return _upsert_into(self.customers, _track_last_two_purchases(valid_df))

    def result(self) -> DataFrame:
        return self._report(self.customers.read())

    def changed_customers(self) -> DataFrame:
        """Return the result rows for customers with a purchase in the last micro-batch."""
        return self._report(self.customers.last_batch())

    @staticmethod
    def _report(customers_df: DataFrame) -> DataFrame:
        latest_df = customers_df.selectExpr(
            "customer",
            "inline(slice(last_two, 1, 1))",
            "get(last_two, 1).revenue_cents AS prev_cents",
        )
        return with_trend(latest_df).select(
            *("customer", "id", "event_time", money("revenue_cents").alias("revenue")),
            *("previous_revenue", "revenue_change", "purchase_trend"),
        )


class CustomerSessions(StreamJob):
    """Sessionizes each customer's purchases, ending a session at a gap of over ``gap_minutes``.

    Spark's session windows would need a watermark, which drops late rows, and would sort all of a
    customer's rows in one task. Instead, purchases are pre-aggregated into tumbling windows
    (*slots*) as long as the gap. A slot cannot span two sessions, so each session is a sequence of
    slots, and a late purchase can simply merge two sessions. The number of slots per customer is
    bounded by the time range, regardless of purchase volume.
    """

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 30):
        super().__init__(spark, root)
        self.slots = AggregateTable(
            spark,
            f"{self.root}/slots",
            keys=["customer", "slot"],
            merges={"first": "min", "last": "max", "purchases": "sum", "cents": "sum"},
        )
        self._gap = f"{gap_minutes} minutes"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        purchases_df = drop_null_rows(enrich(stream), "customer", "event_time")
        projected_df = purchases_df.select("customer", "event_time", "revenue_cents")
        return projected_df.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        customer_window = Window.partitionBy("customer").orderBy("slot")
        inactivity_gap = col("first") - lag("last").over(customer_window)
        return (
            self.slots.read()
            .withColumn("opens_visit", inactivity_gap > expr(f"INTERVAL {self._gap}"))
            .withColumn("visit", count_if("opens_visit").over(customer_window))
            .groupBy("customer", "visit")
            .agg(
                F.min("first").alias("visit_start"),
                F.max("last").alias("visit_end"),
                F.sum("purchases").alias("transaction_count"),
                money(F.sum("cents")).alias("total_revenue"),
            )
            .drop("visit")
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.slots.has_batch(batch_id):
            return
        slot = window("event_time", self._gap)["start"].alias("slot")
        slot_totals_df = batch_df.groupBy("customer", slot).agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            count("*").alias("purchases"),
            total("revenue_cents").alias("cents"),
        )
        self.slots.add(slot_totals_df, batch_id)


class PurchaseBursts(StreamJob):
    """Flags possible card misuse: many credit card purchases by a customer in a sliding window.

    Late rows must not be dropped, so a windowed aggregation would have unbounded state. This job
    uses no streaming state. It appends partial aggregates per customer and tumbling window
    (*slot*), sorted by date, and recomputes only the sliding windows affected by a micro-batch,
    reading only the relevant dates. Counts only increase, so alerts are updated but never retracted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_purchases: int = 5,
        slot_minutes: int = 5,
        slots_per_window: int = 2,
    ):
        super().__init__(spark, root)
        self.slots = AggregateTable(
            spark,
            f"{self.root}/slots",
            keys=["date", "customer", "slot"],
            merges={"purchases": "sum", "cents": "sum"},
            sorted_by=["date"],
        )
        self.alerts = KeyedTable(spark, f"{self.root}/alerts", _WINDOW_KEYS)
        self._min_purchases = min_purchases
        self._slot_length = f"{slot_minutes} minutes"
        self._reach = slots_per_window - 1

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        credit_card_df = enrich(stream.filter("payment_method = 'credit_card'"))
        purchases_df = drop_null_rows(credit_card_df, "customer", "event_time")
        projected_df = purchases_df.select("customer", "event_time", "revenue_cents")
        return projected_df.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.slots.has_batch(batch_id):
            slot = window("event_time", self._slot_length)["start"].alias("slot")
            slot_totals_df = batch_df.groupBy("customer", slot).agg(
                count("*").alias("purchases"), total("revenue_cents").alias("cents")
            )
            self.slots.add(
                slot_totals_df.withColumn("date", to_calendar_date("slot")), batch_id
            )
        if not self.alerts.has_batch(batch_id):
            self.alerts.add(self._recount(self.slots.last_batch()), batch_id)

    def _recount(self, updated_df: DataFrame) -> DataFrame:
        """Recompute alerts for the sliding windows that contain a slot in ``updated_df``."""

        def explode_windows(slots_df: DataFrame, max_offset: int) -> DataFrame:
            offsets_df = slots_df.withColumn(
                "step", explode(lit(list(range(-self._reach, max_offset + 1))))
            )
            window_start = expr(f"slot + step * INTERVAL {self._slot_length}")
            return offsets_df.withColumn("window_start", window_start)

        nearby_slots_df = explode_windows(
            updated_df.select("slot").distinct(), max_offset=self._reach
        )
        # Collect epoch days, because a window may fall outside the range of Python's date type.
        (epoch_days,) = nearby_slots_df.agg(
            collect_set(unix_date(to_calendar_date("window_start")))
        ).first()
        dates = [date_from_unix_date(lit(day)) for day in epoch_days]
        slot_totals_df = explode_windows(
            self.slots.read().filter(col("date").isin(dates)), max_offset=0
        )
        return (
            null_safe_join(
                slot_totals_df,
                explode_windows(updated_df, max_offset=0).select(*_WINDOW_KEYS),
                _WINDOW_KEYS,
                "semi",
            )
            .groupBy(*_WINDOW_KEYS)
            .agg(
                F.sum("purchases").alias("transaction_count"),
                money(total("cents")).alias("total_revenue"),
            )
            .filter(col("transaction_count") >= self._min_purchases)
        )


def _track_last_two_purchases(purchases_df: DataFrame) -> DataFrame:
    """Aggregate each customer's two most recent purchases into ``last_two``, latest first.

    Partial aggregation keeps at most two purchases per customer in each task before the shuffle.
    """
    return purchases_df.groupBy("customer").agg(
        _collect_top_k(struct(*_PURCHASE_FIELDS), 2).alias("last_two")
    )


def _collect_top_k(column: Column, k: int) -> Column:
    """Collect the ``k`` largest values in descending order, buffering at most ``k`` values.

    This aggregate is built into Spark but is not exposed by ``pyspark.sql.functions``.
    """
    invoke_internal = InternalFunction._invoke_internal_function_over_columns
    ascending = lit(False)
    return invoke_internal("collect_top_k", column, lit(k), ascending)

"""Full version history of transactions, for audits and point-in-time reporting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwise.operators.changes import VOID, get_latest_changes
from tillwise.scaling.slices import Ordering
from tillwise.scaling.windows import sliced_windows
from tillwise.schemas import FEED_SCHEMA, LEDGER_COLUMNS, PURCHASE_COLUMNS
from tillwise.scratch import materialized
from tillwise.sources.layered import LayeredTable

LOADED = "loaded"


class LedgerHistory:
    """An append-only log of the initial load and all deduplicated change events.

    Version numbers and validity intervals are derived from adjacent versions at read time, so
    late-arriving events are ordered correctly even though each batch writes only its own rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.log = LayeredTable(spark, root, sorted_by=["change_id"])

    def create(self, ledger: DataFrame) -> None:
        """Store the initial load as the first versions, unless the history already exists."""
        if self.log.is_empty():
            cdc_fields = ("bigint(NULL)", "cast(NULL AS timestamp_ntz)", f"'{LOADED}'")
            self.log.add(
                ledger.selectExpr(*cdc_fields, *LEDGER_COLUMNS).toDF(
                    *FEED_SCHEMA.names
                ),
                0,
            )

    def apply(self, feed: DataFrame) -> None:
        """Append new change events, scanning only the batch's change id range for duplicates."""
        events = feed.select(*FEED_SCHEMA.names).distinct()
        min_id, max_id = feed.agg(F.min("change_id"), F.max("change_id")).first()
        existing = self.log.read().filter(col("change_id").between(min_id, max_id))
        with materialized(events.join(existing, "change_id", "anti")) as new_events:
            if not new_events.isEmpty():
                self.log.add(new_events, self.log.layers.note("batch") + 1)

    def versions(self) -> DataFrame:
        """Return the SCD Type 2 history of each id, with versions numbered from 1.

        The initially loaded row comes first, followed by change events in ``change_id`` order. A
        version is valid from its event's ``sent_at`` until that of the next event. The latest
        version is current unless it is a void.
        """
        with_sort_keys = self.log.read().selectExpr(
            "*", "change_id IS NULL AS _is_loaded", "~change_id AS _age"
        )
        (window,) = sliced_windows(
            with_sort_keys,
            Ordering(["id"], ["_is_loaded", "_age"]),
            identity=["id", "change_id"],
        )
        return window.positions(valid_to="sent_at").selectExpr(
            "id",
            "int(group_size - position) AS version",
            *("change_id", "change_type", "sent_at AS valid_from", "valid_to"),
            f"position = 0 AND change_type != '{VOID}' AS is_current",
            *PURCHASE_COLUMNS,
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the ledger with only the events sent by a timezone-naive timestamp applied."""
        was_sent = col("sent_at") <= lit(timestamp.isoformat()).cast("timestamp_ntz")
        events = self.log.read().filter(was_sent | col("change_id").isNull())
        return get_latest_changes(events).filter("NOT is_void").select(*LEDGER_COLUMNS)

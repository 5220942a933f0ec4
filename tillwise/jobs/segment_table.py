"""The customer segment table consumed by campaign tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.rfm import rfm_scores
from tillwise.operators.segments import DEFAULT_RULES, SegmentRules, with_segment
from tillwise.scaling.joins import null_safe_join
from tillwise.scratch import materialize
from tillwise.sources.versioned import VersionedTable


class SegmentTable:
    """A versioned table with one ``segment`` per ``customer``."""

    def __init__(
        self, spark: SparkSession, root: str, rules: SegmentRules = DEFAULT_RULES
    ):
        self.table = VersionedTable(spark, root)
        self._rules = rules

    def create(self, transactions: DataFrame) -> None:
        """Store the initial segments, unless the table already exists."""
        if not self.table.latest():
            self.table.replace(self._segments(transactions))

    def refresh(self, transactions: DataFrame) -> DataFrame:
        """Upsert and delete rows to match the given transactions, and return the changes.

        All customers are rescored because quartiles are relative: one purchase can change other
        customers' segments. ``old_segment`` is null for a new customer and ``new_segment`` is null
        for a deleted one. Nothing is written if there are no changes.
        """
        existing = self.table.read()
        combined = existing.withColumnRenamed("segment", "old").unionByName(
            self._segments(transactions).withColumnRenamed("segment", "new"),
            allowMissingColumns=True,
        )
        changes = materialize(
            combined.groupBy("customer")
            .agg(F.max("old").alias("old_segment"), F.max("new").alias("new_segment"))
            .filter("old_segment IS DISTINCT FROM new_segment")
        )
        if not changes.isEmpty():
            unchanged = null_safe_join(existing, changes, ["customer"], "anti")
            upserts = changes.selectExpr("customer", "new_segment AS segment")
            self.table.replace(
                unchanged.unionByName(upserts.filter("segment IS NOT NULL"))
            )
        return changes

    def _segments(self, transactions: DataFrame) -> DataFrame:
        return with_segment(rfm_scores(transactions), self._rules).select(
            "customer", "segment"
        )

"""Backfill the enriched transaction history into a dataset partitioned by month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillwise.functions.money import money, total
from tillwise.operators.enrichment import enrich
from tillwise.schemas import ENRICHED_COLUMNS
from tillwise.sources.versioned import VerificationFailed, VersionedTable

UNKNOWN_MONTH = "unknown"


class MonthlyBackfill:
    """Resumable backfill that writes, verifies and commits a batch of monthly partitions per step.

    An interrupted step commits nothing, so its partially written partitions are never read and the
    next run rewrites them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, partition_by="month")

    def finished(self) -> dict[str, int]:
        """Return the verified row count of each committed month."""
        return self.table.note("finished", {})

    def run(
        self,
        ledger_df: DataFrame,
        months_per_step: int = 12,
        max_months: int | None = None,
    ) -> list[str]:
        """Backfill up to ``max_months`` pending months and return the months processed.

        A committed month is rewritten only if its source row count has changed.
        """
        if not self.table.latest():
            self.table.replace_partitions(
                _enrich_with_month(ledger_df), [], finished={}
            )
        source_counts = _count_rows_by_month(_enrich_with_month(ledger_df))
        committed_counts = self.finished()
        pending = sorted(
            m
            for m in source_counts | committed_counts
            if source_counts.get(m) != committed_counts.get(m)
        )
        pending = pending[:max_months]
        for start in range(0, len(pending), months_per_step):
            self._store(
                ledger_df, pending[start : start + months_per_step], source_counts
            )
        return pending

    def summary(self) -> DataFrame:
        """Return the row count and revenue per month of the stored table."""
        revenue = money(total("revenue_cents")).alias("total_revenue")
        return (
            self.table.read()
            .groupBy("month")
            .agg(F.count("*").alias("row_count"), revenue)
        )

    def _store(
        self, ledger_df: DataFrame, months: list[str], source_counts: dict[str, int]
    ) -> None:
        expected_counts = {
            month: source_counts[month] for month in months if month in source_counts
        }

        def verify_row_counts(written_df: DataFrame) -> None:
            if (actual_counts := _count_rows_by_month(written_df)) != expected_counts:
                raise VerificationFailed(
                    f"Stored {actual_counts} rows per month instead of {expected_counts}"
                )

        batch_df = _enrich_with_month(
            ledger_df.filter(_month_pushdown_filter(months))
        ).filter(col("month").isin(months))
        retained_counts = {
            month: count
            for month, count in self.finished().items()
            if month not in months
        }
        self.table.replace_partitions(
            batch_df,
            months,
            check=verify_row_counts,
            finished=retained_counts | expected_counts,
        )


def _enrich_with_month(ledger_df: DataFrame) -> DataFrame:
    month = expr(f"if(event_time IS NULL, '{UNKNOWN_MONTH}', left(timestamp, 7))")
    return enrich(ledger_df).select(
        *ENRICHED_COLUMNS, "revenue_cents", month.alias("month")
    )


def _month_pushdown_filter(months: list[str]) -> Column:
    """Build a range filter on the raw timestamp string, so pushdown skips other months' files."""
    if UNKNOWN_MONTH in months:
        return lit(True)
    return col("timestamp").between(min(months), f"{max(months)}-99")


def _count_rows_by_month(df: DataFrame) -> dict[str, int]:
    return {month: count for month, count in df.groupBy("month").count().collect()}

"""Incrementally maintained table of monthly revenue per region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillwise.functions.money import MAX_EXACT_CENTS, money
from tillwise.functions.times import format_month, truncate_to_month
from tillwise.jobs.ledger_table import LedgerTable
from tillwise.operators.enrichment import enrich
from tillwise.operators.tallies import aggregate_transactions
from tillwise.scratch import materialized
from tillwise.sources.versioned import VersionedTable

_GROUP_KEYS = ("region", "month", "magnitude")
_SUM_COLUMNS = ("coarse", "fine", "priced_count", "transaction_count")


class MonthlyRevenue:
    """Revenue totals partitioned by month, derived from a stored ledger.

    The totals record the ledger version they were computed from. A refresh subtracts the before
    images of rows changed since that version and adds their after images. The next batch therefore
    recovers from a failure between the ledger and totals commits, and replays are idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.ledger = LedgerTable(spark, f"{root}/ledger")
        self.totals = VersionedTable(spark, f"{root}/totals", partition_by="month")

    def create(self, ledger: DataFrame) -> None:
        """Store the ledger and its totals, unless they already exist."""
        self.ledger.create(ledger)
        if not self.totals.latest():
            version = self.ledger.table.latest().number
            self.totals.replace(
                _repartition_by_month(_aggregate_totals(self.ledger.read())),
                ledger_version=version,
            )

    def apply(self, feed: DataFrame) -> None:
        """Merge a batch of change events into the ledger and refresh the totals."""
        self.ledger.merge(feed)
        self.catch_up()

    def catch_up(self) -> None:
        """Overwrite the month partitions whose totals differ in the latest ledger version."""
        synced_version = self.totals.note("ledger_version")
        latest_version = self.ledger.table.latest().number
        if synced_version == latest_version:
            return
        before, after = self.ledger.changes_since(synced_version)
        added = _aggregate_totals(after)
        removed = _aggregate_totals(before, sign=-1)
        has_changed = " OR ".join(f"{name} != 0" for name in _SUM_COLUMNS)
        with materialized(_merge_totals(added, removed).filter(has_changed)) as deltas:
            months = [month for (month,) in deltas.select("month").distinct().collect()]
            updated = _merge_totals(self.totals.read(months), deltas).filter(
                "transaction_count > 0"
            )
            self.totals.replace_partitions(
                _repartition_by_month(updated), months, ledger_version=latest_version
            )

    def read(self) -> DataFrame:
        """Return revenue and transaction count per region and month (null for undated rows)."""
        cents = expr("sum(coarse + fine) FILTER (WHERE priced_count > 0)")
        return (
            self.totals.read()
            .groupBy("region", "month")
            .agg(
                money(cents).alias("total_revenue"),
                F.sum("transaction_count").alias("transaction_count"),
            )
        )


def _aggregate_totals(ledger: DataFrame, sign: int = 1) -> DataFrame:
    """Aggregate the ledger by region and month, multiplying the totals by ``sign``.

    Amounts too large to sum exactly are grouped separately by magnitude, so that correcting one
    leaves no rounding error in the other totals.
    """
    abs_cents = "abs(revenue_cents)"
    magnitude = expr(
        f"if({abs_cents} > {MAX_EXACT_CENTS}, rint(log2({abs_cents})), 0) AS magnitude"
    )
    return aggregate_transactions(
        enrich(ledger), "region", truncate_to_month().alias("month"), magnitude
    ).select(
        "region",
        format_month("month").alias("month"),
        "magnitude",
        *[expr(f"{sign} * coalesce({name}, 0) AS {name}") for name in _SUM_COLUMNS],
    )


def _merge_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    return left.unionByName(right).groupBy(*_GROUP_KEYS).agg(*sums)


def _repartition_by_month(totals: DataFrame) -> DataFrame:
    """Repartition so that each month is written as a single file."""
    return totals.repartition("month")

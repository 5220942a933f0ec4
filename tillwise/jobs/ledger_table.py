"""The persisted ledger table, updated by merging in the change feed."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, percentile_approx

from tillwise.operators.changes import get_latest_changes
from tillwise.schemas import LEDGER_COLUMNS
from tillwise.scratch import materialized
from tillwise.sources.versioned import Version, VersionedTable

MAX_INITIAL_BUCKETS = 4096
PENDING_BUCKET = -1

_MIN_BUCKETS = 8
_STORED_COLUMNS = (*LEDGER_COLUMNS, "last_change_id", "is_void")


class LedgerTable:
    """A merge-on-read ledger table, range-partitioned by id into evenly sized buckets.

    A merge appends only the changed rows as a delta, which readers apply on top of the base
    buckets. Once the deltas exceed ``fold_share`` of the ledger, the next merge first compacts them
    into the affected buckets, which bounds write amplification.

    A voided row is kept as a tombstone with its ``last_change_id``, so that an older, late-arriving
    event cannot restore it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fold_share: float = 0.1,
        max_deltas: int = 16,
    ):
        self.table = VersionedTable(spark, root, partition_by="bucket")
        self._fold_share = fold_share
        self._max_deltas = max_deltas

    def create(self, ledger: DataFrame, rows_per_bucket: int = 5_000_000) -> None:
        """Store the initial ledger, unless the table already exists."""
        if self.table.latest():
            return
        row_count = ledger.count()
        num_buckets = min(
            max(row_count // rows_per_bucket, _MIN_BUCKETS), MAX_INITIAL_BUCKETS
        )
        boundaries = _compute_bucket_boundaries(ledger, num_buckets)
        initial_rows = ledger.selectExpr(
            *LEDGER_COLUMNS, "bigint(NULL) AS last_change_id", "false AS is_void"
        )
        self.table.replace(
            _repartition_by_bucket(_with_bucket(initial_rows, boundaries)),
            borders=boundaries,
            bucket_rows=max(rows_per_bucket, row_count // num_buckets),
            size=row_count,
            deltas=[],
        )

    def merge(self, feed: DataFrame) -> None:
        """Apply change events. Nothing is written if no event is newer than its stored row."""
        version = self.table.latest()
        applied = (
            self.table.read([PENDING_BUCKET, *_get_affected_buckets(feed, version)])
            .filter("last_change_id IS NOT NULL")
            .join(feed.select("id").distinct(), "id", "semi")
            .groupBy("id")
            .agg(F.max("last_change_id").alias("applied_id"))
        )
        unapplied = (
            get_latest_changes(feed)
            .join(applied, "id", "left")
            .filter("applied_id IS NULL OR applied_id < last_change_id")
        )
        with materialized(unapplied.select(*_STORED_COLUMNS)) as updates:
            if row_count := updates.count():
                self._compact()
                delta_sizes = [*self.table.note("deltas"), row_count]
                self.table.append(
                    updates.withColumn("bucket", lit(PENDING_BUCKET)),
                    deltas=delta_sizes,
                )

    def read(self) -> DataFrame:
        """Return the non-voided rows, each with the id of its last applied change, if any."""
        return _drop_voided(self._resolved(self.table.latest()))

    def changes_since(self, version_number: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images of the rows changed since the given version."""
        versions = [
            self.table.version(n)
            for n in range(version_number, self.table.latest().number + 1)
        ]
        delta_folders = [
            new.folders[-1]
            for old, new in zip(versions, versions[1:])
            if len(new.notes["deltas"]) > len(old.notes["deltas"])
        ]
        changed_ids = self.table.read_folders(delta_folders).select("id")
        return tuple(
            _drop_voided(self._resolved(versions[i], changed_ids)) for i in (0, -1)
        )

    def _resolved(self, version: Version, ids: DataFrame | None = None) -> DataFrame:
        """Return one row per id, including tombstones. With ``ids``, read only their buckets."""
        all_buckets = range(len(version.notes["borders"]) + 1)
        base = self.table.read(
            all_buckets if ids is None else _get_affected_buckets(ids, version), version
        )
        pending = self.table.read([PENDING_BUCKET], version)
        if ids is not None:
            base, pending = (df.join(ids, "id", "semi") for df in (base, pending))
        return _merge_on_read(base, pending, len(version.notes["deltas"]))

    def _compact(self) -> None:
        delta_sizes = self.table.note("deltas")
        if sum(delta_sizes) > self._fold_share * self.table.note("size"):
            self._fold()
        elif len(delta_sizes) >= self._max_deltas:
            # Size-tiered compaction: merge similar sizes to avoid repeatedly rewriting large deltas.
            count = 2
            while count < len(delta_sizes) and delta_sizes[-count - 1] <= sum(
                delta_sizes[-count:]
            ):
                count += 1
            compacted_sizes = [*delta_sizes[:-count], sum(delta_sizes[-count:])]
            self.table.rewrite_newest(count, _get_latest_per_id, deltas=compacted_sizes)

    def _fold(self) -> None:
        """Compact deltas into their buckets, splitting the last bucket as new ids fill it."""
        version = self.table.latest()
        pending = self.table.read([PENDING_BUCKET])
        metadata = version.notes
        affected_buckets = _get_affected_buckets(pending, version)
        base = self.table.read(affected_buckets)
        boundaries = metadata["borders"]
        merged = _merge_on_read(base, pending, len(metadata["deltas"]))
        last_bucket = _with_bucket(merged, boundaries).filter(
            col("bucket") == len(boundaries)
        )
        if (num_buckets := last_bucket.count() // metadata["bucket_rows"]) > 1:
            boundaries = sorted(
                {*boundaries, *_compute_bucket_boundaries(last_bucket, num_buckets)}
            )
        self.table.replace_partitions(
            _repartition_by_bucket(_with_bucket(merged, boundaries)),
            [
                PENDING_BUCKET,
                *affected_buckets,
                *range(len(metadata["borders"]) + 1, len(boundaries) + 1),
            ],
            borders=boundaries,
            size=metadata["size"] + merged.count() - base.count(),
            deltas=[],
        )


def _merge_on_read(base: DataFrame, pending: DataFrame, num_deltas: int) -> DataFrame:
    if num_deltas:
        latest = _get_latest_per_id(pending) if num_deltas > 1 else pending
        base = base.join(pending.select("id"), "id", "anti").unionByName(latest)
    return base.select(*_STORED_COLUMNS)


def _get_latest_per_id(rows: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(desc("last_change_id"))
    )
    return rows.withColumn("_age", row_number).filter("_age = 1").drop("_age")


def _drop_voided(rows: DataFrame) -> DataFrame:
    return rows.filter("NOT is_void").drop("is_void")


def _compute_bucket_boundaries(rows: DataFrame, num_buckets: int) -> list[float]:
    """Return approximate id quantiles, which split the rows evenly even with outlier ids."""
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    (quantiles,) = rows.agg(
        percentile_approx("id", probabilities, 20 * num_buckets)
    ).first()
    return sorted(set(map(float, quantiles or [0])))


def _with_bucket(rows: DataFrame, boundaries: Sequence[float]) -> DataFrame:
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="id", outputCol="_found"
    )
    return (
        bucketizer.transform(rows)
        .withColumn("bucket", expr("int(_found)"))
        .drop("_found")
    )


def _get_affected_buckets(rows: DataFrame, version: Version) -> list[int]:
    bucketed = _with_bucket(rows.select("id"), version.notes["borders"])
    return [bucket for (bucket,) in bucketed.select("bucket").distinct().collect()]


def _repartition_by_bucket(rows: DataFrame) -> DataFrame:
    """Rebalance by bucket, so each is written by one task, or by several if it is large."""
    return rows.hint("rebalance", "bucket")

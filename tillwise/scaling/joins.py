"""Helpers for joining aggregates and lookup tables to detail rows.

Every analysis treats null as a separate group, so all joins in this module are null-safe.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tillwise import settings
from tillwise.functions.names import quoted

_MIN_SALTS, _MAX_SALTS = 16, 1000

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_HASH_JOIN_LIMIT = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

# Matches the default advisory partition size, since Spark ignores a threshold below that size.
_HASH_JOIN_BYTES = 64 * 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe key equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def with_summary_columns(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row using one scalar subquery."""
    return df.select("*", inline(array(summary.select(struct("*")).scalar())))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = ("id",),
    count_col: str | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table that is expected to be small.

    The lookup is evaluated eagerly to measure its size. If it is within the broadcast limits, it is
    broadcast and ``df`` is not shuffled. Otherwise the join falls back to :func:`salted_join`. If
    ``keys`` is empty, the lookup must have exactly one row.
    """
    if not keys:
        return with_summary_columns(df, lookup)
    broadcast_df = materialize_if_broadcastable(lookup)
    if broadcast_df is None:
        return salted_join(df, lookup, keys, how, spread_by, count_col)
    return null_safe_join(df, broadcast(broadcast_df), keys, how)


def join_lookup_with_counts(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Left join a lookup that has one row per key and the key's row count in ``count_col``.

    Like :func:`join_lookup`, but if the lookup has too many rows to broadcast, its most frequent
    keys are still broadcast. ``df`` is then scanned twice, but only rows with the remaining keys
    are shuffled.
    """
    if (broadcast_df := materialize_if_broadcastable(lookup)) is not None:
        return null_safe_join(df, broadcast(broadcast_df), keys)
    max_rows = settings.BROADCAST_MAX_ROWS.value(df.sparkSession)
    hot_lookup = (
        materialize_if_broadcastable(lookup.orderBy(desc(count_col)).limit(max_rows))
        if max_rows
        else None
    )
    if hot_lookup is None:
        return salted_join(df, lookup, keys, "left", ["id"], count_col)
    unmatched_df = null_safe_join(df, broadcast(hot_lookup), keys, "anti")
    return null_safe_join(df, broadcast(hot_lookup), keys, "inner").unionByName(
        salted_join(unmatched_df, lookup, keys, "left", ["id"], count_col)
    )


def materialize_if_broadcastable(lookup: DataFrame) -> DataFrame | None:
    """Return a materialized copy of ``lookup`` if it is within the broadcast limits, else ``None``.

    Row count and byte size are computed on the cluster. If either exceeds its limit, only one row
    is collected to the driver.
    """
    spark = lookup.sparkSession
    max_rows = settings.BROADCAST_MAX_ROWS.value(spark)
    max_bytes = settings.BROADCAST_MAX_BYTES.value(spark)
    row_bytes_sql = " + ".join(map(_estimate_size_sql, lookup.schema))
    within_limits_sql = f"count(*) OVER () <= {max_rows} AND sum({row_bytes_sql}) OVER () <= {max_bytes}"
    flagged_df = lookup.limit(max_rows + 1).selectExpr(
        "*", f"{within_limits_sql} AS _fits"
    )
    arrow_table = flagged_df.filter(
        "_fits OR monotonically_increasing_id() = 0"
    ).toArrow()
    if not all(arrow_table["_fits"][:1].to_pylist()):
        return None
    return spark.createDataFrame(arrow_table.drop_columns("_fits"), lookup.schema)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting the hot keys of ``df`` to spread them across tasks.

    The salt is a hash of the ``spread_by`` columns, and only lookup rows for hot keys are
    replicated. If ``count_col`` names a lookup column holding each key's row count, it is used to
    detect hot keys instead of sampling ``df``.
    """
    num_salts = _salt_count(df, lookup, keys, count_col)
    return null_safe_join(
        df.withColumn(
            "_salt", pmod(xxhash64(*map(quoted, spread_by)), num_salts).cast("int")
        ),
        lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


@contextmanager
def hash_joins(lookup: DataFrame) -> Iterator[None]:
    """Temporarily enable shuffled hash joins against a materialized lookup to avoid sorting.

    Counts ``lookup`` and sets enough shuffle partitions to bound the rows in each. Spark checks
    partition sizes at runtime and still uses a sort-merge join if any is too large. Settings
    already configured on the session take precedence.
    """
    spark = lookup.sparkSession
    min_partitions = -(-lookup.count() // settings.GROUPING_ROWS_PER_TASK.value(spark))
    num_partitions = max(min_partitions, settings.shuffle_partitions(spark))
    with (
        settings.unless_set(spark, _INITIAL_PARTITIONS, num_partitions),
        settings.unless_set(spark, _HASH_JOIN_LIMIT, _HASH_JOIN_BYTES),
    ):
        yield


def _salt_count(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], count_col: str | None
) -> Column:
    """Return the number of salt buckets for each row's key. This affects only load balancing.

    There are at most as many hot keys as salts. Streams salt every key, since any may become hot.
    """
    if df.isStreaming:
        return lit(_MIN_SALTS)
    num_salts = min(
        max(settings.shuffle_partitions(df.sparkSession), _MIN_SALTS), _MAX_SALTS
    )
    key_hash = xxhash64(*map(quoted, keys))
    if count_col:
        hot_key_threshold = lookup.agg(F.sum(count_col) / num_salts).scalar()
        hot_keys_df = lookup.filter(col(count_col) > hot_key_threshold).agg(
            collect_list(key_hash)
        )
    else:
        sample_df = df.select(key_hash.alias("key")).sample(0.01, seed=0)
        hot_keys_df = sample_df.freqItems(["key"], 1 / num_salts)
    (hot_key_hashes,) = hot_keys_df.first()
    return when(key_hash.isin(hot_key_hashes), num_salts).otherwise(1)


def _estimate_size_sql(field: StructField) -> str:
    """Return a SQL expression that estimates the size of a field's value in bytes."""
    if isinstance(field.dataType, StringType | BinaryType):
        return f"4L + coalesce(octet_length({quoted(field.name)}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8L"
    return f"4L + coalesce(octet_length(to_json({quoted(field.name)})), 0)"

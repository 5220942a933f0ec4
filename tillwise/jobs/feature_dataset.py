"""Write, read and verify the feature dataset, stored as Parquet partitioned by region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, zeroifnull

from tillwise.functions.money import money, total
from tillwise.operators.quality import PASSED, verdict
from tillwise.sources.partitioned import repartition_for_write, read_dataset
from tillwise.sources.versioned import (
    WriteValidator,
    VerificationFailed,
    VersionedTable,
)

OUTPUT_COLUMNS = (
    "id",
    "transaction_id",
    "customer",
    "category",
    "revenue",
    "event_time",
    "region",
)


def write_partitioned(
    features: DataFrame,
    path: str,
    by: str = "region",
    check: WriteValidator | None = None,
) -> str:
    """Overwrite the dataset and return a directory that any Parquet reader can open.

    Partitions absent from the new data are dropped. Each task writes its own file per partition,
    since shuffling by region alone would skew the work onto a few tasks. Rows are repartitioned
    evenly only if there are too many partition values to keep a file open for each.
    """
    table = VersionedTable(features.sparkSession, path, partition_by=by)
    table.replace(repartition_for_write(features, by), check)
    return table.plain_path()


def publish_features(
    features: DataFrame, path: str, by: str = "region", expire: bool = False
) -> str:
    """Write with :func:`write_partitioned`, committing only if the read-back row count matches.

    With ``expire``, earlier versions that this run wrote to ``path`` are removed afterwards.
    """

    def verify_row_count(written_df: DataFrame) -> None:
        if (actual := written_df.count()) != (expected := features.count()):
            raise VerificationFailed(f"{actual} rows read back instead of {expected}")

    published_path = write_partitioned(features, path, by, verify_row_count)
    if expire:
        VersionedTable(features.sparkSession, path).expire()
    return published_path


def read_partitioned(
    spark: SparkSession, path: str, *only: str | None, by: str = "region"
) -> DataFrame:
    """Read the dataset, or just the partitions listed in ``only``.

    Partition values come from the directory names. ``path`` is either the path passed to
    :func:`write_partitioned` or any ordinary partitioned dataset.
    """
    table = VersionedTable(spark, path)
    return (
        table.read(only or None)
        if table.latest()
        else read_dataset(spark, path, by, only or None)
    )


def verify_partitions(
    source_df: DataFrame, stored_df: DataFrame, by: str = "region"
) -> DataFrame:
    """Return the source and stored row counts, stored revenue and ``status`` of each partition."""
    combined_df = source_df.selectExpr(
        f"nullif({by}, '') AS {by}", "false AS stored"
    ).unionByName(
        stored_df.selectExpr(by, "true AS stored", "rint(revenue * 100) AS cents"),
        allowMissingColumns=True,
    )
    return (
        combined_df.groupBy(by)
        .agg(
            expr("count_if(NOT stored) AS original_count"),
            expr("count_if(stored) AS parquet_count"),
            money(total("cents")).alias("stored_revenue"),
        )
        .select("*", verdict(expr("original_count = parquet_count")))
    )


def verify_roundtrip(partition_checks_df: DataFrame) -> DataFrame:
    """Sum the counts from :func:`verify_partitions`; ``PASSED`` only if every partition passed."""
    return partition_checks_df.agg(
        zeroifnull(F.sum("original_count")).alias("original_count"),
        zeroifnull(F.sum("parquet_count")).alias("parquet_count"),
        verdict(count_if(col("status") != PASSED) == 0),
    )


def store_and_verify(features: DataFrame, path: str) -> DataFrame:
    """Write the dataset, read it back and reconcile row counts per region."""
    write_partitioned(features, path)
    return verify_partitions(features, read_partitioned(features.sparkSession, path))

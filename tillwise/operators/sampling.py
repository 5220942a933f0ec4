"""Stratified sampling for audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    row_number,
    xxhash64,
    zeroifnull,
)

from tillwise.scaling.joins import join_lookup
from tillwise.scratch import materialize


def stratified_sample(
    tx: DataFrame,
    strata: Sequence[str] = ("region", "category"),
    size: int = 50,
    seed: int = 0,
    oversampling: float = 4.0,
) -> DataFrame:
    """Sample up to ``size`` random rows per stratum, each with its sampling ``weight``.

    Each row's id is hashed to a key between 0 and 1 and the lowest keys are selected, so the sample
    is deterministic regardless of row order. A pre-filter limits the shuffle and sort to about
    ``oversampling * size`` rows per stratum. If a stratum has too few candidates, sampling is
    retried with a higher threshold; the result is the same either way.
    """
    stratum_sizes = materialize(
        tx.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    )
    stratum_rows = col("stratum_rows")
    sample_size = least(stratum_rows, lit(size))
    expected_rows, max_stratum_rows = stratum_sizes.agg(
        zeroifnull(F.sum(sample_size)), F.max(stratum_rows)
    ).first()

    random_key = F.abs(xxhash64(lit(seed), "id") / float(2**63))
    stratum_window = Window.partitionBy(*strata).orderBy(random_key, "id")
    candidates = join_lookup(
        tx.select("id", *strata, "transaction_id"), stratum_sizes, strata, "inner"
    )
    threshold = oversampling * size
    while True:
        sample = materialize(
            candidates.filter(random_key * stratum_rows <= threshold)
            .withColumn("place", row_number().over(stratum_window))
            .filter(col("place") <= size)
            .select(*candidates.columns, (stratum_rows / sample_size).alias("weight"))
        )
        if sample.count() == expected_rows or threshold >= max_stratum_rows:
            return sample
        threshold *= 16

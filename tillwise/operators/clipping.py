"""Per-category revenue baselines computed by iterative sigma clipping.

Heavy-tailed data needs dozens of iterations, too many to run one Spark job for each. Since clipping
only tightens the lower and upper bounds, one pass can summarise each category's remaining amounts
as *buckets*: one per distinct amount near either bound, and a single *interior* bucket for the
rest. A task then runs as many iterations as it can compute exactly from those buckets. Another
pass is needed only when a bound falls inside the interior bucket.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, struct, when

from tillwise.functions.money import total
from tillwise.functions.stats import (
    LARGE_AMOUNT_SCALE,
    mean_from_moments,
    squared_terms_sql,
    stddev_from_moments,
)
from tillwise.operators.distributions import revenue_histogram
from tillwise.scaling.joins import join_lookup
from tillwise.scratch import materialize

# Per-group state carried between passes, and the result columns that each pass adds.
_STATE_COLUMNS = {"low": "double", "high": "double", "steps": "long", "size": "long"}
_RESULT_SCHEMA = "done boolean, n long, total double, spread double, unit double"


def sigma_clipped_baselines(
    tx: DataFrame, by: str = "category", sigmas: float = 3.0, edge_cents: int = 500_000
) -> DataFrame:
    """Return each group's mean and stddev after clipping at ``sigmas`` until convergence.

    A task processes at most ``2 * edge_cents + 1`` buckets per group, regardless of group size.
    ``edge_cents`` affects the number of passes but never the result.
    """
    histogram = revenue_histogram(tx, by).withColumnRenamed(by, "group")
    state_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _STATE_COLUMNS.items()
    )
    schema = (
        f"group {tx.schema[by].dataType.simpleString()}, {state_ddl}, {_RESULT_SCHEMA}"
    )
    pending_groups = histogram.groupBy("group").agg(
        F.min("revenue_cents").alias("low"),
        F.max("revenue_cents").alias("high"),
        lit(0).alias("steps"),
        F.sum("count").alias("size"),
    )
    converged_dfs = []
    while not converged_dfs or not pending_groups.isEmpty():
        buckets = _bucket_histogram(histogram, pending_groups, edge_cents)
        pass_result = materialize(
            buckets.groupBy("group").applyInArrow(_make_sigma_clip_udf(sigmas), schema)
        )
        converged_dfs.append(pass_result.filter("done"))
        pending_groups = pass_result.filter("NOT done").select("group", *_STATE_COLUMNS)
    return (
        reduce(DataFrame.unionByName, converged_dfs)
        .withColumn("kept", struct("n", "total", "spread", "unit"))
        .select(
            col("group").alias(by),
            expr("int(steps) AS rounds"),
            expr("n AS kept_count"),
            expr("size - n AS dropped_count"),
            mean_from_moments("kept").alias("clipped_mean"),
            stddev_from_moments("kept").alias("clipped_stddev"),
        )
    )


def _bucket_histogram(
    histogram: DataFrame, bounds: DataFrame, edge_cents: int
) -> DataFrame:
    cents = col("revenue_cents")
    is_near_bound = least(cents - col("low"), col("high") - cents) < edge_cents
    return (
        join_lookup(histogram, bounds, ["group"], "inner", spread_by=["revenue_cents"])
        .filter("revenue_cents BETWEEN low AND high")
        .groupBy(*bounds.columns, when(is_near_bound, cents).alias("cell"))
        .agg(
            F.min(cents).alias("least"),
            F.max(cents).alias("greatest"),
            F.sum("count").alias("n"),
            total("revenue_cents * count").alias("total"),
            *[
                expr(f"sum({sql} * count) AS {name}")
                for name, sql in squared_terms_sql("revenue_cents").items()
            ],
        )
    )


def _make_sigma_clip_udf(sigmas: float) -> Callable[[pa.Table], pa.Table]:
    """Build the UDF that clips one group in exact arithmetic. As a closure, it pickles by value."""
    sigmas_squared = Fraction(str(sigmas)) ** 2

    def clip_group(group: pa.Table) -> pa.Table:
        buckets = group.sort_by("least")

        def column_as_ints(name: str) -> list[int]:
            return [int(value) for value in buckets[name].to_pylist()]

        def get_interior_sums(index: int) -> tuple[int, int]:
            (bucket,) = buckets.slice(index, 1).to_pylist()
            large_squares = int(
                Fraction(bucket["vast_squares"]) * LARGE_AMOUNT_SCALE**2
            )
            return int(bucket["total"]), int(bucket["exact_squares"]) + large_squares

        low, high, steps, size = (
            int(buckets[name][0].as_py()) for name in _STATE_COLUMNS
        )
        bucket_mins = column_as_ints("least")
        bucket_maxes = column_as_ints("greatest")
        # Recompute the sums of single-value buckets here to avoid rounding error.
        bucket_sums = [
            (
                (n, n * min_cents, n * min_cents**2)
                if min_cents == max_cents
                else (n, *get_interior_sums(index))
            )
            for index, (min_cents, max_cents, n) in enumerate(
                zip(bucket_mins, bucket_maxes, column_as_ints("n"))
            )
        ]
        prefix_sums = [list(accumulate(sums, initial=0)) for sums in zip(*bucket_sums)]
        start, end, converged = 0, len(bucket_mins), False
        while (
            not converged
            and low <= bucket_mins[start]
            and bucket_maxes[end - 1] <= high
        ):
            n, sum_x, sum_squares = (sums[end] - sums[start] for sums in prefix_sums)
            variance_numerator = max(n * sum_squares - sum_x**2, 0)
            # An amount x is retained if |n * x - sum_x| <= cutoff.
            cutoff = isqrt(sigmas_squared * n * variance_numerator // max(n - 1, 1))
            converged = (
                sum_x - n * bucket_mins[start] <= cutoff
                and n * bucket_maxes[end - 1] - sum_x <= cutoff
            )
            if not converged:
                steps += 1
                low = max(low, -((cutoff - sum_x) // n))
                high = min(high, (sum_x + cutoff) // n)
                start, end = bisect_left(bucket_maxes, low), bisect_right(
                    bucket_mins, high
                )
        scale = LARGE_AMOUNT_SCALE if variance_numerator > LARGE_AMOUNT_SCALE else 1
        state = dict(
            low=float(low), high=float(high), steps=steps, size=size, done=converged
        )
        state.update(
            n=n,
            total=float(sum_x),
            spread=variance_numerator / scale**2,
            unit=float(scale),
        )
        return pa.Table.from_pylist([state]).append_column(
            "group", buckets["group"][:1]
        )

    return clip_group

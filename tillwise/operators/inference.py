"""Statistical significance tests and regression for the group comparisons."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    hypot,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)

from tillwise.functions.labels import to_flag
from tillwise.functions.stats import (
    mean_from_moments,
    aggregate_moments,
    stddev_from_moments,
)
from tillwise.functions.times import is_weekend_day
from tillwise.operators.comparisons import high_quantity_share, quantity_payment_counts
from tillwise.operators.features import is_high_quantity
from tillwise.operators.tallies import aggregate_transactions
from tillwise.scaling.joins import with_summary_columns


def revenue_gap_significance(tx: DataFrame) -> DataFrame:
    """Compute Welch's t statistic for card vs. cash revenue and weekend vs. weekday revenue."""
    group_filters = {
        "payment": ("payment_method = 'credit_card'", "payment_method = 'cash'"),
        "weekend": ("is_weekend = 1", "is_weekend = 0"),
    }
    comparisons = [
        struct(
            lit(name).alias("comparison"),
            aggregate_moments(f"if({a}, revenue_cents, NULL)").alias("a"),
            aggregate_moments(f"if({b}, revenue_cents, NULL)").alias("b"),
        )
        for name, (a, b) in group_filters.items()
    ]
    n_a, n_b = col("a.n"), col("b.n")
    difference = mean_from_moments("a") - mean_from_moments("b")
    std_error = hypot(
        *[
            try_divide(stddev_from_moments(group), sqrt(f"{group}.n"))
            for group in ("a", "b")
        ]
    )
    return (
        tx.withColumn("is_weekend", to_flag(is_weekend_day()))
        .agg(array(*comparisons).alias("comparisons"))
        .select(inline("comparisons"))
        .select(
            "comparison",
            n_a.alias("n_a"),
            n_b.alias("n_b"),
            difference.alias("difference"),
            std_error.alias("standard_error"),
            try_divide(difference, std_error).alias("t"),
        )
    )


def quantity_payment_independence(tx: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V between payment method and high quantity.

    The statistics are null unless both quantity classes and at least two methods are present.
    """
    crosstab = high_quantity_share(quantity_payment_counts(tx))
    method_counts = crosstab.selectExpr(
        "high_quantity AS high", "transaction_count AS n"
    )
    overall_share = method_counts.agg(expr("sum(high) / sum(n) AS share"))
    # With two columns, a method's two cells deviate equally from their expected counts.
    chi_square_term = "try_divide(pow(high - n * share, 2), n * share * (1 - share))"
    return (
        with_summary_columns(method_counts, overall_share)
        .agg(
            expr("coalesce(sum(n), 0) AS transaction_count"),
            expr(f"if(count(*) > 1, sum({chi_square_term}), NULL) AS chi_square"),
            expr("int(count(*)) AS methods"),
        )
        .selectExpr(
            "transaction_count",
            "chi_square",
            "if(chi_square IS NULL, NULL, methods - 1) AS degrees_of_freedom",
            "sqrt(chi_square / transaction_count) AS cramers_v",
        )
    )


def revenue_regression(
    tx: DataFrame,
    terms: Mapping[str, Column] | None = None,
    fixed_effect: str = "category",
) -> DataFrame:
    """Regress revenue on binary terms by least squares, with an intercept per ``fixed_effect`` group.

    Rows with the same group and term values are pre-aggregated. Demeaning within each group then
    removes the intercepts, regardless of their number, and leaves one equation per term. The
    coefficients are null if the fit is not unique.
    """
    if terms is None:
        terms = {
            "is_weekend": is_weekend_day(),
            "credit_card": col("payment_method") == "credit_card",
            "high_quantity": is_high_quantity(),
        }
    x_cols = [f"x{index}" for index in range(len(terms))]
    aggregated = aggregate_transactions(
        tx,
        fixed_effect,
        *[to_flag(term).alias(x) for x, term in zip(x_cols, terms.values())],
    )

    # Cross-product sums centered on the group means. Counting each aggregated row once gives an
    # integer matrix with the same null space, so the singularity check needs no tolerance.
    n = "double(priced_count)"
    sums = {}
    for a in x_cols:
        sums[f"rows_{a}"] = f"sum(priced_count * {a})"
        sums[f"{a}_y"] = f"sum(cents * {a}) - sum({n} * {a}) / sum({n}) * sum(cents)"
        for b in x_cols:
            sums[f"{a}_{b}"] = (
                f"sum({n} * {a} * {b}) - sum({n} * {a}) / sum({n}) * sum({n} * {b})"
            )
            sums[f"cells_{a}_{b}"] = f"count(*) * sum({a} * {b}) - sum({a}) * sum({b})"
    totals = (
        aggregated.filter("priced_count > 0")
        .groupBy(fixed_effect)
        .agg(*[expr(f"{sql} AS {name}") for name, sql in sums.items()])
        .agg(*[expr(f"coalesce(sum({name}), 0) AS {name}") for name in sums])
        .first()
    )

    def build_equations(prefix: str) -> list[list[float]]:
        return [
            [totals[f"{prefix}{a}_{b}"] for b in x_cols] + [totals[f"{a}_y"] / 100]
            for a in x_cols
        ]

    solution = (
        _solve_normal_equations(build_equations(""))
        if _solve_normal_equations(build_equations("cells_"))
        else None
    )
    estimates = [
        struct(
            lit(term).alias("term"),
            lit(coefficient).cast("double").alias("coefficient"),
            lit(totals[f"rows_{x}"]).cast("long").alias("flagged_rows"),
        )
        for term, x, coefficient in zip(terms, x_cols, solution or [None] * len(x_cols))
    ]
    return tx.sparkSession.tvf.inline(array(*estimates))


def _solve_normal_equations(equations: list[list[float]]) -> list[float] | None:
    """Solve normal equations by exact Gauss-Jordan elimination; return ``None`` if singular."""
    rows = [[Fraction(value) for value in equation] for equation in equations]
    for index in range(len(rows)):
        if rows[index][index] == 0:
            return None
        pivot_row = [value / rows[index][index] for value in rows[index]]
        rows = [
            [
                value - row[index] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in rows
        ]
        rows[index] = pivot_row
    return [float(row[-1]) for row in rows]

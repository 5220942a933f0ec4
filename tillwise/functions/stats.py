"""Means, standard deviations and z-scores of amounts in cents.

A sample is summarized by its *moments*, a struct of

* ``n``: the number of values,
* ``total``: their exact sum,
* ``spread``: ``n`` times the sum of squared deviations from the mean,
* ``unit``: the scale of those deviations. It is one cent, unless the squares would overflow.

For whole cents, ``spread`` is an integer as well. Z-scores are derived from these integers with
a single division, so a value exactly two standard deviations from the mean scores exactly 2.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rint, struct, when

from tillwise.functions.money import total

# Dividing by this scale keeps the square of any amount at or above
# ``_LARGE_AMOUNT_THRESHOLD_CENTS`` within the normal range of a double.
LARGE_AMOUNT_SCALE = 2**540

_LARGE_AMOUNT_THRESHOLD_CENTS = 1e15
_SCALE_AS_FLOAT = float(LARGE_AMOUNT_SCALE)
_SQUARE_OVERFLOW_THRESHOLD = 1e100


def aggregate_moments(cents: str = "revenue_cents") -> Column:
    """Aggregate the non-null values of a SQL expression in cents into a moments struct."""
    n = f"count({cents})"
    may_overflow = f"max({cents}) - min({cents}) > {_SQUARE_OVERFLOW_THRESHOLD}"
    spread = f"""
        CASE WHEN min({cents}) = max({cents}) THEN 0D
             WHEN {may_overflow} THEN var_pop({_scaled_large_amount_sql(cents)}) * {n} * {n}
             ELSE rint(var_pop({cents}) * {n} * {n})
        END
        """
    return struct(
        expr(n).alias("n"),
        total(cents).alias("total"),
        expr(spread).alias("spread"),
        expr(f"if({may_overflow}, {_SCALE_AS_FLOAT}, 1D)").alias("unit"),
    )


def squared_terms_sql(cents: str) -> dict[str, str]:
    """Return SQL for the square of an amount, used to build moments from running sums.

    Regular amounts contribute to ``exact_squares``. Large amounts are divided by
    ``LARGE_AMOUNT_SCALE`` and contribute to ``vast_squares`` instead.
    """
    regular_amount = f"cast(bigint(if(abs({cents}) >= {_LARGE_AMOUNT_THRESHOLD_CENTS:e}, 0, {cents})) AS decimal(15, 0))"
    return {
        "exact_squares": f"{regular_amount} * {regular_amount}",
        "vast_squares": f"pow({_scaled_large_amount_sql(cents)}, 2)",
    }


def moments_from_sums(n: str, cents: str) -> Column:
    """Build moments from a count, a total and the summed :func:`squared_terms_sql` columns.

    The spread is exact up to 38 digits and falls back to floating point beyond that.
    """
    decimal_total = f"cast(try_cast({cents} AS bigint) AS decimal(19, 0))"
    decimal_spread = (
        f"try_multiply(exact_squares, {n}) - {decimal_total} * {decimal_total}"
    )
    exact_spread = f"if(vast_squares = 0, double({decimal_spread}), NULL)"
    unit = f"if(vast_squares = 0, 1D, {_SCALE_AS_FLOAT})"
    sum_of_squares = f"(double(exact_squares) / {unit} / {unit} + vast_squares)"
    approx_spread = f"greatest({sum_of_squares} * {n} - pow(({cents}) / {unit}, 2), 0D)"
    return expr(
        f"struct({n} AS n, {cents} AS total, coalesce({exact_spread}, {approx_spread}) AS spread, {unit} AS unit)"
    )


def mean_from_moments(moments: str) -> Column:
    """Return the mean in currency units from a moments column."""
    return expr(f"try_divide({moments}.total, {moments}.n * 100)")


def stddev_from_moments(moments: str) -> Column:
    """Return the sample standard deviation in currency units; null for fewer than two values."""
    variance = f"try_divide({moments}.spread, {moments}.n * ({moments}.n - 1D))"
    return expr(f"sqrt({variance}) / 100 * {moments}.unit")


def z_score(cents: str, moments: str) -> Column:
    """Return the signed z-score; null if the standard deviation is zero or undefined."""
    deviation = (
        f"({cents} / {moments}.unit * {moments}.n - {moments}.total / {moments}.unit)"
    )
    z_squared = f"try_divide(pow({deviation}, 2) * ({moments}.n - 1), {moments}.n * {moments}.spread)"
    overflow_safe_z = f"{deviation} * sqrt(try_divide({moments}.n - 1, {moments}.n * {moments}.spread))"
    may_overflow = f"abs({deviation}) > {_SQUARE_OVERFLOW_THRESHOLD}"
    return expr(
        f"nanvl(if({may_overflow}, {overflow_safe_z}, sign({deviation}) * sqrt({z_squared})), NULL)"
    )


def sample_stddev_sql(value: str) -> str:
    """Return SQL for an overflow-safe sample standard deviation; exactly 0 for equal values."""
    value_range = f"(max({value}) - min({value}))"
    return f"""
        if({value_range} > {_SQUARE_OVERFLOW_THRESHOLD},
           stddev_samp({_scaled_large_amount_sql(value)}) * {_SCALE_AS_FLOAT}, stddev_samp({value}) * sign({value_range}))
        """


def round_half_up(value: Column | str, places: int) -> Column:
    """Round a statistic for display, half away from zero and never to negative zero.

    The built-in ``round`` converts every double to a string first, which dominates scan time. It is
    therefore used only for values too close to a tie for floating-point arithmetic to resolve.
    """
    value = col(value) if isinstance(value, str) else value
    scaled = value * 10**places
    is_unambiguous = F.abs(scaled - rint(scaled)) < 0.49
    return (
        when(is_unambiguous, rint(scaled) / 10**places).otherwise(
            F.round(value, places)
        )
        + 0.0
    )


def _scaled_large_amount_sql(cents: str) -> str:
    return f"if(abs({cents}) < {_LARGE_AMOUNT_THRESHOLD_CENTS:e}, 0, {cents}) / {_SCALE_AS_FLOAT}"

"""Overflow-safe monetary arithmetic that is exact to the cent.

Amounts are stored as whole cents in a ``double``. This is exact up to 2**53 cents, beyond which the
output could not represent cents anyway, and a grossly mistyped price neither overflows nor is lost.
Sums are computed in two parts (see :func:`split_cents_sql`), so that they do not depend on row
order or partitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, nanvl, nullifzero, pmod, rint

from tillwise.functions.names import quoted

MAX_EXACT_CENTS = 2**53

# Up to this amount, a round trip from cents to currency units has an error under a quarter cent.
MAX_ROUND_TRIP_AMOUNT = 1e13

_COARSE_UNIT_CENTS = 2**20


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in a numeric column with null."""
    return expr(
        f"if(abs(double({quoted(col_name)})) < double('inf'), {quoted(col_name)}, NULL)"
    )


def line_total_cents(price: str, quantity: str) -> Column:
    """Return price times quantity in cents, with exact decimal rounding, half away from zero.

    Prices with up to four decimal places, the common case, use integer arithmetic. The rest take
    a slower decimal path, or are too large to have a fractional part. The result is null only if
    an input is null or not finite.
    """
    price, quantity = quoted(price), quoted(quantity)
    scaled_price = f"rint({price} * 1e4)"
    decimal_price = f"try_cast({price} AS decimal(38, 20))"
    return expr(f"""
        CASE WHEN abs({price}) < 4e5 AND {scaled_price} / 1e4 = {price}
             THEN (bigint({scaled_price}) * {quantity} + if({price} * {quantity} < 0, -50, 50)) div 100
             WHEN {price} * {quantity} = 0 THEN 0
             WHEN abs({price}) < 1e18
             THEN double(cast({decimal_price} div 1 AS decimal(18, 0)) * {quantity} * 100
                         + bigint(round({decimal_price} % 1 * {quantity}, 2) * 100))
             WHEN abs({price}) < double('inf') THEN {price} * {quantity} * 100
        END
        """)


def money(cents: Column | str) -> Column:
    """Convert cents to currency units."""
    return (col(cents) if isinstance(cents, str) else cents) / 100


def to_cents(amount: str) -> Column:
    """Convert currency units to cents. Inverts :func:`money` up to ``MAX_ROUND_TRIP_AMOUNT``."""
    return rint(col(amount) * 100)


def split_cents_sql(cents: str) -> dict[str, str]:
    """Return SQL splitting an amount into a ``coarse`` multiple of 2**20 and a ``fine`` remainder.

    Coarse parts sum exactly as doubles up to 2**73 cents, and a ``bigint`` holds the sum of over
    10**13 remainders. ``coarse + fine`` equals the amount, and the same holds for their sums.
    """
    coarse = f"rint(({cents}) / {_COARSE_UNIT_CENTS}) * {_COARSE_UNIT_CENTS}"
    return {"coarse": coarse, "fine": f"bigint(nanvl(({cents}) - {coarse}, 0))"}


def total(cents: str) -> Column:
    """Sum a SQL expression in cents, rounding at most once. Null if there are no values."""
    return expr(" + ".join(f"sum({part})" for part in split_cents_sql(cents).values()))


def divide_half_up(numerator: Column, denominator: Column) -> Column:
    """Divide whole numbers, rounding half away from zero. Null if the denominator is zero."""
    divisor = nullifzero(denominator)
    remainder = numerator % divisor
    carry = nanvl(2 * remainder / divisor, lit(0.0)).cast("int")
    return nanvl(rint((numerator - remainder) / divisor), numerator / divisor) + carry


def floored_mean(cents: Column, count: Column) -> Column:
    """Return the floored mean. Whole cents exceed it if and only if they exceed the exact mean."""
    divisor = nullifzero(count)
    return rint((cents - pmod(cents, divisor)) / divisor)

"""Where each transaction stands among the others: ranks, running totals and quartiles.

These functions read their input when called, to count its amounts or plan even slices of it.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    grouping,
    lit,
    nullif,
    row_number,
    struct,
)

from tillwise.functions.labels import to_flag
from tillwise.functions.money import money, split_cents_sql
from tillwise.functions.names import quoted
from tillwise.scaling.joins import join_lookup, join_lookup_with_counts
from tillwise.scaling.quantiles import ntile_end_position, with_ntiles
from tillwise.scaling.slices import Ordering, sample_predicate
from tillwise.scaling.windows import SlicedWindow, sliced_windows
from tillwise.scratch import materialize

# Times and receipt codes repeat; the load number makes both orders total.
TIME_ORDER = ("event_time", "transaction_id", "id")
REVENUE_ORDER = ("revenue_cents", "transaction_id", "id")


class WindowAnalytics(NamedTuple):
    """Every transaction's standing, and the :func:`top_k_per_group` of the regions.

    ``shortlist`` is a stored extract of the transactions that includes all those leaders.
    """

    standings: DataFrame
    leaders: DataFrame
    shortlist: DataFrame


def rank_in_group(tx: DataFrame, by: str = "region") -> DataFrame:
    """Add ``revenue_rank``: 1 plus the group's rows with greater revenue. Nulls tie last."""
    amounts = tx.groupBy(quoted(by), "revenue_cents").agg(count("*").alias("_rows"))
    return _with_rank(tx, _rank_distinct_amounts(amounts, [by]), by)


def running_revenue(tx: DataFrame, by: str = "region") -> DataFrame:
    """Add ``running_revenue``: the group's revenue in time order, this row included."""
    (window,) = sliced_windows(tx, Ordering([by], TIME_ORDER))
    return _with_running_total(window, tx)


def revenue_quartiles(tx: DataFrame, tiles: int = 4) -> DataFrame:
    """Add ``revenue_quartile``: equal-count groups over all rows, 1 being the lowest revenue."""
    return with_ntiles(
        tx, Ordering([], REVENUE_ORDER), {"revenue_quartile": "revenue_cents"}, tiles
    )


def previous_purchase(tx: DataFrame) -> DataFrame:
    """Add ``prev_revenue`` and ``prev_cents`` from the customer's preceding row in time order."""
    (window,) = sliced_windows(tx, Ordering(["customer"], TIME_ORDER))
    return _with_previous_revenue(window, tx)


def window_analytics(tx: DataFrame, k: int = 2) -> WindowAnalytics:
    """Regional rank and running total, overall quartile and previous purchase, in five passes.

    One pass counts the amounts, which gives the ranks and the amounts at which quartiles end. One
    picks the rows with those amounts, the leaders and a sample. Two sum up what the slices of the
    two windows carry over, and the last shuffles the rows by region and by customer. If there are
    too many distinct amounts to broadcast, the rows with rare ones are shuffled a third time.
    """
    regional = tx.groupBy("region", "revenue_cents").count()
    amounts = regional.groupingSets(
        [("region", "revenue_cents"), ("revenue_cents",)], "region", "revenue_cents"
    ).agg((grouping("region") == 1).alias("overall"), F.sum("count").alias("_rows"))
    ranks = _rank_distinct_amounts(amounts, ["overall", "region"])
    in_region = ranks.filter("NOT overall")
    borders = _find_quartile_boundaries(ranks.filter("overall"))

    leading = in_region.filter(col("revenue_rank") <= k)
    on_border = lit(False)
    for border in borders:
        on_border |= col("revenue_cents").eqNullSafe(border.revenue_cents)
    size = borders[0].group_size if borders else 0
    sampled = expr(sample_predicate(tx.sparkSession, ["id"], size))
    notable = materialize(
        _with_rank(tx, leading, "region")
        .filter(on_border | col("revenue_rank").isNotNull() | sampled)
        .select(
            *REVENUE_ORDER,
            "region",
            "customer",
            "event_time",
            "revenue",
            "revenue_rank",
        )
    )

    by_region, by_customer = sliced_windows(
        tx,
        Ordering(["region"], TIME_ORDER),
        Ordering(["customer"], TIME_ORDER),
        size=size,
        extract=notable,
    )
    # The revenue travels through the shuffles only where its cents do not tell it.
    from_cents = money("revenue_cents")
    slim = tx.withColumn("revenue", nullif("revenue", from_cents))
    rows = _with_previous_revenue(by_customer, _with_running_total(by_region, slim))
    standings = _with_rank(rows, in_region, "region").select(
        *("id", "transaction_id", "customer", "region", "event_time"),
        coalesce("revenue", from_cents).alias("revenue"),
        *("revenue_rank", "running_revenue"),
        _assign_quartile(notable.filter(on_border), borders).alias("revenue_quartile"),
        "prev_revenue",
    )
    leaders = notable.dropna(subset="revenue_rank")
    return WindowAnalytics(
        standings,
        _select_top_k_columns(leaders, "region"),
        leaders.drop("revenue_rank"),
    )


def top_k_per_group(tx: DataFrame, by: str = "region", k: int = 2) -> DataFrame:
    """The transactions ranked at most ``k`` by revenue in their group; ties can give more.

    Distinct amounts are ranked rather than rows, so that no number of ties burdens one task.
    """
    largest_first = Window.partitionBy(quoted(by)).orderBy(desc("revenue_cents"))
    top_amounts = (
        tx.groupBy(quoted(by), "revenue_cents")
        .agg(count("*").alias("_rows"))
        .withColumn("_place", row_number().over(largest_first))
        .filter(col("_place") <= k)
        .withColumn(
            "revenue_rank", F.sum("_rows").over(largest_first) - col("_rows") + 1
        )
        .filter(col("revenue_rank") <= k)
    )
    return _select_top_k_columns(
        join_lookup(tx, top_amounts, [by, "revenue_cents"], "inner"), by
    )


def top_n_rows(
    rows: DataFrame, order: Sequence[Column | str], n: int = 20
) -> DataFrame:
    """The first ``n`` rows in an order that is free of ties, numbered by ``place`` from 1."""
    place = row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(place.alias("place"), "*")


def _rank_distinct_amounts(amounts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Equal amounts share a rank, so only the distinct amounts are put in order, once."""
    ordered = materialize(amounts).selectExpr(
        "*", "revenue_cents IS NULL AS _unpriced", "-revenue_cents AS _negated"
    )
    (window,) = sliced_windows(
        ordered,
        Ordering(by, ["_unpriced", "_negated"]),
        identity=[*by, "revenue_cents"],
    )
    return materialize(
        window.positions("_rows").selectExpr(
            *map(quoted, amounts.columns), "position + 1 AS revenue_rank", "group_size"
        )
    )


def _with_rank(rows: DataFrame, ranks: DataFrame, by: str) -> DataFrame:
    lookup = ranks.select(quoted(by), "revenue_cents", "revenue_rank", "_rows")
    return join_lookup_with_counts(rows, lookup, [by, "revenue_cents"], "_rows").drop(
        "_rows"
    )


def _select_top_k_columns(ranked: DataFrame, by: str) -> DataFrame:
    columns = dict.fromkeys(("id", by, "transaction_id", "customer", "revenue"))
    return ranked.select(*map(quoted, columns), col("revenue_rank").cast("int"))


def _find_quartile_boundaries(overall: DataFrame) -> list[Row]:
    """The amounts in which the first three quartiles end, and after how many of their rows."""
    ends = ", ".join(
        ntile_end_position(str(quartile), "group_size", 4) for quartile in (1, 2, 3)
    )
    return (
        overall.withColumn("end", expr(f"explode(array({ends}))"))
        .withColumn(
            "ties_inside", expr("end - (group_size - revenue_rank + 1 - _rows)")
        )
        .filter("ties_inside BETWEEN 1 AND _rows")
        .selectExpr("revenue_cents", "ties_inside", "_rows AS ties", "group_size")
        .collect()
    )


def _assign_quartile(ties: DataFrame, borders: Sequence[Row]) -> Column:
    """A row's quartile, by comparison with the last row of each. ``ties`` holds those rows."""
    (window,) = sliced_windows(
        ties.select(*REVENUE_ORDER),
        Ordering(REVENUE_ORDER[:1], REVENUE_ORDER[1:]),
        size=sum(border.ties for border in borders),
    )
    places = [border.ties_inside - 1 for border in borders]
    candidates = window.positions().filter(col("position").isin(places)).collect()
    found = {(row.revenue_cents, row.position + 1): row for row in candidates}
    quartile = lit(1)
    for border in borders:
        last = found[border.revenue_cents, border.ties_inside]
        limit = [
            lit(last[f.name]).cast(f.dataType).alias(f.name)
            for f in window.source.schema
        ]
        quartile += to_flag(struct(*REVENUE_ORDER) > struct(*limit))
    return quartile


def _with_running_total(window: SlicedWindow, rows: DataFrame) -> DataFrame:
    summed = window.running_sums(rows, **split_cents_sql("revenue_cents"))
    so_far = money(expr("coarse + fine"))
    return summed.withColumn("running_revenue", so_far).drop("coarse", "fine")


def _with_previous_revenue(window: SlicedWindow, rows: DataFrame) -> DataFrame:
    lagged = window.previous(rows, "prev_cents", "revenue_cents")
    return lagged.withColumn("prev_revenue", money("prev_cents"))

"""Exact ntiles and medians using selection instead of a full sort.

Both need only the keys at a few positions in the sort order. Per-slice row counts identify the
slices containing those positions, and only those slices are shuffled and sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tillwise.functions.evaluation import with_pushdown_barrier
from tillwise.functions.names import to_sql_list, quoted
from tillwise.scaling.joins import join_lookup
from tillwise.scaling.slices import Ordering
from tillwise.scaling.windows import sliced_windows


def ntile_at_position(position: str, group_size: str, num_tiles: int) -> str:
    """Return SQL for the 1-based tile of a 0-based position, larger tiles first as in ``ntile``."""
    base_size = f"({group_size} div {num_tiles})"
    large_tile_index = f"({position}) div ({base_size} + 1)"
    small_tile_index = (
        f"({position} - {group_size} % {num_tiles}) div greatest({base_size}, 1)"
    )
    return f"int(1 + greatest({large_tile_index}, {small_tile_index}))"


def ntile_end_position(tile: str, group_size: str, num_tiles: int) -> str:
    """Return SQL for the cumulative row count up to and including ``tile``."""
    return f"(({tile}) * ({group_size} div {num_tiles}) + least({tile}, {group_size} % {num_tiles}))"


def with_ntiles(
    df: DataFrame, ordering: Ordering, leading_cols: Mapping[str, str], num_tiles: int
) -> DataFrame:
    """Add one ``ntile(num_tiles)`` column per entry of ``leading_cols``, without shuffling ``df``.

    Each entry maps an output column to its leading sort column in ``ordering.on``. Subsequent
    columns break ties, and the last must be unique within a group. Rows are assigned to tiles by
    comparing them with the boundary (last) key of each tile.
    """
    sort_orders = {
        name: ordering.on[ordering.on.index(col) :]
        for name, col in leading_cols.items()
    }
    boundaries = _compute_ntile_boundaries(df, ordering, sort_orders, num_tiles)

    def build_ntile_sql(name: str) -> str:
        sort_key = f"struct({to_sql_list(sort_orders[name])})"
        return "1" + "".join(
            f" + if({sort_key} > get({name}, {i}), 1, 0)" for i in range(num_tiles - 1)
        )

    ntiles_struct = struct(
        *[expr(f"{build_ntile_sql(name)} AS {name}") for name in sort_orders]
    )
    return (
        join_lookup(df, boundaries, ordering.by, spread_by=ordering.on[-1:])
        .withColumn("_tiles", with_pushdown_barrier(ntiles_struct))
        .withColumns({name: F.col(f"_tiles.{name}") for name in sort_orders})
        .drop("_tiles")
    )


def doubled_medians(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return twice the exact median of each group, so integer inputs give an integer result.

    ``histogram`` has one row per group and non-null ``value_col`` value, with its ``count``.
    """

    def contains_median(start: str, end: str, group_size: str) -> str:
        return f"{group_size} BETWEEN 2 * {start} AND 2 * {end}"

    (window,) = sliced_windows(
        histogram,
        Ordering(group_cols, [value_col]),
        identity=[*group_cols, value_col],
        slices_per_task=_choose_slices_per_task(group_cols),
    )
    median_rows = window.positions("count", wanted=contains_median)
    doubled_median = F.min(quoted(value_col)) + F.max(quoted(value_col))
    return median_rows.groupBy(*map(quoted, group_cols)).agg(
        doubled_median.alias(output_col)
    )


def _choose_slices_per_task(group_cols: Sequence[str]) -> int:
    """Choose enough slices per task that only a small fraction contain a target position.

    Grouped data needs more slices because each group has its own target positions.
    """
    return 256 if group_cols else 32


def _compute_ntile_boundaries(
    df: DataFrame,
    ordering: Ordering,
    sort_orders: Mapping[str, Sequence[str]],
    num_tiles: int,
) -> DataFrame:
    """Return an array of up to ``num_tiles - 1`` tile upper bounds per group and sort order."""

    def stack_sort_orders(input_df: DataFrame) -> DataFrame:
        """Make each sort order a group, nulling skipped columns, so one selection covers all."""
        skip_counts = ", ".join(
            str(len(ordering.on) - len(order)) for order in sort_orders.values()
        )
        sort_cols = map(quoted, ordering.on)
        return input_df.selectExpr(
            "*", f"explode(array({skip_counts})) AS _skip"
        ).selectExpr(
            "_skip",
            *map(quoted, ordering.by),
            *[
                f"if(_skip <= {i}, {name}, NULL) AS {name}"
                for i, name in enumerate(sort_cols)
            ],
        )

    def contains_tile_boundary(start: str, end: str, group_size: str) -> str:
        next_position = f"least({end}, {group_size} - 1)"
        return f"{ntile_at_position(start, group_size, num_tiles)} < {ntile_at_position(next_position, group_size, num_tiles)}"

    def build_boundaries_sql(order: Sequence[str]) -> str:
        skip_count = len(ordering.on) - len(order)
        return f"collect_list(struct({to_sql_list(order)})) FILTER (WHERE _skip = {skip_count})"

    (window,) = sliced_windows(
        df,
        Ordering(["_skip", *ordering.by], ordering.on),
        prepare=stack_sort_orders,
        identity=[*ordering.by, ordering.on[-1]],
        slices_per_task=_choose_slices_per_task(ordering.by),
    )
    return (
        window.positions(wanted=contains_tile_boundary)
        .groupBy(*map(quoted, ordering.by))
        .agg(
            *[
                expr(f"{build_boundaries_sql(order)} AS {name}")
                for name, order in sort_orders.items()
            ]
        )
    )

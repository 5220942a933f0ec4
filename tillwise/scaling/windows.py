"""Exact window functions over large or skewed groups.

A native window processes each group in a single task, which fails once a region or a shared till
account holds a third of the ledger. This module splits such a group into sub-partitions
(*pieces*), one per slice it spans:

1. Aggregate each piece, which shuffles only partial aggregates.
2. Run a window over those few rows to compute each piece's *carry*: the state accumulated over
   the preceding pieces.
3. Run a native window within each piece and merge its result with the carry.

There are at most three pieces per slice boundary, so the carry table is bounded by ``MAX_SLICES``
and safe to broadcast. The input rows are shuffled once.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tillwise.functions.names import to_sql_list, quoted
from tillwise.scaling.joins import null_safe_join
from tillwise.scaling.slices import (
    SLICE_COLUMN,
    SLICES_PER_TASK,
    SPLIT_COLUMN,
    Ordering,
    PrepareFn,
    Slicer,
    fit_slicers,
)

# Builds a SQL predicate that filters spans of positions. Takes SQL expressions for the span's
# start, its exclusive end and the group size.
SpanPredicate = Callable[[str, str, str], str]

_PRECEDING_FRAME = "BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Null-safe SQL templates for merging two partial aggregates.
_MERGE_EXPRS = {"sum": "coalesce({0} + {1}, {0}, {1})", "max": "greatest({0}, {1})"}


class SlicedWindow:
    """A skew-resistant window over ``source``. Values to aggregate are SQL expressions.

    Methods that take ``rows`` accept the source with additional columns, so several windows can
    be chained while each still computes its carry directly from the source.
    """

    def __init__(self, source: DataFrame, slicer: Slicer, identity: Sequence[str]):
        self.source = source
        self._slicer = slicer
        self._sliced_source = slicer.assign(source)
        self._piece = (SLICE_COLUMN, *slicer.ordering.by)
        self._on = to_sql_list(slicer.ordering.on)

        piece_keys = to_sql_list(self._piece)
        group_keys = to_sql_list([SPLIT_COLUMN, *slicer.ordering.by])
        self._in_group = f"PARTITION BY {group_keys} ORDER BY {SLICE_COLUMN}"
        self._in_piece = f"PARTITION BY {piece_keys} ORDER BY {self._on}"
        # Odd-numbered slices contain only ties, so they can be salted if the frame excludes ties.
        salt = f"{SLICE_COLUMN} % 2 * pmod(xxhash64({to_sql_list(identity)}), {slicer.count})"
        self._in_salted_piece = f"PARTITION BY {piece_keys}, {salt} ORDER BY {self._on}"

    def previous(self, rows: DataFrame, name: str, value_expr: str) -> DataFrame:
        """Add the previous row's value (``lag``) as ``name``. The ordering must have no ties."""
        return self._combine(
            rows,
            local={
                name: f"lag({value_expr}) OVER ({self._in_piece})",
                "opens_piece": f"row_number() OVER ({self._in_piece}) = 1",
            },
            carry={name: self._last_before_piece(value_expr)},
            result={name: f"if(_local.opens_piece, _carry.{name}, _local.{name})"},
        )

    def running_sums(self, rows: DataFrame, **values: str) -> DataFrame:
        """Add cumulative sums that include the current row, null until the first non-null value.

        The ordering must have no ties.
        """
        aggregates = {name: ("sum", expr) for name, expr in values.items()}
        return self._accumulate(
            rows, f"{self._in_piece} {_CUMULATIVE_FRAME}", aggregates
        )

    def strictly_earlier(
        self, rows: DataFrame, **aggregates: tuple[str, str]
    ) -> DataFrame:
        """Add aggregates over the preceding rows, excluding ties; null if there are none.

        Each aggregate is a ``(function, expression)`` pair, where the function is ``"sum"`` or
        ``"max"``. The ordering must be a single non-null integer column.
        """
        return self._accumulate(
            rows, f"{self._in_salted_piece} RANGE {_PRECEDING_FRAME}", aggregates
        )

    def positions(
        self, weight: str = "1", wanted: SpanPredicate | None = None, **lag_values: str
    ) -> DataFrame:
        """Return the source with each row's zero-based ``position`` and its ``group_size``.

        Each row occupies ``weight`` positions, and the ordering must have no ties. ``wanted``
        filters the rows and also prunes whole pieces before the shuffle, so it must be monotonic:
        if it accepts a span, it must accept every enclosing span. Additional keyword arguments add
        lag columns in the same shuffle.
        """
        wanted = wanted or (lambda *_: "true")
        weight_sum = f"sum({weight})"
        carry = {
            "start": f"sum({weight_sum}) OVER ({self._in_group} {_CUMULATIVE_FRAME}) - {weight_sum}",
            "end": f"sum({weight_sum}) OVER ({self._in_group} {_CUMULATIVE_FRAME})",
            "size": f"sum({weight_sum}) OVER ({self._in_group} {_UNBOUNDED_FRAME})",
            **{
                name: self._last_before_piece(expr) for name, expr in lag_values.items()
            },
        }
        lag_exprs = [
            f"if(row_number() OVER ({self._in_piece}) = 1, _carry.{name},"
            f" lag({expr}) OVER ({self._in_piece})) AS {name}"
            for name, expr in lag_values.items()
        ]
        running_weight, total_weight = (
            f"{weight_sum} OVER ({self._in_piece} {f})"
            for f in (_CUMULATIVE_FRAME, _UNBOUNDED_FRAME)
        )
        return (
            self._with_carry(self._sliced_source, carry)
            .filter(
                f"_carry IS NULL OR {wanted('_carry.start', '_carry.end', '_carry.size')}"
            )
            .selectExpr(
                "*",
                f"coalesce(_carry.start, 0) + {running_weight} - {weight} AS position",
                f"coalesce(_carry.size, {total_weight}) AS group_size",
                *lag_exprs,
            )
            .filter(wanted("position", f"(position + {weight})", "group_size"))
            .drop("_carry", SLICE_COLUMN, SPLIT_COLUMN)
        )

    def _last_before_piece(self, value_expr: str) -> str:
        return f"lag(max_by({value_expr}, struct({self._on}))) OVER ({self._in_group})"

    def _accumulate(
        self,
        rows: DataFrame,
        window_spec: str,
        aggregates: Mapping[str, tuple[str, str]],
    ) -> DataFrame:
        local, carry, result = {}, {}, {}
        for name, (agg_func, expr) in aggregates.items():
            local[name] = f"{agg_func}({expr}) OVER ({window_spec})"
            carry[name] = (
                f"{agg_func}({agg_func}({expr})) OVER ({self._in_group} ROWS {_PRECEDING_FRAME})"
            )
            result[name] = _MERGE_EXPRS[agg_func].format(
                f"_local.{name}", f"_carry.{name}"
            )
        return self._combine(rows, local, carry, result)

    def _combine(
        self,
        rows: DataFrame,
        local: dict[str, str],
        carry: dict[str, str],
        result: dict[str, str],
    ) -> DataFrame:
        """Merge local window results with the carry, joined afterwards to avoid shuffling it."""
        sliced_df = (
            self._sliced_source if rows is self.source else self._slicer.assign(rows)
        )
        return (
            self._with_carry(
                sliced_df.selectExpr("*", f"{_struct(local)} AS _local"), carry
            )
            .withColumns({name: F.expr(sql) for name, sql in result.items()})
            .drop("_local", "_carry", SLICE_COLUMN, SPLIT_COLUMN)
        )

    def _with_carry(self, sliced_df: DataFrame, carry: dict[str, str]) -> DataFrame:
        """Add the ``_carry`` struct column, which is null for groups that are not split."""
        carry_df = (
            self._sliced_source.filter(SPLIT_COLUMN)
            .groupBy(SPLIT_COLUMN, *map(quoted, self._piece))
            .agg(F.expr(f"{_struct(carry)} AS _carry"))
            .drop(SPLIT_COLUMN)
        )
        return null_safe_join(sliced_df, broadcast(carry_df), self._piece)


def sliced_windows(
    df: DataFrame,
    *orderings: Ordering,
    prepare: PrepareFn = lambda df: df,
    identity: Sequence[str] = ("id",),
    slices_per_task: int = SLICES_PER_TASK,
    size: int | None = None,
    extract: DataFrame | None = None,
) -> list[SlicedWindow]:
    """Build one window per ordering over ``prepare(df)``. Eagerly samples the input once.

    ``identity`` lists columns that uniquely identify a row; ``prepare`` must preserve them. Slices
    are hash-partitioned across tasks, so several per task are needed to balance the load. ``df``
    is counted unless ``size`` is given. If provided, ``extract`` is sampled instead of ``df``; it
    must be a stored subset containing every row that matches ``sample_predicate``.
    """
    size = df.count() if size is None else size
    sample_source = df if extract is None else extract
    slicers = fit_slicers(
        sample_source, prepare, orderings, identity, slices_per_task, size
    )
    source = prepare(df)
    return [SlicedWindow(source, slicer, identity) for slicer in slicers]


def _struct(fields: Mapping[str, str]) -> str:
    return (
        "struct("
        + ", ".join(f"{sql} AS `{name}`" for name, sql in fields.items())
        + ")"
    )

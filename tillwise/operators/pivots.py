"""Revenue pivot tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.functions.money import money
from tillwise.functions.names import quoted
from tillwise.operators.tallies import add_up, aggregate_transactions
from tillwise.scratch import materialize

_PLACEHOLDER_NAMES = {None: "(missing)", "": "(empty)"}

PivotValues = Sequence[str | None] | Mapping[str | None, str]


def revenue_pivot(
    tx: DataFrame,
    rows: str = "region",
    columns: str = "category",
    values: PivotValues | None = None,
) -> DataFrame:
    """Pivot total revenue into a row per value of ``rows`` and a column per value of ``columns``.

    ``values`` lists the pivot values, or maps each to its output column name. If omitted, they are
    discovered eagerly and sorted by name. Cells without revenue are null.
    """
    aggregated = aggregate_transactions(tx, rows, columns)
    return pivot_aggregates(
        materialize(aggregated) if values is None else aggregated, rows, columns, values
    )


def pivot_aggregates(
    aggregated: DataFrame,
    rows: str = "region",
    columns: str = "category",
    values: PivotValues | None = None,
) -> DataFrame:
    """Compute :func:`revenue_pivot` from data pre-aggregated at the same or a finer grain."""
    if values is None:
        values = _discover_pivot_values(aggregated, quoted(columns))
    column_names = (
        values
        if isinstance(values, Mapping)
        else _build_column_names(values, taken=[rows])
    )
    keys = col(quoted(rows)).alias("row"), col(quoted(columns)).alias("cell")
    return (
        add_up(aggregated.groupBy(*keys))
        .groupBy("row")
        .pivot("cell", list(column_names))
        .agg(money(F.sum("cents")))
        .toDF(rows, *column_names.values())
        .orderBy(quoted(rows))
    )


def _discover_pivot_values(df: DataFrame, column: str) -> list[str | None]:
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = [
        value
        for (value,) in df.select(column).distinct().orderBy(column).take(limit + 1)
    ]
    if len(values) > limit:
        raise ValueError(f"{column} has over {limit} values; list the ones to pivot on")
    return values


def _build_column_names(
    values: Sequence[str | None], taken: Sequence[str]
) -> dict[str | None, str]:
    """Map each value to a unique column name, numbering collisions. Spark ignores case in names."""
    used_names = {name.lower() for name in taken}
    column_names = {}
    for value in values:
        column_name = base_name = _PLACEHOLDER_NAMES.get(value, str(value))
        suffix = 1
        while column_name.lower() in used_names:
            suffix += 1
            column_name = f"{base_name} ({suffix})"
        used_names.add(column_name.lower())
        column_names[value] = column_name
    return column_names

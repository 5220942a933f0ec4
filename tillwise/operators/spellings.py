"""Canonicalize spelling variants so that reports and segments group them as one value."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    pandas_udf,
    struct,
)

from tillwise.functions.names import quoted
from tillwise.scaling.joins import join_lookup, null_safe_join
from tillwise.scratch import materialize

NAME_COLUMNS = ("customer", "region", "category", "payment_method")


def find_replacements(
    ledger: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Map each non-canonical ``spelling`` per ``column`` to its ``replacement`` and ``row_count``.

    Values are variants of the same name if they match after trimming spaces, case folding and
    Unicode normalization. The most frequent spelling is canonical, with ties going to the one that
    sorts first. All columns are counted in one pass, and only distinct values are normalized.
    """
    structs = [struct(lit(name), col(quoted(name)).alias("value")) for name in columns]
    spelling_counts = materialize(
        ledger.select(inline(array(*structs)).alias("column", "spelling"))
        .where("spelling IS NOT NULL")
        .groupBy("column", "spelling")
        .agg(count("*").alias("row_count"))
        .withColumn("name", _casefold(col("spelling")))
    )
    canonical = (
        spelling_counts.groupBy("column", "name")
        .agg(
            expr("min(struct(-row_count, spelling)) AS best"),
            count("*").alias("variants"),
        )
        .where("variants > 1")
        .selectExpr("column", "name", "best.spelling AS replacement")
    )
    joined = null_safe_join(spelling_counts, canonical, ["column", "name"], "inner")
    return joined.where("spelling != replacement").select(
        "column", "spelling", "replacement", "row_count"
    )


def apply_replacements(
    ledger: DataFrame, replacements: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Apply the replacements to the ledger and flag modified rows in a ``changed`` column."""
    result = ledger.withColumn("changed", lit(False))
    for name in columns:
        lookup = replacements.where(col("column") == name).select(
            "spelling", "replacement"
        )
        result = (
            join_lookup(result, lookup.toDF(name, "_replacement"), [name])
            .withColumn(name, coalesce("_replacement", quoted(name)))
            .withColumn("changed", expr("changed OR _replacement IS NOT NULL"))
            .drop("_replacement")
        )
    return result


def _casefold(text: Column) -> Column:
    """Trim spaces and convert to Unicode canonical caseless form, which has no Spark built-in."""

    @pandas_udf("string")
    def casefold_udf(values: pd.Series) -> pd.Series:
        return (
            values.str.strip(" ")
            .str.normalize("NFD")
            .str.casefold()
            .str.normalize("NFD")
        )

    return casefold_udf(text)

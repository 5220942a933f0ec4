"""Column expressions and joins shared by the document operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, translate, xxhash64

from tillwise.scratch import materialize


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters A-Z, regardless of locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def select_hashed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``text_hash``.

    The hash distinguishes different texts that have a duplicate or null id.
    """
    return docs.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id`` and ``text_hash``.

    The excluded keys are materialized first so Spark knows their size when it chooses a join
    strategy. The remaining rows are returned unchanged.
    """
    excluded_keys = materialize(excluded_docs.select("doc_id", "text_hash")).alias(
        "listed"
    )
    join_condition = col("doc.doc_id").cast("long").eqNullSafe(col("listed.doc_id")) & (
        xxhash64(text_or_empty("doc.text")) == col("listed.text_hash")
    )
    return docs.alias("doc").join(excluded_keys, join_condition, "left_anti")

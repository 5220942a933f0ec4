"""Data quality checks, deduplication, and reconciliation against till exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)
from pyspark.sql.types import StringType

from tillwise.operators.enrichment import has_malformed_time
from tillwise.scaling.groups import aggregate_high_cardinality
from tillwise.scaling.joins import join_lookup, hash_joins, null_safe_join, salted_join
from tillwise.schemas import LEDGER_SCHEMA, LEDGER_COLUMNS, PURCHASE_COLUMNS
from tillwise.scratch import materialize
from tillwise.sources.till_exports import HEADER, OK, REJECTED

PASSED, FAILED = "PASSED", "FAILED"


def verdict(passed: Column) -> Column:
    """Build the pass/fail ``status`` column of a validation result."""
    return when(passed, PASSED).otherwise(FAILED).alias("status")


def row_checks() -> dict[str, Column]:
    """Map each check name to the condition under which a row fails it."""
    checks = {}
    for name in PURCHASE_COLUMNS:
        is_missing = col(name).isNull()
        if isinstance(LEDGER_SCHEMA[name].dataType, StringType):
            is_missing |= col(name) == ""
        checks[f"missing_{name}"] = is_missing
    return checks | {
        "zero_quantity": col("quantity") == 0,
        "malformed_timestamp": has_malformed_time(),
    }


def with_failed_checks(tx: DataFrame) -> DataFrame:
    """Add ``failed_checks``: the names of the checks that the row fails, empty for a valid row."""
    failures = [
        when(condition, name).otherwise("") for name, condition in row_checks().items()
    ]
    return tx.withColumn("failed_checks", array_remove(array(*failures), ""))


def check_summary(checked: DataFrame) -> DataFrame:
    """Count failed and passed rows for each check, plus an overall ``any`` row."""
    conditions = {
        name: f"array_contains(failed_checks, '{name}')" for name in row_checks()
    }
    conditions["any"] = "size(failed_checks) > 0"
    counts_sql = ", ".join(
        f"'{name}', count_if({sql})" for name, sql in conditions.items()
    )
    return (
        checked.agg(
            expr(f"map({counts_sql}) AS failures"), count("*").alias("all_rows")
        )
        .select(explode("failures").alias("check_name", "failed_rows"), "all_rows")
        .selectExpr(
            "check_name", "failed_rows", "all_rows - failed_rows AS passed_rows"
        )
    )


def deduplicate_transactions(ledger: DataFrame) -> DataFrame:
    """Deduplicate on all columns but ``id``, keeping the lowest id and a count of ``copies``."""
    first_id = F.min("id").alias("id")
    copies = count("*").alias("copies")
    return aggregate_high_cardinality(
        ledger, PURCHASE_COLUMNS, first_id, copies
    ).select(*LEDGER_COLUMNS, "copies")


def reconcile_exports(parsed_lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count each export file's lines that are rejected, matched, differing or missing in the ledger.

    The exports cover a small part of the ledger, so it is first semi-joined to the exported
    transaction IDs. These IDs are not unique, so the ledger rows are deduplicated before the join
    and each line matches at most one of them. Matched lines are only counted; unmatched lines are
    looked up again by transaction ID alone.
    """
    join_keys = ("transaction_id", "unit_price", "quantity")
    has_transaction_id = col("transaction_id").isNotNull()
    lines = materialize(
        parsed_lines.select("line_id", "file_name", "status", *join_keys)
    )
    exported_ids = materialize(
        lines.filter(has_transaction_id).select("transaction_id").distinct()
    )
    candidates = join_lookup(
        ledger.filter(has_transaction_id), exported_ids, ["transaction_id"], "semi"
    )
    with hash_joins(exported_ids):
        ledger_keys = materialize(candidates.select(*join_keys).distinct())
    known_ids = (
        ledger_keys.select("transaction_id").distinct().withColumn("known", lit(True))
    )
    match_lookup = ledger_keys.withColumn("equal", lit(True))
    compared = salted_join(lines, match_lookup, join_keys, "left", ["line_id"])
    unmatched_id = expr("if(equal, NULL, transaction_id) AS transaction_id")
    with hash_joins(match_lookup):
        line_counts = materialize(
            compared.groupBy("file_name", "status", "equal", unmatched_id).count()
        )
    flagged_counts = null_safe_join(line_counts, known_ids, ["transaction_id"])
    conditions = {
        "line_count": f"status != '{HEADER}'",
        "rejected": f"status = '{REJECTED}'",
        "matched": "equal",
        "differing": "known",
        "missing": f"status = '{OK}' AND equal IS NULL AND known IS NULL",
    }
    return (
        flagged_counts.groupBy("file_name")
        .agg(
            *[
                expr(f"sum(if({sql}, count, 0)) AS {name}")
                for name, sql in conditions.items()
            ]
        )
        .select("*", verdict(expr("matched = line_count")))
    )

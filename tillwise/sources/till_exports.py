"""Parse the CSV lines exported by tills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
    split,
    when,
)

from tillwise.functions.evaluation import with_pushdown_barrier
from tillwise.functions.labels import label_by_first_match
from tillwise.functions.money import finite_or_null
from tillwise.schemas import LEDGER_SCHEMA

HEADER, OK, REJECTED = "header", "ok", "rejected"

# Regex patterns for a valid field of each declared type. Possessive quantifiers prevent
# backtracking and deep recursion on long malformed lines.
_TEXT_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|'
_INTEGER_PATTERN = r"-?\d++|"
_DECIMAL_PATTERN = r"-?\d++(?:\.\d*+)?|-?\.\d++|"
_FIELD_PATTERNS = {
    "string": _TEXT_PATTERN,
    "integer": f'"(?:{_INTEGER_PATTERN})"|{_INTEGER_PATTERN}',
    "long": f'"(?:{_INTEGER_PATTERN})"|{_INTEGER_PATTERN}',
    "double": f'"(?:{_DECIMAL_PATTERN})"|{_DECIMAL_PATTERN}',
}
_LINE_PATTERN = ",".join(
    f"(?>{_FIELD_PATTERNS[field.dataType.typeName()]})" for field in LEDGER_SCHEMA
)


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``status`` column and the nine typed ledger columns, which are null unless it is ``ok``.

    The first line of each file is the header. Other lines are rejected unless they have exactly
    nine fields and their numbers are in plain decimal notation and in range for their types. Empty
    fields are valid nulls, and strings are neither trimmed nor validated. ``from_csv`` is too
    permissive here: it accepts unclosed quotes and literals such as ``NaN``.
    """
    text = col("line_text")
    fields = when(~text.contains('"'), split(text, ",")).otherwise(
        regexp_extract_all(concat(text, lit(",")), lit(f"({_TEXT_PATTERN}),"))
    )
    raw_cols = {
        name: _unquote_field(index) for index, name in enumerate(LEDGER_SCHEMA.names)
    }
    typed_cols = {
        field.name: raw_cols[field.name].try_cast(field.dataType)
        for field in LEDGER_SCHEMA
    }
    is_valid = col("_fields").isNotNull()
    for name in ("id", "unit_price", "quantity"):
        is_valid &= finite_or_null(name).isNotNull() | raw_cols[name].isNull()
    return (
        lines_df.withColumn(
            "_fields",
            with_pushdown_barrier(when(text.rlike(rf"\A{_LINE_PATTERN}\z"), fields)),
        )
        .withColumns(typed_cols)
        .withColumn(
            "status",
            label_by_first_match([("line_no = 1", HEADER), (is_valid, OK)], REJECTED),
        )
        .selectExpr(
            *lines_df.columns,
            "status",
            *[
                f"if(status = '{OK}', `{name}`, NULL) AS `{name}`"
                for name in typed_cols
            ],
        )
    )


def _unquote_field(index: int) -> Column:
    field = f"get(_fields, {index})"
    return expr(f"""
        CASE WHEN {field} IN ('', '""') THEN NULL
             WHEN startswith({field}, '"')
                  THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
             ELSE {field}
        END
        """)

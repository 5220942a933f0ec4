"""Column expressions that map conditions to flags and labels."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

Rule = tuple[Column | str, str]


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def label_by_first_match(rules: Iterable[Rule], default: str) -> Column:
    """Return the first matching rule's label, or ``default``. Conditions are columns or SQL."""
    case_expr = None
    for condition, label in rules:
        predicate = expr(condition) if isinstance(condition, str) else condition
        case_expr = (
            when(predicate, label)
            if case_expr is None
            else case_expr.when(predicate, label)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def label_by_sign(
    value: Column, positive: str, negative: str, otherwise: str
) -> Column:
    """Return a label based on the sign of ``value``, treating null as zero."""
    return label_by_first_match(
        [(value > 0, positive), (value < 0, negative)], otherwise
    )

"""Quoting for column names that may contain spaces, dots or backticks."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Backtick-quote a column name so that SQL and the DataFrame API treat it literally."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_list(names: Iterable[str]) -> str:
    """Return the quoted column names as a comma-separated SQL list."""
    return ", ".join(map(quoted, names))

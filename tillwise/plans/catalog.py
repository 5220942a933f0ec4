"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tillwise.plans import (
    anomalies,
    comparisons,
    customers,
    predictions,
    purchases,
    revenue,
    segments,
    storage,
    streams,
)

Query = Callable[..., DataFrame]

_TOPIC_MODULES = (
    revenue,
    comparisons,
    purchases,
    customers,
    segments,
    anomalies,
    storage,
    streams,
    predictions,
)
_SQL_DIR = files("tillwise.plans") / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{([\w/]+)\}\}")


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def has_plain_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate, sampling and ML queries do not."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load a query's DuckDB SQL, which runs on table views, expanding ``{{name}}`` includes."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: load_reference_sql(match[1]), sql)

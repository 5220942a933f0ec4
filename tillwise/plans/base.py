"""Shared helpers for reading query inputs and writing outputs."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.publishing import run_concurrently
from tillwise.operators.enrichment import enrich
from tillwise.scratch import create_scratch_dir
from tillwise.sources.inputs import read_ledger
from tillwise.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)


def read_enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full ledger and add the revenue and event time columns."""
    return enrich(read_ledger(spark, data_dir))


def resolve_job_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the job's directory under ``output_dir``, or a new scratch directory if unset."""
    return (
        f"{output_dir.rstrip('/')}/{name}"
        if output_dir
        else create_scratch_dir(spark, name)
    )


def deliver(output_dir: str | None, name: str, rows: DataFrame) -> VersionedTable:
    """Write an auxiliary output table for a query, replacing the previous version."""
    table = VersionedTable(
        rows.sparkSession, resolve_job_dir(rows.sparkSession, output_dir, name)
    )
    table.replace(rows)
    _log.info("Stored %s in %s", name, *table.locations())
    return table


def write_outputs(output_dir: str | None, **tables: DataFrame) -> None:
    """Write several tables concurrently using :func:`deliver`."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        {name: partial(deliver, output_dir, name, df) for name, df in tables.items()},
    )

"""Ingestion jobs that store valid records and quarantine the rest with a failure reason.

Valid and quarantined rows are partitions of one table, written in a single pass and committed
atomically, so every input row ends up in exactly one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillwise.operators.enrichment import enrich
from tillwise.operators.quality import check_summary, with_failed_checks
from tillwise.schemas import LEDGER_COLUMNS, TILL_LINES_SCHEMA
from tillwise.sources.till_exports import OK, REJECTED, parse_export_lines
from tillwise.sources.versioned import VersionedTable


class TillIngestion:
    """Parses till exports into typed rows. Malformed lines never fail the job."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = VersionedTable(spark, root, partition_by="status")

    def ingest(self, lines: DataFrame) -> None:
        """Parse and store the lines, overwriting the previous load."""
        unparsed_text = when(col("status") != OK, col("line_text"))
        self._table.replace(
            parse_export_lines(lines).withColumn("line_text", unparsed_text)
        )

    def accepted(self) -> DataFrame:
        """Return the successfully parsed lines in the ledger schema."""
        return self._table.read([OK]).select(*LEDGER_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Return the rejected lines with their file name, line number and raw text."""
        return self._table.read([REJECTED]).select(*TILL_LINES_SCHEMA.names)

    def outcomes(self) -> DataFrame:
        """Return the status of every line, with parsed values for accepted lines."""
        return self._table.read().select("line_id", "status", *LEDGER_COLUMNS)


class LedgerValidation:
    """Runs data quality checks on the ledger and quarantines rows that would distort analyses."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = VersionedTable(spark, root, partition_by="outcome")

    def validate(self, ledger: DataFrame) -> None:
        """Validate and store the rows, overwriting the previous results."""
        self._table.replace(
            with_failed_checks(enrich(ledger)).selectExpr(
                *LEDGER_COLUMNS,
                "failed_checks",
                "if(size(failed_checks) = 0, 'valid', 'quarantined') AS outcome",
            )
        )

    def valid(self) -> DataFrame:
        """Return the rows that pass every check."""
        return self._table.read(["valid"]).select(*LEDGER_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Return the invalid rows with their failed checks."""
        return self._table.read(["quarantined"]).select(
            *LEDGER_COLUMNS, "failed_checks"
        )

    def summary(self) -> DataFrame:
        """Return failed and passed row counts per check, computed from the stored results."""
        return check_summary(self._table.read())

"""Read input tables and validate them against their declared schemas.

Each table is stored in the data directory as ``<name>.parquet``, either a single file or a
directory of files. For batch queries it may also be a versioned table written by this library.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillwise import schemas
from tillwise.sources.versioned import VersionedTable

LEDGER_TABLE = "retail_transactions"
FEED_TABLE = "transaction_feed"

# Source types that may be upcast to each declared type.
_NARROWER_TYPES = {
    "integer": {"byte", "short"},
    "long": {"byte", "short", "integer"},
    "double": {"byte", "short", "integer", "decimal"},
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or cannot be safely cast to its declared type."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns declared in ``schema``, or raise :class:`SchemaMismatch`."""
    if df.schema == schema:
        return df
    actual_types = {field.name: field.dataType.typeName() for field in df.schema}
    errors = []
    for field in schema:
        expected_type = field.dataType.typeName()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] not in {
            expected_type,
            *_NARROWER_TYPES.get(expected_type, ()),
        }:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatch("The input does not fit its schema: " + "; ".join(errors))
    return df.selectExpr(
        *[
            f"cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def load_transactions(
    df: DataFrame, column_mapping: Mapping[str, Column | str] | None = None
) -> DataFrame:
    """Conform ``df`` to the ledger schema. ``column_mapping`` adds missing or renamed columns."""
    if column_mapping:
        df = df.withColumns(
            {
                name: col(c) if isinstance(c, str) else c
                for name, c in column_mapping.items()
            }
        )
    return conform_to_schema(df, schemas.LEDGER_SCHEMA)


def read_table(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    """Read and validate a table. Forcing the schema on read would null-fill missing columns."""
    versioned_table = VersionedTable(spark, table_path(data_dir, table))
    return conform_to_schema(
        (
            versioned_table.read()
            if versioned_table.latest()
            else spark.read.parquet(versioned_table.root)
        ),
        schema,
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw purchase records, one row per ``id``."""
    return read_table(spark, data_dir, LEDGER_TABLE, schemas.LEDGER_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of events that insert, update or void ledger rows."""
    return read_table(spark, data_dir, FEED_TABLE, schemas.FEED_SCHEMA)


def read_till_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the CSV files exported by tills."""
    return read_table(spark, data_dir, "till_export_lines", schemas.TILL_LINES_SCHEMA)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the auditors' reviews of ledger rows."""
    return read_table(spark, data_dir, "anomaly_reviews", schemas.REVIEWS_SCHEMA)


def read_segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analyst-defined rule sets that map customer scores to segments."""
    return read_table(spark, data_dir, "segment_rules", schemas.SEGMENT_RULES_SCHEMA)

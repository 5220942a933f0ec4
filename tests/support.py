"""Test helpers for building small inputs and comparing results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise import schemas
from tillwise.operators.enrichment import enrich
from tillwise.plans.catalog import load_reference_sql

_DEFAULT_PURCHASE = {
    "customer": "Ada",
    "region": "North",
    "category": "Books",
    "unit_price": 10.0,
    "quantity": 1,
    "timestamp": "2025-01-06 12:00:00",
    "payment_method": "cash",
}


def make_purchase(id, **overrides):
    """Build a ledger row, using defaults for any unspecified fields."""
    return {"id": id, "transaction_id": f"T{id}", **_DEFAULT_PURCHASE, **overrides}


def make_purchases(**columns):
    """Build ledger rows from equal-length lists of column values, with IDs starting at 1."""
    rows = zip(*columns.values(), strict=True)
    return [
        make_purchase(id, **dict(zip(columns, row)))
        for id, row in enumerate(rows, start=1)
    ]


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, rows, schema=schemas.LEDGER_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_transactions_df(spark, **columns):
    return enrich(make_df(spark, make_purchases(**columns)))


def write_table(data_dir, name, rows, schema):
    pq.write_table(make_arrow_table(rows, schema), Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def collect_records(df):
    """Collect rows as dictionaries, using Arrow to preserve timezone-naive timestamps."""
    return df.toArrow().to_pylist()


def column(df, name, order_by="id"):
    return [row[name] for row in collect_records(df.orderBy(order_by))]


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the Spark stages run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {id for job in jobs for id in job.stageIds if tracker.getStageInfo(id)}
    stages += map(status_store.lastStageAttempt, stage_ids)


def query_duckdb(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        cursor = connection.execute(sql)
        column_names = [description[0] for description in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def assert_matches_sql(df, query_name, data_dir):
    assert_same_rows(
        collect_records(df), query_duckdb(load_reference_sql(query_name), data_dir)
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _sort_key(row):
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value + 0.0:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _is_close(left, right):
    if type(left) is not type(right):
        return False
    if not isinstance(left, float):
        return left == right
    both_nan = math.isnan(left) and math.isnan(right)
    return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)

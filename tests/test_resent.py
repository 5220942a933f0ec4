"""Deduplication keeps rows per task bounded and returns the same rows as a plain groupBy."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import (
    assert_same_rows,
    make_purchase,
    collect_records,
    stages_run,
    write_table,
)
from tillwise import schemas, settings
from tillwise.operators.quality import deduplicate_transactions
from tillwise.sources.inputs import read_ledger

ROWS_PER_TASK = 100


@pytest.fixture
def ledger(spark, tmp_path, configure):
    """Return 2,000 unique rows, 2,000 duplicates of one row, and a few with edge-case prices."""
    configure(settings.GROUPING_ROWS_PER_TASK.key, ROWS_PER_TASK)
    prices = [0.0, -0.0, float("nan"), -float("nan"), None] * 2
    rows = [
        *(make_purchase(id) for id in range(2000)),
        *(
            make_purchase(id, transaction_id=None, unit_price=prices[id % 2])
            for id in range(2000, 4000)
        ),
        *(
            make_purchase(id, transaction_id="T", unit_price=p)
            for id, p in enumerate(prices, 4000)
        ),
    ]
    return read_ledger(
        spark, write_table(tmp_path, "retail_transactions", rows, schemas.LEDGER_SCHEMA)
    )


def test_deduplication_matches_plain_group_by(ledger):
    grouped = ledger.groupBy(*schemas.PURCHASE_COLUMNS)
    expected_df = grouped.agg(F.min("id").alias("id"), count("*").alias("copies"))
    deduped_df = deduplicate_transactions(ledger)
    assert_same_rows(
        collect_records(deduped_df),
        collect_records(expected_df.select(*deduped_df.columns)),
    )


def test_deduplication_bounds_rows_per_task(spark, ledger):
    deduped_df = deduplicate_transactions(ledger).withColumn(
        "task", spark_partition_id()
    )
    with stages_run(spark) as stages:
        partition_ids = [row["task"] for row in collect_records(deduped_df)]
    assert max(map(partition_ids.count, set(partition_ids))) <= ROWS_PER_TASK
    scan_metrics = {
        s.shuffleWriteRecords(): s.peakExecutionMemory()
        for s in stages
        if s.inputRecords()
    }
    assert sorted(scan_metrics) == [1, 2010] and scan_metrics[2010] == 0

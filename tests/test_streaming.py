"""Test that streaming results match batch results across micro-batch splits and restarts."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from operator import attrgetter
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    column,
    make_df,
    make_purchase,
    write_table,
)
from tillwise import schemas
from tillwise.plans.catalog import all_queries
from tillwise.sources.inputs import SchemaMismatch
from tillwise.streaming.base import stream_feed, stream_ledger
from tillwise.streaming.customers import (
    LatestPurchaseChange,
    LiveRfmValues,
    PurchaseBursts,
    CustomerSessions,
)
from tillwise.streaming.feed import HourlyRevenue
from tillwise.streaming.regions import LiveRegionHealth

STREAMED_TABLES = {
    "stream_feed_to_dataset": "transaction_feed",
    "stream_feed_upsert": "transaction_feed",
    "stream_hourly_region_revenue": "transaction_feed",
    "stream_anomaly_alerts": "transaction_feed",
    "stream_rfm_values": "retail_transactions",
    "stream_latest_purchase_change": "retail_transactions",
    "stream_shopping_visits": "retail_transactions",
    "stream_purchase_bursts": "retail_transactions",
    "stream_region_health": "retail_transactions",
}


def uncommit_last_batch(output_dir):
    """Delete the last checkpoint commit to simulate a crash right after the batch was written."""
    (commits_dir,) = output_dir.glob("*/checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_in_instalments(spark, name, whole_dir, folder):
    """Ingest the table as three files, restarting after each and replaying one batch."""
    table_name = f"{STREAMED_TABLES[name]}.parquet"
    data_dir = folder / "data"
    output_dir = folder / "output"
    shutil.copytree(whole_dir, data_dir, ignore=shutil.ignore_patterns(table_name))
    (data_dir / table_name).mkdir()
    rows = pq.read_table(Path(whole_dir) / table_name)
    chunk_size = rows.num_rows // 3 + 1
    for part in range(3):
        pq.write_table(
            rows.slice(part * chunk_size, chunk_size),
            data_dir / table_name / f"{part}.parquet",
        )
        result = all_queries()[name](spark, str(data_dir), str(output_dir))
        if part == 1:
            uncommit_last_batch(output_dir)
    return result


@pytest.fixture(scope="module")
def results(spark, awkward_dir, tmp_path_factory):
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                run_in_instalments,
                spark,
                name,
                awkward_dir,
                tmp_path_factory.mktemp(name),
            )
            for name in STREAMED_TABLES
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_exactly_once_across_restarts_and_replays(results, awkward_dir, name):
    assert_matches_sql(results[name].result(), name, awkward_dir)


@pytest.mark.parametrize(
    "name, job_type, stream, second_table",
    [
        ("stream_region_health", LiveRegionHealth, stream_ledger, "scoreboard"),
        ("stream_hourly_region_revenue", HourlyRevenue, stream_feed, "totals.layers"),
        ("stream_purchase_bursts", PurchaseBursts, stream_ledger, "alerts.layers"),
    ],
)
def test_recovers_from_crash_between_table_commits(
    spark, awkward_dir, tmp_path, monkeypatch, name, job_type, stream, second_table
):
    failing_job = job_type(spark, str(tmp_path))
    monkeypatch.setattr(
        attrgetter(second_table)(failing_job), "_commit", Mock(side_effect=OSError)
    )
    with pytest.raises(StreamingQueryException):
        failing_job.catch_up(stream(spark, awkward_dir))
    recovered_df = job_type(spark, str(tmp_path)).catch_up(stream(spark, awkward_dir))
    assert_matches_sql(recovered_df, name, awkward_dir)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends a file of rows to the ledger and returns the ledger stream."""
    folder = tmp_path / "retail_transactions.parquet"
    folder.mkdir()

    def append_rows(*rows):
        write_table(tmp_path, "incoming", list(rows), schemas.LEDGER_SCHEMA)
        (tmp_path / "incoming.parquet").rename(folder / f"part{rows[0]['id']}.parquet")
        return stream_ledger(spark, str(tmp_path), files_per_batch=1)

    return append_rows


def make_purchase_at(id, time, **fields):
    return make_purchase(id, timestamp=f"2025-03-09 {time}", **fields)


def test_late_purchase_merges_two_sessions(spark, tmp_path, arrive):
    job = CustomerSessions(spark, str(tmp_path / "job"))
    sessions_df = job.catch_up(
        arrive(
            make_purchase_at(1, "01:40:00"),
            make_purchase_at(2, "02:40:00"),
            make_purchase_at(3, "03:10:01"),
        )
    )
    assert column(sessions_df, "transaction_count", "visit_start") == [1, 1, 1]
    sessions_df = job.catch_up(arrive(make_purchase_at(4, "02:10:00")))
    assert column(sessions_df, "transaction_count", "visit_start") == [3, 1]


def test_late_purchase_is_ordered_by_event_time_and_publishes_only_its_customer(
    spark, tmp_path, arrive
):
    job = LatestPurchaseChange(spark, str(tmp_path / "job"))
    arrive(make_purchase_at(1, "08:00:00", unit_price=1.0))
    initial_stream = arrive(
        make_purchase_at(2, "10:00:00"), make_purchase_at(3, "10:00:00", customer="Bo")
    )
    assert column(job.catch_up(initial_stream), "purchase_trend") == [
        "Increase",
        "First Purchase",
    ]
    job.catch_up(arrive(make_purchase_at(4, "09:00:00", unit_price=25.0)))
    published_df = job.changed_customers().select("customer", "id", "revenue_change")
    assert published_df.collect() == [("Ada", 2, -15.0)]


def test_latest_purchases_use_bounded_state_without_python_udfs(
    spark, tmp_path, arrive, capsys
):
    job = LatestPurchaseChange(spark, str(tmp_path / "job"))
    arrive(
        *[make_purchase_at(id, "08:00:00") for id in range(10, 500)],
        make_purchase_at(1, "09:00:00", transaction_id=None),
    )
    arrive(make_purchase_at(2, "09:00:00", transaction_id="\U0001f600", unit_price=7.0))
    query = job.start(
        arrive(make_purchase_at(3, "09:00:00", transaction_id="\uff21", unit_price=3.0))
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Arrow" not in plan
    assert [purchase.id for purchase in job.customers.read().first().last_two] == [2, 3]
    assert job.result().select("id", "revenue_change").collect() == [(2, 4.0)]


def test_running_stream_uses_rocksdb_state_store_and_updates_table(
    spark, tmp_path, arrive
):
    job = LiveRfmValues(spark, str(tmp_path / "job"))
    query = job.start(arrive(make_purchase(1)), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.result().first().frequency == 1
        arrive(make_purchase(2))
        query.processAllAvailable()
        assert job.result().first().frequency == 2
        assert (
            "rocksdbGetCount" in query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_messages_over_one_day_late_are_stored_separately(spark, tmp_path):
    sent_times = [datetime(2025, 3, 10, 2, 30), datetime(2025, 3, 10, 2, 30, 0, 1)]
    feed = [
        {"change_id": id, "sent_at": sent_at, "change_type": "new"}
        | make_purchase_at(id, "02:30:00")
        for id, sent_at in enumerate(sent_times)
    ]
    write_table(tmp_path, "transaction_feed", feed * 2, schemas.FEED_SCHEMA)
    job = HourlyRevenue(spark, str(tmp_path / "job"))
    totals_df = job.catch_up(stream_feed(spark, str(tmp_path)))
    assert totals_df.collect() == [("North", datetime(2025, 3, 9, 2), 1, 10.0, 1)]
    assert column(job.late_messages.read(), "change_id") == [1]


def test_stream_rejects_files_with_missing_column(spark, tmp_path):
    invalid_df = make_df(spark, [make_purchase(1)]).drop("unit_price")
    invalid_df.write.parquet(str(tmp_path / "retail_transactions.parquet"))
    with pytest.raises(SchemaMismatch, match="unit_price is missing"):
        all_queries()["stream_rfm_values"](spark, str(tmp_path))


@pytest.mark.parametrize(
    "job_type, touched", [(LatestPurchaseChange, 1), (LiveRegionHealth, 2)]
)
def test_single_row_batch_reads_only_affected_state_keys(
    spark, tmp_path, arrive, job_type, touched
):
    job = job_type(spark, str(tmp_path / "job"))
    job.catch_up(
        arrive(*[make_purchase(id, customer=f"Customer {id}") for id in range(1, 300)])
    )
    query = job.start(arrive(make_purchase(300, customer="Customer 7")))
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert state.numRowsTotal >= 299 and state.numRowsUpdated == touched
    assert state.customMetrics["rocksdbGetCount"] <= 3 * touched


def test_late_purchase_triggers_burst_alert_without_state_store(
    spark, tmp_path, arrive
):
    def make_card_purchase(id, time):
        return make_purchase(
            id, timestamp=f"2025-{time}:00", payment_method="credit_card"
        )

    job = PurchaseBursts(spark, str(tmp_path / "job"))
    initial_purchases = [make_card_purchase(id, "03-09 00:04") for id in range(1, 5)]
    assert job.catch_up(
        arrive(*initial_purchases, make_card_purchase(5, "12-01 10:00"))
    ).isEmpty()
    alerts_df = job.catch_up(arrive(make_card_purchase(6, "03-08 23:55")))
    assert alerts_df.collect() == [("Ada", datetime(2025, 3, 8, 23, 55), 5, 50.0)]
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()


@pytest.mark.parametrize(
    "job_type, rows", [(PurchaseBursts, 4), (LatestPurchaseChange, 1)]
)
def test_handles_min_and_max_timestamps(spark, tmp_path, arrive, job_type, rows):
    timestamps = ["0001-01-01 00:00:00", "9999-12-31 23:59:59"] * 5
    card_purchases = [
        make_purchase(i, timestamp=ts, payment_method="credit_card")
        for i, ts in enumerate(timestamps)
    ]
    assert (
        job_type(spark, str(tmp_path / "job")).catch_up(arrive(*card_purchases)).count()
        == rows
    )

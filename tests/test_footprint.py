"""Tests for the shuffle volume, storage footprint and memory usage of jobs."""

from contextlib import ExitStack

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    make_purchase,
    collect_records,
    stages_run,
    make_transactions_df,
    write_table,
)
from tillwise import schemas, settings
from tillwise.jobs.publishing import read_report
from tillwise.operators import histories, rankings
from tillwise.plans import base, storage
from tillwise.scratch import materialize
from tillwise.sources.partitioned import MAX_OPEN_FILES_CONF
from tillwise.sources.versioned import VersionedTable

ROW_COUNT = 6000


@pytest.fixture(scope="module")
def ledger_dir(tmp_path_factory):
    """Write a ledger with low-cardinality customers and regions; 1% of rows have a unique price."""
    rows = [
        make_purchase(
            row_id,
            customer=f"Customer {row_id % 7}",
            region=("North", "South", None)[row_id % 3],
            unit_price=row_id % 11 + 0.07 if row_id % 100 else row_id + 0.29,
        )
        for row_id in range(ROW_COUNT)
    ]
    input_dir = tmp_path_factory.mktemp("ledger")
    return write_table(input_dir, "retail_transactions", rows, schemas.LEDGER_SCHEMA)


def count_full_shuffles(stages):
    return sum(stage.shuffleWriteRecords() == ROW_COUNT for stage in stages)


def write_stage_sort_memory(stages):
    """Return the sort memory (peak execution bytes) of each stage that wrote the full ledger."""
    return [
        stage.peakExecutionMemory()
        for stage in stages
        if stage.outputRecords() == ROW_COUNT
    ]


def get_compression_codecs(directory):
    footers = map(pq.read_metadata, directory.rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_full_run_shuffles_ledger_only_twice(spark, ledger_dir, tmp_path):
    with stages_run(spark) as stages:
        storage.full_analytics_run(spark, ledger_dir, str(tmp_path))
    assert count_full_shuffles(stages) == 2
    assert get_compression_codecs(tmp_path) == {"ZSTD"}
    changes_df = read_report(spark, str(tmp_path), "purchase_change")
    assert_matches_sql(changes_df, "purchase_change", ledger_dir)


def test_full_run_shares_scans_across_reports(spark, ledger_dir, tmp_path):
    with stages_run(spark) as stages:
        storage.full_analytics_run(spark, ledger_dir, str(tmp_path))
    # The total includes intermediate table scans and Parquet footer reads for report row counts.
    assert sum(stage.inputRecords() for stage in stages) < 27 * ROW_COUNT


def test_rank_lookup_shuffles_only_rows_with_rare_amounts(spark, ledger_dir, configure):
    configure(settings.BROADCAST_MAX_ROWS.key, 40)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = base.read_enriched_transactions(spark, ledger_dir)
    with stages_run(spark) as stages:
        ranked_df = materialize(rankings.window_analytics(df).standings)
    assert count_full_shuffles(stages) == 2
    assert_matches_sql(ranked_df, "transaction_window_analytics", ledger_dir)


def test_purchase_change_from_materialized_rankings_preserves_precision(spark):
    purchases_by_customer = {
        "Ada": [
            (0.07, 1),
            (0.29, -3),
            (None, 1),
            (9999999999999.99, 1),
            (9999999999999.98, 1),
        ],
        "Bo": [(1.0, 1), (26666666666666.67, 3), (40000000000000.01, 2)],
        None: [(1e307, 1), (3e7, 2147483647), (2.5, 1)],
    }
    rows = [
        (name, *purchase)
        for name, purchases in purchases_by_customer.items()
        for purchase in purchases
    ]
    df = make_transactions_df(
        spark, **dict(zip(("customer", "unit_price", "quantity"), zip(*rows)))
    )
    ranked_df = materialize(rankings.window_analytics(df).standings)
    actual_df = histories.purchase_change(df, ranked_df)
    expected_df = histories.purchase_change(df)
    assert collect_records(actual_df.orderBy("id")) == collect_records(
        expected_df.orderBy("id")
    )
    revenue_df = ranked_df.select("id", "revenue").orderBy("id")
    assert collect_records(revenue_df) == collect_records(df.select("id", "revenue"))


def test_versioned_table_uses_session_compression_codec(spark, tmp_path, configure):
    configure("spark.sql.parquet.compression.codec", "snappy")
    VersionedTable(spark, str(tmp_path)).replace(spark.range(9))
    assert get_compression_codecs(tmp_path) == {"SNAPPY"}


def test_region_read_writes_dataset_without_sorting(spark, ledger_dir):
    with stages_run(spark) as stages:
        north_df = storage.feature_dataset_region_read(spark, ledger_dir)
    assert write_stage_sort_memory(stages) == [0]
    assert spark.conf.get(MAX_OPEN_FILES_CONF, None) is None
    assert_matches_sql(north_df, "feature_dataset_region_read", ledger_dir)


def test_write_keeps_all_rows_when_partitions_exceed_max_open_files(spark, tmp_path):
    df = spark.range(500, numPartitions=1).selectExpr("id", "string(id % 50) AS region")
    table = VersionedTable(spark, str(tmp_path), partition_by="region")
    table.replace(df)
    assert collect_records(table.read().orderBy("id")) == collect_records(df)


def test_conf_default_lasts_until_last_context_exits_and_respects_user_value(
    spark, configure
):
    with ExitStack() as stack:
        with settings.unless_set(spark, MAX_OPEN_FILES_CONF, 5):
            stack.enter_context(settings.unless_set(spark, MAX_OPEN_FILES_CONF, 5))
        assert spark.conf.get(MAX_OPEN_FILES_CONF) == "5"
    assert spark.conf.get(MAX_OPEN_FILES_CONF, None) is None
    configure(MAX_OPEN_FILES_CONF, 3)
    with settings.unless_set(spark, MAX_OPEN_FILES_CONF, 5):
        assert spark.conf.get(MAX_OPEN_FILES_CONF) == "3"
    assert spark.conf.get(MAX_OPEN_FILES_CONF) == "3"


def test_round_trip_writes_without_sorting(spark, ledger_dir):
    with stages_run(spark) as stages:
        region_counts_df = storage.feature_dataset_round_trip(spark, ledger_dir)
    assert write_stage_sort_memory(stages) == [0]
    assert_matches_sql(region_counts_df, "feature_dataset_round_trip", ledger_dir)


def test_publish_writes_without_sorting(spark, ledger_dir):
    with stages_run(spark) as stages:
        published_df = storage.publish_feature_dataset(spark, ledger_dir)
    assert write_stage_sort_memory(stages) == [0]
    assert_matches_sql(published_df, "publish_feature_dataset", ledger_dir)


def test_verify_roundtrip_writes_without_sorting(spark, ledger_dir):
    with stages_run(spark) as stages:
        summary_df = storage.verify_roundtrip(spark, ledger_dir)
    assert write_stage_sort_memory(stages) == [0]
    assert summary_df.collect() == [(ROW_COUNT, ROW_COUNT, "PASSED")]

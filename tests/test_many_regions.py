"""Feature dataset rows per task stay bounded regardless of the number of regions."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_purchase,
    collect_records,
    stages_run,
    write_table,
)
from tillwise import schemas, settings
from tillwise.jobs import feature_dataset
from tillwise.plans import purchases, storage

ROW_COUNT = 6000
REGION_COUNT = 41
ROWS_PER_TASK = 250


@pytest.fixture(scope="module")
def ledger_dir(tmp_path_factory):
    """Write a skewed, single-file ledger: half the rows share a region and a null transaction id."""
    rows = [
        (
            make_purchase(id, region=f"Region {id // 2 % (REGION_COUNT - 1)}")
            if id % 2
            else make_purchase(id, transaction_id=None)
        )
        for id in range(ROW_COUNT)
    ]
    data_dir = tmp_path_factory.mktemp("ledger")
    return write_table(data_dir, "retail_transactions", rows, schemas.LEDGER_SCHEMA)


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure(settings.SORTING_ROWS_PER_TASK.key, ROWS_PER_TASK)


def assert_balanced_write(output_dir):
    files = list(output_dir.rglob("region=*/*.parquet"))
    rows_by_task = Counter()
    for file in files:
        rows_by_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert rows_by_task.total() == ROW_COUNT
    assert max(rows_by_task.values()) < 2 * ROWS_PER_TASK
    assert len(files) < len(rows_by_task) + REGION_COUNT


def test_round_trip_balances_writes_across_tasks(spark, ledger_dir, tmp_path):
    regions_df = storage.feature_dataset_round_trip(spark, ledger_dir, str(tmp_path))
    assert_balanced_write(tmp_path)
    assert_matches_sql(regions_df, "feature_dataset_round_trip", ledger_dir)


@pytest.mark.parametrize(("regions", "shuffles"), [(31, 0), (32, 1)])
def test_write_shuffles_any_schema_only_at_open_file_limit(
    spark, tmp_path, regions, shuffles
):
    df = spark.range(ROW_COUNT).selectExpr(
        "id", f"string(id % {regions}) region", "map(1, id) tags"
    )
    with stages_run(spark) as stages:
        path = feature_dataset.write_partitioned(df, str(tmp_path))
    assert sum(stage.shuffleWriteRecords() == ROW_COUNT for stage in stages) == shuffles
    stored_df = feature_dataset.read_partitioned(spark, path).select(*df.columns)
    assert collect_records(stored_df.orderBy("id")) == collect_records(df)


def test_listing_is_sorted_and_balanced_with_duplicate_sort_keys(
    spark, ledger_dir, tmp_path
):
    features_df = purchases.transaction_features(spark, ledger_dir)
    path = str(tmp_path / "dataset")
    features_df.write.parquet(path, partitionBy="region")
    listing_df = storage.list_feature_dataset(spark, path)
    rows = collect_records(listing_df.selectExpr("*", "spark_partition_id() AS task"))
    assert max(Counter(row.pop("task") for row in rows).values()) < 2 * ROWS_PER_TASK
    sort_keys = [(row["region"], row["transaction_id"] or "") for row in rows]
    assert sort_keys == sorted(sort_keys)
    assert_same_rows(
        rows, collect_records(features_df.select(*feature_dataset.OUTPUT_COLUMNS))
    )


def test_publish_balances_writes_across_tasks(spark, ledger_dir, tmp_path):
    published_df = storage.publish_feature_dataset(spark, ledger_dir, str(tmp_path))
    assert_balanced_write(tmp_path)
    assert_matches_sql(published_df, "publish_feature_dataset", ledger_dir)


def test_round_trip_verification_covers_all_write_tasks(spark, ledger_dir):
    with stages_run(spark) as stages:
        summary_df = storage.verify_roundtrip(spark, ledger_dir)
    (write_stage,) = [stage for stage in stages if stage.outputRecords() == ROW_COUNT]
    assert write_stage.numTasks() >= ROW_COUNT // ROWS_PER_TASK
    assert summary_df.collect() == [(ROW_COUNT, ROW_COUNT, "PASSED")]

"""Tests for batch job outputs, failure recovery and idempotency."""

from datetime import datetime

import duckdb
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    column,
    make_df,
    make_purchase,
    make_purchases,
    collect_records,
    make_transactions_df,
    write_table,
)
from tillwise import schemas
from tillwise.jobs import feature_dataset
from tillwise.jobs.backfill import MonthlyBackfill
from tillwise.jobs.intake import LedgerValidation, TillIngestion
from tillwise.jobs.ledger_history import LedgerHistory
from tillwise.jobs.ledger_table import PENDING_BUCKET, LedgerTable
from tillwise.jobs.monthly_revenue import MonthlyRevenue
from tillwise.jobs.publishing import read_report
from tillwise.jobs.segment_table import SegmentTable
from tillwise.operators.features import FEATURE_COLUMNS, transaction_features
from tillwise.plans import storage
from tillwise.sources.inputs import read_feed, read_ledger
from tillwise.sources.versioned import VerificationFailed, VersionedTable


def make_feed_df(spark, *changes):
    """Build a change feed DataFrame from (change_id, change_type, ledger row) tuples."""
    defaults = {"sent_at": datetime(2025, 2, 1)}
    rows = [
        defaults | {"change_id": change_id, "change_type": op} | row
        for change_id, op, row in changes
    ]
    return make_df(spark, rows, schemas.FEED_SCHEMA)


def test_full_run_writes_all_reports_and_overwrites_previous_output(
    spark, awkward_dir, tmp_path
):
    VersionedTable(spark, str(tmp_path / "region_health")).replace(spark.range(99))
    row_counts = dict(
        storage.full_analytics_run(spark, awkward_dir, str(tmp_path)).collect()
    )
    assert len(row_counts) == 25
    for name, count in row_counts.items():
        report_df = read_report(spark, str(tmp_path), name)
        assert_matches_sql(report_df, name, awkward_dir)
        assert report_df.count() == count


def test_feature_dataset_is_fully_overwritten_and_pruned_by_region(spark, tmp_path):
    path = str(tmp_path)
    previous_df = transaction_features(make_transactions_df(spark, region=["Gone"]))
    feature_dataset.write_partitioned(previous_df, path)
    features_df = transaction_features(
        make_transactions_df(spark, region=["North", "north", "", None])
    )
    region_counts_df = feature_dataset.store_and_verify(features_df, path)
    row_counts = {row.region: row.parquet_count for row in region_counts_df.collect()}
    assert row_counts == {"North": 1, "north": 1, None: 2}

    north_df = feature_dataset.read_partitioned(spark, path, "North")
    assert north_df.columns == list(FEATURE_COLUMNS)
    assert collect_records(north_df) == collect_records(features_df.filter("id = 1"))
    assert all("/region=North/" in file for file in north_df.inputFiles())


def test_publish_writes_plain_parquet_and_removes_stale_partitions(spark, tmp_path):
    feature_dataset.publish_features(
        transaction_features(make_transactions_df(spark, region=["Gone"])),
        str(tmp_path),
    )
    features_df = transaction_features(
        make_transactions_df(spark, region=["North", "A/B"])
    )
    path = feature_dataset.publish_features(features_df, str(tmp_path), expire=True)
    assert not list(tmp_path.rglob("region=Gone"))

    published_df = spark.read.parquet(path)
    assert sorted(published_df.columns) == sorted(FEATURE_COLUMNS)
    assert_same_rows(
        collect_records(published_df.select(*FEATURE_COLUMNS)),
        collect_records(features_df),
    )
    assert sorted(duckdb.sql(f"FROM '{path}/*/*.parquet'").columns) == sorted(
        FEATURE_COLUMNS
    )


def test_publish_keeps_previous_version_when_write_drops_rows(
    spark, tmp_path, monkeypatch
):
    features_df = transaction_features(
        make_transactions_df(spark, region=["North", "South"])
    )
    path = feature_dataset.publish_features(features_df, str(tmp_path))
    original_write = VersionedTable._write
    monkeypatch.setattr(
        VersionedTable, "_write", lambda table, df: original_write(table, df.limit(1))
    )
    with pytest.raises(VerificationFailed):
        feature_dataset.publish_features(features_df, str(tmp_path), expire=True)
    assert VersionedTable(spark, str(tmp_path)).plain_path() == path
    assert spark.read.parquet(path).count() == 2


def test_external_dataset_is_read_with_string_regions_and_partition_pruning(
    spark, tmp_path
):
    path = str(tmp_path / "foreign")
    output_dir = str(tmp_path / "output")
    features_df = transaction_features(
        make_transactions_df(spark, region=["7", "007", "", None])
    )
    features_df.write.partitionBy("region").parquet(path)
    listing_df = storage.list_feature_dataset(spark, path, output_dir)
    assert [(row.id, row.region) for row in listing_df.collect()] == [
        (3, None),
        (4, None),
        (2, "007"),
        (1, "7"),
    ]
    assert read_report(spark, output_dir, "dataset_summary").first().row_count == 4

    region_df = feature_dataset.read_partitioned(spark, path, "007")
    assert collect_records(region_df.select(*FEATURE_COLUMNS)) == collect_records(
        features_df.filter("id = 2")
    )
    assert all("/region=007/" in file for file in region_df.inputFiles())


def test_normalizes_names_to_most_frequent_spelling(spark, tmp_path):
    composed, decomposed = "Caf\u00e9", "Cafe\u0301"
    canonical_names = {
        **{"Straße": "STRASSE", " strasse ": "STRASSE", "STRASSE": "STRASSE"},
        **{composed: decomposed, decomposed: decomposed, " ": "", "": "", None: None},
        **{name: name for name in ("Cafe", "Ｃafe", "Ca fe", "Cafe\t")},
    }
    names = [*canonical_names, "STRASSE"]
    rows = make_purchases(
        customer=names, region=["north", *["North"] * len(canonical_names)]
    )
    input_dir = write_table(
        tmp_path, "retail_transactions", rows, schemas.LEDGER_SCHEMA
    )
    output_dir = str(tmp_path / "output")
    normalized_df = storage.unify_ledger_spellings(spark, input_dir, output_dir)
    assert collect_records(normalized_df.orderBy("id")) == [
        row
        | {
            "customer": canonical_names[name],
            "region": "North",
            "changed": canonical_names[name] != name,
        }
        for row, name in zip(rows, names)
    ]
    replacements_df = read_report(spark, output_dir, "replaced_spellings")
    assert ("region", "north", "North", 1) in replacements_df.collect()
    assert (
        storage.unify_ledger_spellings(spark, f"{output_dir}/unified")
        .filter("changed")
        .isEmpty()
    )


def test_verification_detects_rows_in_wrong_partition(spark):
    written_df, read_df = (
        make_transactions_df(spark, region=list(regions)) for regions in ("ab", "aa")
    )
    summary_df = feature_dataset.verify_roundtrip(
        feature_dataset.verify_partitions(written_df, read_df)
    )
    assert summary_df.first() == (2, 2, "FAILED")


def test_till_lines_are_accepted_or_quarantined(spark, tmp_path):
    # The malformed lines are synthetic test data.
    valid = [
        '"-1",,"A, ""B""", pad ,5" nails,-.5,"2147483647","",two\nlines',
        ",,,,,,,,",
        '3,r,"' + 'x""' * 50_000 + '",,,7.,007,,',
    ]
    valid.append("4,,,,," + "0" * 400 + "1.5,-2147483648,,")
    malformed = [
        None,
        "",
        "1,r,c,n,t,1.5,2,ts",
        "1,r,c,n,t,1,5,2,ts,cash",
        '1,r,"c,n,t,1.5,2,ts,cash',
    ]
    malformed += [
        f"1,r,c,n,t,{price},2,ts,cash"
        for price in ("$1", "NaN", "1d", ".", "-", "9" * 400)
    ]
    malformed += [
        f"1,r,c,n,t,1.5,{quantity},ts,cash" for quantity in ("1.5", "two", "2147483648")
    ]
    malformed += [
        "9223372036854775808,r,c,n,t,1.5,2,ts,cash",
        '"' * 100_001,
        "," * 100_000,
    ]
    lines = [
        {
            "line_id": line_no,
            "file_name": "till.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate([valid[1], *valid, *malformed], start=1)
    ]
    ingestion = TillIngestion(spark, str(tmp_path))
    ingestion.ingest(make_df(spark, lines, schemas.TILL_LINES_SCHEMA))

    assert column(ingestion.outcomes(), "status", "line_id")[:2] == ["header", "ok"]
    assert collect_records(ingestion.quarantined().orderBy("line_no")) == lines[5:]
    assert set(ingestion.accepted().collect()) == {
        (-1, None, 'A, "B"', " pad ", '5" nails', -0.5, 2**31 - 1, None, "two\nlines"),
        (None,) * 9,
        (3, "r", 'x"' * 50_000, None, None, 7.0, 7, None, None),
        (4, None, None, None, None, 1.5, -(2**31), None, None),
    }


def test_every_row_is_either_valid_or_quarantined(spark, tmp_path):
    rows = make_purchases(customer=[" ", "", "Ada"], quantity=[-1, 0, 1])
    rows[2]["timestamp"] = " "
    validation = LedgerValidation(spark, str(tmp_path))
    validation.validate(make_df(spark, rows))
    assert collect_records(validation.valid()) == rows[:1]
    assert column(validation.quarantined(), "failed_checks") == [
        ["missing_customer", "zero_quantity"],
        ["malformed_timestamp"],
    ]


def test_merge_writes_only_changed_rows_and_ignores_stale_changes(spark, tmp_path):
    ledger = LedgerTable(spark, str(tmp_path))
    ledger.create(make_df(spark, make_purchases(quantity=[1] * 100)))
    initial_paths = set(ledger.table.locations())
    feed_df = make_feed_df(
        spark, (7, "void", {"id": 99}), (8, "correct", make_purchase(100, quantity=5))
    )
    ledger.merge(feed_df)
    (delta_path,) = initial_paths ^ set(ledger.table.locations())
    assert spark.read.parquet(delta_path).count() == 2

    merged_version = ledger.table.latest()
    ledger.merge(feed_df.union(make_feed_df(spark, (6, "new", make_purchase(99)))))
    ledger.create(make_df(spark, []))
    assert ledger.table.latest() == merged_version
    assert column(ledger.read().filter("id > 97"), "quantity") == [1, 5]

    ledger.merge(make_feed_df(spark, (9, "correct", make_purchase(99, quantity=3))))
    assert column(ledger.read().filter("id > 97"), "last_change_id") == [None, 9, 8]


def test_outlier_id_does_not_skew_buckets(spark, tmp_path):
    ledger = LedgerTable(spark, str(tmp_path))
    ledger.create(
        make_df(spark, [*make_purchases(quantity=[1] * 1000), make_purchase(2**62)]),
        100,
    )
    bucket_sizes = column(
        ledger.table.read().groupBy("bucket").count(), "count", "bucket"
    )
    assert len(bucket_sizes) == 10 and max(bucket_sizes) <= 120


@pytest.mark.parametrize("fold_share", [0.1, 9])
def test_pending_deltas_are_combined_or_compacted_into_buckets(
    spark, awkward_dir, tmp_path, fold_share
):
    ledger = LedgerTable(spark, str(tmp_path), fold_share, max_deltas=2)
    ledger.create(read_ledger(spark, awkward_dir), rows_per_bucket=30)
    initial_boundary_count = len(ledger.table.note("borders"))
    for batch_index in range(4):
        ledger.merge(
            read_feed(spark, awkward_dir).filter(f"change_id % 4 = {batch_index}")
        )
    assert_matches_sql(ledger.read(), "merge_transaction_feed", awkward_dir)
    delta_paths = [
        path for path in ledger.table.locations() if path.endswith(f"={PENDING_BUCKET}")
    ]
    assert len(delta_paths) == len(ledger.table.note("deltas")) <= 2
    assert (len(ledger.table.note("borders")) > initial_boundary_count) == (
        fold_share < 1
    )


def test_history_inserts_late_arriving_change_in_order(spark, tmp_path):
    history = LedgerHistory(spark, str(tmp_path))
    history.create(make_df(spark, make_purchases(quantity=[1])))
    march = datetime(2025, 3, 9, 2, 30)
    april = datetime(2025, 4, 1)
    history.apply(make_feed_df(spark, (8, "void", {"id": 1, "sent_at": april})))
    late_df = make_feed_df(
        spark, *[(7, "correct", make_purchase(1, quantity=5, sent_at=march))] * 2
    )
    history.apply(late_df)
    applied_version = history.log.layers.latest()
    history.apply(late_df)
    assert history.log.layers.latest() == applied_version

    assert [
        tuple(row.values())[1:7]
        for row in collect_records(history.versions().orderBy("version"))
    ] == [
        (1, None, "loaded", None, march, False),
        (2, 7, "correct", march, april, False),
        (3, 8, "void", april, None, False),
    ]
    timestamps = (datetime(2025, 1, 1), march, april)
    assert [column(history.as_of(ts), "quantity") for ts in timestamps] == [
        [1],
        [5],
        [],
    ]


def test_correcting_extreme_price_restores_monthly_total(spark, tmp_path):
    job = MonthlyRevenue(spark, str(tmp_path))
    job.create(make_df(spark, make_purchases(unit_price=[98765.43, 1e300])))
    job.apply(make_feed_df(spark, (1, "correct", make_purchase(2, unit_price=1.0))))
    assert job.read().collect() == [("North", "2025-01", 98766.43, 2)]


def test_monthly_totals_rewrite_only_affected_partitions(spark, tmp_path):
    timestamps = [f"2025-0{month}-15 10:00:00" for month in (1, 2, 3, 3)]
    job = MonthlyRevenue(spark, str(tmp_path))
    job.create(
        make_df(
            spark,
            make_purchases(timestamp=timestamps, unit_price=[1.0, 2.0, 3.0, None]),
        )
    )
    january_files = job.totals.read(["2025-01"]).inputFiles()

    batch_df = make_feed_df(
        spark, (1, "void", {"id": 2}), (2, "correct", make_purchase(3, timestamp=None))
    )
    job.apply(batch_df)
    assert set(job.read().drop("region").collect()) == {
        ("2025-01", 1.0, 1),
        ("2025-03", None, 1),
        (None, 10.0, 1),
    }
    assert job.totals.read(["2025-01"]).inputFiles() == january_files

    applied_version = job.totals.latest()
    job.apply(batch_df)
    assert job.totals.latest() == applied_version


def test_monthly_totals_recover_from_failure_between_ledger_and_totals_commits(
    spark, awkward_dir, tmp_path
):
    feed_df = read_feed(spark, awkward_dir)
    is_newer = col("change_id") > 400
    interrupted_job = MonthlyRevenue(spark, str(tmp_path))
    interrupted_job.create(read_ledger(spark, awkward_dir))
    interrupted_job.ledger.merge(feed_df.filter(is_newer))

    resumed_job = MonthlyRevenue(spark, str(tmp_path))
    resumed_job.apply(feed_df.filter(~is_newer))
    assert_matches_sql(resumed_job.read(), "incremental_monthly_revenue", awkward_dir)


def test_segment_table_refresh_syncs_with_ledger_and_is_idempotent(spark, tmp_path):
    segment_table = SegmentTable(spark, str(tmp_path))
    segment_table.create(make_transactions_df(spark, customer=[None, "Gone"]))
    updated_df = make_transactions_df(spark, customer=[None, "New"])
    assert set(segment_table.refresh(updated_df).collect()) == {
        ("Gone", "Potential Loyalist", None),
        ("New", None, "Potential Loyalist"),
    }
    assert column(segment_table.table.read(), "customer", "customer") == [None, "New"]

    refreshed_version = segment_table.table.latest()
    assert segment_table.refresh(updated_df).isEmpty()
    assert segment_table.table.latest() == refreshed_version


def test_backfill_resumes_without_reprocessing_completed_months(
    spark, awkward_dir, tmp_path, monkeypatch
):
    ledger_df = read_ledger(spark, awkward_dir)
    interrupted_job = MonthlyBackfill(spark, str(tmp_path))
    completed_months = interrupted_job.run(ledger_df, max_months=3)
    completed_paths = interrupted_job.table.locations()

    original_write = interrupted_job.table._write
    monkeypatch.setattr(
        interrupted_job.table, "_write", lambda df: original_write(df.limit(5))
    )
    with pytest.raises(VerificationFailed):
        interrupted_job.run(ledger_df)

    resumed_job = MonthlyBackfill(spark, str(tmp_path))
    assert sorted(resumed_job.finished()) == completed_months
    assert not set(resumed_job.run(ledger_df)) & set(completed_months)
    assert set(completed_paths) < set(resumed_job.table.locations())
    assert resumed_job.run(ledger_df) == []
    assert_matches_sql(resumed_job.summary(), "resumable_monthly_backfill", awkward_dir)

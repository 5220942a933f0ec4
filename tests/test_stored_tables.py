"""Test atomic table writes and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tillwise.scratch import CHECKPOINT_DIR, materialize, materialized, scratch_root
from tillwise.sources import versioned
from tillwise.sources.layered import KeyedTable, LayeredTable
from tillwise.sources.versioned import VersionedTable


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT * FROM VALUES {values} AS t(part, value)"
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), partition_by="part")
    table.replace(rows("('a/b', 1), ('007', 2), (NULL, 3)"), step=1)
    return table


def collect_row_set(df):
    return set(df.collect())


def test_reopened_table_reads_rows_and_commit_metadata(spark, table):
    reopened = VersionedTable(spark, table.root)
    assert collect_row_set(reopened.read()) == {("a/b", 1), ("007", 2), (None, 3)}
    assert collect_row_set(reopened.read(["a/b", None, "absent"])) == {
        ("a/b", 1),
        (None, 3),
    }
    assert reopened.note("step") == 1


def test_replace_partitions_does_not_rewrite_other_partitions(table, rows):
    original_files = table.read(["007"]).inputFiles()
    table.replace_partitions(rows("('a/b', 9)"), ["a/b", None])
    assert collect_row_set(table.read()) == {("a/b", 9), ("007", 2)}
    assert table.read(["007"]).inputFiles() == original_files
    assert len(table.unused_folders()) == 2
    assert not set(table.unused_folders()) & set(table.locations())


def test_replace_partitions_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(rows("('007', 9)"), ["a/b"])
    assert table.latest().number == 1


def test_failed_write_preserves_previous_version(spark, table):
    failing_df = spark.range(4).selectExpr(
        "'x' AS part", "if(id = 3, raise_error(''), 1) AS value"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, step=2)
    assert (table.read().count(), table.note("step")) == (3, 1)


def test_table_can_be_overwritten_from_itself(table):
    table.replace(table.read().selectExpr("part", "value * 10 AS value"))
    assert {row.value for row in table.read().collect()} == {10, 20, 30}


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_concurrent_write_conflict_rejects_later_commit(spark, table, rows):
    def commit_concurrently(_):
        VersionedTable(spark, table.root, "part").replace(rows("('first', 1)"))

    with pytest.raises(RuntimeError, match="Another writer"):
        table.replace_partitions(
            rows("('second', 2)"), ["second"], check=commit_concurrently
        )
    assert collect_row_set(table.read()) == {("first", 1)}


def test_latest_commit_lookup_uses_few_existence_checks(spark, table):
    first_commit = Path(table._commit_file(1)).read_text()
    for version in range(2, 3001):
        Path(table._commit_file(version)).write_text(
            first_commit.replace(": 1,", f": {version},", 1)
        )
    reader = VersionedTable(spark, table.root)
    reader._exists = Mock(wraps=reader._exists)
    assert reader.latest().number == 3000 and reader._exists.call_count < 50


def test_expire_removes_only_unreferenced_directories_from_current_run(
    spark, table, rows, monkeypatch
):
    superseded_path = table.plain_path()
    with monkeypatch.context() as patch:
        patch.setattr(versioned, "_OWN_WRITE_PREFIX", "write-earlier-")
        table.replace(rows("('old', 1)"))
    previous_run_path = table.plain_path()
    unmanaged_file = Path(table.root, "data", "notes.txt")
    unmanaged_file.touch()
    table.replace(rows("('a', 1), ('b', 2)"))
    table.replace_partitions(rows("('a', 3)"), ["a"])

    assert VersionedTable(spark, table.root).expire() == [previous_run_path]
    assert table.unused_folders() == [previous_run_path]
    assert unmanaged_file.exists() and not Path(superseded_path).exists()
    assert collect_row_set(table.read()) == {("a", 3), ("b", 2)}
    with pytest.raises(ValueError, match="piecemeal"):
        table.plain_path()


def test_layered_table_uses_tiered_compaction(spark, tmp_path, rows):
    table = LayeredTable(spark, str(tmp_path), fan_in=2)
    for batch_id in range(6):
        assert not table.has_batch(batch_id)
        table.add(rows(f"('a', {batch_id})"), batch_id)
        assert table.has_batch(batch_id)
    assert (
        table.layers.note("tiers") == [2, 0, 0] and len(table.layers.locations()) == 3
    )
    assert sorted(row.value for row in table.read().collect()) == list(range(6))


def test_keyed_table_keeps_latest_row_per_key_after_compaction(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), ["part"], fan_in=2)
    batches = [
        "('a', 1), (NULL, 1), ('c', 1)",
        "('a', 2)",
        "('b', 3), (NULL, 3)",
        "('b', 4)",
    ]
    for batch_id, values in enumerate(batches):
        table.add(rows(values), batch_id)
    assert collect_row_set(table.read()) == {("a", 2), (None, 3), ("b", 4), ("c", 1)}
    assert collect_row_set(table.last_batch()) == {("b", 4)}


def test_temporary_table_is_deleted_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        table_dir = Path(urlparse(df.inputFiles()[0]).path).parent
        assert df.count() == 3
    assert table_dir.parent.exists() and not table_dir.exists()


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path) for file in files
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))

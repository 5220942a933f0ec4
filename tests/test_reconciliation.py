"""Test export reconciliation, including when there are too many transaction ids to broadcast."""

import pytest

from tests.support import make_df, make_purchase, stages_run
from tillwise import schemas, settings
from tillwise.operators.quality import reconcile_exports
from tillwise.scaling.joins import hash_joins, null_safe_join
from tillwise.sources.till_exports import parse_export_lines


def parse_exports(spark, **lines_by_file):
    """Prepend a header to each file's lines and parse them. Line ids repeat across files."""
    rows = [
        {
            "line_id": line_no,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": line,
        }
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(["header", *lines], start=1)
    ]
    return parse_export_lines(make_df(spark, rows, schemas.TILL_LINES_SCHEMA))


def make_csv_line(transaction_id, price="10.0", quantity="1"):
    return f"1,{transaction_id},,,,{price},{quantity},,"


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_matching_lines_are_shuffled_once(spark, configure):
    configure(settings.BROADCAST_MAX_ROWS.key, 0)
    csv_lines = [make_csv_line(f"T{id}") for id in range(50)]
    lines_df = parse_exports(spark, **{f"till{n}": csv_lines for n in range(40)})
    ledger_df = make_df(spark, [make_purchase(id) for id in range(100)])
    with stages_run(spark) as stages:
        file_summaries = reconcile_exports(lines_df, ledger_df).collect()
    assert [summary.matched for summary in file_summaries] == [50] * 40
    assert sum(stage.shuffleWriteRecords() >= 2000 for stage in stages) == 1


def test_hash_join_avoids_sort_and_scales_partitions_with_lookup_size(
    spark, configure, capsys
):
    configure(settings.GROUPING_ROWS_PER_TASK.key, 10)
    lookup_df = spark.range(200).toDF("key")
    original_partitions = settings.shuffle_partitions(spark)
    joined_df = null_safe_join(
        spark.range(1000).toDF("key"), lookup_df, ["key"], "semi"
    )
    with hash_joins(lookup_df):
        assert settings.shuffle_partitions(spark) == 20
        assert len(joined_df.collect()) == 200
    assert settings.shuffle_partitions(spark) == original_partitions
    joined_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert "ShuffledHashJoin" in final_plan and "Sort" not in final_plan


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_handles_nulls_duplicates_and_malformed_lines(spark, configure, broadcast_rows):
    configure(settings.BROADCAST_MAX_ROWS.key, broadcast_rows)
    ledger_rows = [
        *[make_purchase(1)] * 2,
        make_purchase(2, transaction_id="T1", unit_price=-0.0),
        make_purchase(3, unit_price=None, quantity=None),
        make_purchase(4, unit_price=float("nan")),
        make_purchase(5, transaction_id=None),
        make_purchase(6, transaction_id=""),
        make_purchase(7, transaction_id=None, unit_price=None, quantity=None),
    ]
    # The malformed lines are synthetic test data.
    lines_df = parse_exports(
        spark,
        altered=[
            make_csv_line("T1", ""),
            make_csv_line("T3", "0", "0"),
            make_csv_line("T4"),
            make_csv_line("T4"),
            make_csv_line("T1"),
        ],
        bare=[],
        damaged=["1,T1", None],
        intact=[
            make_csv_line("T1"),
            make_csv_line("T1"),
            make_csv_line("T1", "0"),
            make_csv_line("T3", "", ""),
        ],
        unknown=[make_csv_line(""), make_csv_line("", "", ""), make_csv_line("t1")],
    )
    assert sorted(
        reconcile_exports(lines_df, make_df(spark, ledger_rows)).collect()
    ) == [
        ("altered", 5, 0, 1, 4, 0, "FAILED"),
        ("bare", 0, 0, 0, 0, 0, "PASSED"),
        ("damaged", 2, 2, 0, 0, 0, "FAILED"),
        ("intact", 4, 0, 4, 0, 0, "PASSED"),
        ("unknown", 3, 0, 0, 0, 3, "FAILED"),
    ]

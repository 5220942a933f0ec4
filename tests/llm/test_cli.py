"""Tests for the corpus query CLI."""

from tests.llm.corpora import read_stored_rows, collect_sorted_tuples
from tillwise.jobs.publishing import read_report
from tillwise.llm.cli import QUERIES, main


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == [query.__name__ for query in QUERIES]


def test_run_writes_formatted_conversations(spark, typical_dir, tmp_path):
    query_name = "formatted_conversations"
    assert (
        main(["run", query_name, "--input", typical_dir, "--output", str(tmp_path)])
        == 0
    )
    turns = read_stored_rows(typical_dir, "conversations", "conv_id", "role")
    actual = collect_sorted_tuples(
        read_report(spark, str(tmp_path), query_name),
        "conv_id",
        "formatted",
        "loss_spans",
    )
    assert {conv_id for conv_id, _, _ in actual} == {conv_id for conv_id, _ in turns}
    assert sum(text.count("<|im_start|>") for _, text, _ in actual) == len(turns)
    assert sum(len(spans) for *_, spans in actual) == sum(
        role == "assistant" for _, role in turns
    )


def test_run_fails_on_missing_input(spark, tmp_path):
    assert main(["run", "url_verdicts", "--input", str(tmp_path)]) == 1

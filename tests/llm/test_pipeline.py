import shutil

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.corpora import (
    make_documents_df,
    read_stored_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tillwise.llm import queries
from tillwise.scratch import materialize


def test_each_stage_removes_its_injected_rows(spark, typical_dir):
    longest_text = max(read_stored_rows(typical_dir, "documents", "n_chars", "text"))[1]
    benchmark_text = read_stored_rows(typical_dir, "benchmark", "text")[0][0]
    injected_rows = {
        "language_id": [(9001, None), (9002, ""), (9003, "Это текст на другом языке")],
        "exact_dedup": [
            (9004, longest_text.replace(" ", "\t")),
            (9005, longest_text),
            (9005, longest_text),
            (None, longest_text),
        ],
        "near_dedup": [(9006, longest_text + " the")],
        "decontamination": [(9007, f"The and of. {benchmark_text}")],
    }
    clean_row = (9008, " ".join(reversed(longest_text.split())))
    extra_df = make_documents_df(
        spark, [clean_row, *(row for rows in injected_rows.values() for row in rows)]
    )
    docs_df = with_conflicting_columns(queries.read(spark, typical_dir, "documents"))
    docs_df = materialize(docs_df.unionByName(extra_df, allowMissingColumns=True))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, typical_dir))
        removed_ids = {
            id
            for (id,) in set(collect_sorted_tuples(docs_df, "doc_id"))
            - set(collect_sorted_tuples(filtered_df, "doc_id"))
        }
        assert {id for id in removed_ids if id is None or id > 9000} == {
            id for id, _ in injected_rows[name]
        }
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and len(removed_ids) < docs_df.count() / 8
        )
        docs_df = filtered_df
    pieces_df = corpus_pipeline.packing(spark, docs_df, typical_dir)
    assert collect_sorted_tuples(
        pieces_df.filter(col("start") == 0), "doc_id"
    ) == collect_sorted_tuples(docs_df, "doc_id")


def test_pipeline_handles_empty_corpus(spark, typical_dir, tmp_path):
    queries.read(spark, typical_dir, "documents").limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    shutil.copy(f"{typical_dir}/benchmark.parquet", tmp_path)
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces_df.count() == 0 and "sequence_id" in pieces_df.columns


def test_interrupted_run_resumes_and_new_input_reruns_all_stages(
    spark, typical_dir, tmp_path, monkeypatch
):
    data_dir = str(tmp_path)
    output_dir = f"{tmp_path}/out"
    calls = []
    make_documents_df(spark, [(1, "a"), (2, "a"), (3, "b")]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    shutil.copy(f"{typical_dir}/benchmark.parquet", data_dir)

    def deduplicate(spark, docs_df, data_dir):
        calls.append("dedup")
        return corpus_pipeline.exact_dedup(spark, docs_df, data_dir)

    def fail_on_first_call(spark, docs_df, data_dir):
        calls.append("last")
        if calls.count("last") == 1:
            raise InterruptedError
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("dedup", deduplicate), ("last", fail_on_first_call)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, output_dir)
    corpus_pipeline.main(["--input", data_dir, "--output", output_dir])
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, data_dir, output_dir), "doc_id"
    ) == [(1,), (3,)]
    assert calls == ["dedup", "last", "last"]

    make_documents_df(spark, [(0, "b")]).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, data_dir, output_dir), "doc_id"
    ) == [(0,), (1,)]
    assert calls[3:] == ["dedup", "last"]

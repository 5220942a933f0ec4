import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    read_stored_rows,
    collect_sorted_tuples,
)
from tillwise.llm import language_id, queries
from tillwise.llm.language_id import (
    drop_rejected,
    identify_languages,
    train_language_model,
)


@pytest.fixture(scope="module")
def model(spark, typical_dir):
    return train_language_model(
        queries.read(spark, typical_dir, "documents").filter("doc_id % 2 = 0")
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, typical_dir, tmp_path
):
    true_labels = dict(read_stored_rows(typical_dir, "documents", "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    masked_lang = when(col("doc_id").isin(held_out_ids), "hidden").otherwise(
        col("lang")
    )
    docs_df = queries.read(spark, typical_dir, "documents").withColumn(
        "lang", masked_lang
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = queries.predicted_languages(spark, str(tmp_path))
    rows = collect_sorted_tuples(
        predictions_df.filter("held_out"), "doc_id", "lang_pred", "score", "rejected"
    )
    assert predictions_df.count() == len(true_labels) and sorted(
        row[0] for row in rows
    ) == sorted(held_out_ids)
    assert all(
        lang in true_labels.values() and 0 <= score <= 1 for _, lang, score, _ in rows
    )
    assert np.mean([lang == true_labels[doc_id] for doc_id, lang, _, _ in rows]) > 0.97
    assert np.mean([rejected for *_, rejected in rows]) < 0.01


def test_single_word_scores_are_calibrated(model, typical_dir):
    rows = [
        row
        for row in read_stored_rows(typical_dir, "documents", "doc_id", "text", "lang")
        if row[0] % 2
    ]
    examples = [(word, lang) for _, text, lang in rows for word in text.split()[-8:]]
    probabilities, _ = model.predict(pa.array([word for word, _ in examples]))
    is_correct = np.array(model.languages)[probabilities.argmax(axis=1)] == [
        lang for _, lang in examples
    ]
    scores = probabilities.max(axis=1)
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert (
        is_correct[scores < 0.6].mean() < 0.75 and is_correct[scores > 0.9].mean() > 0.9
    )


def test_handles_edge_case_texts_and_unknown_scripts(spark, model, typical_dir):
    _, longest_text, lang = max(
        read_stored_rows(typical_dir, "documents", "n_chars", "text", "lang")
    )
    rows = [
        *edge_case_rows(),
        (20, "Это текст на другом языке"),
        (21, "123 … 456"),
        (22, longest_text * 30),
    ]
    docs_df = make_documents_df(spark, rows)
    actual = collect_sorted_tuples(identify_languages(docs_df, model), "*")
    predictions = {doc_id: tuple(rest) for doc_id, *rest in actual}
    assert len(actual) == len(rows)
    undetermined_ids = {
        doc_id
        for doc_id, prediction in predictions.items()
        if prediction == ("und", 0.0, True)
    }
    assert undetermined_ids == {1, 2, 3, 5, 21}
    assert predictions[20][0] in model.languages and predictions[20][2]
    assert predictions[22] == (lang, pytest.approx(1, abs=0.05), False)

    accepted_df = drop_rejected(docs_df, model)
    assert accepted_df.columns == docs_df.columns
    assert accepted_df.count() == sum(not rejected for *_, rejected in actual)


def test_training_sample_is_bounded_balanced_and_untruncated(
    spark, typical_dir, monkeypatch
):
    monkeypatch.setattr(
        language_id, "fit", lambda texts, labels: (texts.to_pylist(), labels)
    )
    docs_df = queries.read(spark, typical_dir, "documents")
    texts, labels = train_language_model(docs_df, max_examples=120)
    assert len(texts) <= 120 and all(15 <= labels.count(lang) <= 45 for lang in labels)
    assert set(texts) <= {
        text for (text,) in read_stored_rows(typical_dir, "documents", "text")
    }
    assert (texts, labels) == train_language_model(
        docs_df.repartition(5), max_examples=120
    )
    texts, _ = train_language_model(docs_df, max_bytes=50_000)
    assert 0 < len("".join(texts).encode()) <= 50_000


def test_trains_on_edge_case_rows_with_or_without_labels(odd_docs, no_docs):
    single_language_model = train_language_model(odd_docs.withColumn("lang", lit("xx")))
    assert single_language_model.languages == ["xx"]
    assert identify_languages(no_docs, single_language_model).collect() == []

    empty_model = train_language_model(odd_docs.withColumn("lang", lit(None)))
    predictions_df = identify_languages(odd_docs, empty_model)
    assert set(collect_sorted_tuples(predictions_df, "lang_pred", "score")) == {
        ("und", 0.0)
    }
    assert collect_sorted_tuples(predictions_df.filter("rejected"), "doc_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]

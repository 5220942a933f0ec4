import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    split_on_whitespace,
    read_stored_rows,
    collect_sorted_tuples,
)
from tests.support import collect_records
from tillwise.llm import lm_scoring, queries
from tillwise.llm.lattice import Lattice, PieceTrie, Vocabulary
from tillwise.llm.lm_scoring import score_documents

TOY_VOCABULARY = Vocabulary.of(
    {b" ": -2, b"a": -1, b"b": -1.5, b" a": -2, b"ab": -1, b"bab": -3, "é".encode(): -4}
)
COUNT_MODEL_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def enumerate_segmentations(word_bytes):
    if not word_bytes:
        yield []
    for piece_id, piece in enumerate(TOY_VOCABULARY.pieces):
        if piece and word_bytes.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word_bytes[len(piece) :])
            )


def path_weights(word, log_weights):
    return [
        (path, math.exp(log_weights[path].sum()))
        for path in enumerate_segmentations(b" " + word)
    ]


def marginal_likelihood(word, log_weights):
    return sum(weight for _, weight in path_weights(word, log_weights))


def laplace_smoothed_scores(docs, is_held_out):
    tokenized_docs = [
        (doc_id, [*split_on_whitespace(text), None]) for doc_id, text in docs
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        yield doc_id, is_held_out(doc_id), len(tokens), n_known, total, score


def assert_close(actual, expected):
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-9
    )


def test_forward_algorithm_sums_over_all_segmentations():
    words = [b"a", b"ababab", b"bab", "aéb".encode(), "東z".encode()]
    lattice = Lattice(
        pa.array(words), PieceTrie(TOY_VOCABULARY.pieces), TOY_VOCABULARY.log_weights
    )
    expected = [
        math.log(marginal_likelihood(word, TOY_VOCABULARY.log_weights))
        for word in words
    ]
    assert lattice.log_marginals() == pytest.approx(expected)


def test_scores_use_expected_counts_from_training_rows_only(spark):
    rows = [(1, "ab abab AB"), (2, "bab a"), (3, "bbb é zz"), (4, None)]
    expected_counts = 5 * np.exp(TOY_VOCABULARY.log_weights)
    expected_counts[0] += 2
    for word in split_on_whitespace("ab abab AB bab a"):
        for path, weight in path_weights(word, TOY_VOCABULARY.log_weights):
            np.add.at(
                expected_counts,
                path,
                weight / marginal_likelihood(word, TOY_VOCABULARY.log_weights),
            )
    adapted_probs = expected_counts / expected_counts.sum()
    expected = [
        (
            doc_id,
            math.log10(
                adapted_probs[0]
                * math.prod(
                    marginal_likelihood(w, np.log(adapted_probs))
                    for w in split_on_whitespace(text)
                )
            ),
        )
        for doc_id, text in rows
    ]
    scored_df = score_documents(
        make_documents_df(spark, rows),
        TOY_VOCABULARY,
        col("doc_id") > 2,
        prior_strength=5,
    )
    assert_close(collect_sorted_tuples(scored_df, "doc_id", "score"), expected)


def test_query_matches_laplace_baseline_and_improves_held_out_scores(
    spark, typical_dir, tokenizer_dir
):
    rows = read_stored_rows(typical_dir, "documents", "doc_id", "text")
    scored_df = queries.document_likelihoods(spark, typical_dir)
    expected = laplace_smoothed_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_close(
        collect_sorted_tuples(scored_df, *COUNT_MODEL_COLUMNS), sort_rows(expected)
    )

    vocabulary = Vocabulary.from_sentencepiece(
        f"{tokenizer_dir}/piece_bpe_32k.model", True
    )
    unadapted_df = score_documents(
        make_documents_df(spark, rows), vocabulary, adaptations=0
    )
    unadapted_scores = dict(collect_sorted_tuples(unadapted_df, "doc_id", "score"))
    is_improved = [
        row["score"] > unadapted_scores[row["doc_id"]]
        for row in collect_records(scored_df.filter("held_out"))
    ]
    assert len(is_improved) > 100 and np.mean(is_improved) > 0.95


@pytest.mark.parametrize("common_one_in", [500_000, 1])
def test_scores_edge_case_rows_with_broadcast_or_shuffle_join(
    odd_docs, monkeypatch, common_one_in
):
    monkeypatch.setattr(lm_scoring, "_COMMON_ONE_IN", common_one_in)
    scored_df = score_documents(odd_docs, TOY_VOCABULARY, col("doc_id").isin(4, 6))
    assert_close(
        collect_sorted_tuples(scored_df, *COUNT_MODEL_COLUMNS),
        sort_rows(
            laplace_smoothed_scores(edge_case_rows(), lambda doc_id: doc_id in (4, 6))
        ),
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_tuples(scored_df, "score")
    )


def test_handles_empty_training_set(spark, no_docs):
    assert score_documents(no_docs, TOY_VOCABULARY).count() == 0
    (row,) = collect_records(
        score_documents(
            make_documents_df(spark, [(1, "ab")]), TOY_VOCABULARY, lit(True)
        )
    )
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (2, 0, 0, 0)
    probability = marginal_likelihood(b"ab", TOY_VOCABULARY.log_weights) * math.exp(
        TOY_VOCABULARY.log_weights[0]
    )
    assert row["score"] == pytest.approx(math.log10(probability))

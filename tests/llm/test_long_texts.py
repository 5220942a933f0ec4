"""Long texts are processed in passages. Splitting must preserve results and bound memory use."""

import base64
import random
import re
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import test_decontamination, test_simhash
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    random_text,
    collect_sorted_tuples,
)
from tillwise.llm import decontamination, lattice, lm_scoring, simhash
from tillwise.llm.batches import iter_passages
from tillwise.llm.language_model import fit
from tillwise.llm.lattice import Lattice, PieceTrie, Vocabulary

EDGE_CASE_TEXTS = [
    "",
    "a",
    "  ",
    "é 東京\tb\n\nc",
    "",
    "x" * 50,
    "... " * 20 + "a b",
    random_text(1, 40),
    "",
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.from_sentencepiece(f"{tokenizer_dir}/piece_bpe_32k.model", True)


def measure_peak_bytes(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_passages_reconstruct_texts_without_splitting_words(size):
    parts_by_text = [[] for _ in EDGE_CASE_TEXTS]
    for rows, passage in iter_passages(
        pa.array(["before", *EDGE_CASE_TEXTS])[1:], size
    ):
        for parts, part in zip(parts_by_text[rows], passage.to_pylist(), strict=True):
            parts.append(part)
    assert all(parts_by_text) and list(map("".join, parts_by_text)) == EDGE_CASE_TEXTS
    assert [" ".join(parts).split() for parts in parts_by_text] == [
        text.split() for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("size", [1, 9])
def test_shingles_span_passage_boundaries(monkeypatch, size):
    monkeypatch.setattr(
        simhash, "_PASSAGE", re.compile(rb".{1,%d}\S*" % size, re.DOTALL)
    )
    actual = [
        simhash._compute_simhash(text.encode(), 3) % 2**64
        for text in [*EDGE_CASE_TEXTS, "a   b  "]
    ]
    assert actual == [
        test_simhash.reference_fingerprint(text)
        for text in [*EDGE_CASE_TEXTS, "a   b  "]
    ]


@pytest.mark.parametrize("size", [3, 70])
def test_contamination_is_detected_across_passage_boundaries(spark, monkeypatch, size):
    monkeypatch.setattr(decontamination, "PASSAGE_BYTES", size)
    items = [(1, random_text(1, 30)), (2, "a b")]
    texts = [
        f"{random_text(n, n)} ... {random_text(1, 8 + n)} a ... b" for n in range(20)
    ]
    docs = list(enumerate(EDGE_CASE_TEXTS + texts))
    result_df = decontamination.find_contamination(
        make_documents_df(spark, docs),
        test_decontamination.make_benchmark_df(spark, items),
    )
    expected = test_decontamination.brute_force_contamination(docs, items)
    assert collect_sorted_tuples(
        result_df, *test_decontamination.OUTPUT_COLUMNS
    ) == sort_rows(expected)
    assert dict(collect_sorted_tuples(result_df, "doc_id", "spans"))[len(docs) - 1] == [
        {"first_word": 19, "last_word": 19 + 27 + 1}
    ]


def test_likelihoods_are_unchanged_by_passage_splitting(spark, monkeypatch, vocabulary):
    def compute_scores():
        scored_df = lm_scoring.score_documents(
            make_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS))), vocabulary
        )
        return np.array(collect_sorted_tuples(scored_df, "*"), float)

    unsplit_scores = compute_scores()
    monkeypatch.setattr(lm_scoring, "BATCH_BYTES", 5)
    monkeypatch.setattr(lm_scoring, "_COMMON_ONE_IN", 40)
    assert compute_scores() == pytest.approx(unsplit_scores)


def test_chunked_long_word_matches_naive_forward_algorithm(monkeypatch, vocabulary):
    monkeypatch.setattr(lattice, "_SWEEP_BYTES", 100)
    word = (
        base64.b64encode(random.Random(0).randbytes(1500))
        + "東京".encode() * 50
        + b"=" * 300
    )
    prefixed_word = b" " + word
    weights = dict(zip(vocabulary.pieces, vocabulary.log_weights))
    forward = [0.0]
    max_piece_length = max(map(len, weights))
    for stop in range(1, len(prefixed_word) + 1):
        arcs = [
            forward[start] + weights.get(prefixed_word[start:stop], -np.inf)
            for start in range(max(stop - max_piece_length, 0), stop)
        ]
        forward.append(np.logaddexp.reduce(arcs))

    word_lattice = Lattice(
        pa.array([word]), PieceTrie(vocabulary.pieces), vocabulary.log_weights
    )
    assert word_lattice.log_marginals() == pytest.approx([forward[-1]])
    covered_bytes = word_lattice.expected_counts(np.array([2])) @ list(
        map(len, vocabulary.pieces)
    )
    assert covered_bytes == pytest.approx(2 * len(prefixed_word))


def test_repeated_character_run_uses_bounded_memory_per_character(
    monkeypatch, vocabulary
):
    trie = PieceTrie(vocabulary.pieces)

    def compute_expected_counts(length):
        words = pa.array(["word", "=" * length, "aaa"])
        return Lattice(words, trie, vocabulary.log_weights).expected_counts(
            np.array([1, 2, 3])
        )

    baseline_counts = compute_expected_counts(10_000)
    monkeypatch.setattr(lattice, "_SWEEP_BYTES", 250)
    assert np.allclose(compute_expected_counts(10_000), baseline_counts)
    short_peak, long_peak = (
        measure_peak_bytes(partial(compute_expected_counts, length))
        for length in (10_000, 70_000)
    )
    assert long_peak - short_peak < 50 * 60_000


def test_multi_passage_text_is_assigned_its_majority_language():
    model = fit(pa.array(["aaa aab aba", "zzz zzy zyz"]), ["a", "z"], buckets=2**10)
    mixed_text = "aaa " * 300_000 + "zzz " * 900_000 + "aaa " * 300_000
    probabilities, familiarity = model.predict(
        pa.array(["aab", mixed_text, "aaa zzz zzz zzz aaa"])
    )
    assert probabilities.argmax(axis=1).tolist() == [0, 1, 1]
    assert probabilities[1] == pytest.approx(probabilities[2], abs=0.01)
    assert familiarity.tolist() == [1, 1, 1]


def test_peak_memory_does_not_grow_with_text_length():
    model = fit(pa.array([], pa.string()), [], buckets=2**10)
    model.output = np.ones((model.embeddings.shape[1], 2))

    def run_winnowing(texts):
        for _, winnower in decontamination._iter_overlapping_passages(
            texts, window=10, gram=5
        ):
            winnower.select(10)

    short_texts, long_texts = (
        pa.array(["some rather ordinary words " * n]) for n in (100_000, 400_000)
    )
    for func in (model.predict, run_winnowing):
        assert measure_peak_bytes(lambda: func(long_texts)) < 1.2 * measure_peak_bytes(
            lambda: func(short_texts)
        )
    text = short_texts[0].as_py().encode()
    assert measure_peak_bytes(lambda: simhash._compute_simhash(text, 3)) < 2 * len(text)

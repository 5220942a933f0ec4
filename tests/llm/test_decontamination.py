import random

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    split_alphanumeric_words,
    make_documents_df,
    sort_rows,
    edge_case_rows,
    random_text,
    table,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows, query_duckdb, collect_records
from tillwise.llm import decontamination, plain_sql, queries
from tillwise.llm.decontamination import drop_contaminated, find_contamination

OUTPUT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def brute_force_contamination(docs, items, window=10):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_alphanumeric_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in docs:
        words = split_alphanumeric_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(item_ids - {None})
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids)
        ), bool(hit_positions)


def test_query_matches_reference_sql(spark, typical_dir):
    rows = collect_records(queries.benchmark_contamination(spark, typical_dir))
    assert_same_rows(rows, query_duckdb(plain_sql.BENCHMARK_CONTAMINATION, typical_dir))
    assert 0 < sum(row["contaminated"] for row in rows) < len(rows) / 2


def test_flags_ten_word_overlap_at_any_offset_but_not_nine(spark):
    words = random_text(1, 60).split()
    docs = [
        (
            100 * length + start,
            " ".join(["lead"] * start + words[start : start + length] + ["tail"]),
        )
        for length in (9, 10)
        for start in range(51)
    ]
    result_df = find_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, [(7, " ".join(words))])
    )
    assert collect_sorted_tuples(
        result_df.filter("contaminated"), "doc_id", "spans"
    ) == sort_rows(
        (1000 + start, [{"first_word": start, "last_word": start + 9}])
        for start in range(51)
    )


@pytest.mark.parametrize(
    ("window", "gram", "sieve_bits"), [(10, 5, 2**28), (7, 2, 64), (6, 6, 64)]
)
def test_repetitive_texts_match_brute_force(
    spark, monkeypatch, window, gram, sieve_bits
):
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_BITS", sieve_bits)
    rng = random.Random(window)
    docs = [(n, " ".join(rng.choices("abA", k=rng.randrange(80)))) for n in range(150)]
    items = [
        (n, ",".join(rng.choices("ab", k=rng.randrange(7, 16)))) for n in range(12)
    ]
    docs = [*docs, (999, "a " * 500)]
    items = [*items, (99, "a " * 50)]
    result_df = find_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items), window, gram
    )
    assert collect_sorted_tuples(result_df, *OUTPUT_COLUMNS) == sort_rows(
        brute_force_contamination(docs, items, window)
    )


def test_edge_case_documents_and_items_match_brute_force(spark, odd_docs):
    long_text_suffix = " ".join(random_text(7, 60_000).split()[-12:])
    items = [
        (1, None),
        (2, "..."),
        (3, "ONE"),
        (3, "ONE"),
        (10, "same row"),
        (9, "row, twice"),
    ]
    items += [
        (None, "without an id"),
        (4, long_text_suffix),
        (5, "école"),
        (6, "東京 😀"),
    ]
    result_df = find_contamination(odd_docs, make_benchmark_df(spark, items))
    assert collect_sorted_tuples(result_df, *OUTPUT_COLUMNS) == sort_rows(
        brute_force_contamination(edge_case_rows(), items)
    )

    clean_df = drop_contaminated(odd_docs, make_benchmark_df(spark, items))
    expected = [
        row
        for row, (*_, contaminated) in zip(
            edge_case_rows(), brute_force_contamination(edge_case_rows(), items)
        )
        if not contaminated
    ]
    assert clean_df.columns == odd_docs.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(expected)


def test_drop_contaminated_avoids_join_fanout_on_shared_passages(spark, monkeypatch):
    hit_counts = []
    original_hits_per_row = decontamination._hits_per_row

    def spy_hits_per_row(hits_df):
        hit_counts.append(hits_df.count())
        return original_hits_per_row(hits_df)

    monkeypatch.setattr(decontamination, "_hits_per_row", spy_hits_per_row)
    docs_df = make_documents_df(
        spark, [(n, f"lead {random_text(n % 2, 10)} tail") for n in range(40)]
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(n, random_text(1, 10)) for n in range(300)])
    )
    assert collect_sorted_tuples(clean_df, "doc_id") == sort_rows(
        (n,) for n in range(0, 40, 2)
    )
    assert hit_counts == [20]


def test_empty_tables(spark, odd_docs, no_docs):
    assert (
        find_contamination(no_docs, make_benchmark_df(spark, [(1, "one")])).count() == 0
    )
    assert drop_contaminated(odd_docs, make_benchmark_df(spark, [])).count() == len(
        edge_case_rows()
    )

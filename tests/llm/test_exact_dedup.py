import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    random_text,
    find_python_plan_nodes,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows, query_duckdb, collect_records
from tillwise.llm import exact_dedup, plain_sql, queries
from tillwise.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def brute_force_duplicates(docs):
    ids_by_content = defaultdict(list)
    for doc_id, text in docs:
        ids_by_content[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for content, ids in ids_by_content.items():
        ids.sort(key=lambda id: (id is None, id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                content.encode()
            ).hexdigest()


def skewed_rows():
    return [
        *edge_case_rows(),
        *[(100 + n, "one hot text" if n % 2 else "one\thot  text") for n in range(600)],
        *[(1000 + n, f"{'a long common header ' * 9}{n // 2}") for n in range(600)],
        (None, "one hot text"),
        (20, " one hot text"),
        (21, "One hot text"),
        (22, random_text(7, 60_000) + "!"),
    ]


def test_query_matches_reference_sql(spark, typical_dir):
    rows = collect_records(queries.exact_duplicate_groups(spark, typical_dir))
    assert_same_rows(rows, query_duckdb(plain_sql.EXACT_DUPLICATE_GROUPS, typical_dir))
    assert not all(row["kept"] for row in rows)


def test_dedup_plan_has_no_python_nodes(spark, typical_dir):
    assert not find_python_plan_nodes(
        drop_exact_duplicates(queries.read(spark, typical_dir, "documents"))
    )


@pytest.mark.parametrize("ranges", [1, 2, 40])
def test_duplicate_groups_are_independent_of_partition_count(spark, ranges):
    docs_df = make_documents_df(spark, skewed_rows())
    expected = sort_rows(brute_force_duplicates(skewed_rows()))
    assert (
        collect_sorted_tuples(find_exact_duplicates(docs_df, ranges), "*") == expected
    )
    deduped_df = drop_exact_duplicates(docs_df, ranges)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        (row[0],) for row in expected if row[3]
    )
    assert set(collect_sorted_tuples(deduped_df, "doc_id", "text")) <= set(
        skewed_rows()
    )


def test_hot_key_and_common_prefix_do_not_skew_partitions(spark):
    runs_df = exact_dedup._sort_into_runs(
        make_documents_df(spark, skewed_rows()), ranges=12
    )
    row_counts = [
        count
        for (count,) in collect_sorted_tuples(
            runs_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert len(row_counts) == 12 and max(row_counts) < 2 * len(skewed_rows()) / 12


def bytes_per_task(runs_df):
    sizes_df = runs_df.groupBy(spark_partition_id()).agg(
        F.sum(length("content")).alias("bytes")
    )
    return [size for (size,) in collect_sorted_tuples(sizes_df, "bytes")]


def test_duplicates_of_long_text_do_not_skew_partitions(spark):
    long_text = random_text(0, 10_000)
    rows = [(n, random_text(n, 20) if n % 50 else long_text) for n in range(3000)]
    sizes = bytes_per_task(
        exact_dedup._sort_into_runs(make_documents_df(spark, rows), ranges=8)
    )
    assert max(sizes) < 2 * sum(sizes) / 8 + len(long_text)


def test_partition_count_scales_with_corpus_size_even_with_null_ids(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_RANGE_BYTES", 50_000)
    docs_df = make_documents_df(
        spark, [(None, random_text(n, 200)) for n in range(1000)]
    )
    sizes = bytes_per_task(exact_dedup._sort_into_runs(docs_df, ranges=None))
    assert len(sizes) > 20 and max(sizes) < 1.5 * 50_000


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_exact_duplicates(no_docs).count()
        == drop_exact_duplicates(no_docs).count()
        == 0
    )

import pytest
from pyspark.sql.functions import size

from tests.llm.corpora import (
    split_alphanumeric_words,
    make_documents_df,
    sort_rows,
    edge_case_rows,
    random_text,
    find_python_plan_nodes,
    read_stored_rows,
    collect_sorted_tuples,
)
from tests.support import collect_records
from tillwise.llm import licenses, queries
from tillwise.llm.license_templates import LicenseTemplate
from tillwise.llm.licenses import scan_licenses

PHRASE_LABELS = {
    b"under the mit license": "mit",
    b"apache license version 2": "apache-2",
    b"cc by nc": "cc-by-nc",
}
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def brute_force_license_matches(docs):
    for doc_id, text in docs:
        words = split_alphanumeric_words(text)
        matches = [
            (start, label)
            for phrase, label in PHRASE_LABELS.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        first_start = min(starts, default=None)
        last_start = max(starts, default=None)
        yield doc_id, len(words), len(matches), first_start, last_start, ",".join(
            sorted(labels)
        )


def test_query_matches_brute_force_and_has_no_python_nodes(spark, typical_dir):
    result_df = queries.license_labels(spark, typical_dir)
    assert not find_python_plan_nodes(result_df)
    expected = brute_force_license_matches(
        read_stored_rows(typical_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_tuples(result_df, *BASE_COLUMNS) == sort_rows(expected)
    label_sets = [
        [set(value.split(",")) - {""} for value in row]
        for row in collect_sorted_tuples(result_df, "base_labels", "labels")
    ]
    assert all(base_labels <= all_labels for base_labels, all_labels in label_sets)
    assert any("gpl-3" in all_labels for _, all_labels in label_sets)


def test_edge_case_rows_and_adjacent_phrases_match_brute_force(spark, tmp_path):
    rows = [
        *edge_case_rows(),
        (20, "CC BY-NC cc by nc, cc by cc by nc"),
        (21, random_text(1, 50_000) + " under the\nMIT License"),
        (
            22,
            "under the MİT license; under the mit licenses; apache license version 20",
        ),
        (23, "under the mit and the mit license"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_tuples(
        queries.license_labels(spark, str(tmp_path)), *BASE_COLUMNS
    ) == sort_rows(brute_force_license_matches(rows))


@pytest.mark.parametrize("partitions", [1, 3])
def test_returns_one_result_per_duplicate_row(spark, partitions):
    rows = [(1, "under the MIT license, CC BY-NC")] * 40 + [
        (None, "no licence at all")
    ] * 7
    result_df = scan_licenses(
        make_documents_df(spark, [*rows, (2, None), (2, "")]).coalesce(partitions)
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "labels", size("matches")
    ) == sort_rows(
        [(1, ["cc-by-nc", "mit"], 2)] * 40 + [(None, [], 0)] * 7 + [(2, [], 0)] * 2
    )


@pytest.mark.parametrize("broadcast_limit", [2**20, 0])
def test_merges_nearby_alignment_diagonals_into_one_verified_span(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(licenses, "_MAX_BROADCAST_CHARS", broadcast_limit)
    words = [f"n{number}" for number in range(20)]
    cases = {
        "whole": ["lead", *words],
        "two words added": [*words[:10], "x", "y", *words[10:]],
        "one word missing": [*words[:9], *words[10:]],
        "twice": words + words,
        "half": words[:10],
        "halves far apart": [*words[:10], *["x"] * 30, *words[10:]],
    }
    docs_df = make_documents_df(
        spark, [(n, " ".join(doc_words)) for n, doc_words in enumerate(cases.values())]
    )
    result_df = scan_licenses(
        docs_df, [LicenseTemplate("notice", " ".join(words), exact=False)]
    )
    spans = [
        [
            (match["first_word"], match["last_word"], match["score"])
            for match in row["matches"]
        ]
        for row in collect_records(result_df.orderBy("doc_id"))
    ]
    assert dict(zip(cases, spans)) == {
        "whole": [(1, 20, 1.0)],
        "two words added": [(0, 21, 20 / 22)],
        "one word missing": [(0, 18, 19 / 20)],
        "twice": [(0, 19, 1.0), (20, 39, 1.0)],
        "half": [],
        "halves far apart": [],
    }


def test_distinguishes_license_versions(spark):
    docs_df = make_documents_df(
        spark, [(1, "See the GNU General Public License, version 2.")]
    )
    assert collect_sorted_tuples(scan_licenses(docs_df), "labels", "score") == [
        (["gpl-2"], 1.0)
    ]


def test_handles_empty_inputs_and_rejects_short_template(odd_docs, no_docs):
    assert scan_licenses(no_docs).count() == 0
    assert set(collect_sorted_tuples(scan_licenses(odd_docs, []), "score")) == {(0.0,)}
    with pytest.raises(Exception, match="under 3 words"):
        scan_licenses(odd_docs, [LicenseTemplate("short", "two words")]).collect()

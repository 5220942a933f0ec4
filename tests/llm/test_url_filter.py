import re

import pyarrow as pa

from tests.llm.corpora import sort_rows, read_stored_rows, table, collect_sorted_tuples
from tillwise.llm import queries
from tillwise.llm.url_filter import UrlVocabulary, classify_urls

RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def make_pages_df(spark, urls):
    return table(spark, list(enumerate(urls)), page_id=pa.int64(), url=pa.string())


def collect_by_url(classified_df, urls, *columns):
    return {
        list(urls)[id]: tuple(values)
        for id, *values in collect_sorted_tuples(classified_df, "page_id", *columns)
    }


def test_query_applies_longest_matching_rule(spark, typical_dir):
    expected = []
    for page_id, url in read_stored_rows(typical_dir, "pages", "page_id", "url"):
        host, slash, path = re.split("[?#]", url.partition("://")[2])[0].partition("/")
        suffixes = [
            ".".join(host.split(".")[n:]) + slash + path
            for n in range(host.count(".") + 1)
        ]
        matching_rules = [
            rule
            for rule in RULES
            if any(suffix.startswith(rule) for suffix in suffixes)
        ]
        expected.append(
            (page_id, host, slash + path, max(matching_rules, key=len, default=None))
        )
    classified_df = queries.url_verdicts(spark, typical_dir)
    assert collect_sorted_tuples(
        classified_df, "page_id", "host", "path", "rule"
    ) == sort_rows(expected)
    assert set(collect_sorted_tuples(classified_df, "rule", "verdict")) == {
        *RULES.items(),
        (None, "allow"),
        (None, "block"),
    }


def test_rules_handle_edge_case_urls(spark):
    # All URLs are synthetic test data.
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/casino": ("", "", None, "block"),
        "HTTP://WWW.Example.NET/en/casino?a=/b": (
            "www.example.net",
            "/en/casino",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://a.org/fr/": ("example.net", "", None, "allow"),
        "://net/#x": ("net", "/", "net/", "block"),
        "http://É.internet/a\nb": ("É.internet", "/a\nb", None, "allow"),
    }
    classified_df = classify_urls(make_pages_df(spark, cases), queries.URL_RULES)
    assert (
        collect_by_url(classified_df, cases, "host", "path", "rule", "verdict") == cases
    )


def test_terms_match_on_word_boundaries_and_soft_terms_block_only_in_combination(spark):
    # All URLs are synthetic test data.
    cases = {
        "http://CASINO24.example/": (1, 0, "block"),
        "http://a.example/%63asino": (1, 0, "block"),
        "http://sussex.example/alphabets/freedom/uploads": (0, 0, "allow"),
        "http://a.example/pills/pills/pills": (0, 3, "allow"),
        "http://cheap-pills.example/": (0, 2, "block"),
        "http://a.example/free-download": (0, 2, "allow"),
        "http://a.example/free-bonus-win": (0, 3, "block"),
        "http://a.example/" + "a/" * 100_000 + "xxx": (1, 0, "block"),
    }
    classified_df = classify_urls(make_pages_df(spark, cases))
    assert (
        collect_by_url(classified_df, cases, "strict_hits", "soft_hits", "verdict")
        == cases
    )


def test_handles_duplicate_rows_empty_input_and_empty_vocabulary(spark):
    duplicates_df = table(
        spark,
        [(None, "http://casino.example/")] * 2,
        page_id=pa.int64(),
        url=pa.string(),
    )
    assert (
        collect_sorted_tuples(classify_urls(duplicates_df), "page_id", "verdict")
        == [(None, "block")] * 2
    )
    without_terms_df = classify_urls(duplicates_df, vocabulary=UrlVocabulary((), {}))
    assert collect_sorted_tuples(without_terms_df, "verdict") == [("allow",)] * 2
    assert classify_urls(make_pages_df(spark, [])).collect() == []

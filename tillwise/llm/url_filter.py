"""Filter pages by URL keywords, with explicit allow and block rules taking precedence."""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    pandas_udf,
    regexp_extract,
    struct,
    when,
)

from tillwise.llm.documents import ascii_lower, text_or_empty

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LETTERS = frozenset(string.ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms that block a URL: any strict term, or distinct soft terms totalling >= ``limit``."""

    strict: Sequence[str]
    soft: Mapping[str, float]
    limit: float = 3.0


# Keywords for adult, gambling, pharmacy spam, piracy and advertising sites. No soft term blocks on
# its own: it takes a suspicious term (weight 2) plus any other, or three common terms (weight 1).
DEFAULT_VOCABULARY = UrlVocabulary(
    strict=(
        "porn",
        "porno",
        "xxx",
        "hentai",
        "casino",
        "casinos",
        "viagra",
        "cialis",
        "warez",
        "keygen",
    ),
    soft={
        **dict.fromkeys(
            (
                "adult",
                "sex",
                "nude",
                "escort",
                "bet",
                "bets",
                "betting",
                "poker",
                "slots",
                "jackpot",
                "pills",
                "payday",
                "replica",
                "torrent",
                "crack",
                "ads",
                "spam",
            ),
            2.0,
        ),
        **dict.fromkeys(
            (
                "x",
                "hot",
                "cam",
                "dating",
                "free",
                "win",
                "bonus",
                "cheap",
                "buy",
                "discount",
                "pharmacy",
                "loans",
                "download",
                "track",
                "click",
                "farm",
            ),
            1.0,
        ),
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Allow or block each ``page_id`` by its ``url``, in one pass without a shuffle.

    The longest matching rule applies, with ties going to the first listed. If no rule matches, the
    verdict depends on the vocabulary terms that an Aho-Corasick automaton finds in the full
    percent-decoded, lowercased URL. A term matches only if it is not adjacent to a letter a-z, so
    "sussex" does not match "sex".

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``strict_hits``, ``soft_hits``,
    the ``soft_weight`` of the distinct soft terms and all matched ``terms``, comma-separated. The
    host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``.

    A URL without ``://`` has an empty host and path and is classified by its terms. Null and empty
    URLs are allowed. Each input row produces one output row, including duplicates and rows with a
    null id. URLs are never truncated.
    """
    url = text_or_empty("url")
    matches = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        _find_terms(url, vocabulary).alias("found"),
    ).withColumn("rule", _longest_matching_rule(rules))
    is_flagged = (col("found.strict_hits") > 0) | (
        col("found.soft_weight") >= vocabulary.limit
    )
    return matches.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", when(is_flagged, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "found.*",
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def matches_url(rule: Column) -> Column:
        in_domain = concat(lit("."), "host").endswith(rule["domain"])
        return in_domain & col("path").startswith(rule["path"])

    sorted_rules = array(
        *[
            struct(
                *map(lit, (rule.name, rule.verdict, f".{rule.host.lower()}", rule.path))
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        ]
    ).cast("array<struct<name string, verdict string, domain string, path string>>")
    return get(F.filter(sorted_rules, matches_url), 0)


def _find_terms(url: Column, vocabulary: UrlVocabulary) -> Column:
    strict_terms = {term.lower() for term in vocabulary.strict}
    soft_weights = {term.lower(): weight for term, weight in vocabulary.soft.items()}

    def score_hits(hits: list[str]) -> tuple[int, int, float, str]:
        distinct_terms = sorted(set(hits))
        strict_hits = sum(term in strict_terms for term in hits)
        weight = sum(soft_weights.get(term, 0.0) for term in distinct_terms)
        return (
            strict_hits,
            len(hits) - strict_hits,
            float(weight),
            ",".join(distinct_terms),
        )

    @pandas_udf("strict_hits long, soft_hits long, soft_weight double, terms string")
    def match_terms(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term in strict_terms | soft_weights.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            yield pd.DataFrame(
                [
                    score_hits(
                        _find_whole_word_matches(automaton, unquote(url).lower())
                    )
                    for url in urls
                ],
                columns=["strict_hits", "soft_hits", "soft_weight", "terms"],
            )

    return match_terms(url)


def _find_whole_word_matches(automaton: ahocorasick.Automaton, url: str) -> list[str]:
    padded = f" {url} "
    return [
        term
        for end_index, term in (automaton.iter(url) if len(automaton) else ())
        if padded[end_index + 1 - len(term)] not in _LETTERS
        and padded[end_index + 2] not in _LETTERS
    ]

"""Licence text detection by diagonal voting, using only built-in Spark functions.

Each word k-gram in a document is joined on its hash to the matching template positions. A match
votes for the *diagonal* ``document position - template position``, so a verbatim copy puts all its
votes on one diagonal. An inserted or deleted word shifts later votes to an adjacent diagonal, so
nearby diagonals are merged before the span is verified.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    format_string,
    greatest,
    inline,
    lag,
    lit,
    posexplode_outer,
    raise_error,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillwise.llm.documents import ascii_lower, select_hashed_texts
from tillwise.llm.license_templates import TEMPLATES, LicenseTemplate

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MAX_BROADCAST_CHARS = 2**20
_TEXT_COLUMNS = ("partition", "doc_id", "text_hash", "n_words")
_DOCUMENT_COLUMNS = (*_TEXT_COLUMNS, "copies")
_TEMPLATE_COLUMNS = ("template", "label", "exact", "template_words")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram: int = 3,
    max_drift: int = 4,
    min_score: float = 0.8,
) -> DataFrame:
    """Find all spans in each document that match a licence template.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Each template
    must have at least ``gram`` words. Diagonals at most ``max_drift`` apart are merged. A span's
    score is the number of matched template words divided by the length of the template or the
    span, whichever is longer. Exact templates require a score of 1, others at least ``min_score``.

    Returns ``doc_id``, ``n_words``, sorted ``labels``, the highest ``score`` (0 if nothing matches)
    and ``matches``. Each match has zero-based ``first_word`` and ``last_word``, the ``template``
    index, ``label`` and ``score``. Overlapping matches are all included.

    Null or empty texts have no words and no matches. Each input row produces one output row,
    including duplicates and rows with a null id. Texts are never truncated.
    """
    template_index = _build_template_index(docs.sparkSession, templates, gram)
    # Aggregate duplicate rows only within their input partition to avoid skew.
    rows = select_hashed_texts(docs).withColumn("partition", spark_partition_id())
    spans = _score_bands(
        _merge_diagonals(
            _match_diagonals(_explode_kgrams(rows, gram), template_index), max_drift
        ),
        gram,
    )
    meets_threshold = col("score") >= when(col("exact"), 1.0).otherwise(min_score)
    match = struct("first_word", "last_word", "template", "label", "score")
    return (
        spans.groupBy(*_DOCUMENT_COLUMNS)
        .agg(sort_array(collect_list(when(meets_threshold, match))).alias("matches"))
        .withColumn("copy", explode(array_repeat(lit(True), "copies")))
        .select(
            "doc_id",
            "n_words",
            sort_array(array_distinct("matches.label")).alias("labels"),
            coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
            "matches",
        )
    )


def _explode_kgrams(rows: DataFrame, gram: int) -> DataFrame:
    """Explode ``text`` into one row per k-gram, or one row with a null position if it has none."""
    words = regexp_extract_all(ascii_lower(col("text")), lit(_WORD_PATTERN), 0)
    n_kgrams = greatest(size("words") - gram + 1, lit(0))
    shifted_words = [
        F.slice("words", offset + 1, n_kgrams).alias(f"word_{offset}")
        for offset in range(gram)
    ]
    return (
        rows.withColumn("words", words)
        .withColumn("n_words", size("words").cast("long"))
        .select(
            "*", posexplode_outer(arrays_zip(*shifted_words)).alias("position", "gram")
        )
        .withColumn("gram_hash", xxhash64("gram"))
        .drop("text", "words")
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram: int
) -> DataFrame:
    template_array = array(
        *[
            struct(*map(lit, (i, t.label, t.exact, t.text)))
            for i, t in enumerate(templates)
        ]
    ).cast("array<struct<template int, label string, exact boolean, text string>>")
    too_short_error = raise_error(
        format_string(f"A %s template has under {gram} words", "label")
    )
    template_index = _explode_kgrams(
        spark.range(1, numPartitions=1).select(inline(template_array)), gram
    ).select(
        "template",
        "label",
        "exact",
        col("n_words").alias("template_words"),
        coalesce("position", too_short_error).alias("template_position"),
        col("gram").alias("template_gram"),
        "gram_hash",
    )
    can_broadcast = (
        sum(len(template.text) for template in templates) <= _MAX_BROADCAST_CHARS
    )
    return broadcast(template_index) if can_broadcast else template_index.hint("merge")


def _match_diagonals(kgrams: DataFrame, template_index: DataFrame) -> DataFrame:
    """Collect the matching template positions for each document and diagonal.

    The words are compared as well as their hashes to rule out collisions. Each document's first
    row is always retained, so documents without votes do not need a second scan. Duplicate rows
    cast identical votes, so ``copies`` is the ratio of total to distinct votes.
    """
    is_match = col("gram") == col("template_gram")
    votes = collect_set("vote")
    n_copies = coalesce(try_divide(count("vote"), size(votes)), count("*")).cast("int")
    return (
        kgrams.join(template_index, "gram_hash", "left")
        .filter(is_match | (coalesce("position", lit(0)) == 0))
        .select(
            *_TEXT_COLUMNS,
            *_TEMPLATE_COLUMNS,
            (col("position") - col("template_position")).cast("long").alias("diagonal"),
            when(is_match, col("template_position")).alias("vote"),
        )
        .groupBy(*_TEXT_COLUMNS, *_TEMPLATE_COLUMNS, "diagonal")
        .agg(votes.alias("votes"), n_copies.alias("copies"))
    )


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into bands. Diagonals of exact templates are never merged."""
    window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("template", "diagonal")
    is_same_band = (
        ~col("exact")
        & (lag("template").over(window) == col("template"))
        & (col("diagonal") - lag("diagonal").over(window) <= max_drift)
    )
    return (
        diagonals.withColumn("opens", when(is_same_band, 0).otherwise(1))
        .withColumn("band", F.sum("opens").over(window))
        .groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "band")
        .agg(
            flatten(collect_list("votes")).alias("votes"),
            F.min(col("diagonal") + array_min("votes")).alias("first_word"),
            F.max(col("diagonal") + array_max("votes")).alias("last_gram"),
        )
    )


def _score_bands(bands: DataFrame, gram: int) -> DataFrame:
    """Score each band as ``matched template words / max(template length, span length)``."""

    def get_word_positions(kgram_start: Column) -> Column:
        return sequence(kgram_start, kgram_start + gram - 1)

    n_matched = size(array_distinct(flatten(transform("votes", get_word_positions))))
    last_word = col("last_gram") + gram - 1
    max_length = greatest("template_words", last_word - col("first_word") + 1)
    return bands.withColumns({"last_word": last_word, "score": n_matched / max_length})

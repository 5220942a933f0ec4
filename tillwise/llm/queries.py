"""Queries that run the corpus operators on full stored tables with production parameters.

Each query takes a Spark session and the directory containing the ``documents``, ``benchmark``,
``pages`` and ``conversations`` tables. Vocabulary files are read from ``tokenizer_dir``, which
defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    format_string,
    lower,
    lpad,
    raise_error,
    sha2,
    size,
    sort_array,
    substring_index,
    when,
)

from tillwise.llm import warc
from tillwise.llm.chat_audit import digest_conversations
from tillwise.llm.decontamination import find_contamination
from tillwise.llm.exact_dedup import find_exact_duplicates
from tillwise.llm.language_id import identify_languages, train_language_model
from tillwise.llm.lattice import Vocabulary
from tillwise.llm.license_templates import BASE_PHRASES, TEMPLATES
from tillwise.llm.licenses import scan_licenses
from tillwise.llm.lm_scoring import score_documents
from tillwise.llm.packing import explode_pieces, pack_documents
from tillwise.llm.reply_trees import format_reply_trees, turns_to_reply_trees
from tillwise.llm.simhash import find_near_duplicates
from tillwise.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tillwise.scratch import create_scratch_dir
from tillwise.sources.inputs import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    contamination = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of the three base phrases."""
    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(base_template_ids)
    )
    return (
        scan_licenses(read(spark, data_dir, "documents"), TEMPLATES)
        .withColumn("base", base_matches)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.first_word").alias("first_word"),
            array_max("base.first_word").alias("last_word"),
            array_join(sort_array(array_distinct("base.label")), ",").alias(
                "base_labels"
            ),
            array_join("labels", ",").alias("labels"),
            "score",
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return training_pieces(read(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return one row per piece, with its token ids and their CRC32 checksum."""
    tokenizer_file = _get_vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    return explode_pieces(pack_documents(docs, tokenizer_file, by_word=True)).select(
        *("doc_id", "start", "length", crc32("token_ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", "token_ids"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    return find_near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept by exact deduplication of whitespace-normalised text."""
    return find_exact_duplicates(read(spark, data_dir, "documents"))


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability, holding out one of seven folds from training."""
    vocabulary = Vocabulary.from_sentencepiece(
        _get_vocabulary_path(SCORING_VOCABULARY, tokenizer_dir), scores_are_ranks=True
    )
    return score_documents(
        read(spark, data_dir, "documents"), vocabulary, _is_in_fold(2, of=7)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by rule or by the words in its URL."""
    return classify_urls(read(spark, data_dir, "pages"), URL_RULES)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation and return it with its loss spans."""
    return _format_conversations(read(spark, data_dir, "conversations")).drop(
        "path_rank", "path_score"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss mask parsed back from the output."""
    return digest_conversations(_format_conversations(turns))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read the records back.

    Archives are written to ``output_dir``, or a scratch directory by default. A corrupt record
    raises an error.
    """
    archive_dir = output_dir or create_scratch_dir(spark, "archives")
    records = warc.read_archives(
        warc.write_archives(read(spark, data_dir, "pages"), archive_dir)
    )
    corrupt_record_error = raise_error(
        format_string("%s at %d of %s", "problem", "offset", "archive")
    )
    return records.filter(
        when(col("problem").isNull(), True).otherwise(corrupt_record_error)
    ).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def _format_conversations(turns: DataFrame) -> DataFrame:
    return format_reply_trees(turns_to_reply_trees(turns)).withColumnRenamed(
        "tree_id", "conv_id"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _get_vocabulary_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)

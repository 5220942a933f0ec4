"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last only filter rows and leave every column unchanged, so extra columns are preserved
regardless of their names. Empty input produces empty output, and texts are never truncated.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import queries
from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.exact_dedup import drop_exact_duplicates
from tillwise.llm.language_id import drop_rejected, train_language_model
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.plans.base import resolve_job_dir
from tillwise.sources.inputs import table_path
from tillwise.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts in unknown languages.

    Null texts and texts with no letters are dropped. A document does not need a label to be kept.
    """
    return drop_rejected(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id. Null counts as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Null and empty texts share a cluster."""
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts never match. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, treating null text as empty.

    Each output row is a document chunk with its ``token_ids`` and their position.
    """
    return queries.training_pieces(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next stage to read.

    If ``output_dir`` is set, results are persisted there, one table per stage, and a rerun resumes
    after the last completed stage. The pipeline restarts if any ``documents`` or ``benchmark`` file
    has changed. Use a new output directory after changing the stages or the vocabulary.
    """
    docs = queries.read(spark, sf_dir, "documents")
    source = _input_metadata_hash(spark, sf_dir) if output_dir else sf_dir
    for name, stage in STAGES:
        table = VersionedTable(spark, resolve_job_dir(spark, output_dir, name))
        if table.note("source") != source:
            table.replace(stage(spark, docs, sf_dir), source=source)
        docs, source = table.read(), table.plain_path()
        _log.info("The result of %s is in %s", name, source)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences"
    )
    parser.add_argument(
        "--input", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        args.input,
        args.output,
    )


def _input_metadata_hash(spark: SparkSession, data_dir: str) -> int:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    table_paths = [table_path(data_dir, name) for name in ("documents", "benchmark")]
    files_df = spark.read.load(
        table_paths, format="binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


if __name__ == "__main__":
    main()

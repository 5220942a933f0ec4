"""Command-line interface for the corpus queries: ``python -m tillwise.llm``."""

import argparse
from collections.abc import Sequence

from tillwise.cli import run_command
from tillwise.llm import queries

QUERIES = (
    queries.predicted_languages,
    queries.exact_duplicate_groups,
    queries.near_duplicate_components,
    queries.benchmark_contamination,
    queries.license_labels,
    queries.document_likelihoods,
    queries.url_verdicts,
    queries.formatted_conversations,
    queries.archived_pages,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a corpus query command and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="tillwise.llm", description="Preparing training data"
    )
    return run_command(parser, {query.__name__: query for query in QUERIES}, argv)

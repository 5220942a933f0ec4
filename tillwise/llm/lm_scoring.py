"""Document scoring by marginal probability under a subword unigram language model.

A text is a sequence of words followed by an end token. Pieces never cross word boundaries, so the
sum over all segmentations of a text is the product of the per-word sums. The forward algorithm
therefore runs once per distinct word in the corpus, and the results are summed per document.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    when,
)

from tillwise.llm.batches import (
    BATCH_BYTES,
    NON_WHITESPACE,
    lengths_to_offsets,
    iter_chunks,
    iter_passages,
    with_small_arrow_batches,
    lookup_indices,
    offsets_to_segment_ids,
    segment_sums,
    split_words,
)
from tillwise.llm.documents import text_or_empty
from tillwise.llm.lattice import END, Lattice, PieceTrie, Vocabulary
from tillwise.scaling.joins import salted_join
from tillwise.scratch import materialize

_LATTICE_BYTES = 2**18

# At most N words can each have a relative frequency above 1/N. Together with the word length
# limit, this caps the broadcast part of the lexicon at 30 MB.
_COMMON_ONE_IN = 500_000
_COMMON_WORD_MAX_BYTES = 32

# Per-token metrics that are summed for each document.
_METRIC_COLUMNS = ("known", "log_count", "log_probability")


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    adaptations: int = 1,
    prior_strength: float = 1000.0,
) -> DataFrame:
    """Compute each row's log10 probability, training on rows where ``held_out`` is not true.

    Tokens are words split on ASCII whitespace, with A-Z lowercased, plus one end token. The set of
    pieces is fixed. Their weights are re-estimated for ``adaptations`` EM iterations on the
    training rows, using the original weights as a prior worth ``prior_strength`` observations.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``. ``base_score`` is a baseline from a word-level
    model with add-one smoothing; ``score`` marginalises over all segmentations.

    A null or empty text contains only the end token. Texts and words are never truncated.
    Duplicate rows and rows with a null id are all counted, and each produces an output row. With
    no training rows, the vocabulary's original weights are used and ``base_score`` is 0.
    """
    rows = with_small_arrow_batches(docs).select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        (lit(False) if held_out is None else held_out.eqNullSafe(True)).alias(
            "held_out"
        ),
    )
    token_counts = materialize(_count_tokens(rows))
    is_end_token = length("word") == 0
    train_tokens, n_distinct, n_end_tokens = token_counts.agg(
        coalesce(F.sum("count"), lit(0)),
        count_if(col("count") > 0),
        coalesce(F.sum(when(is_end_token, col("count"))), lit(0)),
    ).first()
    words = token_counts.filter(~is_end_token)
    trie = PieceTrie(vocabulary.pieces)

    prior = prior_strength * np.exp(vocabulary.log_weights)
    for _ in range(adaptations):
        expected = prior + _expected_counts(
            words.filter("count > 0"), trie, vocabulary.log_weights
        )
        expected[END] += n_end_tokens
        vocabulary = replace(vocabulary, log_weights=np.log(expected / expected.sum()))

    lexicon = materialize(_build_lexicon(words, trie, vocabulary.log_weights))
    n_tokens = col("n_words") + 1
    log_denominator = math.log10(train_tokens + n_distinct + 1)
    base_score = (
        col("log_count") + math.log10(n_end_tokens + 1) - n_tokens * log_denominator
    )
    end_score = float(vocabulary.log_weights[END]) / math.log(10)
    return _sum_word_metrics(rows, lexicon, train_tokens).select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("known") + int(n_end_tokens > 0)).cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (col("log_probability") + end_score).alias("score"),
    )


def _count_tokens(rows: DataFrame) -> DataFrame:
    """Return each distinct ``word`` across all rows with its ``count`` in the training rows.

    The empty word represents the end token.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            train_mask = ~chunk["held_out"].to_numpy(zero_copy_only=False)
            for row_slice, passage in iter_passages(chunk["text"], BATCH_BYTES):
                words, offsets = split_words(passage, NON_WHITESPACE)
                encoded = words.dictionary_encode()
                train_word_ids = encoded.indices.to_numpy()[
                    train_mask[row_slice][offsets_to_segment_ids(offsets)]
                ]
                counts = np.bincount(train_word_ids, minlength=len(encoded.dictionary))
                yield pa.record_batch({"word": encoded.dictionary, "count": counts})
            yield pa.record_batch({"word": [b""], "count": [int(train_mask.sum())]})

    partial_counts = rows.drop("doc_id").mapInArrow(
        count_partition, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _expected_counts(
    words: DataFrame, trie: PieceTrie, log_weights: np.ndarray
) -> np.ndarray:
    """Return the expected count of each piece, summed over all words (the E-step)."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(log_weights))
        for chunk in iter_chunks(batches, "word", _LATTICE_BYTES):
            lattice = Lattice(chunk["word"], trie, log_weights)
            expected += lattice.expected_counts(chunk["count"].to_numpy())
        piece_ids = np.flatnonzero(expected)
        yield pa.record_batch({"piece": piece_ids, "expected": expected[piece_ids]})

    partial_counts = words.mapInArrow(
        compute_partial_counts, "piece long, expected double"
    )
    totals = (
        partial_counts.groupBy("piece")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(), totals["expected"].to_numpy(), len(log_weights)
    )


def _build_lexicon(
    words: DataFrame, trie: PieceTrie, log_weights: np.ndarray
) -> DataFrame:
    """Return each word with its count and per-occurrence metrics."""

    def marginalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "word", _LATTICE_BYTES):
            log_marginals = Lattice(chunk["word"], trie, log_weights).log_marginals()
            yield chunk.append_column(
                "log_probability", pa.array(log_marginals / math.log(10))
            )

    scored_words = words.mapInArrow(
        marginalize, "word binary, count long, log_probability double"
    )
    return scored_words.withColumns(
        {
            "known": (col("count") > 0).cast("double"),
            "log_count": log10(col("count") + 1),
        }
    )


def _sum_word_metrics(
    rows: DataFrame, lexicon: DataFrame, train_tokens: int
) -> DataFrame:
    """Compute ``n_words`` and the summed word metrics for each row.

    Common words would be hot join keys, so they use a map-side broadcast lookup. Only the
    remaining word occurrences are shuffled and joined to the lexicon.
    """
    is_common = (col("count") > train_tokens // _COMMON_ONE_IN) & (
        length("word") <= _COMMON_WORD_MAX_BYTES
    )
    common_sums = materialize(
        _sum_common_word_metrics(rows, lexicon.filter(is_common)).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    occurrences = common_sums.select("row", explode("other_words").alias("word"))
    other_sums = (
        salted_join(
            occurrences, lexicon.filter(~is_common), ["word"], "left", spread_by=["row"]
        )
        .groupBy("row")
        .agg(*[F.sum(metric).alias(f"other_{metric}") for metric in _METRIC_COLUMNS])
    )
    return common_sums.join(other_sums, "row", "left").withColumns(
        {
            name: col(name) + coalesce(f"other_{name}", lit(0.0))
            for name in _METRIC_COLUMNS
        }
    )


def _sum_common_word_metrics(rows: DataFrame, common_lexicon: DataFrame) -> DataFrame:
    table = common_lexicon.select("word", *_METRIC_COLUMNS).toArrow()
    metrics = np.column_stack([table[name].to_numpy() for name in _METRIC_COLUMNS])
    # Append a row of zeros as the default for words missing from the lookup table.
    broadcast_lookup = rows.sparkSession.sparkContext.broadcast(
        (
            table["word"].combine_chunks().cast(pa.binary()),
            np.pad(metrics, [(0, 1), (0, 0)]),
        )
    )

    def sum_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words, common_metrics = broadcast_lookup.value
        for chunk in iter_chunks(batches, "text"):
            n_words, n_unmatched = np.zeros((2, chunk.num_rows), np.int64)
            sums = np.zeros((chunk.num_rows, len(_METRIC_COLUMNS)))
            unmatched_words = []
            for row_slice, passage in iter_passages(chunk["text"], BATCH_BYTES):
                words, offsets = split_words(passage, NON_WHITESPACE)
                encoded = words.dictionary_encode()
                indices = lookup_indices(encoded.dictionary, common_words)[
                    encoded.indices.to_numpy()
                ]
                unmatched_positions = np.flatnonzero(indices < 0)
                sums[row_slice] += segment_sums(
                    common_metrics.take(indices, axis=0), offsets
                )
                n_words[row_slice] += np.diff(offsets)
                n_unmatched[row_slice] += np.diff(
                    np.searchsorted(unmatched_positions, offsets)
                )
                unmatched_words.append(words.take(unmatched_positions))
            other_words = pa.ListArray.from_arrays(
                lengths_to_offsets(n_unmatched), pa.concat_arrays(unmatched_words)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "held_out": chunk["held_out"],
                    "n_words": n_words,
                    "other_words": other_words,
                    **dict(zip(_METRIC_COLUMNS, sums.T)),
                }
            )

    metric_fields = ", ".join(f"{name} double" for name in _METRIC_COLUMNS)
    return rows.mapInArrow(
        sum_metrics,
        f"doc_id long, held_out boolean, n_words long, other_words array<binary>, {metric_fields}",
    )

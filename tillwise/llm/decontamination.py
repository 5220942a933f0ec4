"""Detect benchmark contamination in training documents using winnowing.

In each sliding window, the word k-gram with the smallest hash is selected as a fingerprint.
The selection depends only on the window's contents, so two texts that share a full window select
the same k-gram from it. Joining on fingerprints therefore finds every shared window, and
extending each seed match word by word gives the exact span.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tillwise.llm.batches import (
    ALPHANUMERIC,
    PASSAGE_BYTES,
    lengths_to_offsets,
    iter_chunks,
    iter_passages,
    with_small_arrow_batches,
    offsets_to_segment_ids,
    get_bytes_and_offsets,
    split_words,
)
from tillwise.llm.documents import text_or_empty, select_hashed_texts, exclude_documents
from tillwise.scaling.joins import salted_join
from tillwise.scratch import materialize

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOOM_BITS_PER_FINGERPRINT = 2**12
_MAX_SIEVE_BITS = 2**28

# A seed is a fingerprint plus its context words on each side, nearest first, up to a window's extent.
_SEED_SCHEMA = "fingerprint long, window int, position long, before array<binary>, onward array<binary>"


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find the spans of each document that match ``window`` consecutive words of a benchmark item.

    ``items`` has ``item_id`` and ``text``; an item shorter than ``window`` is treated as a single
    window. Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. The
    fingerprint length ``gram`` affects performance only, never the result.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``item_ids`` (sorted strings),
    ``spans`` (zero-based ``first_word`` and ``last_word``) and ``contaminated``.

    There is one output row per input row, including duplicates and rows with a null id. A null or
    empty document or item has no words and never matches. Items that share an id count once. An
    item with a null id still produces matches but is omitted from ``item_ids``. Texts are never
    truncated.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    item_seeds = materialize(_extract_item_seeds(items, window, gram))
    docs_with_seeds = materialize(
        _extract_document_seeds(select_hashed_texts(docs), item_seeds, gram).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    hits = _hits_per_row(
        _join_and_extend_seeds(
            docs_with_seeds.select("row", inline("seeds")), item_seeds
        )
    )
    return docs_with_seeds.join(hits, "row", "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination`, preserving all columns.

    Item ids are not needed here and are set to null, so a passage shared by many items is joined
    only once.
    """
    items_without_ids = items.select(lit(None).alias("item_id"), "text")
    return exclude_documents(
        docs,
        find_contamination(docs, items_without_ids, window, gram).filter(
            "contaminated"
        ),
    )


def _extract_item_seeds(items: DataFrame, window: int, gram: int) -> DataFrame:
    def winnow_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", PASSAGE_BYTES):
            winnower = _Winnower(*split_words(chunk["text"], ALPHANUMERIC), gram)
            window_sizes = np.minimum(np.diff(winnower.bounds), window)
            selections = []
            for window_size in np.unique(window_sizes[window_sizes > 0]):
                positions, fingerprints = winnower.select(window_size)
                size_mask = window_sizes[winnower.owner[positions]] == window_size
                selections.append(
                    (window_size, positions[size_mask], fingerprints[size_mask])
                )
            yield pa.record_batch(
                {"item_id": chunk["item_id"], "seeds": winnower.seeds(selections)}
            )

    return (
        items.select(col("item_id").cast("string"), text_or_empty().alias("text"))
        .mapInArrow(
            winnow_items, f"item_id string, seeds array<struct<{_SEED_SCHEMA}>>"
        )
        .select("item_id", inline("seeds"))
        .drop("position")
        .distinct()
    )


def _extract_document_seeds(
    docs: DataFrame, item_seeds: DataFrame, gram: int
) -> DataFrame:
    """Return each document's word count and the seeds that pass the item Bloom filter."""
    count, window_sizes = item_seeds.agg(F.count("*"), collect_set("window")).first()
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, count)
    )

    def select_candidate_seeds(winnower: _Winnower) -> pa.ListArray:
        bitset, selections = bloom_broadcast.value, []
        for window_size in window_sizes:
            positions, fingerprints = winnower.select(window_size)
            is_candidate = (
                bitset[(fingerprints >> 6) % len(bitset)] >> (fingerprints & 63) & 1
                == 1
            )
            selections.append(
                (window_size, positions[is_candidate], fingerprints[is_candidate])
            )
        return winnower.seeds(selections)

    def winnow_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            n_words, n_seeds = np.zeros((2, chunk.num_rows), np.int64)
            seeds = []
            for rows, winnower in _iter_overlapping_passages(
                chunk["text"], max(window_sizes, default=1), gram
            ):
                candidates = select_candidate_seeds(winnower)
                seeds.append(candidates.values)
                n_seeds[rows] += candidates.value_lengths().to_numpy()
                n_words[rows] = winnower.bounds[1:] - winnower.origins
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "n_words": n_words,
                    "seeds": pa.ListArray.from_arrays(
                        lengths_to_offsets(n_seeds), pa.concat_arrays(seeds)
                    ),
                }
            )

    return with_small_arrow_batches(docs).mapInArrow(
        winnow_documents,
        f"doc_id long, text_hash long, n_words long, seeds array<struct<{_SEED_SCHEMA}>>",
    )


def _build_bloom_filter(item_seeds: DataFrame, count: int) -> np.ndarray:
    """Build a single-hash Bloom filter of the item fingerprints, capped at 32 MB.

    It prunes nearly all of the corpus before the join. Saturating it only adds false positives.
    """
    n_bits = min((count + 1) * _BLOOM_BITS_PER_FINGERPRINT, _MAX_SIEVE_BITS)
    bitset = np.zeros(n_bits // 64, np.int64)
    bitmasks = (
        item_seeds.groupBy(
            pmod(shiftright("fingerprint", 6), len(bitset)).alias("cell")
        )
        .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits"))
        .toArrow()
    )
    bitset[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitset


def _join_and_extend_seeds(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Join on fingerprint, extend each match both ways, and keep those at least a window long."""
    hits = salted_join(
        doc_seeds,
        item_seeds.withColumnsRenamed(
            {"before": "item_before", "onward": "item_onward"}
        ),
        ["fingerprint", "window"],
        "inner",
        spread_by=["row", "position"],
    )
    return hits.select(
        "row",
        "item_id",
        "window",
        (col("position") - _common_prefix_length("before", "item_before")).alias(
            "start"
        ),
        (col("position") + _common_prefix_length("onward", "item_onward")).alias(
            "stop"
        ),
    ).filter("stop - start >= window")


def _common_prefix_length(left: str, right: str) -> Column:
    is_equal = zip_with(left, right, lambda x, y: coalesce(x == y, lit(False)))
    return array_position(array_append(is_equal, False), False) - 1


def _hits_per_row(extended: DataFrame) -> DataFrame:
    """Merge each document's overlapping spans. The span count is bounded by the document length."""
    covered_positions = flatten(
        transform(
            collect_set(struct("start", "stop")),
            lambda span: sequence(span["start"], span["stop"] - 1),
        )
    )
    positions = col("words")

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~get(positions, i + step).eqNullSafe(pos + step)
        )

    return (
        extended.groupBy("row")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            sort_array(array_distinct(covered_positions)).alias("words"),
        )
        .select(
            "row",
            "item_ids",
            size(positions).alias("n_hit"),
            arrays_zip(
                find_boundaries(-1).alias("first_word"),
                find_boundaries(1).alias("last_word"),
            ).alias("spans"),
        )
    )


def _iter_overlapping_passages(
    texts: pa.Array, window: int, gram: int
) -> Iterator[tuple[slice, "_Winnower"]]:
    """Yield a row slice and winnower per passage, overlapping so every window fits in one passage."""
    words = pa.array([], pa.binary())
    n_words = np.zeros(len(texts), np.int64)
    for rows, passage in iter_passages(texts, PASSAGE_BYTES):
        n_previous = n_words[rows.start]
        overlap = min(n_previous, window - 1)
        new_words, offsets = split_words(passage, ALPHANUMERIC)
        n_words[rows] += np.diff(offsets)
        words = pa.concat_arrays([words[len(words) - overlap :], new_words])
        offsets[1:] += overlap
        yield rows, _Winnower(words, offsets, gram, skipped=n_previous - overlap)


class _Winnower:
    """Select fingerprints from a batch of tokenized texts. Positions index the flat word array.

    ``skipped`` is the number of words of the first text that precede this batch. ``origins`` holds
    the start position of each text, so its first entry may be negative.
    """

    def __init__(
        self, words: pa.Array, offsets: np.ndarray, gram: int, skipped: int = 0
    ):
        self.words, self.bounds = words, offsets
        self.origins = np.append(-skipped, offsets[1:-1])
        self.owner = offsets_to_segment_ids(self.bounds)
        self._gram = gram
        word_bytes, word_offsets = get_bytes_and_offsets(self.words)
        weights = np.random.default_rng(0).integers(2**64, size=64, dtype=np.uint64)
        index_in_word = np.arange(len(word_bytes)) - np.repeat(
            word_offsets[:-1], np.diff(word_offsets)
        )
        self._hashes = np.add.reduceat(
            weights.take(index_in_word & 63) * word_bytes, word_offsets[:-1]
        )

    def select(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the k-grams with the minimum hash in some window."""
        gram = min(self._gram, window)
        starts = np.flatnonzero(
            np.arange(len(self.owner)) + window <= self.bounds[self.owner + 1]
        )
        if not len(starts):
            return starts, starts
        gram_hashes = np.zeros(len(self.owner) - gram + 1, np.uint64)
        for step in range(gram):
            gram_hashes = (
                gram_hashes + self._hashes[step : step + len(gram_hashes)]
            ) * _HASH_MULTIPLIER
            gram_hashes ^= gram_hashes >> np.uint64(32)
        min_indices = np.lib.stride_tricks.sliding_window_view(
            gram_hashes, window - gram + 1
        ).argmin(axis=1)
        positions = starts + min_indices[starts]
        positions = positions[np.diff(positions, prepend=-1) > 0]
        return positions, gram_hashes[positions].view(np.int64)

    def seeds(
        self, selections: list[tuple[int, np.ndarray, np.ndarray]]
    ) -> pa.ListArray:
        """Build one seed list per text from (window size, positions, fingerprints) tuples."""
        selections = selections or [(1, np.zeros(0, np.int64), np.zeros(0, np.int64))]
        positions = np.concatenate([positions for _, positions, _ in selections])
        order = np.argsort(positions, kind="stable")
        seeds = pa.concat_arrays(
            [self._in_context(*selection) for selection in selections]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(positions[order], self.bounds), seeds.take(order)
        )

    def _in_context(
        self, window: int, positions: np.ndarray, fingerprints: np.ndarray
    ) -> pa.Array:
        text_start = self.bounds[self.owner[positions]]
        text_stop = self.bounds[self.owner[positions] + 1]

        def gather_words(steps: np.ndarray) -> pa.ListArray:
            indices = positions[:, None] + steps
            out_of_bounds = (indices < text_start[:, None]) | (
                indices >= text_stop[:, None]
            )
            words = self.words.take(
                pa.array(indices.ravel(), mask=out_of_bounds.ravel())
            )
            return pa.ListArray.from_arrays(
                np.arange(len(positions) + 1) * len(steps), words
            )

        return pa.record_batch(
            {
                "fingerprint": fingerprints,
                "window": np.full(len(positions), window, np.int32),
                "position": positions - self.origins[self.owner[positions]],
                "before": gather_words(-1 - np.arange(max(window - self._gram, 0))),
                "onward": gather_words(np.arange(window)),
            }
        ).to_struct_array()

"""Vectorised utilities for processing Arrow batches of text within a Spark task."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_BYTES = 2**22
PASSAGE_BYTES = 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_WHITESPACE_PATTERN = re.compile(rb"\s")

# Lookup tables marking which bytes are word characters. Non-ASCII bytes always are.
ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
ALPHABETIC = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
NON_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch limit to ``BATCH_BYTES`` if unset, and return ``df`` unchanged.

    With Spark's default of 64 MB, each task holds several times that amount in off-heap memory.
    The setting is read at execution time, so it must remain set after this call.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` of ``column`` each, to bound task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)
        # Workers are reused, and Arrow's allocator would otherwise retain peak memory across jobs.
        pa.default_memory_pool().release_unused()


def iter_passages(
    texts: pa.Array, passage_bytes: int = PASSAGE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row_slice, strings)`` chunks of about ``passage_bytes``, with one string per row.

    A text that crosses a chunk boundary is split at whitespace and continues as the first string
    of the next chunk. This keeps words intact and intermediate arrays small, even for long texts.
    """
    data, offsets = get_bytes_and_offsets(texts)
    start = row = 0
    while row < len(texts):
        row_slice = slice(
            row, min(np.searchsorted(offsets, start + passage_bytes), len(texts))
        )
        whitespace = _WHITESPACE_PATTERN.search(
            data, start + passage_bytes, offsets[row_slice.stop]
        )
        stop = whitespace.start() if whitespace else offsets[row_slice.stop]
        strings = strings_from_offsets(
            data[start:stop], np.maximum(offsets[row_slice] - start, 0)
        )
        yield row_slice, strings.view(pa.string())
        start = stop
        row = row_slice.stop - 1 if whitespace else row_slice.stop


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and the offsets that delimit each one."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over ``data`` whose values begin at ``starts``."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def split_words(texts: pa.Array, alphabet: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Tokenise the texts into maximal runs of ``alphabet`` bytes, lowercasing ASCII letters.

    Returns the words of all texts in order, and the offsets that delimit each text's words.
    """
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    is_word_byte = alphabet.take(data)
    follows_boundary = np.concatenate([[True], ~is_word_byte])
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    words = strings_from_offsets(
        data[is_word_byte], np.flatnonzero(is_word_start[is_word_byte])
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to boundary offsets."""
    return np.append(0, np.cumsum(lengths))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of each segment. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def lookup_indices(unique_values: pa.Array, table: pa.Array) -> np.ndarray:
    """Return the index in ``table`` of each unique value, or -1 if it is missing.

    Hashes the values rather than the table, which is the larger side and the same in every call.
    """
    value_indices = pc.index_in(table, value_set=unique_values).fill_null(-1).to_numpy()
    matches = np.flatnonzero(value_indices >= 0)
    table_indices = np.full(len(unique_values), -1)
    table_indices[value_indices[matches]] = matches
    return table_indices

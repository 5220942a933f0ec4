"""Tokenize text inside Spark tasks with a pretrained ``tokenizers`` vocabulary."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillwise.llm.batches import iter_chunks

_ENCODE_BYTES = 2**14
_MAX_MEMO_BYTES = 64 * 2**20
_CACHE_PAGE_BYTES = 2**20
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())})
_WORDS_PER_LINE = 64
_SEPARATOR = " ^ "


class SharedEncoder:
    """A broadcast tokenizer, read once on the driver and loaded once per worker process.

    Use ``by_word`` for tokenizers that discard whitespace, where a text's token ids are the
    concatenation of its words' ids. Each distinct word is then encoded only once, which is several
    times faster.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, by_word: bool):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._kind = _WordEncoder if by_word else _Encoder

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        # Workers reuse broadcast values across tasks, so caching the encoder here avoids reloads.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = self._kind(worker_state["definition"])
        return worker_state["encoder"].encode(texts)


class _Encoder:
    def __init__(self, definition: str):
        # Each task is allocated one core, regardless of how many the machine has.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, lengths = [np.zeros(0, np.uint32)], [0]
        for chunk in iter_chunks(
            [pa.record_batch({"text": texts})], "text", _ENCODE_BYTES
        ):
            encodings = self._tokenizer.encode_batch_fast(
                chunk["text"].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths.extend(map(len, id_lists))
        return pa.ListArray.from_arrays(np.cumsum(lengths), np.concatenate(ids))


class _WordEncoder(_Encoder):
    def __init__(self, definition: str):
        super().__init__(definition)
        self._pages: list[pa.RecordBatch] = []
        (self._separator_id,) = self._tokenizer.encode(
            _SEPARATOR, add_special_tokens=False
        ).ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, caching new words until the cache is full."""
        cache = pa.Table.from_batches(self._pages, _CACHE_SCHEMA)
        input_indices = pc.index_in(cache["word"], value_set=distinct_words)
        cached_ids = cache["ids"].filter(input_indices.is_valid())
        positions = np.full(len(distinct_words), -1)
        positions[input_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        is_new = positions < 0
        new_words = distinct_words.filter(is_new)
        positions[is_new] = len(cached_ids) + np.arange(len(new_words))
        page = pa.record_batch(
            [new_words, self._encode_in_lines(new_words)], _CACHE_SCHEMA
        )
        if cache.nbytes + page.nbytes <= _MAX_MEMO_BYTES:
            self._remember(page)
        return pa.concat_arrays([*cached_ids.chunks, page["ids"]]).take(positions)

    def _remember(self, page: pa.RecordBatch) -> None:
        """Cache a page, merging only with a small last page to avoid copying the whole cache."""
        if self._pages and self._pages[-1].nbytes < _CACHE_PAGE_BYTES:
            page = pa.concat_batches([self._pages.pop(), page])
        self._pages.append(page)

    def _encode_in_lines(self, words: pa.Array) -> pa.ListArray:
        """Encode words in separator-joined lines and split the ids, to reduce tokenizer calls.

        In the rare case that a word itself produces the separator id, the words of that line are
        encoded individually.
        """
        bounds = np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
        delimited = pc.binary_join_element_wise(words, "", _SEPARATOR)
        lines = super().encode(
            pc.binary_join(pa.ListArray.from_arrays(bounds, delimited), "")
        )
        ids, lengths = [np.zeros(0, np.uint32)], [[0]]
        for start, stop, line in zip(bounds, bounds[1:], lines):
            line = line.values.to_numpy()
            is_separator = line == self._separator_id
            if is_separator.sum() == stop - start:
                ids.append(line[~is_separator])
                lengths.append(np.diff(np.flatnonzero(is_separator), prepend=-1) - 1)
            else:
                word_ids = super().encode(words[start:stop])
                ids.append(word_ids.values.to_numpy())
                lengths.append(word_ids.value_lengths().to_numpy())
        return pa.ListArray.from_arrays(
            np.cumsum(np.concatenate(lengths)), np.concatenate(ids)
        )

"""Sequence packing for tokenised documents using harmonic bin packing.

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` belongs to size class ``k``,
and a sequence of that class holds exactly ``k`` pieces. Only one sequence per class is open and no
search for a fit is needed, so each task packs its partition in a streaming pass without a shuffle.

Plain harmonic packing can leave a sequence half empty. To limit padding, a piece that would waste
too much of its slot is split to fill a slot of the next class exactly, and the remainder is packed
in the same way.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    inline,
    monotonically_increasing_id,
    substring,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.batches import iter_chunks, with_small_arrow_batches
from tillwise.llm.documents import select_hashed_texts
from tillwise.llm.tokenizing import SharedEncoder

_TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    max_padding: float = 0.05,
    by_word: bool = False,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, using each token exactly once.

    Each document is encoded as its token ids followed by ``end_id``. Except for the last sequence
    of each task, the unused fraction of a sequence is at most ``max_padding``; lower values cause
    more splits. See :class:`SharedEncoder` for ``by_word``.

    Returns a unique ``sequence_id``, ``n_tokens`` (without padding), ``token_ids`` and ``pieces``.
    Token ids are little-endian unsigned 32-bit integers, padded to ``capacity`` unless their count
    is a power of two. Each piece has ``doc_id``, its ``start`` in the document, ``length``, the
    document's token count ``doc_tokens`` and its ``offset`` in the sequence.

    A null or empty text yields only the end token, and long texts span as many sequences as needed.
    Duplicate rows and rows with a null id are all packed. Empty input produces no sequences. The
    assignment of pieces to sequences depends on the input partitioning.
    """
    if capacity < 1 or not 0 < max_padding < 1:
        raise ValueError("capacity must be positive, and max_padding between 0 and 1")
    encoder = SharedEncoder(docs.sparkSession, tokenizer_file, by_word)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _HarmonicPacker(capacity, max_padding)
        end_token = np.array([end_id], _TOKEN_ID_DTYPE)
        for chunk in iter_chunks(batches, "text"):
            encoded = encoder.encode(chunk["text"])
            ids_per_doc = np.split(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
            )
            for doc_id, ids in zip(chunk["doc_id"].to_pylist(), ids_per_doc):
                packer.add(
                    _Piece(doc_id, 0, len(ids) + 1, np.concatenate([ids, end_token]))
                )
            yield _to_record_batch(packer.take_closed(), capacity, pad_id)
        packer.close_all()
        yield _to_record_batch(packer.take_closed(), capacity, pad_id)

    # Sort within partitions so that a retried task produces the same sequences and ids.
    return (
        with_small_arrow_batches(select_hashed_texts(docs))
        .sortWithinPartitions("doc_id", "text_hash")
        .mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
        .select(monotonically_increasing_id().alias("sequence_id"), "*")
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with ``sequence_id`` and ``token_ids``."""

    def add_token_ids(piece: Column) -> Column:
        byte_offset, byte_length = (
            piece[key].cast("int") * _TOKEN_ID_DTYPE.itemsize
            for key in ("offset", "length")
        )
        return piece.withField(
            "token_ids", substring("token_ids", byte_offset + 1, byte_length)
        )

    return sequences.select("sequence_id", inline(transform("pieces", add_token_ids)))


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["_Piece", "_Piece"]:
        return (
            _Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:length]),
            _Piece(
                self.doc_id, self.start + length, self.doc_tokens, self.ids[length:]
            ),
        )


class _HarmonicPacker:
    """Streaming packer with one open sequence per size class, plus one for undersized pieces."""

    def __init__(self, capacity: int, max_padding: float):
        self._capacity = capacity
        self._min_fill = (1 - max_padding) * capacity
        self._last_class = math.ceil(1 / max_padding)
        self._open: dict[int, list[_Piece]] = defaultdict(list)
        self._small: list[_Piece] = []
        self._room = capacity
        self._closed: list[list[_Piece]] = []

    def add(self, remaining: _Piece) -> None:
        while length := len(remaining.ids):
            n_slots = self._capacity // length
            if n_slots * length < self._min_fill:
                n_slots += 1
            slot_size = self._capacity // n_slots
            if n_slots > self._last_class or n_slots * slot_size < self._min_fill:
                self._add_small(remaining)
                return
            piece, remaining = remaining.cut(slot_size)
            self._open[n_slots].append(piece)
            if len(self._open[n_slots]) == n_slots:
                self._closed.append(self._open.pop(n_slots))

    def close_all(self) -> None:
        """Flush open sequences, concatenating them so that at most one is partially filled."""
        for pieces in self._open.values():
            for piece in pieces:
                self._add_small(piece)
        self._open.clear()
        if self._small:
            self._close_small()

    def take_closed(self) -> list[list[_Piece]]:
        closed, self._closed = self._closed, []
        return closed

    def _add_small(self, remaining: _Piece) -> None:
        while len(remaining.ids):
            piece, remaining = remaining.cut(self._room)
            self._small.append(piece)
            self._room -= len(piece.ids)
            if not self._room:
                self._close_small()

    def _close_small(self) -> None:
        self._closed.append(self._small)
        self._small, self._room = [], self._capacity


def _to_record_batch(
    sequences: list[list[_Piece]], capacity: int, pad_id: int
) -> pa.RecordBatch:
    rows = []
    for sequence in sequences:
        ids = np.full(capacity, pad_id, _TOKEN_ID_DTYPE)
        pieces = []
        n_tokens = 0
        for piece in sequence:
            ids[n_tokens : n_tokens + len(piece.ids)] = piece.ids
            pieces.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
            )
            n_tokens += len(piece.ids)
        output_ids = ids[:n_tokens] if n_tokens.bit_count() == 1 else ids
        rows.append(
            {"n_tokens": n_tokens, "token_ids": output_ids.tobytes(), "pieces": pieces}
        )
    return pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

"""Digests of formatted conversations, for verifying chat template output against its input."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, concat, length, lit, transform
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.batches import with_small_arrow_batches
from tillwise.llm.chat_template import extract_loss_texts, parse_turns

_ROWS_PER_BATCH = 10_000
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 of the turns and of the loss-span text for each ``conv_id``.

    Both are parsed from the ``formatted`` text and ``loss_spans`` of each ``part``. A turn is
    serialised as its role and its text, each followed by a newline. Partial digests cannot be
    merged, so the parts of a conversation are streamed through the hash in order.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        digests = (
            _digest_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(digests, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(_DIGEST_SCHEMA))
            )

    formatted = col("formatted")
    return (
        with_small_arrow_batches(parts)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .select(
            col("conv_id").cast("long"),
            transform(parse_turns(formatted), serialize_turn).alias("turns"),
            array_join(extract_loss_texts(formatted, col("loss_spans")), "").alias(
                "loss"
            ),
            length(formatted).alias("formatted_chars"),
        )
        .mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update("".join(part["turns"]).encode())
        loss_hash.update(part["loss"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["loss"])
        formatted_chars += part["formatted_chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )

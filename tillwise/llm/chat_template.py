"""A ChatML template that is safe against control token injection.

A turn is ``<|im_start|>``, the role, a newline, the text, ``<|im_end|>`` and a newline. Message
text is escaped by inserting a backslash between ``<`` and ``|``, even if backslashes are already
there. As a result, ``<|`` only ever starts a real control token, escaping is reversible, and all
other text is unchanged.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from tillwise.llm.documents import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape_control_tokens(text: Column) -> Column:
    """Escape any sequence that could be parsed as a control token."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape_control_tokens`."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_turns(
    turns: DataFrame,
    group_keys: Sequence[str],
    order: str,
    trained_role: str = "assistant",
) -> DataFrame:
    """Render each group's turns, sorted by the unique ``order`` column, as one ``formatted`` text.

    ``loss_spans`` is the loss mask: the zero-based ``start`` and the ``length``, in code points, of
    each ``trained_role`` message. Null roles and texts are treated as empty, and roles are
    percent-encoded. Each group is collected into one row, so ``group_keys`` must bound its size.
    """
    role = text_or_empty("role")
    rendered_turns = turns.select(
        *group_keys,
        col(order).alias("_order"),
        (role == trained_role).alias("_trained"),
        concat(lit(TURN_START), url_encode(role), lit("\n")).alias("_head"),
        escape_control_tokens(text_or_empty()).alias("_body"),
    ).withColumn("_turn", concat("_head", "_body", lit(TURN_END)))
    window = Window.partitionBy(*group_keys).orderBy("_order")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    start = coalesce(F.sum(length("_turn")).over(preceding), lit(0)) + length("_head")
    span = struct(start.alias("start"), length("_body").cast("long").alias("length"))
    sorted_turns = sort_array(collect_list(struct("_order", "_turn")))
    return (
        rendered_turns.withColumn("_span", when(col("_trained"), span))
        .groupBy(*group_keys)
        .agg(
            array_join(sorted_turns["_turn"], "").alias("formatted"),
            sort_array(collect_list("_span")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            url_decode(role_and_text[0]).alias("role"),
            unescape(role_and_text[1]).alias("text"),
        )

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each span in the loss mask."""

    # Spark's substring counts code points from the start, which is quadratic in a long chat.
    @arrow_udf("array<string>")
    def slice_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
        substrings = [
            [
                text[span["start"] : span["start"] + span["length"]]
                for span in spans or ()
            ]
            for text, spans in zip(texts.to_pylist(), masks.to_pylist())
        ]
        return pa.array(substrings, pa.list_(pa.string()))

    return transform(slice_spans(formatted, loss_spans), unescape)

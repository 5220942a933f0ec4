"""Selection of the highest-scoring conversations from reply trees.

Messages have a ``tree_id``, a ``message_id`` within that tree, a ``parent_id``, a ``role``, a
``text`` and a ``score``. Paths are resolved by pointer jumping: each self-join doubles the distance
covered towards the root, so a thread of 1,000 replies takes ten joins. These joins carry only ids
and sums, never texts or arrays.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    nanvl,
    row_number,
    struct,
)

from tillwise.llm.chat_template import format_turns
from tillwise.llm.documents import text_or_empty
from tillwise.scaling.joins import null_safe_join, salted_join
from tillwise.scaling.slices import Ordering
from tillwise.scaling.windows import sliced_windows
from tillwise.scratch import materialize

_MESSAGE_KEYS = ["tree_id", "message_id"]


def format_reply_trees(
    messages: DataFrame, paths_per_tree: int = 1, turns_per_part: int = 1000
) -> DataFrame:
    """Format each path from :func:`select_best_paths` as a conversation in the chat template.

    Returns ``tree_id``, ``path_rank``, ``path_score``, ``part``, ``formatted`` and ``loss_spans``.
    Conversations longer than ``turns_per_part`` turns are split across rows with a zero-based
    ``part`` index, so nothing is truncated and no task has to hold an entire long conversation.
    """
    paths = select_best_paths(messages, paths_per_tree)
    parts = paths.withColumn("part", expr(f"position div {turns_per_part}"))
    return format_turns(
        parts, ["tree_id", "path_rank", "path_score", "part"], order="position"
    )


def select_best_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """Return the messages on each tree's top-ranked root-to-leaf paths.

    Paths are ranked by mean message score, with ties broken by length (longest first), then leaf
    id. Returns ``tree_id``, one-based ``path_rank``, ``path_score``, zero-based ``position``,
    ``message_id``, ``role`` and ``text``.

    A message with a null or missing parent is a root. Null or NaN scores are treated as 0, null
    roles and texts as empty strings, and a null ``tree_id`` as a separate tree. Duplicate messages
    resolve to the highest-scoring row. Messages with a null id, and those in or descended from a
    cycle, are excluded.
    """
    messages = materialize(_deduplicate_messages(messages))
    root_paths, jump_tables = _compute_root_paths(messages)
    parents = messages.select(
        "tree_id", col("parent_id").alias("message_id")
    ).distinct()
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc("path_score"), desc("length"), "message_id"
    )
    path_nodes = (
        null_safe_join(root_paths, parents, _MESSAGE_KEYS, "left_anti")
        .withColumn("path_score", col("total") / col("length"))
        .withColumn("path_rank", row_number().over(rank_window))
        .filter(col("path_rank") <= paths_per_tree)
        .selectExpr(
            "tree_id", "path_rank", "path_score", "length - 1 AS position", "message_id"
        )
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        path_nodes = _add_ancestors(path_nodes, jump_table, distance=2**level)
    return null_safe_join(
        path_nodes,
        messages.select(*_MESSAGE_KEYS, "role", "text"),
        _MESSAGE_KEYS,
        "inner",
    )


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into single-branch trees.

    Every row becomes a message, including duplicates. Ties on ``turn`` are broken by role, then
    text, and null turns sort last. Conversations too large for one task are numbered in slices.
    """
    sort_columns = ("is_unnumbered", "turn", "role", "text")
    turn_counts = materialize(
        turns.groupBy(
            col("conv_id").alias("tree_id"),
            col("turn").isNull().alias("is_unnumbered"),
            "turn",
            text_or_empty("role").alias("role"),
            text_or_empty().alias("text"),
        ).count()
    )
    (window,) = sliced_windows(
        turn_counts,
        Ordering(["tree_id"], sort_columns),
        identity=["tree_id", *sort_columns],
    )
    return (
        window.positions("count")
        .withColumn(
            "message_id", expr("explode(sequence(position + 1, position + count))")
        )
        .selectExpr(
            *_MESSAGE_KEYS,
            "nullif(message_id - 1, 0) AS parent_id",
            "role",
            "text",
            "0D AS score",
        )
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    version = struct(
        score.alias("score"),
        "parent_id",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    return (
        messages.filter(col("message_id").isNotNull())
        .groupBy(*_MESSAGE_KEYS)
        .agg(F.max(version).alias("version"))
        .select(*_MESSAGE_KEYS, "version.*")
    )


def _compute_root_paths(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Compute the ``length`` and ``total`` score of the path from the root to each message.

    Also returns the jump tables: in table ``k``, ``above`` is the ancestor ``2**k`` levels up.
    """
    partial_paths = messages.selectExpr(
        *_MESSAGE_KEYS, "parent_id AS above", "1L AS length", "score AS total"
    )
    resolved_dfs = []
    jump_tables = []
    n_unresolved = None
    while True:
        resolved_dfs.append(partial_paths.filter("above IS NULL"))
        unresolved = partial_paths.filter("above IS NOT NULL")
        prev_n_unresolved = n_unresolved
        n_unresolved = unresolved.count()
        # If an iteration resolves nothing, all remaining messages are in or descend from a cycle.
        if n_unresolved in (0, prev_n_unresolved):
            return reduce(DataFrame.union, resolved_dfs), jump_tables
        jump_tables.append(unresolved.select(*_MESSAGE_KEYS, "above"))
        ancestor_paths = reduce(DataFrame.union, resolved_dfs, unresolved).toDF(
            "tree_id", "above", "next_above", "next_length", "next_total"
        )
        joined = salted_join(
            unresolved, ancestor_paths, ["tree_id", "above"], "left", ["message_id"]
        )
        partial_paths = materialize(
            joined.selectExpr(
                *_MESSAGE_KEYS,
                "next_above AS above",
                "length + coalesce(next_length, 0) AS length",
                "total + coalesce(next_total, 0) AS total",
            )
        )


def _add_ancestors(
    path_nodes: DataFrame, jump_table: DataFrame, distance: int
) -> DataFrame:
    """Add a row for the ancestor ``distance`` levels above each message on a path."""
    ancestor = expr(f"struct(position - {distance} AS position, above AS message_id)")
    node_and_ancestor = array(struct("position", "message_id"), ancestor)
    return (
        null_safe_join(path_nodes, jump_table, _MESSAGE_KEYS)
        .select("tree_id", "path_rank", "path_score", inline(node_and_ancestor))
        .filter("position >= 0")
    )

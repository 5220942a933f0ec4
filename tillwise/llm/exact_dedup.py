"""Sort-based exact deduplication using only built-in Spark functions.

The normalized texts are range-partitioned using boundaries drawn from a sample. Spark's external
sort then makes equal texts adjacent, and each is compared in full with the previous row. Equality
is never decided by a hash.

A range boundary may split the duplicates of one text, so even a heavily skewed group is spread
over many tasks. Only the first row of each run at a boundary is compared across ranges.
"""

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    get,
    greatest,
    lag,
    lit,
    lpad,
    octet_length,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from tillwise import settings
from tillwise.llm.documents import text_or_empty
from tillwise.scratch import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_SORT_KEY_PREFIX_BYTES = 16
_RANGE_BYTES = 2**28
_MAX_RANGES = 2**16
_SAMPLES_PER_RANGE = 256
_MAX_SAMPLES = 2**19


def find_exact_duplicates(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space; the digest is computed on this normalized form. The row with the smallest id in each
    group is kept. ``ranges`` sets the number of range partitions and never affects the result. It
    defaults to the number of shuffle partitions, or more if each would have to sort over 256 MB.

    A null text equals the empty string, and texts are never truncated. Fully identical rows all
    count toward ``group_size``, and exactly one row per group is ``kept``. Null ids sort last.
    """
    run_window = Window.partitionBy("range", "run")
    cumulative_window = _range_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = materialize(
        _sort_into_runs(docs, ranges)
        .withColumn("run", count_if("opens").over(cumulative_window))
        .select(
            "range",
            "run",
            "doc_id",
            "opens",
            sha2("content", 256).alias("text_sha256"),
            when(col("opens") & col("on_border"), col("content")).alias("content"),
        )
        .withColumns(
            {
                "run_id": F.min("doc_id").over(run_window),
                "size": F.count("*").over(run_window),
            }
        )
    )
    content_window = Window.partitionBy("content")
    # Each boundary splits one duplicate group, so this table has about two rows per range.
    boundary_runs = runs.filter(col("content").isNotNull()).select(
        "range",
        "run",
        F.min("run_id").over(content_window).alias("keep_id"),
        F.sum("size").over(content_window).alias("group_size"),
        _is_first_in_group().alias("leads"),
    )
    return runs.join(broadcast(boundary_runs), ["range", "run"], "left").select(
        "doc_id",
        coalesce("keep_id", "run_id").alias("keep_id"),
        coalesce("group_size", "size").alias("group_size"),
        (col("opens") & coalesce("leads", lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, preserving all columns.

    Full rows are carried through the sort, so the corpus is shuffled once and no join is needed.
    """
    run_starts = _sort_into_runs(docs, ranges).filter("opens")
    deduped_boundary_rows = (
        run_starts.filter("on_border")
        .withColumn("leads", _is_first_in_group())
        .filter("leads")
    )
    return (
        run_starts.filter("NOT on_border")
        .select("row.*")
        .union(deduped_boundary_rows.select("row.*"))
    )


def _sort_into_runs(docs: DataFrame, ranges: int | None) -> DataFrame:
    """Range-partition and sort rows, flagging run starts (``opens``) and boundary runs (``on_border``)."""
    content = regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ").cast(
        "binary"
    )
    rows = (
        docs.select(
            col("doc_id").cast("long"),
            content.alias("content"),
            struct("*").alias("row"),
        )
        .withColumn("route", _range_sort_key(col("content")))
        .withColumn("key", concat("route", F.hex(xxhash64("doc_id"))))
    )
    boundaries = _sample_range_boundaries(rows, ranges)
    boundaries_col = array_remove(split(lit(",".join(boundaries)), ","), "")

    def matches_boundary(index: Column) -> Column:
        return coalesce(get(boundaries_col, index).startswith(col("route")), lit(False))

    return (
        rows.withColumn(
            "range", _bisect_right(boundaries_col, len(boundaries), col("key"))
        )
        .repartitionById(len(boundaries) + 1, "range")
        .withColumns(
            {
                "opens": ~lag("content")
                .over(_range_window())
                .eqNullSafe(col("content")),
                "on_border": matches_boundary(col("range") - 1)
                | matches_boundary(col("range")),
            }
        )
    )


def _range_sort_key(content: Column) -> Column:
    """Build a fixed-width sort key: the leading bytes, then a hash to spread common prefixes."""
    return concat(
        rpad(
            F.hex(substring(content, 1, _SORT_KEY_PREFIX_BYTES)),
            2 * _SORT_KEY_PREFIX_BYTES,
            "0",
        ),
        lpad(F.hex(xxhash64(content)), 16, "0"),
    )


def _sample_range_boundaries(rows: DataFrame, ranges: int | None) -> list[str]:
    """Return sorted keys that split the rows into at most ``ranges`` partitions of similar weight.

    A row's weight is its size in bytes plus the average row size, so no partition gets much more
    than twice its share of rows or bytes. Rows are sampled in proportion to their weight, so even
    a few duplicates of a very long text are represented. The sample size is bounded, and the sample
    affects only partition balance.
    """
    row_bytes = octet_length(text_or_empty("row.text")).cast("long") + 1
    row_count, total_bytes = rows.agg(F.count("*"), F.sum(row_bytes)).first()
    if not row_count:
        return []
    ranges = ranges or max(
        settings.shuffle_partitions(rows.sparkSession),
        min(total_bytes // _RANGE_BYTES, _MAX_RANGES),
    )
    sample_size = min(ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    weight = (row_bytes / total_bytes + 1 / row_count) * sample_size / 2
    # Unlike ``sample``, this filter is pushed down below the text normalization.
    sampled_rows = rows.filter(
        F.abs(xxhash64("doc_id", "row.text") / 2.0**63) <= weight
    )
    estimated_weight = F.sum(greatest(weight, lit(1.0)))
    sample = (
        sampled_rows.groupBy("key")
        .agg(estimated_weight)
        .orderBy("key")
        .take(2 * sample_size)
    )
    split_points = _balanced_split_points([weight for _, weight in sample], ranges)
    return sorted({sample[index].key for index in split_points})


def _balanced_split_points(weights: list[float], n_partitions: int) -> list[int]:
    """Return indices that split the weights evenly, capping each weight at one partition's share."""
    remaining_weight, remaining_partitions = sum(weights), n_partitions
    for largest in sorted(weights, reverse=True)[:-1]:
        if largest > remaining_weight / remaining_partitions:
            remaining_weight, remaining_partitions = (
                remaining_weight - largest,
                remaining_partitions - 1,
            )
    cumulative = list(
        accumulate(
            min(weight, remaining_weight / remaining_partitions) for weight in weights
        )
    )
    return [
        bisect_right(cumulative, n * cumulative[-1] / n_partitions)
        for n in range(1, n_partitions)
        if cumulative
    ]


def _bisect_right(sorted_values: Column, length: int, key: Column) -> Column:
    """Count the values less than or equal to ``key`` using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_values, count + step - 1) <= key, count + step
        ).otherwise(count)

    steps = [2**power for power in range(length.bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), advance)


def _range_window() -> WindowSpec:
    return Window.partitionBy("range").orderBy("content", asc_nulls_last("doc_id"))


def _is_first_in_group() -> Column:
    group_window = Window.partitionBy("content").orderBy(
        asc_nulls_last("doc_id"), "range"
    )
    return row_number().over(group_window) == 1

"""Range partitioning of large ordered groups into slices of roughly equal size.

A sample of the rows is sorted by group and sort key, and boundaries are picked at even intervals.
A group containing multiple boundaries is too large for one task and is *split* at them. All other
groups stay unsplit, so the same boundaries handle any skew and any number of groups.

Boundaries are embedded in the query plan as literals. Slice assignment is therefore a pure function
of the row, deterministic across passes and task retries. Boundaries affect only load balancing,
never results, so they can be compact: each stores only a group hash and truncates long strings.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from tillwise import settings
from tillwise.functions.evaluation import with_pushdown_barrier
from tillwise.functions.names import to_sql_list, quoted
from tillwise.scratch import materialize

SLICE_COLUMN = "_slice"
SPLIT_COLUMN = "_split"

MAX_SLICES = 2**17
SLICES_PER_TASK = 8

_MIN_ROWS_PER_TASK = 75_000
_SAMPLES_PER_SLICE = 16
_BOUNDARY_TEXT_LENGTH = 64
_JSON_TIMESTAMP_OPTIONS = (
    "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX', "
    "'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
)

# A row-wise transformation that derives the rows to sort from the input DataFrame.
PrepareFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Ordering:
    """Grouping columns (``by``) and sort columns (``on``), sorted ascending with nulls first."""

    by: Sequence[str]
    on: Sequence[str]


class Slicer:
    """Assigns rows to slices using sorted boundaries, each a ``group`` hash and a JSON ``key``."""

    def __init__(
        self, ordering: Ordering, schema: StructType, boundaries: Sequence[Row]
    ):
        self.ordering = ordering
        self.count = len(boundaries) + 1
        boundary_counts = Counter(boundary.group for boundary in boundaries)
        self._split_groups = [
            group for group, count in boundary_counts.items() if count > 1
        ]
        self._cuts = [
            boundary.key
            for boundary in boundaries
            if boundary_counts[boundary.group] > 1
        ]
        field_types = [
            "bigint",
            *(schema[name].dataType.simpleString() for name in ordering.on),
        ]
        self._key_type = f"struct<{', '.join(f'k{i}: {dtype}' for i, dtype in enumerate(field_types))}>"

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a split-group flag (``SPLIT_COLUMN``) and a slice ID (``SLICE_COLUMN``).

        Within a split group, slice IDs increase with the sort order. Rows equal to a boundary get
        a dedicated odd ID. Any key hot enough to overload a task is a boundary, so callers can
        special-case those slices. An unsplit group gets an even ID derived from its hash, which
        lets a sort distinguish groups without comparing their keys.
        """
        split_groups_sql = ", ".join(f"{group}L" for group in self._split_groups)
        group_hash = _group_hash(self.ordering.by)
        is_split = (
            f"{group_hash} IN ({split_groups_sql})" if split_groups_sql else "false"
        )
        # Make the fields nullable to match the boundaries, or each comparison would cast the key.
        fields = [group_hash, *map(quoted, self.ordering.on)]
        key = _key([f"if({SPLIT_COLUMN}, {field}, NULL)" for field in fields])
        search_df = rows.selectExpr(
            "*",
            f"{is_split} AS {SPLIT_COLUMN}",
            f"if({SPLIT_COLUMN}, {key}, NULL) AS _key",
            "0 AS _node",
        )
        # Binary search, one projection per level, to count the boundaries smaller than the key.
        # Use bit shifts because overflow-checked arithmetic is slow for the JVM to compile.
        for level in reversed(range(len(self._cuts).bit_length())):
            pivots = self._literal(self._cuts[2**level - 1 :: 2 ** (level + 1)])
            next_node = f"shiftleft(_node, 1) | if(_key > get({pivots}, _node), 1, 0)"
            search_df = search_df.withColumn("_node", expr(next_node))
        on_boundary = f"if(_key = get({self._literal(self._cuts)}, _node), 1, 0)"
        slice_id = (
            f"shiftleft(if({SPLIT_COLUMN}, _node, {group_hash}), 1) | {on_boundary}"
        )
        # Block predicate pushdown: a filter expression would double in size at each search level.
        return search_df.withColumn(
            SLICE_COLUMN, with_pushdown_barrier(expr(slice_id))
        ).drop("_key", "_node")

    def _literal(self, boundary_keys: list[str]) -> str:
        """Return SQL for an array of keys. The JSON is hex-encoded to avoid escaping."""
        hex_json = f"[{','.join(boundary_keys)}]".encode().hex()
        return f"from_json(string(X'{hex_json}'), 'array<{self._key_type}>', {_JSON_TIMESTAMP_OPTIONS})"


def fit_slicers(
    df: DataFrame,
    prepare: PrepareFn,
    orderings: Sequence[Ordering],
    identity: Sequence[str],
    slices_per_task: int,
    size: int,
) -> list[Slicer]:
    """Fit one slicer per ordering of ``prepare(df)`` from a single sample of its ``size`` rows."""
    spark = df.sparkSession
    schema = prepare(df).schema
    num_slices, sample_size = _slice_and_sample_counts(spark, slices_per_task, size)
    if not sample_size:
        return [Slicer(ordering, schema, []) for ordering in orderings]
    sample_filter = sample_predicate(spark, identity, size, slices_per_task)
    candidates = _collect_boundary_candidates(
        prepare(df.filter(sample_filter)),
        orderings,
        sample_size,
        max(sample_size // num_slices, 1),
    )
    return [
        Slicer(
            ordering,
            schema,
            _select_boundaries(
                [row for row in candidates if row.number == i], num_slices
            ),
        )
        for i, ordering in enumerate(orderings)
    ]


def sample_predicate(
    spark: SparkSession,
    identity: Sequence[str],
    size: int,
    slices_per_task: int = SLICES_PER_TASK,
) -> str:
    """Return a SQL predicate that selects the boundary sample from a table of ``size`` rows.

    Rows are sampled by a hash of their ``identity`` columns. Unlike ``sample``, this filter can be
    pushed down below the parsing of other columns. ``MAX_SLICES`` bounds the sample size.
    """
    _, sample_size = _slice_and_sample_counts(spark, slices_per_task, size)
    if not sample_size:
        return "false"
    return f"abs(double(xxhash64({to_sql_list(identity)}))) <= {2**63 * sample_size / size:.17e}"


def _slice_and_sample_counts(
    spark: SparkSession, slices_per_task: int, size: int
) -> tuple[int, int]:
    if size < max(settings.SLICING_MIN_ROWS.value(spark), 1):
        return 1, 0
    num_tasks = min(
        max(size // _MIN_ROWS_PER_TASK, 1), settings.shuffle_partitions(spark)
    )
    num_slices = min(num_tasks * slices_per_task, MAX_SLICES)
    return num_slices, min(_SAMPLES_PER_SLICE * max(num_slices, 64), size)


def _collect_boundary_candidates(
    sample_df: DataFrame, orderings: Sequence[Ordering], size: int, step: int
) -> list[Row]:
    """Collect every ``step``-th key of the sample for each ordering, using a distributed sort."""
    keys = {
        f"key_{i}": _key(
            [
                _group_hash(ordering.by),
                *(_truncate_text(sample_df.schema[name]) for name in ordering.on),
            ]
        )
        for i, ordering in enumerate(orderings)
    }
    stacked_df = sample_df.selectExpr(
        "*", f"explode(sequence(0, {len(keys) - 1})) AS _n"
    ).selectExpr(
        "_n AS number",
        *[
            f"if(_n = {i}, {key}, NULL) AS {name}"
            for i, (name, key) in enumerate(keys.items())
        ],
    )
    num_partitions = size // _MIN_ROWS_PER_TASK + 1
    if num_partitions > 1:
        # Range partitioning reads its input twice, so materialize to avoid a second full scan.
        stacked_df = materialize(stacked_df)
    return (
        stacked_df.repartitionByRange(num_partitions, "number", *keys)
        .sortWithinPartitions("number", *keys)
        .filter(f"monotonically_increasing_id() % {step} = {step // 2}")
        .selectExpr(
            "number",
            f"coalesce({', '.join(f'{name}.k0' for name in keys)}) AS group",
            f"coalesce({', '.join(f'to_json({name}, {_JSON_TIMESTAMP_OPTIONS})' for name in keys)}) AS key",
        )
        .collect()
    )


def _select_boundaries(candidates: Sequence[Row], num_slices: int) -> list[Row]:
    return [
        candidates[i * len(candidates) // num_slices]
        for i in range(num_slices)
        if candidates
    ]


def _key(fields: Sequence[str]) -> str:
    return f"struct({', '.join(f'{field} AS k{i}' for i, field in enumerate(fields))})"


def _truncate_text(field: StructField) -> str:
    is_string = isinstance(field.dataType, StringType)
    return (
        f"left({quoted(field.name)}, {_BOUNDARY_TEXT_LENGTH})"
        if is_string
        else quoted(field.name)
    )


def _group_hash(columns: Sequence[str]) -> str:
    return f"xxhash64({to_sql_list(columns) or 0})"

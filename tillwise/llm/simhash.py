"""Near-duplicate detection by SimHash with deletion-variant signatures.

Fingerprints are split into ``d // 2 + 1`` segments, so any pair within Hamming distance ``d`` has a
segment that differs by at most one bit. Those segments are either equal or become equal when that
bit is treated as a wildcard. An equi-join on the single-wildcard variants therefore puts every
near-duplicate pair in a common *bucket*, where the full distance is verified.

A bucket is defined by bit masks: its members match on all bits outside the ``wild`` and ``free``
masks. Oversized buckets are split recursively on their free bits, which bounds the pairwise
comparisons per bucket without losing any pairs.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, count, explode, expr, lit

from tillwise.llm.batches import with_small_arrow_batches
from tillwise.llm.components import connected_components
from tillwise.llm.documents import select_hashed_texts, exclude_documents
from tillwise.scaling.joins import salted_join
from tillwise.scratch import materialize

_SEED = 42
_PASSAGE = re.compile(rb".{1,65536}\S*", re.DOTALL)
_BIT_MASKS = (*(1 << bit for bit in range(63)), -(1 << 63))
_ALL_BITS_MASK = sum(_BIT_MASKS)


def find_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Fingerprints are
    deduplicated first, so any number of identical documents becomes a single graph node.

    Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows each
    produce an output row. Rows with a null id are linked but do not determine the component id,
    so a component containing only null ids has a null ``component_id``.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(find_near_duplicate_pairs(nodes, max_distance))
    components = materialize(
        components.withColumnRenamed("node", "fingerprint").join(nodes, "fingerprint")
    )
    min_ids = components.groupBy("root").agg(F.min("first_id").alias("smallest_id"))
    labeled_nodes = salted_join(
        components.drop("first_id"), min_ids, ["root"], "inner", ["fingerprint"]
    )
    component_ids = nodes.join(labeled_nodes, "fingerprint", "left").select(
        "fingerprint", coalesce("smallest_id", "first_id").alias("component_id")
    )
    return salted_join(
        fingerprints, component_ids, ["fingerprint"], "inner", ["doc_id", "text_hash"]
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the rows of ``docs`` with the smallest id in their component, preserving all columns."""
    components = find_near_duplicates(docs, shingle, max_distance)
    return exclude_documents(docs, components.filter("NOT (doc_id <=> component_id)"))


def compute_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a signed 64-bit SimHash ``fingerprint`` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half of all shingles of ``shingle`` words, so ties resolve to 0. A text with
    fewer words is treated as a single shingle. Texts are never truncated.
    """
    if shingle < 1:
        raise ValueError("shingle must be positive")

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            binary_texts = batch["text"].cast(pa.large_binary())
            fingerprints = pa.array(
                [_compute_simhash(text.as_py(), shingle) for text in binary_texts],
                pa.int64(),
            )
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    return with_small_arrow_batches(select_hashed_texts(docs)).mapInArrow(
        fingerprint_partition, "doc_id long, text_hash long, fingerprint long"
    )


def find_near_duplicate_pairs(
    nodes: DataFrame, max_distance: int = 3, max_bucket_size: int = 256
) -> DataFrame:
    """Find all ``fingerprint`` pairs ``high > low`` within Hamming distance ``max_distance``.

    A pair is emitted once per matching segment. Buckets with more than ``max_bucket_size`` members
    are split further, which affects performance but not which pairs are found.
    """
    if not 0 <= max_distance < len(_BIT_MASKS):
        raise ValueError("max_distance must lie between 0 and 63")
    n_segments = max_distance // 2 + 1
    members = nodes.selectExpr(
        "fingerprint", f"{_ALL_BITS_MASK}L AS free", "0L AS wild"
    )
    is_oversized = (col("size") > max_bucket_size) & (bit_count("free") >= n_segments)
    free_masks, pair_dfs = {_ALL_BITS_MASK}, []
    while not pair_dfs or not members.isEmpty():
        segments = {free: _split_mask(free, n_segments) for free in free_masks}
        bucketed = materialize(_assign_buckets(members, segments, max_distance))
        pair_dfs.append(
            _verify_candidate_pairs(bucketed.filter(~is_oversized), max_distance)
        )
        members = bucketed.filter(is_oversized)
        free_masks = {
            free ^ segment
            for free, segment_masks in segments.items()
            for segment in segment_masks
        }
    return reduce(DataFrame.unionByName, pair_dfs)


def _compute_simhash(text: bytes, shingle: int) -> int:
    bit_votes = np.zeros(64, np.int64)
    for block in _iter_shingle_blocks(text, shingle):
        hashes = b"".join(map(xxhash.xxh64_digest, block, repeat(_SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def _iter_shingle_blocks(text: bytes, shingle: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles one passage at a time to limit memory use on long texts."""
    overlap, n_words = [], 0
    for passage in _PASSAGE.finditer(text):
        words = overlap + passage[0].lower().split()
        yield map(b" ".join, zip(*[words[offset:] for offset in range(shingle)]))
        n_words += len(words) - len(overlap)
        overlap = words[max(len(words) - shingle + 1, 0) :]
    if 0 < n_words < shingle:
        yield [b" ".join(overlap)]


def _assign_buckets(
    members: DataFrame, segments: Mapping[int, Sequence[int]], max_distance: int
) -> DataFrame:
    """Assign each fingerprint to the buckets it shares with others, with each bucket's ``size``.

    Variants are generated from distinct segment values. At most two values share a variant (one
    with the wildcard bit clear, one with it set), so the variant join cannot be skewed.
    """
    join_keys = ["value", "segment", "free", "wild"]
    segmented = (
        members.select(
            "fingerprint",
            "free",
            "wild",
            _explode_masks(segments, "free").alias("segment"),
        )
        .withColumn("free", expr("free ^ segment"))
        .withColumn("value", _fixed_bits())
    )
    value_counts = segmented.groupBy(*join_keys).agg(count("*").alias("size"))
    bits_by_segment = {
        segment: _get_set_bits(segment)
        for masks in segments.values()
        for segment in masks
    }
    variants = value_counts.filter(bit_count("wild") < max_distance).withColumn(
        "bit", _explode_masks(bits_by_segment, "segment")
    )
    cleared_variants = variants.filter("value & bit != 0").withColumn(
        "value", expr("value ^ bit")
    )
    wildcard_buckets = (
        variants.filter("value & bit = 0")
        .join(
            cleared_variants.withColumnRenamed("size", "other").hint("merge"),
            [*join_keys, "bit"],
        )
        .selectExpr(
            "explode(array(value, value | bit)) AS value",
            *join_keys[1:],
            "size + other AS size",
            "bit",
        )
    )
    exact_buckets = value_counts.filter("size > 1").withColumn(
        "bit", lit(0).cast("long")
    )
    return salted_join(
        segmented,
        exact_buckets.unionByName(wildcard_buckets),
        join_keys,
        "inner",
        spread_by=["fingerprint"],
    ).selectExpr("fingerprint", "free", "wild | bit AS wild", "size")


def _verify_candidate_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    """Return each bucket's pairs within ``max_distance`` that differ in every wildcard bit.

    Pairs that match on a wildcard bit are found in another bucket.
    """

    def select_join_side(alias: str) -> DataFrame:
        return members.select(
            _fixed_bits().alias("value"),
            "free",
            "wild",
            col("fingerprint").alias(alias),
        )

    return (
        select_join_side("high")
        .join(select_join_side("low"), ["value", "free", "wild"])
        .filter("high > low AND (high ^ low) & wild = wild")
        .filter(expr("bit_count(high ^ low)") <= max_distance)
        .select("high", "low")
    )


def _fixed_bits() -> Column:
    return expr("fingerprint & ~(free | wild)")


def _explode_masks(masks: Mapping[int, Sequence[int]], key: str) -> Column:
    """Look up the value of column ``key`` in ``masks`` and explode to one row per mask."""
    entries = [
        f"{mask}L, CAST(array({', '.join(f'{submask}L' for submask in submasks)}) AS array<long>)"
        for mask, submasks in masks.items()
    ]
    return explode(expr(f"map({', '.join(entries)})[{key}]"))


def _get_set_bits(mask: int) -> list[int]:
    return [bit for bit in _BIT_MASKS if mask & bit]


def _split_mask(mask: int, n_segments: int) -> list[int]:
    bits = _get_set_bits(mask)
    return [
        sum(bits[i * len(bits) // n_segments : (i + 1) * len(bits) // n_segments])
        for i in range(n_segments)
    ]

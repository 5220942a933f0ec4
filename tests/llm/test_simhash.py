import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    random_text,
    split_on_whitespace,
    read_stored_rows,
    table,
    collect_sorted_tuples,
)
from tillwise.llm import queries
from tillwise.llm.components import connected_components
from tillwise.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_pairs,
)


def reference_fingerprint(text):
    words = split_on_whitespace(text)
    shingles = [
        b" ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_reachable_nodes(start, get_neighbours):
    visited, frontier = {start}, {start}
    while (
        frontier := {
            neighbour for node in frontier for neighbour in get_neighbours(node)
        }
        - visited
    ):
        visited |= frontier
    return visited


def brute_force_components(docs):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    adjacency = {
        node: [other for _, other in fingerprints if (node ^ other).bit_count() <= 3]
        for _, node in fingerprints
    }
    for doc_id, fingerprint in fingerprints:
        component = find_reachable_nodes(fingerprint, adjacency.get)
        member_ids = [
            id for id, other in fingerprints if other in component and id is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(member_ids, default=None)


def test_query_matches_brute_force(spark, typical_dir):
    result_df = queries.near_duplicate_components(spark, typical_dir)
    expected = sort_rows(
        brute_force_components(
            read_stored_rows(typical_dir, "documents", "doc_id", "text")
        )
    )
    assert (
        collect_sorted_tuples(result_df, "doc_id", "fingerprint", "component_id")
        == expected
    )


def test_handles_edge_case_rows_and_large_near_duplicate_cluster(spark, tmp_path):
    rows = [
        *edge_case_rows(),
        *[(100 + n, f"{random_text(1, 300)} end{n % 40}") for n in range(200)],
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = list(brute_force_components(rows))
    result_df = queries.near_duplicate_components(spark, str(tmp_path))
    assert collect_sorted_tuples(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)
    assert len({row[2] for row in expected[-200:]}) < len(
        {row[1] for row in expected[-200:]}
    )

    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        row
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if doc_id == component_id
    )


@pytest.mark.parametrize(
    ("distance", "crowd"), [(3, 256), (3, 6), (0, 4), (1, 1), (5, 60)]
)
def test_finds_all_pairs_regardless_of_bucket_skew(spark, distance, crowd):
    rng = random.Random(distance)
    fingerprints = set()
    for flippable_bits in (range(64), range(56, 64), [0, 9, 30, 31, 32, 33, 50, 63]):
        centre = rng.getrandbits(64)
        for _ in range(120):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
            )
    signed = {value: value - (value >> 63 << 64) for value in fingerprints}
    nodes_df = table(
        spark, [(value,) for value in signed.values()], fingerprint=pa.int64()
    )
    assert set(
        collect_sorted_tuples(
            find_near_duplicate_pairs(nodes_df, distance, crowd), "low", "high"
        )
    ) == {
        tuple(sorted((signed[left], signed[right])))
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= distance
    }


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(0).sample(range(-200, 200), 400)
    edges = [*zip(path_nodes, path_nodes[1:]), *[(1300, n) for n in range(1000, 1300)]]
    edges += [(2000 + n, 2000 + (n + 1) % 9) for n in range(9)]
    edges_df = table(
        spark, [sorted(edge) for edge in edges], low=pa.int64(), high=pa.int64()
    )
    nodes_by_root = {-200: path_nodes, 1000: range(1000, 1301), 2000: range(2000, 2009)}
    assert collect_sorted_tuples(
        connected_components(edges_df), "node", "root"
    ) == sort_rows(
        (node, root) for root, nodes in nodes_by_root.items() for node in nodes
    )


def test_empty_input_returns_no_components(no_docs):
    assert find_near_duplicates(no_docs).count() == 0

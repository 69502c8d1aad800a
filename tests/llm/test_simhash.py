from __future__ import annotations

from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
import xxhash

from crashlens.llm import queries
from crashlens.llm.components import find_connected_components
from crashlens.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from crashlens.sources.tables import create_local_table, table
from tests.llm.samples import documents, prose, split_words
from tests.support import sorted_rows

LONG_TEXT = prose(1, 70_000)
ROWS = [
    (1, LONG_TEXT + " and more"),
    (2, LONG_TEXT.upper()),
    (3, None),
    (4, " \t"),
    (None, ""),
    (5, "Two\nwords"),
    (5, "Two\nwords"),
    (6, "two words"),
    (7, "É"),
    (8, "é"),
    (9, "four words tie on bits"),
]


def plain_fingerprint(text: str | None) -> int:
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    shingles = [
        " ".join(words[k : k + 3]) for k in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    return {node: min(group) for node, group in groups.items()}


def cluster_brute_force(ids, fingerprints, max_distance=3) -> dict:
    fingerprints = np.array(fingerprints, np.uint64)
    pairs = np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance)
    )
    return components(ids, ((ids[a], ids[b]) for a, b in pairs))


def test_assigns_fingerprints_and_clusters_to_edge_case_texts(spark):
    actual = sorted_rows(find_near_duplicates(documents(spark, ROWS)))
    expected = Counter((doc_id, plain_fingerprint(text)) for doc_id, text in ROWS)
    assert Counter((row[0], row[1] % 2**64) for row in actual) == expected
    assert [row[2] for row in actual] == [3, 1, 1, 3, 3, 5, 5, 5, 7, 8, 9]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in sorted_rows(deduplicated_df)] == [1, 3, 5, 7, 8, 9]


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"), [(3, 1024), (3, 150), (1, 2), (0, 1)]
)
def test_edges_match_brute_force_clusters_with_skewed_buckets(
    spark, max_distance, cell_rows
):
    rng = np.random.default_rng(max_distance)
    centres = np.repeat(rng.integers(-(2**63), 2**63, 101), [900] + [6] * 100)
    bit_flips = (rng.random((len(centres), 64)) < 0.05) @ (1 << np.arange(64))
    fingerprints = np.unique(centres ^ bit_flips)
    df = create_local_table(spark, zip(fingerprints.tolist()), "fingerprint long")
    actual = components(
        fingerprints.tolist(),
        sorted_rows(find_near_duplicate_edges(df, max_distance, cell_rows)),
    )
    assert actual == cluster_brute_force(
        fingerprints.tolist(), fingerprints.view(np.uint64), max_distance
    )


def test_chain_and_star_components_resolve_to_smallest_node(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 600))]
    edges_df = create_local_table(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, lower long"
    )
    expected = components({node for edge in edges for node in edge}, edges)
    assert sorted_rows(find_connected_components(edges_df)) == sorted(
        e for e in expected.items() if e[0] != e[1]
    )


def test_query_matches_brute_force(spark, tiny_dir):
    ids, texts = zip(
        *sorted_rows(table(spark, tiny_dir, "documents").select("doc_id", "text"))
    )
    fingerprints = list(map(plain_fingerprint, texts))
    cluster_ids = cluster_brute_force(ids, fingerprints)
    expected = [
        (doc_id, f"{bits:016x}", cluster_ids[doc_id])
        for doc_id, bits in zip(ids, fingerprints, strict=True)
    ]
    assert sorted_rows(queries.near_duplicates(spark, tiny_dir)) == expected

"""Test SimHash near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import documents, generate_text, smallest_id, read_rows
from tests.support.compare import row_multiset
from tests.support.frames import create_dataframe
from tillwatch.llm.near_copies import (
    assign_anchors,
    drop_near_copies,
    link_fingerprints,
)
from tillwatch.llm.queries import simhash_near_dedup


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def components(nodes, edges) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if src not in component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def flip_bits(fingerprint: int, bits) -> int:
    return (fingerprint % 2**64 ^ sum(1 << bit for bit in bits) ^ 2**63) - 2**63


def test_query_matches_brute_force(spark, as_large, corpus):
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in read_rows(corpus)]
    fingerprints = [fp for _, fp in rows]
    clusters = components(fingerprints, brute_force_pairs(fingerprints, 4))
    expected = Counter(
        (
            doc_id,
            f"{fp:016x}",
            smallest_id(i for i, other_fp in rows if other_fp in clusters[fp]),
        )
        for doc_id, fp in rows
    )
    assert row_multiset(simhash_near_dedup(spark, corpus)) == expected


@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_links_exactly_the_pairs_within_max_distance(spark, max_distance):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(600)]
    fingerprints = {
        *centres,
        *(flip_bits(c, rng.sample(range(64), rng.randint(3, 5))) for c in centres),
    }
    edges_df = link_fingerprints(
        create_dataframe(spark, "fingerprint bigint", zip(fingerprints)), max_distance
    )
    expected = brute_force_pairs(fingerprints, max_distance)
    assert set(map(frozenset, edges_df.collect())) == set(map(frozenset, expected))


def test_tiling_skewed_bucket_preserves_components_with_fewer_edges(spark):
    rng = random.Random(0)
    noisy_bits = [0, 9, *range(32, 64)]
    fingerprints = {
        flip_bits(12345, rng.sample(noisy_bits, rng.randint(2, 7))) for _ in range(1500)
    }
    df = create_dataframe(spark, "fingerprint bigint", zip(fingerprints))
    edges = link_fingerprints(df, tile_residents=16).collect()
    reference_edges = brute_force_pairs(fingerprints, 4)
    assert components(fingerprints, edges) == components(fingerprints, reference_edges)
    assert len(set(edges)) < len(reference_edges) / 2


def test_assigns_fingerprint_to_codewords_within_radius_plus_threshold(spark):
    assignments = assign_anchors(
        create_dataframe(spark, "fingerprint bigint", [(0,)]), 4
    ).collect()
    assert Counter(
        (row.anchor >> 31, (row.anchor % 2**31).bit_count()) for row in assignments
    ) == {
        (0, 0): 1,
        (0, 3): 155,
        (1, 0): 1,
    }


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text("original", 3000)
    other = generate_text("other", 50)
    rows = [
        (5, text),
        (5, text),
        (3, f"{text} more"),
        (None, text.replace("a", "A")),
        (9, other),
    ]
    docs = documents(spark, [*rows, (9, other), (12, None), (11, " ")])
    deduped_df = drop_near_copies(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [3, 9, 11]

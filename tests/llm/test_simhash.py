import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from spanmill.llm import queries
from spanmill.llm.components import connected_components
from spanmill.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.corpus import create_df, generate_text, read_table_rows
from tests.support import data_dir, collect_sorted


def reference_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def test_query_matches_brute_force(spark):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_table_rows("documents", "sf0.1")
    }
    ids = np.array(list(fingerprints))
    bits = np.array(list(fingerprints.values()), np.uint64)
    near_pairs = [
        (a, b)
        for a in fingerprints
        for b in ids[np.bitwise_count(bits ^ fingerprints[a]) <= 3].tolist()
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in near_pairs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in find_connected_components(fingerprints, near_pairs)
        for doc_id in group
    ]
    assert collect_sorted(queries.near_duplicates(spark, data_dir("sf0.1"))) == sorted(
        expected
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    fixed_mask = 0
    while (
        len(free_bits := [1 << bit for bit in range(64) if not fixed_mask >> bit & 1])
        > radius
    ):
        masks = build_covering_masks(radius, fixed_mask)
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in itertools.combinations(free_bits, radius)
        )
        fixed_mask = min(masks, key=int.bit_count)


def test_oversized_buckets_preserve_connectivity(spark, no_broadcasts):
    rng = random.Random(9)
    flippable_bits = rng.sample(range(63), 26)
    base_fingerprint = -rng.getrandbits(62)
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 9)))
        for _ in range(700)
    }
    near_pairs = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 3
    ]
    edges = collect_sorted(
        find_spanning_edges(
            create_df(spark, zip(fingerprints), "fingerprint long"),
            radius=3,
            max_bucket=8,
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, near_pairs
    )
    assert len(edges) < len(near_pairs) / 4


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, settings, no_broadcasts
):
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 300)]
        + [(1_000, 1_001)]
    )
    random.Random(9).shuffle(edges)
    labels = collect_sorted(
        connected_components(create_df(spark, edges, "node long, other long"))
    )
    nodes = set(itertools.chain(*edges))
    assert len(labels) == len(nodes) and len({label for _, label in labels}) == 3
    assert find_connected_components(nodes, labels) == find_connected_components(
        nodes, edges
    )


def test_edge_case_rows(spark, no_broadcasts):
    long_text = generate_text("long", 100_000)
    rows = [
        (None, "Two words"),
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "two\nWORDS"),
        (4, "two\nWORDS"),
        (5, "Étwo words"),
    ]
    rows += [
        (6, long_text),
        (7, long_text + " more"),
        (7, "of its own"),
        (8, "a b c d"),
    ]
    documents = create_df(
        spark,
        rows,
        clashing=[
            "fingerprint",
            "component_id",
            "label",
            "salt",
            "text_hash",
            "own_key",
        ],
    )
    assert Counter(
        collect_sorted(find_near_duplicate_groups(documents).drop("text_hash"))
    ) == Counter(
        (doc_id, (reference_fingerprint(text or "") + 2**63) % 2**64 - 2**63, component)
        for (doc_id, text), component in zip(
            rows, [4, 1, 1, 1, 4, 4, 5, 6, 6, 7, 8], strict=True
        )
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert [row[0] for row in collect_sorted(deduplicated_df)] == [1, 4, 4, 5, 6, 7, 8]
    assert deduplicated_df.filter("doc_id = 7").first().text == "of its own"


def test_empty_input(spark):
    assert find_near_duplicate_groups(create_df(spark, [])).collect() == []

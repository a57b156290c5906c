"""Tests for SimHash fingerprints, similar pairs and connected components, checked against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from hostpulse.llm.components import connected_components
from hostpulse.llm.simhash import (
    drop_near_duplicates,
    find_similar_pairs,
    hamming_ball,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_rows_kept,
    make_edge_case_rows,
    documents,
    generate_text,
)
from tests.support import make_df

ALL_BITS = 2**64 - 1


def simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {frozenset(component) for component in components.values()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    base_words = generate_text("base", 900).split()
    edited_rows = [
        (n, " ".join([*base_words[: n * 20], "other", *base_words[n * 20 + 1 :]]))
        for n in range(40)
    ]
    short_rows = list(
        enumerate(["One", "oNE\x0b", "one two", "É", "é", "a b c d", "a\x1cb\xa0c"], 50)
    )
    rows = (
        make_edge_case_rows(4_000)
        + edited_rows
        + short_rows
        + [(n, "a hot copy") for n in range(100, 400)]
    )
    fingerprints = [simhash(text) for _, text in rows]
    expected, canonical_rows = [], []
    for component in find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 2)
    ):
        members = [
            (row, value)
            for row, value in zip(rows, fingerprints, strict=True)
            if value in component
        ]
        canonical_rows.append(
            min((row for row, _ in members), key=lambda row: (row[0] is None, row[0]))
        )
        expected += [(row[0], value, canonical_rows[-1][0]) for row, value in members]
    docs_df = documents(spark, rows)
    actual = [
        (r.doc_id, r.fingerprint & ALL_BITS, r.component_id)
        for r in near_duplicate_groups(docs_df).collect()
    ]
    assert Counter(actual) == Counter(expected) and len(canonical_rows) < len(
        set(fingerprints)
    )
    assert_rows_kept(drop_near_duplicates(docs_df), docs_df, canonical_rows)


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 999), (1, 999), (2, 999), (2, 12), (3, 999)]
)
def test_finds_all_similar_pairs_in_dense_clusters(spark, distance, bucket_limit):
    rng = random.Random(distance)
    masks = hamming_ball(64, 1)
    centres = [0, -1, rng.getrandbits(63)]
    fingerprints = {
        c ^ rng.choice(masks) ^ rng.choice(masks) ^ rng.choice(masks[::16])
        for c in centres * 150
    }
    fingerprints_df = make_df(
        spark, "fingerprint long", [{"fingerprint": value} for value in fingerprints]
    )
    assert sorted(
        find_similar_pairs(fingerprints_df, distance, bucket_limit).collect()
    ) == find_near_duplicate_pairs(fingerprints, distance)


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(2, 300)]
    edges += [tuple(rng.sample(range(1_000, 1_400), 2)) for _ in range(220)]
    edges_df = make_df(
        spark,
        "left long, right long",
        [{"left": left, "right": right} for left, right in edges],
    )
    roots = connected_components(edges_df, edges_per_task=70).collect()
    actual = {
        frozenset(row.node for row in roots if row.root == root)
        for root in {row.root for row in roots}
    }
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    ) and len(roots) == sum(map(len, actual))


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64

from millpond.llm import simhash
from millpond.llm.components import connected_components
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    generate_text,
    compute_component_min_ids,
    table,
    with_duplicate_and_null_ids,
    generate_words,
)


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"tree_nodes": 24, "broadcast_nodes": 0}],
    ids=["broadcast", "crowded"],
)
def test_groups_match_brute_force_comparison(spark, staging, options):
    base_words = generate_words(1, 400)
    variants = [
        " ".join([*base_words[:i], "changed", *base_words[i + 1 :]])
        for i in range(0, 400, 3)
    ]
    rows = with_duplicate_and_null_ids(
        [
            *EDGE_CASE_TEXTS,
            "two words",
            "a b c d",
            *variants,
            generate_text(2, 40_000),
            generate_text(3, 80),
            generate_text(4, 80),
        ]
    )
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    ids = [doc_id for doc_id, _ in rows]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    result = simhash.near_duplicate_groups(
        table(spark, rows), staging, **options
    ).collect()

    actual = Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in result
    )
    assert actual == Counter(
        zip(ids, fingerprints, compute_component_min_ids(ids, edges))
    )


def test_empty_input_returns_no_groups(spark, staging):
    assert simhash.near_duplicate_groups(table(spark, []), staging).count() == 0


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 1023) | st.integers(2**64 - 64, 2**64 - 1), min_size=1),
    st.integers(0, 4),
)
def test_tree_search_returns_exactly_the_fingerprints_within_radius(values, radius):
    fingerprints = np.array(list(values), np.uint64)
    queries = fingerprints ^ np.uint64(5)
    matches = simhash.search_tree(
        fingerprints, simhash.build_tree(fingerprints), queries, radius
    )
    assert sorted(zip(*matches)) == sorted(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark, staging):
    chain = np.random.default_rng(1).permutation(40).tolist()
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50, 99)), (45, 45)]
    nodes_df = spark.range(100).selectExpr("id AS node", "1000 - id AS first_id")
    components_df = connected_components(
        nodes_df, spark.createDataFrame(edges, "node bigint, root bigint"), staging
    )
    expected = compute_component_min_ids([1000 - node for node in range(100)], edges)
    assert collect_row_counts(components_df.select("node", "component_id")) == Counter(
        enumerate(expected)
    )

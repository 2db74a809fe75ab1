"""Compare location ancestor chains with a reference traversal on graphs with cycles and dangling parents."""

import random

import pytest

from millpond.operators import hierarchy
from tests.made_up import make_dataframe

type Tree = dict[str, tuple[str | None, str]]


def make_random_hierarchy() -> Tree:
    rng = random.Random(3)
    parents = [None, "unknown", *map(str, range(150))]
    return {str(i): (rng.choice(parents), rng.choice("abcdef")) for i in range(150)}


def make_deep_hierarchy() -> Tree:
    """Build a long chain and a long cycle, each with a second location type only at its far end."""
    chain = {f"l{i}": (f"l{i + 1}", "flwc") for i in range(130)}
    cycle = {f"r{i}": (f"r{(i + 1) % 40}", "flwc" if i else "block") for i in range(40)}
    return {**chain, "l130": (None, "state"), **cycle}


def get_ancestor_chain(tree: Tree, start_id: str) -> list[str]:
    chain = [start_id]
    while (parent := tree[chain[-1]][0]) in tree and parent not in chain:
        chain.append(parent)
    return chain


@pytest.fixture(params=[make_random_hierarchy, make_deep_hierarchy])
def tree(request) -> Tree:
    return request.param()


@pytest.fixture
def locations(spark, tree):
    rows = [(location_id, *details) for location_id, details in tree.items()]
    return make_dataframe(
        spark, rows, "location_id string, parent_id string, location_type string"
    )


def test_ancestor_chains_match_reference_traversal(tree, locations, scratch):
    actual = {
        row.location_id: row.chain
        for row in hierarchy.build_ancestor_chains(locations, scratch).collect()
    }
    assert actual == {start_id: get_ancestor_chain(tree, start_id) for start_id in tree}


def test_each_level_resolves_to_nearest_location(tree, locations, scratch):
    rows = hierarchy.get_nearest_levels(locations, scratch).collect()
    assert sorted(row.location_id for row in rows) == sorted(tree)
    for row in rows:
        farthest_first = reversed(
            list(enumerate(get_ancestor_chain(tree, row.location_id)))
        )
        assert row.levels == {
            tree[ancestor_id][1]: (distance, ancestor_id)
            for distance, ancestor_id in farthest_first
        }
        assert row.location_type == tree[row.location_id][1]

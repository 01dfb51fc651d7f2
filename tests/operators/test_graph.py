import random
from itertools import pairwise

import pytest

from tests.support import assert_rows
from trialtide.operators.checks import DataQualityError
from trialtide.operators.graph import connected_components, resolve_roots


def brute_force_roots(memberships):
    groups = []
    for key in {key for _, key in memberships if key is not None}:
        group = {node for node, node_key in memberships if node_key == key}
        overlapping = [other for other in groups if other & group]
        groups = [other for other in groups if other not in overlapping] + [
            group.union(*overlapping)
        ]
    return [(node, min(group)) for group in groups for node in group - {min(group)}]


def test_components_match_brute_force_for_chains_hub_and_random_links(table):
    rng = random.Random(0)
    paths = list(range(200)), rng.sample(range(200, 400), 200)
    memberships = [
        (node, str(link)) for path in paths for link in pairwise(path) for node in link
    ]
    memberships += [(node, "hub") for node in range(400, 700)]
    memberships += [
        (rng.randrange(690, 1000), str(rng.randrange(300))) for _ in range(400)
    ]
    memberships += [(0, None), (399, None), *memberships[:20]]
    roots = connected_components(
        table(memberships, "node int, key string"), "node", "key"
    )
    assert_rows(roots, brute_force_roots(memberships))


def test_isolated_nodes_have_no_root(table):
    memberships = table([(1, "a"), (1, "a"), (2, "b")], "node int, key string")
    assert_rows(connected_components(memberships, "node", "key"), [])


@pytest.mark.parametrize("length", [0, 1, 70])
def test_parent_chains_resolve_to_root(table, length):
    links = table([(n + 1, n) for n in range(length)], "node int, parent int")
    assert_rows(
        resolve_roots(links, "node", "parent"),
        [(n + 1, 0, n + 1) for n in range(length)],
    )


def test_resolve_roots_raises_on_cycle(table):
    with pytest.raises(DataQualityError, match="circle"):
        resolve_roots(
            table([(1, 2), (2, 1), (3, 4)], "node int, parent int"), "node", "parent"
        )

import random

from tests.support import assert_rows, constrained_groups_reference
from trialtide.operators import constrained_groups as operator

LINKS = "one int, other int, turn int"
PAIRS = "one int, other int"


def run_constrained_groups(table, links, cannot_link):
    links_df = table([(*link, position) for position, link in enumerate(links)], LINKS)
    return operator.constrained_groups(links_df, table(cannot_link, PAIRS), "node")


def test_groups_match_sequential_reference(table):
    rng, links, cannot_link = random.Random(0), [], []
    for graph_id in range(150):
        nodes = range(10 * graph_id, 10 * graph_id + rng.randint(2, 9))
        links += [rng.choices(nodes, k=2) for _ in range(rng.randint(1, 14))]
        cannot_link += [rng.sample(nodes, 2) for _ in range(rng.randint(0, 4))]
    rng.shuffle(links)
    groups = constrained_groups_reference(range(1500), links, cannot_link)
    assert_rows(
        run_constrained_groups(
            table, [*links, (None, 1)], [*cannot_link, (1, 1), (None, 2), (3, 9999)]
        ),
        [(node, min(group)) for node, group in groups.items() if node != min(group)],
    )


def test_hub_with_many_cannot_link_constraints_resolves_in_one_pass(table, monkeypatch):
    calls, original_fn = [], operator._certain_links
    monkeypatch.setattr(
        operator,
        "_certain_links",
        lambda edges: calls.append(edges) or original_fn(edges),
    )
    cannot_link = [
        pair for leaf in range(3, 3000, 3) for pair in ((0, leaf), (leaf + 1, leaf + 2))
    ]
    result = run_constrained_groups(
        table, [(0, leaf) for leaf in range(3, 3000)], cannot_link
    )
    assert_rows(result, [(leaf, 0) for leaf in range(4, 3000, 3)])
    assert len(calls) == 1


def test_empty_links_produce_no_groups(table):
    assert run_constrained_groups(table, [], [(1, 2)]).collect() == []

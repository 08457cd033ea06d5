import random

import pytest

from starmart.operators.hierarchy import find_root_nodes
from tests.support import collect_sorted_rows


def walk_to_root(parents, start_node):
    path = [start_node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    last_parent = parents[path[-1]]
    root = min(path[path.index(last_parent) :]) if last_parent in parents else path[-1]
    return start_node, root, path.index(root)


def generate_random_parents(seed):
    rng = random.Random(seed)
    return {node: rng.choice([None, 999, node, *range(300)]) for node in range(300)}


HIERARCHY_CASES = {
    "lone heads": {1: None, 2: 2, 3: 99},
    "long chain": {node: node + 1 for node in range(130)},
    "loop of eight": {node: (node + 1) % 8 for node in range(8)},
    "smaller ids leading into a loop": {
        1: 2,
        2: 30,
        10: 20,
        20: 30,
        30: 10,
        40: 41,
        41: 40,
    },
    "long tail into a long loop": {node: node - 1 for node in range(1, 90)} | {0: 37},
    "random": generate_random_parents(5),
}


@pytest.mark.parametrize("shape", HIERARCHY_CASES)
def test_roots_and_depths_match_reference_traversal(frame, shape):
    parents = HIERARCHY_CASES[shape]
    roots_df = find_root_nodes(
        frame("id bigint, payer bigint", *parents.items()), "id", "payer"
    )
    assert collect_sorted_rows(roots_df) == [
        walk_to_root(parents, node) for node in sorted(parents)
    ]

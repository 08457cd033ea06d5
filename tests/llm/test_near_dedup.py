import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starmart.llm.bag_minhash import ShingleBags
from starmart.llm.near_dedup import NearDedupSettings, find_near_duplicates
from starmart.llm.support.arrays import mix
from tests.llm.corpus import (
    DOCS_SCHEMA,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
    replace_words,
)
from tests.support import sort_rows, collect_sorted_rows


def signatures(*weights, size):
    weights = np.array(weights)
    bag_indices, shingle_ids = np.nonzero(weights)
    return ShingleBags(
        len(weights), bag_indices, mix(shingle_ids), weights[weights > 0]
    ).signatures(size)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [2]),
        ([3], [4]),
        ([5, 1, 0], [7, 0, 1]),
        ([1_000_000, 30], [600_000, 50_000]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([*range(50)], [*range(50, 0, -1)]),
        ([4, 0], [0, 4]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    first, second = signatures(one, other, size=20_000)
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert np.mean(first == second) == pytest.approx(similarity, abs=0.012)


def test_signature_is_independent_of_other_bags_in_batch():
    batch_signatures = signatures([1, 0, 0], [2, 9, 1], [0, 0, 700], size=64)
    assert np.array_equal(batch_signatures[1], signatures([2, 9, 1], size=64)[0])


def shingles(text):
    words = text.split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


@pytest.mark.parametrize(
    "search",
    [
        NearDedupSettings(),
        *(NearDedupSettings(proposal_block=1, tile_side=side) for side in (8, 1)),
    ],
    ids=["usual", "tiled", "crowded"],
)
def test_groups_match_brute_force_pairwise_comparison(frame, as_if_large, search):
    rng, texts = random.Random(6), []
    for seed, (length, num_copies) in enumerate(
        [(62, 6), (66, 6), (100, 70), (130, 8), (600, 6)]
    ):
        for copy_index in range(num_copies):
            edit_positions = rng.sample(range(length), rng.randrange(1 + length // 30))
            text = generate_text(seed, length + rng.randrange(6))
            texts.append(replace_words(text, edit_positions, f"z{copy_index % 3}z"))
    texts += [
        replace_words(generate_text(9, 200), range(0, 20 * step, 10))
        for step in range(10)
    ]
    texts += [
        f"{generate_text(10, 30)} {generate_text(seed, 12)}" for seed in range(20, 50)
    ]
    texts += [
        f"{generate_text(10, 30)} {generate_text(seed, 15)}" for seed in range(20, 30)
    ]
    texts += ["la " * count for count in (20, 100, 110, 300)]

    bags = dict(enumerate(map(shingles, texts)))
    edges = [
        (a, b)
        for a, b in combinations(bags, 2)
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total()
    ]
    groups = find_connected_components(bags, edges)
    expected = [(n, max(groups[n]), len(groups[n]), n == max(groups[n])) for n in bags]
    assert (
        collect_sorted_rows(
            find_near_duplicates(frame(DOCS_SCHEMA, *enumerate(texts)), search)
        )
        == expected
    )


def test_groups_edge_case_rows(frame):
    long_text = generate_text(1, 100_000)
    threshold_text = generate_text(2, 14)
    cases = [
        (1, None, 2, 2, False),
        (2, "", 2, 2, True),
        (3, "?!", 3, 1, True),
        (4, "Two words", 5, 3, False),
        (5, "two, WORDS!", 5, 3, True),
        (None, "two words", 5, 3, False),
        (6, "twice", 6, 2, False),
        (6, "twice", 6, 2, True),
        (7, long_text, 8, 2, False),
        (8, replace_words(long_text, range(0, 100_000, 100)), 8, 2, True),
        (9, f"{generate_text(1, 50_000)} {generate_text(3, 50_000)}", 9, 1, True),
        (10, threshold_text, 11, 2, False),
        (11, threshold_text.rsplit(maxsplit=2)[0], 11, 2, True),
    ]
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, *[case[:2] for case in cases])
    )
    assert collect_sorted_rows(find_near_duplicates(docs_df)) == sort_rows(
        (n, *group) for n, _, *group in cases
    )

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.edit_distance import EditRule, banded_edit_distances
from starmart.llm.line_dedup import drop_duplicate_lines, find_duplicate_lines
from starmart.llm.support.words import CodePointBatch
from tests.llm.corpus import (
    DOCS_SCHEMA,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def levenshtein(one, other):
    costs = list(range(len(other) + 1))
    for i, char in enumerate(one, start=1):
        prev_costs, costs = costs, [i]
        for j, other_char in enumerate(other):
            substitution_cost = prev_costs[j] + (char != other_char)
            costs.append(min(costs[-1] + 1, prev_costs[j + 1] + 1, substitution_cost))
    return costs[-1]


def edited(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        char = rng.choice(["", "a", "b", "😀"])
        text = text[:pos] + char + text[pos + rng.randrange(2) :]
    return text


def generate_similar_pairs(seed):
    """Return a flat list of similar string pairs (shorter first) and each pair's edit distance."""
    rng, strings = random.Random(seed), []
    for _ in range(1_200):
        text = "".join(rng.choices("ab😀", k=rng.randrange(70)))
        strings += sorted([text, edited(text, rng.randrange(9), rng)], key=len)
    return strings, np.array([*map(levenshtein, strings[::2], strings[1::2])])


@pytest.mark.parametrize("band", [0, 1, 3, 15])
def test_banded_distances_match_levenshtein_within_band(band):
    strings, expected = generate_similar_pairs(band)
    code_points = CodePointBatch.of(pa.array(strings))
    pair_indices = np.flatnonzero(np.diff(code_points.lengths)[::2] <= band)
    actual = banded_edit_distances(
        code_points, 2 * pair_indices, 2 * pair_indices + 1, band
    )
    assert np.array_equal(
        np.minimum(actual, band + 1), np.minimum(expected[pair_indices], band + 1)
    )


@pytest.mark.parametrize(
    "rule", [EditRule(), EditRule(1, 3), EditRule(2, 5), EditRule(6, 3)]
)
def test_probe_keys_miss_at_most_one_index_key_per_allowed_edit(rule):
    strings, distances = generate_similar_pairs(rule.max_edits)
    code_points = CodePointBatch.of(pa.array(strings))
    allowed_edits = rule.allowed(code_points.lengths)[::2]
    for index_keys, probe_keys in (
        rule.segment_keys(code_points),
        rule.piece_keys(code_points),
    ):
        for pair in np.flatnonzero((distances > 0) & (distances <= allowed_edits)):
            keys = {*index_keys[2 * pair]} - {0}
            assert (
                len(keys - {*probe_keys[2 * pair + 1]})
                <= allowed_edits[pair]
                < len(keys)
            )


@pytest.mark.parametrize("tile_side", [2, 256])
def test_clusters_and_degrees_match_brute_force_comparison(
    frame, as_if_large, tile_side
):
    rng = random.Random(5)
    base_lines = [
        generate_text(seed, num_words)[:45]
        for seed, num_words in enumerate([1, 2, 3, 3, 4, 5, 7])
    ]
    lines = [edited(rng.choice(base_lines), rng.randrange(5), rng) for _ in range(220)]
    lines += [f"Page {number} of the index" for number in range(85, 135)]
    posts = [f"Posted by a reader {generate_text(seed, 7)}"[:46] for seed in range(40)]
    lines += posts + [edited(post, rng.randrange(5), rng) for post in posts[:20]]
    rng.shuffle(lines)
    occurrences = [
        (divmod(index, 6), line) for index, line in enumerate(lines) if line.strip()
    ]

    edges = [
        (shorter, longer)
        for shorter, longer in combinations(
            sorted({line for _, line in occurrences}, key=len), 2
        )
        if len(longer) - len(shorter) <= 3
        and levenshtein(shorter, longer) <= min(3, len(shorter) // 10)
    ]
    components = find_connected_components(lines, edges)
    degrees = Counter(line for edge in edges for line in edge)
    expected = []
    for pos, line in occurrences:
        cluster_positions = [
            other_pos for other_pos, text in occurrences if text in components[line]
        ]
        if len(cluster_positions) > 1:
            expected.append(
                (
                    *pos,
                    *cluster_positions[0],
                    degrees[line],
                    pos == cluster_positions[0],
                )
            )

    docs = frame(
        DOCS_SCHEMA, *[(n, "\n".join(lines[6 * n : 6 * n + 6])) for n in range(55)]
    )
    assert (
        collect_sorted_rows(find_duplicate_lines(docs, tile_side=tile_side)) == expected
    )


def test_preserves_edge_case_rows_and_removes_only_duplicate_lines(frame):
    long_line = generate_text(1, 30_000)
    cases = [
        (None, "the first of its kind", "the first of its kind", 0),
        (1, None, "", 0),
        (2, "yes\n\n \nthe first of its kin\nyes\nyep\n", "yes\n\n \nyep\n", 2),
        *[(3, "a repeated row\nyes", "a repeated row", 1)] * 2,
        (4, "yep", "", 1),
        (5, long_line, long_line, 0),
        (6, f"X{long_line[1:-1]}YZ\nown", "own", 1),
        (7, f"1234{long_line}", f"1234{long_line}", 0),
    ]
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, *[case[:2] for case in cases]))
    actual = collect_sorted_rows(
        drop_duplicate_lines(docs), "doc_id", "text", "removed_lines"
    )
    assert actual == [(doc_id, *expected) for doc_id, _, *expected in cases]


def test_empty_input_returns_no_rows(frame):
    assert drop_duplicate_lines(frame(DOCS_SCHEMA)).collect() == []

"""Test data and helpers for the corpus tests. All words and documents are synthetic."""

import random
from collections.abc import Hashable, Iterable
from itertools import product

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba do fi gu ké lo mi nu pa ri so tü".split()
VOCABULARY = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key kept row node digest score keep_id group_id size salt position document lines seed"
    " findings found host path rule verdict number end target"
).split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate random text that shares no passage with text generated from another seed."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def replace_words(text: str, positions: Iterable[int], prefix: str = "zz") -> str:
    """Return ``text`` with the words at ``positions`` replaced by placeholder tokens."""
    position_set = set(positions)
    words = enumerate(text.split())
    return " ".join(
        f"{prefix}{pos}" if pos in position_set else word for pos, word in words
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal column names."""
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS], "1 AS `a.b`"
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components

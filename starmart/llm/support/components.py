"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.support.batches import map_batches
from starmart.llm.support.skew import look_up
from starmart.sources.files import ScratchFolder

# Maximum number of edges that one task resolves in memory, at 16 bytes each.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame,
    scratch: ScratchFolder,
    edges_per_task: int = EDGES_PER_TASK,
    level: int = 0,
) -> DataFrame:
    """Label every ``node`` in ``edges`` (a, b) with its ``component``, the id of one member node.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node merges into the node
    with the lowest hash among itself and its neighbours, which shrinks any graph by a constant
    factor per level. Once at most ``edges_per_task`` edges remain, a single task resolves them.
    """
    ordered_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges = scratch.store(ordered_edges.where(F.col("a") != F.col("b")).distinct())
    if edges.count() <= edges_per_task:
        return scratch.store(
            map_batches(
                edges.coalesce(1),
                _resolve_local_components,
                "node long, component long",
            )
        )

    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(endpoint, F.lit(level)), F.col(endpoint).alias("node"))
            for endpoint in "ab"
        )
    )
    leaders = scratch.store(
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lower")
        )
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("leader"))
    )
    half_contracted = look_up(edges, leaders.toDF("a", "leader_a"), ["a"], "b").select(
        "leader_a", "b"
    )
    contracted = look_up(
        scratch.store(half_contracted), leaders.toDF("b", "leader_b"), ["b"], "leader_a"
    )
    leader_components = connected_components(
        contracted.select("leader_a", "leader_b").toDF("a", "b"),
        scratch,
        edges_per_task,
        level + 1,
    )
    labelled = look_up(
        leaders,
        leader_components.toDF("leader", "component"),
        ["leader"],
        "node",
        "left",
    )
    component = F.coalesce("component", "leader").alias("component")
    return scratch.store(labelled.select("node", component))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps each element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _resolve_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_sets(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})

"""Resolve parent-child hierarchies of any depth, including cycles, by pointer jumping.

Each node holds a pointer to an ancestor. Every iteration replaces it with that ancestor's pointer,
doubling the distance covered, so a chain of a million edges takes twenty iterations. Resolved
nodes leave the active set, and each iteration is checkpointed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import union_all
from starmart.operators.joins import join_many_to_one
from starmart.session import checkpoint_and_measure


def find_root_nodes(
    hierarchy_df: DataFrame, node_column: str, parent_column: str
) -> DataFrame:
    """Return each node's root as ``head``, and its ``depth`` below that root.

    A node is a root if its parent is itself, null or unknown. In a cycle, the smallest node becomes
    the root and its parent edge is ignored. ``hierarchy_df`` must have one row per node.
    """
    edges_df = hierarchy_df.select(
        F.col(node_column).alias("node"), F.col(parent_column).alias("parent")
    )
    known_nodes_df = edges_df.select(
        F.col("node").alias("parent"), F.lit(True).alias("known")
    )
    is_root = F.col("known").isNull() | (F.col("parent") == F.col("node"))
    resolved_df, cyclic_df = _resolve_roots(
        join_many_to_one(edges_df, known_nodes_df, "parent").withColumn(
            "is_head", is_root
        )
    )
    if cyclic_df is not None:
        # Break each cycle at its smallest node, the only one that is its own minimum ancestor.
        acyclic_df = cyclic_df.withColumn(
            "is_head", F.col("least_ahead") == F.col("node")
        )
        resolved_df = resolved_df.unionByName(_resolve_roots(acyclic_df)[0])
    return resolved_df.select(
        F.col("node").alias(node_column), F.col("pointer").alias("head"), "depth"
    )


def _resolve_roots(edges_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split the nodes into those that reach a root and those, if any, that lead into a cycle.

    Iteration stops once no further node is resolved and no node finds a smaller ancestor. At that
    point ``least_ahead`` holds the minimum ancestor of each unresolved node.
    """
    pointer = F.when(F.col("is_head"), F.col("node")).otherwise(F.col("parent"))
    active_df = edges_df.select(
        "node",
        "parent",
        pointer.alias("pointer"),
        (~F.col("is_head")).cast("bigint").alias("depth"),
        pointer.alias("least_ahead"),
        F.col("is_head").alias("arrived"),
        F.lit(True).alias("progressed"),
    )
    resolved_dfs = []
    while True:
        state_df, counts = checkpoint_and_measure(
            active_df,
            climbing=F.count_if(~F.col("arrived")),
            progressed=F.count_if("progressed"),
        )
        resolved_dfs.append(state_df.where("arrived"))
        active_df = state_df.where(~F.col("arrived"))
        if not counts["climbing"] or not counts["progressed"]:
            return union_all(resolved_dfs), (active_df if counts["climbing"] else None)
        active_df = _jump_pointers(active_df, union_all([state_df, *resolved_dfs[:-1]]))


def _jump_pointers(active_df: DataFrame, all_nodes_df: DataFrame) -> DataFrame:
    """Replace each active node's pointer with the pointer of its target node."""
    targets_df = all_nodes_df.select(
        F.col("node").alias("pointer"),
        F.struct("pointer", "depth", "least_ahead", "arrived").alias("next"),
    )
    has_smaller_ancestor = F.col("next.least_ahead") < F.col("least_ahead")
    return join_many_to_one(active_df, targets_df, "pointer", "inner").select(
        "node",
        "parent",
        "next.pointer",
        (F.col("depth") + F.col("next.depth")).alias("depth"),
        F.least("least_ahead", "next.least_ahead").alias("least_ahead"),
        "next.arrived",
        (F.col("next.arrived") | has_smaller_ancestor).alias("progressed"),
    )

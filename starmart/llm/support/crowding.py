"""Hot bucket splitting, which avoids quadratic comparisons without losing any matching pair.

Boilerplate puts many otherwise dissimilar nodes in one bucket. Each node also has finer-grained
tokens, and a true match shares at least one of any ``needed`` of them. A node can therefore use
its rarest tokens as blocking keys instead: the prefix filter of Chaudhuri, Ganti and Kaushik
(2006). Nodes that would not benefit stay in their bucket and are compared in tiles.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.support.skew import salted_join, bloom_prefilter, aggregate_with_salts
from starmart.llm.support.tiles import with_bucket_loads
from starmart.sources.files import ScratchFolder

# Schema of the ``offer`` struct: a node's distinct tokens, how many leading tokens are eligible as
# blocking keys (``choices``), and how many of those must be selected (``needed``).
BLOCKING_KEYS_SCHEMA = "tokens array<long>, choices int, needed int"

# Number of tile rows above which counting token frequencies is cheaper than comparing pairs.
HOT_BUCKET_ROWS = 16


def split_hot_buckets(
    members: DataFrame,
    with_blocking_keys: Callable[[DataFrame], DataFrame],
    tile_side: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Re-bucket the active members of hot buckets by their rarest tokens.

    ``members`` and the result have the schema produced by ``with_bucket_loads``. Any extra columns
    must be node-level attributes. ``with_blocking_keys`` adds an ``offer`` column to a DataFrame
    of nodes, whose ``all_active`` column says whether every node that shares a hot bucket with
    the given one also probes for its own matches.
    """
    members = scratch.store(members)
    is_hot = F.col("active_load") > HOT_BUCKET_ROWS * tile_side
    if members.where(is_hot).isEmpty():
        return members

    node_columns = members.drop("bucket", "active", "load", "active_load").columns
    current_cost = F.sum(F.when(F.col("active"), F.col("load"))).alias("rivals")
    all_active = F.bool_and(F.col("load") == F.col("active_load")).alias("all_active")
    hot_nodes = scratch.store(
        members.where(is_hot).groupBy(*node_columns).agg(current_cost, all_active)
    )
    node_tokens = scratch.store(
        with_blocking_keys(hot_nodes).select(*hot_nodes.columns, "offer.*")
    ).select(
        *hot_nodes.columns,
        "choices",
        "needed",
        F.posexplode("tokens").alias("number", "bucket")
    )
    token_counts = scratch.store(
        aggregate_with_salts(node_tokens, ["bucket"], "node", holders=F.count("*"))
    )
    moved_nodes = scratch.store(_select_rarest_tokens(node_tokens, token_counts))

    prefix_tokens = moved_nodes.select(
        "node", F.explode("chosen").alias("bucket"), F.lit(True).alias("active")
    )
    prefix_counts = token_counts.join(
        prefix_tokens.select("bucket").distinct(), "bucket"
    )
    new_members = (
        salted_join(
            bloom_prefilter(node_tokens, prefix_tokens, "bucket"),
            prefix_counts,
            ["bucket"],
            "node",
        )
        .join(prefix_tokens, ["bucket", "node"], "left")
        .fillna({"active": False})
    )
    is_moved = is_hot & F.col("chosen").isNotNull()
    existing_members = members.join(moved_nodes, "node", "left").withColumn(
        "active", F.col("active") & ~is_moved
    )
    columns = ["bucket", "active", *node_columns]
    return with_bucket_loads(
        scratch.store(
            existing_members.select(*columns).union(new_members.select(*columns))
        )
    )


def _select_rarest_tokens(node_tokens: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return the nodes for which blocking on their rarest tokens saves comparisons.

    ``chosen`` lists those of the rarest tokens that also occur in another node.
    """
    eligible_tokens = node_tokens.where(
        F.col("rivals").isNotNull() & (F.col("number") < F.col("choices"))
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "bucket")))
    prefixes = (
        salted_join(eligible_tokens, token_counts, ["bucket"], "node")
        .groupBy("node", "needed", "rivals")
        .agg(F.slice(rarest_first, 1, F.col("needed")).alias("rarest"))
    )
    comparisons = F.aggregate(
        "rarest.holders", F.lit(0).cast("long"), lambda acc, n: acc + n - 1
    )
    shared_tokens = F.filter("rarest", lambda token: token["holders"] > 1)["bucket"]
    return prefixes.where(2 * comparisons < F.col("rivals")).select(
        "node", shared_tokens.alias("chosen")
    )

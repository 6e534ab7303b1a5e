"""Connected components by randomised contraction.

Each iteration assigns new pseudo-random priorities to the nodes and partitions the edges into evenly
sized shards. Each task finds the components of its shard, and every node is contracted into the
top-priority node it is connected to in any shard. This is at least as effective as contracting into the
top-priority neighbour, which is known to remove a constant fraction of the nodes (Boegeholz, Brand and
Todor, "In-database connected component analysis"). The number of iterations is therefore logarithmic
and the graph shrinks with each one, regardless of its diameter.
"""

import math

from pyspark.sql import DataFrame

from pipewell.operators.aggregates import summarize
from pipewell.operators.joins import join_spread
from pipewell.sources.scratch import release_staged, stage

EDGES_PER_SHARD = 250_000


def connected_components(
    edges: DataFrame, edges_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the smallest node in it.

    The ``source`` and ``target`` columns of ``edges`` must be non-null.
    """
    edges = stage(
        edges.selectExpr(
            "least(source, target) AS a", "greatest(source, target) AS b"
        ).distinct()
    )
    leader_maps = []
    while True:
        num_shards = max(1, math.ceil(edges.count() / edges_per_shard))
        leader_maps.append(
            stage(_find_shard_leaders(edges, num_shards, seed=len(leader_maps)))
        )
        if num_shards == 1:
            break
        partly_relabelled = stage(_relabel_nodes(edges, "a", leader_maps[-1]))
        release_staged(edges)
        relabelled = _relabel_nodes(partly_relabelled, "b", leader_maps[-1])
        edges = stage(
            relabelled.where("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        release_staged(partly_relabelled)
    release_staged(edges)

    labels = leader_maps.pop()
    while leader_maps:
        earlier_map, later_map = leader_maps.pop(), labels
        labels = stage(_relabel_nodes(earlier_map, "leader", later_map))
        release_staged(earlier_map, later_map)
    component_ids = summarize(labels, ["leader"], "min(node) AS component")
    return join_spread(labels, component_ids, ["leader"]).select("node", "component")


def _relabel_nodes(df: DataFrame, column: str, leader_map: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader. Unmapped nodes are unchanged."""
    joined = join_spread(
        df,
        leader_map.selectExpr(f"node AS {column}", "leader AS _moved"),
        [column],
        "left",
    )
    return joined.selectExpr(
        *(
            f"coalesce(_moved, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )


def _find_shard_leaders(edges: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Map each node to its leader, the top-priority node it is connected to in any shard.

    Edges are range-partitioned into even shards, which splits high-degree nodes and co-locates similar IDs.
    """

    # Nested so that it is serialized with the task and workers do not need this package installed.
    def find_local_leaders(batches):
        import numpy as np
        import pyarrow as pa

        batches = list(batches)
        if not batches:
            return

        def concat_endpoints(suffix):
            return pa.concat_arrays(
                [batch[endpoint + suffix] for endpoint in "ab" for batch in batches]
            )

        priority_order = np.argsort(concat_endpoints("_priority").to_numpy())
        encoded = concat_endpoints("").take(priority_order).dictionary_encode()
        nodes = encoded.dictionary
        codes = np.empty(len(priority_order), dtype=np.int64)
        codes[priority_order] = encoded.indices.to_numpy()
        a, b = np.split(codes, 2)
        leader = np.arange(len(nodes))
        while len(a):
            np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(leader, leader[leader]):
                leader = leader[leader]
            is_unmerged = leader[a] != leader[b]
            a = leader[a[is_unmerged]]
            b = leader[b[is_unmerged]]
        yield pa.record_batch({"node": nodes, "leader": nodes.take(leader)})

    node_type = edges.schema["a"].dataType.simpleString()
    local_leaders = (
        edges.repartitionByRange(num_shards, "a", "b")
        .selectExpr(
            "*",
            f"xxhash64(a, {seed}) AS a_priority",
            f"xxhash64(b, {seed}) AS b_priority",
        )
        .mapInArrow(find_local_leaders, f"node {node_type}, leader {node_type}")
    )
    return summarize(
        local_leaders, ["node"], f"min_by(leader, xxhash64(leader, {seed})) AS leader"
    )

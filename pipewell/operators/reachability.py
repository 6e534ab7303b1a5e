"""Multi-source shortest paths, in hops, on a directed graph using graph contraction.

Breadth-first search needs one Spark job per hop, which is too slow for long chains. Instead, each pass removes an
independent set of nodes: those whose distance is already final, dead ends, and those that can be replaced by shortcuts
without increasing the edge count. Their incoming edges are saved and used to recover their distances in reverse order.

Chains, cycles and trees lose a constant fraction of their nodes per pass, regardless of branches in or out, so there
are logarithmically many passes of decreasing size. A dense graph loses at least its next two BFS levels per pass.
A pass costs several jobs however small the graph is, so the final, bounded graph is searched in a single task.
"""

import heapq
import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from pipewell.operators.aggregates import summarize
from pipewell.operators.joins import ROWS_PER_TASK, join_spread, join_tiled
from pipewell.sources.scratch import release_staged, scratch_scope, stage, stage_all

MAX_REMAINING_EDGES = 250_000


def compute_shortest_hops(
    edges: DataFrame, start_nodes: DataFrame, remainder_edges: int = MAX_REMAINING_EDGES
) -> DataFrame:
    """Return the minimum ``hops`` to each ``node`` reachable from a start ``node`` via ``source`` to ``target`` edges.

    Contraction repeats until a pass leaves at most ``remainder_edges`` edges. This does not affect the result.
    """
    # An edge with a null source represents a known path from a start node.
    weighted_edges = edges.where("source <> target").selectExpr(
        "source", "target", "1L AS hops"
    )
    graph = stage(
        weighted_edges.union(start_nodes.selectExpr("NULL", "node", "0L")).distinct()
    )
    incoming_by_pass = []
    edge_count = math.inf
    nearest = 0
    while edge_count > remainder_edges and nearest is not None:
        incoming, contracted_graph = _contracted(
            graph, nearest, seed=len(incoming_by_pass)
        )
        release_staged(graph)
        incoming_by_pass.append(incoming)
        graph = contracted_graph
        edge_count, nearest = summarize(
            graph, [], "count(*)", "min(hops) FILTER (WHERE source IS NULL)"
        ).first()

    virtual_source = graph.limit(0).selectExpr("max(source) AS source", "0L AS before")
    distances = stage(
        virtual_source if nearest is None else virtual_source.union(_searched(graph))
    )
    release_staged(graph)
    for incoming in reversed(incoming_by_pass):
        new_distances = summarize(
            join_spread(incoming, distances, ["source"]),
            ["target"],
            "min(before + hops)",
        )
        previous_distances = distances
        distances = stage(distances.union(new_distances))
        release_staged(previous_distances, incoming)
    return distances.where("source IS NOT NULL").toDF("node", "hops")


def _contracted(graph: DataFrame, nearest: int, seed: int) -> list[DataFrame]:
    """Run one contraction pass and return the removed nodes' incoming edges and the contracted graph."""
    endpoints = graph.selectExpr(
        "source", "hops", "stack(2, source, true, target, false) AS (node, leaves)"
    )
    degrees = summarize(
        endpoints.where("node IS NOT NULL"),
        ["node"],
        "count_if(leaves) AS outs",
        "count_if(NOT leaves) AS ins",
        f"bool_or(source IS NULL AND hops <= {nearest + 1}) AS is_certain",
    )
    kind_expr = "CASE WHEN is_certain THEN 0 WHEN least(ins, outs) = 0 THEN 1 ELSE 2 END AS kind"
    with scratch_scope() as keep:
        removable = degrees.where("is_certain OR double(ins) * outs <= ins + outs")
        candidates = stage(
            removable.selectExpr(
                "node",
                f"struct({kind_expr}, xxhash64(node, {seed}) AS lot, node) AS mark",
            )
        )
        conflicts = _with_marks(graph, candidates).where(
            "source_mark IS NOT NULL AND target_mark.kind > 0"
        )
        deferred_nodes = conflicts.selectExpr(
            "if(source_mark < target_mark, target, source) AS node"
        ).distinct()
        removed_nodes = stage(
            candidates.join(deferred_nodes, "node", "left_anti").selectExpr(
                "node", "mark.kind AS mark"
            )
        )

        marked_edges = stage(
            _with_marks(graph, removed_nodes).where(
                "source IS NULL OR NOT target_mark <=> 0"
            )
        )
        incoming = marked_edges.where("target_mark IS NOT NULL").select(graph.columns)
        outgoing = marked_edges.where("source_mark IS NOT NULL").selectExpr(
            "source AS via", "target", "hops AS onward"
        )
        shortcuts = join_tiled(
            incoming.withColumnRenamed("target", "via"),
            outgoing,
            ["via"],
            ROWS_PER_TASK,
        )
        shortcuts = shortcuts.where("NOT source <=> target").selectExpr(
            "source", "target", "hops + onward"
        )
        unchanged_edges = marked_edges.where(
            "source_mark IS NULL AND target_mark IS NULL"
        ).select(graph.columns)
        contracted_graph = summarize(
            unchanged_edges.union(shortcuts), ["source", "target"], "min(hops) AS hops"
        )
        return list(map(keep, stage_all(incoming, contracted_graph)))


def _with_marks(graph: DataFrame, node_marks: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        graph = join_spread(
            graph, node_marks.toDF(endpoint, f"{endpoint}_mark"), [endpoint], "left"
        )
    return graph


def _searched(remaining_graph: DataFrame) -> DataFrame:
    """Run Dijkstra's algorithm on a graph of bounded size and return the distance to each reachable node."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def run_dijkstra(batches):
        graph = pa.Table.from_batches(batches)
        adjacency = defaultdict(list)
        for source, target, hops in zip(*graph.to_pydict().values()):
            adjacency[source].append((hops, target))
        queue, distances = sorted(adjacency[None]), {}
        while queue:
            distance, node = heapq.heappop(queue)
            if node not in distances:
                distances[node] = distance
                for hops, target in adjacency[node]:
                    heapq.heappush(queue, (distance + hops, target))
        yield pa.record_batch(
            [list(distances), list(distances.values())],
            schema=graph.drop_columns("source").schema,
        )

    return remaining_graph.repartition(1).mapInArrow(
        run_dijkstra, remaining_graph.drop("source").schema
    )

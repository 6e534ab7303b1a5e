"""Cluster near-duplicate documents using BagMinHash signatures, LSH banding and exact multiset overlap verification.

Any two documents that share an LSH bucket and meet the similarity threshold end up in the same cluster. The full set
of candidate pairs is never materialized, regardless of bucket size:

1. Documents with identical shingle bags are linked up front and deduplicated to one representative.
2. Each bucket member is compared with the bucket's most central member, the pivot. This resolves most clusters.
   The resulting connected components are called stars.
3. A bucket may still contain several stars, mostly because of boilerplate. A member is pruned if it shares too few
   shingles with other stars to meet the threshold.
4. The remaining candidates are compared in bounded-size tiles, skipping pairs that are already connected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pipewell.functions.sql import literal
from pipewell.llm.arrays import SpanHasher, build_list_array, slice_batches
from pipewell.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from pipewell.llm.frames import (
    DOC_ID,
    TEXT,
    with_group_aggregates,
    stage_with_shuffle_cleanup,
)
from pipewell.operators.aggregates import summarize
from pipewell.operators.components import connected_components
from pipewell.sources.scratch import scratch_scope

_NODE_EXPR = "coalesce(bigint(doc_id), xxhash64(coalesce(string(text), ''))) AS node"
# Floating-point tolerance, so that a similarity exactly at the threshold still matches.
_EPSILON = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair at the threshold shares no band with probability 3 in a million. ``block_shingles``
    controls the tile size and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 5
    block_shingles: int = 100_000


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``cluster_id`` (the lowest id in its cluster) and ``cluster_size``.

    Two texts match if the weighted Jaccard similarity of their shingles meets the threshold, and clusters are the
    connected components of those matches. Case, whitespace and ASCII punctuation are ignored. Texts shorter than a
    shingle match only if their words are equal, and texts without words only if they are identical, with null
    treated as empty. Texts are never truncated.

    Rows with the same id are treated as one document, represented by the text that sorts first. Rows with a null id
    are clustered normally; a cluster with only null ids has a null ``cluster_id``. Empty input gives an empty result.
    """
    return _build_clusters(docs, config).select("doc_id", "cluster_id", "cluster_size")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per ``cluster_near_duplicates`` cluster: the lowest id, even if that id is duplicated."""
    representatives = (
        _build_clusters(docs, config).where("node = keeper").select("node")
    )
    numbered = docs.selectExpr("struct(*) AS row", _NODE_EXPR).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY node ORDER BY xxhash64(row.text)) AS version",
    )
    return (
        numbered.where("version = 1")
        .join(representatives, "node", "left_semi")
        .select("row.*")
    )


def _build_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.selectExpr(_NODE_EXPR, DOC_ID, TEXT)
    with scratch_scope() as retain:
        sketches = stage_with_shuffle_cleanup(_compute_sketches(texts, config))
        distinct_bags = stage_with_shuffle_cleanup(
            summarize(
                sketches,
                ["bag_a", "bag_b"],
                "min(node) AS node",
                "first(bands) AS bands",
                "count(*) AS copies",
            )
        )
        representatives = distinct_bags.where("copies > 1").selectExpr(
            "bag_a", "bag_b", "node AS target"
        )
        duplicate_edges = sketches.join(
            stage_with_shuffle_cleanup(representatives), ["bag_a", "bag_b"]
        ).selectExpr("node AS source", "target")
        components = connected_components(
            duplicate_edges.union(_find_similarity_edges(distinct_bags, texts, config))
        )
        members = sketches.join(components, "node", "left")
        members = retain(
            stage_with_shuffle_cleanup(
                members.selectExpr(
                    "node", "doc_id", "coalesce(component, node) AS component"
                )
            )
        )
    representative_expr = "coalesce(min(doc_id), component) AS keeper"
    return with_group_aggregates(
        members,
        ["component"],
        "min(doc_id) AS cluster_id",
        "count(*) AS cluster_size",
        representative_expr,
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches):
        hasher = SpanHasher()
        for batch in slice_batches(batches):
            bags = build_shingle_bags(batch["text"], config.shingle_words, hasher)
            band_keys = compute_band_keys(
                compute_signatures(bags, config.bands * config.rows_per_band),
                config.bands,
            )
            bands = build_list_array(
                np.arange(0, band_keys.size + 1, config.bands), band_keys.ravel()
            )
            columns = [
                batch["node"],
                batch["doc_id"],
                bags.digests(1),
                bags.digests(2),
                bands,
            ]
            yield pa.record_batch(
                columns, ["node", "doc_id", "bag_a", "bag_b", "bands"]
            )

    return texts.mapInArrow(
        sketch_batches,
        "node long, doc_id long, bag_a long, bag_b long, bands array<long>",
    )


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def shingle_batches(batches):
        hasher = SpanHasher()
        for batch in slice_batches(batches):
            shingle_sets = build_shingle_bags(
                batch["text"], config.shingle_words, hasher
            ).as_sets()
            yield pa.record_batch(
                {"node": batch["node"], "shingles": build_list_array(*shingle_sets)}
            )

    candidate_texts = texts.join(nodes.select("node").distinct(), "node", "left_semi")
    return summarize(candidate_texts, ["node"], "min(text) AS text").mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )


def _find_similarity_edges(
    distinct_bags: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges between distinct bags to connect all similar members of each bucket."""
    node_buckets = distinct_bags.selectExpr("node", "explode(bands) AS bucket")
    collisions = stage_with_shuffle_cleanup(
        with_group_aggregates(
            node_buckets, ["bucket"], "count(*) AS members", having="members > 1"
        )
    )
    with_centrality = stage_with_shuffle_cleanup(
        with_group_aggregates(collisions, ["node"], "sum(members) AS centrality")
    )
    shingle_sets = stage_with_shuffle_cleanup(
        _build_shingle_sets(texts, collisions, config)
    )

    # An original shares more buckets than its edited copies do. Using the same ordering in every band limits the
    # number of distinct pivots.
    pivot_expr = "max_by(node, struct(centrality, node)) AS pivot"
    pivot_pairs = with_group_aggregates(with_centrality, ["bucket"], pivot_expr).where(
        "node <> pivot"
    )
    pairs_with_shingles = (
        pivot_pairs.select("node", "pivot")
        .distinct()
        .join(shingle_sets, "node")
        .join(shingle_sets.selectExpr("node AS pivot", "shingles AS others"), "pivot")
    )
    least_share = config.threshold / (1 + config.threshold) - _EPSILON
    is_similar = f"size(array_intersect(shingles, others)) >= {literal(least_share)} * (size(shingles) + size(others))"
    verified_edges = pairs_with_shingles.where(is_similar).selectExpr(
        "node AS source", "pivot AS target"
    )
    components = stage_with_shuffle_cleanup(connected_components(verified_edges))
    edges = components.selectExpr("node AS source", "component AS target")

    labelled_members = pivot_pairs.where("members > 2").join(components, "node", "left")
    labelled_members = stage_with_shuffle_cleanup(
        labelled_members.selectExpr(
            "bucket", "node", "coalesce(component, node) AS star"
        )
    )
    unresolved_members = stage_with_shuffle_cleanup(
        _filter_multi_star_keys(labelled_members, "bucket")
    )
    if unresolved_members.isEmpty():
        return edges
    candidate_nodes = _filter_by_shared_weight(
        unresolved_members.select("node", "star").distinct().join(shingle_sets, "node"),
        config.threshold,
    )
    candidate_members = _filter_by_overlap_bound(
        stage_with_shuffle_cleanup(unresolved_members.join(candidate_nodes, "node")),
        least_share,
    )
    return edges.union(
        _tile_links(candidate_members, shingle_sets, least_share, config.block_shingles)
    )


def _filter_multi_star_keys(df: DataFrame, key: str) -> DataFrame:
    return with_group_aggregates(
        df, [key], "min(star) <> max(star) AS is_shared", having="is_shared"
    ).drop("is_shared")


def _filter_by_shared_weight(sets: DataFrame, threshold: float) -> DataFrame:
    """Keep nodes that share at least a ``threshold`` fraction of their shingles with other stars."""
    node_shingles = sets.selectExpr(
        "node", "star", "size(shingles) AS weight", "explode(shingles) AS shingle"
    )
    shared_counts = summarize(
        _filter_multi_star_keys(node_shingles, "shingle"),
        ["node", "weight"],
        "count(*) AS shared",
    )
    return shared_counts.where(f"shared >= {literal(threshold - _EPSILON)} * weight")


def _filter_by_overlap_bound(members: DataFrame, least_share: float) -> DataFrame:
    """Keep members with enough shared shingles to possibly match the shortest text in their bucket.

    A cluster of duplicates produces a bucket in every band, so buckets with the same lowest node id are merged.
    """
    with_bounds = with_group_aggregates(
        members, ["bucket"], "min(weight) AS shortest", "min(node) AS first_member"
    )
    candidates = with_bounds.where(
        f"shared >= {literal(least_share)} * (weight + shortest)"
    )
    return stage_with_shuffle_cleanup(
        candidates.selectExpr(
            "first_member AS bucket", "node", "star", "weight"
        ).distinct()
    )


def _tile_links(
    members: DataFrame, sets: DataFrame, least_share: float, block_shingles: int
) -> DataFrame:
    """Split each bucket into blocks and compare them pairwise, skipping pairs within its highest-weight star."""
    block_counts = summarize(
        summarize(members, ["bucket", "star"], "sum(weight) AS weight"),
        ["bucket"],
        "max(struct(weight, star)).star AS main_star",
        f"ceil(max(weight) / {block_shingles}) AS main_blocks",
        f"ceil((sum(weight) - max(weight)) / {block_shingles}) AS other_blocks",
    )
    block_assignments = members.join(
        stage_with_shuffle_cleanup(block_counts.where("other_blocks > 0")), "bucket"
    ).selectExpr(
        "bucket",
        "node",
        "star",
        "if(star = main_star, other_blocks + pmod(hash(node), main_blocks), pmod(hash(node), other_blocks)) AS block",
        "other_blocks + if(star = main_star, 0, main_blocks) AS partners",
    )
    tiles = (
        block_assignments.join(sets, "node")
        .selectExpr("*", "explode(sequence(0, partners - 1)) AS partner")
        .selectExpr(
            "* EXCEPT (partner, partners)",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingles = tile["shingles"].combine_chunks()
        offsets = shingles.offsets.to_numpy()
        encoded = shingles.values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        sizes = np.diff(offsets)
        nodes = tile["node"].to_numpy()
        components = tile["star"].to_numpy().copy()
        edges = []
        for row in np.flatnonzero(tile["block"].to_numpy() == tile["low"].to_numpy()):
            in_other_component = components != components[row]
            if not in_other_component.any():
                break
            shingle_mask = np.zeros(len(encoded.dictionary), np.int32)
            shingle_mask[codes[offsets[row] : offsets[row + 1]]] = 1
            overlap = np.add.reduceat(shingle_mask.take(codes), offsets[:-1])
            matched = np.unique(
                components[
                    in_other_component & (overlap >= least_share * (sizes + sizes[row]))
                ]
            )
            edges += [(nodes[row], component) for component in matched]
            components[np.isin(components, matched)] = components[row]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
        )

    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        find_tile_edges, "source long, target long"
    )

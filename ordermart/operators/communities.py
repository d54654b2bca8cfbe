"""Modularity-based community detection on weighted graphs."""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, expr, lit, pmod, when, xxhash64

from ordermart.operators.dedupe import top_per_group
from ordermart.operators.graphs import symmetrize_edges
from ordermart.operators.joins import splittable_join, union_all
from ordermart.scratch import materialize, scratch_scope, create_session_folder

_SEEDING_SWEEPS = 2
_SKIP_MOVE_MODULUS = 5


class EdgeBlocks(NamedTuple):
    """Compressed edges that are too numerous to enumerate. ``members`` maps each ``node`` to at most one ``group``.

    Each row of ``ties`` represents an edge of that ``weight`` from every node in ``group`` to every other node in
    ``other_group``, which may be the same group. ``ties`` contains both directions.
    """

    members: DataFrame
    ties: DataFrame


def find_communities(
    edges: DataFrame,
    min_gain: float = 0.001,
    merge_share: float = 0.15,
    blocks: EdgeBlocks | None = None,
    names: DataFrame | None = None,
) -> DataFrame:
    """Assign a ``community`` label to each ``node`` of an undirected edge list (``source``, ``target``, ``weight``).

    In each sweep, nodes move to the neighbouring community with the highest modularity gain, as in the first
    phase of the Louvain method. Synchronous updates can make neighbours oscillate, so the seeding sweeps only
    propagate labels from nodes of higher strength (weighted degree) along explicit edges, and each later sweep
    skips a varying fifth of the nodes. Iteration stops once a sweep improves modularity by less than ``min_gain``.

    Finally, a community is merged into a larger one that receives at least ``merge_share`` of its edge weight.
    Merging by modularity would combine more and more unrelated groups as the graph grows (the resolution limit).

    Edges in ``blocks`` are added to the explicit edges, and propagate labels from node to group to node.
    If nodes are integer indices for long ids, ``names`` maps each ``node`` to the ``name`` hashed to decide skips.
    """
    output_path = f"{create_session_folder(edges.sparkSession)}/communities"
    with scratch_scope(edges.sparkSession):
        symmetric_edges = symmetrize_edges(materialize(edges))
        blocks = blocks and _materialize_blocks(blocks)
        labels = _optimize_labels(symmetric_edges, blocks, min_gain, names)
        return materialize(
            _merge_fragments(symmetric_edges, blocks, labels, merge_share), output_path
        )


def _materialize_blocks(blocks: EdgeBlocks) -> EdgeBlocks | None:
    """Materialize the blocks with each member's ``block_strength`` and intra-group weight ``inner``; return None if empty."""
    group_edges = materialize(blocks.ties)
    if group_edges.isEmpty():
        return None
    group_sizes = blocks.members.groupBy(col("group").alias("other_group")).count()
    intra_weight = F.sum(expr("IF(group = other_group, weight, 0)"))
    groups = splittable_join(group_edges, group_sizes, "other_group").groupBy("group")
    groups = groups.agg(
        intra_weight.alias("inner"),
        (expr("sum(weight * count)") - intra_weight).alias("block_strength"),
    )
    return EdgeBlocks(
        materialize(
            splittable_join(
                blocks.members, groups.filter("block_strength > 0"), "group"
            )
        ),
        group_edges,
    )


def _optimize_labels(
    edges: DataFrame,
    blocks: EdgeBlocks | None,
    min_gain: float,
    names: DataFrame | None,
) -> DataFrame:
    weights = edges.select("source", "weight")
    if blocks:
        weights = weights.union(blocks.members.select("node", "block_strength"))
    nodes = materialize(
        weights.groupBy("source").agg(F.sum("weight").alias("strength"))
    )
    graph_strength = nodes.agg(F.sum("strength")).first()[0] or 1
    # Add zero-weight self-loops so that each node's current community is always a candidate.
    adjacency = edges.unionByName(
        nodes.selectExpr("source", "source AS target", "0 AS weight")
    )
    source_nodes = nodes
    if blocks:
        source_nodes = splittable_join(
            nodes,
            blocks.members.selectExpr("node AS source", "group", "inner"),
            "source",
            "left",
        )
    adjacency = splittable_join(adjacency, source_nodes, "source")
    adjacency = materialize(
        splittable_join(adjacency, nodes.toDF("target", "target_strength"), "target")
    )

    labels = nodes.selectExpr("source AS node", "strength", "source AS community")
    best_labels, best_modularity = labels, -1.0
    for sweep in count():
        seeding_filter = "target_strength > strength OR (target_strength = strength AND target <= source)"
        active_edges = (
            adjacency.filter(seeding_filter) if sweep < _SEEDING_SWEEPS else adjacency
        )
        moves = _select_best_moves(
            active_edges,
            blocks if sweep >= _SEEDING_SWEEPS else None,
            labels,
            graph_strength,
        )
        next_labels = materialize(
            moves
            if sweep < _SEEDING_SWEEPS
            else _skip_sampled_moves(moves, names, sweep)
        )
        if sweep >= _SEEDING_SWEEPS:
            # Summing each node's gain for its current community gives the modularity before this sweep.
            modularity = (
                next_labels.agg(F.sum("home_gain")).first()[0] or 0
            ) / graph_strength
            if modularity < best_modularity + min_gain:
                return labels if modularity > best_modularity else best_labels
            best_labels, best_modularity = labels, modularity
        labels = next_labels


def _skip_sampled_moves(
    moves: DataFrame, names: DataFrame | None, sweep: int
) -> DataFrame:
    """Keep a hash-based sample of nodes in their current community for this sweep."""
    is_skipped = (
        pmod(
            xxhash64("node" if names is None else "name", lit(sweep)),
            _SKIP_MOVE_MODULUS,
        )
        == 0
    )
    if names is not None:
        moves = moves.join(
            names.filter(is_skipped).selectExpr("node", "true AS rests"), "node", "left"
        )
        is_skipped = col("rests")
    return moves.withColumn(
        "community", when(is_skipped, col("home")).otherwise(col("community"))
    ).drop("rests")


def _with_community_strength(labels: DataFrame) -> DataFrame:
    totals = labels.groupBy("community").agg(
        F.sum("strength").alias("community_strength")
    )
    return splittable_join(labels, totals, "community").select(
        "node", "community", "community_strength"
    )


def _compute_group_community_weights(
    blocks: EdgeBlocks, assignments: DataFrame
) -> DataFrame:
    """Compute the block edge ``weight`` from a single node in a ``group`` to a ``community`` it does not belong to."""
    community_cols = "community", "community_strength"
    grouped_members = splittable_join(blocks.members, assignments, "node").groupBy(
        col("group").alias("other_group"), *community_cols
    )
    grouped_edges = splittable_join(
        blocks.ties, grouped_members.count(), "other_group"
    ).groupBy("group", *community_cols)
    return materialize(grouped_edges.agg(expr("sum(weight * count) AS weight")))


def _with_block_votes(
    votes: DataFrame, blocks: EdgeBlocks, assignments: DataFrame, graph_strength: float
) -> DataFrame:
    """Append block edge weights as votes for every community that could be a node's best move.

    Communities with no other votes rank identically for nodes with the same group and strength. Only the top two
    are needed: the best, and the runner-up in case the best is the node's current community.
    """
    group_weights = _compute_group_community_weights(blocks, assignments)
    votes = materialize(votes)
    explicit_candidates = votes.filter("group IS NOT NULL").drop("weight")
    nodes = explicit_candidates.filter("is_home").select(
        "source", "strength", "group", "inner"
    )
    gain = expr(f"weight - strength / {graph_strength} * community_strength")
    group_candidates = splittable_join(
        nodes.select("group", "strength").distinct(), group_weights, "group"
    )
    top_candidates = top_per_group(
        group_candidates, ["group", "strength"], [gain.desc(), desc("community")], 2
    )
    block_candidates = splittable_join(
        nodes, top_candidates, ["group", "strength"]
    ).withColumn("is_home", lit(False))
    candidates = union_all([explicit_candidates, block_candidates]).groupBy(
        *nodes.columns, "community"
    )
    block_votes = splittable_join(
        candidates.agg(bool_or("is_home").alias("is_home")),
        group_weights,
        ["group", "community"],
    )
    return votes.unionByName(
        block_votes.withColumn("weight", expr("weight - IF(is_home, inner, 0)"))
    )


def _select_best_moves(
    adjacency: DataFrame,
    blocks: EdgeBlocks | None,
    labels: DataFrame,
    graph_strength: float,
) -> DataFrame:
    assignments = _with_community_strength(labels)
    candidate_cols = ("source", "strength", "community", "community_strength")
    votes = splittable_join(
        adjacency, assignments.withColumnRenamed("node", "target"), "target"
    )
    votes = votes.withColumn("is_home", expr("source = target")).drop(
        "target", "target_strength"
    )
    if blocks:
        votes = _with_block_votes(votes, blocks, assignments, graph_strength)
    candidates = votes.groupBy(*candidate_cols).agg(
        F.sum("weight").alias("pull"), bool_or("is_home").alias("is_home")
    )
    gain = f"pull - strength / {graph_strength} * (community_strength - IF(is_home, strength, 0))"
    best_community = expr(
        f"max(struct({gain}, is_home, community)).community AS community"
    )
    current_community = expr("max(community) FILTER (WHERE is_home) AS home")
    current_gain = expr(f"max({gain}) FILTER (WHERE is_home) AS home_gain")
    return candidates.groupBy(col("source").alias("node"), "strength").agg(
        best_community, current_community, current_gain
    )


def _with_block_edge_weights(
    community_edges: DataFrame,
    blocks: EdgeBlocks,
    assignments: DataFrame,
    merge_share: float,
) -> DataFrame:
    """Append block edge weights for every merge target (``host``) that could receive ``merge_share`` of a community's weight.

    A target with no explicit edge must receive that share from at least one of the community's groups.
    """
    group_weights = _compute_group_community_weights(blocks, assignments).toDF(
        "group", "host", "host_strength", "weight"
    )
    membership = splittable_join(
        blocks.members, assignments.toDF("node", "community", "strength"), "node"
    )
    membership = materialize(
        membership.groupBy("community", "strength", "group", "block_strength").count()
    )
    block_targets = splittable_join(
        group_weights, membership.select("group", "block_strength").distinct(), "group"
    )
    block_targets = block_targets.filter(
        col("weight") >= merge_share * col("block_strength")
    ).select("group", "host")
    merge_targets = union_all(
        df.select("community", "host")
        for df in (community_edges, splittable_join(membership, block_targets, "group"))
    )
    block_edges = splittable_join(
        splittable_join(merge_targets.distinct(), membership, "community"),
        group_weights,
        ["group", "host"],
    )
    return community_edges.unionByName(
        block_edges.withColumn("weight", expr("weight * count")).select(
            *community_edges.columns
        )
    )


def _merge_fragments(
    edges: DataFrame, blocks: EdgeBlocks | None, labels: DataFrame, merge_share: float
) -> DataFrame:
    assignments = _with_community_strength(labels)
    with_source_community = splittable_join(
        edges, assignments.toDF("source", "community", "strength"), "source"
    )
    community_edges = splittable_join(
        with_source_community,
        assignments.toDF("target", "host", "host_strength"),
        "target",
    )
    community_edges = community_edges.select(
        "community", "strength", "host", "host_strength", "weight"
    )
    if blocks:
        community_edges = _with_block_edge_weights(
            community_edges, blocks, assignments, merge_share
        )
    community_edges = (
        community_edges.filter(
            "host_strength > strength OR (host_strength = strength AND host < community)"
        )
        .groupBy("community", "strength", "host")
        .agg(F.sum("weight").alias("tie"))
        .filter(col("tie") >= merge_share * col("strength"))
    )
    merge_targets = materialize(
        community_edges.groupBy("community").agg(
            expr("max(struct(tie, host)).host AS host")
        )
    )
    # Resolve chained merges by pointer jumping. Targets only get larger along a chain, so the loop terminates.
    while (
        not (
            next_hops := splittable_join(
                merge_targets, merge_targets.toDF("host", "next_host"), "host", "left"
            )
        )
        .dropna()
        .isEmpty()
    ):
        merge_targets = materialize(
            next_hops.selectExpr("community", "coalesce(next_host, host) AS host")
        )
    with_merge_target = splittable_join(labels, merge_targets, "community", "left")
    return with_merge_target.selectExpr(
        "node", "coalesce(host, community) AS community"
    )

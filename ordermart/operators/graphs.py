"""Graph algorithms implemented as joins and aggregations. ``edges`` has ``source`` and ``target`` columns.

Adjacency lists are never collected, so high-degree nodes do not become a bottleneck.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, struct, xxhash64

from ordermart.operators.joins import splittable_join
from ordermart.scratch import materialize

_ENDPOINT_COLUMNS = ("source", "target")
_ITERATIONS_PER_PLAN = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single scan."""
    attribute_columns = [
        name for name in edges.columns if name not in _ENDPOINT_COLUMNS
    ]
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)",
        *attribute_columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``. Nodes with only self-loops are omitted.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the node with the
    lowest hash among itself and its neighbours. Each step shrinks the graph by a constant factor regardless of
    topology and drops fully contracted components, so even a long chain converges in O(log n) steps.

    Each hash seed is used for two steps. A hub adopts the lowest hash in its neighbourhood in the first, so that
    all its neighbours merge with it in the second.
    """
    mappings = []
    remaining_edges = materialize(
        edges.filter("source != target").select(*_ENDPOINT_COLUMNS)
    )
    for step in count():
        mappings.append(
            materialize(_find_min_neighbours(remaining_edges, seed=step // 2))
        )
        remaining_edges = materialize(_contract_edges(remaining_edges, mappings[-1]))
        if remaining_edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = splittable_join(
            mapping, components.toDF("component", "final"), "component", "left"
        )
        # A component that converged early keeps one of its own nodes as its label, so labels cannot collide.
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the degree (``neighbours``) and PageRank ``score`` of each ``node``. Scores sum to 1.

    Edges are undirected. Each must be listed once and have a positive ``weight``.
    """
    directed_edges = symmetrize_edges(materialize(edges))
    nodes = materialize(
        directed_edges.groupBy("source").agg(
            F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
        )
    )
    transitions = materialize(
        splittable_join(directed_edges, nodes, "source").selectExpr(
            *_ENDPOINT_COLUMNS, "weight / strength AS share"
        )
    )
    # Scores have a mean of 1 while iterating and are normalised by the node count only at the end.
    scores = nodes.select("source", lit(1.0).alias("score"))
    next_score = (1 - damping + damping * expr("sum(score * share)")).alias("score")
    for iteration in range(1, iterations + 1):
        scores = (
            splittable_join(transitions, scores, "source")
            .groupBy("target")
            .agg(next_score)
            .toDF("source", "score")
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
    node_count = nodes.agg(F.count("*")).scalar()
    return nodes.join(scores, "source").select(
        col("source").alias("node"),
        "neighbours",
        (col("score") / node_count).alias("score"),
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    priorities = [
        struct(xxhash64(endpoint, lit(seed)).alias("lot"), col(endpoint).alias("node"))
        for endpoint in _ENDPOINT_COLUMNS
    ]
    by_node = symmetrize_edges(edges).groupBy(col("source").alias("node"))
    return by_node.agg(F.min(least(*priorities))["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its component, dropping self-loops and duplicate edges."""
    for endpoint, component in zip(_ENDPOINT_COLUMNS, ("a", "b")):
        edges = splittable_join(edges, mapping.toDF(endpoint, component), endpoint)
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS source", "greatest(a, b) AS target")
        .distinct()
    )

"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from starcart.operators.joins import lookup_join
from starcart.sources.scratch import materialize_counted


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges as columns ``a`` and ``b``, excluding self-loops."""
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    return non_loop_edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours under this step's ordering.

    The first step uses natural ordering, which immediately contracts a star graph centred on its
    smallest node. Later steps use hash ordering, which halves even a sorted path graph.
    """
    rank_exprs = {
        endpoint: f"xxhash64({endpoint}, 'step {step}')" if step else "0"
        for endpoint in ("a", "b")
    }
    ranked_endpoints = [
        f"struct({rank} AS rank, {endpoint} AS node)"
        for endpoint, rank in rank_exprs.items()
    ]
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"least({', '.join(ranked_endpoints)}) AS first",
        )
        .groupBy("node")
        .agg(expr("min(first).node AS leader"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected edge list with two columns of the same type.

    Returns ``node`` and ``component`` for every node with an edge to another node. The component
    label is one of its nodes and is deterministic across runs.

    Each step merges nodes into a neighbour, so the graph shrinks geometrically. The number of steps
    is logarithmic in the size of the largest component, regardless of its diameter, and no step
    collects a node's neighbours in a single task.
    """
    edges, edge_count = materialize_counted(_deduplicate_edges(edges))
    contractions = []
    while edge_count:
        representatives = _select_representatives(edges, step=len(contractions))
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges,
                representatives.toDF(endpoint, f"leader_{endpoint}"),
                endpoint,
                "inner",
            )
        edges, edge_count = materialize_counted(
            _deduplicate_edges(edges.select("leader_a", "leader_b"))
        )

    labels = contractions.pop() if contractions else edges
    for representatives in reversed(contractions):
        final_labels = labels.toDF("leader", "final")
        labels = lookup_join(representatives, final_labels, "leader").select(
            "node", coalesce("final", "leader")
        )
    return labels.toDF("node", "component")

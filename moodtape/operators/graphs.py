"""Graph algorithms built on joins and aggregations, without collecting per-node adjacency lists."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from moodtape.operators.joins import SaltedRows, join_lookup
from moodtape.workspace import materialize

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in an undirected edge list, ignoring self-loops.

    Each component is identified by its smallest node. Uses the alternating large-star/small-star
    algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
    count never increases, and a path graph converges in a logarithmic number of iterations.
    """
    oriented_edges = materialize(_orient_edges(edges))
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _small_star(materialize(_large_star(oriented_edges)))
        )
    roots = oriented_edges.select(col("low").alias("high"), "low").distinct()
    return oriented_edges.unionByName(roots).toDF("node", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    return oriented_edges.where(col("high") != col("low")).distinct()


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "smallest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour = col("smallest")
    new_high = when(col("low") == min_neighbour, col("high")).otherwise(col("low"))
    joined = join_lookup(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.select(new_high.alias("high"), min_neighbour.alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return nodes.where((col("points") == 1) & (col("degree") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank over ``(source, target, weight)`` edges and return ``(node, rank)``.

    Dangling nodes distribute their rank across all nodes. Both this and teleportation are uniform,
    so the ranks are a weighted sum of power series terms: an all-ones vector propagated along the
    edges 0, 1, ..., ``steps`` times. Computing the terms needs only joins, with no blocking global
    sum per iteration. Their coefficients are derived at the end from the constraint that the
    ranks sum to 1.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    damped_weight = damping * col("weight") / col("outgoing")
    normalized = join_lookup(edges, out_weights, ["source"]).select(
        "source", "target", damped_weight
    )
    transitions = materialize(normalized.toDF("node", "target", "share"))
    # Each term feeds both the result and the next iteration. Spark would infer this filter for the
    # second branch only, which would prevent the two from reusing the same shuffle exchange.
    salted_transitions = SaltedRows(
        transitions.where(col("target").isNotNull()), ["node"]
    )

    def propagate(term: DataFrame) -> DataFrame:
        contributions = salted_transitions.join(term).groupBy(
            col("target").alias("node")
        )
        return contributions.agg(F.sum(col("amount") * col("share")).alias("amount"))

    term = nodes.select("node", lit(1.0).alias("amount"))
    terms = term.withColumn("age", lit(0))
    for batch_start in range(1, steps + 1, _CHECKPOINT_INTERVAL):
        batch_steps = range(
            batch_start, min(batch_start + _CHECKPOINT_INTERVAL, steps + 1)
        )
        batch_terms = []
        for step in batch_steps:
            term = propagate(term)
            batch_terms.append(term.withColumn("age", lit(step)))
        checkpoint = materialize(reduce(DataFrame.unionByName, batch_terms))
        terms = terms.unionByName(checkpoint)
        term = checkpoint.where(col("age") == batch_steps[-1]).drop("age")

    mass_by_step = dict(terms.groupBy("age").agg(F.sum("amount")).collect())
    coeffs: list[float] = []
    for _ in range(steps + 1):
        propagated_mass = sum(
            coeff * mass_by_step.get(step, 0.0) for step, coeff in enumerate(coeffs, 1)
        )
        coeffs.insert(0, (1 - propagated_mass) / mass_by_step.get(0, 1.0))
    weighted_amount = col("amount") * lit(coeffs)[col("age")]
    return terms.groupBy("node").agg(F.sum(weighted_amount).alias("rank"))

"""Context-tree weighting over bytes, implemented with aggregations and joins.

The method is from Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting Method" (1995). A
byte is decomposed into eight binary decisions, each with a tree over the preceding bytes. Every
node mixes its Krichevsky-Trofimov (KT) estimate with that of its children, at equal prior weight.

A *gram* is ``depth`` context bytes plus the next byte, packed as a big-endian integer. A *node* is
a context suffix followed by one byte holding a sentinel 1 bit and the bits decided so far.
"""

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    log2,
    shiftright,
    when,
)

from moodtape.llm.corpus import materialize

MAX_DEPTH = 6

# Stirling's series is accurate to double precision once its argument is shifted up by this much.
_STIRLING_SHIFT = 12
_STIRLING_TERMS = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680)


def compute_code_lengths(grams: DataFrame, depth: int) -> DataFrame:
    """Return ``(gram, bits)``, the code length of each gram's last byte.

    Expects distinct ``(gram, count)`` rows, with count 0 for grams unseen in training. A node has
    at most 256 children, so the aggregations and joins are not skewed, whatever the tree's size.
    """
    bit_position = col("place")
    bit_prefix = call_function("shiftright", col("gram") % 256 + 256, bit_position)
    decisions = grams.withColumn("place", explode(lit(list(range(8))))).select(
        "gram",
        "count",
        (col("gram") - col("gram") % 256 + shiftright(bit_prefix, 1)).alias("node"),
        (bit_prefix % 2).alias("bit"),
    )
    leaves = _compute_leaf_probabilities(_compute_node_weights(decisions, depth))
    probability = when(col("bit") == 0, col("p0")).otherwise(col("p1"))
    bits = (-F.sum(log2(probability))).alias("bits")
    return decisions.join(leaves, "node").groupBy("gram").agg(bits)


def _compute_node_weights(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Return one DataFrame per depth, root first, with each node's counts and ``trust`` weight.

    ``trust`` is the posterior probability that the context ends at the node.
    """
    count, bit = col("count"), col("bit")
    log_kt = _log_kt_probability(col("zeros"), col("ones"))
    leaves = decisions.groupBy("node").agg(
        F.sum(count * (1 - bit)).alias("zeros"), F.sum(count * bit).alias("ones")
    )
    levels = [materialize(leaves).withColumns({"weighted": log_kt, "trust": lit(1.0)})]
    for parent_depth in reversed(range(depth)):
        sums = (F.sum(name).alias(name) for name in ("zeros", "ones", "weighted"))
        nodes = (
            levels[0]
            .groupBy(_ancestor_id(parent_depth).alias("node"))
            .agg(*sums)
            .withColumn("own", log_kt)
        )
        log_odds = col("own") - col("weighted")
        weighted = (
            greatest("own", "weighted") + log1p(exp(-F.abs(log_odds))) - math.log(2)
        )
        nodes = nodes.withColumns(
            {"weighted": weighted, "trust": 1 / (1 + exp(-log_odds))}
        )
        levels.insert(0, materialize(nodes.drop("own")))
    return levels


def _compute_leaf_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's probabilities ``p0`` and ``p1`` by mixing all nodes on its path."""
    initial_columns = {"p0": lit(0.0), "p1": lit(0.0), "rest": lit(1.0)}
    mixture = _add_node_contribution(levels[0].withColumns(initial_columns))
    for parent_depth, level in enumerate(levels[1:]):
        parents = mixture.withColumnRenamed("node", "parent")
        mixture = _add_node_contribution(
            level.withColumn("parent", _ancestor_id(parent_depth)).join(
                parents, "parent"
            )
        )
    return mixture


def _add_node_contribution(nodes: DataFrame) -> DataFrame:
    scale = col("rest") * col("trust") / (col("zeros") + col("ones") + 1)
    return nodes.select(
        "node",
        (col("p0") + scale * (col("zeros") + 0.5)).alias("p0"),
        (col("p1") + scale * (col("ones") + 0.5)).alias("p1"),
        (col("rest") * (1 - col("trust"))).alias("rest"),
    )


def _ancestor_id(depth: int) -> Column:
    return col("node") % 256 ** (depth + 1)


def _log_kt_probability(zeros: Column, ones: Column) -> Column:
    """Return the natural log of the KT probability of a sequence with these bit counts."""
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    y = x + _STIRLING_SHIFT
    series = (
        reduce(lambda acc, term: acc / (y * y) + term, reversed(_STIRLING_TERMS)) / y
    )
    rising_factorial = reduce(mul, (x + step for step in range(_STIRLING_SHIFT)))
    return (
        (y - 0.5) * log(y)
        - y
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )

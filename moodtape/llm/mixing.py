"""Resample sources to match target mixture weights using dependent rounding.

Implements Deville and Tille's pivotal sampling (1998), weighted by document size. Only built-in
Spark functions are used, so no Python runs on the executors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    nanvl,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from moodtape.llm.corpus import (
    row_key,
    materialize,
    row_as_struct,
    whole_text,
    word_count,
)
from moodtape.operators.joins import join_lookup
from moodtape.operators.ordering import value_ranks
from moodtape.sources.layout import repartition_if_small


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``volume`` is the target output size as a multiple of the corpus word count. ``max_copies`` caps
    the number of copies per document. ``fan_in`` is the expected number of candidates per node of
    the reduction tree.
    """

    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 128

    def __post_init__(self):
        if self.volume < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError(
                f"{self} needs volume >= 0, max_copies >= 1 and fan_in >= 2"
            )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign ``weight_cycle`` to the sources round-robin and return ``(source, weight)`` rows.

    Sources are ordered by code point, with nulls last.
    """
    sources = docs.select(
        struct(isnull("source").alias("last"), "source").alias("name")
    )
    ranked = value_ranks(
        sources.distinct().withColumn("corpus", lit(0)), ["corpus"], "name"
    )
    index = ((col("last_rank") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "name.source", lit([float(w) for w in weight_cycle])[index].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` to include in the mix.

    Returns ``doc_id``, ``size`` (word count), the source's ``source_size`` and ``target``,
    ``taken`` (words across all copies), ``copies`` and ``source``. The word budget is split in
    proportion to the ``(source, weight)`` rows in ``weights``. If a source cannot fill its share,
    the shortfall is redistributed among the other sources by weight.

    All documents in a source have the same expected number of copies, which is rounded up or down
    per document. Each source deviates from its target by less than one document. Sampling is
    hash-based, so the result does not depend on partitioning or retries.

    Rows with the same id, source and text count as one document and get the same number of copies.
    Null or empty text has size 0 and is never sampled. Null sources and ids are treated as regular
    values. Sources without a positive weight are not sampled, and multiple weights for a source
    are summed. Other columns are ignored, and empty input produces empty output.
    """
    size, copies = col("size"), col("copies")
    rows, decisions = _compute_sampling_decisions(docs, weights, config)
    return join_lookup(rows, decisions, ["key"]).select(
        "key.doc_id",
        size,
        "source_size",
        "target",
        (size * copies).alias("taken"),
        copies,
        "origin.source",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row of ``docs`` by its ``plan_mix`` copy count, preserving all columns."""
    _, decisions = _compute_sampling_decisions(docs, weights, config)
    sampled = decisions.where(col("copies") > 0).select("key", "copies")
    rows = docs.select(row_as_struct(), row_key("source")).join(sampled, "key")
    return rows.select(inline(array_repeat("row", col("copies"))))


def _compute_sampling_decisions(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the keyed rows with their word counts, and the sampling decision for each key."""
    size = word_count(whole_text()).alias("size")
    rows = materialize(
        repartition_if_small(docs).select(
            row_key("source"), _null_safe_source_key(), size
        )
    )
    sources = _compute_source_targets(rows, weights, config)
    documents = rows.groupBy("origin", "key").agg(F.sum("size").alias("mass"))
    rate = when(col("mass") > 0, col("target") / col("source_size")).otherwise(0.0)
    doc_rates = materialize(
        join_lookup(documents, sources, ["origin"]).withColumn("rate", rate)
    )

    probability = col("rate") % 1
    candidate = struct("key", "mass", probability.alias("chance")).alias("contender")
    max_source_rows = sources.agg(F.max("source_rows")).first()[0] or 1
    selected_keys = _pivotal_sample(
        doc_rates.where(probability > 0).select("origin", candidate),
        max_source_rows,
        config,
    )
    copies = floor("rate") + coalesce("extra", lit(0))
    decisions = doc_rates.join(selected_keys.withColumn("extra", lit(1)), "key", "left")
    return rows, decisions.select(
        "key", "source_size", "target", copies.cast("int").alias("copies")
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _compute_source_targets(
    rows: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size and allocate its target word count by water-filling.

    The words per unit of weight are increased until no additional source reaches capacity. Only
    aggregates are collected to the driver, regardless of the number of sources.
    """
    sizes = rows.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_rows")
    )
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    clamped_weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    sources = materialize(
        sizes.join(source_weights, "origin", "left").withColumn(
            "weight", clamped_weight
        )
    )
    weight = col("weight")
    capacity = col("source_size") * config.max_copies

    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > capacity
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * config.volume
            - F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            target = least(weight * words_per_weight, capacity).alias("target")
            return sources.select("origin", "source_size", "source_rows", target)
        words_per_weight = remaining_budget / uncapped_weight


def _pivotal_sample(
    candidates: DataFrame, max_source_rows: int, config: MixConfig
) -> DataFrame:
    """Return the ``key`` of each candidate whose inclusion probability is rounded up to 1.

    Each level of the reduction tree hashes a source's candidates into nodes of about ``fan_in``,
    and each node passes one undecided candidate to the next level. The last candidate in each
    source is selected with its residual probability.
    """
    selected_dfs = []
    num_nodes = max_source_rows
    while not selected_dfs or num_nodes > 1:
        num_nodes = math.ceil(num_nodes / config.fan_in)
        key_hash = xxhash64(lit(config.seed), lit(num_nodes), "contender.key")
        queue = sort_array(collect_list(struct(key_hash, "contender")))["contender"]
        queues = candidates.groupBy("origin", pmod(key_hash, lit(num_nodes))).agg(
            queue.alias("queue")
        )
        outcomes = materialize(
            queues.select(
                "origin", _run_pivotal_steps(col("queue"), config.seed).alias("outcome")
            )
        )
        selected_dfs.append(outcomes.select(explode("outcome.won").alias("key")))
        candidates = outcomes.select("origin", col("outcome.open").alias("contender"))
    undecided = candidates.select("contender.*")
    selected_dfs.append(
        undecided.where(
            _hash_to_uniform(config.seed, col("key")) < col("chance")
        ).select("key")
    )
    return reduce(DataFrame.unionByName, selected_dfs)


def _run_pivotal_steps(candidates: Column, seed: int) -> Column:
    """Reduce a candidate array to the selected keys (``won``) and one undecided entry (``open``).

    Each step pools the expected word counts of two candidates. One is allocated as much as its
    mass allows and the other gets the remainder, leaving one of them with probability 0 or 1. The
    random choice of which to fill first preserves both expected values.
    """

    def pivotal_step(state: Column, second: Column) -> Column:
        first = state["open"]
        first_words = first["chance"] * first["mass"]
        total_words = first_words + second["chance"] * second["mass"]
        upper = least(total_words, first["mass"])
        lower = greatest(total_words - second["mass"], lit(0.0))

        def allocate_words(recipient: Column, donor: Column) -> Column:
            excess = total_words - recipient["mass"]
            selected_state = _build_pivotal_state(
                array_append(state["won"], recipient["key"]), donor, excess
            )
            return when(excess >= 0, selected_state).otherwise(
                _build_pivotal_state(state["won"], recipient, total_words)
            )

        choose_first = (
            _hash_to_uniform(seed, first["key"], second["key"]) * (upper - lower)
            < first_words - lower
        )
        return when(choose_first, allocate_words(first, second)).otherwise(
            allocate_words(second, first)
        )

    initial_state = struct(
        F.slice(candidates["key"], 1, 0).alias("won"), candidates[0].alias("open")
    )
    return aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, pivotal_step
    )


def _build_pivotal_state(
    selected_keys: Column, undecided: Column, expected_words: Column
) -> Column:
    residual = undecided.withField("chance", expected_words / undecided["mass"])
    return struct(selected_keys.alias("won"), residual.alias("open"))


def _hash_to_uniform(seed: int, *keys: Column) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)

from collections import Counter, defaultdict

import pytest

from moodtape.llm import queries
from moodtape.llm.mixing import (
    MixConfig,
    assign_round_robin_weights,
    mix_documents,
    plan_mix,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_documents,
    runs_python,
    sample,
    words,
)

MIX = MixConfig(volume=1.5, max_copies=2)


def compute_source_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        uncapped = [source for source in sources if source not in capped_targets]
        scale = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            weights[src] for src in uncapped
        )
        newly_capped = {
            src: 2 * sizes[src]
            for src in uncapped
            if scale * weights[src] > 2 * sizes[src]
        }
        if not newly_capped:
            return capped_targets | {src: scale * weights[src] for src in uncapped}
        capped_targets |= newly_capped


def assert_valid_plan(plan: list, rows: list[tuple]) -> None:
    doc_sizes = [(doc_id, len(words(text)), source) for doc_id, text, source in rows]
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in plan
    ) == to_multiset(doc_sizes)
    for source, target in compute_source_targets(rows).items():
        source_rows = [row for row in plan if row.source == source]
        tolerance = max(
            count * size
            for (_, size, src), count in to_multiset(doc_sizes).items()
            if src == source
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= tolerance
        for row in source_rows:
            assert row.target == pytest.approx(target)
            assert row.source_size == sum(source_row.size for source_row in source_rows)
            assert row.taken == row.size * row.copies <= 2 * row.size
            assert (
                abs(row.copies - target / row.source_size) < 1
                if row.size
                else row.copies == 0
            )


def test_query_meets_target_for_each_source(spark, data_root, stored_steps):
    plan_df = queries.source_mix(spark, f"{data_root}/sf0.001")
    assert plan_df.schema[:5].simpleString() == (
        "struct<doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint>"
    )
    assert_valid_plan(
        plan_df.collect(), sample(data_root, "documents", "doc_id", "text", "source")
    )
    assert not any(map(runs_python, [plan_df, *stored_steps]))


def test_mix_matches_plan_for_edge_case_rows(spark, salting):
    docs = documents(spark, edge_case_documents())
    weights_df = assign_round_robin_weights(docs, (3, 1, 2))
    plan = plan_mix(docs, weights_df, MIX).collect()
    assert_valid_plan(plan, edge_case_documents())
    mixed_df = mix_documents(docs, weights_df, MIX)
    assert mixed_df.columns == docs.columns
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert to_multiset(mixed_df, "doc_id", "source") == to_multiset(expected)


def test_deep_tree_sampling_is_unbiased_by_size_and_partition_independent(spark):
    rows = [(n, "w " * (1, 5, 40)[n % 3]) for n in range(6000)]
    docs = documents(spark, rows)
    config = MixConfig(volume=0.3, fan_in=10)
    weights_df = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    plan = plan_mix(docs, weights_df, config).collect()
    assert abs(sum(row.taken for row in plan) - 0.3 * 92_000) < 40
    copies_by_size = defaultdict(list)
    for row in plan:
        copies_by_size[row.size].append(row.copies)
    assert [sum(copies) / 2000 for copies in copies_by_size.values()] == pytest.approx(
        [0.3] * 3, abs=0.035
    )
    assert to_multiset(
        plan_mix(docs.repartition(5), weights_df, config)
    ) == to_multiset(plan)


def test_excludes_unweighted_sources_and_caps_others_at_max_copies(spark):
    docs = documents(
        spark, [(1, "w w", "a"), (2, "w " * 50, "b"), (3, "w", "c"), (4, "w", "d")]
    )
    weights = [("a", 1.0), ("a", 2.0), ("c", -1.0), ("d", None), ("absent", 9.0)]
    plan_df = plan_mix(
        docs, spark.createDataFrame(weights, "source string, weight double"), MIX
    )
    expected = [(1, 4.0, 2), (2, 0.0, 0), (3, 0.0, 0), (4, 0.0, 0)]
    assert to_multiset(plan_df, "doc_id", "target", "copies") == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, assign_round_robin_weights(docs, (1,)), MIX).isEmpty()

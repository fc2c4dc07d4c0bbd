import random
import unicodedata

import numpy as np
import pytest

from moodtape.llm import decontamination, queries
from moodtape.llm.decontamination import (
    ContaminationRules,
    PassageIndex,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_documents,
    generate_text,
    sample,
    with_conflicting_columns,
)


def normalised(text: str) -> str:
    chars = (
        char.lower()[0] if unicodedata.category(char)[0] in "LMN" else " "
        for char in text
    )
    return " ".join("".join(chars).split())


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance to any substring of ``text``, using the full DP matrix."""
    code_points = np.array([ord(char) for char in text], int)
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for passage_char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(
            next_costs[1:], costs[:-1] + (code_points != ord(passage_char))
        )
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return int(costs.min())


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


def benchmark(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


@pytest.mark.parametrize("seed", range(20))
def test_index_search_matches_brute_force_edit_distance(seed, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    monkeypatch.setattr(decontamination, "_REGIONS_AT_ONCE", 300)
    rng = random.Random(seed)
    rules = ContaminationRules(
        passage_chars=60, min_chars=8, error_rate=0.15, q=rng.choice([3, 4, 6])
    )

    def random_text(max_chars: int) -> str:
        return "".join(rng.choices("abcÉé ,", k=rng.randint(0, max_chars)))

    items = [random_text(60) for _ in range(8)]
    texts = [
        random_text(size)
        + apply_random_edits(rng.choice(items) + "a" * 12, rng.randint(0, 10), rng)[
            :-12
        ]
        + random_text(size)
        for size in [0, 3, 90] * 15
    ]
    expected = [
        (row_idx, item_idx, edits)
        for row_idx, text in enumerate(map(normalised, texts))
        for item_idx, passage in enumerate(map(normalised, items))
        if len(passage) >= 8
        and (edits := min_substring_edit_distance(passage, text))
        <= rules.edit_budgets(np.array(len(passage)))
    ]
    row_idx, item_idx, _, _, edits = PassageIndex(items, rules).search(texts)
    assert expected
    assert to_multiset(zip(row_idx, item_idx, edits)) == to_multiset(expected)


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, data_root):
    items = sample(data_root, "benchmark", "item_id", "text")
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in sample(data_root, "documents", "doc_id", "text")
    }
    results = queries.benchmark_leaks(spark, f"{data_root}/sf0.001").collect()
    assert any(expected.values())
    assert {row.doc_id: row.item_ids for row in results} == expected
    assert all(row.contaminated == bool(row.item_ids) for row in results)


def test_detects_partial_match_despite_case_punctuation_and_typos(spark):
    item = generate_text(50, 100)
    excerpt = (
        apply_random_edits(item[200:330], 6, random.Random(0))
        .upper()
        .replace(" ", ",\n")
    )
    docs = documents(
        spark,
        [
            (1, f"{generate_text(51, 30)} {excerpt} {generate_text(52, 30)}"),
            (2, item[200:260]),
        ],
    )
    result_df = find_contamination(docs, benchmark(spark, [(7, item)]))
    assert to_multiset(result_df, "doc_id", "contaminated") == to_multiset(
        [(1, True), (2, False)]
    )


@pytest.mark.parametrize("edits", [0, 8, 11])
def test_detects_excerpt_at_any_item_offset(edits, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    # The benchmark item and the typos in its excerpts are synthetic.
    rng = random.Random(edits)
    item = generate_text(60, 22)
    passages = [item[start : start + 80] for start in range(len(item) - 79)]
    texts = [
        normalised(apply_random_edits(passage, edits, rng)) for passage in passages
    ]
    min_distances = [
        min(min_substring_edit_distance(passage, text) for passage in passages)
        for text in texts
    ]
    rows, _, _, _, distances = PassageIndex([item], ContaminationRules()).search(texts)
    expected = {
        row: distance for row, distance in enumerate(min_distances) if distance <= 8
    }
    assert expected and {row: distances[rows == row].min() for row in rows} == expected


def test_match_reports_its_position(spark):
    benchmark_df = benchmark(spark, [(7, "-- What is the capital of France?")])
    docs = documents(spark, [(1, "é... WHAT is  the capitol of France! Paris.")])
    assert to_multiset(
        find_contamination(docs, benchmark_df).first().matches
    ) == to_multiset([(7, 3, 35, 1)])


@pytest.mark.parametrize("shard_chars", [2**20, 300])
def test_handles_edge_case_documents_and_benchmark_items(spark, shard_chars):
    rows = edge_case_documents()
    shared_text = generate_text(1, 70)
    suffix = rows[12][1][-200:]
    benchmark_df = benchmark(
        spark,
        [
            (1, shared_text),
            (1, shared_text),
            (None, suffix),
            (2, None),
            (3, ""),
            (4, "one"),
        ],
    )
    docs = documents(spark, rows)
    rules = ContaminationRules(shard_chars=shard_chars)
    expected_flags = [
        shared_text in (text or "") or suffix in (text or "") for _, text, _ in rows
    ]
    result_df = find_contamination(docs, benchmark_df, rules)
    assert to_multiset(result_df, "doc_id", "contaminated") == to_multiset(
        zip([row[0] for row in rows], expected_flags)
    )
    clean_df = drop_contaminated(docs, benchmark_df, rules)
    assert clean_df.columns == docs.columns
    expected = [
        row for row, is_contaminated in zip(rows, expected_flags) if not is_contaminated
    ]
    assert to_multiset(clean_df, "doc_id", "text", "source") == to_multiset(expected)


def test_handles_empty_tables(spark):
    result_df = find_contamination(
        documents(spark, [(1, generate_text(0, 30))]), benchmark(spark, [])
    )
    assert tuple(result_df.first()) == (1, False, [], [])
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, generate_text(0, 30))])
    ).isEmpty()

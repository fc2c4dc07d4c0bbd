import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from moodtape.llm import queries
from moodtape.llm.gray_index import GrayIndex, gray_ranks
from moodtape.llm.simhash import (
    SimHash,
    find_near_duplicate_edges,
    drop_near_duplicates,
    simhash_components,
)
from tests.llm.corpora import (
    ascii_lower,
    to_multiset,
    documents,
    apply_word_edits,
    edge_case_documents,
    sample,
    words,
)


def fingerprint(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def close(fingerprints, max_distance: int = 4) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def components(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    result = []
    for component in groups(distinct_fingerprints, close(distinct_fingerprints)):
        members = [
            (doc_id, f"{fp:016x}") for doc_id, fp in doc_fingerprints if fp in component
        ]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        result += [(*row, component_id) for row in members]
    return result


def generate_similar_fingerprints(seed: int, count: int, n_bits: int) -> list[int]:
    """Generate fingerprints by flipping one to six of an earlier one's lowest `n_bits` bits."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64)]
    while len(set(fingerprints)) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(n_bits), rng.randint(1, 6))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return list(dict.fromkeys(fingerprints))


def test_query_matches_brute_force(spark, data_root):
    result_df = queries.near_duplicate_components(spark, f"{data_root}/sf0.001")
    assert result_df.columns == ["doc_id", "fingerprint", "component_id"]
    assert to_multiset(result_df) == to_multiset(
        components(sample(data_root, "documents", "doc_id", "text"))
    )


def test_edge_cases_match_brute_force_and_dedup_keeps_one_row_per_component(
    spark, salting
):
    rows = [
        *edge_case_documents(),
        (
            11,
            apply_word_edits(edge_case_documents()[12][1], 10_000)
            .upper()
            .replace("É", "é"),
        ),
    ]
    docs_df = documents(spark, rows)
    expected = components(rows)
    assert (11, 8) in [(doc_id, component_id) for doc_id, _, component_id in expected]
    assert to_multiset(simhash_components(docs_df)) == to_multiset(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    component_ids = {
        int(hex_fp, 16): component_id for _, hex_fp, component_id in expected
    }
    expected_ids = [
        (component_ids[min(group)],)
        for group in groups(component_ids, close(component_ids))
    ]
    assert to_multiset(deduplicated_df, "doc_id") == to_multiset(expected_ids)


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(documents(spark, [])).isEmpty()


def test_repartitioning_oversized_cells_preserves_components(spark, stored_steps):
    unsigned = np.array(
        generate_similar_fingerprints(1, 150, 64)
        + generate_similar_fingerprints(2, 150, 24),
        np.uint64,
    )
    fingerprints = unsigned.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, SimHash(cell_size=20)).collect()
    assert len(stored_steps) > 3
    assert groups(fingerprints, edges) == groups(fingerprints, close(fingerprints))


def test_gray_ranks_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 77, 2**63, 2**64 - 1], np.uint64)
    assert gray_ranks(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_index_finds_each_close_pair_within_a_cell_once(distance):
    cells = [
        generate_similar_fingerprints(3, 400, 64),
        [5],
        generate_similar_fingerprints(4, 500, 12),
        [0, 2**64 - 1, 4],
    ]
    fingerprints = [fp for cell in cells for fp in cell]
    index = GrayIndex(
        np.array(fingerprints, np.uint64), np.array([len(cell) for cell in cells])
    )
    actual = [
        (fingerprints[a], fingerprints[b])
        for batch in index.close_pairs(distance)
        for a, b in zip(*batch)
    ]
    expected = [pair for cell in cells for pair in close(cell, distance)]
    assert to_multiset(map(sorted, actual)) == to_multiset(map(sorted, expected))

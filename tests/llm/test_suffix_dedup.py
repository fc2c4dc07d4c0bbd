import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodtape.llm import queries
from moodtape.llm.suffix_array import build_suffix_array
from moodtape.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpora import (
    to_multiset,
    documents,
    is_earlier,
    edge_case_documents,
    generate_text,
    sample,
)


def reference_dedup(rows: list[tuple], min_bytes: int) -> list[tuple]:
    """Deduplicate by brute force. Return each row's ID, size, removed spans and remaining bytes."""
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_by_substring = {}
    for doc_id, data in sorted(encoded, key=lambda row: (row[0] is None, row[0])):
        for i in range(len(data) - min_bytes + 1):
            first_doc_by_substring.setdefault(data[i : i + min_bytes], doc_id)
    result = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if is_earlier(first_doc_by_substring[data[i : i + min_bytes]], doc_id):
                removal_mask[i : i + min_bytes] = b"x" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        result.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, x in zip(data, removal_mask) if not x),
            )
        )
    return result


def run_suffix_dedup(spark, rows: list[tuple], **options) -> list[tuple]:
    result = remove_repeated_strings(documents(spark, rows), **options).collect()
    return [(*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result]


def is_sorted(text: bytes) -> bool:
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    return build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@settings(max_examples=300)
@given(
    st.lists(st.tuples(st.text("\0abc", max_size=5), st.integers(1, 9)), max_size=30)
)
def test_suffix_array_is_sorted(runs):
    assert is_sorted("".join(word * count for word, count in runs).encode())


def test_suffix_array_is_sorted_for_long_and_self_similar_texts():
    fibonacci = [b"b", b"a"]
    while len(fibonacci[-1]) < 3000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    assert all(
        map(
            is_sorted,
            [
                fibonacci[-1],
                b"a" * 2000,
                bytes(range(256)),
                generate_text(0, 2000).encode(),
            ],
        )
    )


def test_query_matches_brute_force(spark, data_root):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_dedup(
            sample(data_root, "documents", "doc_id", "text"), 50
        )
    ]
    result_df = queries.repeated_string_digests(spark, f"{data_root}/sf0.001")
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>"
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_edge_cases_match_brute_force(spark):
    assert to_multiset(run_suffix_dedup(spark, edge_case_documents())) == to_multiset(
        reference_dedup(edge_case_documents(), 50)
    )


@pytest.mark.parametrize(
    "length, max_anchor_pieces", [(1, 9), (8, 9), (13, 9), (50, 2), (50, 999)]
)
def test_dense_repeats_match_brute_force(spark, length, max_anchor_pieces):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("ab\0é", k=rng.randint(1, 45))) for _ in range(12)]
    rows = [
        (rng.randrange(80), "".join(rng.choices(fragments, k=n % 9)))
        for n in range(120)
    ]
    actual = run_suffix_dedup(
        spark,
        rows,
        min_bytes=length,
        max_anchor_pieces=max_anchor_pieces,
        block_bytes=999,
    )
    assert to_multiset(actual) == to_multiset(reference_dedup(rows, length))


def test_applies_min_bytes_threshold_and_respects_document_boundaries(spark):
    text = generate_text(0, 40).replace("é", "e")
    rows = [
        (1, text[:100]),
        (2, text[100:]),
        (3, f"[{text[:49]}]"),
        (4, f"<{text[:50]}>"),
    ]
    rows.append((5, text[60:140]))
    assert {row[0]: row[2] for row in run_suffix_dedup(spark, rows)} == {
        1: (),
        2: (),
        3: (),
        4: ((1, 51),),
        5: (),
    }


def test_empty_input_returns_no_rows(spark):
    assert run_suffix_dedup(spark, []) == []

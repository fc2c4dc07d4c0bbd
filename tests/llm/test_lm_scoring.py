import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from moodtape.llm import queries
from moodtape.llm.context_tree import compute_code_lengths
from moodtape.llm.lm_scoring import score_texts
from tests.llm.corpora import (
    ascii_lower,
    to_multiset,
    documents,
    edge_case_documents,
    sample,
    words,
)

BASE_COLUMNS = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens"]


def unigram_scores(rows: list[tuple], is_held_out) -> list[tuple]:
    tokenised_docs = [(row[0], [*words(ascii_lower(row[1])), None]) for row in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenised_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    result = []
    for doc_id, tokens in tokenised_docs:
        score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        result.append(
            (doc_id, is_held_out(doc_id), len(tokens), n_known, total, round(score, 4))
        )
    return result


def get_base_scores(rows: list) -> list[tuple]:
    return [
        (*(row[name] for name in BASE_COLUMNS), round(row.base_score, 4))
        for row in rows
    ]


def bit_contexts(text: str, depth: int):
    """Yield ``(bit prefix within the byte, preceding bytes in reverse, bit)`` for each bit."""
    data = b"\xff" * depth + text.encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_idx in range(8):
            yield bits[:bit_idx], data[offset - depth : offset][::-1], bits[bit_idx]


def weighted_probability(seen: list[tuple]) -> Fraction:
    """Compute the exact context tree weighting (CTW) probability of ``(context, bit)`` pairs."""
    kt_estimate = Fraction(1)
    counts = Counter()
    children = defaultdict(list)
    for context, bit in seen:
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    children_probability = math.prod(map(weighted_probability, children.values()))
    return (kt_estimate + children_probability) / 2 if children else kt_estimate


@pytest.mark.parametrize("depth", [0, 3])
def test_scores_match_reference_ctw_probability_ratios(spark, depth):
    texts = ["abracadabra abra", "cadabra é", "", "abracadabra", "zé\0"]
    trees = defaultdict(list)
    for text in texts[:3]:
        for prefix, *event in bit_contexts(text, depth):
            trees[prefix].append(event)
    expected = [
        sum(
            math.log10(
                weighted_probability([*trees[prefix], event])
                / weighted_probability(trees[prefix])
            )
            for prefix, *event in bit_contexts(text, depth)
        )
        for text in texts
    ]
    scored_df = score_texts(
        documents(spark, enumerate(texts)), col("doc_id") >= 3, depth
    )
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(
        expected, rel=1e-9
    )


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    counts = {0x010203: 10**12, 0x010204: 3, 0x090203: 5, 0x090207: 10**9}
    ngrams = [
        (context << 8 | byte)
        for context in (0x0102, 0x0902, 0x0502, 0x0606)
        for byte in range(256)
    ]
    counts_df = spark.createDataFrame(
        [(ngram, counts.get(ngram, 0)) for ngram in ngrams], "gram long, count long"
    )
    totals = Counter()
    for gram, bits in compute_code_lengths(counts_df, 2).collect():
        totals[gram >> 8] += 2**-bits
    assert list(totals.values()) == pytest.approx([1] * 4)


def test_query_matches_unigram_baseline_and_predicts_held_out_text(spark, data_root):
    scored_df = queries.language_model_scores(spark, f"{data_root}/sf0.001")
    assert scored_df.columns[:7] == [*BASE_COLUMNS, "base_score", "score"]
    results = scored_df.collect()
    rows = sample(data_root, "documents", "doc_id", "text")
    expected = unigram_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert to_multiset(get_base_scores(results)) == to_multiset(expected)
    held_out_bpb = sorted(row.bits_per_byte for row in results if row.held_out)
    assert held_out_bpb[len(held_out_bpb) // 2] < 2.6


def test_handles_edge_case_rows(spark):
    results = score_texts(
        documents(spark, edge_case_documents()), col("doc_id") % 3 == 0, 1
    ).collect()
    expected = unigram_scores(edge_case_documents(), lambda doc_id: doc_id in (3, 6, 9))
    assert to_multiset(get_base_scores(results)) == to_multiset(expected)
    assert all(-math.inf < row.score < 0 for row in results)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    row = score_texts(documents(spark, [(1, "a b")]), lit(True), 1).first()
    assert (row.n_known, row.base_score, row.bits_per_byte) == pytest.approx((0, 0, 8))


def test_empty_input_returns_no_rows(spark):
    assert score_texts(documents(spark, []), lit(False), 1).collect() == []

import random
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from moodtape.llm import passage_dedup, queries
from moodtape.llm.chaining import (
    Match,
    aligned_passages,
    find_best_segment,
    find_collinear_chains,
)
from moodtape.llm.passage_dedup import PassageRules, remove_repeated_passages
from moodtape.llm.surroundings import may_align
from tests.llm.corpora import (
    ascii_lower,
    to_multiset,
    documents,
    apply_word_edits,
    is_earlier,
    edge_case_documents,
    generate_text,
    sample,
    words,
)


def edit_distance(left: list, right: list) -> int:
    costs = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev, costs = costs, [i]
        for j, right_word in enumerate(right):
            costs.append(
                min(prev[j] + (left_word != right_word), prev[j + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def assert_matches_brute_force(
    actual: list, rows: list[tuple], min_words: int = 50
) -> None:
    """Assert that all exact repeats are removed and each removal is similar to an earlier text."""
    words_by_doc = {row[0]: words(ascii_lower(row[1])) for row in sorted(rows)}
    first_doc_by_ngram = {}
    for doc_id, doc_words in words_by_doc.items():
        for i in range(len(doc_words) - min_words + 1):
            first_doc_by_ngram.setdefault(tuple(doc_words[i : i + min_words]), doc_id)
    assert sorted(row.doc_id for row in actual) == list(words_by_doc)
    for row in actual:
        doc_words = words_by_doc[row.doc_id]
        removed = {
            i for passage in row.passages for i in range(passage.start, passage.end)
        }
        for i in range(len(doc_words) - min_words + 1):
            if is_earlier(
                first_doc_by_ngram[tuple(doc_words[i : i + min_words])], row.doc_id
            ):
                assert removed.issuperset(range(i, i + min_words))
        for passage in row.passages:
            copy = doc_words[passage.start : passage.end]
            source = words_by_doc[passage.source_doc_id][
                passage.source_start : passage.source_end
            ]
            assert (
                passage.source_doc_id < row.doc_id
                and len(copy) >= min_words
                and passage.identity >= 0.8
            )
            max_edits = len(copy) * (1 - passage.identity) / passage.identity + 1e-9
            assert copy == source or edit_distance(copy, source) <= max_edits
        assert (row.n_words, row.n_removed_words) == (len(doc_words), len(removed))
        assert words(ascii_lower(row.text)) == [
            word for i, word in enumerate(doc_words) if i not in removed
        ]


def run_passage_dedup(spark, rows: list[tuple]) -> dict:
    return {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }


@pytest.mark.parametrize("seed", range(30))
def test_first_chain_score_matches_quadratic_dp(seed):
    rng = random.Random(seed)
    matches = sorted(
        {
            Match(rng.randrange(90), rng.randrange(90), rng.randint(1, 9))
            for _ in range(40)
        }
    )

    def gap_score(prev: Match, curr: Match) -> float:
        gaps = curr.own - prev.own - prev.length, curr.other - prev.other - prev.length
        return -0.1 * sum(gaps) if min(gaps) >= 0 else -1e9

    best = {}
    for match in matches:
        best[match] = match.length + max(
            [0, *(best[prev] + gap_score(prev, match) for prev in best)]
        )
    chains = find_collinear_chains(rng.sample(matches, len(matches)), 0.1)
    score = sum(match.length for match in chains[0]) + sum(
        gap_score(*pair) for pair in pairwise(chains[0])
    )
    assert score == pytest.approx(max(best.values()))
    assert sorted(match for chain in chains for match in chain) == matches


@pytest.mark.parametrize("seed", range(40))
def test_best_segment_maximizes_score_given_min_length_and_identity(seed):
    rng, matches, offset = random.Random(seed), [], 0
    for _ in range(14):
        matches.append(Match(offset, offset, rng.randint(1, 12)))
        offset += matches[-1].length + rng.randint(1, 3)

    def span(segment: list[Match]) -> int:
        return segment[-1].own + segment[-1].length - segment[0].own

    def score(segment: list[Match]) -> int:
        return 5 * sum(match.length for match in segment) - 4 * span(segment)

    segments = (
        matches[start:end] for start, end in combinations(range(len(matches) + 1), 2)
    )
    valid = [
        segment for segment in segments if span(segment) >= 50 and score(segment) >= 0
    ]
    best_slice = find_best_segment(matches, 50, 0.8)
    assert bool(best_slice) == bool(valid)
    if best_slice:
        assert matches[best_slice] in valid and score(matches[best_slice]) == max(
            map(score, valid)
        )


def test_tolerates_boundary_edits_but_ignores_isolated_word_match(spark):
    source = generate_text(1, 56).split()

    def replace_words(*positions: int) -> str:
        return " ".join(
            f"x{positions[0]}" if i in positions else word
            for i, word in enumerate(source)
        )

    rows = [
        (1, " ".join(source)),
        (2, replace_words(3, 4, 7, 48, 51, 52)),
        (3, replace_words(48, 49, 51, 52, 53, 54, 55)),
    ]
    actual = run_passage_dedup(spark, rows)
    assert_matches_brute_force(list(actual.values()), rows)
    assert actual[2].n_removed_words >= 50 and actual[3].n_removed_words == 0


def test_query_matches_brute_force(spark, data_root):
    actual = queries.repeated_passages(spark, f"{data_root}/sf0.001").collect()
    assert_matches_brute_force(actual, sample(data_root, "documents", "doc_id", "text"))


@pytest.mark.parametrize("seed", range(3))
def test_removes_all_exact_repeats_in_repetitive_texts(spark, seed):
    rng = random.Random(seed)
    phrases = [generate_text(n, rng.randint(1, 9)) for n in range(4 + 3 * seed)]
    rows = [
        (n, " ".join(rng.choices(phrases, k=rng.randint(0, 20)))) for n in range(150)
    ]
    rules = PassageRules(min_words=20, seed_words=3, seed_window=5)
    actual = remove_repeated_passages(
        documents(spark, rows), rules, block_bytes=3000
    ).collect()
    assert_matches_brute_force(actual, rows, 20)


def test_applies_min_words_threshold_despite_earlier_partial_matches(spark):
    passage = generate_text(0, 50).split()
    inserts = map(" ".join, [passage[:49], passage[1:], passage, passage, passage[:49]])
    rows = [
        (n, f"{generate_text(n, 20)}\n{text}\n{generate_text(n + 9, 5)}")
        for n, text in enumerate(inserts, 1)
    ]
    actual = run_passage_dedup(spark, rows)
    assert [actual[n].n_removed_words for n in range(1, 6)] == [0, 0, 0, 50, 0]
    assert to_multiset(actual[4].passages) == to_multiset([(20, 70, 20, 70, 1.0, 3)])
    assert actual[4].text == f"{generate_text(4, 20)}\n{generate_text(13, 5)}"
    assert actual[5].text == rows[4][1]


def test_detects_edited_copy_when_earlier_documents_overlap_its_source(spark):
    # The passages and their edits are synthetic.
    rows = []
    for case, (size, overlap) in enumerate([(60, 40), (60, 45), (70, 40), (90, 48)]):
        source = generate_text(case, size).split()
        copy = [*source[: size // 2], "changed", *source[size // 2 + 1 :]]
        texts = map(" ".join, [source[:overlap], source[-overlap:], source, copy])
        rows += enumerate(texts, 4 * case)
    actual = run_passage_dedup(spark, rows)
    assert_matches_brute_force(list(actual.values()), rows)
    for doc_id, text in rows[3::4]:
        similar_ids = [
            n
            for n, other in rows[:doc_id]
            if edit_distance(words(text), words(other)) <= 10
        ]
        assert [
            passage.source_doc_id for passage in actual[doc_id].passages
        ] == similar_ids
        assert actual[doc_id].text == ""


def test_removes_edited_and_reordered_passages_and_keeps_new_text(spark):
    first = generate_text(1, 203)
    second = generate_text(2, 200)
    rows = [
        (1, f"{first} {second}"),
        (
            2,
            f"{generate_text(3, 30)} {apply_word_edits(first, 12)} {generate_text(4, 30)}",
        ),
        (3, f"{second} {generate_text(5, 10)} {first}"),
        (4, f"{first} {generate_text(6, 60)} {second}"),
        (
            5,
            " ".join(
                word if i % 3 else "other" for i, word in enumerate(second.split())
            ),
        ),
    ]
    actual = run_passage_dedup(spark, rows)
    assert_matches_brute_force(list(actual.values()), rows)
    assert actual[2].text == f"{generate_text(3, 30)} {generate_text(4, 30)}"
    assert actual[2].passages[0].identity == pytest.approx(11 / 12, abs=0.02)
    assert [actual[n].text.strip() for n in (3, 4, 5)] == [
        generate_text(5, 10),
        generate_text(6, 60),
        rows[4][1],
    ]


def test_detects_all_heavily_edited_copies(spark):
    # The passages and their edits are synthetic.
    rng, rows = random.Random(0), []
    edit_patterns = [range(2, 58, step) for step in (5, 6, 7, 10)] * 5
    edit_patterns += [
        rng.sample(range(2, 58), count) for count in (6, 9, 12) for _ in range(40)
    ]
    for case, positions in enumerate(edit_patterns):
        source = generate_text(case, 60).split()
        copy = [f"x{case}" if i in positions else word for i, word in enumerate(source)]
        assert edit_distance(copy, source) <= 12
        rows += [(2 * case, " ".join(source)), (2 * case + 1, " ".join(copy))]
    actual = run_passage_dedup(spark, rows)
    assert_matches_brute_force(list(actual.values()), rows)
    assert sum(actual[doc_id].n_removed_words >= 50 for doc_id, _ in rows[1::2]) == len(
        edit_patterns
    )


def test_shared_passage_produces_about_two_chains_per_document(spark, stored_steps):
    rows = [
        (n, f"{generate_text(n, 10)} {generate_text(0, 80)}") for n in range(1, 400)
    ]
    actual = run_passage_dedup(spark, rows)
    assert all(actual[n].n_removed_words >= 80 for n in range(2, 400))
    assert stored_steps[0].count() == pytest.approx(2 * len(rows), rel=0.05)


def test_periodic_text_produces_few_chains(spark, stored_steps):
    rows = [(1, "la " * 60 + "do re " * 25), (2, "la " * 5000), (3, "do re " * 26)]
    actual = run_passage_dedup(spark, rows)
    assert_matches_brute_force(list(actual.values()), rows)
    assert stored_steps[0].count() < 5000 / 20


def count_candidate_pairs(stored_steps: list) -> int:
    (candidates_df,) = (step for step in stored_steps if "rows" in step.columns)
    return sum(len(row.rows) for row in candidates_df.collect())


def test_long_common_line_yields_few_candidates_without_missing_source(
    spark, stored_steps
):
    # The line and the edited copy are synthetic.
    line = generate_text(0, 36)
    tail = generate_text(999, 18)
    rows = [
        (n, f"{generate_text(n, 30)} {line} {tail * (n == 450)}") for n in range(1, 500)
    ]
    edited_tail = ["other", *tail.split()[1:16]]
    rows.append((500, " ".join([line, *edited_tail])))
    actual = run_passage_dedup(spark, rows)
    assert [n for n, row in actual.items() if row.passages] == [500]
    assert to_multiset(actual[500].passages) == to_multiset(
        [(0, 52, 30, 82, 51 / 52, 450)]
    )
    assert count_candidate_pairs(stored_steps) < 20 * len(rows)


def test_near_duplicates_are_fully_removed_with_few_candidates(spark, stored_steps):
    # The copies and edits are synthetic. The truncated copy needs their leading words to match.
    source = generate_text(0, 120).split()
    copies = [[*source[:4], f"x{n}", f"y{n}", *source[6:]] for n in range(400)]
    copies[200] = copies[200][:52]
    rows = list(enumerate(map(" ".join, copies)))
    actual = run_passage_dedup(spark, rows)
    assert all(actual[n].text == "" for n in range(200, 400))
    assert count_candidate_pairs(stored_steps) < 20 * len(rows)


@pytest.fixture
def pairings(monkeypatch) -> list:
    """Capture the candidate document pairs generated from seeds, before deduplication."""
    captured = []
    by_address = passage_dedup.by_address

    def by_address_spy(*args):
        captured.append(by_address(*args))
        return captured[-1]

    monkeypatch.setattr(passage_dedup, "by_address", by_address_spy)
    return captured


def test_documents_sharing_only_a_line_below_min_words_are_not_paired(spark, pairings):
    # The line and the edited copy are synthetic.
    line = generate_text(0, 45)

    def make_unique_text(doc_id: int) -> str:
        return " ".join(f"w{doc_id}x{i}" for i in range(12))

    rows = [
        (n, f"{make_unique_text(n)} {line} {make_unique_text(n)}") for n in range(60)
    ]
    rows.append((60, f"{line} other {make_unique_text(41)}"))
    actual = run_passage_dedup(spark, rows)
    assert [n for n, row in actual.items() if row.passages] == [60]
    assert to_multiset(actual[60].passages) == to_multiset(
        [(0, 58, 12, 69, 57 / 58, 41)]
    )
    # Collisions between two-byte word codes add a few false-positive pairs.
    assert pairings[0].count() < 10


def test_long_exact_match_reports_only_first_and_last_seeds():
    word_codes = np.pad(np.arange(1, 201), (50, 104)).astype(np.uint16)
    windows = np.lib.stride_tricks.sliding_window_view(word_codes, 154)[60:140]
    is_neighbor_open = np.ones((len(windows), 2), bool)
    is_neighbor_open[0, 0] = is_neighbor_open[-1, 1] = False
    is_reported = PassageRules().extension.reports(windows, windows, is_neighbor_open)
    assert is_reported.nonzero()[0].tolist() == [0, len(windows) - 1]


def test_reports_seed_when_any_left_and_right_extensions_form_a_passage():
    rng = random.Random(0)
    extension = PassageRules(10, seed_words=3, seed_window=2).extension

    def score_extensions(target: list, source: list) -> list[tuple[int, int]]:
        scores = -4 * np.add.outer(range(len(target) + 1), range(len(source) + 1))
        endpoints = [(0, 0)]
        for i, j in np.ndindex(len(target), len(source)):
            scores[i + 1, j + 1] = (
                max(scores[i, j], scores[i, j + 1], scores[i + 1, j]) - 4
            )
            if target[i] == source[j]:
                endpoints.append((i + 1, scores[i, j] + 1))
                scores[i + 1, j + 1] = max(scores[i + 1, j + 1], scores[i, j] + 1)
        return endpoints

    windows = np.zeros((2, 2000, 33), np.uint16)
    expected = []
    for case in range(windows.shape[1]):
        contexts = [rng.choices([1, 2], [5, 1], k=rng.randint(2, 5)) for _ in range(4)]
        for window, left, right in zip(windows[:, case], contexts[:2], contexts[2:]):
            window[10 - len(left) : 13 + len(right)] = [*left[::-1], 7, 8, 9, *right]
        pairs = product(
            score_extensions(*contexts[:2]), score_extensions(*contexts[2:])
        )
        expected.append(
            any(i + 3 + j >= 10 and a + 3 + b >= 0 for (i, a), (j, b) in pairs)
        )
    assert 200 < sum(expected) < 1800
    assert (
        extension.reports(*windows, np.zeros((len(expected), 2), bool)).tolist()
        == expected
    )


def test_skips_alignment_of_spurious_matches_between_long_tables():
    rng, align_calls = np.random.default_rng(0), []
    target, source = 2 * rng.integers(1, 40, (2, 4000), np.uint32)
    target[::2] = source[::2] = 100
    target[1000:1060] = source[3000:3060]

    def align_spy(*args):
        align_calls.append(args)
        return aligned_passages(*args)

    is_unmatched = np.ones(len(target), bool)
    assert list(
        passage_dedup._find_additional_passages(
            target, source, is_unmatched, PassageRules(), align_spy
        )
    )
    assert not is_unmatched[1000:1060].any() and len(align_calls) < 50


def test_repeated_line_is_not_aligned_for_every_pair_of_occurrences():
    line = np.arange(2, 74, 2, np.uint32)
    align_calls = []
    edited_line = np.where(np.arange(36) % 12 < 3, line[::-1], line)
    target = np.tile(edited_line, 30)
    source = np.tile(line, 30)

    def align_spy(*args):
        align_calls.append(args)
        return aligned_passages(*args)

    is_unmatched = np.ones(len(target), bool)
    assert not list(
        passage_dedup._find_additional_passages(
            target, source, is_unmatched, PassageRules(), align_spy
        )
    )
    assert 0 < len(align_calls) < 30 * 30


def test_local_alignment_scores_match_smith_waterman():
    targets, sources = np.random.default_rng(0).integers(1, 3, (2, 60, 25))
    scores = np.zeros((60, 26, 26), int)
    for i, j in np.ndindex(25, 25):
        diagonal_score = scores[:, i, j] + np.where(
            targets[:, i] == sources[:, j], 1, -2
        )
        gap_score = np.maximum(scores[:, i, j + 1], scores[:, i + 1, j]) - 2
        scores[:, i + 1, j + 1] = np.maximum(diagonal_score, gap_score).clip(0)
    for min_score in range(4, 14):
        assert (
            may_align(targets, sources, min_score) == (scores.max((1, 2)) >= min_score)
        ).all()


def test_handles_edge_case_documents(spark, salting):
    rows = edge_case_documents()
    result_df = remove_repeated_passages(documents(spark, rows))
    n_inner_words = len(words(rows[12][1][99_999:104_001])) - 2
    removed_counts = [0, 0, 0, 0, 0, 70, 70, 70, 70, 0, 0, 0, 0, n_inner_words, 0, 0]
    expected = [
        (doc_id, len(words(text)), count)
        for (doc_id, text, _), count in zip(rows, removed_counts)
    ]
    assert to_multiset(
        result_df, "doc_id", "n_words", "n_removed_words"
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert run_passage_dedup(spark, []) == {}

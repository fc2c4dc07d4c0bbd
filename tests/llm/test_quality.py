import re
from collections import Counter, defaultdict

from moodtape.llm import queries
from moodtape.llm.quality import QualityRules, clean_documents, evaluate_quality
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_documents,
    generate_text,
    runs_python,
    sample,
    words,
)

RESULT_COLUMNS = (
    """doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept
    n_words_left""".split()
)


def compute_expected_results(
    rows: list[tuple], rules: QualityRules = QualityRules()
) -> list[tuple]:
    def get_nonblank_lines(text):
        return [line for line in (text or "").split("\n") if words(line)]

    def normalize(line):
        return " ".join(words(re.sub("[0-9]", " ", line.lower())))

    texts_by_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for _, text, host in rows:
        for line in get_nonblank_lines(text):
            texts_by_line[host, normalize(line)].add(text)
            texts_by_host[host].add(text)
    result = []
    for doc_id, text, host in rows:
        doc_words = words(text)
        ngrams = [tuple(doc_words[i : i + 8]) for i in range(len(doc_words) - 7)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
        base_failed = len(doc_words) < 20 or 100 * len(repeated_positions) > 30 * len(
            doc_words
        )
        limit = max(
            rules.max_line_documents, rules.max_line_share * len(texts_by_host[host])
        )
        content_lines = [
            line
            for line in get_nonblank_lines(text)
            if len(texts_by_line[host, normalize(line)]) <= limit
        ]
        n_words_left = len(words(" ".join(content_lines)))
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        n_dup_lines = len(get_nonblank_lines(text)) - len(set(get_nonblank_lines(text)))
        metrics = (
            len(doc_words),
            len("".join(doc_words)),
            n_symbols,
            n_dup_lines,
            len(repeated_positions),
        )
        is_kept = (
            not base_failed
            and n_words_left >= 20
            and 100 * n_words_left >= 30 * len(doc_words)
        )
        result.append((doc_id, *metrics, base_failed, is_kept, n_words_left))
    return result


def test_query_matches_brute_force(spark, data_root):
    result_df = queries.quality_verdicts(spark, f"{data_root}/sf0.001")
    assert result_df.columns[:8] == RESULT_COLUMNS[:8]
    assert [dtype for _, dtype in result_df.dtypes[:8]] == ["bigint"] * 6 + [
        "boolean"
    ] * 2
    rows = sample(data_root, "documents", "doc_id", "text", "source")
    assert to_multiset(result_df, *RESULT_COLUMNS) == to_multiset(
        compute_expected_results(rows)
    )


def test_edge_cases_match_brute_force_with_hot_key_salting(spark, salting):
    rules = QualityRules(max_line_documents=1)
    result_df = evaluate_quality(documents(spark, edge_case_documents()), rules)
    assert to_multiset(result_df, *RESULT_COLUMNS) == to_multiset(
        compute_expected_results(edge_case_documents(), rules)
    )


def test_metrics_match_hand_computed_values(spark):
    ngram = "a b c d e f g h"
    rows = [
        (1, f"{ngram}\n \n{ngram}\n \né <b> 5%"),
        (2, "x " * 9),
        (3, f"{ngram} a b c d e f g"),
    ]
    assert to_multiset(
        evaluate_quality(documents(spark, rows)), *RESULT_COLUMNS[:6]
    ) == to_multiset([(1, 19, 22, 3, 1, 16), (2, 9, 9, 0, 0, 9), (3, 15, 15, 0, 0, 0)])


def test_repetition_and_word_count_thresholds_are_inclusive(spark):
    phrase = generate_text(0, 9)
    rows = [(n, f"{phrase} {generate_text(n, n - 18)} {phrase}") for n in (59, 60)]
    rows += [(n, generate_text(n, n)) for n in (19, 20)]
    result_df = evaluate_quality(documents(spark, rows))
    assert to_multiset(result_df, "doc_id", "kept") == to_multiset(
        [(59, False), (60, True), (19, False), (20, True)]
    )


def test_removes_per_host_boilerplate_and_drops_documents_left_too_short(spark):
    footer = generate_text(0, 25)
    rows = [
        (n, f"{generate_text(n, 30)}\n{footer.upper()}  {n}\n\nend{'s' * n}", "a")
        for n in range(1, 11)
    ]
    rows += [
        (20, f"{footer}\n{generate_text(20, 19)}", "a"),
        (21, f"{footer}\n{generate_text(21, 19)}", "b"),
    ]
    docs_df = documents(spark, rows)
    cleaned_df = clean_documents(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [
        (n, f"{generate_text(n, 30)}\n\nend{'s' * n}", "extra") for n in range(1, 11)
    ]
    assert to_multiset(cleaned_df, "doc_id", "text", "kept") == to_multiset(
        [*expected, (21, rows[-1][1], "extra")]
    )


def test_duplicate_documents_and_rare_quotations_are_not_boilerplate(spark):
    duplicate_rows = [(n, generate_text(0, 30), "a") for n in range(30)]
    quotation_rows = [
        (n, f"{generate_text(n, 30)}\n{'quoted' * (n < 111)}", "b")
        for n in range(100, 160)
    ]
    result_df = evaluate_quality(
        documents(spark, duplicate_rows + quotation_rows),
        QualityRules(max_line_share=0.2),
    )
    assert result_df.where("NOT kept OR size(removed_lines) > 0").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
    assert clean_documents(documents(spark, [])).isEmpty()


def test_query_runs_no_python_on_executors(spark, data_root, stored_steps):
    result_df = queries.quality_verdicts(spark, f"{data_root}/sf0.001")
    assert not any(map(runs_python, [result_df, *stored_steps]))

import re

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from moodtape.llm.corpus import read_corpus_table, materialize
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_documents,
    generate_text,
    sample,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.PIPELINE_STAGES]


def full_documents(spark, rows: list[tuple]):
    null_columns = {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    return documents(spark, rows).withColumns(null_columns)


def test_each_stage_produces_expected_output(spark, data_root):
    benchmark_text = max(
        (text for text, in sample(data_root, "benchmark", "text")), key=len
    )
    clean_rows = [(n, generate_text(n, 40), "abc"[n % 3]) for n in range(60)]
    rows = [
        (n, f"{text}\nAll rights reserved", source) for n, text, source in clean_rows
    ]
    rows += [
        (100, "too short", "a"),
        (101, clean_rows[7][1], "c"),
        (102, f"{generate_text(102, 40)} {benchmark_text}", "b"),
    ]
    docs_df = full_documents(spark, rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = materialize(stage(spark, docs_df, f"{data_root}/sf0.001"))
        stage_outputs.append(docs_df)
    filtered_df, deduplicated_df, decontaminated_df, mixed_df, encoded_df = (
        stage_outputs
    )

    assert to_multiset(filtered_df, "doc_id") == to_multiset(
        (n,) for n in [*range(60), 101, 102]
    )
    assert to_multiset(deduplicated_df, "doc_id") == to_multiset(
        (n,) for n in [*range(60), 102]
    )
    assert to_multiset(decontaminated_df) == to_multiset(
        (n, text, None, source, len(text)) for n, text, source in clean_rows
    )
    source_counts = to_multiset(mixed_df, "source")
    assert (
        source_counts["a",] == 40
        and source_counts["b",] in (16, 17)
        and source_counts["c",] in (33, 34)
    )
    assert to_multiset(encoded_df, "doc_id") == to_multiset(mixed_df, "doc_id")


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", STAGE_NAMES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_root, name, rows):
    data_dir = f"{data_root}/sf0.001"
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, full_documents(spark, rows), data_dir
    )
    if name != STAGE_NAMES[-1]:
        assert (
            result_df.dtypes == read_corpus_table(spark, data_dir, "documents").dtypes
        )
    output_ids = {row.doc_id for row in result_df.collect()}
    assert bool(output_ids) == bool(rows) and output_ids <= {row[0] for row in rows}


@pytest.mark.parametrize("name", STAGE_NAMES[:-1])
def test_stage_shuffles_text_only_once(spark, data_root, setting, name):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    data_dir = f"{data_root}/sf0.001"
    docs_df = materialize(full_documents(spark, [(1, generate_text(1, 30))]))
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, docs_df, data_dir)
    plan = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"Exchange\nInput .*\b(?:row|text|valueSet)#", plan)) == 1


def test_pipeline_writes_contiguous_token_stream(spark, data_root, tmp_path):
    index_df = corpus_pipeline.run(spark, f"{data_root}/sf0.001", f"{tmp_path}/tokens")
    actual = index_df.orderBy("start").collect()
    assert len(actual) > 150 and any(tmp_path.glob("tokens/part-*"))
    assert [row.start for row in actual] == [
        0,
        *(row.start + row.n_tokens for row in actual[:-1]),
    ]

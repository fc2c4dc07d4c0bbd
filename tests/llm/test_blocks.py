"""Check that the plans used for very large corpora give the same results as the default plans."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json

from moodtape.llm import blocks
from moodtape.llm.lm_scoring import score_texts
from moodtape.llm.parcels import MessageType
from moodtape.llm.passage_dedup import remove_repeated_passages
from moodtape.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpora import to_multiset, documents, generate_text

ROWS = [
    (n, f"{generate_text(n, 20)} {generate_text(n % 4, 60)}") for n in range(10, 50)
]
ROWS += [(7, generate_text(1, 70))] * 25 + [(None, None)] * 3


def scores(docs, **options):
    scored_df = score_texts(docs, col("doc_id") > 40, depth=1, **options)
    return scored_df.select(
        "doc_id", "n_known", F.round("base_score", 6), F.round("score", 6)
    )


@pytest.mark.parametrize(
    "operator", [remove_repeated_strings, remove_repeated_passages, scores]
)
def test_relay_routing_and_duplicate_collapsing_preserve_results(
    spark, monkeypatch, operator
):
    docs = documents(spark, ROWS)
    row_json = to_json(struct("*"))
    expected = to_multiset(operator(docs), row_json)
    monkeypatch.setattr(blocks, "MAX_DIRECT_ADDRESSES", 4)
    monkeypatch.setattr(blocks, "_COPIES_AT_ONCE", 10)
    assert to_multiset(operator(docs, block_bytes=2000), row_json) == expected
    assert expected.total() == len(ROWS)


def test_blocks_stay_within_size_limit_with_duplicate_texts_and_rows(spark):
    text = generate_text(0, 100)
    docs = documents(spark, [(n, text) for n in range(600)] + [(None, text)] * 600)
    corpus = blocks.BlockedCorpus(docs, block_bytes=40_000)
    empty_messages_df = spark.range(0).toDF("address")
    sizes_df = corpus.derive(
        lambda block, _: pa.table({"size": [len(block.texts.data)]}),
        [empty_messages_df],
        pa.schema({"size": pa.int64()}),
    )
    assert max(size for (size,) in sizes_df.collect()) < 40_000


def test_relay_routing_batches_messages_in_all_to_all_shuffle(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_DIRECT_ADDRESSES", 4)
    corpus = blocks.BlockedCorpus(
        documents(spark, [(n, "") for n in range(1000)]), block_bytes=640
    )
    message_type = MessageType("greeting", sender="u4")
    addresses = np.arange(corpus.count)
    batches_df = corpus.ask(
        lambda block: message_type.to(addresses, sender=block.number)
    )
    assert corpus.count == 100
    assert to_multiset(batches_df, "count") == {(10,): 1000}

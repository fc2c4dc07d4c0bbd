import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from moodtape.llm import queries, tokenizing
from moodtape.llm.range_coder import MAX_ID, CorruptBlock, decode_block, encode_block
from moodtape.llm.token_files import read_token_files, write_token_files
from moodtape.llm.tokenizing import TextEncoder, WordEncoder
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_documents,
    generate_text,
    sample,
)


def vocabulary(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(
    texts: list, filename: str = "word_bpe_49k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary(filename))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array([*ids, 1], "<u4").tobytes()


@pytest.mark.parametrize("count", [1, 2, 511, 513, 40_000])
@pytest.mark.parametrize("alphabet", [1, 2, 300, MAX_ID + 1])
def test_blocks_round_trip(count, alphabet):
    ids = np.random.default_rng(count).integers(alphabet, size=count)
    ids[-1] = alphabet - 1
    assert decode_block(encode_block(ids)).tolist() == ids.tolist()


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    skewed_ids = rng.choice(256, 200_000, p=np.r_[0.9, np.full(255, 0.1 / 255)])
    first_order_ids = np.resize(rng.permutation(251), 200_000)
    # Each ID has 16 possible successors, but each pair of IDs has only one.
    second_order_ids = np.resize(
        [n * step % 257 for step in range(1, 17) for n in range(257)], 200_000
    )
    for ids, max_bits_per_id in (
        (skewed_ids, 1.7),
        (first_order_ids, 0.3),
        (second_order_ids, 1.0),
    ):
        assert 8 * len(encode_block(ids)) < max_bits_per_id * len(ids)


def test_decode_detects_corrupt_blocks():
    block = encode_block(np.arange(40) % 7)
    # Simulate corruption by flipping a bit in each byte and truncating the block at each length.
    for i in range(len(block)):
        for corrupted in (
            block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :],
            block[:i],
        ):
            with pytest.raises(CorruptBlock):
                decode_block(corrupted)


@pytest.mark.parametrize("ids", [[], [-1], [MAX_ID + 1]])
def test_encode_rejects_empty_or_out_of_range_ids(ids):
    with pytest.raises(ValueError):
        encode_block(np.array(ids))


def test_word_cache_preserves_token_ids_even_when_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 3000)
    texts = [text or "" for _, text, _ in edge_case_documents()] + [
        "ΟΔΟΣ Σ",
        "a ́b",
        "<|startoftext|>x",
    ]
    texts += [
        "end. end, (end) 'tis o'",
        "<|endoftext|>. x<|endoftext|>,",
        "a.́ 3.5, ... ?!,",
    ]
    rng = random.Random(0)
    chars = [chr(code_point) for code_point in range(0x600)]
    texts.append(
        " ".join(
            "".join(rng.choices(chars, k=3)) + rng.choice(".,a") for _ in range(9000)
        )
    )
    encoder = WordEncoder(vocabulary())
    for batch in (texts, [""], texts[::-1], texts[4:9], texts[4:9]):
        ids, offsets = encoder.encode(pa.array(["skipped", *batch])[1:])
        assert [
            tokens.tolist() for tokens in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(batch)


def test_whitespace_preserving_tokenizer_requires_text_encoder():
    texts = ["two  words\n", ""]
    ids, offsets = TextEncoder(vocabulary("byte_bpe_50k.json")).encode(pa.array(texts))
    actual = [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])]
    assert actual == reference_token_ids(texts, "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(vocabulary("byte_bpe_50k.json")).encode(pa.array(texts))


def test_query_matches_reference_tokenizer(spark, data_root):
    doc_ids, texts = zip(*sorted(sample(data_root, "documents", "doc_id", "text")))
    expected, start = [], 0
    for doc_id, ids in zip(doc_ids, reference_token_ids(texts)):
        expected.append((doc_id, start, len(ids) + 1, zlib.crc32(as_bytes(ids))))
        start += len(ids) + 1
    result_df = queries.token_file_index(spark, f"{data_root}/sf0.001")
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_edge_cases_form_ordered_stream_across_shards_and_blocks(
    spark, setting, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = edge_case_documents() + [
        (n, generate_text(n, 9), "a") for n in range(100, 140)
    ]
    path = f"{tmp_path}/tokens"
    write_token_files(
        documents(spark, rows), path, WordEncoder(vocabulary()), 1, block_ids=100
    )
    shards = pq.read_table(path)["shard"].to_pylist()
    assert 1 < len(set(shards)) < len(shards)

    actual = read_token_files(spark, path).orderBy("start").collect()
    doc_ids, texts, _ = zip(*rows)
    assert [row.doc_id for row in actual] == sorted(
        doc_ids, key=lambda x: (x is None, x)
    )
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    expected = zip(doc_ids, map(as_bytes, reference_token_ids(texts)))
    assert to_multiset((row.doc_id, bytes(row.ids)) for row in actual) == to_multiset(
        expected
    )


def test_reading_corrupt_file_raises_checksum_error(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "a b")]), f"{tmp_path}/good", WordEncoder(vocabulary()), 1
    )
    table = pq.read_table(f"{tmp_path}/good")
    truncated = pa.array([table["block"][0].as_py()[:-9]])
    pq.write_table(
        table.drop_columns("block").append_column("block", truncated), f"{tmp_path}/bad"
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, f"{tmp_path}/bad").collect()


def test_empty_input_returns_no_rows(spark):
    assert queries.write_and_index_token_files(documents(spark, [])).collect() == []

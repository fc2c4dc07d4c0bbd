"""Tests for the ONNX scorer, using a synthetic model that sums per-token logits."""

import json
import math

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from moodtape.models.transformer import transformer_scorer
from tests.rows import collect_sorted_rows, table

TOKEN_LOGITS = {
    "[UNK]": (0, 0, 0),
    "[CLS]": (0, 1, 0),
    "good": (0, 0, 9),
    "bad": (9, 0, 0),
}


def varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + varint(value >> 7)
    )


def message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as protobuf, so the tests need no ONNX writer."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += varint(field_number << 3) + varint(value)
        else:
            value = value.encode() if isinstance(value, str) else value
            encoded += varint(field_number << 3 | 2) + varint(len(value)) + value
    return encoded


def build_onnx_model() -> bytes:
    def encode_value_info(name: str, elem_type: int) -> bytes:
        return message((1, name), (2, message((1, message((1, elem_type))))))

    weights = np.array(list(TOKEN_LOGITS.values()), "<f4")
    axis = np.array([1], "<i8")
    keepdims = message((1, "keepdims"), (3, 0), (20, 2))
    graph = message(
        (1, message((1, "votes"), (1, "input_ids"), (2, "cast"), (4, "Gather"))),
        (
            1,
            message(
                (1, "cast"), (1, "axis"), (2, "logits"), (4, "ReduceSum"), (5, keepdims)
            ),
        ),
        (2, "voting"),
        (
            5,
            message(
                (1, len(TOKEN_LOGITS)),
                (1, 3),
                (2, 1),
                (8, "votes"),
                (9, weights.tobytes()),
            ),
        ),
        (5, message((1, 1), (2, 7), (8, "axis"), (9, axis.tobytes()))),
        (11, encode_value_info("input_ids", 7)),
        (11, encode_value_info("attention_mask", 7)),
        (12, encode_value_info("logits", 1)),
    )
    return message((1, 8), (7, graph), (8, message((2, 17))))


@pytest.fixture
def model_folder(tmp_path) -> str:
    tokenizer = Tokenizer(
        models.WordLevel({token: n for n, token in enumerate(TOKEN_LOGITS)}, "[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", None, [("[CLS]", 1)]
    )
    tokenizer.enable_truncation(4)
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    labels = dict(enumerate(["NEGATIVE", "NEUTRAL", "POSITIVE"]))
    (tmp_path / "config.json").write_text(json.dumps({"id2label": labels}))
    (tmp_path / "model.onnx").write_bytes(build_onnx_model())
    return str(tmp_path)


def scores(spark, model_dir: str, texts: list, **options) -> list[float]:
    posts = table(spark, "number long, text string", enumerate(texts))
    scored = transformer_scorer(spark, model_dir, **options)(posts)
    return [
        score for _, score in collect_sorted_rows(scored, "number", "sentiment_score")
    ]


def test_score_is_signed_confidence(spark, model_folder):
    confidence = math.exp(9) / (math.exp(9) + math.e + 1)
    texts = ["good", "so very bad", "chart", " ", None, "x " * 256 + "good"]
    assert scores(spark, model_folder, texts) == pytest.approx(
        [confidence, -confidence, 0, 0, 0, 0]
    )


def test_untruncated_text_is_scored_across_all_chunks(spark, model_folder):
    # Three chunks of 511, 511 and 255 words. The last two each contain one positive word.
    text = "x " * 1021 + "good good" + " x" * 254
    baseline_prob = 1 / (2 + math.e)
    positive_prob = math.exp(9) / (math.exp(9) + math.e + 1)
    expected = (512 * baseline_prob + (512 + 256) * positive_prob) / 1280
    assert scores(spark, model_folder, [text], max_chars=None) == pytest.approx(
        [expected]
    )


def test_missing_model_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="model.onnx"):
        transformer_scorer(spark, str(tmp_path))

"""Score text with a pretrained transformer exported to ONNX.

Executors need ``onnxruntime`` and ``tokenizers``.
"""

import json
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import SparkSession

from moodtape import files, tasks
from moodtape.defaults import MAX_SCORED_CHARS
from moodtape.operators.scoring import Scorer, model_scorer

# Files written by standard ONNX exporters.
MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")

_TOKENS_PER_CHUNK = 512
_INFERENCE_BATCH_SIZE = 32

# Maps supported model inputs to the tokenizer's Encoding attributes.
_ENCODING_FIELDS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


def transformer_scorer(
    spark: SparkSession,
    model_dir: str,
    text_column: str = "text",
    max_chars: int | None = MAX_SCORED_CHARS,
) -> Scorer:
    """Build a scorer whose tasks each load ``MODEL_FILES`` from ``model_dir`` on shared storage."""
    for name in MODEL_FILES:
        if not files.exists(spark, f"{model_dir}/{name}"):
            raise FileNotFoundError(f"the model in {model_dir} has no {name}")
    load_classifier = partial(ExportedClassifier, files.qualify_path(spark, model_dir))
    return model_scorer(load_classifier, text_column, max_chars, batch_size=1024)


class ExportedClassifier:
    """An ONNX classifier that runs inside a task. Its config must define labels in ``id2label``.

    Texts over the model's maximum sequence length are split into chunks. Every chunk is scored,
    and the probabilities are averaged, weighted by chunk length.
    """

    def __init__(self, model_dir: str):
        import onnxruntime
        from tokenizers import Tokenizer

        graph, tokenizer_json, config_json = (
            _read_bytes(f"{model_dir}/{name}") for name in MODEL_FILES
        )
        config = json.loads(config_json)
        self._labels = config["id2label"]
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        max_len = min(
            config.get("max_position_embeddings", _TOKENS_PER_CHUNK), _TOKENS_PER_CHUNK
        )
        self._room = max_len - self._tokenizer.num_special_tokens_to_add(is_pair=False)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Use a single thread because Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(graph, options)

    def __call__(self, texts: list[str]) -> list[tuple[str, float]]:
        chunks = []
        for text_index, encoding in enumerate(
            self._tokenizer.encode_batch(texts, add_special_tokens=False)
        ):
            encoding.truncate(self._room)
            first = self._tokenizer.post_process(encoding)
            chunks += [
                (len(chunk), text_index, chunk) for chunk in (first, *first.overflowing)
            ]

        # Batch chunks of equal length together to avoid padding.
        totals = np.full((len(texts), len(self._labels)), np.finfo(float).tiny)
        for length, group in groupby(
            sorted(chunks, key=lambda x: x[0]), lambda x: x[0]
        ):
            _, text_indices, encodings = zip(*group)
            for start in range(
                0, len(text_indices) if length else 0, _INFERENCE_BATCH_SIZE
            ):
                batch = slice(start, start + _INFERENCE_BATCH_SIZE)
                np.add.at(
                    totals,
                    list(text_indices[batch]),
                    length * self._probabilities(encodings[batch]),
                )
        return [
            (self._labels[str(row.argmax())], row.max() / row.sum()) for row in totals
        ]

    def _probabilities(self, encodings: tuple) -> np.ndarray:
        tensors = {
            node.name: np.array(
                [getattr(enc, _ENCODING_FIELDS[node.name]) for enc in encodings]
            )
            for node in self._session.get_inputs()
        }
        logits = self._session.run(None, tensors)[0].astype(float)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _read_bytes(path: str) -> bytes:
    filesystem, fs_path = tasks.resolve_arrow_path(path)
    with filesystem.open_input_file(fs_path) as file:
        return file.read()

"""Main-text extraction with a conditional random field (CRF) over the leaf blocks of a page.

Each block is labelled as main text, or as boilerplate *before*, *between* or *after* the main text.
These four states let a linear-chain CRF learn that an article can be interrupted by an ad but does
not resume once it has ended.
"""

from collections.abc import Iterator
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, xxhash64

from moodtape import files
from moodtape.llm.corpus import whole_text
from moodtape.llm.crf import ChainModel, fit_chain_model
from moodtape.llm.html_blocks import extract_leaf_blocks
from moodtape.llm.texts import split_batches_by_bytes
from moodtape.sources.layout import repartition_if_small
from moodtape.tasks import map_batches

STATES = MAIN, BEFORE, BETWEEN, AFTER = range(4)

_HTML_BYTES_PER_BATCH = 2**21
_MODEL_SCHEMA = (
    "features array<string>, weights array<double>, transitions array<double>"
)


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 2000, max_blocks: int = 500_000
) -> ChainModel:
    """Train the model on pages with ``html`` and ``main_text`` columns.

    Pages are split into blocks and labelled on the executors. The model is fitted on the driver,
    using a hash-based sample of at most ``max_pages`` pages and ``max_blocks`` blocks in total.
    Nulls are treated as empty strings. A page is skipped if its main text cannot be reconstructed
    from a subsequence of its blocks. Raises ``ValueError`` if no pages remain.
    """
    pages = labelled_pages.select(whole_text("html"), whole_text("main_text"))
    sample_df = pages.orderBy(xxhash64("html", "main_text")).limit(max_pages)
    training_df = map_batches(
        sample_df, _build_labelled_chains, "features array<string>, states array<int>"
    )
    chains = []
    states = []
    remaining_blocks = max_blocks
    for page in training_df.toLocalIterator():
        if len(page.states) <= remaining_blocks:
            remaining_blocks -= len(page.states)
            chains.append([tuple(names.split()) for names in page.features])
            states.append(page.states)
    if not chains:
        raise ValueError("no labelled page has blocks that make up its main text")
    return fit_chain_model(chains, states, len(STATES))


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages``.

    ``text`` contains the blocks that Viterbi decoding labels as main text, joined by single spaces.
    It is empty if the page is null, empty or has no main text. Extraction itself needs no shuffle.
    Malformed HTML is parsed on a best-effort basis. Null ids and URLs pass through, duplicate rows
    get the same result, pages are never truncated, other columns are ignored, and empty input
    produces empty output.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html", _HTML_BYTES_PER_BATCH):
            texts = predict_main_texts(
                batch["html"].to_numpy(zero_copy_only=False), model
            )
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    id_columns = col("page_id").cast("long"), col("url").cast("string")
    input_df = repartition_if_small(pages.select(*id_columns, whole_text("html")))
    extracted_df = map_batches(
        input_df, extract_batches, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def predict_main_texts(pages: list[str], model: ChainModel) -> list[str]:
    blocks_per_page = [extract_leaf_blocks(page) for page in pages]
    states = model.viterbi(
        [[block.features for block in blocks] for blocks in blocks_per_page]
    )
    is_main = iter((states == MAIN).tolist())
    return [
        " ".join(block.text for block in compress(blocks, islice(is_main, len(blocks))))
        for blocks in blocks_per_page
    ]


def save_extractor(spark: SparkSession, model: ChainModel, path: str) -> None:
    row = (
        list(model.features),
        model.weights.ravel().tolist(),
        model.transitions.ravel().tolist(),
    )
    spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_extractor(spark: SparkSession, path: str) -> ChainModel:
    feature_names, weights, transitions = spark.read.parquet(
        files.literal(path)
    ).first()
    return ChainModel(
        {name: idx for idx, name in enumerate(feature_names)},
        np.reshape(weights, (len(feature_names), -1)),
        np.reshape(transitions, (len(STATES) + 1, -1)),
    )


def _build_labelled_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"features": pa.list_(pa.string()), "states": pa.list_(pa.int32())}
    )
    for batch in split_batches_by_bytes(batches, "html", _HTML_BYTES_PER_BATCH):
        rows = []
        for page in batch.to_pylist():
            blocks = extract_leaf_blocks(page["html"])
            if states := infer_block_states(
                [block.text for block in blocks], page["main_text"]
            ):
                features = [" ".join(block.features) for block in blocks]
                rows.append({"features": features, "states": states})
        yield pa.RecordBatch.from_pylist(rows, schema)


def infer_block_states(texts: list[str], main_text: str) -> list[int] | None:
    """Return the block states that reconstruct ``main_text``, or None if that is impossible.

    If several labellings work, prefer the fewest blocks and then the latest ones, since menus and
    breadcrumbs often contain the same text as the headline that follows them.
    """
    target = "".join(word + " " for word in main_text.split())
    best_paths = {0: ()}
    for idx, text in enumerate(texts):
        for offset, path in list(best_paths.items()):
            if target.startswith(text + " ", offset):
                existing_path = best_paths.get(offset + len(text) + 1)
                if existing_path is None or len(path) < len(existing_path):
                    best_paths[offset + len(text) + 1] = (*path, idx)
    if (path := best_paths.get(len(target))) is None:
        return None
    first = min(path, default=len(texts))
    last = max(path, default=0)
    main_indices = set(path)
    return [
        (
            MAIN
            if idx in main_indices
            else BEFORE if idx < first else BETWEEN if idx < last else AFTER
        )
        for idx in range(len(texts))
    ]

"""Executor-side I/O for staging, publishing and reading landing zone files.

Spark's writers only create ``name=value`` partition folders, and its text readers fail the whole
job on a single truncated gzip file.
"""

import bz2
import gzip
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileType

from moodtape.tasks import resolve_arrow_path

# Maps each codec to its file extension and compression function.
COMPRESSIONS = {
    "gzip": (".gz", partial(gzip.compress, compresslevel=6)),
    "bzip2": (".bz2", bz2.compress),
    "none": ("", bytes),
}
LINES_SUFFIX = ".jsonl"

# Line numbers start at 1. This sentinel marks a file with no readable lines.
UNREADABLE_LINE_NUMBER = 0

MANIFEST_SCHEMA = pa.schema({"object_key": pa.string(), "record_count": pa.int64()})

# Compression is detected from magic bytes, regardless of the file extension.
_DECOMPRESSORS = {b"\x1f\x8b": gzip.decompress, b"BZh": bz2.decompress}

_BYTES_PER_BATCH = 2**22


def stage_files(
    batches: Iterator[pa.RecordBatch],
    staging: str,
    load: str,
    compression: str,
    limits: tuple,
) -> Iterator[pa.RecordBatch]:
    """Stage ``(folder, line)`` rows, sorted by folder, as files and yield a manifest of target keys.

    Rolls over to a new file on reaching either of the ``limits``: ``(max_lines, max_bytes)``.
    """
    filesystem, staging_path = resolve_arrow_path(staging)
    extension, compress = COMPRESSIONS[compression]
    rows = (row for batch in batches for row in zip(*map(_to_numpy, batch.columns)))
    manifest_entries = []
    for folder, folder_rows in groupby(rows, itemgetter(0)):
        for lines in _files(map(itemgetter(1), folder_rows), *limits):
            file_name = f"{load}-{uuid.uuid4().hex}{LINES_SUFFIX}{extension}"
            with filesystem.open_output_stream(
                f"{staging_path}/{file_name}", compression=None
            ) as file:
                file.write(compress(b"\n".join([*lines, b""])))
            manifest_entries.append(
                {"object_key": f"{folder}/{file_name}", "record_count": len(lines)}
            )
    yield pa.RecordBatch.from_pylist(manifest_entries, MANIFEST_SCHEMA)


def publish_files(
    batches: Iterator[pa.RecordBatch], staging: str, root: str
) -> Iterator[pa.RecordBatch]:
    """Move a manifest's staged files to their target keys, skipping any already published."""
    (filesystem, root_path), (_, staging_path) = resolve_arrow_path(
        root
    ), resolve_arrow_path(staging)
    for batch in batches:
        for key in _to_numpy(batch["object_key"]):
            folder, _, file_name = f"{root_path}/{key}".rpartition("/")
            if (
                filesystem.get_file_info(f"{folder}/{file_name}").type
                == FileType.NotFound
            ):
                filesystem.create_dir(folder)
                filesystem.move(f"{staging_path}/{file_name}", f"{folder}/{file_name}")
        yield batch


def open_files(
    batches: Iterator[pa.RecordBatch], by_line: bool
) -> Iterator[pa.RecordBatch]:
    """Decode ``content`` into ``line_number`` and ``body``, with one row per file or per document.

    With ``by_line``, a file that fails to decompress yields one row with ``UNREADABLE_LINE_NUMBER``.
    """
    decode = _split_documents if by_line else _decode_whole_file
    for batch in batches:
        row_indices = []
        line_numbers = []
        bodies = []
        buffer_size = 0
        for row_index, (path, content) in enumerate(
            zip(_to_numpy(batch["path"]), batch["content"])
        ):
            for line_number, body in decode(path, content.as_py()):
                row_indices.append(row_index)
                line_numbers.append(line_number)
                bodies.append(body)
                buffer_size += len(body or "")
                if buffer_size >= _BYTES_PER_BATCH:
                    yield _build_decoded_batch(batch, row_indices, line_numbers, bodies)
                    row_indices = []
                    line_numbers = []
                    bodies = []
                    buffer_size = 0
        yield _build_decoded_batch(batch, row_indices, line_numbers, bodies)


def _build_decoded_batch(
    batch: pa.RecordBatch, row_indices: list, line_numbers: list, bodies: list
) -> pa.RecordBatch:
    return (
        batch.drop_columns("content")
        .take(pa.array(row_indices, pa.int32()))
        .append_column("line_number", pa.array(line_numbers, pa.int64()))
        .append_column("body", pa.array(bodies, pa.string()))
    )


def _to_numpy(column: pa.Array):
    return column.to_numpy(zero_copy_only=False)


def _files(
    lines: Iterable[bytes], max_lines: int, max_bytes: int
) -> Iterator[list[bytes]]:
    chunk, chunk_bytes = [], 0
    for line in lines:
        chunk.append(line)
        chunk_bytes += len(line)
        if len(chunk) >= max_lines or chunk_bytes >= max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _decompress(content: bytes) -> bytes | None:
    """Return a file's uncompressed bytes, or None if its compressed data is truncated or corrupt."""
    for magic, decompress in _DECOMPRESSORS.items():
        if content.startswith(magic):
            try:
                return decompress(content)
            except (OSError, EOFError, ValueError, zlib.error):
                return None
    return content


def _decode_whole_file(path: str, content: bytes) -> list[tuple[int, str]]:
    decompressed = _decompress(content)
    return [
        (
            1,
            (content if decompressed is None else decompressed).decode(
                "utf-8", "replace"
            ),
        )
    ]


def _split_documents(path: str, content: bytes) -> Iterable[tuple[int, str | None]]:
    """Split a file into numbered lines, unless it is one JSON document without ``.jsonl`` in its name."""
    decompressed = _decompress(content)
    if decompressed is None:
        return [(UNREADABLE_LINE_NUMBER, None)]
    text = decompressed.decode("utf-8", "replace")
    may_be_multiline_json = (
        LINES_SUFFIX not in path.rpartition("/")[2] and "\n" in text.strip()
    )
    if may_be_multiline_json and _is_json(text):
        return [(1, text)]
    return filter(itemgetter(1), enumerate(text.split("\n"), 1))


def _is_json(text: str) -> bool:
    try:
        json.loads(text, parse_int=str)
    except (ValueError, RecursionError):
        return False
    return True

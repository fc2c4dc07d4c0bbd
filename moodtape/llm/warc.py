"""Read web archives in the WARC format (ISO 28500), uncompressed or gzipped."""

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.pandas.types import from_arrow_schema

from moodtape.functions.times import parse_time
from moodtape.tasks import map_batches

# Maps output columns to the lowercase WARC header fields they are copied from.
FIELDS = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "profile": "warc-profile",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(FIELDS, pa.string()),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_PADDING = re.compile(rb"\0*")
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\s*")
_NEXT_RECORD = re.compile(rb"WARC/\d+\.\d+\r?\n")
_END_OF_RECORD = re.compile(rb"(\r?\n){2}|\s*(?=WARC/|\Z)")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})[^\n]*")
_END_OF_HEAD = re.compile(rb"\n\r?\n|\Z")
_BYTES_AT_ONCE = 2**22
_ZIPPED_BYTES_AT_ONCE = 2**13
_LOOKAHEAD = 16


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the ``.warc`` and ``.warc.gz`` files under a path; see ``parse_warc``.

    Spark loads each file as stored into a single task, so it must fit in executor memory.
    """
    reader = spark.read.format("binaryFile")
    return parse_warc(
        reader.load(path, recursiveFileLookup=True, pathGlobFilter="*.warc{,.gz}")
    )


def parse_warc(archives: DataFrame) -> DataFrame:
    """Parse the ``content`` of each ``path`` into one row per WARC record.

    Each row has the ``path``, the record's ``offset`` in the decompressed file and the ``FIELDS``
    columns. If the block is an HTTP response, ``status`` and ``headers`` are populated and
    ``payload`` is the raw body; otherwise ``payload`` is the whole block.

    Corrupt data produces a row with ``problem`` set, and parsing resumes at the next record, even
    if an incorrect length overlaps it or it follows a corrupt gzip member. Offsets exclude lost
    bytes. Unparseable dates are null. Null or empty content yields no records, duplicate archives
    are parsed again, records are read in full regardless of size, and other input columns are
    ignored.
    """
    raw_df = archives.select(col("path").cast("string"), col("content").cast("binary"))
    records = map_batches(raw_df, _parse_batches, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumn(
        "date", parse_time(regexp_replace("date", r"(\.\d{6})\d+", "$1"))
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        for path, content in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        ):
            for offset, fields, block, problem in _iter_records(content or b""):
                rows.append(
                    (
                        path,
                        offset,
                        *map(fields.get, FIELDS.values()),
                        *_parse_http_response(block),
                        problem,
                    )
                )
                size += len(block) + len(_RECORD_SCHEMA) * 32
                if size >= _BYTES_AT_ONCE:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(_RECORD_SCHEMA))
                    )
                    rows, size = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_RECORD_SCHEMA)))


def _iter_decompressed_chunks(content: bytes) -> Iterator[bytes | None]:
    """Yield decompressed chunks of a gzip file, with None for each gap left by a corrupt member.

    The last few megabytes of a member (usually all of it) are buffered pending its checksum.
    """
    start = 0
    while 0 <= start < len(content):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        buffer = bytearray()
        end = start
        try:
            while not decompressor.eof and (
                chunk := content[end : end + _ZIPPED_BYTES_AT_ONCE]
            ):
                if len(buffer) >= _BYTES_AT_ONCE:
                    yield buffer
                    buffer = bytearray()
                buffer += decompressor.decompress(chunk)
                end += len(chunk)
        except zlib.error:
            buffer.clear()
        yield buffer
        if decompressor.eof:
            start = _PADDING.match(content, end - len(decompressor.unused_data)).end()
        else:
            yield None
            start = content.find(_GZIP_MAGIC, start + 1)


class _ArchiveBuffer:
    """Buffered archive reader that decompresses lazily and stops at gaps left by corrupt data."""

    def __init__(self, content: bytes):
        self._pieces = (
            _iter_decompressed_chunks(content)
            if content.startswith(_GZIP_MAGIC)
            else iter([content])
        )
        self._ends_in_gap = False
        self.data, self.offset = bytearray(), 0

    def fill(self, size: int) -> bool:
        """Buffer at least ``size`` bytes in ``data`` and return whether enough were available."""
        while len(self.data) < size and not self._ends_in_gap:
            try:
                chunk = next(self._pieces)
            except StopIteration:
                break
            self._ends_in_gap = chunk is None
            self.data += chunk or b""
        return len(self.data) >= size

    def take(self, size: int) -> bytes:
        chunk = bytes(self.data[:size])
        del self.data[:size]
        self.offset += len(chunk)
        return chunk

    def line(self) -> bytes:
        search_start = 0
        while (end := self.data.find(b"\n", search_start)) < 0:
            search_start = len(self.data)
            if search_start >= _BYTES_AT_ONCE or not self.fill(search_start + 1):
                return self.take(search_start)
        return self.take(end + 1)

    def pass_gap(self) -> bool:
        """Skip a gap at the current position and return whether there was one."""
        at_gap = not self.fill(1) and self._ends_in_gap
        self._ends_in_gap &= not at_gap
        return at_gap


def _iter_records(
    content: bytes,
) -> Iterator[tuple[int, dict[str, str], bytes, str | None]]:
    """Yield the offset, header fields, block and problem code of each record."""
    buffer = _ArchiveBuffer(content)
    is_recovering = False
    while True:
        offset, line = buffer.offset, buffer.line()
        if line.isspace():
            continue
        is_record = _VERSION_LINE.fullmatch(line)
        fields, block, problem = (
            _read_record(buffer) if is_record else ({}, b"", "not_a_record")
        )
        if problem and buffer.pass_gap():
            problem = "damaged_gzip"
        elif not line:
            return
        if is_record or not is_recovering:
            yield offset, fields, block, problem
        is_recovering = problem is not None


def _read_record(buffer: _ArchiveBuffer) -> tuple[dict[str, str], bytes, str | None]:
    """Read a record. If Content-Length misses a record boundary, stop at the next record."""
    header_lines = []
    while (line := buffer.line()) not in (b"\r\n", b"\n", b""):
        header_lines.append(line)
    fields = {
        name.lower(): value for name, value in _fields(b"".join(header_lines), "utf-8")
    }
    raw_length = fields.get("content-length", "")
    if not (raw_length.isascii() and raw_length.isdigit() and len(raw_length) < 19):
        return fields, b"", "no_length"
    length = int(raw_length)
    buffer.fill(length + _LOOKAHEAD)
    is_long_enough = len(buffer.data) >= length
    if is_long_enough and _END_OF_RECORD.match(buffer.data, length):
        return fields, buffer.take(length), None
    if next_record := _NEXT_RECORD.search(buffer.data):
        return fields, buffer.take(next_record.start()), "wrong_length"
    return fields, buffer.take(length), "wrong_length" if is_long_enough else "cut_off"


def _parse_http_response(block: bytes) -> tuple[int | None, list | None, bytes]:
    status = _STATUS_LINE.match(block)
    if not status:
        return None, None, block
    header_end, body_start = _END_OF_HEAD.search(block).span()
    return (
        int(status[1]),
        _fields(block[status.end() : header_end], "latin-1"),
        block[body_start:],
    )


def _fields(header: bytes, encoding: str) -> list[tuple[str, str]]:
    """Parse header lines into (name, value) pairs, unfolding indented continuation lines."""
    fields = []
    for line in header.decode(encoding, "replace").split("\n"):
        name, colon, value = line.partition(":")
        if fields and line[:1] in (" ", "\t"):
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        elif colon:
            fields.append((name.strip(), value.strip()))
    return fields

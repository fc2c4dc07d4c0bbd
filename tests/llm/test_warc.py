"""Tests for WARC parsing and revisit resolution. All archives and corruption are synthetic."""

import gzip
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, unix_seconds

from moodtape.llm.revisits import canonical_url, resolve_revisits
from moodtape.llm.warc import parse_warc, read_warc
from tests.llm.corpora import to_multiset, with_conflicting_columns

URL = "http://example.com/a"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def record(
    kind: str,
    name: str,
    second: int | None,
    block: bytes,
    url: str | None = URL,
    **kwargs,
) -> bytes:
    date = (
        None if second is None else f"2026-01-01T00:{second // 60:02}:{second % 60:02}Z"
    )
    fields = {
        "Type": kind,
        "Record_ID": name,
        "Target_URI": url,
        "Date": date,
        **kwargs,
    }
    lines = [
        f"WARC-{key.replace('_', '-')}: {value}\r\n"
        for key, value in fields.items()
        if value
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def http(status: int, headers: tuple) -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode()


def response(
    name: str, second: int | None, *headers: str, status=200, body=None, **kwargs
) -> bytes:
    payload = name.encode() if body is None else body
    return record("response", name, second, http(status, headers) + payload, **kwargs)


def revisit(name: str, second: int | None, *headers: str, **kwargs) -> bytes:
    return record(
        "revisit", name, second, http(304, headers), **{"Profile": PROFILE, **kwargs}
    )


def parsed(spark, *contents: bytes | None):
    df = spark.createDataFrame(
        [(None, data) for data in contents], "path string, content binary"
    )
    return parse_warc(with_conflicting_columns(df))


def resolved(spark, *records: bytes):
    return resolve_revisits(with_conflicting_columns(parsed(spark, *records)))


def test_reads_plain_and_gzipped_files(spark, tmp_path):
    body = b"\xff\0\r\n\r\nWARC/1.1\r\n" * 400_000
    records = [
        record("warcinfo", "i", 0, b"note"),
        response("r", 1, "A: b", "\tc", "A: d", body=body),
    ]
    (tmp_path / "deeper").mkdir()
    (tmp_path / "one.warc").write_bytes(b"".join(records))
    (tmp_path / "deeper/two.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "other.txt").write_bytes(records[0])
    result_df = read_warc(spark, str(tmp_path))
    base_ts = int(datetime(2026, 1, 1, tzinfo=UTC).timestamp())
    expected = [
        (0, "warcinfo", base_ts, None, None, b"note", None),
        (
            len(records[0]),
            "response",
            base_ts + 1,
            200,
            "[{A, b c}, {A, d}]",
            body,
            None,
        ),
    ]
    columns = (
        unix_seconds("date"),
        "status",
        col("headers").cast("string"),
        "payload",
        "problem",
    )
    assert to_multiset(result_df, "offset", "warc_type", *columns) == to_multiset(
        expected * 2
    )


def test_reports_corruption_and_continues_parsing(spark):
    valid_record = response("good", 1)
    result_df = parsed(
        spark,
        b"junk\nmore junk\n" + valid_record,
        valid_record.replace(b"Content-Length: ", b"Content-Length: x") + valid_record,
        valid_record + valid_record[:-8],
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30],
        None,
        b"",
    )
    problems = [
        "not_a_record",
        "no_length",
        "cut_off",
        "damaged_gzip",
        None,
        None,
        None,
        None,
    ]
    assert to_multiset(result_df, "problem") == to_multiset(
        (problem,) for problem in problems
    )


def test_corrupt_gzip_member_does_not_affect_other_records(spark):
    first, middle, last = (
        gzip.compress(response(name, 1), 0) for name in ("a", "middle", "z")
    )
    corrupt_members = [
        middle.replace(b"\r\nmiddle", b"\r\nmuddle"),
        middle[:40],
        middle[:-3],
        b"\xff" + middle[1:],
    ]
    result_df = parsed(
        spark, *(first + member + last + bytes(9) for member in corrupt_members)
    )
    assert to_multiset(result_df.where("problem IS NULL"), "payload") == to_multiset(
        [(b"a",), (b"z",)] * 4
    )
    assert to_multiset(result_df.dropna(subset="problem"), "problem") == to_multiset(
        [("damaged_gzip",)] * 4
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_incorrect_content_length_does_not_affect_later_records(spark, pack):
    malformed = [
        record("resource", "w", 1, b"0123456789").replace(
            b"Length: 10", b"Length: %d" % length
        )
        for length in (3, 17, 60, 10**15)
    ]
    result_df = parsed(
        spark, *(pack(data + response("a", 2) + response("z", 3)) for data in malformed)
    )
    expected = [("w", "wrong_length"), ("a", None), ("z", None)]
    assert to_multiset(result_df, "record_id", "problem") == to_multiset(expected * 4)


def test_recovers_complete_records_from_truncated_single_member_gzip(spark):
    archive = gzip.compress(response("a", 1) + response("b", 2) + response("c", 3), 0)
    result_df = parsed(spark, archive[:-20])
    expected = [("a", None), ("b", None), ("c", "damaged_gzip")]
    assert to_multiset(result_df, "record_id", "problem") == to_multiset(expected)


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://User@Example.COM:80": "http://example.com/",
        "<https://example.com.:443/A?z=1&utm_source=x&a=2&#top>": "https://example.com/A?a=2&z=1",
        "https://example.com:80?fbclid=1": "https://example.com:80/",
        "http://example.com:8080/a#b?c": "http://example.com:8080/a",
        "FTP://Example.com/a?gclidx=1": "ftp://example.com/a?gclidx=1",
        "http://example.com/%7e%41/%c3%a9%2f%?%62=%3d": "http://example.com/~A/%C3%A9%2F%?b=%3D",
        "http://example.com/a/./b/../c//d/..": "http://example.com/a/c//",
        "http://example.com/../%2e%2E/.a/...?b=../c": "http://example.com/.a/...?b=../c",
        "no address": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == expected


def test_validators_determine_revisit_outcome(spark):
    etag = 'ETag: "1"'
    weak_etag = 'etag: W/"1"'
    last_modified = "Last-Modified: Mon"
    cases = [
        ([etag], [etag], {}, "resolved"),
        ([etag], [weak_etag], {}, "resolved"),
        ([weak_etag], [etag], {}, "validator_mismatch"),
        ([etag, last_modified], ['ETag: "2"', last_modified], {}, "validator_mismatch"),
        ([etag, last_modified], [last_modified], {}, "resolved"),
        ([last_modified], ["Last-Modified: Tue"], {}, "validator_mismatch"),
        ([etag], [etag], {"Payload_Digest": "sha1:B"}, "validator_mismatch"),
        ([etag], [etag], {"Refers_To": "another"}, "validator_mismatch"),
        ([etag], [], {"Refers_To": "full"}, "resolved"),
        ([etag], [last_modified], {}, "unverified"),
        ([], [], {}, "resolved"),
    ]
    records = []
    for n, (response_headers, revisit_headers, fields, _) in enumerate(cases):
        records.append(
            response(
                "full", 1, *response_headers, url=f"{URL}{n}", Payload_Digest="sha1:A"
            )
        )
        records.append(
            revisit(str(n), 2, *revisit_headers, url=f"{URL}{n}#again", **fields)
        )
    expected = [
        (str(n), case[-1], b"full" if case[-1] == "resolved" else None)
        for n, case in enumerate(cases)
    ]
    assert to_multiset(
        resolved(spark, *records), "record_id", "outcome", "payload"
    ) == to_multiset(expected)


def test_only_permitted_headers_are_merged(spark):
    response_headers = [
        "Content-Length: 4",
        "Cache-Control: a",
        "Cache-Control: b",
        "X-Hop: old",
        "Server: s",
    ]
    revisit_headers = [
        "content-length: 0",
        "cache-control: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 1",
    ]
    actual = resolved(
        spark,
        response("full", 1, *response_headers),
        revisit("again", 2, *revisit_headers),
    ).first()
    expected = [
        "Content-Length: 4",
        "X-Hop: old",
        "Server: s",
        "cache-control: c",
        "Age: 1",
    ]
    assert [": ".join(header) for header in actual.headers] == expected


def test_handles_edge_case_records(spark):
    complete = [
        response("a", 10),
        *[response("b", 10, body=b"")] * 2,
        response("c", 30),
    ]
    partial = [
        response("d", 11, status=206),
        response("e", 12, Truncated="length"),
        response("f", 13)[:-5],
    ]
    missing_date_or_url = [response("g", None), response("h", 1, url=None)]
    revisits = [
        revisit("early", 10),
        revisit("twice", 30),
        revisit("twice", 30),
        revisit("late", 31),
    ]
    revisits += [
        revisit("undated", None),
        revisit("", 40, url=None),
        revisit("other", 40, Profile="other"),
    ]
    result_df = resolved(spark, *complete, *partial, *missing_date_or_url, *revisits)
    unmatched = [
        (name, "no_earlier_response", None, None) for name in ("early", "undated", None)
    ]
    expected = [
        *unmatched,
        *[("twice", "resolved", "b", b"")] * 2,
        ("late", "resolved", "c", b"c"),
    ]
    assert to_multiset(
        result_df, "record_id", "outcome", "response_id", "payload"
    ) == to_multiset(expected)


@pytest.mark.parametrize("response_share", [0.02, 0.5])
def test_hot_url_across_range_partitions_matches_brute_force(
    spark, setting, salting, response_share
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(0)
    captures = [
        (rng.randrange(90), f"{n:03}", URL + rng.choice("bbbbbbacd"))
        for n in range(400)
    ]
    responses = [capture for capture in captures if rng.random() < response_share]
    revisits = [capture for capture in captures if capture not in responses]
    records = [response(name, second, url=url) for second, name, url in responses]
    records += [revisit(name, second, url=url) for second, name, url in revisits]
    expected = []
    for second, name, url in revisits:
        latest = max(
            (row for row in responses if row[2] == url and row[0] < second),
            default=None,
        )
        expected.append((name, latest and latest[1].encode()))
    assert to_multiset(
        resolved(spark, *records), "record_id", "payload"
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert resolved(spark).collect() == []

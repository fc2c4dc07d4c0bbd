"""Synthetic posts and ticks for one evening, with hand-computed expected fact rows."""

import gzip
import json
from contextlib import contextmanager
from pathlib import Path

import pytest

from moodtape import files, schemas
from moodtape.jobs.hourly import fact_table
from tests.rows import at, post, tick

POSTS = [
    post("21:00", "p1", "good", timestamp="2025-11-24T09:00:00"),
    post("21:05", "p1", "good", timestamp="2025-11-24T09:00:00"),
    post("21:05", "p2", "bad", subreddit="ethereum", title="eth or btc"),
    post("21:10", "p3", "", title="great chart"),
    post("21:10", "p4", "bad bad bad good", subreddit="ethereum"),
    post("21:15", "p5", "good bad", subreddit="dogecoin"),
    post("21:20", "p7", "great", subreddit="CryptoCurrency", title="sol staking"),
    post("21:20", "p8", "great", subreddit="CryptoCurrency", title="$btc"),
    post("22:10", "p9", "bad"),
    post("23:10", "p9", "bad"),
]
TICKS = [
    tick("21:00", 100.0),
    tick("21:05", 102.0),
    tick("21:10", None),
    tick("21:15", 999.0, timestamp="not-a-time"),
    tick("21:00", 10.0, "ethereum"),
    tick("21:00", 0.25, "dogecoin", timestamp="2025-11-25T20:59:59+00:00"),
    tick("21:05", 0.5, "dogecoin"),
    tick("21:00", 1.0, "cardano"),
    tick("22:00", 90.0),
]
FACTS = [
    ("bitcoin", at("21:00"), at("21:00"), 101.0, 3, "positive", 0.25),
    ("ethereum", at("21:00"), at("21:00"), 10.0, 1, "negative", -0.5),
    ("dogecoin", at("21:00"), at("20:00"), 0.25, 1, "neutral", 0.0),
    ("dogecoin", at("21:00"), at("21:00"), 0.5, 1, "neutral", 0.0),
    ("bitcoin", at("22:00"), at("22:00"), 90.0, 1, "negative", -1.0),
]


def read_stored_facts(spark, root):
    return fact_table(spark, str(root)).read().select(*schemas.FACT.names)


def upload(root: Path, key: str, body: str | bytes) -> None:
    if isinstance(body, str):
        body = gzip.compress(body.encode()) if key.endswith(".gz") else body.encode()
    (root / key).parent.mkdir(parents=True, exist_ok=True)
    (root / key).write_bytes(body)


def upload_records(root: Path, rows: list[dict]) -> None:
    fields = schemas.POST.names + schemas.TICK.names
    for row in rows:
        record = {name: row[name] for name in fields if name in row}
        upload(root, row["object_key"], json.dumps(record))


@contextmanager
def stopping_before(mark: str):
    """Interrupt writes in this context just before they create the marker file ``mark``."""
    original_touch = files.touch

    def touch_or_interrupt(spark, path: str) -> None:
        if path.endswith(f"/{mark}"):
            raise InterruptedError
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", touch_or_interrupt)
        yield

"""Small edge-case tables. All data, including the malformed text, is synthetic test data."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from moodtape import schemas
from tests.rows import LEXICON, arrow_table, at

COINS = [
    ("bitcoin", 1, ["bitcoin", "btc", "₿"], "Bitcoin", 2),
    ("ethereum", 2, ["eth", None, "", "c++", "it's"], "Ether", 1),
    ("bitcoin_cash", 3, ["bitcoin cash", "b  ch", "${x}", "a\\b"], None, None),
    ("dogecoin", 5, ["doge", "eth", "DOGE2"], None, 7),
    ("silent", 4, [], "Aardvark", None),
]
TEXT_FRAGMENTS = [
    *[
        "btc",
        "BTC,",
        "$btc",
        "$Doge$é",
        "$100",
        "eth",
        "Doge",
        "₿",
        "c++",
        "it's",
        "${x}",
        "a\\b",
    ],
    *[
        "bitcoin cash",
        "b  ch",
        "doge2",
        "good",
        "GREAT",
        "bad",
        "NAÏVE",
        "flat",
        "good_bad",
    ],
    *[
        "𝐀good",
        "😀good",
        "goodness",
        "[removed]",
        "r/Alpha",
        "r/beta_2!",
        "xr/no",
        "r/bitcoin",
    ],
    *[
        "http://a.example",
        "https://b.example/1,",
        "https://c.example",
        "HTTP://d.example",
    ],
    "x" * 500,
]
SEPARATORS = [" ", " ", " ", " ", "\n", "\u00a0", "  ", "\t"]
BLANKS = [None, "", " \t\n", "\u00a0\u3000", "[removed]"]
SUBREDDITS = [
    "Bitcoin",
    "bitcoin",
    "dogecoin",
    "silent",
    " Alpha",
    "a/b=%ü*",
    "btc",
    "",
    None,
]
TICK_COINS = ["bitcoin", "bitcoin", "Bitcoin", "ethereum", "dogecoin", "", None]
EDGE_CASE_IDS = [None, "", "😀", "\uffff"]
BAD_TIMES = [
    None,
    "",
    "soon",
    "2025-02-30T00:00:00",
    "2025-12-31",
    "2025-12-31T24:00:00",
]
BAD_NUMBERS = [None, "", "n/a", "NaN", "Infinity", "1e999", " 1", "1d", "0x1p3"]
BAD_BODIES = [
    *[
        "",
        " \n",
        "<html>",
        "null",
        "3",
        '"text"',
        "[]",
        "{}",
        "[1]",
        "[{},null]",
        "[[{}]]",
    ],
    *['{"id":"a"} x', '{"id":"a"}\n{"id":"b"}', '{"id":"a"},{"id":"b"}', "{'id':'a'}"],
    '[{"id":"a"}',
]
BAD_FOLDERS = [
    "manual",
    "2026/02/30/01",
    "2026/01/01/24",
    "2026/1/1/1",
    "12026/01/01/01",
]
COIN_SPELLINGS = [
    *["bitcoin", " Bitcoin\t", "\u00a0BITCOIN"],
    *["ethereum", "ab_c-d2x", "peg", "silent", " "],
]


class _RandomDataGenerator(random.Random):
    def sometimes(self, value, alternatives):
        return self.choice(alternatives) if self.random() < 0.15 else value

    def text(self) -> str | None:
        fragments = self.choices(TEXT_FRAGMENTS, k=self.randint(1, 6))
        return self.sometimes(
            "".join(fragment + self.choice(SEPARATORS) for fragment in fragments)[:-1],
            BLANKS,
        )

    def moment(self) -> datetime:
        hours = self.choice([0, 1, 2, 7, 24, 25, 36, 37, 38])
        hour_start = at("2025-12-30 11:00") + timedelta(hours=hours)
        return hour_start + timedelta(
            seconds=self.choice([0, 0.25, 900, 1800, 1800.5, 3599.999999])
        )

    def time_text(self, ts: datetime) -> str | None:
        naive_ts = ts.replace(tzinfo=None)
        with_offset = (naive_ts + timedelta(hours=5, minutes=30)).isoformat() + "+05:30"
        variants = [
            ts.isoformat(),
            naive_ts.isoformat(" "),
            f"{naive_ts.isoformat()}Z",
            with_offset,
        ]
        return self.sometimes(
            self.choice(variants), [*BAD_TIMES, f"{naive_ts.isoformat()}\n"]
        )

    def key(self, source: str, ts: datetime) -> str:
        partition_path = self.sometimes(f"{ts:%Y/%m/%d/%H}", BAD_FOLDERS)
        return f"raw/{source}/{partition_path}/{self.getrandbits(40):x}.json"

    def landed(self, source: str, record: dict) -> list[dict]:
        ts = self.moment()
        arrived_at = ts + timedelta(minutes=self.choice([0, 0, 0, 30, 60, 2000]))
        metadata = {
            "object_key": self.key(source, ts),
            "ingest_ts": ts,
            "arrived_at": arrived_at,
        }
        return [metadata | record] * self.choice([1, 1, 1, 3])

    def post(self) -> dict:
        ids = [
            "hot",
            f"p{self.randrange(150)}",
            self.sometimes(f"q{self.random()}", EDGE_CASE_IDS),
        ]
        return {
            "id": self.choice(ids),
            "title": self.sometimes(
                self.choice(["btc", "doge"]), [None, "", self.text()]
            ),
            "text": self.text(),
            "subreddit": self.choice(SUBREDDITS),
            "timestamp": self.time_text(self.moment()),
            "upvotes": self.choice([None, -1, 0, 1, 10, 11, 100, 101]),
            "num_comments": self.choice([None, -2, 0, 7]),
        }

    def tick(self) -> dict:
        price = self.choice([10.0, 10.5, 11.0, 1e-7, 250.0, 12.0])
        return {
            "coin": self.choice(TICK_COINS),
            "price_usd": self.sometimes(price, [None, 0.0, -1.0, math.nan, math.inf]),
            "timestamp": self.time_text(self.moment()),
        }

    def body(self, record_factory, **json_options) -> str:
        def make_record() -> dict:
            bad_values = ["hidden", 1.5, True, {"id": [1]}, None]
            fields = {
                name: self.sometimes(value, bad_values)
                for name, value in record_factory().items()
            }
            return {
                name: value for name, value in fields.items() if self.random() < 0.95
            }

        document = self.choice(
            [
                make_record(),
                make_record(),
                [make_record(), make_record()],
                [make_record()] * 2,
            ]
        )
        text = json.dumps(document, ensure_ascii=self.random() < 0.5, **json_options)
        return self.sometimes(text, [*BAD_BODIES, text[:-3], f" \n{text}\n"])

    def raw_object(self) -> tuple:
        source = self.choice(
            ["reddit/cryptocurrency"] * 3
            + ["reddit/other", "coingecko/bitcoin", "coingecko", "crypto/coingecko"]
            + ["elsewhere", ""]
        )
        body = self.body(self.post if "reddit" in source else self.tick)
        return self.key(source, self.moment()), self.moment(), body

    def epoch(self) -> float | None:
        seconds = self.moment().timestamp() - self.choice([0, 0.1234567, 40 * 86400])
        return self.sometimes(seconds, [None, math.nan, -1.0, 0.0, 1e18, math.inf])

    def payload(self) -> str | None:
        bad_quotes = [
            {"usd": None},
            {"usd": "12"},
            {"eur": 1},
            {},
            None,
            5,
            '{"usd": 1}',
            [{"usd": 1}],
        ]
        quotes = {
            coin: self.sometimes(
                {"eur": 2, "usd": self.choice([3, 0.1, 2.5e-9, 12345.678])}, bad_quotes
            )
            for coin in self.sample(
                ["bitcoin", "dogecoin", "Bitcoin", "a/b c", "é=%", ""], 3
            )
        }
        text = json.dumps(quotes)
        return self.sometimes(
            text, [*BAD_BODIES, None, f"[{text}]", text[:-1], f"{text}x"]
        )

    def messages(self, keys: list[str]) -> list | None:
        def make_s3_record():
            key = self.sometimes(
                self.choice(keys), [None, "", "2026/01/01/05/x", "raw/a%20b"]
            )
            bucket = self.sometimes({"name": "zone"}, [None, {}, {"name": ""}, "zone"])
            return self.sometimes(
                {"s3": {"bucket": bucket, "object": {"key": key}}}, [None, {}, 3]
            )

        def make_message():
            text = json.dumps(
                {"Records": [make_s3_record() for _ in range(self.randrange(3))]}
            )
            body = self.sometimes(
                text, [*BAD_BODIES, None, f"[{text}]", '{"Records": 1}']
            )
            message_id = self.choice([None, "m1", "m2"])
            return self.sometimes({"message_id": message_id, "body": body}, [None])

        return self.sometimes(
            [make_message() for _ in range(self.randrange(8))], [None]
        )

    def snapshot(self) -> dict:
        coin = self.choice(COIN_SPELLINGS)
        hour = self.randrange(40)
        ts = at("2025-12-19 00:00") + timedelta(
            hours=hour, seconds=self.choice([0, 1, 3599.5])
        )
        price = (
            0.1
            if coin == "peg"
            else 1000 * (2 + math.sin(hour)) + self.choice([0.125, 2.675])
        )
        score = self.choice(
            [0.2, -0.2, 0.0, -0.001, 0.125, 1.0, round(self.uniform(-1, 1), 3)]
        )
        ts = self.sometimes(ts, [ts - timedelta(days=400)])
        return {
            "coin": coin,
            "current_ts": self.time_text(ts) or "",
            "price_usd": self.sometimes(
                f"{price:.9E}", [*BAD_NUMBERS, *["0"] * (coin != "peg")]
            ),
            "price_sample_count": self.choice([None, 0, 12]),
            "sentiment_label": self.choice(
                [None, "", "positive", "POSITIVE", "éTÉ two"]
            ),
            "sentiment_score": self.sometimes(
                str(0.3 if coin == "silent" else score), BAD_NUMBERS
            ),
        }


def _generate_exports(rng: _RandomDataGenerator) -> list[tuple]:
    def post_factory(*vote_fields: str):
        votes = [None, -1, 0, 0.5, 10, 10.5, 11, 100, 101, math.nan]
        return lambda: {
            "id": "a",
            "title": rng.text(),
            rng.choice(vote_fields): rng.choice(votes),
        }

    bodies = {
        "plain": [rng.body(post_factory("upvotes"), indent=2) for _ in range(30)],
        "mixed": [rng.body(post_factory("ups", "score")) for _ in range(20)]
        + ["id,upvotes\na,1"],
        "sheet": [
            'title,score,id\r\n" a, ""b"" ",3,x\r\n\r\n"",NaN,\r\nshort\r\n',
            "id,upvote_ratio,score\ny,0.5,1e2,extra",
            "",
        ],
        "header only": ["id,ups"],
        "no votes": ["id,title\na,b"],
        "null votes": ['{"upvotes": null, "score": 4}'],
        "empty array": ["[]", "id,upvotes\na,1"],
        "nothing": ["[]"],
    }
    return [
        (f"{name}/{n}", name, body)
        for name in bodies
        for n, body in enumerate(bodies[name])
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = _RandomDataGenerator(seed)
    posts = [
        row
        for _ in range(600)
        for row in rng.landed("reddit/cryptocurrency", rng.post())
    ]
    post_keys = [row["object_key"] for row in posts]
    snapshots = [rng.snapshot() for _ in range(1100)]
    writes = [{"write_id": n, **rng.snapshot()} for n in range(300)]
    labels = ["positive", "NEGATIVE", "neutral", "unsure", None]

    def make_submission() -> dict:
        post = rng.post()
        renamed_fields = {"selftext": post["text"], "score": post["upvotes"]}
        return (
            post
            | renamed_fields
            | {"created_utc": rng.epoch(), "polled_at": rng.moment()}
        )

    return {
        "posts": posts,
        "ticks": [
            row for _ in range(400) for row in rng.landed("coingecko/any", rng.tick())
        ],
        "raw_objects": [rng.raw_object() for _ in range(500)],
        "submissions": [make_submission() for _ in range(150)] * 2,
        "quote_payloads": [(n, rng.moment(), rng.payload()) for n in range(150)],
        "notifications": [
            (n, rng.moment(), rng.messages(post_keys)) for n in range(150)
        ],
        "snapshots": list(
            {(row["coin"], row["current_ts"]): row for row in snapshots}.values()
        ),
        "snapshot_writes": rng.sample(writes + writes[:20], len(writes) + 20),
        "export_files": _generate_exports(rng),
        "labeled_posts": [
            make_submission() | {"id": f"l{n}", "sentiment": rng.choice(labels)}
            for n in range(150)
        ],
        "coins": COINS,
        "lexicon": LEXICON,
    }


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write each table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)

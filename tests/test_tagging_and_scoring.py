import json
import sys
from types import SimpleNamespace

import numpy as np
import pytest

from moodtape.models import transformer
from moodtape.operators.observations import conform_posts, get_latest_posts
from moodtape.operators.scoring import lexicon_scorer, model_scorer
from moodtape.operators.tagging import CoinTagger
from moodtape.schemas import SchemaError
from moodtape.sources.tables import read_table
from tests.rows import assert_rows, at, post, collect_sorted_rows, table

TAGGING_CASES = [
    ("Bitcoin", None, None, "bitcoin"),
    ("ethereum", "eth or btc", "", "bitcoin"),
    ("dogecoin", "sol staking", "", "solana"),
    ("ethereum", "doge tips", "", "ethereum"),
    ("dogecoin", "BTC, again", "", "dogecoin"),
    ("x", "$btc", "", None),
    ("x", "", "buy\nbtc", None),
    ("x", "solar method", "", None),
    ("btc", "hello", "", None),
    (None, "₿", None, "bitcoin"),
    ("x", "buy", "ADA", "cardano"),
    ("x", "long", "word " * 9000 + "ada", "cardano"),
]


def test_tags_first_matching_coin(spark, tagger):
    posts = table(spark, "subreddit string, title string, text string", TAGGING_CASES)
    assert_rows(tagger.tag(posts), TAGGING_CASES)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_join_lookup_matches_inline_lookup(
    spark, awkward_dir, setting, broadcast_bytes
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    names = "posts", "coins", "lexicon"
    posts, coins, lexicon = (read_table(spark, awkward_dir, name) for name in names)

    def tag_and_score(**options):
        return collect_sorted_rows(
            lexicon_scorer(lexicon, **options)(
                CoinTagger(coins, **options).mentions(posts)
            )
        )

    assert tag_and_score(inline_entries=2) == tag_and_score()


def test_lexicon_scorer_computes_net_sentiment_from_whole_words(spark, scorer):
    cases = [
        (None, 0, 0, "neutral", 0.0),
        ("GOOD,great; bad flat goodness", 2, 1, "positive", 1 / 3),
        ("good_Naïve", 1, 1, "neutral", 0.0),
        ("😀" * 509 + "badly good", 0, 1, "negative", -1.0),
    ]
    assert_rows(scorer(table(spark, "text string", cases)), cases)


def test_model_scorer_truncates_deduplicates_and_skips_blank_texts(spark):
    def load_model():
        seen = set()

        def classify(texts):
            assert len(texts) <= 2 and all(
                text.strip() and text not in seen for text in texts
            )
            seen.update(texts)
            return [(text.split()[0], len(text) / 100) for text in texts]

        return classify

    cases = [
        (None, "neutral", 0.0),
        (" \t ", "neutral", 0.0),
        ("POSITIVE", "positive", 0.08),
        ("POSITIVE", "positive", 0.08),
        ("Negative " + "😀" * 40, "negative", -0.2),
        ("MIXED", "mixed", 0.0),
    ]
    scorer = model_scorer(load_model, text_column="title", max_chars=20, batch_size=2)
    assert_rows(scorer(table(spark, "title string", cases).coalesce(1)), cases)


def test_transformer_masks_padding_and_preserves_input_order(tmp_path, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = {"[PAD]": 0, "[UNK]": 1, "up": 2, "down": 3}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(vocabulary, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_text("read by the made-up runtime below")
    (tmp_path / "config.json").write_text(
        json.dumps({"id2label": {0: "NEGATIVE", 1: "POSITIVE"}})
    )

    # Fake ONNX runtime that returns the counts of "down" and "up" tokens as logits.
    def fake_run(_, tensors):
        assert ((tensors["input_ids"] > 0) == tensors["attention_mask"]).all()
        return [
            np.stack([(tensors["input_ids"] == n).sum(axis=1) for n in (3, 2)], axis=1)
        ]

    inputs = [SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")]
    session = SimpleNamespace(run=fake_run, get_inputs=lambda: inputs)
    runtime = SimpleNamespace(
        SessionOptions=SimpleNamespace, InferenceSession=lambda *_: session
    )
    monkeypatch.setitem(sys.modules, "onnxruntime", runtime)

    classify = transformer.ExportedClassifier(f"file:{tmp_path}")
    labels, confidences = zip(*classify(["up and up", "down", "it went up"]))
    assert labels == ("POSITIVE", "NEGATIVE", "POSITIVE")
    assert confidences == pytest.approx([0.880797, 0.731059, 0.731059], abs=1e-6)


def test_conform_posts_preserves_existing_scores(spark):
    schema = "created_utc string, sentiment string, sentiment_label string, sentiment_score float"
    conformed = conform_posts(
        table(spark, schema, [("1764106200", "old", "positive", 0.5)])
    )
    actual = collect_sorted_rows(
        conformed, "created_at", "ts_hour", "sentiment_label", "sentiment_score"
    )
    assert actual == [(at("21:30"), at("21:00"), "positive", 0.5)]


def test_timestamp_column_is_resolved_per_table(spark):
    posts = table(spark, "timestamp string, created_utc double", [(None, 1764106200.0)])
    assert collect_sorted_rows(conform_posts(posts), "created_at") == [(None,)]
    with pytest.raises(SchemaError, match="timestamp or a created_utc"):
        conform_posts(table(spark, "id string", []))


def test_returns_latest_posts_for_selected_subreddits(spark):
    rows = [
        post("20:00", "a"),
        post("21:00", "b"),
        post("22:00", "c", subreddit="other"),
    ]
    latest_posts = get_latest_posts(
        table(spark, "posts", rows), count=1, subreddits=["BITCOIN"]
    )
    assert collect_sorted_rows(latest_posts, "subreddit", "rank", "id") == [
        ("bitcoin", 1, "b")
    ]

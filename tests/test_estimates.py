"""Test approximate aggregations and sampling against exact results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from moodtape.operators import estimates
from moodtape.plans import discussion, upvotes
from moodtape.plans.inputs_sql import OBSERVATIONS, with_sentiment_scores, tagged
from tests.rows import at, post, collect_sorted_rows, run_sql, table


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return f"{data_root}/sf0.1" if request.param == "sample" else awkward_dir


def test_approx_distinct_post_counts_are_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT coin, ingest_day, count(*), count(DISTINCT id) FROM {tagged(OBSERVATIONS)}
        WHERE id IS NOT NULL GROUP BY GROUPING SETS ((coin, ingest_day), (coin))
    """
    actual = collect_sorted_rows(discussion.approx_distinct_posts(spark, data_dir))
    for estimate, exact in zip(
        actual, collect_sorted_rows(run_sql(sql, data_dir)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3] == pytest.approx(exact[3], rel=0.05, abs=2)


def test_daily_sketches_merge_over_date_range(spark, tagger):
    days = ["2025-11-24 10:00", "2025-11-25 10:00", "2025-11-26 10:00"]
    rows = [
        post(day, f"p{n}")
        for start, day in enumerate(days)
        for n in range(start, start + 10)
    ]
    sketches = estimates.daily_post_sketches(table(spark, "posts", rows), tagger)
    actual = estimates.estimate_distinct_posts(
        sketches, at(days[1]).date(), at(days[2]).date()
    )
    assert collect_sorted_rows(actual) == [("bitcoin", 20, 11)]


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    votes = defaultdict(list)
    sql = "SELECT lower(subreddit), upvotes FROM posts WHERE upvotes >= 0"
    for subreddit, vote in collect_sorted_rows(run_sql(sql, data_dir)):
        votes[subreddit].append(vote)
    actual = collect_sorted_rows(upvotes.approx_upvote_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (name, p) for name in votes for p in (50, 90, 99)
    ]
    for subreddit, percentile, count, value in actual:
        count_below = votes[subreddit].index(value)
        assert count == len(votes[subreddit])
        assert count_below <= (percentile / 100 + 0.005) * count
        assert (
            count_below + votes[subreddit].count(value)
            >= (percentile / 100 - 0.005) * count
        )


def test_sampled_means_are_within_tolerance_and_exact_for_small_groups(spark, data_dir):
    sql = f"""
        SELECT coin, ingest_day, count(*), least(count(*), 200), avg(sentiment_score)
        FROM {with_sentiment_scores(tagged(OBSERVATIONS))} GROUP BY ALL
    """
    actual = collect_sorted_rows(discussion.sampled_sentiment_estimate(spark, data_dir))
    for estimate, exact in zip(
        actual, collect_sorted_rows(run_sql(sql, data_dir)), strict=True
    ):
        assert estimate[:4] == exact[:4]
        assert estimate[4] == pytest.approx(
            exact[4], abs=0.2 if exact[2] > 200 else 1e-9
        )


def test_sampling_weights_files_by_copy_count(spark):
    rows = [
        (group, f"{group}/{n}", 1 if n else 20)
        for group in range(400)
        for n in range(41)
    ]
    files = table(spark, "lot int, object_key string, copies long", rows)
    sample = estimates.draw_sample(files, ["lot"], size=12, seed=5)
    assert set(
        collect_sorted_rows(
            sample.groupBy("lot").agg(F.sum("drawn").alias("size")), "size"
        )
    ) == {(12,)}
    sampled_counts = [
        count
        for (count,) in collect_sorted_rows(
            sample.where("object_key LIKE '%/0'"), "drawn"
        )
    ]
    # Mean and second moment of a hypergeometric distribution: 12 draws from 60 rows, 20 successes.
    assert sum(sampled_counts) / 400 == pytest.approx(4, abs=0.25)
    assert sum(count**2 for count in sampled_counts) / 400 == pytest.approx(
        18.17, abs=2
    )


def test_sample_is_deterministic_per_seed_and_only_sampled_posts_are_scored(
    spark, tagger, scorer
):
    rng = random.Random(4)
    rows = [post("21:00", f"p{n}", rng.choice(["good", "bad", ""])) for n in range(300)]

    def get_scored_ids(num_partitions: int, seed: int) -> list:
        scored_ids = []

        def spy_scorer(posts):
            scored_ids.extend(collect_sorted_rows(posts, "id"))
            return scorer(posts)

        posts = table(spark, "posts", rows).repartition(num_partitions)
        estimates.sampled_sentiment(posts, tagger, spy_scorer, size=20, seed=seed)
        return scored_ids

    assert len(get_scored_ids(1, seed=1)) == 20
    assert (
        get_scored_ids(1, seed=1)
        == get_scored_ids(7, seed=1)
        != get_scored_ids(7, seed=2)
    )

"""Compare every query that can be expressed in SQL with its reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from moodtape.plans import dashboard, discussion, prices, timeseries, upvotes
from tests.rows import assert_matches_sql
from tests.stated import REFERENCE_SQL


@pytest.fixture(scope="module")
def comparisons(
    request, spark, data_root, awkward_dir, empty_dir
) -> dict[tuple, Future]:
    """Return a future per selected case. Cases run concurrently, as small jobs leave cores idle."""
    data_dirs = {
        "sample": f"{data_root}/sf0.01",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def compare(query, dataset: str) -> None:
        assert_matches_sql(
            query(spark, data_dirs[dataset]), REFERENCE_SQL[query], data_dirs[dataset]
        )

    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(compare, *case) for case in cases}


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, tables):
    refresh_jobs = dashboard.dashboard_refresh_job, dashboard.filtered_dashboard_job
    if query in refresh_jobs and tables == "empty":
        with pytest.raises(ValueError, match="is empty"):
            comparisons[query, tables].result()
    else:
        comparisons[query, tables].result()


@pytest.mark.parametrize("strategy", ["broadcasting", "salting"])
@pytest.mark.parametrize(
    "query",
    [
        prices.price_tick_outliers,
        timeseries.price_sentiment_rank_corr,
        discussion.link_campaign_groups,
        upvotes.scan_export_files,
    ],
    ids=lambda query: query.__name__,
)
def test_large_table_join_strategies_match_sql(
    spark, awkward_dir, request, query, strategy
):
    request.getfixturevalue(strategy)
    assert_matches_sql(query(spark, awkward_dir), REFERENCE_SQL[query], awkward_dir)

"""Map each query that can be expressed in SQL to its reference SQL."""

from moodtape.plans import (
    dashboard,
    dashboard_sql,
    discussion,
    discussion_sql,
    hourly,
    hourly_sql,
    ingest,
    ingest_sql,
    posts,
    posts_sql,
    prices,
    prices_sql,
    streams,
    streams_sql,
    timeseries,
    timeseries_sql,
    upkeep,
    upkeep_sql,
    upvotes,
    upvotes_sql,
)

REFERENCE_SQL = {
    hourly.sentiment_price_join: hourly_sql.FACTS,
    hourly.sentiment_by_coin_hour: hourly_sql.HOURLY_SENTIMENT,
    hourly.deduped_sentiment_by_coin_hour: hourly_sql.DEDUPLICATED_HOURLY_SENTIMENT,
    hourly.whole_post_sentiment: hourly_sql.WHOLE_POST_SENTIMENT,
    hourly.hourly_price: hourly_sql.HOURLY_PRICES,
    hourly.event_time_sentiment_price: hourly_sql.EVENT_TIME_FACTS,
    hourly.join_coverage_audit: hourly_sql.JOIN_COVERAGE,
    hourly.hourly_sentiment_price_job: hourly_sql.PARTITIONED_FACTS,
    hourly.notified_hours_job: hourly_sql.FACTS_OF_NOTIFIED_HOURS,
    hourly.raw_files_to_facts_job: hourly_sql.FACTS_OF_RAW_FILES,
    hourly.publish_snapshots_job: hourly_sql.PUBLISHED_STORE,
    hourly.rerun_late_hours: hourly_sql.RESTATED_FACTS,
    hourly.poll_to_dashboard_job: hourly_sql.FIGURES_OF_POLLS,
    hourly.land_notify_refresh_job: hourly_sql.FACTS_OF_POLLS_WITH_FOLDERS,
    ingest.normalize_posts: ingest_sql.POST_RECORDS,
    ingest.explode_quotes: ingest_sql.TICK_RECORDS,
    ingest.ingest_landing_job: ingest_sql.LANDED_RECORDS,
    ingest.land_quote_batches: ingest_sql.QUOTE_BATCHES,
    ingest.scan_post_files: ingest_sql.POST_FILE_RECORDS,
    ingest.scan_price_files: ingest_sql.PRICE_FILE_RECORDS,
    ingest.flatten_notifications: ingest_sql.NOTIFIED_FILES,
    ingest.arrival_trigger_job: ingest_sql.RECOMPUTE_REQUESTS,
    ingest.notification_reconciliation: ingest_sql.NOTIFICATION_ISSUES,
    posts.tag_coin: posts_sql.COIN_TAGS,
    posts.score_sentiment: posts_sql.WORD_LIST_SCORES,
    posts.score_with_supplied_model: posts_sql.WORD_WEIGHT_SCORES,
    posts.conform_post_variants: posts_sql.CONFORMED_POSTS,
    posts.newest_posts: posts_sql.NEWEST_POSTS,
    posts.post_edit_history: posts_sql.POST_VERSIONS,
    posts.post_engagement_growth: posts_sql.UPVOTE_GROWTH,
    discussion.prescored_sentiment_by_coin: discussion_sql.PRESCORED_SENTIMENT,
    discussion.engagement_weighted_sentiment: discussion_sql.WEIGHTED_SENTIMENT,
    discussion.sentiment_rollup: discussion_sql.SENTIMENT_ROLLUP,
    discussion.coin_share_of_voice: discussion_sql.SHARE_OF_VOICE,
    discussion.coin_co_mentions: discussion_sql.CO_MENTIONS,
    discussion.subreddit_tag_overrides: discussion_sql.TAG_OVERRIDES,
    discussion.mention_spikes: discussion_sql.MENTION_SPIKES,
    discussion.top_posts_per_coin_day: discussion_sql.TOP_POSTS,
    discussion.evaluate_lexicon_scorer: discussion_sql.WORD_LIST_CONFUSION,
    discussion.trending_terms: discussion_sql.TRENDING_TERMS,
    discussion.missed_cashtags: discussion_sql.CASHTAG_USAGE,
    discussion.missing_lexicon_words: discussion_sql.LEXICON_CANDIDATES,
    discussion.approx_frequent_terms: discussion_sql.FREQUENT_TERMS,
    discussion.subreddit_influence_rank: discussion_sql.SUBREDDIT_INFLUENCE,
    discussion.link_campaign_groups: discussion_sql.LINK_CAMPAIGNS,
    upvotes.scan_export_files: upvotes_sql.EXPORT_RECORDS,
    upvotes.upvote_report_job: upvotes_sql.DATASET_STATS,
    upvotes.write_csv_report: upvotes_sql.DATASET_SUMMARIES,
    upvotes.upvote_summary: upvotes_sql.UPVOTE_SUMMARY,
    upvotes.upvote_stats_by_subreddit: upvotes_sql.SUBREDDIT_STATS,
    dashboard.dashboard_refresh_job: dashboard_sql.HEADLINE_FIGURES,
    dashboard.filtered_dashboard_job: dashboard_sql.MENU_WITH_FIGURES_OF_RANGE,
    dashboard.normalize_snapshots: dashboard_sql.NORMALIZED_SNAPSHOTS,
    dashboard.upsert_snapshots: dashboard_sql.UPSERTED_STORE,
    dashboard.select_coin_range: dashboard_sql.SELECTED_RANGE,
    dashboard.coin_menu: dashboard_sql.COIN_MENU,
    dashboard.sentiment_distribution: dashboard_sql.LABEL_DISTRIBUTION,
    dashboard.sentiment_highlights: dashboard_sql.HIGHLIGHTS,
    dashboard.price_sentiment_series: dashboard_sql.CHART_SERIES,
    dashboard.downsample_chart_series: dashboard_sql.THINNED_SERIES,
    dashboard.recent_snapshots: dashboard_sql.RECENT_SNAPSHOTS,
    prices.price_candles: prices_sql.CANDLES,
    prices.tick_feed_gaps: prices_sql.FEED_GAPS,
    prices.price_tick_outliers: prices_sql.TICK_OUTLIERS,
    prices.price_at_post_time: prices_sql.PRICES_AT_POST_TIME,
    prices.returns_after_posts: prices_sql.RETURNS_AFTER_POSTS,
    timeseries.hourly_returns_volatility: timeseries_sql.RETURNS_AND_VOLATILITY,
    timeseries.filled_hourly_series: timeseries_sql.GAP_FILLED_HOURS,
    timeseries.sentiment_lead_lag: timeseries_sql.LEAD_LAG,
    timeseries.rolling_price_sentiment_corr: timeseries_sql.ROLLING_CORRELATION,
    timeseries.sentiment_regimes: timeseries_sql.SENTIMENT_REGIMES,
    timeseries.sentiment_return_regression: timeseries_sql.RETURN_REGRESSION,
    timeseries.smoothed_sentiment: timeseries_sql.SMOOTHED_SCORES,
    timeseries.price_sentiment_rank_corr: timeseries_sql.RANK_CORRELATION,
    timeseries.coin_return_correlations: timeseries_sql.PAIR_CORRELATIONS,
    timeseries.co_moving_coin_groups: timeseries_sql.CORRELATED_COIN_GROUPS,
    timeseries.market_mood_index: timeseries_sql.MARKET_SENTIMENT,
    timeseries.sentiment_backtest: timeseries_sql.BACKTEST,
    timeseries.sentiment_beyond_momentum: timeseries_sql.PARTIAL_CORRELATION,
    upkeep.merge_latest_posts: upkeep_sql.CURRENT_POSTS,
    upkeep.expire_raw_data: upkeep_sql.EXPIRY_REPORT,
    upkeep.purge_removed_posts_job: upkeep_sql.FACTS_CORRECTED_FOR_REMOVALS,
    upkeep.rebuild_snapshot_history_job: upkeep_sql.RUN_HISTORY,
    upkeep.compact_snapshots_hourly: upkeep_sql.HOURLY_SNAPSHOTS,
    upkeep.feed_quality_report: upkeep_sql.FEED_QUALITY,
    upkeep.arrival_delays: upkeep_sql.ARRIVAL_DELAYS,
    upkeep.poll_capacity: upkeep_sql.POLL_CAPACITY,
    streams.stream_hourly_refresh: hourly_sql.FACTS,
    streams.stream_file_arrivals: streams_sql.SCORED_FILE_RECORDS,
    streams.stream_changed_hours: streams_sql.HOURLY_NOTIFICATION_STATS,
    streams.stream_distinct_posts: streams_sql.FIRST_ARRIVALS,
    streams.stream_quote_hourly_price: streams_sql.QUOTED_HOURLY_PRICES,
    streams.stream_sliding_sentiment: streams_sql.SLIDING_SENTIMENT,
    streams.stream_sentiment_price_windows: streams_sql.JOINED_WINDOWS,
    streams.stream_latest_snapshot: streams_sql.CORRECTED_METRICS,
    streams.stream_sentiment_flip_alerts: streams_sql.FLIP_ALERTS,
}

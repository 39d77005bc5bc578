"""Every job by name, for the command line."""

from __future__ import annotations

from tickerhouse.plans import analysis, market, messages, quality, streams, updates

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (market, ["clean_company_listing", "clean_price_history", "clean_quarterly_revenue",
                  "parse_quarter_labels", "split_headquarters", "refresh_stale_price_files",
                  "refresh_price_history", "load_operational_store", "build_warehouse",
                  "location_dimension", "company_dimension", "date_dimension", "quarter_dimension",
                  "fact_daily_stock", "fact_quarterly_stock", "agg_stock_volume", "agg_quarterly_revenue",
                  "volume_by_state", "revenue_by_sector", "volume_by_geo_period", "revenue_by_class_period",
                  "top_states_by_volume", "monthly_volume_leader", "sector_revenue_trend",
                  "approx_volume_quantiles", "quarterly_candles"]),
        (messages, ["flatten_message_pages", "clean_message_text", "sentiment_counts", "daily_tag_mix",
                    "distinct_messages", "messages_per_day", "approx_distinct_bodies",
                    "message_codec_round_trip", "fetch_new_messages", "archive_message_pages",
                    "process_pending_pages"]),
        (analysis, ["tokenize_messages", "lexicon_score", "score_daily_sentiment", "polarity_score",
                    "emotion_scores", "compare_lexicons", "correlate_sentiment_with_prices",
                    "pearson_correlation", "linear_fit", "fitted_points", "correlation_matrix",
                    "pair_statistics", "close_change", "tag_sentiment_agreement", "trading_day_sentiment",
                    "find_price_gaps", "find_unusual_days", "predict_next_move", "learn_word_scores", "company_scorecard"]),
        (streams, ["publish_message_pages", "ingest_message_stream", "stream_sentiment_snapshots",
                   "sentiment_snapshots", "latest_sentiment", "stream_daily_tag_counts",
                   "run_sentiment_feed", "follow_message_fetch"]),
        (updates, ["update_warehouse"]),
        (quality, ["check_primary_keys", "check_foreign_keys", "check_domains", "load_report",
                   "profile_columns", "preview_rows", "tag_classifier"]),
    ]
    for name in names
}

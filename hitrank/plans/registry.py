"""Names of the ready-made queries, for the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hitrank.plans import analytics, audience, core

QueryFn = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, QueryFn] = {
    "log_scan": core.log_scan,
    "log_date": core.log_date_of_records,
    "request_url": core.request_url_of_records,
    "hits": core.hits,
    "rejected_records": core.rejected_records,
    "status_filter": core.status_filter,
    "complete_hits": core.complete_hits,
    "daily_hits": core.daily_hits,
    "daily_rank": core.daily_rank,
    "top_n_by_key": core.top_n_by_status,
    "top_visitors": core.top_visitors,
    "top_urls": core.top_urls,
    "top_days_per_url": core.top_days_per_url,
    "report_order": core.report_order,
    "unprocessed_records": core.unprocessed_records,
    "top_broken_urls": core.top_broken_urls,
    "undated_records": core.undated_records,
    "record_counts": core.record_counts,
    "distinct_visitors_per_day": analytics.distinct_visitors_per_day,
    "daily_totals": analytics.daily_totals,
    "hourly_hits": analytics.hourly_hits,
    "visitor_sessions": analytics.visitor_sessions,
    "top_urls_whole_span": analytics.top_urls_whole_span,
    "top_visitors_by_server": analytics.top_visitors_by_server,
    "top_visitors_7day": analytics.top_visitors_7day,
    "robot_share_by_day": analytics.robot_share_by_day,
    "robot_visitor_scores": analytics.robot_visitor_scores,
    "approx_distinct_visitors_per_day": analytics.approx_distinct_visitors_per_day,
    "approx_top_urls": analytics.approx_top_urls,
    "reject_rate_by_day": analytics.reject_rate_by_day,
    "unknown_status_codes": analytics.unknown_status_codes,
    "status_class_by_day": analytics.status_class_by_day,
    "file_line_counts": analytics.file_line_counts,
    "redelivered_files": analytics.redelivered_files,
    "doubled_rows": analytics.doubled_rows,
    "arrival_lag_by_day": analytics.arrival_lag_by_day,
    "deduped_top_visitors": analytics.deduped_top_visitors,
    "run_settings_validation": analytics.run_settings_validation,
    "hit_table": audience.hit_table,
    "traffic_summary": audience.traffic_summary,
    "shareable_log": audience.shareable_log,
    "visitor_retention": audience.visitor_retention,
    "top_referrers": audience.top_referrers,
    "robot_share_at_hit_time": audience.robot_share_at_hit_time,
    "rolling_unique_visitors": audience.rolling_unique_visitors,
    "frequent_page_paths": audience.frequent_page_paths,
    "report_corrections": audience.report_corrections,
}

"""DuckDB SQL that states the expected result of each job, keyed by job name.

The SQL lives beside each job's code; this module only collects it. Jobs whose
result SQL cannot state exactly (approximate sketches, clustering, forecasts)
have no entry; their tests check properties instead.
"""

from __future__ import annotations

from loglens.operators import combined, outages, parse, sessions, topk, traffic
from loglens.plans import exports, refresh, report
from loglens.streaming import live, missing

REFERENCE_SQL: dict[str, str] = {
    "scan_log_lines": parse.SCAN_LOG_LINES_SQL,
    "parse_access_log": parse.PARSE_ACCESS_LOG_SQL,
    "valid_records": parse.VALID_RECORDS_OUTPUT_SQL,
    "failed_lines": parse.FAILED_LINES_SQL,
    "parse_summary": parse.PARSE_SUMMARY_SQL,
    "failed_lines_by_file": parse.FAILED_LINES_BY_FILE_SQL,
    "failed_lines_preview": parse.FAILED_LINES_PREVIEW_SQL,
    "format_access_log": parse.FORMAT_ACCESS_LOG_SQL,
    "content_size_stats": traffic.CONTENT_SIZE_STATS_SQL,
    "unique_hosts": traffic.UNIQUE_HOSTS_SQL,
    "response_code_counts": traffic.RESPONSE_CODE_COUNTS_SQL,
    "method_counts": traffic.METHOD_COUNTS_SQL,
    "protocol_counts": traffic.PROTOCOL_COUNTS_SQL,
    "hosts_over_threshold": traffic.HOSTS_OVER_THRESHOLD_SQL,
    "frequent_hosts": traffic.FREQUENT_HOSTS_SQL,
    "endpoint_error_rates": traffic.ENDPOINT_ERROR_RATES_SQL,
    "host_profile": traffic.HOST_PROFILE_SQL,
    "requests_per_day": traffic.REQUESTS_PER_DAY_SQL,
    "unique_hosts_per_day": traffic.UNIQUE_HOSTS_PER_DAY_SQL,
    "avg_requests_per_host_per_day": traffic.AVG_REQUESTS_PER_HOST_PER_DAY_SQL,
    "not_found_per_day": traffic.NOT_FOUND_PER_DAY_SQL,
    "not_found_per_hour": traffic.NOT_FOUND_PER_HOUR_SQL,
    "daily_series": traffic.DAILY_SERIES_SQL,
    "avg_requests_per_weekday": traffic.AVG_REQUESTS_PER_WEEKDAY_SQL,
    "requests_per_date": traffic.REQUESTS_PER_DATE_SQL,
    "unique_hosts_per_date": traffic.UNIQUE_HOSTS_PER_DATE_SQL,
    "not_found_per_date": traffic.NOT_FOUND_PER_DATE_SQL,
    "avg_requests_per_host_per_date": traffic.AVG_REQUESTS_PER_HOST_PER_DATE_SQL,
    "daily_series_by_date": traffic.DAILY_SERIES_BY_DATE_SQL,
    "avg_requests_per_weekday_by_date": traffic.AVG_REQUESTS_PER_WEEKDAY_BY_DATE_SQL,
    "bytes_per_date": traffic.BYTES_PER_DATE_SQL,
    "status_class_per_date": traffic.STATUS_CLASS_PER_DATE_SQL,
    "requests_per_hour": traffic.REQUESTS_PER_HOUR_SQL,
    "requests_per_date_hour": traffic.REQUESTS_PER_DATE_HOUR_SQL,
    "weekday_hour_requests": traffic.WEEKDAY_HOUR_REQUESTS_SQL,
    "server_traffic_per_date": traffic.SERVER_TRAFFIC_PER_DATE_SQL,
    "sessions_per_host": sessions.SESSIONS_PER_HOST_SQL,
    "records_traffic_summary": traffic.RECORDS_TRAFFIC_SUMMARY_SQL,
    "top_endpoints": topk.TOP_ENDPOINTS_SQL,
    "top_error_endpoints": topk.TOP_ERROR_ENDPOINTS_SQL,
    "top_not_found_endpoints": topk.TOP_NOT_FOUND_ENDPOINTS_SQL,
    "top_hosts": topk.TOP_HOSTS_SQL,
    "top_not_found_hosts": topk.TOP_NOT_FOUND_HOSTS_SQL,
    "top_endpoints_per_date": topk.TOP_ENDPOINTS_PER_DATE_SQL,
    "daily_counts_refresh": refresh.DAILY_COUNTS_REFRESH_SQL,
    "combined_log_ingest": combined.COMBINED_LOG_INGEST_SQL,
    "broken_links": combined.BROKEN_LINKS_SQL,
    "chronological_log": exports.CHRONOLOGICAL_LOG_SQL,
    "response_code_shares": report.RESPONSE_CODE_SHARES_SQL,
    "traffic_report": report.TRAFFIC_REPORT_SQL,
    "last_good_response": outages.LAST_GOOD_RESPONSE_SQL,
    "live_missing_lines": missing.LIVE_MISSING_LINES_SQL,
    "streaming_requests_per_hour": live.STREAMING_REQUESTS_PER_HOUR_SQL,
    "streaming_not_found_alerts": live.STREAMING_NOT_FOUND_ALERTS_SQL,
    "streaming_unique_hosts_per_date": traffic.UNIQUE_HOSTS_PER_DATE_SQL,
    "streaming_top_endpoints": topk.TOP_ENDPOINTS_SQL,
}

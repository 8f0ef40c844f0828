"""Ready-to-run jobs: each takes a SparkSession and the folder holding the landed
tables and returns a lazy DataFrame.

They wire the readers of ``loglens.sources`` to the operators; the operators
themselves take and return DataFrames and can be chained with ``df.transform``.
"""

from __future__ import annotations

import secrets

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import anomaly, combined, filters, host_kinds as kinds, links, outages, parse, paths, quality, sections, sessions, sketches, templates, topk, traffic
from loglens.plans import exports, extracts, ingest, refresh, report
from loglens.sources import output, tables, text
from loglens.streaming import live, missing

# Defaults of the parameterised jobs.
PROXY_HOST = "cache-gw.proxy.example.net"
RANGE_START = "01/Mar/2026:00:00:00 -0500"
RANGE_END = "08/Mar/2026:00:00:00 -0500"
LEGACY_RANGE_START = "01/Mar/2026:00:00:00 +0100"
LEGACY_RANGE_END = "08/Mar/2026:00:00:00 +0100"
EXTRACT_CODES = (404, 500)
SITE = "https://shop.example"


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line with ``is_valid`` and its typed fields."""
    return parse.parse_access_log(tables.scan_log_lines(spark, data_dir))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid records of the landed lines."""
    return parse.valid_records(parsed_lines(spark, data_dir))


def not_found_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records with status 404; other lines are dropped before the parse."""
    lines = parse.lines_possibly_with_status(tables.scan_log_lines(spark, data_dir), traffic.NOT_FOUND)
    parsed = parse.parse_access_log(lines)
    return parse.valid_records(parsed).where(F.col("response_code") == traffic.NOT_FOUND)


# ---------------------------------------------------------------- scan and parse


def scan_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed UTF-8 lines, unchanged, read with their declared schema."""
    return tables.scan_log_lines(spark, data_dir)


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line with is_valid and its typed CLF fields (NULL when invalid)."""
    return parsed_lines(spark, data_dir).select(
        "log_file", "line_no", "line", "is_valid", *parse.RECORD_COLUMNS
    )


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed records of valid lines, repeats kept. They are persisted (memory, then disk),
    so the traffic queries over the same folder read them without parsing again."""
    parsed = records(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return parsed.select("log_file", "line_no", "line", *parse.RECORD_COLUMNS)


def failed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that do not parse, verbatim and with duplicates (the quarantine)."""
    return parse.failed_lines(parsed_lines(spark, data_dir))


def parse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: total, valid and failed landed lines."""
    return parse.parse_summary(parsed_lines(spark, data_dir))


def failed_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: its rows and how many failed to parse."""
    return parse.failed_lines_by_file(parsed_lines(spark, data_dir))


def failed_lines_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten failed lines in a stable order, for a quick look at what is rejected."""
    return parse.failed_lines_preview(parsed_lines(spark, data_dir))


def format_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived typed records rendered back to CLF lines for export."""
    return parse.format_access_log(tables.read_access_records(spark, data_dir))


# ---------------------------------------------------------------- traffic


def content_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least, greatest and truncated mean response size over all valid requests."""
    return traffic.content_size_stats(records(spark, data_dir))


def unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct client hosts."""
    return traffic.unique_hosts(records(spark, data_dir))


def response_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per status code."""
    return traffic.response_code_counts(records(spark, data_dir))


def method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per method token as written."""
    return traffic.method_counts(records(spark, data_dir))


def protocol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per protocol token; '' for requests without one."""
    return traffic.protocol_counts(records(spark, data_dir))


def hosts_over_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every host with more than ``threshold`` requests (default 10), with its count."""
    return traffic.hosts_over_threshold(records(spark, data_dir))


def frequent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sample of up to 20 hosts with more than 10 requests."""
    return traffic.frequent_hosts(records(spark, data_dir))


def endpoint_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint: requests, non-200 responses, 404s and the non-200 share."""
    return traffic.endpoint_error_rates(records(spark, data_dir))


def host_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One activity profile per host: requests, bytes, 404s, first and last request, active dates."""
    return traffic.host_profile(records(spark, data_dir))


def requests_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day of month (local wall clock)."""
    return traffic.requests_per_day(records(spark, data_dir))


def unique_hosts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct hosts per day of month."""
    return traffic.unique_hosts_per_day(records(spark, data_dir))


def avg_requests_per_host_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of month, requests per distinct host, truncated."""
    return traffic.avg_requests_per_host_per_day(records(spark, data_dir))


def not_found_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """404 responses per day of month."""
    return traffic.not_found_per_day(not_found_records(spark, data_dir))


def not_found_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """404 responses per local hour of day over all days."""
    return traffic.not_found_per_hour(not_found_records(spark, data_dir))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, 404s and requests per host by day of month, for the daily charts."""
    return traffic.daily_series(records(spark, data_dir))


def avg_requests_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily requests per ISO weekday over days with traffic, truncated."""
    return traffic.avg_requests_per_weekday(records(spark, data_dir))


def requests_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per local calendar date."""
    return traffic.requests_per_date(records(spark, data_dir))


def unique_hosts_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct hosts per local calendar date."""
    return traffic.unique_hosts_per_date(records(spark, data_dir))


def not_found_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """404 responses per local calendar date."""
    return traffic.not_found_per_date(not_found_records(spark, data_dir))


def avg_requests_per_host_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local date, requests per distinct host, truncated."""
    return traffic.avg_requests_per_host_per_date(records(spark, data_dir))


def daily_series_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, 404s and requests per host per local calendar date."""
    return traffic.daily_series_by_date(records(spark, data_dir))


def avg_requests_per_weekday_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily requests per ISO weekday over local dates with traffic, truncated."""
    return traffic.avg_requests_per_weekday_by_date(records(spark, data_dir))


def bytes_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes served and requests per local date."""
    return traffic.bytes_per_date(records(spark, data_dir))


def status_class_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per local date and status class."""
    return traffic.status_class_per_date(records(spark, data_dir))


def requests_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per local hour of day over all days."""
    return traffic.requests_per_hour(records(spark, data_dir))


def requests_per_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly request series: requests per local date and hour."""
    return traffic.requests_per_date_hour(records(spark, data_dir))


def server_traffic_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes, 404s and distinct hosts per server and local date."""
    recs = parse.valid_records(
        parse.parse_access_log(
            tables.scan_log_lines(spark, data_dir).select("log_file", "line")
        )
    )
    return traffic.server_traffic_per_date(recs, tables.read_log_files(spark, data_dir))


def sessions_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per client host: runs of requests without a gap over 30 minutes."""
    return sessions.host_sessions(records(spark, data_dir))


def weekday_hour_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per ISO weekday and local hour, for a weekly heat map."""
    return traffic.weekday_hour_requests(records(spark, data_dir))


# ---------------------------------------------------------------- rankings


def top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most requested endpoints, ranked."""
    return topk.top_endpoints(records(spark, data_dir))


def top_error_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 endpoints with most responses other than 200, ranked."""
    return topk.top_error_endpoints(records(spark, data_dir))


def top_not_found_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 endpoints that most often answered 404, ranked."""
    return topk.top_not_found_endpoints(not_found_records(spark, data_dir))


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 hosts that made most requests, ranked."""
    return topk.top_hosts(records(spark, data_dir))


def top_not_found_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 hosts that received most 404 responses, ranked."""
    return topk.top_not_found_hosts(not_found_records(spark, data_dir))


def top_endpoints_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each local date, the 10 most requested endpoints, ranked."""
    return topk.top_endpoints_per_date(records(spark, data_dir))


# ---------------------------------------------------------------- filters and extracts


def filter_log(spark: SparkSession, data_dir: str, host: str = PROXY_HOST) -> DataFrame:
    """Original text of the valid lines of one host (exact match)."""
    lines = parse.lines_possibly_from_host(tables.scan_log_lines(spark, data_dir), host)
    parsed = parse.parse_access_log(lines)
    return filters.filter_log(parsed, F.col("host") == F.lit(host))


def filter_time_range(spark: SparkSession, data_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Original text of the valid lines whose instant lies in [start, end]."""
    return filters.filter_time_range(parsed_lines(spark, data_dir), start, end)


def filter_audit(spark: SparkSession, data_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """The counters of one time-range filter run: recognized, malformed, filtered out, kept."""
    return filters.filter_audit(parsed_lines(spark, data_dir), filters.in_time_range(start, end))


def multi_window_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One extract per usable saved window, written as one folder per window in one job."""
    out = output.job_folder(spark, "multi_window_extract", data_dir, out_dir)
    return extracts.multi_window_extract(parsed_lines(spark, data_dir), tables.read_extract_windows(spark, data_dir), out)


def window_extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved window: whether its bounds read, and its filter counters."""
    return filters.window_extract_audit(parsed_lines(spark, data_dir), tables.read_extract_windows(spark, data_dir))


def time_range_extract(spark: SparkSession, data_dir: str, start: str = LEGACY_RANGE_START,
                       end: str = LEGACY_RANGE_END, out_dir: str | None = None) -> DataFrame:
    """Lines of the Latin-9 log in a closed time range, written back byte for byte, with counters."""
    out = output.job_folder(spark, "time_range_extract", data_dir, out_dir)
    return extracts.time_range_extract(tables.read_legacy_lines(spark, data_dir), start, end, out).kept


def filtered_extract(spark: SparkSession, data_dir: str, codes: tuple[int, ...] = EXTRACT_CODES,
                     out_dir: str | None = None) -> DataFrame:
    """Valid Latin-9 lines with a status in ``codes``, written back byte for byte, with counters."""
    out = output.job_folder(spark, "filtered_extract", data_dir, out_dir)
    predicate = F.col("response_code").isin(*codes)
    return extracts.filtered_extract(tables.read_legacy_lines(spark, data_dir), predicate, out).kept


# ---------------------------------------------------------------- encodings


def scan_log_lines_latin9(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Latin-9 log's lines decoded to text."""
    return text.decode_lines(tables.read_legacy_lines(spark, data_dir))


def legacy_log_conversion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The Latin-9 log converted to UTF-8 text files, line by line."""
    out = output.job_folder(spark, "legacy_log_conversion", data_dir, out_dir)
    return extracts.legacy_log_conversion(tables.read_legacy_lines(spark, data_dir), out)


def write_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The landed lines written as ISO-8859-15 text; returns each line's bytes."""
    out = output.job_folder(spark, "write_log_lines", data_dir, out_dir)
    return extracts.write_log_lines(tables.scan_log_lines(spark, data_dir), out)


# ---------------------------------------------------------------- data quality


def dedupe_reshipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file position: earliest landing, its line and the number of copies."""
    return quality.dedupe_reshipped_lines(tables.scan_log_lines(spark, data_dir))


def log_file_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest file: landed rows, positions, missing and beyond-declared positions."""
    landed = tables.scan_log_lines(spark, data_dir).select("log_file", "line_no").unionByName(
        tables.read_legacy_lines(spark, data_dir).select("log_file", "line_no")
    )
    return quality.log_file_completeness(tables.read_log_files(spark, data_dir), landed)


def incomplete_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest files with missing, surplus or repeatedly landed positions."""
    return quality.flag_incomplete_files(log_file_completeness(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts in more than one landed row, with rows, files and positions."""
    return quality.repeated_lines(tables.scan_log_lines(spark, data_dir))


def late_lines(spark: SparkSession, data_dir: str, limit_seconds: int = 3600) -> DataFrame:
    """Valid lines that landed more than ``limit_seconds`` after their request."""
    return quality.late_lines(records(spark, data_dir), limit_seconds)


# ---------------------------------------------------------------- ingest


def parse_and_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch ingest into a typed records table and a quarantine; per-file counts."""
    out = output.job_folder(spark, "parse_and_quarantine", data_dir, out_dir)
    return ingest.parse_and_quarantine(tables.scan_log_lines(spark, data_dir), out)


def records_partitioned_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid records written partitioned by local date; rows per date."""
    out = output.job_folder(spark, "records_partitioned_write", data_dir, out_dir)
    return ingest.records_partitioned_write(tables.scan_log_lines(spark, data_dir), out)


def incremental_log_ingest(spark: SparkSession, data_dir: str, batch_files: int = 50,
                           out_dir: str | None = None) -> DataFrame:
    """Restartable ingest of rotated files in rotation order, in batches of files."""
    out = output.job_folder(spark, "incremental_log_ingest", data_dir, out_dir)
    return ingest.incremental_log_ingest(
        tables.read_log_files(spark, data_dir), tables.scan_log_lines(spark, data_dir), out, batch_files
    )


def records_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The archive with every re-landed file replaced by its fresh records."""
    out = output.job_folder(spark, "records_upsert", tables.fingerprint(spark, data_dir, ["access_records", "access_lines"]), out_dir)
    return ingest.records_upsert(tables.read_access_records(spark, data_dir), tables.scan_log_lines(spark, data_dir), out)


def daily_counts_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily traffic figures, brought up to date with what has landed since the last run."""
    out = output.job_folder(spark, "daily_counts_refresh", data_dir, out_dir)
    return refresh.daily_counts_refresh(tables.scan_log_lines(spark, data_dir), out)


def records_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic of the archived typed records."""
    return traffic.records_traffic_summary(tables.read_access_records(spark, data_dir))


def combined_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed records of Common and Combined Log Format lines; all other rows go to a quarantine."""
    out = output.job_folder(spark, "combined_log_ingest", data_dir, out_dir)
    return exports.combined_log_ingest(tables.scan_log_lines(spark, data_dir), out)


def chronological_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The logs of all servers merged in order of time, without re-shipped copies."""
    out = output.job_folder(spark, "chronological_log", data_dir, out_dir)
    return exports.chronological_log(tables.scan_log_lines(spark, data_dir), out)


def pseudonymised_log_export(spark: SparkSession, data_dir: str, secret: bytes | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """The valid records with client identities replaced, for analysts outside.

    Pass the same ``secret`` to keep pseudonyms over several exports; without one,
    each run draws its own and forgets it.
    """
    out = output.job_folder(spark, "pseudonymised_log_export", data_dir, out_dir)
    return exports.pseudonymised_log_export(records(spark, data_dir), secret or secrets.token_bytes(32), out)


# ---------------------------------------------------------------- report


def response_code_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status code's share of all valid requests, for a pie chart."""
    return report.response_code_shares(records(spark, data_dir))


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole traffic report as one long table, from one parse."""
    return report.traffic_report(tables.scan_log_lines(spark, data_dir))


# ---------------------------------------------------------------- sketches and analytics


def approx_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct hosts (HyperLogLog++)."""
    return sketches.approx_unique_hosts(records(spark, data_dir))


def approx_unique_hosts_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hosts per local date."""
    return sketches.approx_unique_hosts_per_date(records(spark, data_dir))


def content_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response size."""
    return sketches.content_size_percentiles(records(spark, data_dir))


def approx_top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoints with at least 1% of requests, with their counts."""
    return sketches.approx_top_endpoints(records(spark, data_dir))


def hosts_in_any_range(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated distinct hosts of the 7 and the 30 dates up to each date.

    The sketches behind them are stored, so later calls for the same lines don't read
    these again; ``sketches.hosts_in_ranges`` answers any other range from them.
    """
    out = output.job_folder(spark, "hosts_in_any_range", tables.fingerprint(spark, data_dir, ["access_lines"]), out_dir)
    if not output.is_complete(spark, out):
        sketches.write_host_sketches(records(spark, data_dir), out)
    stored = sketches.read_host_sketches(spark, out)
    return sketches.hosts_in_ranges(stored, sketches.trailing_ranges(stored))


def busy_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections of the site with at least 1% of all requests of their own, at any depth."""
    return sections.busy_sections(records(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str, site: str = SITE) -> DataFrame:
    """The pages of the site, ranked by the links between them that referrers show."""
    lines = tables.scan_log_lines(spark, data_dir).where(F.col("line").endswith('"'))
    return links.page_importance(links.site_links(combined.parse_combined_log(lines), site))


def error_spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hours whose 404 count jumps far above the previous day's hourly level."""
    return anomaly.error_spike_detection(records(spark, data_dir))


def status_shift_per_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoint-dates whose non-200 share jumps above the endpoint's share over the previous week."""
    return anomaly.status_shift_per_endpoint(records(spark, data_dir))


def last_good_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per missing endpoint and outage: when it last worked, how long it answered 404 and when it was back."""
    return outages.last_good_response(records(spark, data_dir))


def failed_line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The formats of the lines that do not parse, each with its number of lines and an example."""
    return templates.line_templates(failed_lines(spark, data_dir).select("line"))


def navigation_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths that visitors of the edge servers often take, page after page."""
    lines = quality.dedupe_reshipped_lines(tables.read_edge_lines(spark, data_dir))
    return paths.navigation_paths(parse.valid_records(parse.parse_access_log(lines)))


def host_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts grouped by traffic behaviour (k-means), to tell crawlers, proxies and people apart."""
    return anomaly.host_behaviour_clusters(records(spark, data_dir))


def _edge_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse.parse_access_log(tables.read_edge_lines(spark, data_dir))
    return output.written(kinds.host_activity(parse.valid_records(parsed)), "host-activity")


def host_kinds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each edge client as crawler, proxy or person; writes the held-out accuracy per kind."""
    out = output.job_folder(spark, "host_kinds_accuracy", data_dir, out_dir)
    found = kinds.host_kinds(_edge_activity(spark, data_dir), tables.read_host_labels(spark, data_dir))
    kinds.held_out_accuracy(found).write.mode("overwrite").json(out)
    return found


def crawler_share_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local date, the share of edge requests that come from crawlers and proxies."""
    activity = _edge_activity(spark, data_dir)
    return kinds.crawler_share_per_date(activity, kinds.host_kinds(activity, tables.read_host_labels(spark, data_dir)))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that link to missing endpoints, from the referrers of Combined Log Format lines."""
    lines = parse.lines_possibly_with_status(tables.scan_log_lines(spark, data_dir), traffic.NOT_FOUND)
    return combined.broken_links(combined.parse_combined_log(lines.where(F.col("line").endswith('"'))))


def request_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly request forecast for the week after the observed series."""
    return anomaly.request_volume_forecast(records(spark, data_dir))


# ---------------------------------------------------------------- streaming


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    # A pattern, because a stream's plain path has to be a folder and the table may be one file.
    return live.landed_line_stream(spark, tables.table_path(data_dir, "access_lines")[:-1] + "[t]")


def live_missing_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live alerts for rotated files of which lines are still missing an hour later."""
    out = output.job_folder(spark, "live_missing_lines", data_dir, out_dir)
    manifest = missing.manifest_stream(spark, tables.table_path(data_dir, "log_files")[:-1] + "[t]")
    return missing.live_missing_lines(_landed(spark, data_dir), manifest, out)


def streaming_parse_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continuous parse of landed lines into records and quarantine sinks."""
    out = output.job_folder(spark, "streaming_parse_ingest", data_dir, out_dir)
    return live.streaming_parse_ingest(_landed(spark, data_dir), out)


def streaming_requests_per_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live hourly request counts by request time, late lines dropped."""
    out = output.job_folder(spark, "streaming_requests_per_hour", data_dir, out_dir)
    return live.streaming_requests_per_hour(_landed(spark, data_dir), out)


def streaming_not_found_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live alerts for five-minute windows with frequent 404s."""
    out = output.job_folder(spark, "streaming_not_found_alerts", data_dir, out_dir)
    return live.streaming_not_found_alerts(_landed(spark, data_dir), out)


def streaming_unique_hosts_per_date(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live exact distinct hosts per local date."""
    out = output.job_folder(spark, "streaming_unique_hosts_per_date", data_dir, out_dir)
    return live.streaming_unique_hosts_per_date(_landed(spark, data_dir), out)


def streaming_top_endpoints(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live ranking of the 10 most requested endpoints."""
    out = output.job_folder(spark, "streaming_top_endpoints", data_dir, out_dir)
    return live.streaming_top_endpoints(_landed(spark, data_dir), out)

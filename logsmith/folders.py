"""Every report as a function of (spark, folder).

``folder`` holds the input tables as Parquet files named after them
(``access_lines.parquet``, ``ip_ranges.parquet``, ``dwell_lines.parquet``,
``station_pos_lines.parquet``, ``station_net_lines.parquet``,
``text_lines.parquet``). Each function reads what it needs and returns the
report as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsmith.plans import delivery, dwell, geo, links, report, stations, traffic, visits, weblog, words
from logsmith.session import fresh_work_dir
from logsmith.sources.lines import read_line_table
from logsmith.sources.records import (read_dwell as _read_dwell,
                                      read_station_positions as _read_positions,
                                      read_station_traffic as _read_traffic)

RANGE_SCHEMA = "begin_ip string, end_ip string, country string, area string"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def access_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, table_path(folder, "access_lines"))


def ip_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RANGE_SCHEMA).parquet(table_path(folder, "ip_ranges"))


def dwell_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, table_path(folder, "dwell_lines"))


def station_pos_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, table_path(folder, "station_pos_lines"))


def station_net_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, table_path(folder, "station_net_lines"))


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, table_path(folder, "text_lines"))


def _over(report, *tables):
    """``report`` as a function of (spark, folder), with the plain report as ``from_tables``."""
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return report(*[table(spark, folder) for table in tables])
    run.__name__ = report.__name__
    run.__doc__ = report.__doc__
    run.from_tables, run.tables = report, tuple(table.__name__ for table in tables)
    return run


def _log(report):
    return _over(report, access_lines)


def _log_and_ranges(report):
    return _over(report, access_lines, ip_ranges)


def _ranges(report):
    return _over(report, ip_ranges)


def _dwell(report):
    return _over(report, dwell_lines)


def _positions(report):
    return _over(report, station_pos_lines)


# Access-log reports
ingest_access_lines = _log(weblog.ingest_access_lines)
parse_access_log = _log(weblog.parse_access_log)
enrich_access_log = _log(weblog.enrich_access_log)
access_log_rejects = _log(weblog.access_log_rejects)
rejection_counts = _log(weblog.rejection_counts)
page_views = _log(weblog.page_views)
page_views_below_status = _log(weblog.page_views_below_status)
unique_ips_by_url = _log(weblog.unique_ips_by_url)
unique_ips_by_url_running = _log(weblog.unique_ips_by_url_running)
hits_by_hour = _log(weblog.hits_by_hour)
hits_by_user_agent = _log(weblog.hits_by_user_agent)
bytes_by_url = _log(weblog.bytes_by_url)
unique_ips_by_referrer = _log(weblog.unique_ips_by_referrer)
unique_ips_by_referrer_running = _log(weblog.unique_ips_by_referrer_running)
hits_by_referrer_domain = _log(weblog.hits_by_referrer_domain)
hits_by_status = _log(weblog.hits_by_status)
hits_by_request = _log(weblog.hits_by_request)
status_class_by_hour = _log(weblog.status_class_by_hour)
bytes_by_hour = _log(weblog.bytes_by_hour)
hits_by_url_and_hour = _log(weblog.hits_by_url_and_hour)
unique_ips_by_hour = _log(weblog.unique_ips_by_hour)
top_urls_by_hour = _log(weblog.top_urls_by_hour)
top_clients = _log(weblog.top_clients)
approx_unique_ips_by_url = _log(weblog.approx_unique_ips_by_url)
approx_unique_ips_by_referrer = _log(weblog.approx_unique_ips_by_referrer)
request_times_by_url = _log(weblog.request_times_by_url)
client_visits = _log(visits.client_visits)
visits_by_hour = _log(visits.visits_by_hour)
bounce_rate_by_url = _log(visits.bounce_rate_by_url)
visitor_retention = _log(visits.visitor_retention)
page_rank = _log(links.page_rank)
log_delivery_audit = _log(delivery.log_delivery_audit)
address_numbers = _log(geo.address_numbers)
lenient_address_numbers = _log(geo.lenient_address_numbers)

# Range table and region reports
prepare_ip_ranges = _ranges(geo.prepare_ip_ranges)
ip_range_rejects = _ranges(geo.ip_range_rejects)
locate_addresses = _log_and_ranges(geo.locate_addresses)
hits_by_region = _log_and_ranges(geo.hits_by_region)
unique_ips_by_region = _log_and_ranges(geo.unique_ips_by_region)
approx_unique_ips_by_region = _log_and_ranges(geo.approx_unique_ips_by_region)
hits_by_region_and_hour = _log_and_ranges(geo.hits_by_region_and_hour)
top_urls_by_region = _log_and_ranges(geo.top_urls_by_region)

# Dwell reports
read_dwell = _dwell(_read_dwell)
dwell_rejects = _dwell(dwell.dwell_rejects)
top_dwell_by_location = _dwell(dwell.top_dwell_by_location)
max_dwell_by_time = _dwell(dwell.max_dwell_by_time)
dwell_bags_by_location = _dwell(dwell.dwell_bags_by_location)
total_dwell_by_location = _dwell(dwell.total_dwell_by_location)
commuter_flows = _dwell(dwell.commuter_flows)


def _dwell_from_lines(lines: DataFrame) -> DataFrame:
    """Dwell records derived from position records."""
    return dwell.dwell_from_positions(_read_positions(lines))


dwell_from_positions = _positions(_dwell_from_lines)

# Base-station reports
read_station_positions = _positions(_read_positions)


read_station_traffic = _over(_read_traffic, station_net_lines)
positions_by_station_hour = _positions(stations.positions_by_station_hour)
unique_users_by_station = _positions(stations.unique_users_by_station)
approx_unique_users_by_station = _positions(stations.approx_unique_users_by_station)
stations_per_user = _positions(stations.stations_per_user)
top_stations_per_user = _positions(stations.top_stations_per_user)
records_by_status = _positions(stations.records_by_status)
handovers_by_station_pair = _positions(stations.handovers_by_station_pair)
station_load_forecast = _positions(stations.station_load_forecast)


sessions_by_host = _over(stations.sessions_by_host, station_net_lines)
active_users_by_hour = _over(stations.active_users_by_hour, station_pos_lines, station_net_lines)
station_rejects = _over(stations.station_rejects, station_pos_lines, station_net_lines)


# Text reports. The text_lines table holds every line once, so its reports skip
# the deduplicating shuffle of whole lines.

def _text(report):
    def once(lines: DataFrame) -> DataFrame:
        return report(lines, unique_lines=True)
    once.__name__, once.__doc__ = report.__name__, report.__doc__
    return _over(once, text_lines)


word_count = _text(words.word_count)
word_index = _text(words.word_index)
top_words = _text(words.top_words)
approx_top_words = _text(words.approx_top_words)


# Streams: each call runs the stream until it has caught up with the table's file
# and returns the current result table. State and results go to a new folder
# under the session's shared checkpoint folder.

def _stream_source(folder: str, table: str) -> str:
    # A glob naming exactly the table's file: a stream source must be a folder or a glob.
    path = table_path(folder, table)
    return path[:-1] + "[" + path[-1] + "]"


def _caught_up_stream(report: str):
    from logsmith.streaming import reports

    def run(spark: SparkSession, folder: str) -> DataFrame:
        spec = reports.STREAM_REPORTS[report]
        work = fresh_work_dir(spark, f"{report}-stream")
        ranges = ip_ranges(spark, folder) if spec.needs_ranges else None
        query = reports.start_report_stream(
            spark, report, _stream_source(folder, spec.table), f"{work}/result",
            f"{work}/checkpoint", ranges=ranges, available_now=True)
        query.awaitTermination()
        return reports.report_table(spark, report, f"{work}/result")
    run.__name__ = f"{report}_stream"
    run.__doc__ = f"{report}, kept up to date by a stream over arriving files."
    return run


page_views_stream = _caught_up_stream("page_views")
hits_by_hour_stream = _caught_up_stream("hits_by_hour")
unique_ips_by_url_stream = _caught_up_stream("unique_ips_by_url")
bytes_by_url_stream = _caught_up_stream("bytes_by_url")
hits_by_region_stream = _caught_up_stream("hits_by_region")
word_count_stream = _caught_up_stream("word_count")
positions_by_station_hour_stream = _caught_up_stream("positions_by_station_hour")
visits_stream = _caught_up_stream("visits")


def access_rejects_stream(spark: SparkSession, folder: str) -> DataFrame:
    """access_log_rejects, appended once per line by a stream over arriving files."""
    from logsmith.streaming import reports

    work = fresh_work_dir(spark, "access-rejects-stream")
    query = reports.start_rejects_stream(spark, _stream_source(folder, "access_lines"),
                                         f"{work}/result", f"{work}/checkpoint",
                                         available_now=True)
    query.awaitTermination()
    return reports.rejects_table(spark, f"{work}/result")


log_kpi_report = _log_and_ranges(report.log_kpi_report)
sessions_with_last_position = _over(stations.sessions_with_last_position, station_net_lines, station_pos_lines)
peak_open_visits = _log(visits.peak_open_visits)
checkouts_by_source = _log(visits.checkouts_by_source)
pages_viewed_together = _log(visits.pages_viewed_together)
frequent_page_paths = _log(visits.frequent_page_paths)
unusual_hours = _log(traffic.unusual_hours)
busy_url_folders = _log(traffic.busy_url_folders)
unlisted_ranges_by_hits = _log_and_ranges(geo.unlisted_ranges_by_hits)


def visitor_overlap_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors that the site's sections share, from summaries stored per url."""
    path = fresh_work_dir(spark, "url-visitors")
    traffic.url_visitors(access_lines(spark, folder)).write.parquet(path)
    return traffic.visitor_overlap_by_section(spark.read.parquet(path))

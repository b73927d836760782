"""The log reports restated as DuckDB SQL over the raw ``access_lines`` table, for tests."""

from logsmith.functions.accesslog import COMBINED_LOG_PATTERN
from logsmith.plans.sql_text import ENRICHED_LOG_CTE, PARSED_LOG_CTE

_W = "WITH " + ENRICHED_LOG_CTE + "\n"

INGEST_ACCESS_LINES_SQL = """
WITH once AS (SELECT DISTINCT file, line_offset, value FROM access_lines)
SELECT file, line_offset, value,
       CAST(try_strptime(regexp_extract(file, '([0-9]{8})$', 1), '%Y%m%d') AS DATE) AS day,
       CAST(row_number() OVER (PARTITION BY file ORDER BY line_offset) AS BIGINT) AS line_no
FROM once"""

PARSE_ACCESS_LOG_SQL = "WITH " + PARSED_LOG_CTE + """
SELECT file, line_offset, valid, remote_addr, remote_user, time_local, method, request, protocol,
       status, body_bytes_sent, http_referer, http_user_agent
FROM parsed_log"""

ENRICH_ACCESS_LOG_SQL = _W + """
SELECT file, line_offset, remote_addr, url, hour, bytes, referrer_domain, ip_num, status,
       http_user_agent
FROM valid_log"""

ACCESS_LOG_REJECTS_SQL = """
WITH once AS (SELECT DISTINCT file, line_offset, value FROM access_lines)
SELECT file, line_offset, value FROM once
WHERE NOT coalesce(regexp_matches(value, '""" + COMBINED_LOG_PATTERN + """'), false)"""

REJECTION_COUNTS_SQL = _W + """
SELECT reason, CAST(n AS BIGINT) AS n FROM (
  SELECT 'invalid_line' AS reason, count(*) FILTER (WHERE NOT valid) AS n FROM enriched_log
  UNION ALL SELECT 'bad_time', count(*) FILTER (WHERE valid AND hour IS NULL) FROM enriched_log
  UNION ALL SELECT 'bad_bytes', count(*) FILTER (WHERE valid AND bytes IS NULL) FROM enriched_log
  UNION ALL SELECT 'bad_ip', count(*) FILTER (WHERE valid AND ip_num IS NULL) FROM enriched_log)"""

PAGE_VIEWS_SQL = _W + "SELECT url, count(*) AS views FROM valid_log GROUP BY url"

PAGE_VIEWS_BELOW_STATUS_SQL = _W + (
    "SELECT url, count(*) AS views FROM valid_log WHERE status <= 399 GROUP BY url")

UNIQUE_IPS_BY_URL_SQL = _W + (
    "SELECT url, count(DISTINCT remote_addr) AS unique_ips FROM valid_log GROUP BY url")


def _running_sql(key: str, where: str) -> str:
    return _W + f"""
, kept AS (SELECT {key} AS k, remote_addr FROM valid_log WHERE {where}),
firsts AS (SELECT remote_addr, min(k) AS k FROM kept GROUP BY remote_addr),
keys AS (SELECT DISTINCT k FROM kept),
per_key AS (SELECT keys.k, count(firsts.remote_addr) AS c
            FROM keys LEFT JOIN firsts ON keys.k = firsts.k GROUP BY keys.k)
SELECT k AS {key}, CAST(sum(c) OVER (ORDER BY k ROWS UNBOUNDED PRECEDING) AS BIGINT) AS unique_ips
FROM per_key"""


UNIQUE_IPS_BY_URL_RUNNING_SQL = _running_sql("url", "true")

HITS_BY_HOUR_SQL = _W + (
    "SELECT hour, count(*) AS hits FROM valid_log WHERE hour IS NOT NULL GROUP BY hour")

HITS_BY_USER_AGENT_SQL = _W + (
    "SELECT http_user_agent, count(*) AS hits FROM valid_log GROUP BY http_user_agent")

BYTES_BY_URL_SQL = _W + """
SELECT url, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM valid_log
WHERE bytes IS NOT NULL GROUP BY url"""

UNIQUE_IPS_BY_REFERRER_SQL = _W + """
SELECT referrer_domain, count(DISTINCT remote_addr) AS unique_ips FROM valid_log
WHERE referrer_domain <> '-' GROUP BY referrer_domain"""

UNIQUE_IPS_BY_REFERRER_RUNNING_SQL = _running_sql("referrer_domain", "referrer_domain <> '-'")

HITS_BY_REFERRER_DOMAIN_SQL = _W + """
SELECT referrer_domain, count(*) AS hits FROM valid_log
WHERE referrer_domain <> '-' GROUP BY referrer_domain"""

HITS_BY_STATUS_SQL = _W + "SELECT status, count(*) AS hits FROM valid_log GROUP BY status"

HITS_BY_REQUEST_SQL = _W + "SELECT request, count(*) AS hits FROM valid_log GROUP BY request"

BYTES_BY_HOUR_SQL = _W + """
SELECT hour, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM valid_log
WHERE hour IS NOT NULL AND bytes IS NOT NULL GROUP BY hour"""

HITS_BY_URL_AND_HOUR_SQL = _W + """
SELECT url, hour, count(*) AS hits FROM valid_log WHERE hour IS NOT NULL GROUP BY url, hour"""

UNIQUE_IPS_BY_HOUR_SQL = _W + """
SELECT hour, count(DISTINCT remote_addr) AS unique_ips FROM valid_log
WHERE hour IS NOT NULL GROUP BY hour"""

TOP_URLS_BY_HOUR_SQL = _W + """
, counts AS (SELECT hour, url, count(*) AS hits FROM valid_log WHERE hour IS NOT NULL
             GROUP BY hour, url),
ranked AS (SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY hits DESC, url)
                             AS INTEGER) AS rank, url, hits FROM counts)
SELECT * FROM ranked WHERE rank <= 10"""

TOP_CLIENTS_SQL = _W + """
, counts AS (SELECT remote_addr, count(*) AS hits FROM valid_log GROUP BY remote_addr),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY hits DESC, remote_addr) AS INTEGER) AS rank,
                  remote_addr, hits FROM counts)
SELECT * FROM ranked WHERE rank <= 20"""


# Six of the seven KPI reports as (metric, key, value) rows; the report module adds the region KPI.
KPI_PARTS = [
    ("page_views", "url", "views", PAGE_VIEWS_SQL),
    ("unique_ips_by_url", "url", "unique_ips", UNIQUE_IPS_BY_URL_SQL),
    ("hits_by_hour", "hour", "hits", HITS_BY_HOUR_SQL),
    ("hits_by_user_agent", "http_user_agent", "hits", HITS_BY_USER_AGENT_SQL),
    ("bytes_by_url", "url", "total_bytes", BYTES_BY_URL_SQL),
    ("unique_ips_by_referrer", "referrer_domain", "unique_ips", UNIQUE_IPS_BY_REFERRER_SQL),
]

STATUS_CLASS_BY_HOUR_SQL = _W + """
SELECT hour, CAST(status // 100 AS VARCHAR) || 'xx' AS status_class, count(*) AS hits
FROM valid_log WHERE hour IS NOT NULL GROUP BY ALL"""

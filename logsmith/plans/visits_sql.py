"""The visit reports restated as DuckDB SQL over the raw ``access_lines`` table, for tests."""

from logsmith.functions.ipv6 import DOTTED_TAIL_PATTERN, FULL_PATTERN, GROUP, SHORTENED_PATTERN
from logsmith.plans.sql_text import ENRICHED_LOG_CTE

_PLAIN = f"regexp_replace(remote_addr, '{DOTTED_TAIL_PATTERN}', ':0:0')"

_REQUESTS = "WITH " + ENRICHED_LOG_CTE + f""",
requests AS (
  SELECT remote_addr, url, file, line_offset, hour, strptime(hour[:8], '%Y%m%d')::DATE AS day,
         epoch(strptime(hour[:8], '%Y%m%d'))::BIGINT + hour[9:]::INT * 3600
         + time_local[16:17]::INT * 60 + time_local[19:20]::INT
         - (time_local[22:22] || '1')::INT * (time_local[23:24]::INT * 3600 + time_local[25:26]::INT * 60)
         AS ts
  FROM valid_log
  WHERE hour IS NOT NULL AND (ip_num IS NOT NULL OR regexp_matches({_PLAIN}, '{FULL_PATTERN}')
        OR (regexp_matches({_PLAIN}, '{SHORTENED_PATTERN}')
            AND len(regexp_extract_all({_PLAIN}, '{GROUP}')) <= 7)))"""

_VISITS = _REQUESTS + """,
ordered AS (
  SELECT *, lag(ts) OVER (PARTITION BY remote_addr ORDER BY ts, file, line_offset) AS prev
  FROM requests),
numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY remote_addr ORDER BY ts, file, line_offset
                    ROWS UNBOUNDED PRECEDING) AS visit
  FROM ordered),
per_visit AS (
  SELECT remote_addr, visit, first(url ORDER BY ts, file, line_offset) AS url,
         first(hour ORDER BY ts, hour) AS hour, count(*) AS n
  FROM numbered GROUP BY remote_addr, visit)
"""

CLIENT_VISITS_SQL = _VISITS + """
SELECT remote_addr, count(*) AS visits FROM per_visit GROUP BY remote_addr"""

VISITS_BY_HOUR_SQL = _VISITS + """
SELECT hour, count(*) AS visits, avg(n) AS mean_requests FROM per_visit GROUP BY hour"""

BOUNCE_RATE_BY_URL_SQL = _VISITS + """
SELECT url, count(*) AS entries, count(*) FILTER (WHERE n = 1) AS bounces,
       (count(*) FILTER (WHERE n = 1))::DOUBLE / count(*) AS bounce_rate
FROM per_visit GROUP BY url"""

VISITOR_RETENTION_SQL = _REQUESTS + """,
firsts AS (SELECT remote_addr, min(day) AS first_day FROM requests GROUP BY remote_addr),
cohorts AS (SELECT first_day, count(*) AS n FROM firsts GROUP BY first_day)
SELECT first_day, day, count(DISTINCT remote_addr) AS clients,
       count(DISTINCT remote_addr) / any_value(n) AS share
FROM requests JOIN firsts USING (remote_addr) JOIN cohorts USING (first_day) GROUP BY first_day, day"""

"""Helpers that spell the log and record rules as DuckDB SQL text.

The SQL restatement of each report (``*_sql`` modules beside the plans) restates
the report's definition over the raw tables, independently of the DataFrame
code, so tests can compare the two engines' answers.
"""

from __future__ import annotations

from logsmith.functions.accesslog import (COMBINED_LOG_PATTERN, LOG_TIME_PATTERN,
                                          REFERRER_HOST_PATTERN, SIGNED_INTEGER_PATTERN)
from logsmith.functions.ipv4 import DOTTED_QUAD_PATTERN
from logsmith.functions.records import DECIMAL_PATTERN, INT32_PATTERN, LOCAL_TIME_PATTERN


def ip_num_sql(col: str) -> str:
    """Strict dotted-quad to number, null unless four octets 0..255."""
    parts = [f"TRY_CAST(split_part({col}, '.', {i}) AS BIGINT)" for i in range(1, 5)]
    in_range = " AND ".join(f"{p} <= 255" for p in parts)
    value = f"{parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]}"
    return (f"CASE WHEN regexp_matches({col}, '{DOTTED_QUAD_PATTERN}') AND {in_range} "
            f"THEN {value} END")


def ip_text_sql(col: str) -> str:
    octets = [f"CAST(({col} >> {s}) & 255 AS VARCHAR)" for s in (24, 16, 8, 0)]
    return f"CASE WHEN {col} IS NOT NULL THEN concat_ws('.', {', '.join(octets)}) END"


def only_group(pattern: str, keep: int) -> str:
    """The pattern with every capture group but the ``keep``-th made non-capturing.

    DuckDB's regexp_extract takes group numbers up to 9; the log pattern has ten.
    """
    out, group, i = [], 0, 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            out.append(pattern[i:i + 2])
            i += 2
            continue
        if ch == "(" and not pattern.startswith("(?", i):
            group += 1
            out.append("(" if group == keep else "(?:")
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def _field(i: int) -> str:
    return (f"CASE WHEN valid THEN regexp_extract(value, '{only_group(COMBINED_LOG_PATTERN, i)}', 1) "
            "END")


# Distinct lines of access_lines with validity and the ten fields.
PARSED_LOG_CTE = f"""
log_lines AS (SELECT DISTINCT file, line_offset, value FROM access_lines),
log_checked AS (
  SELECT file, line_offset, value,
         coalesce(regexp_matches(value, '{COMBINED_LOG_PATTERN}'), false) AS valid
  FROM log_lines),
parsed_log AS (
  SELECT file, line_offset, valid,
    {_field(1)} AS remote_addr,
    {_field(2)} AS remote_user,
    {_field(3)} AS time_local,
    {_field(4)} AS method,
    {_field(5)} AS request,
    nullif({_field(6)}, '') AS protocol,
    CAST({_field(7)} AS INTEGER) AS status,
    {_field(8)} AS body_bytes_sent,
    {_field(9)} AS http_referer,
    {_field(10)} AS http_user_agent
  FROM log_checked)"""

_DAY = "try_strptime(substr(time_local, 1, 11), '%d/%b/%Y')"

# All lines with the derived keys (valid lines have them; invalid ones are null).
ENRICHED_LOG_CTE = PARSED_LOG_CTE + f""",
enriched_log AS (
  SELECT *,
    CASE WHEN strpos(request, '?') > 1 THEN split_part(request, '?', 1) ELSE request END AS url,
    CASE WHEN regexp_matches(time_local, '{LOG_TIME_PATTERN}') AND {_DAY} IS NOT NULL
         THEN strftime({_DAY}, '%Y%m%d') || substr(time_local, 13, 2) END AS hour,
    CASE WHEN regexp_matches(body_bytes_sent, '{SIGNED_INTEGER_PATTERN}')
         THEN TRY_CAST(body_bytes_sent AS BIGINT) END AS bytes,
    CASE WHEN NOT valid THEN NULL
         ELSE coalesce(nullif(lower(regexp_extract(http_referer, '{REFERRER_HOST_PATTERN}', 1)), ''),
                       '-') END AS referrer_domain,
    {ip_num_sql('remote_addr')} AS ip_num
  FROM parsed_log),
valid_log AS (SELECT * FROM enriched_log WHERE valid)"""

# Range table: distinct rows, numbers, reason (null when kept) and region label.
RANGES_CTE = f"""
range_rows AS (SELECT DISTINCT begin_ip, end_ip, country, area FROM ip_ranges),
range_nums AS (
  SELECT *, {ip_num_sql('begin_ip')} AS begin_num, {ip_num_sql('end_ip')} AS end_num
  FROM range_rows),
range_checked AS (
  SELECT *, CASE WHEN begin_num IS NULL OR end_num IS NULL THEN 'malformed'
                 WHEN begin_num > end_num THEN 'inverted' END AS first_reason
  FROM range_nums),
range_overlaps AS (
  SELECT DISTINCT a.begin_ip, a.end_ip, a.country, a.area
  FROM range_checked a JOIN range_checked b
    ON a.begin_num <= b.end_num AND b.begin_num <= a.end_num
  WHERE a.first_reason IS NULL AND b.first_reason IS NULL
    AND NOT (a.begin_ip = b.begin_ip AND a.end_ip = b.end_ip
             AND a.country IS NOT DISTINCT FROM b.country AND a.area IS NOT DISTINCT FROM b.area)),
range_classified AS (
  SELECT c.begin_ip, c.end_ip, c.country, c.area, c.begin_num, c.end_num,
         coalesce(c.first_reason, CASE WHEN o.begin_ip IS NOT NULL THEN 'overlap' END) AS reason
  FROM range_checked c LEFT JOIN range_overlaps o
    ON c.begin_ip = o.begin_ip AND c.end_ip = o.end_ip
   AND c.country IS NOT DISTINCT FROM o.country AND c.area IS NOT DISTINCT FROM o.area),
prepared_ranges AS (
  SELECT begin_num, end_num,
         {ip_text_sql('begin_num')} AS begin_ip, {ip_text_sql('end_num')} AS end_ip,
         coalesce(country, '') AS country, coalesce(area, '') AS area,
         concat_ws(' ', nullif(trim(coalesce(country, '')), ''),
                        nullif(trim(coalesce(area, '')), '')) AS region
  FROM range_classified WHERE reason IS NULL)"""

# Valid IPv4 requests with the region of the kept range holding the address.
LOCATED_LOG_CTE = ENRICHED_LOG_CTE + "," + RANGES_CTE + """,
located_log AS (
  SELECT v.*, coalesce(r.region, 'unknown') AS region
  FROM valid_log v LEFT JOIN prepared_ranges r ON v.ip_num BETWEEN r.begin_num AND r.end_num
  WHERE v.ip_num IS NOT NULL)"""

DWELL_CTE = f"""
dwell_distinct AS (SELECT DISTINCT file, line_offset, value FROM dwell_lines),
dwell_split AS (
  SELECT file, line_offset, value, string_split(value, '|') AS parts FROM dwell_distinct),
dwell_fields AS (
  SELECT file, line_offset, value, len(parts) AS n_parts,
    nullif(parts[1], '') AS imsi, nullif(parts[2], '') AS loc, nullif(parts[3], '') AS time,
    CASE WHEN regexp_matches(trim(nullif(parts[4], '')), '{DECIMAL_PATTERN}')
         THEN TRY_CAST(trim(parts[4]) AS DOUBLE) END AS timelength
  FROM dwell_split),
dwell AS (SELECT file, line_offset, imsi, loc, time, timelength FROM dwell_fields WHERE value <> '')"""


def _local_time_sql(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '{LOCAL_TIME_PATTERN}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END")


def _int32_sql(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '{INT32_PATTERN}') THEN TRY_CAST({col} AS INTEGER) END"


def _tab_split(table: str, name: str) -> str:
    return f"""
{name}_distinct AS (SELECT DISTINCT file, line_offset, value FROM {table}),
{name}_split AS (
  SELECT file, line_offset, value,
         string_split(regexp_replace(value, '\\r$', ''), chr(9)) AS parts
  FROM {name}_distinct)"""


POSITIONS_CTE = _tab_split("station_pos_lines", "pos") + f""",
pos_fields AS (
  SELECT file, line_offset, value, len(parts) AS n_parts,
    nullif(parts[1], '') AS imsi, nullif(parts[2], '') AS imei,
    {_int32_sql("nullif(parts[3], '')")} AS status,
    nullif(parts[4], '') AS loc,
    {_local_time_sql("nullif(parts[5], '')")} AS ts
  FROM pos_split),
positions AS (SELECT file, line_offset, imsi, imei, status, loc, ts FROM pos_fields WHERE value <> '')"""

TRAFFIC_CTE = _tab_split("station_net_lines", "net") + f""",
net_fields AS (
  SELECT file, line_offset, value, len(parts) AS n_parts,
    nullif(parts[1], '') AS imsi, nullif(parts[2], '') AS imei, nullif(parts[3], '') AS loc,
    {_local_time_sql("nullif(parts[4], '')")} AS ts,
    nullif(parts[5], '') AS url
  FROM net_split),
traffic AS (SELECT file, line_offset, imsi, imei, loc, ts, url FROM net_fields WHERE value <> '')"""

TOKENS_CTE = """
text_distinct AS (SELECT DISTINCT file, line_offset, value FROM text_lines),
tokens AS (
  SELECT unnest(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) AS word FROM text_distinct)"""

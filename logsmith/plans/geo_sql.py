"""The range preparation and the region reports restated as DuckDB SQL, for tests."""

from logsmith.plans.sql_text import (ENRICHED_LOG_CTE, LOCATED_LOG_CTE, RANGES_CTE, ip_num_sql,
                                     ip_text_sql)

PREPARE_IP_RANGES_SQL = "WITH " + RANGES_CTE + "\nSELECT * FROM prepared_ranges"

IP_RANGE_REJECTS_SQL = "WITH " + RANGES_CTE + """
SELECT begin_ip, end_ip, country, area, reason FROM range_classified WHERE reason IS NOT NULL"""

ADDRESS_NUMBERS_SQL = "WITH " + ENRICHED_LOG_CTE + f"""
, addrs AS (SELECT DISTINCT remote_addr FROM valid_log),
nums AS (SELECT remote_addr, {ip_num_sql('remote_addr')} AS ip_num FROM addrs)
SELECT remote_addr, ip_num, {ip_text_sql('ip_num')} AS ip FROM nums"""


def _lenient_sql() -> str:
    cols = []
    alive = "true"
    for i in range(1, 5):
        part = f"parts[{i}]"
        ok = (f"coalesce(regexp_matches({part}, '^[+-]?[0-9]+$') "
              f"AND TRY_CAST({part} AS INTEGER) IS NOT NULL, false)")
        alive = f"({alive} AND {ok})"
        cols.append(f"CASE WHEN {alive} THEN CAST(TRY_CAST({part} AS INTEGER) & 255 AS BIGINT) "
                    f"ELSE 0 END AS o{i}")
    return "WITH " + ENRICHED_LOG_CTE + f"""
, addrs AS (SELECT DISTINCT remote_addr FROM valid_log),
split AS (SELECT remote_addr, list_filter(string_split(remote_addr, '.'), lambda x: x <> '') AS parts
          FROM addrs),
octets AS (SELECT remote_addr, {', '.join(cols)} FROM split)
SELECT remote_addr, o1 * 16777216 + o2 * 65536 + o3 * 256 + o4 AS ip_num,
       concat_ws('.', o1, o2, o3, o4) AS ip
FROM octets"""


LENIENT_ADDRESS_NUMBERS_SQL = _lenient_sql()

LOCATE_ADDRESSES_SQL = "WITH " + ENRICHED_LOG_CTE + "," + RANGES_CTE + f"""
, nums AS (SELECT DISTINCT ip_num FROM valid_log WHERE ip_num IS NOT NULL)
SELECT n.ip_num, {ip_text_sql('n.ip_num')} AS ip, r.country, r.area,
       coalesce(r.region, 'unknown') AS region
FROM nums n LEFT JOIN prepared_ranges r ON n.ip_num BETWEEN r.begin_num AND r.end_num"""

_L = "WITH " + LOCATED_LOG_CTE + "\n"

HITS_BY_REGION_SQL = _L + "SELECT region, count(*) AS hits FROM located_log GROUP BY region"

UNIQUE_IPS_BY_REGION_SQL = _L + (
    "SELECT region, count(DISTINCT ip_num) AS unique_ips FROM located_log GROUP BY region")

HITS_BY_REGION_AND_HOUR_SQL = _L + """
SELECT region, hour, count(*) AS hits FROM located_log WHERE hour IS NOT NULL
GROUP BY region, hour"""

TOP_URLS_BY_REGION_SQL = _L + """
, counts AS (SELECT region, url, count(*) AS hits FROM located_log GROUP BY region, url),
ranked AS (SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY hits DESC, url)
                               AS INTEGER) AS rank, url, hits FROM counts)
SELECT * FROM ranked WHERE rank <= 5"""

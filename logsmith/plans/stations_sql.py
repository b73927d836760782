"""The base-station reports restated as DuckDB SQL, for tests."""

from logsmith.plans.sql_text import POSITIONS_CTE, TRAFFIC_CTE

_P = "WITH " + POSITIONS_CTE + "\n"
_T = "WITH " + TRAFFIC_CTE + "\n"
_PT = "WITH " + POSITIONS_CTE + "," + TRAFFIC_CTE + "\n"

READ_STATION_POSITIONS_SQL = _P + "SELECT * FROM positions"

READ_STATION_TRAFFIC_SQL = _T + "SELECT * FROM traffic"

STATION_REJECTS_SQL = _PT + """
, flagged AS (
  SELECT 'pos' AS source, file, line_offset, value,
         CASE WHEN value = '' THEN 'empty' WHEN n_parts < 5 THEN 'fields'
              WHEN ts IS NULL THEN 'time'
              WHEN status IS NULL OR status NOT BETWEEN 0 AND 3 THEN 'status' END AS reason
  FROM pos_fields
  UNION ALL
  SELECT 'net', file, line_offset, value,
         CASE WHEN value = '' THEN 'empty' WHEN n_parts < 5 THEN 'fields'
              WHEN ts IS NULL THEN 'time' WHEN url IS NULL THEN 'url' END
  FROM net_fields)
SELECT * FROM flagged WHERE reason IS NOT NULL"""

POSITIONS_BY_STATION_HOUR_SQL = _P + """
SELECT loc, date_trunc('hour', ts) AS hour, count(*) AS records FROM positions
WHERE loc IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""

UNIQUE_USERS_BY_STATION_SQL = _P + """
SELECT loc, count(DISTINCT imsi) AS users FROM positions
WHERE loc IS NOT NULL AND imsi IS NOT NULL GROUP BY loc"""

STATIONS_PER_USER_SQL = _P + """
SELECT imsi, count(DISTINCT loc) AS stations, count(*) AS records FROM positions
WHERE imsi IS NOT NULL GROUP BY imsi"""

TOP_STATIONS_PER_USER_SQL = _P + """
, counts AS (SELECT imsi, loc, count(*) AS records FROM positions
             WHERE imsi IS NOT NULL AND loc IS NOT NULL GROUP BY imsi, loc),
ranked AS (SELECT imsi, CAST(row_number() OVER (PARTITION BY imsi ORDER BY records DESC, loc)
                             AS INTEGER) AS rank, loc, records FROM counts)
SELECT * FROM ranked WHERE rank <= 3"""

SESSIONS_BY_HOST_SQL = _T + """
SELECT url, count(*) AS records, count(DISTINCT imsi) AS users FROM traffic
WHERE url IS NOT NULL GROUP BY url"""

RECORDS_BY_STATUS_SQL = _P + "SELECT status, count(*) AS records FROM positions GROUP BY status"

ACTIVE_USERS_BY_HOUR_SQL = _PT + """
, both_tables AS (SELECT imsi, ts FROM positions UNION ALL SELECT imsi, ts FROM traffic)
SELECT date_trunc('hour', ts) AS hour, count(DISTINCT imsi) AS users FROM both_tables
WHERE imsi IS NOT NULL AND ts IS NOT NULL GROUP BY 1"""

HANDOVERS_BY_STATION_PAIR_SQL = _P + """
, ordered AS (
  SELECT loc AS from_loc,
         lead(loc) OVER (PARTITION BY imsi, CAST(ts AS DATE) ORDER BY ts, file, line_offset) AS to_loc
  FROM positions WHERE imsi IS NOT NULL AND loc IS NOT NULL AND ts IS NOT NULL)
SELECT from_loc, to_loc, count(*) AS handovers FROM ordered
WHERE to_loc IS NOT NULL AND to_loc <> from_loc GROUP BY ALL"""

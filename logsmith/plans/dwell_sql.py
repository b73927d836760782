"""The dwell reports restated as DuckDB SQL over ``dwell_lines``, for tests."""

from logsmith.plans.sql_text import DWELL_CTE

_W = "WITH " + DWELL_CTE + "\n"

READ_DWELL_SQL = _W + "SELECT * FROM dwell"

DWELL_REJECTS_SQL = _W + """
, flagged AS (
  SELECT file, line_offset, value,
         CASE WHEN value = '' THEN 'empty' WHEN n_parts <> 4 THEN 'fields'
              WHEN timelength IS NULL THEN 'timelength' END AS reason
  FROM dwell_fields)
SELECT * FROM flagged WHERE reason IS NOT NULL"""

TOP_DWELL_BY_LOCATION_SQL = _W + """
SELECT imsi, loc, time, timelength FROM dwell
QUALIFY row_number() OVER (PARTITION BY imsi, loc
                           ORDER BY timelength DESC NULLS LAST, time ASC NULLS LAST) <= 2"""

MAX_DWELL_BY_TIME_SQL = _W + (
    "SELECT imsi, time, max(timelength) AS maxtime FROM dwell GROUP BY imsi, time")

TOTAL_DWELL_BY_LOCATION_SQL = _W + """
SELECT imsi, loc, sum(timelength) AS total_timelength, count(*) AS records
FROM dwell GROUP BY imsi, loc"""

DWELL_BAGS_BY_LOCATION_SQL = _W + """
SELECT imsi, loc,
       list({'time': time, 'timelength': timelength}
            ORDER BY timelength DESC NULLS LAST, time ASC NULLS LAST) AS records,
       count(*) AS n
FROM dwell GROUP BY imsi, loc"""

COMMUTER_FLOWS_SQL = "WITH " + DWELL_CTE + """,
totals AS (
  SELECT imsi, time, loc, round(sum(timelength), 3) AS total FROM dwell
  WHERE imsi IS NOT NULL AND loc IS NOT NULL AND timelength IS NOT NULL
    AND time IN ('00-09', '09-17') GROUP BY imsi, time, loc),
best AS (
  SELECT * FROM totals QUALIFY row_number() OVER (PARTITION BY imsi, time ORDER BY total DESC, loc) = 1)
SELECT n.loc AS night_loc, d.loc AS day_loc, count(*) AS users
FROM best n JOIN best d ON n.imsi = d.imsi AND n.time = '00-09' AND d.time = '09-17' GROUP BY ALL"""

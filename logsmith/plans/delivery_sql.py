"""The delivery audit restated as DuckDB SQL, for tests."""

LOG_DELIVERY_AUDIT_SQL = """
WITH once AS (
  SELECT file, line_offset, count(*) AS n,
         line_offset + max(octet_length(encode(value))) + 1 AS stop
  FROM access_lines GROUP BY file, line_offset),
covered AS (
  SELECT *, coalesce(max(stop) OVER (PARTITION BY file ORDER BY line_offset
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM once)
SELECT file, count(*) AS lines, CAST(sum(n - 1) AS BIGINT) AS copies, max(stop) AS bytes,
       CAST(sum(greatest(line_offset - before, 0)) AS BIGINT) AS missing_bytes,
       min(before) FILTER (WHERE line_offset > before) AS first_missing
FROM covered GROUP BY file"""

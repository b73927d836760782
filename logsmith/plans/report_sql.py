"""The one-pass KPI report restated as DuckDB SQL: the seven KPI reports side by side."""

from logsmith.plans.geo_sql import HITS_BY_REGION_SQL
from logsmith.plans.weblog_sql import KPI_PARTS

LOG_KPI_REPORT_SQL = "\n UNION ALL\n".join(
    f"SELECT '{metric}' AS metric, CAST({key} AS VARCHAR) AS key, CAST({value} AS BIGINT) AS value "
    f"FROM ({sql})"
    for metric, key, value, sql in [*KPI_PARTS, ("hits_by_region", "region", "hits",
                                                 HITS_BY_REGION_SQL)])

"""Each report equals its SQL restatement run by DuckDB over the same tables."""

import inspect

import pytest

from logsmith import folders
from logsmith.plans import (delivery_sql, dwell_sql, geo_sql, report_sql, stations_sql, visits_sql, weblog_sql,
                            words_sql)
from tests.compare import duckdb_rows, rows_of

SQL_MODULES = [report_sql, visits_sql, delivery_sql, weblog_sql, geo_sql, dwell_sql, stations_sql, words_sql]


def _pairs():
    pairs = []
    for name, fn in vars(folders).items():
        if not inspect.isfunction(fn) or fn.__module__ != "logsmith.folders":
            continue
        for module in SQL_MODULES:
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql:
                pairs.append((name, fn, sql))
    return pairs


PAIRS = _pairs()


def test_every_sql_has_a_report():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_report_matches_sql(spark, data_dir, folder, name, fn, sql):
    path = f"{data_dir}/{folder}"
    assert rows_of(fn(spark, path)) == duckdb_rows(path, sql)

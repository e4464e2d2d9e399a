"""Reports against their reference SQL, run by DuckDB over the same raw tables."""

import decimal

import duckdb
import pytest

from wardflow import jobs
from wardflow.plans.reports_sql import REPORTS_SQL
from wardflow.schema import ALL_RAW_TABLES


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, (float, decimal.Decimal)):
            v = round(float(v), 6)
        out.append(v)
    return tuple(out)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(REPORTS_SQL))
def test_report_matches_reference_sql(spark, folder, name):
    con = duckdb.connect()
    for t in ALL_RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = sorted((_norm(r) for r in con.execute(REPORTS_SQL[name]).fetchall()), key=repr)
    got = sorted((_norm(r) for r in getattr(jobs, name)(spark, folder).collect()), key=repr)
    assert got == expected

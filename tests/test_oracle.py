"""Spark queries against independent DuckDB statements over the test tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from razao.operators import analytics, audit, ledger_sql, records, reports

CASES = {
    "file_report": (reports.FILE_REPORT_SQL, reports.file_report),
    "rejected_lines": (ledger_sql.REJECTED_LINES_SQL, records.rejected_lines),
    "seller_roster": (ledger_sql.SELLER_ROSTER_SQL, reports.seller_roster),
    "top_sale": (ledger_sql.TOP_SALE_SQL, reports.top_sale),
    "customers_by_area": (ledger_sql.CUSTOMERS_BY_AREA_SQL, audit.customers_by_area),
    "item_revenue": (ledger_sql.ITEM_REVENUE_SQL, analytics.item_revenue),
    "sale_totals": (ledger_sql.SALE_TOTALS_SQL, records.sale_totals),
    "version_reports": (ledger_sql.VERSION_REPORTS_SQL, reports.version_reports),
    "validate_ledger_files": (ledger_sql.VALIDATE_LEDGER_FILES_SQL, audit.validate_ledger_files),
}


def duck_rows(sql: str, path: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW ledger_lines AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def value(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def norm(rows):
    return sorted((tuple(value(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, scale, name):
    sql, query = CASES[name]
    path = f"{data_root}/{scale}/ledger_lines.parquet"
    expected = norm(duck_rows(sql, path))
    got = norm(query(spark.read.parquet(path)).collect())
    assert len(got) == len(expected)
    assert got == expected

"""Values that end in odd line ends, and folders that hold files of the same name (made up here)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from razao.functions import parsing, taxid
from razao.operators import analytics, audit, records
from razao.plans import batch
from tests.conftest import T0, make_lines

ENDS = ["\r", "\n", "\x85", "\u2028"]


@pytest.mark.parametrize("end", ENDS)
def test_a_line_end_is_part_of_the_last_field(spark, end):
    values = [f"açbççç{end}", f"001ç1çAnaç100{end}", f"003ç1ç[1-2-3{end}]çAna", f"003ç1{end}ç[1-2-3]çAna",
              f"003ç1ç[1-2-3,,{end}]çAna"]
    lines = make_lines(spark, {"f.dat": values})
    fields = lines.select(parsing.split_fields(F.col("value"))).first()[0]
    assert fields == ["a", "b", "", "", end]
    reasons = {row.line_no: row.reason for row in records.rejected_lines(lines).collect()}
    assert reasons == {1: "unknown_type", 2: "bad_salary", 3: "bad_item", 4: "bad_sale_id", 5: "bad_item"}


def test_a_tax_id_with_a_line_end_is_invalid(spark):
    suids = [f"5299822472{end}" for end in ENDS] + ["52998224725", "5299822472x", "1" * 11]
    rows = spark.createDataFrame([(suid,) for suid in suids], "suid string")
    found = rows.select(*taxid.audit_columns(F.col("suid"))).collect()
    assert [row.valid for row in found] == [False] * 4 + [True, False, False]
    assert found[4].formatted == "529.982.247-25"


def test_files_of_one_name_in_two_folders_are_two_files(spark, tmp_path):
    first, second = "002ç1çLojaçA\n002ç2çLojaçB\nbad", "002ç7çCaçã"
    rows = [(f"file:/in/{folder}/{name}", T0, len(content), content) for folder, name, content in [
        ("in_utf8", "a.dat", first.encode()), ("in_latin1", "a.dat", second.encode("latin-1")),
        ("in_utf8", ".a.dat", first.encode()), ("in_utf8/old", "a.dat", first.encode()),
        ("in_utf8", "blank.dat", b"\n\n")]]
    listing = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    result = batch.directory_report(listing, batch.FOLDER_CHARSETS, f"{tmp_path}/out", f"{tmp_path}/bad")
    assert sorted(map(tuple, result.collect())) == [
        ("file:/in/in_latin1/a.dat", "a.dat", 1, 0, None, None), ("file:/in/in_utf8/a.dat", "a.dat", 2, 0, None, None)]
    texts = [(tmp_path / "out" / folder / "a.dat").read_text() for folder in ("in_utf8", "in_latin1")]
    assert texts[0] != texts[1] and "2" in texts[0]
    assert spark.read.parquet(f"{tmp_path}/bad").select("path", "reason").collect() == [
        ("file:/in/in_utf8/a.dat", "too_few_fields")]


def test_quantiles_are_stored_totals(spark):
    lines = make_lines(spark, {"f.dat": [f"003ç{i}ç[1-123457-{i}99999.123457]çAna" for i in range(1, 10)]})
    totals = {row.total for row in analytics.current_sale_totals(lines).collect()}
    row = analytics.sale_total_quantiles(lines).first()
    assert row.sales == 9 and {row.p50, row.p90} <= totals and isinstance(row.p50, Decimal)


def test_hours_are_those_of_utc(spark):
    lines = make_lines(spark, {"f.dat": ["x", "", "y"]}, start_row_time=T0 + dt.timedelta(minutes=59, seconds=59))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")   # half an hour off
    try:
        found = audit.ingest_volume_by_hour(lines).select(F.unix_seconds("hour"), "rows", "lines", "files", "blank_lines")
        start = int(T0.timestamp())
        assert sorted(map(tuple, found.collect())) == [(start, 1, 1, 1, 0), (start + 3600, 2, 2, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

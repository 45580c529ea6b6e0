"""Tax ids, file scanning, export and file writing."""

from __future__ import annotations

import datetime as dt
import os

from razao.operators import export, quality, records
from razao.plans import batch
from razao.sources import files as sources
from tests.conftest import T0, make_lines


def test_tax_ids(spark):
    ids = ["12345678909", "111.444.777-35", "11.222.333/0001-81", "12345678900", "11111111111",
           "11222333000180", "00000000000000", " 12345678909", "1234567890", "1234567890a", None]
    sellers = spark.createDataFrame([(i, "f", s) for i, s in enumerate(ids)],
                                    "seller_id bigint, branch_code string, suid string")
    customers = spark.createDataFrame([], "customer_id bigint, branch_code string, suid string")
    out = {r["id"]: (r["kind"], r["valid"], r["formatted"])
           for r in quality.roll_tax_id_audit(sellers, customers).collect()}
    assert out[0] == ("CPF", True, "123.456.789-09")
    assert out[1] == ("CPF", True, "111.444.777-35")
    assert out[2] == ("CNPJ", True, "11.222.333/0001-81")
    assert [out[i][1] for i in range(3, 11)] == [False] * 8
    assert out[7][0] is None and out[10] == (None, False, None)


def test_scan_lines_and_charsets(spark):
    files = [
        ("file:/in/a.dat", b"\xef\xbb\xbf001\xc3\xa7x\r\n\r\nlast"),
        ("file:/in/b.dat", b"one\rtwo\n"),
        ("file:/in/.hidden", b"x\n"),
        ("file:/in/sub/c.dat", b"x\n"),
        ("file:/latin/d.dat", b"002\xe71\xe7Jo\xe3o\xe7A\n"),
    ]
    listing = spark.createDataFrame(
        [(p, T0, len(c), bytearray(c)) for p, c in files],
        "path string, modification_time timestamp, length bigint, content binary")
    utf8 = sorted((r["file_name"], r["line_no"], r["value"])
                  for r in sources.scan_listing(listing, "in", "UTF-8").collect())
    assert utf8 == [("a.dat", 1, "001çx"), ("a.dat", 2, ""), ("a.dat", 3, "last"),
                    ("b.dat", 1, "one"), ("b.dat", 2, "two")]
    latin = [r["value"] for r in sources.scan_listing(listing, "latin", "ISO-8859-1").collect()]
    assert latin == ["002ç1çJoãoçA"]


def test_rescan_finds_new_and_modified(spark):
    listing = spark.createDataFrame(
        [("file:/in/a", T0, 1), ("file:/in/b", T0, 1), ("file:/in/c", T0, 1), ("file:/in/_t", T0, 1)],
        "path string, modification_time timestamp, length bigint")
    older = T0 - dt.timedelta(days=1)
    manifest = spark.createDataFrame(
        [("file:/in/a", T0, 1, T0), ("file:/in/b", older, 1, T0), ("file:/in/gone", T0, 1, T0)],
        "path string, modification_time timestamp, length bigint, reported_at timestamp")
    out = sorted((r["path"], r["change"]) for r in
                 sources.rescan_modified(listing, manifest, ("in",)).collect())
    assert out == [("file:/in/b", "modified"), ("file:/in/c", "new")]


def test_export_then_parse_round_trip(spark):
    sellers = spark.createDataFrame([(2, "b1", "111", "Ana", 10.5), (1, "b1", "222", "Rui", None)],
                                    "seller_id bigint, branch_code string, suid string, name string, "
                                    "salary double").selectExpr(
        "seller_id", "branch_code", "suid", "name", "cast(salary as decimal(18,2)) salary")
    customers = spark.createDataFrame([(1, "b2", "333", "Loja", "Agro")],
                                      "customer_id bigint, branch_code string, suid string, "
                                      "name string, business_area string")
    sales = spark.sql("""SELECT 5L order_id, 'b1' branch_code, 7L sale_no, 'Ana' seller_name,
        array(named_struct('item_id', 1L, 'quantity', 2, 'price', cast(3.5 as decimal(18,2))),
              named_struct('item_id', 4L, 'quantity', -1, 'price', cast(1 as decimal(18,2))))
        items""")
    lines = {(r["file_name"], r["line_no"]): r["value"]
             for r in export.export_ledgers(sellers, customers, sales).collect()}
    assert lines == {("b1.dat", 1): "001ç222çRuiç", ("b1.dat", 2): "001ç111çAnaç10.50",
                     ("b1.dat", 3): "003ç7ç[1-2-3.50,4--1-1.00]çAna",
                     ("b2.dat", 1): "002ç333çLojaçAgro"}
    parsed = {r["line_no"]: r["reason"] for r in records.parse(make_lines(
        spark, {"b1.dat": [lines[("b1.dat", i)] for i in (1, 2, 3)]})).collect()}
    assert parsed == {1: "too_few_fields", 2: None, 3: "bad_item"}


def test_write_files_exact_names(spark, tmp_path):
    names = ["x y.dat", "b [1].dat", "p+ç%.dat", "UP.DAT"]
    lines = make_lines(spark, {n: ["003ç1ç[1-1-5]çAna", "002ç1çLojaçA"] for n in names})
    from razao.operators import reports
    out = tmp_path / "reports"
    stats = batch.write_reports(reports.file_report(lines), str(out)).collect()
    assert sorted(os.listdir(out)) == sorted(names)
    text = (out / "x y.dat").read_bytes().decode("utf-8")
    assert text.endswith("O pior vendedor: Ana") and not text.endswith("\n")
    assert {r["file_name"]: r["bytes"] for r in stats}["UP.DAT"] == len(text.encode())
    # Writing again replaces the files whole and leaves no temporary file.
    batch.write_reports(reports.file_report(lines), str(out)).collect()
    assert sorted(os.listdir(out)) == sorted(names)


def test_ledger_files_read_back(spark, tmp_path):
    exported = spark.createDataFrame(
        [("b1.dat", 1, "001ç1çAnaç1.00"), ("b1.dat", 2, "003ç1ç[1-1-5.00]çAna"),
         ("b2.dat", 1, "")], "file_name string, line_no bigint, value string")
    out = tmp_path / "ledgers"
    stats = {r["file_name"]: (r["lines"], r["bytes"])
             for r in batch.write_ledger_files(exported, str(out)).collect()}
    assert stats["b2.dat"] == (1, 1)
    back = sorted((r["file_name"], r["line_no"], r["value"])
                  for r in sources.scan_folder(spark, str(out)).collect())
    assert back == sorted(tuple(r) for r in exported.collect())

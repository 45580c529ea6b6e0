"""Report rules on small hand-made ledgers, including awkward lines."""

from __future__ import annotations

import datetime as dt

import pytest

from razao.operators import reports
from tests.conftest import LINE_SCHEMA, T0, make_lines

# (lines, expected (customers, sellers, top sale, worst seller))
CASES = {
    "two_sellers": (["001çXXXçNAMEç10.00", "001çYYYçNAME 01ç20.00"], (0, 2, None, None)),
    "repeated_seller": (["001çXXXçNAMEç10.00", "001çXXXçNAMEç10.00"], (0, 1, None, None)),
    "two_customers": (["002çXXXçNAMEçRURAL", "002çYYYçNAME 01çURBANA"], (2, 0, None, None)),
    "repeated_customer": (["002çXXXçNAMEçRURAL", "002çXXXçNAMEçRURAL"], (1, 0, None, None)),
    "one_sale": (["001çXXXçVENDEDOR 01ç100.00", "001çYYYçVENDEDOR 02ç99.00",
                  "003ç10ç[1-10-10.90]çVENDEDOR 02"], (0, 2, 10, "VENDEDOR 01")),
    "two_sales": (["001çXXXçVENDEDOR 01ç100.00", "001çYYYçVENDEDOR 02ç99.00",
                   "003ç10ç[1-10-10.90]çVENDEDOR 02", "003ç11ç[1-10-50.09]çVENDEDOR 01"],
                  (0, 2, 11, "VENDEDOR 02")),
    "identity_by_suid_and_name": (["001ç1çAnaç1", "001ç2çAnaç1", "002ç1çLojaçA", "002ç2çLojaçA"],
                                  (2, 1, None, None)),
    "undeclared_seller": (["001ç1çAnaç1", "003ç1ç[1-1-9]çAna", "003ç2ç[1-1-2]çRui"],
                          (0, 2, 1, "Rui")),
    "repeated_sale_id": (["003ç1ç[1-1-6]çAna", "003ç1ç[1-1-6]çAna", "003ç2ç[1-1-10]çRui"],
                         (0, 2, 2, "Rui")),
    "seller_after_sales": (["003ç1ç[1-1-5]çAna", "001ç2çRuiç1"], (0, 2, 1, "Rui")),
    "top_tie_lowest_id": (["003ç7ç[1-1-5]çAna", "003ç3ç[1-1-5]çAna"], (0, 1, 3, "Ana")),
    "worst_tie_lowest_name": (["001ç1çRuiç1", "001ç2çBiaç1", "003ç1ç[1-1-5]çAna"],
                              (0, 3, 1, "Bia")),
    "exact_decimal": (["003ç1ç[1-1-0.3]çAna", "003ç2ç[1-3-0.1]çAna"], (0, 1, 1, "Ana")),
    "delimiter_in_name": (["003ç1ç[1-1-5]çGonçalves"], (0, 1, 1, "Gon")),
    "many_items_leading_zero": (["003ç08ç[1-2-4.5,2-3-1]çAna", "003ç9ç[1-1-11]çRui"],
                                (0, 2, 8, "Rui")),
    "case_and_space_differ": (["001ç1çAnaç1", "001ç2çANAç1", "001ç3çAna ç1",
                               "003ç5ç[1-1-1]çAna"], (0, 3, 5, "ANA")),
    "only_rejects": (["004çaçbçc", " "], (0, 0, None, None)),
}


@pytest.fixture(scope="module")
def report_rows(spark):
    lines = make_lines(spark, {name: values for name, (values, _) in CASES.items()})
    return {r["file_name"]: (r["customer_count"], r["seller_count"], r["top_sale_id"],
                             r["worst_seller"])
            for r in reports.file_report(lines).collect()}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_case(report_rows, name):
    assert report_rows[name] == CASES[name][1]


def test_line_order_and_partitions_do_not_matter(spark, report_rows):
    values = CASES["two_sales"][0] + CASES["undeclared_seller"][0]
    forward = make_lines(spark, {"f": values})
    backward = make_lines(spark, {"f": list(reversed(values))}).repartition(7)
    a = reports.file_report(forward).collect()
    b = reports.file_report(backward).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_rewrite_keeps_newest_non_blank_version(spark):
    rows = [
        ("f.dat", T0, 1, T0, "001ç1çAnaç1"),
        ("f.dat", T0, 2, T0, "003ç1ç[1-1-5]çAna"),
        # version 2 replaces version 1
        ("f.dat", T0 + dt.timedelta(hours=1), 1, T0, "002ç1çLojaçA"),
        # an emptied version 3 does not replace version 2
        ("f.dat", T0 + dt.timedelta(hours=2), 1, T0, ""),
        # a copy of a line counts once; hidden files are never read
        ("f.dat", T0 + dt.timedelta(hours=1), 1, T0, "002ç1çLojaçA"),
        (".tmp.dat", T0, 1, T0, "002ç1çLojaçA"),
        ("_tmp.dat", T0, 1, T0, "002ç1çLojaçA"),
    ]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    out = [tuple(r) for r in reports.file_report(lines).collect()]
    assert out == [("f.dat", 1, 0, None, None)]
    versions = {r["modified_time"]: r["is_current"]
                for r in reports.version_reports(lines).collect()}
    assert len(versions) == 2 and sum(versions.values()) == 1


def test_render_text(spark):
    lines = make_lines(spark, {"r6": CASES["two_sales"][0], "r1": CASES["two_sellers"][0]})
    text = {r["file_name"]: r["report_text"]
            for r in reports.render_reports(reports.file_report(lines)).collect()}
    assert text["r6"] == ("Quantidade de clientes no arquivo de entrada: 0\n"
                          "       Quantidade de vendedores no arquivo de entrada: 2\n"
                          "       Id da venda mais cara: 11\n"
                          "       O pior vendedor: VENDEDOR 02")
    assert text["r1"].endswith("Id da venda mais cara: 0\n       O pior vendedor: ")


def test_seller_roster_and_derived_views(spark):
    lines = make_lines(spark, {"f": ["001ç1çAnaç1", "001ç2çAnaç1", "001ç3çBiaç1",
                                     "003ç1ç[1-2-2.5]çAna", "003ç2ç[1-1-1]çRui",
                                     "003ç2ç[1-1-1]çRui"]})
    roster = {r["seller_name"]: (r["declared"], r["sale_count"], float(r["revenue"]))
              for r in reports.seller_roster(lines).collect()}
    assert roster == {"Ana": (True, 1, 5.0), "Bia": (True, 0, 0.0), "Rui": (False, 2, 2.0)}
    idle = [(r["seller_name"], r["declarations"]) for r in reports.idle_sellers(lines).collect()]
    assert idle == [("Bia", 1)]
    undeclared = [r["seller_name"] for r in reports.undeclared_sellers(lines).collect()]
    assert undeclared == ["Rui"]
    worst = reports.worst_seller(lines).collect()
    assert [(r["worst_seller"], float(r["worst_revenue"])) for r in worst] == [("Bia", 0.0)]

"""Cross-file rankings, companions, daily revenue and the register checks."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

from razao.operators import analytics, export, records, registers
from razao.operators.lines import latest_version
from razao.plans import jobs
from tests.conftest import LINE_SCHEMA, T0, make_lines


def test_equal_revenues_share_a_rank(spark):
    lines = make_lines(spark, {
        "a.dat": ["003ç1ç[1-1-5]çAna", "003ç2ç[1-1-9]çBia", "001ç1çDeaç10"],
        "b.dat": ["003ç1ç[1-2-2]çAna", "003ç3ç[1-1-3]çCai", "001ç1çEvaç10"]})
    ranks = {r.seller_name: (r.revenue_rank, r.revenue)
             for r in analytics.seller_rank_by_revenue(lines).collect()}
    assert ranks == {"Ana": (1, 9), "Bia": (1, 9), "Cai": (3, 3), "Dea": (4, 0), "Eva": (4, 0)}


def test_companions_match_a_count_of_all_pairs(spark, data_root):
    lines = jobs.ledger_lines(spark, f"{data_root}/sf0.001")
    held, pairs = Counter(), defaultdict(Counter)
    for sale in records.sales(latest_version(lines)).select("items").collect():
        ids = {item.item_id for item in sale["items"]}
        held.update(ids)
        for a, b in permutations(ids, 2):
            pairs[a][b] += 1
    expected = set()
    for item, count in held.items():
        other, together = min(pairs[item].items(), key=lambda p: (-p[1], p[0]), default=(None, 0))
        expected.add((item, count, other, together))
    found = analytics.sold_together(lines).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_daily_revenue_tells_additions_from_corrections(spark):
    day = dt.timedelta(days=1)
    old, new = T0, T0 + day
    rows = [("a.dat", old, 1, T0, "003ç1ç[1-1-10]çAna"),
            ("b.dat", old, 1, T0, "003ç1ç[1-1-4]çAna"),
            ("a.dat", new, 1, T0 + day, "003ç1ç[1-1-7]çAna"),
            ("b.dat", old, 2, T0 + day, "003ç2ç[1-1-1]çAna"),
            ("a.dat", old, 2, T0 + 2 * day, "003ç2ç[1-1-99]çAna")]   # of a replaced version
    result = analytics.revenue_reconciliation(spark.createDataFrame(rows, LINE_SCHEMA))
    assert [tuple(r)[1:] for r in result.orderBy("day").collect()] == [
        (0, 14, 0, 14, 0), (14, 1, -3, 12, 1), (12, 0, 0, 12, 0)]


def test_daily_revenue_ends_at_the_total(spark, data_root):
    tables = f"{data_root}/sf0.001"
    days = jobs.revenue_reconciliation(spark, tables).orderBy("day").collect()
    assert days[0].opening == 0
    assert all(a.closing == b.opening for a, b in zip(days, days[1:]))
    assert all(d.opening + d.added + d.corrected == d.closing for d in days)
    total = jobs.seller_revenue_all_files(spark, tables).agg({"revenue": "sum"}).first()[0]
    assert days[-1].closing == total


def _registers(spark):
    """A few register rows made up for the tests."""
    sellers = spark.createDataFrame([
        (1, "f1", "1.1-1", "Ana", Decimal("10.50"), T0),
        (2, "f1", "111", "Anaç", Decimal("10.50"), T0 + dt.timedelta(hours=1)),
        (3, "f2", None, "Bia", None, T0),
        (4, "f2", None, "Bia", Decimal("1.00"), T0)],
        "seller_id bigint, branch_code string, suid string, name string, salary decimal(18,2), "
        "updated_at timestamp")
    customers = spark.createDataFrame([(1, "f1", "5", None, "Rural", T0)],
        "customer_id bigint, branch_code string, suid string, name string, business_area string, "
        "updated_at timestamp")
    sales = spark.createDataFrame([
        (1, "f1", 8, "Ana", [(1, 2, Decimal("3.00"))]), (2, "f1", 9, "Ana", []),
        (3, "f2", 9, "Ana", [(1, -2, Decimal("3.00"))])],
        "order_id bigint, branch_code string, sale_no bigint, seller_name string, "
        "items array<struct<item_id:bigint,quantity:int,price:decimal(18,2)>>")
    return sellers, customers, sales


def test_export_losses_name_rows_that_do_not_come_back(spark):
    lost = {tuple(r) for r in export.export_losses(*_registers(spark)).collect()}
    assert lost == {
        ("seller", 2, "f1.dat", 2, "rejected", "bad_salary"),
        ("seller", 3, "f2.dat", 1, "rejected", "too_few_fields"),
        ("seller", 4, "f2.dat", 2, "changed", None),
        ("customer", 1, "f1.dat", 3, "changed", None),
        ("sale", 2, "f1.dat", 5, "rejected", "bad_item"),
        ("sale", 3, "f2.dat", 3, "rejected", "bad_item")}


def test_register_history_links_registrations_of_one_person(spark):
    sellers, customers, _ = _registers(spark)
    history = {(r.source, r.id): (r.valid_to is None, r.changed)
               for r in registers.register_history(sellers, customers).collect()}
    assert history == {("seller", 1): (False, []), ("seller", 2): (True, ["name", "suid"]),
                       ("seller", 3): (True, []), ("seller", 4): (True, []),
                       ("customer", 1): (True, [])}

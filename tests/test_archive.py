"""The archive of typed tables and its control totals."""

from __future__ import annotations

from razao.operators import lines as L
from razao.plans import archive, jobs
from tests.conftest import make_lines


def _totals(result):
    return sorted((r.table_name, str(r.day), r.files, r.row_count, r.amount) for r in result.collect())


def test_totals_of_a_small_archive_and_its_rerun(spark, tmp_path):
    lines = make_lines(spark, {
        "a.dat": ["001ç1çAnaç10.5", "003ç1ç[1-2-3,4-1-1]çAna", "", "bad"],
        "b.dat": ["002ç5çBiaçRural"]})
    expected = [("customers", "2026-03-01", 1, 1, None), ("rejected_lines", "2026-03-01", 1, 1, None),
                ("sale_items", "2026-03-01", 1, 2, 7), ("sales", "2026-03-01", 1, 1, 7),
                ("sellers", "2026-03-01", 1, 1, 10.5)]
    for _ in range(2):
        assert _totals(archive.archive_ledgers(lines, str(tmp_path))) == expected
    assert archive.read_archive(spark, str(tmp_path), "sellers").count() == 1


def test_an_empty_archive_has_no_totals(spark, tmp_path):
    assert _totals(archive.archive_ledgers(make_lines(spark, {"a.dat": ["bad"]}).limit(0), str(tmp_path))) == []


def test_nothing_is_lost_on_real_ledgers(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = jobs.archive_ledgers(spark, tables).collect()
    by_table = {name: {r.day: (r.files, r.amount) for r in rows if r.table_name == name}
                for name in ("sales", "sale_items")}
    assert by_table["sales"] == by_table["sale_items"]
    kept = L.drop_blank_lines(L.latest_version(jobs.ledger_lines(spark, tables))).count()
    assert sum(r.row_count for r in rows if r.table_name != "sale_items") == kept

"""Audit and approximate queries against their laws and exact counterparts."""

from __future__ import annotations

from pyspark.sql import functions as F

from razao.operators import analytics, audit, reports
from razao.operators.reports import CUSTOMER, line_facts
from razao.operators.lines import latest_version
from tests.conftest import make_lines


def ledger(spark, data_root, scale="sf0.01"):
    return spark.read.parquet(f"{data_root}/{scale}/ledger_lines.parquet")


def test_validation_laws(spark, data_root):
    lines = ledger(spark, data_root)
    v = audit.validate_ledger_files(lines).cache()
    bad = v.where((F.col("blank_lines") + F.col("sellers") + F.col("customers") + F.col("sales")
                   + F.col("rejected") != F.col("lines")) | (F.col("lines") > F.col("rows")))
    assert bad.count() == 0
    per_version = {(r[0], r[1]): r[2] for r in v.select("file_name", "modified_time", "rejected")
                   .where("rejected > 0").collect()}
    summary = audit.reject_reason_summary(lines).groupBy("file_name", "modified_time").agg(
        F.sum("lines").alias("n"))
    assert {(r[0], r[1]): r[2] for r in summary.collect()} == per_version
    current = v.where("is_current").select("file_name").distinct().count()
    assert current == reports.file_report(lines).count()


def test_approximate_customers_within_five_percent(spark, data_root):
    lines = ledger(spark, data_root)
    exact = {r["file_name"]: r["customer_count"]
             for r in reports.customer_count(lines).collect()}
    facts = line_facts(latest_version(lines, with_copies=True))
    exact[None] = (facts.where(F.col("kind") == CUSTOMER).select("entity").distinct().count())
    approx = {r["file_name"]: r["approx_customers"]
              for r in analytics.approx_distinct_customers(lines).collect()}
    assert set(approx) == set(exact)
    for name, n in exact.items():
        assert (n == 0 and approx[name] == 0) or abs(approx[name] - n) <= 0.05 * n, name


def test_quantiles_bracket_their_rank(spark, data_root):
    lines = ledger(spark, data_root)
    totals = analytics.current_sale_totals(lines).select("file_name", "total")
    q = analytics.sale_total_quantiles(lines)
    joined = totals.join(q, "file_name").groupBy("file_name", "sales", "p50", "p90").agg(
        F.avg((F.col("total") <= F.col("p50")).cast("int")).alias("le50"),
        F.avg((F.col("total") < F.col("p50")).cast("int")).alias("lt50"),
        F.avg((F.col("total") <= F.col("p90")).cast("int")).alias("le90"),
        F.avg((F.col("total") < F.col("p90")).cast("int")).alias("lt90"))
    for r in joined.collect():
        assert r["lt50"] - 0.01 <= 0.5 <= r["le50"] + 0.01
        assert r["lt90"] - 0.01 <= 0.9 <= r["le90"] + 0.01


def test_seller_name_variants_and_repeats(spark):
    composed, decomposed = "Jos\u00e9", "Jose\u0301"
    lines = make_lines(spark, {"v.dat": [
        f"001ç1ç{composed}ç1", f"003ç1ç[1-1-1]ç{decomposed}", "003ç2ç[1-1-1]çjosé ",
        "003ç3ç[1-1-1]çRui", "002ç9çLojaçA", "002ç9çLoja 2çA", "003ç08ç[1-1-2]çRui",
        "003ç8ç[1-1-3]çRui"]})
    variants = audit.seller_name_variants(lines).collect()
    assert [(r["canonical"], r["variant_count"]) for r in variants] == [("josé", 3)]
    assert variants[0]["variants"] == sorted([composed, decomposed, "josé "],
                                             key=lambda s: s.encode("utf-8"))
    repeats = [(r["suid"], r["lines"], r["names"]) for r in audit.repeated_customers(lines).collect()]
    assert repeats == [("9", 2, 2)]
    ids = [(r["sale_id"], r["lines"], float(r["total"]))
           for r in audit.repeated_sale_ids(lines).collect()]
    assert ids == [(8, 2, 5.0)]


def test_version_changes(spark):
    import datetime as dt
    from tests.conftest import LINE_SCHEMA, T0
    v1, v2, v3 = T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)
    rows = [("f.dat", v1, 1, T0, "001ç1çAnaç1"), ("f.dat", v1, 2, T0, "003ç1ç[1-1-5]çAna"),
            ("f.dat", v2, 1, T0, "001ç1çAnaç1"), ("f.dat", v2, 2, T0, "003ç2ç[1-1-5]çAna"),
            ("f.dat", v3, 1, T0, ""),  # an emptied rewrite is not a version with a report
            ("g.dat", v1, 1, T0, "002ç1çLojaçA")]
    out = audit.version_changes(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    assert [(r["file_name"], r["changed"], r["top_sale_id"], r["previous_top_sale_id"])
            for r in out] == [("f.dat", ["top_sale_id"], 2, 1)]


def test_report_table_merge_equals_batch_report(spark, data_root, tmp_path):
    import datetime as dt
    from razao.operators.lines import current_versions
    from razao.plans import batch
    lines = ledger(spark, data_root)
    cutoff = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
    table = batch.report_table_upsert(lines, cutoff, str(tmp_path / "table"))
    got = sorted(tuple(r) for r in table.collect())
    versions = {r["file_name"]: r["modified_time"] for r in current_versions(lines).collect()}
    want = sorted(tuple(r) + (versions[r["file_name"]],)
                  for r in reports.file_report(lines).collect())
    assert got == want

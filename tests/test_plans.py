"""Physical-plan properties of the flagship report."""

from __future__ import annotations

from razao.operators import reports
from razao.operators.analytics import approx_distinct_customers
from razao.operators.lines import duplicate_deliveries
from tests.conftest import make_lines


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_file_report_reads_once_and_stays_in_the_jvm(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/ledger_lines.parquet")
    plan = plan_text(reports.file_report(lines))
    assert plan.count("FileScan parquet") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas"):
        assert python_node not in plan
    # Hidden files are filtered at the scan.
    assert "StringStartsWith(file_name,.)" in plan
    # Only the needed columns are read.
    assert "row_time" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_copies_are_counted_after_the_shuffle_alone(spark):
    found = duplicate_deliveries(make_lines(spark, {"a.dat": ["x", "y"]}))
    plan = plan_text(found)
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex("HashAggregate")   # inputs stand below


def test_customer_sketches_are_kept_for_few_files_at_once(spark):
    lines = make_lines(spark, {"a.dat": ["002ç1çAnaçRural", "002ççBiaçRural", "002ç1çAnaçRural"],
                               "b.dat": ["002ç2çCaiçRural"], "c.dat": ["bad"]})
    estimates = approx_distinct_customers(lines.unionByName(lines))
    assert "ObjectHashAggregate" in plan_text(estimates)
    assert dict(tuple(row) for row in estimates.collect()) == {"a.dat": 2.0, "b.dat": 1.0, "c.dat": 0.0, None: 3.0}

"""Late, long and damaged lines, all made up for the tests, must not be lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from razao.operators import records
from razao.sources import files as sources
from tests.conftest import  make_lines


def test_a_sale_may_have_any_number_of_items(spark):
    items = ",".join(["1-2-3.5"] * 20_000)
    lines = make_lines(spark, {"a.dat": [f"003ç1ç[{items}]çAna", f"003ç2ç[{items},x]çAna"]})
    kept = records.sale_items(lines).agg(F.count("*"), F.max("sale_id")).first()
    assert tuple(kept) == (20_000, 1)
    assert [row.reason for row in records.rejected_lines(lines).collect()] == ["bad_item"]


def test_blank_last_lines_are_lines(spark):
    for end in ("\n", "\r\n", "\r"):
        texts = {"a": ["a"], f"a{end}": ["a"], f"a{end}{end}": ["a", ""], f"a{end * 3}": ["a", "", ""],
                 end: [""], "": []}
        rows = spark.createDataFrame([(text,) for text in texts], "text string")
        found = rows.select("text", sources.split_lines(F.col("text")).alias("lines")).collect()
        assert {row.text: row.lines for row in found} == texts


def test_an_invalid_byte_is_replaced(spark):
    rows = spark.createDataFrame([(b"ok\xffok",), ("﻿ç".encode(),)], "content binary")
    assert [row[0] for row in rows.select(sources.decoded_text(F.col("content"))).collect()] == ["ok�ok", "ç"]

"""Removal of common lines against a plain recomputation."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from razao.llm import line_dedup
from razao.llm.line_dedup import drop_common_lines, line_report

SCHEMA = "doc_id bigint, text string, line string, content string, n_dropped string, keep string"


def key_of(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))


def plain_drop(rows: list[tuple], min_docs: int, keep_first: bool = False) -> dict[tuple, tuple[int, str]]:
    """(lines lost, text left) of each document (doc_id, text)."""
    documents = sorted({row[:2] for row in rows},
                       key=lambda row: (row[0] is not None, row[0] or 0))
    holders, first = collections.defaultdict(set), {}
    for document in documents:
        for i, line in enumerate((document[1] or "").split("\n")):
            holders[key_of(line)].add(document)
            first.setdefault(key_of(line), (document, i))
    found = {}
    for document in documents:
        lines = (document[1] or "").split("\n")
        kept = [line for i, line in enumerate(lines)
                if not key_of(line) or len(holders[key_of(line)]) < min_docs
                or (keep_first and first[key_of(line)] == (document, i))]
        found[document] = (len(lines) - len(kept), "\n".join(kept))
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made up so that lines are held by 9, 10 and nearly all documents."""
    rng = random.Random(4)
    texts = [None, "", "\n", " \n\t\n", "Menu", "menu \n MENU", "\x1cmenu", "ÉTÉ", "été"]
    for i in range(60):
        lines = ["Menu" if i % 2 else " menu\t"] + [f"own {i} {j}" for j in range(rng.randint(0, 200))]
        lines += ["nine"] * (i < 9) + ["ten", "ten"] * (i < 10) + ["é" * 300] * (20 < i < 40)
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    texts.append("\n".join(["menu", "own"] * 5000))
    found = [(i, text, "clash", "clash", "clash", "clash") for i, text in enumerate(texts)]
    return found + [found[-1], found[20], (None, "menu\nten\nx", *found[0][2:]), (None, "menu\ny", *found[0][2:])]


@pytest.mark.parametrize("share", [1000, 3])
def test_report_matches_plain_version(spark, rows, share, monkeypatch):
    monkeypatch.setattr(line_dedup, "HOT_SHARE", share)   # how lines are spread must not matter
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = plain_drop(rows, 10)
    got = sorted(map(tuple, line_report(docs).collect()), key=repr)
    assert got == sorted([(row[0], len((row[1] or "").split("\n")), expected[row[:2]][0],
                           hashlib.sha256(expected[row[:2]][1].encode()).hexdigest()) for row in rows], key=repr)


def test_keeps_first_places_and_other_columns(spark, rows):
    rows = [row for row in rows if row[0] is not None]   # the order of equal ids is a matter of hashes
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = plain_drop(rows, 2, keep_first=True)
    result = drop_common_lines(docs, min_docs=2, keep_first=True)
    assert sorted(result.columns) == sorted(docs.columns)
    for row in result.collect():
        lost, text = expected[(row.doc_id, rows[row.doc_id][1])]
        assert (row.n_dropped, row.text or "", row.line) == (lost, text, "clash")


def test_empty_table(spark):
    assert line_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_without_python(spark, rows):
    plan = line_report(spark.createDataFrame(rows, SCHEMA).where(F.col("doc_id") > 3))._jdf.queryExecution().toString()
    assert "Python" not in plan.split("== Physical Plan ==")[1] and "Arrow" not in plan

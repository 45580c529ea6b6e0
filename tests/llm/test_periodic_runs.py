"""Runs of repeated words against a search that tries every place and period."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from razao.llm.periodic_runs import Grammar, find_runs, repeated_runs, run_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, runs string, n_words string"


def plain_runs(words: list, shortest: int = 24) -> list[tuple[int, int, int]]:
    """All (start, length, period), by definition: each maximal stretch with its smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(shortest, 3 * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "word", "a " * 23, "a " * 24, "\x0b a\x0ca\r" * 40, "a\x1ca " * 30, "é日 本 " * 20,
             "a b c " * 8, "a b c " * 7 + "a b", "x " + "a a b " * 30 + "a a a a y"]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 5)):
            unit = [rng.choice("abc") for _ in range(rng.randint(1, 30))]
            parts += unit * rng.choice([1, 1, 2, 3, 4, 9]) + unit[:rng.randint(0, len(unit))]
        texts.append(" ".join(parts))
    texts += [texts[-1], texts[-1], " ".join(rng.choice("ab") for _ in range(3000)),
              " ".join(["p q r s t u"] * 3000), "w " * 50_000]
    return texts


def test_extensions_match_plain_comparison():
    rng = np.random.default_rng(1)
    for size, letters in [(5, 2), (40, 2), (300, 2), (300, 5), (900, 1)]:
        inner = rng.integers(0, letters, size)
        inner[size // 2:] = inner[:size - size // 2]
        symbols = np.concatenate([[-1], inner, [letters + 1]])
        a, b = (part.ravel() for part in np.meshgrid(np.arange(size + 2), np.arange(size + 2)))
        a, b = a[a != b], b[a != b]
        chosen = rng.permutation(len(a))[:3000]
        a, b = a[chosen], b[chosen]
        grammar = Grammar(symbols)
        for found, step in [(grammar.extension(a, b), 1), (grammar.extension_left(a, b), -1)]:
            for i, j, length in zip(a, b, found):
                expected = 0
                while symbols[i] == symbols[j]:
                    expected, i, j = expected + 1, i + step, j + step
                assert length == expected


@pytest.mark.parametrize("shortest", [3, 24])
def test_runs_match_plain_search(shortest):
    rng = np.random.default_rng(shortest)
    for letters in (1, 2, 3, 9):
        for _ in range(20):
            inner = rng.integers(0, letters, rng.integers(1, 200))
            symbols = np.concatenate([[-1], inner, [letters + 1]])
            runs = find_runs(symbols, len(inner) // 3 + 1, shortest)
            assert [(s - 1, e - s, p) for s, e, p in runs.tolist()] == plain_runs(inner.tolist(), shortest)


def test_report_of_odd_texts(spark):
    texts = made_up_texts()
    rows = [(None if i == 5 else i, text, "clash", "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-1:], SCHEMA).coalesce(2)
    reports = {row.doc_id: row for row in run_report(docs).collect()}
    real = {row.doc_id: row for row in repeated_runs(docs).collect()}
    assert len(reports) == len(texts) and run_report(docs).count() == len(texts) + 1
    for doc_id, text, _, _ in rows:
        words = WORD.findall(text or "")
        if len(words) > 20_000:   # too many for the plain search
            assert [tuple(run) for run in real[doc_id].runs] == [(0, len(words), 1)]
            continue
        runs, row = plain_runs(words), reports[doc_id]
        assert [tuple(run) for run in real[doc_id].runs] == runs and real[doc_id].n_words == len(words)
        assert real[doc_id].collapsed == collapse(words, runs)
        best = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapse(words, runs).encode()).hexdigest()


def test_empty_table(spark):
    assert run_report(spark.createDataFrame([], SCHEMA)).count() == 0

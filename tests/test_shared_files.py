"""Several tasks write one file; the result is what one task would write."""

from __future__ import annotations

import random

import pytest

from razao.sinks.files import write_text_files


def lines_of(rng: random.Random) -> dict[str, list[str | None]]:
    def line() -> str | None:
        return rng.choice([None, "", "ç", "001çãç" + "x" * rng.randint(0, 50), "plain"])
    return {"large [1] +%.dat": [line() for _ in range(3000)], "small ç.dat": [line() for _ in range(3)],
            "one.dat": [None], "second.dat": [line() for _ in range(900)]}


@pytest.mark.parametrize("encoding, terminator", [("utf-8", "\n"), ("iso-8859-1", "\r\n")])
def test_tasks_share_large_files(spark, tmp_path, encoding, terminator):
    files = lines_of(random.Random(4))
    rows = [(name, i, text) for name, texts in files.items() for i, text in enumerate(texts)]
    random.Random(5).shuffle(rows)
    table = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    (tmp_path / "one.dat").write_text("an older and longer file of this name")
    (tmp_path / "large [1] +%.dat").write_text("old" * 100_000)
    (tmp_path / "other.dat").write_text("stays")
    stats = write_text_files(table, str(tmp_path), "file_name", "value", "line_no", terminator, encoding, partitions=7)
    expected = {name: "".join((text or "") + terminator for text in texts).encode(encoding)
                for name, texts in files.items()}
    assert {r.file_name: (r.lines, r.bytes) for r in stats.collect()} == {
        name: (len(files[name]), len(data)) for name, data in expected.items()}
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == expected | {"other.dat": b"stays"}


def test_no_rows_write_no_files(spark, tmp_path):
    none = spark.createDataFrame([], "file_name string, line_no bigint, value string")
    assert write_text_files(none, str(tmp_path), "file_name", "value", "line_no").count() == 0
    assert not list(tmp_path.iterdir())

"""Files read in several pieces give the lines of the whole file."""

from __future__ import annotations

import pytest

from razao.sources import files

# Contents made up for the test: all line ends, a byte-order mark, blank lines.
CONTENTS = {
    "a b+%20[1]ç#?.dat": "﻿çç\r\nsecond çline\n\n\rlast",
    "crlf.dat": "one\r\n\r\ntwo\r\n\r\n",
    "blank ends.dat": "x\n\n\n",
    "empty.dat": "",
    ".hidden.dat": "never read\n",
}
EXPECTED = {
    "a b+%20[1]ç#?.dat": ["çç", "second çline", "", "", "last"],
    "crlf.dat": ["one", "", "two", ""],
    "blank ends.dat": ["x", "", ""],
}


def _read(spark, folder, **options):
    found = {}
    for row in files.read_in_pieces(spark, str(folder), **options).orderBy("file_name", "line_no").collect():
        found.setdefault(row.file_name, []).append((row.line_no, row.value))
    return found


@pytest.mark.parametrize("piece_size", [1, 3, 7, None])
def test_cuts_never_lose_or_double_a_line(spark, tmp_path, piece_size):
    for name, text in CONTENTS.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "old.dat").write_text("not read\n")
    assert _read(spark, tmp_path, piece_size=piece_size) == {
        name: list(enumerate(lines, 1)) for name, lines in EXPECTED.items()}


def test_one_file_is_read_by_several_tasks(spark, tmp_path):
    lines = [f"line {i} " + "ç" * (i % 50) for i in range(5000)]
    (tmp_path / "big.dat").write_text("\n".join(lines), encoding="latin-1")
    found = _read(spark, tmp_path, charset="ISO-8859-1", piece_size=10_000)
    assert found == {"big.dat": list(enumerate(lines, 1))}
    reader = spark.newSession()
    reader.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    assert reader.read.text(str(tmp_path)).rdd.getNumPartitions() > 5


def test_charsets_without_plain_line_ends_are_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        files.read_in_pieces(spark, str(tmp_path), charset="UTF-16")

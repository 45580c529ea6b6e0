"""Listed files read piece by piece give the lines of whole files."""

from __future__ import annotations

import io

import pytest
from pyspark.sql import functions as F

from razao.sources import files, pieces

# Contents made up for the test: all line ends, a byte-order mark, damaged bytes, blank lines.
CONTENTS = {
    "a b+%20[1]ç#?.dat": "﻿çç\r\nsecond çline\n\n\rlast﻿".encode(),
    "crlf.dat": b"one\r\n\r\ntwo\r\n\r\n",
    "cr.dat": b"\r\rx\r",
    "blank ends.dat": b"x\n\n\n",
    "damaged.dat": b"ok\n\xff\xe7\xc3\nok",
    "empty.dat": b"",
}


class Opened(io.BytesIO):
    def size(self) -> int:
        return len(self.getvalue())


@pytest.mark.parametrize("ahead", [1, 2, 1 << 16])
def test_every_cut_keeps_all_lines(ahead, monkeypatch):
    monkeypatch.setattr(pieces, "READ_AHEAD", ahead)
    for content in CONTENTS.values():
        whole = pieces.lines_of_piece(Opened(content), 0, len(content))
        expected = pieces.LINE_END.split(content)
        assert whole == (expected if expected[-1] else expected[:-1])
        for size in range(1, len(content) + 1):
            parts = [pieces.lines_of_piece(Opened(content), start, min(start + size, len(content)))
                     for start in range(0, len(content), size)]
            assert sum(parts, []) == whole, (content, size)


@pytest.fixture
def folder(tmp_path):
    inbox = tmp_path / "in"
    inbox.mkdir()
    for name, content in CONTENTS.items():
        (inbox / name).write_bytes(content)
    return inbox


def expected_lines(spark, folder) -> list[tuple]:
    """The lines of files read whole."""
    listing = files.list_folder(spark, str(folder))
    return sorted(map(tuple, files.lines_from_files(listing).select("file_name", "line_no", "value").collect()))


@pytest.mark.parametrize("piece_bytes", [3, 1 << 20])
def test_numbers_and_texts_are_those_of_whole_files(spark, folder, piece_bytes):
    listing = files.list_folder(spark, str(folder)).drop("content")
    found = pieces.read_listed(listing, piece_bytes=piece_bytes).select("file_name", "line_no", "value")
    assert sorted(map(tuple, found.collect())) == expected_lines(spark, folder)
    with pytest.raises(ValueError):
        pieces.read_listed(listing, charset="UTF-16")


def test_one_large_file_is_read_by_several_tasks(spark, tmp_path):
    (tmp_path / "big.dat").write_text("".join(f"line {i}\n" for i in range(20_000)))
    listing = files.list_folder(spark, str(tmp_path)).drop("content")
    cut = pieces.cut_files(listing, 10_000).repartition(8, "path", "start")
    assert cut.select(F.spark_partition_id()).distinct().count() > 4
    found = pieces.read_listed(listing, piece_bytes=10_000).agg(
        F.count("*"), F.count_distinct("line_no"), F.max("line_no"),
        F.sum((F.col("value") == F.concat(F.lit("line "), F.col("line_no") - 1)).cast("int"))).first()
    assert tuple(found) == (20_000,) * 4

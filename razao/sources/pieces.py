"""Read listed files in pieces of bytes, each piece in its own task.

A listing (``path, modification_time, length``) is a table like any other, so
neither paths nor contents pass through the driver, and a file of any size is
read by as many tasks as it has pieces.  A line belongs to the piece that it
starts in; its reader follows it beyond the end of the piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from razao.operators.lines import FILE, LINE_NO, VALUE, VERSION
from razao.session import local_path
from razao.sources.files import DEFAULT_CHARSET, base_name, decoded_text

PIECE_BYTES = 64 << 20
# Lines of one piece are numbered from a multiple of this on where files are numbered without a second look.
NUMBERS_PER_PIECE = 1 << 32
READ_AHEAD = 1 << 16
ROWS_PER_BATCH = 10_000
LINE_END = re.compile(rb"\r\n|\r|\n")
PIECES = "path string, modification_time timestamp, start bigint, stop bigint"


def cut_files(listing: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The pieces of all listed files that are not empty: (path, modification_time, start, stop)."""
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(piece_bytes).cast("bigint"))
    return (listing.where("length > 0").select("path", "modification_time", "length", F.explode(starts).alias("start"))
            .select("path", "modification_time", "start",
                    F.least("length", F.col("start") + piece_bytes).alias("stop")))


def _open(path: str):
    from pyarrow import fs
    local = local_path(path)
    if local is not None:
        return fs.LocalFileSystem().open_input_file(local)
    store, name = re.fullmatch(r"([^:]+://[^/]*/)(.*)", path, re.DOTALL).groups()
    filesystem, root = fs.FileSystem.from_uri(store)
    return filesystem.open_input_file(f"{root.rstrip('/')}/{name}" if root.strip("/") else f"/{name}")


def _line_start(file, place: int) -> int:
    """The first place from ``place`` on where a line starts, or the end of the file."""
    if place == 0:
        return 0
    file.seek(place - 1)
    at, data = place - 1, b""
    while chunk := file.read(READ_AHEAD):
        data += chunk
        found = LINE_END.search(data)
        # A CR at the end of what was read may be followed by LF.
        if found and (found.end() < len(data) or found[0] != b"\r"):
            return at + found.end()
        if not found:
            at, data = at + len(data), b""
    return file.size()


def lines_of_piece(file, start: int, stop: int) -> list[bytes]:
    """The lines that start in a piece of a file, without their ends (LF, CRLF or a lone CR)."""
    first, after = _line_start(file, start), _line_start(file, min(stop, file.size()))
    if first >= after:
        return []
    file.seek(first)
    lines = LINE_END.split(file.read(after - first))
    return lines if lines[-1] else lines[:-1]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, piece in enumerate(batch.to_pylist()):
            with _open(piece["path"]) as file:
                lines = lines_of_piece(file, piece["start"], piece["stop"])
            for low in range(0, len(lines), ROWS_PER_BATCH):
                part = lines[low:low + ROWS_PER_BATCH]
                same = batch.slice(row, 1).take(pa.array([0] * len(part)))
                yield pa.RecordBatch.from_arrays(
                    [*same.columns, pa.array(range(low, low + len(part)), pa.int64()), pa.array(part, pa.binary())],
                    [*same.schema.names, "place", "content"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = []
        for piece in batch.to_pylist():
            with _open(piece["path"]) as file:
                counts.append(len(lines_of_piece(file, piece["start"], piece["stop"])))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())],
                                         [*batch.schema.names, "lines"])


def _columns(number: Column, charset: str) -> list[Column]:
    # Only the first line of a file can begin with a byte-order mark.
    text = F.when(number == 1, decoded_text(F.col("content"), charset))
    if charset.upper().replace("-", "") == "UTF8":
        text = text.otherwise(F.make_valid_utf8(F.col("content").cast("string")))
    else:
        text = text.otherwise(F.decode("content", charset))
    return [base_name(F.col("path")).alias(FILE), F.col("modification_time").alias(VERSION),
            number.cast("bigint").alias(LINE_NO), text.alias(VALUE)]


def _check(charset: str) -> None:
    if "\n".encode(charset) != b"\n":
        raise ValueError(f"files in {charset} cannot be cut at line ends")


def read_listed(listing: DataFrame, charset: str = DEFAULT_CHARSET, piece_bytes: int = PIECE_BYTES,
                tasks: int | None = None) -> DataFrame:
    """The lines of all listed files: file name, version, place in the file from 1 on, and text.

    The lines of each piece are counted first; only one row per piece is
    compared with its neighbours.  ``tasks`` tells over how many tasks pieces
    are spread (by default, as many as a shuffle has).
    """
    _check(charset)
    tasks = tasks or int(listing.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = cut_files(listing, piece_bytes).repartition(tasks, "path", "start")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.mapInArrow(_count, f"{PIECES}, lines bigint").select(
        "path", "start", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    lines = pieces.mapInArrow(_read, f"{PIECES}, place bigint, content binary")
    return lines.join(before, ["path", "start"]).select(*_columns(F.col("before") + F.col("place") + 1, charset))


def stream_listed(listing: DataFrame, charset: str = DEFAULT_CHARSET, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The lines of a stream of listed files.

    A stream cannot count the lines of earlier pieces.  Numbers therefore
    ascend through a file, but those of its second piece begin at 2 ** 32 + 1,
    those of its third one at 2 * 2 ** 32 + 1, and so on.
    """
    _check(charset)
    tasks = int(listing.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = cut_files(listing, piece_bytes).repartition(tasks, "path", "start")
    number = F.expr(f"start div {piece_bytes}") * NUMBERS_PER_PIECE + F.col("place") + 1
    return pieces.mapInArrow(_read, f"{PIECES}, place bigint, content binary").select(*_columns(number, charset))

"""Read ledger files: from a folder, from a binary-file listing, and rescans.

A ledger folder holds text files in one charset.  Files whose names start with
'.' or '_' are temporary and are skipped, and so are subfolders.  Lines end at
LF, CRLF or a lone CR and keep their exact position in the file.

``scan_folder`` reads large files in several pieces at once.  A listing in the
binary-file layout (``path, modification_time, length, content``) holds each
file whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from razao.operators.lines import FILE, LINE_NO, ROW_TIME, VALUE, VERSION, is_hidden

DEFAULT_CHARSET = "UTF-8"
BOM = "\ufeff"  # byte-order mark as decoded from UTF-8


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def parent_name(path: Column) -> Column:
    """The name of the folder that directly holds the file."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*\z", 1)


def parent_path(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*\z", 1)


def in_folder(path: Column, folder: str) -> Column:
    """True for files lying directly in ``folder``.

    ``folder`` is either a full folder URI or path, or a bare folder name that
    the file's parent folder must carry.
    """
    folder = folder.rstrip("/")
    if "/" in folder or ":" in folder:
        return parent_path(path) == F.lit(folder)
    return parent_name(path) == F.lit(folder)


def readable_files(listing: DataFrame, folder: str | None = None,
                   path_col: str = "path") -> DataFrame:
    """Listed files a directory job reads: not hidden, directly in the folder."""
    path = F.col(path_col)
    keep = ~is_hidden(base_name(path))
    if folder is not None:
        keep = keep & in_folder(path, folder)
    return listing.where(keep)


def decoded_text(content: Column, charset: str = DEFAULT_CHARSET) -> Column:
    """File bytes as text; a leading byte-order mark is dropped.

    Bytes that are no valid UTF-8 become replacement characters, so that one
    damaged file does not stop the others.
    """
    if charset.upper().replace("-", "") == "UTF8":
        text = F.make_valid_utf8(content.cast("string"))
    else:
        text = F.decode(content, charset)
    return F.when(text.startswith(BOM), F.substr(text, F.lit(2))).otherwise(text)


def split_lines(text: Column) -> Column:
    """Lines of a text, ending at LF, CRLF or a lone CR.

    The line end is not part of a line, and a final line end adds no empty
    line; an empty text has no lines.
    """
    body = F.regexp_replace(text, r"(\r\n|\r|\n)\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(body, r"\r\n|\r|\n", -1))


def lines_from_files(files: DataFrame, charset: str = DEFAULT_CHARSET,
                     path_col: str = "path", time_col: str = "modification_time",
                     content_col: str = "content") -> DataFrame:
    """One row per line of each file: file name, version, position and text."""
    text = decoded_text(F.col(content_col), charset)
    return files.select(
        base_name(F.col(path_col)).alias(FILE),
        F.col(time_col).alias(VERSION),
        F.posexplode(split_lines(text)).alias("pos", VALUE),
    ).select(FILE, VERSION, (F.col("pos") + 1).cast("bigint").alias(LINE_NO), VALUE)


def scan_listing(listing: DataFrame, folder: str | None = None,
                 charset: str = DEFAULT_CHARSET) -> DataFrame:
    """Lines of the readable files of a binary listing (``ledger_blobs`` layout)."""
    return lines_from_files(readable_files(listing, folder), charset)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files directly in ``folder`` in the listing layout (contents included)."""
    raw = (spark.read.format("binaryFile")
           .option("recursiveFileLookup", "true")
           .load(folder))
    listing = raw.select(F.col("path"), F.col("modificationTime").alias("modification_time"),
                         F.col("length"), F.col("content"))
    root = F.regexp_replace(F.lit(_as_uri(folder)), "/+$", "")
    return listing.where((parent_path(F.col("path")) == root) & ~is_hidden(base_name("path")))


def _as_uri(folder: str) -> str:
    if "://" in folder or folder.startswith("file:"):
        return folder if not folder.startswith("file://") else "file:" + folder[len("file://"):]
    return "file:" + os.path.abspath(folder)


def read_in_pieces(spark: SparkSession, folder: str, charset: str = DEFAULT_CHARSET,
                   piece_size: int | None = None) -> DataFrame:
    """Numbered lines of the files in ``folder``, large files read in several pieces.

    ``piece_size`` (bytes) limits a piece; without it the session's split size
    does.  A line belongs to the piece it starts in.  Its number is its place
    in that piece after the lines of all earlier pieces, which a first pass
    counts; one row per piece is all that the counts take.
    """
    if "\n".encode(charset) != b"\n":
        raise ValueError(f"files in {charset} cannot be cut at line ends")
    reader = spark
    if piece_size is not None:
        reader = spark.newSession()   # the split size is a setting of the session that reads
        reader.conf.set("spark.sql.files.maxPartitionBytes", str(piece_size))
        reader.conf.set("spark.sql.files.openCostInBytes", str(piece_size // 32))
    # Ids ascend within a piece without gaps, and both passes see the same splits.
    lines = reader.read.text(folder).select(
        F.col("_metadata.file_name").alias("_name"), F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_modification_time").alias(VERSION),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("_text"))
    earlier = (Window.partitionBy("_name").orderBy("_start")
               .rowsBetween(Window.unboundedPreceding, -1))
    pieces = (lines.groupBy("_name", "_start")
              .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))))
    if charset.upper().replace("-", "") == "UTF8":
        text = F.make_valid_utf8("_text")
    else:
        text = F.decode(F.col("_text").cast("binary"), charset)
    name = F.url_decode(F.replace("_name", F.lit("+"), F.lit("%2B")))   # '+' is not escaped there
    return lines.join(pieces, ["_name", "_start"]).select(
        name.alias(FILE), VERSION,
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias(LINE_NO), text.alias(VALUE))


def scan_folder(spark: SparkSession, folder: str, charset: str = DEFAULT_CHARSET,
                piece_size: int | None = None) -> DataFrame:
    """Ledger lines of a folder of text files, read time stamped at the scan."""
    return (read_in_pieces(spark, folder, charset, piece_size)
            .withColumn(ROW_TIME, F.current_timestamp())
            .select(FILE, VERSION, LINE_NO, ROW_TIME, VALUE))


def rescan_modified(listing: DataFrame, manifest: DataFrame,
                    folders: tuple[str, ...] | None = None) -> DataFrame:
    """Listed files that are new or rewritten since the version in the manifest.

    ``change`` is 'new' when the manifest has no row for the path and
    'modified' when it holds another version.  Manifest paths no longer listed
    give no row.
    """
    listed = listing.select("path", "modification_time", "length")
    keep = ~is_hidden(base_name(F.col("path")))
    if folders:
        inside = F.lit(False)
        for folder in folders:
            inside = inside | in_folder(F.col("path"), folder)
        keep = keep & inside
    listed = listed.where(keep)
    seen = manifest.select("path", "modification_time")
    changed = listed.join(seen, ["path", "modification_time"], "left_anti")
    known = manifest.select("path").distinct().withColumn("_known", F.lit(True))
    return (changed.join(known, "path", "left")
            .select("path", "modification_time", "length",
                    F.when(F.col("_known"), F.lit("modified")).otherwise(F.lit("new"))
                    .alias("change")))

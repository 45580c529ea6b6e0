"""Operators on raw ledger lines: visibility, copies, blanks and versions.

A ledger line arrives as a row ``(file_name, modified_time, line_no, row_time,
value)``.  The modification time is the file version; a rewritten file shows
up again under a newer version.  Rows equal in ``(file_name, modified_time,
line_no)`` are copies of one line delivered twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE = "file_name"
VERSION = "modified_time"
LINE_NO = "line_no"
ROW_TIME = "row_time"
VALUE = "value"
LINE_KEY = [FILE, VERSION, LINE_NO]
LINE_COLUMNS = [FILE, VERSION, LINE_NO, ROW_TIME, VALUE]

# Broadcast a small side only below these bounds, checked on the data itself.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def spread_lines(lines: DataFrame) -> DataFrame:
    """Give a small batch input at least one partition per core.

    A large input already arrives in many splits and is left alone, so lines
    are parsed where they are read and only compact facts are shuffled.  An
    input with fewer splits than the cluster has cores (one small file, say)
    is hash-partitioned on the line key instead: parsing then runs on every
    core, and the later de-duplication, whose grouping includes the line key,
    needs no further shuffle.
    """
    if lines.isStreaming:
        return lines
    target = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= target:
        return lines
    return lines.repartition(target, *LINE_KEY)


def is_hidden(name: Column) -> Column:
    """Temporary files: names starting with '.' or '_' are never read."""
    return name.startswith(".") | name.startswith("_")


def visible_lines(lines: DataFrame) -> DataFrame:
    """Rows of files a directory job reads (the filter reaches the Parquet scan)."""
    return lines.where(~is_hidden(F.col(FILE)))


def is_blank(value: Column) -> Column:
    """A blank line has length zero; a line of spaces is not blank."""
    return value == ""


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Remove zero-length lines before parsing, keeping every other row as it came."""
    return lines.where(~is_blank(F.col(VALUE)))


def distinct_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per line: copies of a line are identical, so a plain distinct
    over the kept columns (which include the line key) removes them.  Grouping
    on every column keeps the aggregation hash-based with a map-side combine."""
    cols = columns or LINE_COLUMNS
    return lines.select(*cols).distinct()


def current_versions(lines: DataFrame) -> DataFrame:
    """Per file, the newest version that holds a non-blank line.

    A newer version made only of blank lines (an emptied file) does not replace
    it.  The partial aggregate runs map-side, so only one row per file and
    partition crosses the shuffle.  Facts of lines, which have no text, count as
    non-blank.
    """
    visible = visible_lines(lines)
    readable = drop_blank_lines(visible) if VALUE in lines.columns else visible
    return readable.groupBy(FILE).agg(F.max(VERSION).alias(VERSION))


def measured(table: DataFrame, key_bytes: Column, max_rows: int = BROADCAST_MAX_ROWS,
             max_bytes: int = BROADCAST_MAX_BYTES) -> tuple[int, bool]:
    """The number of rows of a table, and whether its size allows a broadcast.

    ``key_bytes`` gives an upper bound of the bytes of a row's key.
    """
    stats = table.agg(F.count(F.lit(1)).alias("n"),
                      F.coalesce(F.sum(key_bytes), F.lit(0)).alias("b")).first()
    return stats["n"], stats["n"] <= max_rows and stats["b"] + 32 * stats["n"] <= max_bytes


def checked_broadcast(small: DataFrame, key_bytes: Column,
                      max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``small`` for broadcast only when its measured size allows it.

    The table is cached and measured once.  Beyond the bounds it is returned
    unmarked, so the join falls back to a shuffle join, where adaptive
    execution splits skewed partitions.
    """
    small = small.cache()
    return F.broadcast(small) if measured(small, key_bytes, max_rows, max_bytes)[1] else small


def latest_version(lines: DataFrame, with_copies: bool = False) -> DataFrame:
    """Only the lines of each file's current version, blank lines included.

    Lines of older versions are dropped even when they arrived later.  One row
    per line unless ``with_copies`` keeps repeated deliveries.
    """
    visible = visible_lines(lines)
    versions = checked_broadcast(current_versions(lines), F.length(FILE))
    current = visible.join(versions, [FILE, VERSION], "left_semi")
    return current if with_copies else distinct_lines(current)


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Lines delivered more than once, with the number of copies."""
    # Copies are identical rows, so the value can be a grouping key; that
    # keeps the aggregation hash-based instead of sorting for a string maximum.
    # Few lines have copies, so adding up before the shuffle would only fill the
    # memory of the tasks with nearly all lines that they read.
    return (lines.repartition(*LINE_KEY).groupBy(*LINE_KEY, VALUE)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(*LINE_KEY, VALUE, "copies"))

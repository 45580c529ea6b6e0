"""Write one text file per group under an exact file name.

Spark's file writers choose their own part-file names, while ledger and report
files need exact names (spaces, brackets, '+', '%', 'ç' included).  The rows
are sorted by file name and line, and each task streams its files out in Arrow
batches, so no file is ever collected in memory or on the driver.  On a mounted
file system several tasks share a large file: each writes its lines at the
place that the lengths of all lines before them give.  Object stores cannot
write inside a file, so there one task writes each file whole.  Every file is
first written under a hidden temporary name in the target folder and then
renamed over the old one, so a reader sees either the old or the new file,
never a partial one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from razao.session import work_dir

STATS_SCHEMA = "file_name string, lines bigint, bytes bigint"


class _LocalFolder:
    """Atomic file replacement on a mounted (POSIX) file system."""

    shares_files = True

    def __init__(self, root: str):
        self.root = root
        os.makedirs(root, exist_ok=True)

    def open_temp(self, run_id: str):
        tmp = os.path.join(self.root, f".{run_id}.{uuid.uuid4().hex}.tmp")
        return tmp, open(tmp, "wb")

    def open_shared(self, tmp_name: str, offset: int):
        """Open a temporary file that other tasks write too, at this task's place."""
        tmp = os.path.join(self.root, tmp_name)
        handle = os.fdopen(os.open(tmp, os.O_CREAT | os.O_WRONLY, 0o666), "wb")
        handle.seek(offset)
        return tmp, handle

    def commit(self, tmp: str, name: str) -> None:
        os.replace(tmp, os.path.join(self.root, name))

    def leftovers(self, run_id: str) -> list[str]:
        prefix = f".{run_id}."
        return [os.path.join(self.root, n) for n in os.listdir(self.root)
                if n.startswith(prefix) and n.endswith(".tmp")]

    def remove(self, path: str) -> None:
        os.remove(path)


class _ArrowFolder:
    """Replacement through pyarrow's file systems (HDFS, object stores)."""

    shares_files = False

    def __init__(self, uri: str):
        from pyarrow import fs
        self.fs, self.root = fs.FileSystem.from_uri(uri)
        self.fs.create_dir(self.root, recursive=True)

    def open_temp(self, run_id: str):
        tmp = f"{self.root}/.{run_id}.{uuid.uuid4().hex}.tmp"
        return tmp, self.fs.open_output_stream(tmp)

    def commit(self, tmp: str, name: str) -> None:
        self.fs.move(tmp, f"{self.root}/{name}")

    def leftovers(self, run_id: str) -> list[str]:
        from pyarrow import fs
        prefix = f".{run_id}."
        infos = self.fs.get_file_info(fs.FileSelector(self.root))
        return [i.path for i in infos
                if i.base_name.startswith(prefix) and i.base_name.endswith(".tmp")]

    def remove(self, path: str) -> None:
        self.fs.delete_file(path)


def _folder(uri: str):
    if uri.startswith("file:"):
        return _LocalFolder(uri[len("file://"):] if uri.startswith("file://") else uri[5:])
    if "://" not in uri:
        return _LocalFolder(uri)
    return _ArrowFolder(uri)


def check_file_name(name: str) -> str:
    if not name or "/" in name or name in (".", ".."):
        raise ValueError(f"not a plain file name: {name!r}")
    return name


class _Slice(NamedTuple):
    """The part of a file that one of several tasks writes."""

    tmp_name: str
    offset: int
    size: int


def _writer(out_dir: str, terminator: str, encoding: str, run_id: str,
            slices: dict[tuple[str, int], _Slice]):
    term = terminator.encode(encoding)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        folder = _folder(out_dir)
        stats: list[tuple[str, int, int]] = []
        current, tmp, handle, lines, size, part = None, None, None, 0, 0, None

        def close():
            if handle is None:
                return
            handle.close()
            if part is None:
                folder.commit(tmp, current)
            elif size != part.size:
                raise IOError(f"wrote {size} bytes of {current!r} where {part.size} were due")
            stats.append((current, lines, size))

        for batch in batches:
            for name, text, task in zip(batch["file_name"], batch["text"], batch["task"]):
                if name != current:
                    close()
                    current = check_file_name(name)
                    part = slices.get((name, task))
                    tmp, handle = (folder.open_shared(part.tmp_name, part.offset) if part
                                   else folder.open_temp(run_id))
                    lines, size = 0, 0
                data = (text or "").encode(encoding) + term
                handle.write(data)
                lines += 1
                size += len(data)
        close()
        yield pd.DataFrame(stats, columns=["file_name", "lines", "bytes"])

    return write


def _shared_slices(ordered: DataFrame, terminator: str, encoding: str,
                   run_id: str) -> dict[tuple[str, int], _Slice]:
    """The slices of all files that reach over several tasks, by file name and task.

    Only the first and the last file of a task can do so, hence there are at
    most twice as many slices as tasks.
    """
    text = F.coalesce("text", F.lit(""))
    if encoding.lower() not in ("utf-8", "utf8"):
        text = F.encode(text, encoding)
    by_file = Window.partitionBy("file_name")
    before = by_file.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    found = (ordered.groupBy("file_name", "task")
             .agg(F.sum(F.octet_length(text) + len(terminator.encode(encoding))).alias("size"))
             .select("file_name", "task", "size", F.count("*").over(by_file).alias("tasks"),
                     F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
             .where("tasks > 1").collect())
    temporary = {name: f".{run_id}.{uuid.uuid4().hex}.tmp" for name in {row["file_name"] for row in found}}
    return {(row["file_name"], row["task"]): _Slice(temporary[row["file_name"]], row["offset"], row["size"])
            for row in found}


def write_text_files(rows: DataFrame, out_dir: str, name_col: str, text_col: str,
                     order_col: str | None = None, terminator: str = "\n",
                     encoding: str = "utf-8", partitions: int | None = None) -> DataFrame:
    """Write ``text_col`` of the rows to ``out_dir/<name_col>``, one file per name.

    Rows of one file are written in ``order_col`` order, each followed by
    ``terminator``; with that order given, several tasks write a large file.
    The files are written before the function returns; the result is a
    DataFrame of (file_name, lines, bytes).  Temporary files carry this run's
    id, so the ones left by task attempts that died (a lost executor) are found
    and removed afterwards, and nothing else is touched.
    """
    run_id = uuid.uuid4().hex
    folder = _folder(out_dir)
    work_dir(rows.sparkSession)
    keyed = rows.select(F.col(name_col).alias("file_name"), F.col(text_col).alias("text"),
                        *([F.col(order_col).alias("ord")] if order_col else []))
    n = partitions or rows.sparkSession.sparkContext.defaultParallelism
    slices = {}
    if order_col and folder.shares_files:
        # The checkpoint fixes which task has which lines.
        ordered = (keyed.repartitionByRange(n, "file_name", "ord").sortWithinPartitions("file_name", "ord")
                   .select("file_name", "text", F.spark_partition_id().alias("task")).checkpoint())
        slices = _shared_slices(ordered, terminator, encoding, run_id)
    else:
        ordered = (keyed.repartition(n, "file_name")
                   .sortWithinPartitions("file_name", *(["ord"] if order_col else []))
                   .select("file_name", "text", F.lit(0).alias("task")))
    # A checkpoint, unlike a cache, never writes the files again when an executor is lost.
    stats = ordered.mapInPandas(_writer(out_dir, terminator, encoding, run_id, slices), STATS_SCHEMA).checkpoint()
    for name, tmp_name in {(name, part.tmp_name) for (name, _), part in slices.items()}:
        folder.commit(os.path.join(folder.root, tmp_name), name)
    for path in folder.leftovers(run_id):
        folder.remove(path)
    return stats.groupBy("file_name").agg(F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes"))


def folder_uri(path: str) -> str:
    """A folder path as given, made absolute when it is local."""
    if "://" in path or path.startswith("file:"):
        return path
    return os.path.abspath(path)


def finished_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a path pattern to which a Spark write has finished, sorted."""
    found = spark._jvm.org.apache.hadoop.fs.Path(f"{folder_uri(pattern)}/_SUCCESS")
    files = found.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(found)
    return sorted(mark.getPath().getParent().toString() for mark in files or [])

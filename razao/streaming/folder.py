"""Watch a ledger folder and keep its reports current, rewrites included.

Spark's file stream source reads each file name once, while a ledger file can
be rewritten.  This job instead lists the folder on every tick of a ``rate``
stream, diffs the listing against a manifest of the versions already
reported, reads the new or rewritten files in full and reports them.  Each
tick holds whole files, so a report is the batch report of its file: no
per-file streaming state is needed.  Reports are written before the manifest,
so a crash in between only makes the next tick report the same files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from razao.functions import parsing as P
from razao.plans.batch import report_lines
from razao.sinks.files import folder_uri
from razao.sources import files as sources
from razao.sources.pieces import read_listed

MANIFEST_SCHEMA = ("path string, modification_time timestamp, length bigint, "
                   "reported_at timestamp")


def list_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Path, modification time and size of the readable files directly in
    ``folder``; file contents are not read."""
    # The session caches file listings; a watcher must see rewrites.
    spark.catalog.refreshByPath(folder_uri(folder))
    listing = sources.list_folder(spark, folder)
    return listing.select("path", "modification_time", "length")


def _arrow_fs(uri: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(uri)


def _generations(manifest_dir: str) -> list[int]:
    from pyarrow import fs
    filesystem, root = _arrow_fs(folder_uri(manifest_dir))
    infos = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
    gens = []
    for info in infos:
        name = info.base_name
        if info.type == fs.FileType.Directory and name.startswith("gen=") and name[4:].isdigit():
            if filesystem.get_file_info(f"{info.path}/_SUCCESS").type == fs.FileType.File:
                gens.append(int(name[4:]))
    return sorted(gens)


def read_manifest(spark: SparkSession, manifest_dir: str) -> tuple[DataFrame, int]:
    """The newest complete manifest generation and its number (-1 if none)."""
    gens = _generations(manifest_dir)
    if not gens:
        return spark.createDataFrame([], MANIFEST_SCHEMA), -1
    return spark.read.parquet(f"{manifest_dir.rstrip('/')}/gen={gens[-1]}"), gens[-1]


def report_changes(spark: SparkSession, folder: str, out_dir: str, manifest_dir: str,
                   charset: str = "UTF-8", delimiter: str = P.DEFAULT_DELIMITER) -> int:
    """One pass over the folder; returns the number of files reported."""
    listing = list_metadata(spark, folder).cache()
    manifest, gen = read_manifest(spark, manifest_dir)
    selected = sources.rescan_modified(listing, manifest).cache()
    changed = selected.count()
    if not changed:
        listing.unpersist()
        selected.unpersist()
        return 0
    lines = read_listed(selected, charset).withColumn("row_time", F.col("modified_time"))
    root = out_dir.rstrip("/")
    report_lines(lines, f"{root}/reports", f"{root}/quarantine/gen={gen + 1}", delimiter)
    now = F.current_timestamp()
    fresh = selected.select("path", "modification_time", "length", now.alias("reported_at"))
    kept = manifest.join(fresh.select("path"), "path", "left_anti")
    (kept.unionByName(fresh).write.mode("overwrite")
     .parquet(folder_uri(f"{manifest_dir.rstrip('/')}/gen={gen + 1}")))
    listing.unpersist()
    selected.unpersist()
    return changed


def watch_and_report(spark: SparkSession, folder: str, out_dir: str, state_dir: str,
                     charset: str = "UTF-8", delimiter: str = P.DEFAULT_DELIMITER,
                     poll_interval: str = "3 seconds") -> StreamingQuery:
    """Poll ``folder`` without end, reporting new and rewritten files.

    The tick stream's progress and the manifest both live in ``state_dir``,
    so a restart carries on where the last complete tick ended.
    """
    if folder_uri(folder).rstrip("/") == folder_uri(out_dir).rstrip("/"):
        raise ValueError("the input and output folders must differ")
    root = state_dir.rstrip("/")

    def tick(_batch: DataFrame, _batch_id: int) -> None:
        report_changes(spark, folder, out_dir, f"{root}/manifest", charset, delimiter)

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (ticks.writeStream.foreachBatch(tick)
            .option("checkpointLocation", folder_uri(f"{root}/ticks"))
            .trigger(processingTime=poll_interval)
            .start())

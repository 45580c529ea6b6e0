"""Whole batch jobs: read ledgers, quarantine bad lines, report and write files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.functions import parsing as P
from razao.operators import export, reports
from razao.operators.lines import (FILE, LINE_NO, ROW_TIME, VALUE, VERSION, latest_version,
                                   visible_lines)
from razao.operators.records import rejected_lines
from razao.sinks.files import folder_uri, write_text_files
from razao.sources import files as sources

# Charsets of the two landing folders of a ledger drop.
FOLDER_CHARSETS = {"in_utf8": "UTF-8", "in_latin1": "ISO-8859-1"}


class MalformedLedgerError(ValueError):
    """Raised in strict mode when a current version holds a malformed line."""


def _same_folder(a: str, b: str) -> bool:
    return folder_uri(a).rstrip("/") == folder_uri(b).rstrip("/")


def write_reports(reports_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each report's text to ``output_dir/<file_name>`` (UTF-8, no final
    line end), replacing earlier files whole; the files are written before it
    returns.  Returns (file_name, bytes)."""
    rendered = reports.render_reports(reports_df)
    stats = write_text_files(rendered, folder_uri(output_dir), FILE, "report_text",
                             terminator="")
    return stats.select(FILE, "bytes")


def current_rejects(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Rejected lines of current versions, as a quarantine table."""
    return rejected_lines(latest_version(lines, with_copies=True), delimiter)


def check_strict(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> None:
    """Fail when any current version holds a malformed line (one row is fetched)."""
    bad = current_rejects(lines, delimiter).select(FILE, LINE_NO, "reason").first()
    if bad is not None:
        raise MalformedLedgerError(
            f"malformed line {bad[LINE_NO]} in file {bad[FILE]!r}: {bad['reason']}")


def report_lines(lines: DataFrame, output_dir: str, quarantine_dir: str | None = None,
                 delimiter: str = P.DEFAULT_DELIMITER, strict: bool = False,
                 input_dir: str | None = None) -> DataFrame:
    """Report every file of ``lines`` and write the report files.

    Rejected lines of current versions go to ``quarantine_dir`` as Parquet.
    In strict mode the job fails before writing anything if such a line
    exists.  The reports table (one row per file) is cached, so the files and
    the returned rows come from one computation.
    """
    if input_dir is not None and _same_folder(input_dir, output_dir):
        raise ValueError("the input and output folders must differ")
    if strict:
        check_strict(lines, delimiter)
    result = reports.file_report(lines, delimiter).cache()
    if quarantine_dir is not None:
        (current_rejects(lines, delimiter)
         .write.mode("overwrite").parquet(folder_uri(quarantine_dir)))
    write_reports(result, output_dir)
    return result


def ledger_report_batch(spark: SparkSession, input_dir: str, output_dir: str,
                        quarantine_dir: str | None = None, charset: str = "UTF-8",
                        delimiter: str = P.DEFAULT_DELIMITER, strict: bool = False) -> DataFrame:
    """Read a ledger folder, quarantine bad lines and write one report per file."""
    if _same_folder(input_dir, output_dir):
        raise ValueError("the input and output folders must differ")
    lines = sources.scan_folder(spark, input_dir, charset)
    return report_lines(lines, output_dir, quarantine_dir, delimiter, strict)


def strict_report(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """File reports, or an error naming a malformed line of a current version."""
    check_strict(lines, delimiter)
    return reports.file_report(lines, delimiter)


def _path_lines(files: DataFrame, charset_of: dict[str, str]) -> DataFrame:
    """Lines keyed by full path, each file decoded with its folder's charset."""
    parts = []
    for folder, charset in charset_of.items():
        sel = files.where(sources.in_folder(F.col("path"), folder))
        text = sources.decoded_text(F.col("content"), charset)
        parts.append(sel.select(
            F.col("path").alias(FILE), F.col("modification_time").alias(VERSION),
            F.posexplode(sources.split_lines(text)).alias("pos", VALUE)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(FILE, VERSION, (F.col("pos") + 1).cast("bigint").alias(LINE_NO),
                      F.col(VERSION).alias(ROW_TIME), VALUE)


def _write_by_folder(by_path: DataFrame, folders: Iterable[str], output_dir: str) -> None:
    """Write the reports of each folder to a folder of its own below ``output_dir``."""
    for folder in folders:
        part = by_path.where(sources.in_folder(F.col("path"), folder))
        write_reports(part, f"{output_dir.rstrip('/')}/{folder}")


def directory_report(listing: DataFrame, charset_of: dict[str, str], output_dir: str,
                     quarantine_dir: str | None = None,
                     delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Reports straight from the raw files of the listed folders.

    Every file is a single version.  Files of the same name in two folders are
    different files: each has its row, and its report file is written to
    ``output_dir/<folder>/<file name>``.
    """
    lines = _path_lines(sources.readable_files(listing), charset_of)
    result = reports.file_report(lines, delimiter).select(
        F.col(FILE).alias("path"), sources.base_name(F.col(FILE)).alias(FILE), *reports.REPORT_COLUMNS[1:]).cache()
    if quarantine_dir is not None:
        rejects = rejected_lines(lines, delimiter).withColumnRenamed(FILE, "path")
        rejects.write.mode("overwrite").parquet(folder_uri(quarantine_dir))
    _write_by_folder(result, charset_of, output_dir)
    return result


def incremental_directory_report(listing: DataFrame, manifest: DataFrame, output_dir: str,
                                 manifest_out: str,
                                 charset_of: dict[str, str] | None = None,
                                 delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Report only files new or changed since the manifest, then record them.

    Reports are written first (under ``output_dir/<folder>/<file name>``) and
    the updated manifest last, to ``manifest_out``: selected files replace
    older entries of their path, other entries stay.  A crash between the two
    steps only makes the next run report the same files again.
    """
    charset_of = charset_of or FOLDER_CHARSETS
    selected = sources.rescan_modified(listing, manifest, tuple(charset_of))
    chosen = (listing.join(selected.select("path", "modification_time"),
                           ["path", "modification_time"], "left_semi"))
    lines = _path_lines(chosen, charset_of)
    by_path = reports.file_report(lines, delimiter).withColumnRenamed(FILE, "path")
    result = (by_path.join(chosen.select("path", "modification_time"), "path")
              .select("path", "modification_time", "customer_count", "seller_count",
                      "top_sale_id", "worst_seller",
                      sources.base_name(F.col("path")).alias(FILE))
              .cache())
    _write_by_folder(result, charset_of, output_dir)
    now = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    fresh = chosen.select("path", "modification_time", "length", now.alias("reported_at"))
    kept = manifest.join(fresh.select("path"), "path", "left_anti")
    (kept.select("path", "modification_time", "length", "reported_at")
     .unionByName(fresh)
     .write.mode("overwrite").parquet(folder_uri(manifest_out)))
    return result


def report_table_upsert(lines: DataFrame, cutoff: dt.datetime, table_dir: str,
                        delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Build a reports table from lines read before ``cutoff``, then merge the rest.

    The table keeps, next to each report, its figures per (file, version,
    entity), which merge exactly: counts and sums add, maxima and minima
    combine.  The merge recomputes only files that received lines, and a file's
    report always belongs to its newest non-blank version, so lines of an
    older version never overwrite a newer report.
    """
    spark = lines.sparkSession
    root = table_dir.rstrip("/")
    early = lines.where(F.col(ROW_TIME) < F.lit(cutoff))
    late = lines.where(F.col(ROW_TIME) >= F.lit(cutoff))

    state1 = reports.entity_figures(reports.line_facts(early, delimiter))
    state1.write.mode("overwrite").parquet(f"{root}/entities_1")
    state1 = spark.read.parquet(f"{root}/entities_1")
    table1 = _reports_from_entities(state1)
    table1.write.mode("overwrite").parquet(f"{root}/reports_1")
    table1 = spark.read.parquet(f"{root}/reports_1")

    delta = reports.entity_figures(reports.line_facts(late, delimiter))
    touched = visible_lines(late).where(F.col(VALUE) != "").select(FILE).distinct()
    merged = _merge_entities(state1.join(touched, FILE, "left_semi"), delta)
    merged.write.mode("overwrite").parquet(f"{root}/entities_2")
    fresh = _reports_from_entities(spark.read.parquet(f"{root}/entities_2"))
    table2 = (table1.join(fresh.select(FILE), FILE, "left_anti")
              .unionByName(fresh))
    table2.write.mode("overwrite").parquet(f"{root}/reports_2")
    return spark.read.parquet(f"{root}/reports_2")


def _merge_entities(a: DataFrame, b: DataFrame) -> DataFrame:
    keys = [FILE, VERSION, "kind", "entity"]
    return (a.unionByName(b).groupBy(*keys)
            .agg(F.sum("declarations").alias("declarations"),
                 F.sum("sale_count").alias("sale_count"),
                 F.sum("revenue").cast(P.TOTAL).alias("revenue"),
                 F.max("best_sale").alias("best_sale")))


def _reports_from_entities(entities: DataFrame) -> DataFrame:
    figures = reports.mark_current(reports.version_figures(entities))
    return (figures.where("is_current")
            .select(*reports.REPORT_COLUMNS, VERSION))


def export_lines(seller_roll: DataFrame, customer_roll: DataFrame, sale_orders: DataFrame,
                 version: dt.datetime, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Exported ledger lines as one version per branch file, ready to report.

    Line identity only has to be unique within a file for reporting, so the
    register row id stands in for the position and no numbering pass is needed.
    """
    rows = (export.seller_lines(seller_roll, delimiter)
            .unionByName(export.customer_lines(customer_roll, delimiter))
            .unionByName(export.sale_lines(sale_orders, delimiter)))
    ts = F.lit(version).cast("timestamp")
    return rows.select(
        F.concat(F.col("branch_code"), F.lit(".dat")).alias(FILE),
        ts.alias(VERSION),
        (F.shiftleft(F.col("section").cast("bigint"), 56) + F.col("row_id")).alias(LINE_NO),
        ts.alias(ROW_TIME), F.col("value").alias(VALUE))


def branch_reports(seller_roll: DataFrame, customer_roll: DataFrame, sale_orders: DataFrame,
                   delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Reports per branch, computed from the registers through their ledger lines."""
    version = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    lines = export_lines(seller_roll, customer_roll, sale_orders, version, delimiter)
    return reports.file_report(lines, delimiter)


def write_ledger_files(exported: DataFrame, output_dir: str) -> DataFrame:
    """Write exported ledger lines as one UTF-8 file per branch, each line
    followed by LF.  Returns (file_name, lines, bytes)."""
    return write_text_files(exported, folder_uri(output_dir), FILE, VALUE, order_col=LINE_NO)

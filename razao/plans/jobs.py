"""Ready-made jobs over a folder of ledger tables.

Each function takes a session and the folder holding the Parquet tables
(``ledger_lines``, ``ledger_blobs``, ``ledger_manifest``, ``seller_roll``,
``customer_roll``, ``sale_orders``) and returns the job's result DataFrame.
Jobs that write files put them in a fresh folder below the session's work
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from razao.operators import (analytics, audit, export, lines as L, progress, quality, records,
                             registers, reports)
from razao.plans import archive, batch
from razao.session import scratch_path
from razao.sources import files as sources

# Landing folders of the binary listing and their charsets.
UTF8_FOLDER = "in_utf8"
LATIN1_FOLDER = "in_latin1"
# The two loads of the report-table merge are split at this read time.
UPSERT_CUTOFF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.spread_lines(read_table(spark, tables_dir, "ledger_lines"))


def _registers(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "seller_roll"),
            read_table(spark, tables_dir, "customer_roll"),
            read_table(spark, tables_dir, "sale_orders"))


# --- line-level operators -------------------------------------------------

def drop_blank_lines(spark, tables_dir):
    return L.drop_blank_lines(ledger_lines(spark, tables_dir))


def duplicate_deliveries(spark, tables_dir):
    return L.duplicate_deliveries(ledger_lines(spark, tables_dir))


def latest_version(spark, tables_dir):
    return L.latest_version(ledger_lines(spark, tables_dir))


def split_fields(spark, tables_dir):
    return records.split_fields(ledger_lines(spark, tables_dir))


def classify_records(spark, tables_dir):
    return records.classify_records(ledger_lines(spark, tables_dir))


def rejected_lines(spark, tables_dir):
    """Write the malformed lines to a quarantine table and return it."""
    quarantine = scratch_path(spark, "quarantine")
    records.rejected_lines(ledger_lines(spark, tables_dir)).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def sellers(spark, tables_dir):
    return records.sellers(ledger_lines(spark, tables_dir))


def customers(spark, tables_dir):
    return records.customers(ledger_lines(spark, tables_dir))


def sales(spark, tables_dir):
    return records.sales(ledger_lines(spark, tables_dir))


def sale_items(spark, tables_dir):
    return records.sale_items(ledger_lines(spark, tables_dir))


def sale_totals(spark, tables_dir):
    return records.sale_totals(ledger_lines(spark, tables_dir))


# --- reports --------------------------------------------------------------

def file_report(spark, tables_dir):
    return reports.file_report(ledger_lines(spark, tables_dir))


def version_reports(spark, tables_dir):
    return reports.version_reports(ledger_lines(spark, tables_dir))


def customer_count(spark, tables_dir):
    return reports.customer_count(ledger_lines(spark, tables_dir))


def seller_count(spark, tables_dir):
    return reports.seller_count(ledger_lines(spark, tables_dir))


def seller_revenue(spark, tables_dir):
    return reports.seller_revenue(ledger_lines(spark, tables_dir))


def seller_roster(spark, tables_dir):
    return reports.seller_roster(ledger_lines(spark, tables_dir))


def top_sale(spark, tables_dir):
    return reports.top_sale(ledger_lines(spark, tables_dir))


def worst_seller(spark, tables_dir):
    return reports.worst_seller(ledger_lines(spark, tables_dir))


def undeclared_sellers(spark, tables_dir):
    return reports.undeclared_sellers(ledger_lines(spark, tables_dir))


def idle_sellers(spark, tables_dir):
    return reports.idle_sellers(ledger_lines(spark, tables_dir))


def render_reports(spark, tables_dir):
    return reports.render_reports(reports.file_report(ledger_lines(spark, tables_dir)))


def running_report(spark, tables_dir):
    return progress.running_report(ledger_lines(spark, tables_dir))


def windowed_reports(spark, tables_dir):
    return progress.windowed_reports(ledger_lines(spark, tables_dir))


def progress_reports(spark, tables_dir):
    return progress.progress_reports(ledger_lines(spark, tables_dir))


def late_lines(spark, tables_dir):
    return progress.late_lines(ledger_lines(spark, tables_dir))


# --- audits and analytics -------------------------------------------------

def validate_ledger_files(spark, tables_dir):
    return audit.validate_ledger_files(ledger_lines(spark, tables_dir))


def version_changes(spark, tables_dir):
    return audit.version_changes(ledger_lines(spark, tables_dir))


def reject_reason_summary(spark, tables_dir):
    return audit.reject_reason_summary(ledger_lines(spark, tables_dir))


def file_version_history(spark, tables_dir):
    return audit.file_version_history(ledger_lines(spark, tables_dir))


def repeated_sale_ids(spark, tables_dir):
    return audit.repeated_sale_ids(ledger_lines(spark, tables_dir))


def repeated_customers(spark, tables_dir):
    return audit.repeated_customers(ledger_lines(spark, tables_dir))


def customers_by_area(spark, tables_dir):
    return audit.customers_by_area(ledger_lines(spark, tables_dir))


def seller_name_variants(spark, tables_dir):
    return audit.seller_name_variants(ledger_lines(spark, tables_dir))


def ingest_volume_by_hour(spark, tables_dir):
    return audit.ingest_volume_by_hour(ledger_lines(spark, tables_dir))


def item_revenue(spark, tables_dir):
    return analytics.item_revenue(ledger_lines(spark, tables_dir))


def seller_revenue_all_files(spark, tables_dir):
    return analytics.seller_revenue_all_files(ledger_lines(spark, tables_dir))


def seller_rank_by_revenue(spark, tables_dir):
    return analytics.seller_rank_by_revenue(ledger_lines(spark, tables_dir))


def sold_together(spark, tables_dir):
    return analytics.sold_together(ledger_lines(spark, tables_dir))


def revenue_reconciliation(spark, tables_dir):
    return analytics.revenue_reconciliation(ledger_lines(spark, tables_dir))


def top_sales_global(spark, tables_dir):
    return analytics.top_sales_global(ledger_lines(spark, tables_dir), k=100)


def approx_distinct_customers(spark, tables_dir):
    return analytics.approx_distinct_customers(ledger_lines(spark, tables_dir))


def sale_total_quantiles(spark, tables_dir):
    return analytics.sale_total_quantiles(ledger_lines(spark, tables_dir))


def tax_id_audit(spark, tables_dir):
    return quality.tax_id_audit(ledger_lines(spark, tables_dir))


def tax_id_invalid_counts(spark, tables_dir):
    return quality.tax_id_invalid_counts(ledger_lines(spark, tables_dir))


def roll_tax_id_audit(spark, tables_dir):
    seller_roll, customer_roll, _ = _registers(spark, tables_dir)
    return quality.roll_tax_id_audit(seller_roll, customer_roll)


# --- registers and export -------------------------------------------------

def export_ledgers(spark, tables_dir):
    return export.export_ledgers(*_registers(spark, tables_dir))


def export_losses(spark, tables_dir):
    return export.export_losses(*_registers(spark, tables_dir))


def register_history(spark, tables_dir):
    seller_roll, customer_roll, _ = _registers(spark, tables_dir)
    return registers.register_history(seller_roll, customer_roll)


def order_totals(spark, tables_dir):
    return export.order_totals(read_table(spark, tables_dir, "sale_orders"))


def branch_reports(spark, tables_dir):
    return batch.branch_reports(*_registers(spark, tables_dir))


def write_ledger_files(spark, tables_dir):
    exported = export.export_ledgers(*_registers(spark, tables_dir))
    return batch.write_ledger_files(exported, scratch_path(spark, "ledgers"))


# --- sources, sinks and whole jobs ----------------------------------------

def scan_ledgers(spark, tables_dir):
    return sources.scan_listing(read_table(spark, tables_dir, "ledger_blobs"),
                                UTF8_FOLDER, "UTF-8")


def scan_charset(spark, tables_dir):
    return sources.scan_listing(read_table(spark, tables_dir, "ledger_blobs"),
                                LATIN1_FOLDER, "ISO-8859-1")


def rescan_modified(spark, tables_dir):
    return sources.rescan_modified(read_table(spark, tables_dir, "ledger_blobs"),
                                   read_table(spark, tables_dir, "ledger_manifest"),
                                   (UTF8_FOLDER, LATIN1_FOLDER))


def write_reports(spark, tables_dir):
    report = reports.file_report(ledger_lines(spark, tables_dir))
    return batch.write_reports(report, scratch_path(spark, "reports"))


def ledger_report_batch(spark, tables_dir):
    out = scratch_path(spark, "batch")
    return batch.report_lines(ledger_lines(spark, tables_dir), f"{out}/reports",
                              f"{out}/quarantine",
                              input_dir=f"{tables_dir.rstrip('/')}/ledger_lines.parquet")


def archive_ledgers(spark, tables_dir):
    return archive.archive_ledgers(ledger_lines(spark, tables_dir), scratch_path(spark, "archive"))


def strict_report(spark, tables_dir):
    return batch.strict_report(ledger_lines(spark, tables_dir))


def directory_report(spark, tables_dir):
    out = scratch_path(spark, "directory")
    listing = read_table(spark, tables_dir, "ledger_blobs")
    return batch.directory_report(listing, batch.FOLDER_CHARSETS, f"{out}/reports",
                                  f"{out}/quarantine")


def incremental_directory_report(spark, tables_dir):
    out = scratch_path(spark, "incremental")
    return batch.incremental_directory_report(
        read_table(spark, tables_dir, "ledger_blobs"),
        read_table(spark, tables_dir, "ledger_manifest"),
        f"{out}/reports", f"{out}/manifest")


def report_table_upsert(spark, tables_dir):
    return batch.report_table_upsert(ledger_lines(spark, tables_dir), UPSERT_CUTOFF,
                                     scratch_path(spark, "report_table"))

"""Data-quality views of ledger files: validation, versions, repeats and variants."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from razao.functions import parsing as P
from razao.operators.lines import (FILE, LINE_NO, ROW_TIME, VALUE, VERSION, checked_broadcast,
                                   latest_version, visible_lines)
from razao.operators.records import classify_records, rejected_lines
from razao.operators.reports import version_reports


def validate_ledger_files(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Per file version: delivered rows, distinct lines, blanks, accepted lines
    of each type, rejected lines and whether it is the current version."""
    per_line = (visible_lines(lines)
                .groupBy(FILE, VERSION, LINE_NO, VALUE)
                .agg(F.count(F.lit(1)).alias("copies")))
    parsed = P.parse_frame(per_line, VALUE, delimiter)
    blank = F.col(VALUE) == ""
    typed = parsed.select(
        FILE, VERSION, "copies", blank.alias("blank"),
        F.when(~blank, F.coalesce(F.col("record_type"), F.lit("rejected"))).alias("outcome"))
    counts = typed.groupBy(FILE, VERSION).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("blank"), 1)).alias("blank_lines"),
        F.count(F.when(F.col("outcome") == P.SELLER_CODE, 1)).alias("sellers"),
        F.count(F.when(F.col("outcome") == P.CUSTOMER_CODE, 1)).alias("customers"),
        F.count(F.when(F.col("outcome") == P.SALE_CODE, 1)).alias("sales"),
        F.count(F.when(F.col("outcome") == "rejected", 1)).alias("rejected"))
    has_text = F.col("lines") > F.col("blank_lines")
    newest_text = F.max(F.when(has_text, F.col(VERSION))).over(Window.partitionBy(FILE))
    return counts.withColumn("is_current", F.coalesce(F.col(VERSION) == newest_text, F.lit(False)))


def reject_reason_summary(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Rejected lines per file version and reason, with the first one as example."""
    return (rejected_lines(lines, delimiter)
            .groupBy(FILE, VERSION, "reason")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min_by(VALUE, LINE_NO).alias("example")))


def file_version_history(lines: DataFrame) -> DataFrame:
    """Per file: versions seen, first and last, the current one, its line count,
    and lines of older versions that arrived after a newer version began."""
    visible = visible_lines(lines)
    per_line = (visible.groupBy(FILE, VERSION, LINE_NO, ROW_TIME)
                .agg(F.max(F.col(VALUE) != "").alias("text")))
    versions = per_line.groupBy(FILE, VERSION).agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("text").alias("has_text"),
        F.min(ROW_TIME).alias("first_row_time"))
    newer = Window.partitionBy(FILE).orderBy(F.col(VERSION).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    versions = versions.withColumn("newer_start", F.min("first_row_time").over(newer)).cache()
    thresholds = checked_broadcast(
        versions.where(F.col("newer_start").isNotNull()).select(FILE, VERSION, "newer_start"),
        F.length(FILE))
    late = (per_line.join(thresholds, [FILE, VERSION])
            .where(F.col(ROW_TIME) > F.col("newer_start"))
            .groupBy(FILE).agg(F.count(F.lit(1)).alias("late_old_lines")))
    summary = versions.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(VERSION).alias("first_modified"),
        F.max(VERSION).alias("last_modified"),
        F.max_by(F.col(VERSION), F.when(F.col("has_text"), F.col(VERSION))).alias("current_version"),
        F.max_by(F.col("lines"), F.when(F.col("has_text"), F.col(VERSION))).alias("current_lines"))
    return (summary.join(late, FILE, "left")
            .select(FILE, "versions", "first_modified", "last_modified", "current_version",
                    F.coalesce("current_lines", F.lit(0)).alias("current_lines"),
                    F.coalesce("late_old_lines", F.lit(0)).alias("late_old_lines")))


def current_records(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Accepted records of each file's current version."""
    return classify_records(latest_version(lines, with_copies=True), delimiter)


def repeated_sale_ids(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Numeric sale ids found on two or more sale lines of a file."""
    sales = (current_records(lines, delimiter)
             .where(F.col("record_type") == P.SALE_CODE)
             .select(FILE, "sale.sale_id", P.sale_total(F.col("sale.items")).alias("total")))
    return (sales.groupBy(FILE, "sale_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("total").cast(P.TOTAL).alias("total"))
            .where(F.col("lines") >= 2))


def repeated_customers(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Customer suids on two or more customer lines of a file."""
    cust = (current_records(lines, delimiter)
            .where(F.col("record_type") == P.CUSTOMER_CODE)
            .select(FILE, "customer.suid", "customer.name"))
    per_name = cust.groupBy(FILE, "suid", "name").agg(F.count(F.lit(1)).alias("n"))
    return (per_name.groupBy(FILE, "suid")
            .agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("names"))
            .where(F.col("lines") >= 2))


def customers_by_area(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Distinct customer suids per business area (as written) in each file."""
    cust = (current_records(lines, delimiter)
            .where(F.col("record_type") == P.CUSTOMER_CODE)
            .select(FILE, "customer.business_area", "customer.suid")
            .distinct())
    return cust.groupBy(FILE, "business_area").agg(F.count(F.lit(1)).alias("customers"))


@F.pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form; Spark has no built-in normalisation."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def seller_name_variants(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Seller names of a file that differ only by case, outer spaces or Unicode form."""
    recs = current_records(lines, delimiter)
    names = (recs.select(FILE, F.coalesce("seller.name", "sale.seller_name").alias("name"))
             .where(F.col("name").isNotNull())
             .distinct())
    # The Python step sees each distinct (file, name) once, never the lines.
    canon = names.withColumn("canonical", F.lower(F.trim(nfc(F.col("name")))))
    return (canon.groupBy(FILE, "canonical")
            .agg(F.sort_array(F.collect_set("name")).alias("variants"))
            .withColumn("variant_count", F.size("variants").cast("int"))
            .where(F.col("variant_count") >= 2))


def ingest_volume_by_hour(lines: DataFrame) -> DataFrame:
    """Rows, distinct lines, distinct files and blank lines read per hour (UTC)."""
    seconds = F.unix_seconds(ROW_TIME)   # the session's time zone may be off by half an hour
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour")
    per_line = (lines.groupBy(hour, FILE, VERSION, LINE_NO)
                .agg(F.count(F.lit(1)).alias("rows"), F.max(F.col(VALUE) == "").alias("blank")))
    per_file = per_line.groupBy("hour", FILE).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("blank"), 1)).alias("blank_lines"))
    return per_file.groupBy("hour").agg(
        F.sum("rows").alias("rows"), F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("files"), F.sum("blank_lines").alias("blank_lines"))



FIGURES = ["customer_count", "seller_count", "top_sale_id", "worst_seller"]


def version_changes(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """How each rewrite changed a file's report: one row per version that has
    an earlier non-blank version, with both sets of figures and the names of
    the figures that differ.  The window runs over one row per version."""
    versions = version_reports(lines, delimiter)
    earlier = Window.partitionBy(FILE).orderBy(VERSION)
    prev = versions.select(
        "*", F.lag(VERSION).over(earlier).alias("previous_version"),
        *[F.lag(c).over(earlier).alias(f"previous_{c}") for c in FIGURES])
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"previous_{c}")), F.lit(c))
                                 for c in FIGURES]), lambda x: x.isNotNull())
    return (prev.where(F.col("previous_version").isNotNull())
            .select(FILE, VERSION, "previous_version", "is_current",
                    *[col for c in FIGURES for col in (c, f"previous_{c}")],
                    changed.alias("changed")))

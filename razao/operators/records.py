"""Parse ledger lines into typed seller, customer and sale records.

Every function takes a DataFrame of ledger lines (``file_name,
modified_time, line_no, row_time, value``) and returns a DataFrame.  Parsing is
made of built-in column expressions; malformed lines are never an error here,
they carry a rejection reason instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.functions import parsing as P
from razao.operators.lines import (FILE, LINE_KEY, LINE_NO, ROW_TIME, VALUE, VERSION,
                                   distinct_lines, drop_blank_lines, visible_lines)


def readable_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Non-blank lines of visible files, every version, one row per line."""
    cols = columns or [FILE, VERSION, LINE_NO, VALUE]
    return distinct_lines(drop_blank_lines(visible_lines(lines)), cols)


def split_fields(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Each non-blank line split at the delimiter into its fields."""
    fields = P.split_fields(F.col(VALUE), delimiter)
    return (readable_lines(lines)
            .select(*LINE_KEY, fields.alias("fields"))
            .withColumn("field_count", F.size("fields")))


def parse(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER,
          keep: list[str] | None = None) -> DataFrame:
    """Every readable line with its record type, structs and rejection reason.

    ``record_type`` is null exactly when ``reason`` is set.
    """
    keep = keep or [FILE, VERSION, LINE_NO, VALUE]
    parsed = P.parse_frame(readable_lines(lines, keep), VALUE, delimiter)
    return parsed.select(*keep, "record_type", *P.record_structs(), "reason")


def classify_records(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """One typed record per accepted line; only the struct of its type is set."""
    return (parse(lines, delimiter)
            .where(F.col("reason").isNull())
            .select(*LINE_KEY, "record_type", "seller", "customer", "sale"))


def rejected_lines(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """The quarantine: every rejected line with the first reason that fails."""
    return (parse(lines, delimiter)
            .where(F.col("reason").isNotNull())
            .select(*LINE_KEY, VALUE, "reason"))


def seller_table(records: DataFrame) -> DataFrame:
    """The seller lines among classified records as suid, name and salary."""
    return (records.where(F.col("record_type") == P.SELLER_CODE)
            .select(*LINE_KEY, "seller.suid", "seller.name", "seller.salary"))


def customer_table(records: DataFrame) -> DataFrame:
    """The customer lines among classified records as suid, name and business area."""
    return (records.where(F.col("record_type") == P.CUSTOMER_CODE)
            .select(*LINE_KEY, "customer.suid", "customer.name", "customer.business_area"))


def sale_table(records: DataFrame) -> DataFrame:
    """The sale lines among classified records with sale id, seller name and items."""
    return (records.where(F.col("record_type") == P.SALE_CODE)
            .select(*LINE_KEY, "sale.sale_id", "sale.seller_name", "sale.items",
                    F.size("sale.items").alias("item_count")))


def item_table(sale_rows: DataFrame) -> DataFrame:
    """One row per item of every sale line, with its position (from 1)."""
    return (sale_rows.select(*LINE_KEY, "sale_id", F.posexplode("items").alias("pos", "item"))
            .select(*LINE_KEY, "sale_id", (F.col("pos") + 1).cast("int").alias("item_pos"),
                    "item.item_id", "item.quantity", "item.price"))


def sellers(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Accepted seller lines as suid, name and salary, every version."""
    return seller_table(classify_records(lines, delimiter))


def customers(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Accepted customer lines as suid, name and business area, every version."""
    return customer_table(classify_records(lines, delimiter))


def sales(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Accepted sale lines with numeric sale id, seller name and items."""
    return sale_table(classify_records(lines, delimiter))


def sale_items(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """One row per item of every accepted sale line, with its position (from 1)."""
    return item_table(sales(lines, delimiter))


def sale_totals(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Each accepted sale line with its exact decimal total."""
    return (sales(lines, delimiter)
            .select(*LINE_KEY, "sale_id", "seller_name",
                    P.sale_total(F.col("items")).alias("total")))


def stamped_records(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Accepted records with their read time as event time."""
    return (parse(lines, delimiter, keep=[FILE, VERSION, LINE_NO, ROW_TIME, VALUE])
            .where(F.col("reason").isNull())
            .select(*LINE_KEY, "record_type", F.col(ROW_TIME).alias("event_time")))

"""Tax-id audits of ledger files and of the seller and customer registers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.functions import parsing as P
from razao.functions.taxid import audit_columns
from razao.operators.lines import FILE, LINE_NO, latest_version
from razao.operators.records import parse


def tax_id_audit(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Every accepted seller or customer line of a current version with its id check."""
    recs = (parse(latest_version(lines, with_copies=True), delimiter)
            .where(F.col("record_type").isin(P.SELLER_CODE, P.CUSTOMER_CODE)))
    suid = F.coalesce("seller.suid", "customer.suid")
    return recs.select(FILE, LINE_NO, "record_type", suid.alias("suid"), *audit_columns(suid))


def tax_id_invalid_counts(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Invalid seller and customer ids per file (lines, not distinct ids)."""
    recs = parse(latest_version(lines, with_copies=True), delimiter)
    suid = F.coalesce("seller.suid", "customer.suid")
    valid = audit_columns(suid)[1]
    rt = F.col("record_type")
    return (recs.select(FILE, rt.alias("record_type"), valid.alias("valid"))
            .groupBy(FILE)
            .agg(F.count(F.when((rt == P.SELLER_CODE) & ~F.col("valid"), 1))
                 .alias("invalid_seller_ids"),
                 F.count(F.when((rt == P.CUSTOMER_CODE) & ~F.col("valid"), 1))
                 .alias("invalid_customer_ids")))


def roll_tax_id_audit(seller_roll: DataFrame, customer_roll: DataFrame) -> DataFrame:
    """Every register row with its id check."""
    def audit(df: DataFrame, source: str, id_col: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), F.col(id_col).alias("id"),
                         F.col("suid"), *audit_columns(F.col("suid")))
    return (audit(seller_roll, "seller", "seller_id")
            .unionByName(audit(customer_roll, "customer", "customer_id")))

"""Archive ledger text as typed tables for analysts, partitioned by day.

Every run writes its tables to a folder of its own and its control totals last.
Readers take the newest run that has them, so a rerun replaces all tables at
once and nobody sees half an archive.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.functions import parsing as P
from razao.operators import records
from razao.operators.lines import FILE, LINE_KEY, VALUE, VERSION, latest_version
from razao.sinks.files import finished_tables, folder_uri

DAY_SECONDS = 24 * 60 * 60
CONTROL_TOTALS = "control_totals"


def archive_ledgers(lines: DataFrame, out_dir: str, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Write the current version of every file as five tables and return their totals.

    The totals (files, rows and money per table and day) are taken from the
    tables as written.
    """
    spark = lines.sparkSession
    started = dt.datetime.now(dt.timezone.utc)
    run = f"{folder_uri(out_dir).rstrip('/')}/run-{started:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    parsed = records.parse(latest_version(lines, with_copies=True), delimiter).cache()
    sales = records.sale_table(parsed)
    rejected = parsed.where(F.col("reason").isNotNull())
    none = F.lit(None)
    tables = {   # each with the money that one of its rows holds
        "sellers": (records.seller_table(parsed), F.col("salary")),
        "customers": (records.customer_table(parsed), none),
        "sales": (sales, P.sale_total(F.col("items"))),
        "sale_items": (records.item_table(sales), F.col("quantity") * F.col("price")),
        "rejected_lines": (rejected.select(*LINE_KEY, VALUE, "reason"), none),
    }
    day = F.date_from_unix_date(F.floor(F.unix_seconds(VERSION) / DAY_SECONDS).cast("int"))
    totals = None
    for name, (table, amount) in tables.items():
        # Rebalancing gives a large day several files and a small one a single file.
        (table.withColumn("day", day).hint("rebalance", F.col("day"))
         .write.partitionBy("day").parquet(f"{run}/{name}"))
        # An empty table has no files that tell its columns.
        columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in table.schema)
        written = spark.read.schema(f"{columns}, day date").parquet(f"{run}/{name}")
        part = _control_totals(written, name, amount)
        totals = part if totals is None else totals.unionByName(part)
    parsed.unpersist()
    totals.coalesce(1).write.parquet(f"{run}/{CONTROL_TOTALS}")   # a row per table and day
    return read_archive(spark, out_dir, CONTROL_TOTALS)


def _control_totals(table: DataFrame, name: str, amount: Column) -> DataFrame:
    per_file = table.groupBy("day", FILE).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(amount.cast(P.TOTAL)).alias("amount"))
    return (per_file.groupBy("day")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("row_count").alias("row_count"),
                 F.sum("amount").cast(P.TOTAL).alias("amount"))
            .select(F.lit(name).alias("table_name"), "day", "files", "row_count", "amount"))


def read_archive(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table of the newest complete archive in ``out_dir``, or its control totals."""
    runs = finished_tables(spark, f"{out_dir.rstrip('/')}/run-*/{CONTROL_TOTALS}")
    if not runs:
        raise ValueError(f"no archive in {out_dir}")
    return spark.read.parquet(f"{runs[-1].rsplit('/', 1)[0]}/{name}")

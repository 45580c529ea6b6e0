"""Cross-file analytics over the current versions of ledger files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from razao.functions import parsing as P
from razao.operators.export import number_within_groups
from razao.operators.lines import FILE, LINE_NO, ROW_TIME, VERSION, latest_version
from razao.operators.records import sale_items, sale_totals, sales
from razao.operators.reports import CUSTOMER, current_seller_figures, fact_columns, line_facts

DAY_SECONDS = 24 * 60 * 60


def current_sale_totals(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Sale lines of current versions with their exact totals."""
    return sale_totals(latest_version(lines, with_copies=True), delimiter)


def item_revenue(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Rows, quantity and revenue per item id across all files."""
    items = sale_items(latest_version(lines, with_copies=True), delimiter)
    return (items.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("item_rows"),
                 F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum(F.col("quantity") * F.col("price")).cast(P.TOTAL).alias("revenue")))


def seller_revenue_all_files(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Revenue per seller name over every file that names it on a sale."""
    per_file = (current_sale_totals(lines, delimiter)
                .groupBy("seller_name", FILE)
                .agg(F.count(F.lit(1)).alias("sale_count"), F.sum("total").alias("revenue")))
    return (per_file.groupBy("seller_name")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.sum("sale_count").alias("sale_count"),
                 F.sum("revenue").cast(P.TOTAL).alias("revenue")))


def seller_rank_by_revenue(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """League table of all seller names by revenue over every file.

    Equal revenues share a rank and the ranks after them are skipped.  Names
    are numbered by a range sort over many tasks; the rank of a revenue is the
    first number among its names.
    """
    names = (current_seller_figures(lines, delimiter)
             .groupBy("seller_name").agg(F.sum("revenue").cast(P.TOTAL).alias("revenue")))
    league = names.select("seller_name", "revenue", (-F.col("revenue")).alias("_least"),
                          F.lit(0).alias("_league"))
    numbered = number_within_groups(league, "_league", ["_least", "seller_name"], "place")
    ranks = numbered.groupBy("revenue").agg(F.min("place").alias("revenue_rank"))
    return numbered.join(ranks, "revenue").select("revenue_rank", "seller_name", "revenue")


def sold_together(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """For every item, the other item that is on most of its sale lines.

    Ties go to the lowest item id; an item never sold with another has no
    companion.  Each sale line yields its unordered pairs once, an item paired
    with itself included, which counts the lines that hold it.  The pairs are
    summed where they arise, so only distinct ones are shuffled.
    """
    ids = F.array_sort(F.array_distinct(F.transform("items", lambda item: item["item_id"])))
    held = (sales(latest_version(lines, with_copies=True), delimiter).select(ids.alias("ids"))
            .select("ids", F.posexplode("ids").alias("pos", "item_id")))
    rest = F.slice("ids", F.col("pos") + 1, F.size("ids"))
    pairs = (held.select("item_id", F.explode(rest).alias("other_id"))
             .groupBy("item_id", "other_id").agg(F.count(F.lit(1)).alias("together")))
    swapped = pairs.where(F.col("item_id") != F.col("other_id")).select(
        F.col("other_id").alias("item_id"), F.col("item_id").alias("other_id"), "together")
    alone = F.col("item_id") == F.col("other_id")
    best = F.max(F.when(~alone, F.struct("together", (-F.col("other_id")).alias("neg_id"))))
    return (pairs.unionByName(swapped).groupBy("item_id")
            .agg(F.max(F.when(alone, F.col("together"))).alias("sale_lines"), best.alias("best"))
            .select("item_id", "sale_lines", (-F.col("best.neg_id")).alias("companion_id"),
                    F.coalesce("best.together", F.lit(0)).alias("together")))


def revenue_reconciliation(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """How total revenue moved on each UTC day on which a line was read.

    ``added`` is the change by files that kept their version or had none,
    ``corrected`` that by files rewritten on the day.  At any moment a file
    counts with the newest version read so far.  Sales are summed per file,
    version and day first, so the windows below see a few rows per file.
    """
    day_no = F.floor(F.unix_seconds(ROW_TIME) / DAY_SECONDS).cast("int")
    zero = F.lit(0).cast(P.TOTAL)
    daily = (line_facts(lines, delimiter, with_row_time=True)
             .groupBy(FILE, VERSION, day_no.alias("day_no"))
             .agg(F.coalesce(F.sum("total"), zero).alias("read")))
    by_day = Window.partitionBy(FILE).orderBy("day_no")
    is_newest = F.col(VERSION) == F.max(VERSION).over(by_day)
    daily = (daily.withColumn("revenue", F.sum("read").over(
                 Window.partitionBy(FILE, VERSION).orderBy("day_no")))
             .withColumn("closing", F.when(is_newest, F.struct(VERSION, "revenue"))))
    earlier = by_day.rangeBetween(Window.unboundedPreceding, -1)
    daily = daily.withColumn("opening", F.last("closing", ignorenulls=True).over(earlier))
    change = F.col("closing.revenue") - F.coalesce("opening.revenue", zero)
    rewritten = F.col("closing").isNotNull() & F.coalesce(
        F.col(f"opening.{VERSION}") != F.col(VERSION), F.lit(False))
    days = daily.groupBy("day_no").agg(
        F.coalesce(F.sum(F.when(~rewritten, change)), zero).alias("added"),
        F.coalesce(F.sum(F.when(rewritten, change)), zero).alias("corrected"),
        F.count(F.when(rewritten, 1)).alias("rewritten_files"))
    # One row per day is left, so one task can add them up.
    moved = F.col("added") + F.col("corrected")
    closing = F.sum(moved).over(Window.orderBy("day_no")).cast(P.TOTAL)
    return (days.withColumn("closing", closing)
            .select(F.date_from_unix_date("day_no").alias("day"),
                    (F.col("closing") - moved).cast(P.TOTAL).alias("opening"),
                    "added", "corrected", "closing", "rewritten_files"))


def top_sales_global(lines: DataFrame, k: int = 100,
                     delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """The k most expensive sale lines of all files, ranked 1 to k.

    ``orderBy().limit(k)`` runs as a per-partition top-k followed by a merge of
    k rows per partition, so only k rows ever reach the final ranking.
    """
    order = [F.col("total").desc(), F.col(FILE).asc(), F.col(LINE_NO).asc()]
    top = (current_sale_totals(lines, delimiter)
           .select(FILE, LINE_NO, "sale_id", "seller_name", "total")
           .orderBy(*order).limit(k))
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), FILE, LINE_NO, "sale_id", "seller_name", "total")


def approx_distinct_customers(lines: DataFrame, relative_error: float = 0.01,
                              delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """HyperLogLog estimate of distinct customer suids per file and overall.

    The sketch of a file with few customers is small, and tasks hold only a few
    sketches at once, so memory grows neither with the files nor with the suids.
    Copies of a line change no sketch.  The overall row has a null file name.
    """
    facts = fact_columns(latest_version(lines, with_copies=True), delimiter)
    # Sketches ignore empty strings, but an empty suid is a customer too; hashes have none.
    suid = F.when(F.col("kind") == CUSTOMER, F.xxhash64("entity"))
    registers = min(max(math.ceil(2 * math.log2(1.04 / relative_error)), 4), 21)
    sketches = facts.groupBy(FILE).agg(F.hll_sketch_agg(suid, registers).alias("customers"))
    return (sketches.rollup(FILE).agg(F.hll_union_agg("customers").alias("customers"))
            .select(FILE, F.hll_sketch_estimate("customers").cast("double").alias("approx_customers")))


def sale_total_quantiles(lines: DataFrame, accuracy: int = 10_000,
                         delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Approximate median and 90th percentile of sale totals per file.

    The quantile sketch's rank error is at most 1/accuracy.  It works on
    floating-point numbers, so the exact totals that it chose are looked up.
    """
    totals = current_sale_totals(lines, delimiter).select(FILE, "total", F.col("total").cast("double").alias("near"))
    chosen = totals.groupBy(FILE).agg(F.count(F.lit(1)).alias("sales"),
                                      F.percentile_approx("near", [0.5, 0.9], accuracy).alias("q"))
    exact = [F.min(F.when(F.col("near") == F.col("q")[i], F.col("total"))).alias(name)
             for i, name in enumerate(["p50", "p90"])]
    return totals.join(chosen, FILE).groupBy(FILE, "sales").agg(*exact)

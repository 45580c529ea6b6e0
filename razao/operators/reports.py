"""File reports: customers, sellers, the most expensive sale and the worst seller.

Rules of a report, over one file version:

* customers are counted by distinct suid and sellers by distinct name, both
  compared exactly (case, spaces and Unicode form matter); a name seen only on
  a sale line is a seller too;
* each sale line is its own sale, even when its id repeats, and its total is
  the exact decimal sum of quantity x price;
* the top sale is the largest total, ties to the lowest id;
* the worst seller has the smallest revenue (0 without sales), ties to the
  lowest name in binary order;
* without any sale line both are null;
* line order never matters.

The plan is three aggregations over one scan: distinct line facts, figures per
(file, version, entity) and figures per (file, version).  Grouping first by
entity spreads a very large file over many tasks, and every step combines
map-side before its shuffle, so a hot file or seller never lands whole in one
task.  A file's current version is the newest one holding a non-blank line.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from razao.functions import parsing as P
from razao.operators.lines import (FILE, LINE_NO, ROW_TIME, VALUE, VERSION, drop_blank_lines,
                                   latest_version, visible_lines)

CUSTOMER = "C"
SELLER = "S"
OTHER = "X"

REPORT_COLUMNS = [FILE, "customer_count", "seller_count", "top_sale_id", "worst_seller"]

# The same report as one DuckDB statement over a ``ledger_lines`` view, with its
# own parser: an independent statement of the rules to test the Spark plan with.
FILE_REPORT_SQL = Path(__file__).with_name("file_report.sql").read_text(encoding="utf-8")


def fact_columns(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER,
                 with_row_time: bool = False) -> DataFrame:
    """One compact fact per non-blank line of a visible file, copies kept.

    ``kind`` is C for a customer (``entity`` its suid), S for a seller line or a
    sale line (``entity`` the seller name) and X for a rejected line, which only
    marks its version as non-blank.  Sale lines carry ``total`` and
    ``sale_id``; seller lines set ``declared``.  Works on streams too.
    """
    extra = [ROW_TIME] if with_row_time else []
    readable = (drop_blank_lines(visible_lines(lines))
                .select(FILE, VERSION, LINE_NO, *extra, VALUE))
    p = P.parse_frame(readable, VALUE, delimiter,
                      parts=["record_type", "_f2", "_f3", "_f4", "sale_id", "items"])
    rt = F.col("record_type")
    is_sale = rt == P.SALE_CODE
    kind = (F.when(rt.isNull(), F.lit(OTHER))
            .when(rt == P.CUSTOMER_CODE, F.lit(CUSTOMER))
            .otherwise(F.lit(SELLER)))
    entity = (F.when(rt == P.CUSTOMER_CODE, F.col("_f2"))
              .when(rt == P.SELLER_CODE, F.col("_f3"))
              .when(is_sale, F.col("_f4")))
    return p.select(
        FILE, VERSION, LINE_NO, *extra, kind.alias("kind"), entity.alias("entity"),
        F.coalesce(rt == P.SELLER_CODE, F.lit(False)).alias("declared"),
        F.when(is_sale, P.sale_total(F.col("items"))).alias("total"),
        F.when(is_sale, F.col("sale_id")).alias("sale_id"),
    )


def line_facts(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER,
               with_row_time: bool = False) -> DataFrame:
    """One compact fact per distinct non-blank line (see ``fact_columns``).

    Copies of a line give identical facts; a distinct over all columns (the
    line key among them) drops them with a hash aggregation.
    """
    return fact_columns(lines, delimiter, with_row_time).distinct()


def entity_figures(facts: DataFrame) -> DataFrame:
    """Per (file, version, kind, entity): declarations, sales and revenue."""
    best_sale = F.when(F.col("total").isNotNull(),
                       F.struct(F.col("total").alias("total"),
                                (-F.col("sale_id")).alias("neg_id")))
    return (facts.groupBy(FILE, VERSION, "kind", "entity")
            .agg(F.count(F.when(F.col("declared"), 1)).alias("declarations"),
                 F.count("total").alias("sale_count"),
                 F.coalesce(F.sum("total"), F.lit(0).cast(P.TOTAL)).alias("revenue"),
                 F.max(best_sale).alias("best_sale")))


def version_figures(entities: DataFrame) -> DataFrame:
    """Per (file, version): the four report figures plus the top total and worst revenue."""
    is_seller = F.col("kind") == SELLER
    top = F.max("best_sale")
    worst = F.min(F.when(is_seller, F.struct(F.col("revenue").alias("revenue"),
                                             F.col("entity").alias("name"))))
    figures = (entities.groupBy(FILE, VERSION)
               .agg(F.count(F.when(F.col("kind") == CUSTOMER, 1)).alias("customer_count"),
                    F.count(F.when(is_seller, 1)).alias("seller_count"),
                    top.alias("top"), worst.alias("worst")))
    has_sale = F.col("top").isNotNull()
    return figures.select(
        FILE, VERSION, "customer_count", "seller_count",
        (-F.col("top.neg_id")).alias("top_sale_id"),
        F.when(has_sale, F.col("worst.name")).alias("worst_seller"),
        F.col("top.total").alias("top_total"),
        F.when(has_sale, F.col("worst.revenue")).alias("worst_revenue"))


def mark_current(versions: DataFrame) -> DataFrame:
    """Flag each file's newest version among those listed (a few rows per file)."""
    newest = F.max(VERSION).over(Window.partitionBy(FILE))
    return versions.withColumn("is_current", F.col(VERSION) == newest)


def version_reports(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """The report of every version of every file holding a non-blank line."""
    figures = version_figures(entity_figures(line_facts(lines, delimiter)))
    return mark_current(figures).select(
        FILE, VERSION, "customer_count", "seller_count", "top_sale_id", "worst_seller",
        "is_current")


def current_figures(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Figures of each file's current version.

    Older versions are aggregated too and dropped at the end, on a table of one
    row per version; that needs no join of the lines against the versions.
    """
    figures = version_figures(entity_figures(line_facts(lines, delimiter)))
    return mark_current(figures).where("is_current").drop("is_current")


def file_report(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """One report per file over its current version."""
    return current_figures(lines, delimiter).select(*REPORT_COLUMNS)


def customer_count(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    return current_figures(lines, delimiter).select(FILE, "customer_count")


def seller_count(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    return current_figures(lines, delimiter).select(FILE, "seller_count")


def top_sale(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Per file with a sale: the id of the most expensive sale and its total."""
    return (current_figures(lines, delimiter)
            .where(F.col("top_total").isNotNull())
            .select(FILE, "top_sale_id", "top_total"))


def worst_seller(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Per file with a sale: the lowest-revenue seller, declared idle sellers at 0."""
    return (current_figures(lines, delimiter)
            .where(F.col("top_total").isNotNull())
            .select(FILE, "worst_seller", "worst_revenue"))


def current_seller_figures(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Per file and seller name of the current version: declarations, sales, revenue."""
    facts = line_facts(latest_version(lines, with_copies=True), delimiter)
    return (entity_figures(facts.where(F.col("kind") == SELLER))
            .select(FILE, F.col("entity").alias("seller_name"), "declarations",
                    "sale_count", "revenue"))


def seller_roster(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """All sellers of each file, declared or only seen on sales, with revenue."""
    return current_seller_figures(lines, delimiter).select(
        FILE, "seller_name", (F.col("declarations") > 0).alias("declared"),
        "sale_count", "revenue")


def seller_revenue(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Revenue per seller name found on at least one sale line of a file."""
    return (current_seller_figures(lines, delimiter)
            .where(F.col("sale_count") > 0)
            .select(FILE, "seller_name", "sale_count", "revenue"))


def undeclared_sellers(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Names on sales of a file that no seller line of that file declares."""
    return (current_seller_figures(lines, delimiter)
            .where((F.col("sale_count") > 0) & (F.col("declarations") == 0))
            .select(FILE, "seller_name", "sale_count", "revenue"))


def idle_sellers(lines: DataFrame, delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Declared sellers that no sale line of their file names."""
    return (current_seller_figures(lines, delimiter)
            .where((F.col("sale_count") == 0) & (F.col("declarations") > 0))
            .select(FILE, "seller_name", "declarations"))


# Text of a report file: four lines, the last three indented by seven spaces,
# with no final line end.
REPORT_TEMPLATE = ("Quantidade de clientes no arquivo de entrada: %s\n"
                   "       Quantidade de vendedores no arquivo de entrada: %s\n"
                   "       Id da venda mais cara: %s\n"
                   "       O pior vendedor: %s")


def report_text(report: DataFrame) -> Column:
    """The report file's text; a missing sale id prints 0, a missing name nothing."""
    return F.format_string(
        REPORT_TEMPLATE,
        F.col("customer_count").cast("string"),
        F.col("seller_count").cast("string"),
        F.coalesce(F.col("top_sale_id"), F.lit(0)).cast("string"),
        F.coalesce(F.col("worst_seller"), F.lit("")))


def render_reports(reports: DataFrame) -> DataFrame:
    """Each report with the text its report file holds."""
    return reports.select(FILE, report_text(reports).alias("report_text"))

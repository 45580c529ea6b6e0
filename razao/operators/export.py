"""Export the seller, customer and sale registers as ledger lines, one file per branch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from razao.functions import parsing as P
from razao.session import work_dir

REJECTED = "rejected"
CHANGED = "changed"
SOURCES = ("seller", "customer", "sale")   # by section of an exported ledger

ROW_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _text(col: Column) -> Column:
    """A value as written on a ledger line: plain digits or two decimals; null is ''."""
    return F.coalesce(col.cast("string"), F.lit(""))


def seller_lines(seller_roll: DataFrame, delimiter: str = P.DEFAULT_DELIMITER,
                 *kept: Column) -> DataFrame:
    d = P.delimiter_char(delimiter)
    return seller_roll.select(
        "branch_code", F.lit(0).alias("section"), F.col("seller_id").alias("row_id"),
        F.concat_ws(d, F.lit(P.SELLER_CODE), _text(F.col("suid")), _text(F.col("name")),
                    _text(F.col("salary").cast("decimal(18,2)"))).alias("value"), *kept)


def customer_lines(customer_roll: DataFrame, delimiter: str = P.DEFAULT_DELIMITER,
                   *kept: Column) -> DataFrame:
    d = P.delimiter_char(delimiter)
    return customer_roll.select(
        "branch_code", F.lit(1).alias("section"), F.col("customer_id").alias("row_id"),
        F.concat_ws(d, F.lit(P.CUSTOMER_CODE), _text(F.col("suid")), _text(F.col("name")),
                    _text(F.col("business_area"))).alias("value"), *kept)


def item_list(items: Column) -> Column:
    """Items as 'id-quantity-price' joined by ',' in array order."""
    return F.array_join(F.transform(items, lambda i: F.concat_ws(
        "-", _text(i["item_id"]), _text(i["quantity"]),
        _text(i["price"].cast("decimal(18,2)")))), ",")


def sale_lines(sale_orders: DataFrame, delimiter: str = P.DEFAULT_DELIMITER,
               *kept: Column) -> DataFrame:
    d = P.delimiter_char(delimiter)
    return sale_orders.select(
        "branch_code", F.lit(2).alias("section"), F.col("order_id").alias("row_id"),
        F.concat_ws(d, F.lit(P.SALE_CODE), _text(F.col("sale_no")),
                    F.concat(F.lit("["), item_list(F.col("items")), F.lit("]")),
                    _text(F.col("seller_name"))).alias("value"), *kept)


def number_within_groups(df: DataFrame, group: str, order: list[str],
                         name: str = "line_no") -> DataFrame:
    """Consecutive numbers from 1 within each group, in ``order``.

    A window partitioned by group would put a whole group in one task.  Here a
    global range sort spreads even a huge group over many tasks; each row gets
    its global position from its partition's offset (a table with one row per
    partition) plus its index within the partition, and its number is that
    position minus the group's first position.
    """
    ordered = df.orderBy(group, *order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright("_mid", ROW_INDEX_BITS)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << ROW_INDEX_BITS) - 1)))
    work_dir(df.sparkSession)
    ordered = ordered.checkpoint()   # fixes the positions, also when an executor is lost
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_part", "_offset")
    positioned = ordered.join(F.broadcast(offsets), "_part").withColumn(
        "_pos", F.col("_offset") + F.col("_idx"))
    starts = positioned.groupBy(group).agg(F.min("_pos").alias("_start"))
    return (positioned.join(starts, group)
            .withColumn(name, F.col("_pos") - F.col("_start") + 1)
            .drop("_mid", "_part", "_idx", "_offset", "_pos", "_start"))


def export_ledgers(seller_roll: DataFrame, customer_roll: DataFrame, sale_orders: DataFrame,
                   delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Ledger lines of every branch: sellers by id, then customers, then sales."""
    rows = (seller_lines(seller_roll, delimiter)
            .unionByName(customer_lines(customer_roll, delimiter))
            .unionByName(sale_lines(sale_orders, delimiter)))
    numbered = number_within_groups(rows, "branch_code", ["section", "row_id"])
    return numbered.select(F.concat(F.col("branch_code"), F.lit(".dat")).alias("file_name"),
                           "line_no", "value")


def _comparable(items: Column) -> Column:
    """Items with prices of one type that holds both written and parsed ones."""
    return F.transform(items, lambda i: F.struct(
        i["item_id"].alias("item_id"), i["quantity"].alias("quantity"),
        i["price"].cast("decimal(24,6)").alias("price")))


def export_losses(seller_roll: DataFrame, customer_roll: DataFrame, sale_orders: DataFrame,
                  delimiter: str = P.DEFAULT_DELIMITER) -> DataFrame:
    """Register rows whose exported line is rejected or reads back with other values.

    Each line is parsed right where it is made.  Only the verdicts are then
    numbered like the exported lines.
    """
    def checked(lines: DataFrame, same: Column) -> DataFrame:
        outcome = (F.when(F.col("reason").isNotNull(), F.lit(REJECTED))
                   .when(~same, F.lit(CHANGED)))
        return (P.parse_frame(lines, "value", delimiter)
                .select("branch_code", "section", "row_id", outcome.alias("outcome"), "reason"))

    def matches(**parsed: Column) -> Column:
        same = F.lit(True)
        for name, value in parsed.items():
            same = same & F.col(f"register.{name}").eqNullSafe(value)
        return same

    suid, name, last = F.col("_f2"), F.col("_f3"), F.col("_f4")
    sellers = seller_lines(seller_roll, delimiter,
                           F.struct("suid", "name", "salary").alias("register"))
    customers = customer_lines(customer_roll, delimiter,
                               F.struct("suid", "name", "business_area").alias("register"))
    sales = sale_lines(sale_orders, delimiter,
                       F.struct("sale_no", _comparable(F.col("items")).alias("items"),
                                "seller_name").alias("register"))
    verdicts = (checked(sellers, matches(suid=suid, name=name, salary=F.col("salary")))
                .unionByName(checked(customers, matches(suid=suid, name=name, business_area=last)))
                .unionByName(checked(sales, matches(sale_no=F.col("sale_id"), seller_name=last,
                                                    items=_comparable(F.col("items"))))))
    numbered = number_within_groups(verdicts, "branch_code", ["section", "row_id"])
    source = F.element_at(F.array(*[F.lit(s) for s in SOURCES]), F.col("section") + 1)
    return numbered.where(F.col("outcome").isNotNull()).select(
        source.alias("source"), F.col("row_id").alias("id"),
        F.concat("branch_code", F.lit(".dat")).alias("file_name"), "line_no", "outcome", "reason")


def order_totals(sale_orders: DataFrame) -> DataFrame:
    """Item count and exact total of every sale order; null if any item lacks a value."""
    zero = F.lit(0).cast("decimal(38,2)")
    total = F.aggregate("items", zero,
                        lambda acc, i: (acc + i["quantity"] * i["price"]).cast("decimal(38,2)"))
    return sale_orders.select("order_id", "branch_code",
                              F.size("items").cast("int").alias("item_count"),
                              total.alias("total"))

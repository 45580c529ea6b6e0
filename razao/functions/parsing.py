"""Parse ledger lines with column expressions.

A ledger line holds four or more fields split by a single delimiter character
(by default 'ç', U+00E7):

    001ç<suid>ç<seller name>ç<salary>
    002ç<suid>ç<customer name>ç<business area>
    003ç<sale id>ç[<item id>-<quantity>-<price>,...]ç<seller name>

Everything here is a built-in JVM-side expression, so parsing needs no Python
worker; ``parse_frame`` applies them to a DataFrame of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_DELIMITER = "ç"

# Record codes of the ledger format and the record types they introduce.
SELLER_CODE = "001"
CUSTOMER_CODE = "002"
SALE_CODE = "003"
RECORD_CODES = (SELLER_CODE, CUSTOMER_CODE, SALE_CODE)

# Rejection reasons, in the order they are tested; a line gets the first that applies.
TOO_FEW_FIELDS = "too_few_fields"
UNKNOWN_TYPE = "unknown_type"
BAD_SALARY = "bad_salary"
BAD_SALE_ID = "bad_sale_id"
BAD_ITEM = "bad_item"
REJECT_REASONS = (TOO_FEW_FIELDS, UNKNOWN_TYPE, BAD_SALARY, BAD_SALE_ID, BAD_ITEM)

MONEY = "decimal(18,6)"
TOTAL = "decimal(38,6)"

# A number: optional minus, digits, optional fraction; magnitude below 10^12.
NUMBER_PATTERN = r"-?0*[0-9]{1,12}(\.[0-9]+)?"
# One item: item id, quantity and price split by '-'; later pieces are ignored.
ITEM_PATTERN = r"[0-9]+-[0-9]+-0*[0-9]{1,12}(\.[0-9]+)?(-[^,]*)?"
# Found in an item list where a piece between commas is no item.
NO_ITEM_PATTERN = rf"(?:^|,)(?!{ITEM_PATTERN}(?:,|\z))"

ITEM_TYPE = f"struct<item_id:bigint,quantity:int,price:{MONEY}>"
SELLER_TYPE = f"struct<suid:string,name:string,salary:{MONEY}>"
CUSTOMER_TYPE = "struct<suid:string,name:string,business_area:string>"
SALE_TYPE = f"struct<sale_id:bigint,items:array<{ITEM_TYPE}>,seller_name:string>"


def regex_literal(text: str) -> str:
    """Quote ``text`` for a Java regular expression so it matches literally."""
    return "".join(ch if ch.isalnum() or ch == "_" else "\\" + ch for ch in text)


def delimiter_char(delimiter: str) -> str:
    """Only the first character of a configured delimiter is used."""
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    return delimiter[0]


def _without_ending(text: Column, char: str, quoted: str) -> Column:
    """Drop a character repeated at the end; most texts lack it and skip the slower pattern."""
    return F.when(text.endswith(char), F.regexp_replace(text, rf"(?:{quoted})+\z", "")).otherwise(text)


def split_fields(value: Column, delimiter: str = DEFAULT_DELIMITER) -> Column:
    """Split ``value`` at every delimiter, dropping trailing empty fields.

    Empty fields inside the line stay; nothing is trimmed.  A line made only
    of delimiters has no fields.
    """
    quoted = regex_literal(delimiter_char(delimiter))
    stripped = _without_ending(value, delimiter_char(delimiter), quoted)
    return (F.when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, quoted, -1)))


def is_number(text: Column) -> Column:
    return text.rlike(rf"^{NUMBER_PATTERN}\z")


def to_money(text: Column) -> Column:
    """A number rounded half-up to six decimal places, or null."""
    return F.when(is_number(text), text.try_cast(MONEY))


def to_sale_id(text: Column) -> Column:
    """Digits only, within bigint; leading zeros allowed ('08' is 8)."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def item_text(text: Column) -> Column:
    """The item list with every bracket removed and trailing empty parts dropped."""
    bare = F.replace(F.replace(text, F.lit("["), F.lit("")), F.lit("]"), F.lit(""))
    return _without_ending(bare, ",", ",")


def raw_items(cleaned: Column) -> Column:
    """The items of a well formed list, else null; a piece that does not fit its type is null."""
    def piece(item: Column, place: int) -> Column:
        return F.substring_index(F.substring_index(item, "-", place), "-", -1)

    # The pattern is searched for, not matched with the whole list: that would
    # recurse with every item and overflow the stack on long sales.
    return F.when(~cleaned.rlike(NO_ITEM_PATTERN), F.transform(F.split(cleaned, ",", -1), lambda item: F.struct(
        piece(item, 1).try_cast("bigint").alias("item_id"),
        piece(item, 2).try_cast("int").alias("quantity"),
        piece(item, 3).try_cast(MONEY).alias("price"))))


def checked_items(items: Column) -> Column:
    """``items`` when every value fits its type, else null."""
    return F.when(F.forall(items, lambda i: i["item_id"].isNotNull()
                           & i["quantity"].isNotNull() & i["price"].isNotNull()), items)


def sale_total(items: Column) -> Column:
    """Exact decimal sum of quantity x price over the items."""
    zero = F.lit(0).cast(TOTAL)
    return F.aggregate(items, zero,
                       lambda acc, i: (acc + i["quantity"] * i["price"]).cast(TOTAL))


def parse_frame(df: DataFrame, value: str = "value", delimiter: str = DEFAULT_DELIMITER,
                keep: list[str] | None = None, parts: list[str] | None = None) -> DataFrame:
    """Add the parts of each parsed line as columns.

    Added: ``fields``, ``code``, ``salary``, ``sale_id``, ``items`` (typed, null
    unless well formed), ``reason`` (first failing rule, null when accepted)
    and ``record_type`` (the code of an accepted line), or only those named in
    ``parts``, which spares copying the others.  The work is split in
    projections so that each intermediate value (the split fields, the cleaned
    item list) is computed once per line and then referenced by name.
    """
    keep = list(keep if keep is not None else df.columns)
    base = [c for c in keep if c != value]
    step1 = df.select(*base, F.col(value), split_fields(F.col(value), delimiter).alias("fields"))
    step2 = step1.select(
        *base, value, "fields",
        F.size("fields").alias("_n"),
        F.get(F.col("fields"), 0).alias("code"),
        F.get(F.col("fields"), 1).alias("_f2"),
        F.get(F.col("fields"), 2).alias("_f3"),
        F.get(F.col("fields"), 3).alias("_f4"))
    step3 = step2.select(
        *base, value, "fields", "_n", "code", "_f2", "_f3", "_f4",
        to_money(F.col("_f4")).alias("salary"),
        to_sale_id(F.col("_f2")).alias("sale_id"),
        F.when(F.col("code") == SALE_CODE, item_text(F.col("_f3"))).alias("_clean"))
    step4 = step3.select(
        *base, value, "fields", "_n", "code", "_f2", "_f3", "_f4", "salary", "sale_id",
        raw_items(F.col("_clean")).alias("_raw"))
    step5 = step4.select(
        *base, value, "fields", "_n", "code", "_f2", "_f3", "_f4", "salary", "sale_id",
        checked_items(F.col("_raw")).alias("items"))
    code = F.col("code")
    reason = (F.when(F.col("_n") < 4, F.lit(TOO_FEW_FIELDS))
              .when(~code.isin(*RECORD_CODES), F.lit(UNKNOWN_TYPE))
              .when((code == SELLER_CODE) & F.col("salary").isNull(), F.lit(BAD_SALARY))
              .when((code == SALE_CODE) & F.col("sale_id").isNull(), F.lit(BAD_SALE_ID))
              .when((code == SALE_CODE) & F.col("items").isNull(), F.lit(BAD_ITEM)))
    step6 = step5.withColumn("reason", reason)
    step7 = step6.withColumn("record_type", F.when(F.col("reason").isNull(), F.col("code")))
    # The parsed columns leave through a generator that yields one row per
    # line.  A later filter on them (accepted lines, one record type) then
    # stays above the parse; pushed below the projections it would inline and
    # evaluate the whole parse again inside the filter.
    parsed = parts or [c for c in step7.columns if c not in base]
    return step7.select(*base, F.inline(F.array(F.struct(*parsed))))


def record_structs(code_col: str = "record_type") -> list[Column]:
    """seller, customer and sale structs of a parsed frame; only the one of the
    accepted record's type is set."""
    rt = F.col(code_col)
    seller = F.when(rt == SELLER_CODE, F.struct(
        F.col("_f2").alias("suid"), F.col("_f3").alias("name"), F.col("salary").alias("salary")))
    customer = F.when(rt == CUSTOMER_CODE, F.struct(
        F.col("_f2").alias("suid"), F.col("_f3").alias("name"),
        F.col("_f4").alias("business_area")))
    sale = F.when(rt == SALE_CODE, F.struct(
        F.col("sale_id").alias("sale_id"), F.col("items").alias("items"),
        F.col("_f4").alias("seller_name")))
    return [seller.cast(SELLER_TYPE).alias("seller"),
            customer.cast(CUSTOMER_TYPE).alias("customer"),
            sale.cast(SALE_TYPE).alias("sale")]

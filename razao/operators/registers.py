"""The history of persons in the seller and customer registers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from razao.functions.taxid import tax_digits


def _history(register: DataFrame, source: str, id_col: str, columns: list[str]) -> DataFrame:
    digits = F.coalesce(tax_digits(F.col("suid")), F.lit(""))
    stranger = F.when(digits == "", F.col(id_col))
    person = Window.partitionBy(digits, stranger).orderBy("updated_at", id_col)
    differing = F.array_compact(F.array(*[
        F.when(~F.col(name).eqNullSafe(F.lag(name).over(person)), F.lit(name))
        for name in sorted(columns)]))
    is_first = F.lag(id_col).over(person).isNull()
    return register.select(
        F.lit(source).alias("source"), F.col(id_col).alias("id"),
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(person).alias("valid_to"),
        F.when(is_first, F.array().cast("array<string>")).otherwise(differing).alias("changed"))


def register_history(seller_roll: DataFrame, customer_roll: DataFrame) -> DataFrame:
    """When each registration was valid and what it changed.

    Registrations with the same tax-id digits belong to one person, in any
    branch; one without digits is a person of its own.  ``valid_to`` is null
    for a person's latest registration.  ``changed`` names the columns that
    differ from the one before; a null equals only a null.
    """
    shared = ["branch_code", "suid", "name"]
    return (_history(seller_roll, "seller", "seller_id", [*shared, "salary"])
            .unionByName(_history(customer_roll, "customer", "customer_id",
                                  [*shared, "business_area"])))

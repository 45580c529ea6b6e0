"""Brazilian tax ids: CPF (persons, 11 digits) and CNPJ (companies, 14 digits).

An id is checked after removing '.', '-' and '/'.  Each of its two check
digits is derived from the digits before it: ``r`` is their weighted sum
modulo 11, and the digit is 0 when ``r < 2``, else ``11 - r``.  An id made of
one repeated digit is invalid.  All of it is column arithmetic, no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CPF = "CPF"
CNPJ = "CNPJ"

# Check-digit weights: CPF 10..2 then 11..2; CNPJ as published for the registry.
CPF_WEIGHTS = ([10, 9, 8, 7, 6, 5, 4, 3, 2],
               [11, 10, 9, 8, 7, 6, 5, 4, 3, 2])
CNPJ_WEIGHTS = ([5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2],
                [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])

# Display masks: 999.999.999-99 and 99.999.999/9999-99.
CPF_MASK = (r"^(\d{3})(\d{3})(\d{3})(\d{2})\z", "$1.$2.$3-$4")
CNPJ_MASK = (r"^(\d{2})(\d{3})(\d{3})(\d{4})(\d{2})\z", "$1.$2.$3/$4-$5")


def tax_digits(suid: Column) -> Column:
    """The id with every '.', '-' and '/' removed, nothing else."""
    return F.translate(suid, ".-/", "")


def tax_kind(digits: Column) -> Column:
    return (F.when(F.length(digits) == 11, F.lit(CPF))
            .when(F.length(digits) == 14, F.lit(CNPJ)))


def _digit(digits: Column, pos: int) -> Column:
    return F.substring(digits, pos + 1, 1).try_cast("int")


def _check_digit_ok(digits: Column, weights: list[int]) -> Column:
    n = len(weights)
    weighted = sum((_digit(digits, i) * w for i, w in enumerate(weights)), F.lit(0))
    r = weighted % 11
    expected = F.when(r < 2, F.lit(0)).otherwise(11 - r)
    return expected == _digit(digits, n)


def tax_valid(digits: Column) -> Column:
    """True only for a well-formed CPF or CNPJ whose check digits hold."""
    kind = tax_kind(digits)
    shape = digits.rlike(r"^[0-9]+\z") & ~digits.rlike(r"^(\d)\1*\z")
    cpf_ok = _check_digit_ok(digits, CPF_WEIGHTS[0]) & _check_digit_ok(digits, CPF_WEIGHTS[1])
    cnpj_ok = _check_digit_ok(digits, CNPJ_WEIGHTS[0]) & _check_digit_ok(digits, CNPJ_WEIGHTS[1])
    valid = (F.when(kind.isNull() | ~shape, F.lit(False))
             .when(kind == CPF, cpf_ok)
             .otherwise(cnpj_ok))
    return F.coalesce(valid, F.lit(False))


def tax_formatted(digits: Column) -> Column:
    """The valid id in its display mask, else null."""
    kind = tax_kind(digits)
    return (F.when(tax_valid(digits) & (kind == CPF), F.regexp_replace(digits, *CPF_MASK))
            .when(tax_valid(digits) & (kind == CNPJ), F.regexp_replace(digits, *CNPJ_MASK)))


def audit_columns(suid: Column) -> list[Column]:
    """kind, valid and formatted columns for a suid column."""
    digits = tax_digits(suid)
    return [tax_kind(digits).alias("kind"), tax_valid(digits).alias("valid"),
            tax_formatted(digits).alias("formatted")]

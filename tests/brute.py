"""A plain-Python statement of the report rules, for checking Spark results on
small inputs line by line."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

NUMBER = re.compile(r"-?0*[0-9]{1,12}(\.[0-9]+)?")
ITEM = r"[0-9]+-[0-9]+-0*[0-9]{1,12}(\.[0-9]+)?(-[^,]*)?"
ITEMS = re.compile(rf"{ITEM}(,{ITEM})*")


def parse(value: str, delimiter: str = "ç"):
    """(record type, fields) of an accepted line, or (None, reason)."""
    fields = value.rstrip(delimiter).split(delimiter) if value.rstrip(delimiter) else []
    if len(fields) < 4:
        return None, "too_few_fields"
    code = fields[0]
    if code not in ("001", "002", "003"):
        return None, "unknown_type"
    if code == "001" and not NUMBER.fullmatch(fields[3]):
        return None, "bad_salary"
    if code == "003":
        if not re.fullmatch(r"[0-9]+", fields[1]) or int(fields[1]) >= 2 ** 63:
            return None, "bad_sale_id"
        clean = fields[2].replace("[", "").replace("]", "").rstrip(",")
        if not ITEMS.fullmatch(clean):
            return None, "bad_item"
        items = []
        for part in clean.split(","):
            p = part.split("-")
            item_id, qty = int(p[0]), int(p[1])
            if item_id >= 2 ** 63 or qty >= 2 ** 31:
                return None, "bad_item"
            price = Decimal(p[2]).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
            items.append((item_id, qty, price))
        return code, (int(fields[1]), items, fields[3])
    return code, fields


def report(values: list[str]):
    """(customers, sellers, top sale id, worst seller) of a list of lines."""
    customers, sellers, sales = set(), {}, []
    for v in values:
        if v == "":
            continue
        code, data = parse(v)
        if code == "002":
            customers.add(data[1])
        elif code == "001":
            sellers.setdefault(data[2], Decimal(0))
        elif code == "003":
            sale_id, items, name = data
            total = sum((q * p for _, q, p in items), Decimal(0))
            sellers[name] = sellers.get(name, Decimal(0)) + total
            sales.append((total, sale_id))
    if not sales:
        return len(customers), len(sellers), None, None
    top = min(sales, key=lambda s: (-s[0], s[1]))[1]
    worst = min(sellers.items(), key=lambda kv: (kv[1], kv[0].encode()))[0]
    return len(customers), len(sellers), top, worst

"""Brute-force, one-change-at-a-time replays of change sets, used as test oracles.

They walk the changes in ``seq`` order in plain Python, exactly as the rules
read, so that the set-based Spark implementation can be checked against them.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

PRICE_RE = re.compile(r"^-?[0-9]{1,10}(\.[0-9]{1,2})?$")
ID_RE = re.compile(r"^[0-9]+$")


def blank(s) -> bool:
    return s is None or s.strip() == ""


def parse_id(s):
    if s is None:
        return True, None
    t = s.strip()
    if s == "" or not ID_RE.match(t) or int(t) > 2**63 - 1:
        return False, None
    return True, int(t)


def parse_price(s):
    if s is None:
        return True, None
    t = s.strip()
    if s == "" or not PRICE_RE.match(t):
        return False, None
    return True, Decimal(t).quantize(Decimal("0.01"))


def product_fields(ch):
    """(ok, parsed fields) of a product insert or update."""
    if blank(ch["product_name"]):
        return False, None
    ok_p, price = parse_price(ch["price"])
    parsed = [parse_id(ch[f]) for f in ("category_id", "shipper_id", "storage_id")]
    if not ok_p or not all(ok for ok, _ in parsed):
        return False, None
    return True, (ch["product_name"], price, *[v for _, v in parsed])


def unique_by_seq(changes):
    seen = {}
    for ch in changes:
        seen.setdefault(ch["seq"], ch)
    return [seen[s] for s in sorted(seen)]


def replay(table: dict, changes, fields_of, blocked: set, only_ops=("insert", "update", "delete")):
    """Apply changes in seq order to ``table`` (key -> tuple of set fields); returns the table."""
    table = dict(table)
    next_key = max(table, default=0)
    for ch in unique_by_seq(changes):
        op = ch["op"]
        if op not in only_ops:
            continue
        key = ch["key"]
        if op == "insert":
            ok, values = fields_of(ch)
            if ok:
                next_key += 1
                table[next_key] = values
        elif op == "update":
            ok, values = fields_of(ch)
            if ok and key in table:
                table[key] = values
        elif op == "delete":
            if key in table and key not in blocked:
                del table[key]
    return table


def today() -> dt.date:
    return dt.date(2025, 1, 1)

"""Plain-Python restatements used as brute-force checks on small tables."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

INT = re.compile(r"[+-]?[0-9]+")
DEC2 = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]{0,2})?|\.[0-9]{1,2})")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
LIMITS = {"payment_method": 50, "country": 50, "device": 50, "source": 30}
FIELDS = ["order_id", "customer_id", "order_time", "payment_method", "discount_pct", "subtotal_usd", "total_usd",
          "country", "device", "source"]


def _tokens(text: str):
    """Raw tokens split on commas outside quotes, or None when quoting is malformed."""
    out, cur, i = [], "", 0
    while i <= len(text):
        if i == len(text) or text[i] == ",":
            out.append(cur)
            cur = ""
            i += 1
            if i > len(text):
                break
            continue
        if text[i] == '"' and cur == "":
            j = i + 1
            while True:
                k = text.find('"', j)
                if k < 0:
                    return None
                if k + 1 < len(text) and text[k + 1] == '"':
                    j = k + 2
                    continue
                break
            cur = text[i:k + 1]
            i = k + 1
            if i < len(text) and text[i] != ",":
                return None
            continue
        if text[i] == '"':
            return None
        cur += text[i]
        i += 1
    return out


def parse_line(line: str):
    """(typed dict, None) for a good data line, or (None, reason) for a bad one."""
    text = line[:-1] if line.endswith("\r") else line
    text = text[1:] if text.startswith("﻿") else text
    toks = _tokens(text)
    if toks is None:
        return None, "bad_quoting"
    if len(toks) != 10:
        return None, "field_count"
    vals = []
    for t in toks:
        if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
            vals.append(t[1:-1].replace('""', '"'))
        elif t in ("", "\\N"):
            vals.append(None)
        else:
            vals.append(t)
    v = dict(zip(FIELDS, vals))
    if v["order_id"] is None:
        return None, "null_order_id"
    out = dict(v)
    for name in ("order_id", "customer_id"):
        if v[name] is not None:
            if not INT.fullmatch(v[name]) or not -2**63 <= int(v[name]) < 2**63:
                return None, f"bad_{name}"
            out[name] = int(v[name])
    if v["order_time"] is not None:
        try:
            if not TIME.fullmatch(v["order_time"]):
                raise ValueError
            out["order_time"] = dt.datetime.strptime(v["order_time"], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None, "bad_order_time"
    for name, digits in (("discount_pct", 3), ("subtotal_usd", 8), ("total_usd", 8)):
        if v[name] is not None:
            try:
                if not DEC2.fullmatch(v[name]):
                    raise InvalidOperation
                d = Decimal(v[name]).quantize(Decimal("0.01"))
                if abs(d) >= Decimal(10) ** digits:
                    raise InvalidOperation
                out[name] = d
            except InvalidOperation:
                return None, f"bad_{name}"
    for name, limit in LIMITS.items():
        if v[name] is not None and len(v[name]) > limit:
            return None, f"too_long_{name}"
    return out, None


def is_data(line_no: int, line: str) -> bool:
    text = line[:-1] if line.endswith("\r") else line
    text = text[1:] if text.startswith("﻿") else text
    return line_no != 1 and text != ""


"""Straightforward single-machine versions of the grouped algorithms, used as
yardsticks for the distributed implementations on small inputs."""

from __future__ import annotations

from fractions import Fraction


def lloyd_1d(values: list[int], k: int = 4, max_rounds: int = 100):
    """Deterministic 1-D k-means as specified: two starts, nearest centre with
    ties to the lower centre, empty clusters keep their centre, exact
    comparison of sum(S^2/n) between the starts (rank start wins ties).

    Returns a list of (centre, count, min, max) for non-empty clusters in
    ascending centre order."""
    distinct = sorted(set(values))
    n = len(distinct)
    lo, hi = distinct[0], distinct[-1]
    starts = [
        [float(distinct[((2 * j + 1) * n) // (2 * k)]) for j in range(k)],
        [float(lo) + float(hi - lo) * (2 * j + 1) / (2 * k) for j in range(k)],
    ]

    def assign(centres):
        out = []
        for v in values:
            best = 0
            for j in range(1, k):
                if abs(v - centres[j]) < abs(v - centres[best]):
                    best = j
            out.append(best)
        return out

    results = []
    for centres in starts:
        centres = list(centres)
        for _ in range(max_rounds):
            a = assign(centres)
            new = list(centres)
            for j in range(k):
                members = [v for v, c in zip(values, a) if c == j]
                if members:
                    new[j] = float(sum(members)) / float(len(members))
            if new == centres:
                break
            centres = new
        a = assign(centres)
        clusters = []
        score = Fraction(0)
        for j in range(k):
            members = [v for v, c in zip(values, a) if c == j]
            if members:
                s = sum(members)
                score += Fraction(s * s, len(members))
                clusters.append((centres[j], len(members), min(members), max(members)))
        results.append((score, clusters))
    rank_result, range_result = results
    return range_result[1] if range_result[0] > rank_result[0] else rank_result[1]


# ---------------------------------------------------------------------------
# Upload files, processed one at a time in plain Python.

import base64
import csv
import datetime as dt
import io
import re
from decimal import ROUND_HALF_UP, Decimal

REQUIRED = ["Company Code", "Order Number", "Employee", "Product", "Product Category",
            "Client", "Client City", "Sale Date Time", "Product Cost", "Discount Amount",
            "Amount", "Total", "Form of payment"]
LOAD = ["Company Code", "Employee", "Product Category", "Product", "Client", "Client City",
        "Sale Date Time", "Product Cost", "Amount", "Total"]
NAMED = ["Order Number", "Discount Amount", "Form of payment"]
_NUM = re.compile(r"[ \t\n\x0b\f\r]*([+-]?)([0-9]+)(?:[.,]([0-9]+))?[ \t\n\x0b\f\r]*")
_TIME = r"(?:[ T]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
_ISO = re.compile(r"\s*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _TIME + r"\s*", re.ASCII)
_SLASH = re.compile(r"\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME + r"\s*", re.ASCII)


def decode(payload):
    if payload is None or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", payload) or len(payload) % 4:
        return None, None
    raw = base64.b64decode(payload)
    try:
        return raw.decode("utf-8"), len(raw)
    except UnicodeDecodeError:
        return None, len(raw)


def records(text):
    if text.startswith("﻿"):
        text = text[1:]
    rows = list(csv.reader(io.StringIO(text, newline=""), delimiter=";", quotechar='"'))
    return [r for r in rows if r and not (len(r) == 1 and r[0].strip() == "")]


def numeric(v):
    return v is not None and _NUM.fullmatch(v) is not None


def measure(v):
    if not numeric(v):
        return None
    sign, whole, frac = _NUM.fullmatch(v).groups()
    d = Decimal(f"{sign}{whole}.{frac or '0'}").quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 16 else None


def whole_part(v):
    sign, whole, _ = _NUM.fullmatch(v).groups()
    return int(sign + whole)


def parse_time(v):
    if v is None:
        return None
    for rx, order in ((_ISO, (0, 1, 2)), (_SLASH, (2, 0, 1)), (_SLASH, (2, 1, 0))):
        m = rx.fullmatch(v)
        if not m:
            continue
        g = m.groups()
        y, mo, d = int(g[order[0]]), int(g[order[1]]), int(g[order[2]])
        h, mi, s = int(g[3] or 0), int(g[4] or 0), int(g[5] or 0)
        us = int((g[6] or "")[:6].ljust(6, "0"))
        try:
            return dt.datetime(y, mo, d, h, mi, s, us)
        except ValueError:
            continue
    return None


def round_minute(t):
    base = t.replace(second=0, microsecond=0)
    return base + dt.timedelta(minutes=1) if t.second >= 30 else base


def process(file_id, tenant, payload):
    """(state, message, typed lines with reasons) of one pending file."""
    text, n_bytes = decode(payload)
    rows = records(text) if text is not None else None
    header = rows[0] if rows else []
    data = rows[1:] if rows else []
    readable = text is not None and all(len(r) <= len(header) for r in data)
    if not readable or n_bytes == 0:
        return 109, [], header
    pos = {h: header.index(h) if h in header else None for h in REQUIRED}

    def get(r, h):
        i = pos[h]
        if i is None or i >= len(r) or r[i] == "":
            return None
        return r[i]
    n_bad = sum(1 for r in data for h in ("Total", "Amount", "Product Cost")
                if get(r, h) is not None and not numeric(get(r, h)))
    if any(h not in header for h in LOAD) or n_bad:
        return 113, [], header
    if len(header) < 12:
        return 110, [], header
    if not data:
        return 111, [], header
    if any(h not in header for h in NAMED):
        return 112, [], header
    if any(not numeric(get(r, "Order Number"))
           or (get(r, "Discount Amount") is not None and not numeric(get(r, "Discount Amount")))
           for r in data):
        return 114, [], header
    lines = []
    for i, r in enumerate(data, start=1):
        parsed = parse_time(get(r, "Sale Date Time"))
        when = round_minute(parsed) if parsed else None
        order = whole_part(get(r, "Order Number"))
        line = {
            "file_id": file_id, "line_no": i, "ExCompanyId": tenant,
            "CompanyCode": get(r, "Company Code"),
            "OrderNumber": order if -2**31 <= order < 2**31 else None,
            "Employee": get(r, "Employee"), "Product": get(r, "Product"),
            "ProductCategory": get(r, "Product Category"), "Client": get(r, "Client"),
            "ClientCity": get(r, "Client City"), "SaleDateTime": when,
            "ProductCost": measure(get(r, "Product Cost")),
            "DiscountAmount": measure(get(r, "Discount Amount")),
            "Amount": measure(get(r, "Amount")), "Total": measure(get(r, "Total")),
            "FormPayment": get(r, "Form of payment"),
        }
        texts = ["Employee", "Product", "ProductCategory", "Client", "ClientCity", "FormPayment"]
        if when is None:
            reason = "bad_timestamp"
        elif (when < dt.datetime(1900, 1, 1) or when > dt.datetime(2079, 6, 6, 23, 59)
              or line["OrderNumber"] is None):
            reason = "out_of_range"
        elif any(line[c] is None for c in ("ProductCost", "DiscountAmount", "Amount", "Total")):
            reason = "null_measure"
        elif (len(line["CompanyCode"] or "") > 6
              or any(len(line[c] or "") > 100 for c in texts)):
            reason = "too_long"
        else:
            reason = None
        line["reason"] = reason
        line["raw_line"] = ";".join(r)
        lines.append(line)
    return 1, lines, header

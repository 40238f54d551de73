"""Plain-Python versions of the export-line rules, used as independent checks."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

import numpy as np

from pestgrid.schema import CSV_NAMES, EXPORT_COLUMNS

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
TS12_RE = re.compile(r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([AaPp][Mm])$")
DATE_RE = re.compile(r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$")


def fields(line: str) -> list[str | None]:
    return [f if f != "" else None for f in next(csv.reader([line]))]


def to_int(v):
    if v is None or not INT_RE.match(v):
        return None
    n = int(v)
    return n if -2**31 <= n < 2**31 else None


def to_double(v):
    if v is None:
        return None
    if v == "NaN":
        return float("nan")
    return float(v) if DEC_RE.match(v) else None


def typed(line: str) -> tuple:
    f = fields(line) + [None] * 32
    out = []
    for i, (_, _, t) in enumerate(EXPORT_COLUMNS):
        kind = t.simpleString()
        out.append(to_int(f[i]) if kind == "int" else to_double(f[i]) if kind == "double" else f[i])
    return tuple(out)


def ts12(s):
    m = TS12_RE.match(s) if s is not None else None
    if not m:
        return None
    mo, d, y, h, mi, se, ap = m.groups()
    h, mi, se = int(h), int(mi), int(se)
    if not (1 <= h <= 12 and mi < 60 and se < 60):
        return None
    try:
        return dt.datetime(int(y), int(mo), int(d), h % 12 + (12 if ap.upper() == "PM" else 0), mi, se)
    except ValueError:
        return None


def tsd(s):
    m = DATE_RE.match(s) if s is not None else None
    if not m:
        return None
    mo, d, y = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d))
    except ValueError:
        return None


def malformed(rows: list[tuple]) -> dict[tuple, str]:
    """``(file_name, line_no) -> reason`` over ``(file_name, line_no, line)`` rows."""
    headers = {f: l for f, n, l in rows if n == 1}
    out = {}
    for f, n, line in rows:
        if n == 1:
            continue
        head = headers.get(f)
        hn = len(next(csv.reader([head]))) if head is not None else None
        fl = next(csv.reader([line]))
        reason = None
        if line == head:
            reason = "header"
        elif hn is not None and len(fl) < hn:
            reason = "short"
        elif hn is not None and len(fl) > hn:
            reason = "long"
        else:
            for i, (_, _, t) in enumerate(EXPORT_COLUMNS):
                kind = t.simpleString()
                v = fl[i] if i < len(fl) else ""
                if v != "" and kind == "int" and to_int(v) is None:
                    reason = "bad_number"
                    break
                if v != "" and kind == "double" and to_double(v) is None:
                    reason = "bad_number"
                    break
        if reason:
            out[(f, n)] = reason
    return out


def geo_records(rows: list[tuple]) -> list[dict]:
    """Geo-valid records bound by header names, with parsed date and Year (no year filter)."""
    headers = {f: [x.strip().lower() for x in l.split(",")] for f, n, l in rows if n == 1}
    out = []
    for f, n, line in rows:
        if n == 1:
            continue
        names = headers.get(f, [])
        fl = fields(line) + [None] * 32
        rec = {}
        for name in CSV_NAMES:
            key = name.strip().lower()
            rec[name] = fl[names.index(key)] if key in names else None
        lat, lon = to_double(rec["LATITUDE"]), to_double(rec["LONGITUDE"])
        if (rec["INSPECTION_DATE"] is None or rec["BOROUGH"] is None or rec["RESULT"] is None
                or lat is None or lon is None or lat == 0 or lon == 0):
            continue
        ts = ts12(rec["INSPECTION_DATE"])
        rec["Year"] = ts.year if ts else None
        rec["_lat"], rec["_lon"] = lat, lon
        out.append(rec)
    return out


def cell(x: float) -> float:
    return float(np.rint(x * 1000) / 1000) + 0.0


def is_num(x) -> bool:
    return x is not None and not (isinstance(x, float) and math.isnan(x))

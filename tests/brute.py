"""Plain-Python versions of the parsing rules, used as independent checks.

They work row by row on collected test tables, which is fine for the small
tables the tests use.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
import re

import numpy as np

from flightdeck.schema import (EVENT_FIELDS, FLAG_FIELDS, FLIGHT_COLUMNS, FLOAT_FIELDS,
                               RAW_TO_FLIGHT, USED_RAW_FIELDS)
from pyspark.sql import types as T

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def fields(line: str) -> list[str]:
    rows = list(csv.reader([line]))
    return rows[0] if rows else []


def text(v: str):
    return None if v == "" else v


def is_number(v) -> bool:
    return v is not None and NUMBER.fullmatch(v) is not None


def strict_date(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date(int(v[:4]), int(v[5:7]), int(v[8:10]))
    except ValueError:
        return None


def f32(v):
    return float(np.float32(float(v))) if is_number(v) else None


def flag(v):
    return int(math.trunc(float(v))) if is_number(v) else None


def parse_files(lines):
    """Per-file checks, per-line rejects and raw rows from (file_name, line_no, line) tuples."""
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, {})[n] = line
    checks, rejects, raw_rows = [], [], []
    for f, content in by_file.items():
        header = content.get(1)
        names = [text(x) for x in fields(clean(header))] if header is not None else []
        missing = sorted(set(USED_RAW_FIELDS) - set(names))
        accepted = not missing
        data = [(n, clean(l)) for n, l in sorted(content.items()) if n > 1]
        data = [(n, l) for n, l in data if l != ""]
        bad_count = 0
        for n, l in data:
            if not accepted:
                continue
            fs = fields(l)
            if len(fs) != len(names):
                bad_count += 1
                rejects.append((f, n, len(fs), True, None, None))
                continue
            row = {name: text(fs[names.index(name)]) for name in USED_RAW_FIELDS}
            bad_date = strict_date(row["FlightDate"]) is None
            bad_number = any(row[c] is not None and not is_number(row[c])
                             for c in FLOAT_FIELDS + FLAG_FIELDS)
            if bad_date or bad_number:
                rejects.append((f, n, len(fs), False, bad_date, bad_number))
            raw_rows.append((f, n, row))
        checks.append((f, accepted, missing, len(data), bad_count if accepted else None))
    return checks, rejects, raw_rows


def typed(row: dict):
    types = dict(FLIGHT_COLUMNS)
    out = {}
    for raw, name in RAW_TO_FLIGHT:
        v = row[raw]
        kind = types[name]
        if name == "fl_date":
            out[name] = strict_date(v)
        elif isinstance(kind, T.FloatType):
            out[name] = f32(v)
        elif isinstance(kind, T.IntegerType):
            out[name] = flag(v)
        else:
            out[name] = v
    d = out["fl_date"]
    if d is None:
        return None
    out.update(year=d.year, month=d.month, dayofmonth=d.day, dayofweek=d.isoweekday() % 7 + 1)
    a = out["arr_delay"]
    out["is_delay"] = None if a is None else int(a > 0)
    return tuple(out[n] for n, _ in FLIGHT_COLUMNS)


def decode(value):
    """(reason, fields) of one message value: reason NULL when accepted."""
    if value is None:
        return "null_value", None
    try:
        s = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    def strict(token):
        raise ValueError(f"not JSON: {token}")

    try:
        obj = json.loads(s, parse_constant=strict)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    out = []
    for j, _, kind, _ in EVENT_FIELDS:
        v = obj.get(j)
        if isinstance(kind, T.StringType):
            out.append(v if isinstance(v, str) else None)
        elif isinstance(kind, T.FloatType):
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            out.append(float(np.float32(v)) if ok and math.isfinite(float(np.float32(v))) else None)
        else:
            ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
            out.append(v if ok else None)
    return None, out

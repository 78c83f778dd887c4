"""Plain-Python statements of the ingest rules, used as oracles on small inputs.

Written independently of the Spark expressions: a character-level CSV tokenizer and the
standard ``json`` module, with date and time checks through ``datetime``.
"""

from __future__ import annotations

import datetime as dt
import json
import re

INT_RE = re.compile(r"-?[0-9]+")
DEC_RE = re.compile(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def split_fields(line: str) -> list[str]:
    """Split on commas outside double quotes; a quoted field must end at a comma or line end."""
    fields, i, n = [], 0, len(line)
    while True:
        j = i
        while j < n and line[j] == " ":
            j += 1
        if j < n and line[j] == '"':
            k = j + 1
            while k < n:
                if line[k] == '"':
                    if k + 1 < n and line[k + 1] == '"':
                        k += 2
                        continue
                    break
                k += 1
            if k < n:  # closing quote at k
                m = k + 1
                while m < n and line[m] == " ":
                    m += 1
                if m == n or line[m] == ",":
                    fields.append(line[i:m])
                    if m == n:
                        return fields
                    i = m + 1
                    continue
        end = line.find(",", i)
        if end < 0:
            fields.append(line[i:])
            return fields
        fields.append(line[i:end])
        i = end + 1


def field_value(raw: str):
    t = raw.strip(" ")
    if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
        return t[1:-1].replace('""', '"')
    if t in ("", "NULL"):
        return None
    return t


def to_int(t: str):
    if not INT_RE.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def to_double(t: str):
    return float(t) if DEC_RE.fullmatch(t) else None


def to_date(t: str):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", t)
    if m:
        y, mo, d = int(m[1]), int(m[2]), int(m[3])
    else:
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
        if not m:
            return None
        mo, d, y = int(m[1]), int(m[2]), int(m[3])
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def to_timestamp(t: str):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})", t)
    try:
        if m:
            return dt.datetime(*(int(x) for x in m.groups()), tzinfo=dt.timezone.utc)
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2}) (AM|PM)", t)
        if not m:
            return None
        h = int(m[4])
        if not 1 <= h <= 12:
            return None
        h = h % 12 + (12 if m[7] == "PM" else 0)
        return dt.datetime(int(m[3]), int(m[1]), int(m[2]), h, int(m[5]), int(m[6]), tzinfo=dt.timezone.utc)
    except ValueError:
        return None


CONVERT = {"integer": to_int, "double": to_double, "date": to_date, "timestamp": to_timestamp, "string": lambda t: t}


def parse_csv_line(line: str, types: list[str]):
    """(values, corrupted) for one data line, or None when the line gives no row."""
    body = line[:-1] if line.endswith("\r") else line
    if body == "":
        return None
    raw = split_fields(body)
    if len(raw) != len(types):
        return [None] * len(types), body
    values = []
    for r, t in zip(raw, types):
        v = field_value(r)
        if v is None:
            values.append(None)
            continue
        c = CONVERT[t](v)
        if c is None:
            return [None] * len(types), body
        values.append(c)
    return values, None


def parse_json_line(line: str, fields: list[tuple[str, str]], null_token: str | None = None):
    """List of (element, values, corrupt) for one JSON line; empty list for an empty line."""
    body = line.strip()
    if body == "":
        return []
    if body.endswith(","):
        body = body[:-1].rstrip()

    def reject_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    try:
        doc = json.loads(body, object_pairs_hook=reject_dupes)
    except ValueError:
        return [(1, [None] * len(fields), True)]
    items = doc if isinstance(doc, list) else [doc]
    if not isinstance(doc, (list, dict)):
        return [(1, [None] * len(fields), True)]
    out = []
    for i, item in enumerate(items, start=1):
        if not isinstance(item, dict):
            out.append((i, [None] * len(fields), True))
            continue
        vals, bad = [], False
        for name, typ in fields:
            v = item.get(name)
            if v is None or (null_token is not None and v == null_token):
                vals.append(None)
                continue
            if typ == "integer":
                ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
                vals.append(v if ok else None)
            elif typ == "date":
                m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", v) if isinstance(v, str) else None
                try:
                    d = dt.date(2000 + int(m[3]), int(m[1]), int(m[2])) if m else None
                except ValueError:
                    d = None
                ok = d is not None
                vals.append(d)
            else:
                ok = not isinstance(v, (dict, list))
                vals.append(v if isinstance(v, str) else json.dumps(v) if ok else None)
            bad = bad or not ok
        out.append((i, [None] * len(fields) if bad else vals, bad))
    return out

"""Plain-Python statements of the rules, used as brute-force expectations in tests."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

HEADER = "date,film_id,user_id,rate"
DATE_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):([0-5]\d):([0-5]\d))?\Z", re.ASCII)
INT_RE = re.compile(r"^-?[0-9]+\Z")
UTC = dt.timezone.utc


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def decode(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")


def strip_cr(s):
    return s[:-1] if s.endswith("\r") else s


def parse_date(f):
    if f is None:
        return None
    m = DATE_RE.match(f)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(x) if x is not None else 0 for x in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s, tzinfo=UTC)
    except ValueError:
        return None


def parse_int(f):
    if f is None or not INT_RE.match(f):
        return None
    v = int(f)
    return v if -2 ** 31 <= v < 2 ** 31 else None


def parse_line(line):
    """(date, film_id, user_id, rate) of one cleaned line."""
    if line is None:
        return (None, None, None, None)
    parts = line.split(",") + [None] * 4
    return (parse_date(parts[0]), parse_int(parts[1]), parse_int(parts[2]), parse_int(parts[3]))


def parse_payload(value):
    text = decode(value)
    if text is None:
        return (None, None, None, None)
    return parse_line(strip_cr(text.split("\n", 1)[0]))


def titles(lines):
    """film_id -> (release_year, title) by the title-file rules."""
    best = {}
    for row in lines:
        text = strip_cr(bytes(row["line"]).decode("latin-1"))
        parts = text.split(",", 2)
        raw_id = parts[0]
        if not re.fullmatch(r"[0-9]+", raw_id, re.ASCII):
            continue
        fid = int(raw_id)
        if fid >= 2 ** 31:
            continue
        year = parts[1] if len(parts) > 1 else None
        year = int(year) if year is not None and re.fullmatch(r"[0-9]+", year, re.ASCII) and int(year) < 2 ** 31 else None
        title = parts[2] if len(parts) > 2 else None
        if title is not None and len(title) >= 2 and title[0] == '"' and title[-1] == '"':
            title = title[1:-1].replace('""', '"')
        if title == "":
            title = None
        key = (title is None, title or "", row["line_no"])
        if fid not in best or key < best[fid][0]:
            best[fid] = (key, year, title)
    return {fid: (v[1], v[2]) for fid, v in best.items()}


def window_start(d, days=30):
    length = days * 86400
    s = int(d.timestamp()) if d.tzinfo else int(d.replace(tzinfo=UTC).timestamp())
    return s - s % length


def window_scores(ratings, title_map, days=30):
    """{(window_start, film_id): (title, sum, count, distinct)} of usable titled ratings."""
    acc = {}
    for d, film, _user, rate in ratings:
        if d is None or film is None or film not in title_map:
            continue
        k = (window_start(d, days), film)
        s, n, rates = acc.get(k, (None, 0, set()))
        if rate is not None:
            s = rate if s is None else s + rate
            rates.add(rate)
        acc[k] = (s, n + 1, rates)
    return {k: (title_map[k[1]][1], s, n, len(r)) for k, (s, n, r) in acc.items()}

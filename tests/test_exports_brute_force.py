"""The export reports against a plain-Python version of the whole pipeline."""

import calendar
import csv
import datetime as dt
import io
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from postingkit import jobs
from postingkit.functions.text import snake_case
from postingkit.plans import exports as E
from postingkit.plans import postings as P

DATE_TEXT = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[T ].*)?$", re.S)


def parse_date(text):
    if text is None:
        return None
    m = DATE_TEXT.match(text.strip())
    if not m:
        return None
    y, mo, d = (int(g) for g in m.groups())
    if not (1 <= mo <= 12 and 1 <= d <= calendar.monthrange(y, mo)[1]):
        return None
    return dt.date(y, mo, d)


def number(text, kind):
    if text is None:
        return None
    t = text.strip()
    if kind is float:
        if t.lower() == "nan":
            return math.nan
        try:
            return float(t)
        except ValueError:
            return None
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


def stamp(text):
    if text is None:
        return None
    return dt.datetime.strptime(text.strip(), "%Y-%m-%dT%H:%M:%S.%f")


def records(content):
    if content.startswith("\ufeff"):
        content = content[1:]
    rows = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    names = [E.EXPORT_RENAMES.get(snake_case(h), snake_case(h)) for h in rows[0]]
    for rec in rows[1:]:
        raw = {n: (v if v != "" else None) for n, v in zip(names, rec)}
        typed = dict(raw)
        typed["job_id"] = number(raw["job_id"], int)
        typed["num_positions"] = number(raw["num_positions"], int)
        typed["salary_range_from"] = number(raw["salary_range_from"], float)
        typed["salary_range_to"] = number(raw["salary_range_to"], float)
        typed["posting_updated"] = stamp(raw["posting_updated"])
        typed["process_date"] = stamp(raw["process_date"])
        yield tuple(typed[c] for c in P.POSTING_COLUMNS)


def missing(x):
    return x is None or (isinstance(x, float) and math.isnan(x))


def reason(row):
    r = dict(zip(P.POSTING_COLUMNS, row))
    if parse_date(r["posting_date"]) is None:
        return "bad_posting_date"
    if missing(r["salary_range_from"]):
        return "missing_salary_from"
    if missing(r["salary_range_to"]):
        return "missing_salary_to"
    if r["salary_range_to"] < r["salary_range_from"]:
        return "inverted_salary_range"
    return None


def nan_key(row):
    return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in row)


@pytest.fixture(scope="module")
def brute(spark, odd_dir):
    exports = spark.read.parquet(f"{odd_dir}/posting_exports.parquet").collect()
    distinct = {}
    for e in exports:
        for row in records(e["content"]):
            distinct.setdefault(nan_key(row), row)
    rows = list(distinct.values())
    kept = [r for r in rows if reason(r) is None]
    rejected = [(r, reason(r)) for r in rows if reason(r) is not None]
    return kept, rejected


def half_up(values):
    exact = sum(Decimal(repr(v)) for v in values) / len(values)
    return float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_export_top_categories(spark, odd_dir, brute):
    kept, _ = brute
    groups = {}
    for r in kept:
        d = dict(zip(P.POSTING_COLUMNS, r))
        groups.setdefault(d["job_category"], []).append((d["salary_range_from"] + d["salary_range_to"]) / 2)
    ranked = sorted(groups.items(), key=lambda kv: (-len(kv[1]), kv[0] is None, kv[0] or ""))[:10]
    want = [(k, len(v), half_up(v)) for k, v in ranked]
    got = [tuple(r) for r in jobs.export_top_categories(spark, odd_dir).collect()]
    assert got == want


def test_export_rejected_records(spark, odd_dir, brute):
    _, rejected = brute
    got = sorted(((r["job_id"], r["posting_type"], r["posting_updated"], r["reason"])
                  for r in jobs.export_rejected_records(spark, odd_dir).collect()), key=str)
    want = sorted(((dict(zip(P.POSTING_COLUMNS, r))["job_id"], dict(zip(P.POSTING_COLUMNS, r))["posting_type"],
                    dict(zip(P.POSTING_COLUMNS, r))["posting_updated"], why) for r, why in rejected), key=str)
    assert got == want


def test_export_kpi_report_rows(spark, odd_dir, brute):
    kept, _ = brute
    got = jobs.export_kpi_report(spark, odd_dir)
    assert len(got.columns) == 28
    rows = got.select("job_id", "posting_type", "posting_updated", "posting_date", "avg_salary", "edu_rank").collect()
    want = []
    for r in kept:
        d = dict(zip(P.POSTING_COLUMNS, r))
        want.append((d["job_id"], d["posting_type"], d["posting_updated"], parse_date(d["posting_date"]),
                     (d["salary_range_from"] + d["salary_range_to"]) / 2))
    assert sorted((tuple(x[:5]) for x in rows), key=str) == sorted(want, key=str)

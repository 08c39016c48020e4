"""Shifts in pay levels and wrong pay units, against searches of all possibilities on made-up rows."""

import datetime as dt
import math
import random
from itertools import combinations
from statistics import mean, median_low

import pytest

from postingkit.plans.pay_shifts import pay_shifts
from postingkit.plans.pay_units import wrong_pay_units


def _least_cost(rows):
    """Every way to cut the months into periods."""
    months = sorted({m for m, _ in rows})
    pay = [x for _, x in rows]
    spread = lambda xs: sum((x - mean(xs)) ** 2 for x in xs)
    best = None
    for count in range(len(months)):
        for cuts in combinations(months[1:], count):
            periods = [[x for m, x in rows if a <= m < b] for a, b in zip([months[0], *cuts], [*cuts, dt.date.max])]
            cost = sum(map(spread, periods)) + count * 4 * math.log(len(pay)) * spread(pay) / len(pay)
            if best is None or cost < best[0] - 1e-6 * max(1e-9, spread(pay)):
                best = cost, [(c, mean(a), mean(b)) for c, a, b in zip(cuts, periods, periods[1:])]
    return best[1]


def test_shifts_are_those_of_least_cost(spark):
    chance = random.Random(11)
    agencies, levels = {}, [50_000, 90_000, 60_000]
    for name in ["a", "b", "c", "d", None]:
        agencies[name] = [
            (dt.date(2020 + m // 12, m % 12 + 1, 1), levels[m // 3] + chance.gauss(0, 9000 if name in ("a", None) else 2000))
            for m in range(9) for _ in range(chance.randint(0, 20))
        ]
    agencies["flat"] = [(dt.date(2020, m, 1), 0.1 + 0.2) for m in range(1, 9) for _ in range(3)]
    agencies["one"] = [(dt.date(2020, 1, 1), 5.0)]
    rows = [(a, m.replace(day=chance.randint(1, 28)), x) for a, some in agencies.items() for m, x in some] + [("one", dt.date(2021, 1, 1), None)]
    df = spark.createDataFrame(rows, "agency string, posting_date date, annual double")
    got = sorted(map(tuple, pay_shifts(df).collect()), key=str)
    want = sorted(((a, *s) for a, some in agencies.items() for s in _least_cost(some)), key=str)
    assert len(want) >= 6 and [r[:2] for r in got] == [r[:2] for r in want]
    assert all(r[2:] == pytest.approx(w[2:]) for r, w in zip(got, want))
    assert pay_shifts(df.limit(0)).count() == 0


def test_wrong_units_are_those_of_a_search_of_all_units(spark):
    chance = random.Random(12)
    typical = {"Annual": 80_000, "Hourly": 40, "Daily": 300, "Weekly": 1500, "Zero": 0}
    rows = [(i, "x", 1, u, 1.0 * m * chance.choice([0.2, 0.25, 0.7, 1, 1, 1, 1.3, 4, 5, 0.004, 2000])) for i in range(400) for u, m in typical.items()]
    rows += [(999, "x", 1, "Hourly", -5.0), (999, "y", 1, "Hourly", float("inf"))]
    medians = {u: median_low(x for *_, v, x in rows if v == u) for u in typical}
    want = set()
    for *key, unit, pay in rows:
        fitting = {u: max(pay / m, m / pay) for u, m in medians.items() if m > 0 and pay > 0 and m / 4 <= pay <= m * 4}
        if fitting and unit not in fitting:
            want.add((*key, unit, pay, min(fitting, key=lambda u: (fitting[u], u))))
    df = spark.createDataFrame(rows, "job_id long, posting_type string, posting_updated int, salary_frequency string, avg_salary double")
    got = wrong_pay_units(df).collect()
    assert len(want) > 100 and {tuple(r) for r in got} == want

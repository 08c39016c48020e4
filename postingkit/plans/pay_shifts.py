"""Months in which an agency's pay level shifts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs that differ by less than this share of an agency's whole spread count as equal.
EQUAL = 1e-10


def _shifts(months: pd.DataFrame) -> pd.DataFrame:
    """Cut one agency's months into periods of least cost; one row per month, of which there are few."""
    months = months.sort_values("month")
    sums = np.concatenate([np.zeros((1, 3)), months[["n", "total", "squares"]].to_numpy(float).cumsum(axis=0)])
    spread = lambda n, total, squares: squares - total**2 / n
    whole = max(0.0, spread(*sums[-1]))
    each, equal = 4 * np.log(sums[-1, 0]) * whole / sums[-1, 0], EQUAL * whole
    best: list[tuple[float, tuple[int, ...]]] = [(-each, ())]  # the first period is no shift
    for end in range(1, len(sums)):
        inner = spread(*(sums[end] - sums[:end]).T)
        cost = np.array([c for c, _ in best]) + inner + each
        ways = [(*best[i][1], i) for i in np.flatnonzero(cost <= cost.min() + equal)]
        best.append((cost.min(), min(ways, key=lambda w: (len(w), w))))
    starts = best[-1][1]
    means = [(sums[b] - sums[a])[1] / (sums[b] - sums[a])[0] for a, b in zip(starts, [*starts[1:], len(months)])]
    rows = [(months["agency"].iloc[0], months["month"].iloc[s], a, b) for s, a, b in zip(starts[1:], means, means[1:])]
    out = pd.DataFrame(rows, columns=["agency", "month", "mean_before", "mean_after"])
    out[["mean_before", "mean_after"]] += months["base"].iloc[0]
    return out


def pay_shifts(rows: DataFrame) -> DataFrame:
    """Shifts in the level of ``annual`` pay by ``agency``: their ``month``, and the mean pay before and from it.

    An agency's months are cut so that the squared differences from each period's mean, plus
    ``4 * ln(n) * variance`` for every shift, add up to the least, with fewer and then earlier shifts where
    that is equal.  Spark reduces the rows to sums for each month; only these meet in one place.
    """
    month = F.trunc("posting_date", "month")
    base = rows.groupBy("agency").agg(F.min("annual").alias("base")).withColumnRenamed("agency", "_agency")
    # Differences from a common level keep their digits when they are squared.
    off = F.col("annual") - F.col("base")
    near = rows.where("annual is not null").join(base, rows["agency"].eqNullSafe(base["_agency"]))
    sums = near.groupBy("agency", month.alias("month"), "base").agg(
        F.count(F.lit(1)).alias("n"), F.sum(off).alias("total"), F.sum(off * off).alias("squares")
    )
    return sums.groupBy("agency").applyInPandas(_shifts, "agency string, month date, mean_before double, mean_after double")

"""How much more each education level pays than none named, within the same job category."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingkit.plans import postings as P


def _relative_amounts(levels: list[str], shared: dict[tuple[str, str], float], over: dict[str, float], base: str) -> dict[str, float]:
    """Least-squares amounts of the levels relative to ``base``, for those that chains of shared categories link to it."""
    linked, size = {base}, 0
    while len(linked) > size:
        size = len(linked)
        linked |= {b for (a, b), n in shared.items() if a in linked and n > 0}
    others = sorted(linked - {base})
    total = {a: sum(n for (x, b), n in shared.items() if x == a and b != a) for a in levels}
    matrix = np.array([[total[a] if a == b else -shared.get((a, b), 0) for b in others] for a in others]).reshape(len(others), -1)
    found = np.linalg.solve(matrix, np.array([over[a] for a in others])) if others else []
    return {base: 0.0} | dict(zip(others, map(float, found)))


def education_pay_premium(rows: DataFrame) -> DataFrame:
    """``postings`` and ``premium`` of each ``education_level``, from ``annual`` pay by ``job_category``.

    Pay is explained by an amount for the level and one for the category, with the least squared
    error; ``premium`` is the level's amount less that of ``Other``.  It is NULL where no chain of categories links
    the two.  Spark counts which levels share categories, which leaves an equation for each level: there are
    as many as education labels, and they are solved at once.
    """
    spark = rows.sparkSession
    cells = rows.where("annual is not null").groupBy("job_category", "education_level").agg(
        F.count(F.lit(1)).alias("n"), F.sum("annual").alias("pay")
    )
    each = F.struct("education_level", "n", "pay")
    by_category = cells.groupBy("job_category").agg(F.collect_list(each).alias("cells"), F.sum("n").alias("size"), F.sum("pay").alias("total"))
    one = by_category.select("*", F.explode("cells").alias("a"))
    over = F.sum(F.col("a.pay") - F.col("a.n") * F.col("total") / F.col("size")).alias("over")
    levels = one.groupBy("a.education_level").agg(F.sum("a.n").alias("postings"), over).collect()
    pairs = one.select("a", "size", F.explode("cells").alias("b"))
    shared = pairs.groupBy(F.col("a.education_level").alias("x"), F.col("b.education_level").alias("y")).agg(
        F.sum(F.col("a.n") * F.col("b.n") / F.col("size")).alias("n")
    ).collect()
    names = [r["education_level"] for r in levels]
    base = P.EDUCATION_DEFAULT
    amounts = {}
    if base in names:
        amounts = _relative_amounts(names, {(r["x"], r["y"]): r["n"] for r in shared}, {r["education_level"]: r["over"] for r in levels}, base)
    out = [(r["education_level"], r["postings"], amounts.get(r["education_level"])) for r in levels]
    return spark.createDataFrame(out, "education_level string, postings long, premium double")

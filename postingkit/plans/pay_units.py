"""Postings whose pay is probably stated in the wrong unit."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingkit.operators.aggregates import lower_median_exact
from postingkit.plans import postings as P


def wrong_pay_units(enriched: DataFrame, factor: float = 4.0) -> DataFrame:
    """Postings that don't fit their ``salary_frequency`` but fit another one, with the likeliest as ``likely_frequency``.

    Pay fits a unit if it is within ``factor`` times the unit's median, either way.  Of several units the
    nearest by ratio is the likeliest, ties by name.  Medians are looked up by their order of magnitude, so
    postings only meet the units that are near their pay.
    """
    if not factor > 1:
        raise ValueError("factor must be above 1")
    rows = enriched.select(*P.VERSION_KEY, "salary_frequency", "avg_salary")
    typical = lower_median_exact(rows, "salary_frequency", "avg_salary", out="typical").where("typical > 0")
    size = lambda c: F.floor(F.log(c) / math.log(factor))
    fits = (F.col("avg_salary") >= F.col("typical") / factor) & (F.col("avg_salary") <= F.col("typical") * factor)
    units = typical.select(F.col("salary_frequency").alias("likely_frequency"), "typical")
    around = F.explode(F.array(*[size("typical") + i for i in (-2, -1, 0, 1, 2)])).alias("size")
    paid = rows.where("avg_salary > 0").withColumn("size", size("avg_salary"))
    candidates = paid.join(units.select("*", around), "size").where(fits)
    ratio = F.greatest(F.col("avg_salary") / F.col("typical"), F.col("typical") / F.col("avg_salary"))
    best = candidates.groupBy(*P.VERSION_KEY, "salary_frequency", "avg_salary").agg(
        F.bool_or(F.col("likely_frequency") == F.col("salary_frequency")).alias("own"),
        F.min(F.struct(ratio.alias("ratio"), "likely_frequency")).alias("best"),
    )
    return best.where(~F.coalesce("own", F.lit(False))).select(*P.VERSION_KEY, "salary_frequency", "avg_salary", "best.likely_frequency")

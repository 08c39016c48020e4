"""Placing events among ordered moments, without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000


def count_before(events: DataFrame, time: str, moments: DataFrame, moment: str, out: str) -> DataFrame:
    """Add ``out``: how many rows of ``moments`` lie before ``time``; NULL times come after all of them.

    ``time`` and ``moment`` are timestamps.  Both tables are put in one order hour by hour and
    the moments counted on the way.  The counts of whole hours, of which there are few
    whatever the size of the tables, are then carried forward.
    """
    hour = lambda c: F.floor(F.unix_micros(c) / _HOUR)
    marks = moments.select(F.col(moment).alias("_time"), F.lit(1).alias("_mark")).where("_time is not null")
    rows = events.select("*", F.col(time).alias("_time"), F.lit(0).alias("_mark"))
    both = rows.unionByName(marks, allowMissingColumns=True).withColumn("_hour", hour("_time"))
    so_far = Window.partitionBy("_hour").orderBy(F.col("_time"), F.col("_mark")).rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("_within", F.sum("_mark").over(so_far)).where("_mark = 0")
    earlier = Window.orderBy(F.col("_hour").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy("_hour").agg(F.sum("_mark").alias("_marks"))
    hours = hours.select(F.col("_hour").alias("_h"), F.coalesce(F.sum("_marks").over(earlier), F.lit(0)).alias("_before"))
    placed = within.join(hours, within["_hour"].eqNullSafe(hours["_h"]))
    return placed.select(*events.columns, (F.col("_before") + F.col("_within")).alias(out))


def carried_forward(changes: DataFrame, key: str, step: str, last: int | Column) -> DataFrame:
    """Repeat each row of ``changes`` for all steps from its own up to the next one of its ``key``, or to ``last``, exclusive."""
    following = F.lead(step).over(Window.partitionBy(key).orderBy(step))
    until = F.coalesce(following, last if isinstance(last, Column) else F.lit(last)) - 1
    rows = changes.withColumn("_until", until).where(F.col(step) <= F.col("_until"))
    return rows.withColumn(step, F.explode(F.sequence(step, "_until"))).drop("_until")

"""How many jobs are open to applicants, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingkit.functions.dates import parse_iso_date, parse_month_name_date


def open_jobs_by_month(current: DataFrame) -> DataFrame:
    """Jobs open in each month and agency, from the current version of every posting.

    ``open_jobs`` counts jobs with a posting that states its end and is open on any day of
    the month; ``open_ended_jobs`` those with a posting that states none and has started.
    A job may count in both.  Months end with that of the latest posting date.

    A posting without an end stays open, so only its first month is counted, and a
    running total per agency gives the months after it.
    """
    end = F.coalesce(parse_iso_date("post_until"), parse_month_name_date("post_until"))
    rows = current.select("job_id", "agency", parse_iso_date("posting_date").alias("start"), end.alias("end"))
    rows = rows.where("start is not null").withColumn("month", F.trunc("start", "month"))
    last = rows.agg(F.max("month")).scalar()
    months = lambda until: F.explode(F.sequence(F.col("month"), F.greatest("month", until), F.expr("interval 1 month")))

    stated = rows.where(F.col("end") >= F.col("start")).withColumn("last", last)
    each = stated.select("job_id", "agency", months(F.least(F.trunc("end", "month"), F.col("last"))).alias("month"))
    closing = each.distinct().groupBy("month", "agency").agg(F.count(F.lit(1)).alias("open_jobs"))

    first = rows.where("end is null").groupBy("agency", "job_id").agg(F.min("month").alias("month"))
    starts = first.groupBy("agency", "month").agg(F.count(F.lit(1)).alias("n"))
    by_month = Window.partitionBy("agency").orderBy("month")
    running = starts.select(
        "agency", "month", F.sum("n").over(by_month).alias("open_ended_jobs"), F.lead("month").over(by_month).alias("next")
    ).withColumn("last", last)
    lasting = running.select(
        "agency", "open_ended_jobs", months(F.coalesce(F.add_months("next", -1), F.col("last"))).alias("month")
    )
    both = closing.unionByName(lasting, allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return both.groupBy("month", "agency").agg(total("open_jobs"), total("open_ended_jobs"))


def days_open(current: DataFrame, by: str) -> DataFrame:
    """How long postings stay open in each group ``by``: the share still open after each number of days.

    Postings that are open on the last day, the latest posting date, count for as long as
    they were seen (a product-limit estimate): ``at_risk`` were open for ``days`` or
    longer, ``ended`` of them ended then, and ``share_open`` multiplies the shares that stayed.
    """
    end = F.coalesce(parse_iso_date("post_until"), parse_month_name_date("post_until"))
    rows = current.select(by, parse_iso_date("posting_date").alias("start"), end.alias("end")).where("start is not null")
    last = rows.agg(F.max("start")).scalar()
    rows = rows.where("end is null or end >= start").withColumn("closed", F.coalesce(F.col("end") <= last, F.lit(False)))
    days = F.datediff(F.when(F.col("closed"), F.col("end")).otherwise(last), "start").alias("days")
    counts = rows.groupBy(by, days).agg(F.count(F.lit(1)).alias("n"), F.count_if("closed").alias("ended"))
    upwards, downwards = Window.partitionBy(by).orderBy("days"), Window.partitionBy(by).orderBy(F.desc("days"))
    at_risk = counts.withColumn("at_risk", F.sum("n").over(downwards))
    share = F.product(1 - F.col("ended") / F.col("at_risk")).over(upwards).alias("share_open")
    return at_risk.select(by, "days", "at_risk", "ended", share).where("ended > 0")

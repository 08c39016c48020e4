"""Reports as they stood at earlier moments, from the posting versions valid and loaded by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingkit.functions.numbers import beyond_sum, exact_decimal, exact_sum, mean_of_sums, round_half_up
from postingkit.operators.asof import carried_forward, count_before
from postingkit.plans import postings as P
from postingkit.sinks.tables import run_folder, write_table


def version_periods(postings: DataFrame) -> DataFrame:
    """Rows that ever were the current version of their posting, with the time ``until`` which they were.

    A version is current from its ``process_date`` on, unless a later one was loaded
    before or with it.
    """
    by_load = Window.partitionBy("job_id", "posting_type").orderBy("process_date", F.desc("posting_updated"))
    newest = F.max("posting_updated").over(by_load.rowsBetween(Window.unboundedPreceding, -1))
    taken = postings.withColumn("_newest", newest).where("_newest is null or posting_updated > _newest").drop("_newest")
    return taken.withColumn("until", F.lead("process_date").over(by_load))


def top_categories_by_export(postings: DataFrame, exports: DataFrame, k: int = P.TOP_K) -> DataFrame:
    """The ``k`` largest job categories, with their mean salary, as of the time each export was written.

    Each version enters its category at the first export after it became current and leaves
    it at the first one after its end, so a version costs two rows however many exports see it.
    """
    spark = postings.sparkSession
    folder = run_folder(spark, "top_categories_by_export")
    times = exports.select("exported_at").distinct()
    numbered = count_before(times.withColumnRenamed("exported_at", "time"), "time", times, "exported_at", "export")
    numbered = write_table(numbered, f"{folder}/exports")
    total = numbered.count()

    periods = P.enrich_postings(P.clean_postings_rows(version_periods(P.postings_for(postings, ["job_category", "process_date"]))))
    entries = periods.select("job_category", "avg_salary", F.explode(F.array(
        F.struct(F.col("process_date").alias("time"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("time"), F.lit(-1).alias("sign")),
    )).alias("entry")).select("job_category", "avg_salary", "entry.*")
    placed = count_before(entries, "time", numbered, "time", "export")
    signed = F.col("avg_salary") * F.col("sign")
    changes = placed.where(F.col("export") < total).groupBy("job_category", "export").agg(
        F.sum("sign").alias("n"), exact_sum(signed).alias("exact"), beyond_sum(signed).alias("beyond"),
        F.sum(F.when(exact_decimal(signed).isNull(), F.col("sign")).otherwise(0)).alias("n_beyond"),
    )
    so_far = Window.partitionBy("job_category").orderBy("export").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.select("job_category", "export", *[F.sum(c).over(so_far).alias(c) for c in ("n", "exact", "beyond", "n_beyond")])
    beyond = F.when(F.col("n_beyond") == 0, 0.0).otherwise(F.col("beyond"))
    mean = round_half_up(mean_of_sums("exact", beyond, "n"))
    tables = carried_forward(running, "job_category", "export", total).where("n > 0")
    tables = tables.select("export", "job_category", F.col("n").alias("job_count"), mean.alias("avg_sal"))
    largest = Window.partitionBy("export").orderBy(F.desc("job_count"), F.col("job_category").asc_nulls_last())
    top = tables.withColumn("place", F.row_number().over(largest)).where(F.col("place") <= k)
    named = exports.select("export_id", F.col("exported_at").alias("time")).join(numbered, "time")
    return named.join(top, "export").select("export_id", "job_category", "job_count", "avg_sal")

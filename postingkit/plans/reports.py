"""End-to-end KPI reports: prepare the enriched table once, cache it, produce the KPIs.

The enriched table is persisted (memory, spilling to disk) for the duration of
the report, every KPI is computed from that one cached table, and the cache is
released when the report ends -- also when a KPI fails.  Results are written to
the run's folder, so they stay valid after the cache is gone and a lost executor
only costs a recomputation of its own partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingkit.plans import exports as E
from postingkit.plans import postings as P
from postingkit.sinks.tables import run_folder, write_table
from postingkit.sources.csv_files import read_csv_files


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` while the block runs and always release it afterwards."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


#: What the KPIs read of an enriched table.
KPI_COLUMNS = frozenset({
    "job_id", "posting_type", "posting_updated", "job_category", "agency", "business_title", "posting_date",
    "avg_salary", "edu_rank", "work_location", "preferred_skills",
})


def write_sorted(df: DataFrame, path: str) -> DataFrame:
    """Write a sorted table and return it in the same order, which Parquet files alone don't keep."""
    stored = write_table(df.withColumn("_order", F.monotonically_increasing_id()), path)
    return stored.orderBy("_order").drop("_order")


def kpi_report(enriched: DataFrame, out_dir: str, *, parallel: int = 6) -> dict[str, DataFrame]:
    """Write the enriched table and its six KPI tables under ``out_dir``.

    The enriched table is written first; the columns that KPIs need are then cached
    from the stored copy, without the long texts, and the six KPIs run as concurrent
    Spark jobs (up to ``parallel`` at once).  Returns the stored tables, keyed
    ``enriched`` and by KPI name, the KPI tables in their order.
    """
    results = {"enriched": write_table(enriched, f"{out_dir}/enriched")}
    with cached(results["enriched"].select(*[c for c in enriched.columns if c in KPI_COLUMNS])) as table:
        kpis = P.kpis(table)
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = {name: pool.submit(write_sorted, kpi, f"{out_dir}/{name}") for name, kpi in kpis.items()}
            for name, future in futures.items():
                results[name] = future.result()
    return results


def postings_report(spark: SparkSession, postings: DataFrame) -> dict[str, DataFrame]:
    """Clean and enrich a raw postings table once, then produce the six KPIs."""
    return kpi_report(P.enriched_postings(postings), run_folder(spark, "postings_kpi_report"))


def exports_report(spark: SparkSession, exports: DataFrame) -> dict[str, DataFrame]:
    """Parse CSV exports (one row per file), clean and enrich them once, then produce the six KPIs."""
    return kpi_report(E.export_enriched(exports), run_folder(spark, "export_kpi_report"))


@contextmanager
def report(enriched: DataFrame) -> Iterator[dict[str, DataFrame]]:
    """Interactive form: cache ``enriched`` for the block and yield it with its lazy KPIs.

    ``with report(P.enriched_postings(raw)) as r: r["top_skills"].show()`` -- every
    KPI evaluated inside the block reads the one cached table, which is released
    on leaving the block, also after an error.
    """
    with cached(enriched) as table:
        yield {"enriched": table, **P.kpis(table)}


def csv_report(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The KPI report straight from CSV files at ``path`` (a file of any size, a folder or a glob).

    Files are read as in :func:`~postingkit.sources.csv_files.read_csv_files`: in blocks,
    with columns found by normalized header name.  A missing path or column fails.
    """
    records = read_csv_files(spark, path, P.POSTING_COLUMNS, renames=E.EXPORT_RENAMES)
    typed = E.type_posting_fields(records).select(*P.POSTING_COLUMNS)
    return kpi_report(P.enrich_postings(P.clean_postings(typed)), run_folder(spark, "csv_kpi_report"))

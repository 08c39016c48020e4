"""Run one report and store its result: ``python -m postingkit REPORT SOURCE OUT_PATH``.

Under ``spark-submit`` the session comes from the submit configuration; set
``spark.checkpoint.dir`` to shared storage for reports that store tables.  The
result is written as Parquet to ``OUT_PATH``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from postingkit import jobs


def available_reports() -> dict:
    """Report name -> job function, for every public job on a folder of tables or on a path of CSV files."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] in (["spark", "tables_dir"], ["spark", "path"]):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    reports = available_reports()
    parser = argparse.ArgumentParser(prog="python -m postingkit", description=__doc__)
    parser.add_argument("report", choices=sorted(reports))
    parser.add_argument("source", help="folder holding postings.parquet, posting_exports.parquet, agencies.parquet; "
                        "for csv_report a CSV file or a folder of them")
    parser.add_argument("out_path", help="where to write the result as Parquet (must not exist)")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"postingkit-{args.report}").getOrCreate()
    reports[args.report](spark, args.source).write.mode("errorifexists").parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())

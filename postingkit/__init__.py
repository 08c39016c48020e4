"""postingkit: job-postings analytics as composable Spark DataFrame transformations.

The library cleans raw posting tables (or CSV exports of them), derives salary and
education features, extracts skills from free text and computes category, agency,
salary and skill reports.  Everything is lazy Spark: operators take and return
DataFrames, never collect, and never create or stop a session.

Layout:

- ``functions``: Column-level building blocks (date parsing, keyword labels, ...).
- ``operators``: generic DataFrame -> DataFrame operators (cleaning, top-k, ...).
- ``sources``: readers for Parquet tables and CSV text.
- ``sinks``: table writers (quarantine, versioned upserts) under a shared work folder.
- ``plans``: the postings domain: its rules, the cleaning/enrichment chain and the KPIs.
- ``streaming``: Structured Streaming versions of the cleaning and KPI jobs.
- ``jobs``: one function per report, ``(spark, tables_dir) -> DataFrame``.
"""

__version__ = "0.1.0"

"""Agency names against the registry: unknown ones, and the registered names nearest to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingkit.functions.text import collapse_spaces
from postingkit.operators.cleaning import drop_duplicate_rows
from postingkit.operators.matching import nearest_texts
from postingkit.plans import postings as P


def comparable_name(name: str | Column) -> Column:
    """The form in which agency names are compared: ends trimmed, spaces collapsed, lower case."""
    return F.lower(collapse_spaces(name))


def unknown_agencies(postings: DataFrame, registry: DataFrame) -> DataFrame:
    """Raw agency names matching no registered agency (ignoring case and spacing), with row counts."""
    distinct = drop_duplicate_rows(postings.select(*P.VERSION_KEY, "agency"))
    counts = distinct.groupBy("agency").agg(F.count(F.lit(1)).alias("rows"))
    known = registry.select(comparable_name("agency_name").alias("_name")).distinct()
    named = counts.withColumn("_name", comparable_name("agency"))
    return named.join(known, "_name", "left_anti").select("agency", "rows")


def agency_name_suggestions(postings: DataFrame, registry: DataFrame) -> DataFrame:
    """Unknown agency names with the registered name that takes the fewest ``edits`` to reach.

    Ties go to the smaller registered name.  A NULL name has no suggestion, nor has
    any name if the registry is empty.
    """
    unknown = unknown_agencies(postings, registry).withColumn("_name", comparable_name("agency"))
    names = registry.groupBy(comparable_name("agency_name").alias("text")).agg(F.min("agency_name").alias("agency_name"))
    nearest = nearest_texts(unknown.select(F.col("_name").alias("text")), names, "agency_name")
    nearest = nearest.withColumnsRenamed({"text": "_name", "agency_name": "suggestion"})
    return unknown.join(nearest, "_name", "left").select("agency", "rows", "suggestion", "edits")

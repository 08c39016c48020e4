"""A profile of every column of a table: missing, distinct and most frequent values, and the range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, NumericType, StringType, TimestampType


def _as_text(column: str, kind: DataType) -> Column:
    """Text that is equal for equal values: both zeros are one value, and a time is its microseconds."""
    value = F.col(column)
    if isinstance(kind, TimestampType):
        value = F.unix_micros(value)
    elif isinstance(kind, FractionalType):
        value = F.when(value == 0, F.lit(0).cast(kind)).otherwise(value)
    return value.cast("string").alias(column)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``, which holds text, numbers and timestamps.

    Values are counted once per column and distinct value, with partial counts before
    the shuffle, and everything else follows from these counts.  ``top_value`` is given
    for text only, the smallest in code-point order among ties.  NaN counts as a value
    but not for the range.  Without rows, all counts are zero.
    """
    kinds = {f.name: f.dataType for f in df.schema}
    of_kind = lambda t: F.col("column_name").isin([c for c, k in kinds.items() if isinstance(k, t)])
    value, n = F.col("value"), F.col("n")
    cells = df.select(*[_as_text(c, k) for c, k in kinds.items()]).unpivot([], df.columns, "column_name", "value")
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = of_kind(StringType) & (F.length(F.translate(value, " \t\r\n", "")) == 0)
    number = F.when(of_kind(NumericType) & (value != "NaN"), value.try_cast("double"))
    time = F.when(of_kind(TimestampType), F.timestamp_micros(value.try_cast("bigint")))
    stats = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(value.isNull(), n)).alias("null_count"),
        F.sum(F.when(blank, n)).alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.min(F.when(value.isNotNull(), F.struct((-n).alias("less"), "value"))).alias("top"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.min(time).alias("min_time"),
        F.max(time).alias("max_time"),
    )
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, df.columns))).alias("column_name"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return names.join(stats, "column_name", "left").select(
        "column_name",
        *[count(F.col(c)).alias(c) for c in ("row_count", "null_count", "blank_count", "distinct_count")],
        F.when(of_kind(StringType), F.col("top.value")).alias("top_value"),
        count(-F.col("top.less")).alias("top_count"),
        "min_number", "max_number", "min_time", "max_time",
    )

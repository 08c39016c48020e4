"""Grouped reports: top-k groups, distributions, medians, correlations and rankings.

Every operator is a lazy plan.  Aggregations use Spark's partial (map-side) step,
so a hot group key costs one small row per task before the shuffle.  Rankings
filter straight on ``row_number``, which Spark turns into a per-task group limit
ahead of the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingkit.functions.dates import months_before
from postingkit.functions.numbers import mean_half_up, pearson


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def top_groups(
    df: DataFrame,
    key: str,
    value: str,
    *,
    k: int = 10,
    count_name: str = "job_count",
    mean_name: str = "avg_sal",
    scale: int = 2,
) -> DataFrame:
    """The ``k`` groups with the most rows, with the mean of ``value`` rounded half up.

    Ties at any place go to the smaller key in code-point order, NULL last, so the
    result is deterministic.  Planned as a partial/final hash aggregate followed by
    a top-k (``TakeOrderedAndProject``), never a full sort.
    """
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name), mean_half_up(value, scale).alias(mean_name))
        .orderBy(F.col(count_name).desc(), _asc(key))
        .limit(k)
    )


def group_counts(df: DataFrame, keys: Sequence[str], value: str, *, count_name: str = "job_count",
                 mean_name: str = "mean_salary") -> DataFrame:
    """Row count and unrounded mean of ``value`` per combination of ``keys``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), F.avg(value).alias(mean_name))


def group_distribution(
    df: DataFrame, key: str, value: str, *, scale: int = 2, accuracy: int = 10000, exact: bool = False,
) -> DataFrame:
    """Per group: min, max, rounded mean and the lower median of ``value``.

    By default the median is Spark's quantile sketch (``percentile_approx``): an
    actual value of the group whose rank is within ``n / accuracy`` of
    ``ceil(n / 2)``.  Its buffer is bounded per group, so a huge group costs no
    more than a small one.  ``exact=True`` gives the exact lower median (see
    :func:`group_distribution_exact`).  Sorted by the rounded mean, highest first.
    """
    if exact:
        return group_distribution_exact(df, key, value, scale=scale)
    return (
        df.groupBy(key)
        .agg(
            F.min(value).alias("min_salary"),
            F.max(value).alias("max_salary"),
            mean_half_up(value, scale).alias("avg_salary"),
            F.percentile_approx(value, 0.5, accuracy).alias("median_salary"),
        )
        .orderBy(F.col("avg_salary").desc_nulls_last(), _asc(key))
    )


def _value_counts(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows reduced to ``(key, value, _n)``: a partial aggregate, so repeats and hot
    keys shrink before the shuffle.  ``_n`` counts non-NULL values (0 for NULL)."""
    return df.groupBy(key, value).agg(F.count(value).alias("_n"))


def _join_on_key(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` treating NULL as a key of its own."""
    r = right.withColumnRenamed(key, "_rkey")
    return left.join(r, left[key].eqNullSafe(r["_rkey"]), how).drop("_rkey")


def median_bracket(value: str, *, accuracy: int = 100000, band: int = 8) -> list[Column]:
    """Aggregate columns ``_target``, ``_lo``, ``_hi`` that bracket the exact lower median.

    ``_target`` is ``ceil(n/2)`` over non-NULL values.  ``_lo`` and ``_hi`` are
    actual values from a quantile sketch (bounded memory, rank error at most
    ``n / accuracy``) probed ``band / accuracy`` below and above the middle --
    wider than the error, so the value at rank ``_target`` lies between them.
    """
    delta = band / accuracy
    probes = F.percentile_approx(value, [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)], accuracy)
    return [
        F.ceil(F.count(value) / F.lit(2)).alias("_target"),
        probes[0].alias("_lo"),
        probes[1].alias("_hi"),
    ]


def median_within_bracket(df: DataFrame, bracket: DataFrame, key: str, value: str,
                          out: str = "median_salary") -> DataFrame:
    """The exact lower median per group, given ``bracket`` = ``(key, _target, _lo, _hi)``.

    Rows are reduced to distinct ``(key, value, count)``; counts below ``_lo``
    give the rank offset, and only the distinct values inside the bracket meet
    in a window that walks their running counts to the target rank.  A group
    whose bracket missed its target (the sketch's guarantee says none will) is
    answered by the same walk over all of its distinct values, so the result is
    exact in every case.
    """
    counts = _value_counts(df, key, value)
    targets = bracket.where(F.col("_target") > 0).select(key, "_target", "_lo", "_hi")
    tagged = _join_on_key(counts, targets, key)
    under = F.col(value) < F.col("_lo")
    within = (F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi"))
    status = tagged.groupBy(key).agg(
        F.coalesce(F.sum(F.when(under, F.col("_n"))), F.lit(0)).alias("_below"),
        F.coalesce(F.sum(F.when(within, F.col("_n"))), F.lit(0)).alias("_inside"),
        F.first("_target").alias("_t"),
    ).withColumn("_held", (F.col("_below") < F.col("_t")) & (F.col("_t") <= F.col("_below") + F.col("_inside")))
    held = status.where("_held").select(key, "_below")
    missed = status.where(~F.col("_held")).select(key, F.lit(0).cast("long").alias("_below"))
    inside = _join_on_key(tagged.where(within), held, key)
    everything = _join_on_key(tagged, missed, key)
    return _walk_to_target(inside, key, value, out).unionByName(_walk_to_target(everything, key, value, out))


def _walk_to_target(rows: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Rows ``(key, value, _n, _below, _target)``: the value whose running count reaches the target."""
    running = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = rows.withColumn("_upto", F.col("_below") + F.sum("_n").over(running))
    hit = (F.col("_upto") >= F.col("_target")) & (F.col("_upto") - F.col("_n") < F.col("_target"))
    return ranked.where(hit & (F.col("_n") > 0)).select(key, F.col(value).alias(out))


def lower_median_exact(
    df: DataFrame, key: str, value: str, *, out: str = "median_salary", accuracy: int = 100000, band: int = 8,
) -> DataFrame:
    """Exact lower median of ``value`` per group: the value at rank ``ceil(n/2)``.

    A sketch brackets the median (:func:`median_bracket`) and only the distinct
    values inside the bracket -- about ``2 * band / accuracy`` of a group -- reach
    one window partition (:func:`median_within_bracket`).  Only a group whose
    bracket missed, which the sketch's error bound rules out, would be walked
    whole; the answer is exact either way.  The small per-group tables are joined
    back; Spark broadcasts them when runtime statistics show they are small and
    splits a skewed join otherwise.
    """
    bracket = df.groupBy(key).agg(*median_bracket(value, accuracy=accuracy, band=band))
    bracket = bracket.where(F.col("_target") > 0)
    return median_within_bracket(df, bracket, key, value, out)


def group_distribution_exact(df: DataFrame, key: str, value: str, *, scale: int = 2) -> DataFrame:
    """Like :func:`group_distribution`, with the exact lower median (see :func:`lower_median_exact`).

    Min, max, the exact mean and the median's bracket come from one hash
    aggregate with a map-side step; the median then needs one bounded window.
    """
    stats = df.groupBy(key).agg(
        F.min(value).alias("min_salary"),
        F.max(value).alias("max_salary"),
        mean_half_up(value, scale).alias("avg_salary"),
        *median_bracket(value),
    )
    med = median_within_bracket(df, stats, key, value)
    return _join_on_key(stats, med, key, "left").select(
        key, "min_salary", "max_salary", "avg_salary", "median_salary"
    ).orderBy(F.col("avg_salary").desc_nulls_last(), _asc(key))


def group_quantiles_approx(
    df: DataFrame, key: str, value: str, probabilities: Sequence[float], *, accuracy: int = 10000,
    label: str = "decile", out: str = "value",
) -> DataFrame:
    """Approximate quantiles per group, one row per ``(key, label)`` numbered from 1.

    All quantiles of a group come from one sketch, so they never decrease with
    the probability.  Rank error is at most ``n / accuracy``.
    """
    qs = df.groupBy(key).agg(F.percentile_approx(value, list(probabilities), accuracy).alias("_q"))
    return qs.select(key, F.posexplode("_q").alias("_i", out)).select(
        key, (F.col("_i") + 1).cast("int").alias(label), out
    )


def correlation(df: DataFrame, x: str, y: str, *, out: str = "edu_salary_corr") -> DataFrame:
    """One row: the Pearson correlation of ``x`` and ``y``; NULL when undefined."""
    return df.agg(pearson(x, y).alias(out))


def correlation_by_group(df: DataFrame, key: str, x: str, y: str, *, out: str = "edu_salary_corr") -> DataFrame:
    """Per group: its row count and the Pearson correlation of ``x`` and ``y``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), pearson(x, y).alias(out))


def top_per_group(
    df: DataFrame,
    key: str,
    value: str,
    tie_break: str,
    *,
    n: int = 1,
    columns: Sequence[str] = (),
    rank_name: str | None = None,
) -> DataFrame:
    """The ``n`` rows with the largest ``value`` in each group of ``key``.

    Ties go to the smaller ``tie_break`` in code-point order, NULL last.  The filter
    on ``row_number`` becomes a partial ``WindowGroupLimit`` before the shuffle,
    so each task sends at most ``n`` rows per group: a hot key cannot swamp the
    reducer.  ``rank_name`` adds the 1-based rank as an int column.
    """
    order = Window.partitionBy(key).orderBy(F.col(value).desc_nulls_last(), _asc(tie_break))
    ranked = df.select(key, value, tie_break, *columns).withColumn("_rank", F.row_number().over(order))
    kept = ranked.where(F.col("_rank") <= n)
    if rank_name:
        kept = kept.withColumnRenamed("_rank", rank_name).withColumn(rank_name, F.col(rank_name).cast("int"))
    else:
        kept = kept.drop("_rank")
    return kept


def trailing_mean(
    df: DataFrame,
    key: str,
    value: str,
    date_col: str,
    *,
    months: int = 24,
    as_of: str | Column | None = None,
    out: str = "rolling_avg",
    scale: int = 2,
) -> DataFrame:
    """Mean of ``value`` per group over rows dated on or after ``as_of`` minus ``months``.

    With no ``as_of`` the anchor is the latest date of the whole input, a scalar
    subquery: Spark evaluates it once, in a scan of the dates alone, and uses the
    value in the filter.  An empty input gives an empty result; groups with no
    recent row are absent.  Sorted by the mean, highest first.
    """
    if as_of is None:
        day = df.agg(F.max(date_col)).scalar()
    else:
        day = F.lit(as_of).cast("date") if isinstance(as_of, str) else as_of
    recent = df.where(F.col(date_col) >= months_before(day, months))
    means = recent.groupBy(key).agg(mean_half_up(value, scale).alias(out))
    return means.orderBy(F.col(out).desc_nulls_last(), _asc(key))


def top_terms(df: DataFrame, term: str, value: str, *, k: int = 10, out: str = "skill_val", scale: int = 2) -> DataFrame:
    """The ``k`` terms with the largest rounded mean ``value`` over their occurrences.

    Ranks on the rounded mean; ties go to the smaller term in code-point order.
    """
    return (
        df.groupBy(term)
        .agg(mean_half_up(value, scale).alias(out))
        .orderBy(F.col(out).desc_nulls_last(), _asc(term))
        .limit(k)
    )


def top_terms_per_group(
    df: DataFrame, key: str, term: str, value: str, *, k: int = 10, out: str = "skill_val", scale: int = 2,
) -> DataFrame:
    """Per group of ``key``, the ``k`` terms with the largest rounded mean ``value``, ranked from 1."""
    means = df.groupBy(key, term).agg(mean_half_up(value, scale).alias(out))
    ranked = top_per_group(means, key, out, term, n=k, rank_name="rank")
    return ranked.select(key, "rank", term, out)


def term_stats(df: DataFrame, term: str, value: str, doc_key: Sequence[str]) -> DataFrame:
    """Per term: occurrences, distinct documents and unrounded mean ``value``.

    Occurrences are first summed per ``(term, document)``, which makes the
    distinct-document count a plain count and keeps every step a hash aggregate.
    """
    per_doc = df.groupBy(term, *doc_key).agg(
        F.count(F.lit(1)).alias("_occ"), F.sum(F.col(value).cast("double")).alias("_sum")
    )
    return per_doc.groupBy(term).agg(
        F.sum("_occ").alias("occurrences"),
        F.count(F.lit(1)).alias("postings"),
        (F.sum("_sum") / F.sum("_occ")).alias("mean_salary"),
    )


def approx_distinct_per_group(df: DataFrame, key: str, term: str, *, rsd: float = 0.02) -> DataFrame:
    """Per group: a HyperLogLog++ estimate of distinct ``term`` values and the exact row count.

    The sketch has a fixed size per group (relative standard deviation ``rsd``), so
    a hot group costs no more memory than a small one.
    """
    return df.groupBy(key).agg(
        F.approx_count_distinct(term, rsd).alias("skills"), F.count(F.lit(1)).alias("token_rows")
    )


def share_within(df: DataFrame, outer: str, inner: str, *, count_name: str = "job_count",
                 share_name: str = "share") -> DataFrame:
    """Row count per ``(outer, inner)`` pair and its share of the ``outer`` group's rows."""
    pairs = df.groupBy(outer, inner).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(outer))
    return pairs.withColumn(share_name, F.col(count_name) / total)

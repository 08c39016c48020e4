"""Numeric expressions: midpoints, rounding and a guarded Pearson correlation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def midpoint(low: str | Column, high: str | Column) -> Column:
    """``(low + high) / 2`` in double precision.

    Both bounds are cast to double before adding, so integer bounds never overflow; where
    the sum is beyond a double's range, the halves are added.
    """
    a, b = _col(low).cast("double"), _col(high).cast("double")
    return F.when(F.abs(a + b) == float("inf"), a / 2 + b / 2).otherwise((a + b) / 2)


def round_half_up(value: str | Column, scale: int = 2) -> Column:
    """Round half up on the value's shortest decimal form: 32774.895 gives 32774.9.

    Spark's ``round`` on a double goes through ``BigDecimal(Double.toString)``, which
    is exactly the shortest decimal that reads back as the same double.
    """
    return F.round(_col(value).cast("double"), scale)


def exact_decimal(value: str | Column) -> Column:
    """A double as its shortest decimal form to 16 places; NULL from 1e14 on, and for infinities and NaN."""
    return _col(value).cast("double").try_cast("decimal(30,16)")


def exact_sum(value: str | Column) -> Column:
    """Aggregate: the exact sum of the values that :func:`exact_decimal` can hold; zero without any."""
    return F.coalesce(F.sum(exact_decimal(value)), F.lit(0).cast("decimal(38,16)"))


def beyond_sum(value: str | Column) -> Column:
    """Aggregate: the sum in double precision of the values that :func:`exact_sum` leaves out."""
    number = _col(value).cast("double")
    return F.coalesce(F.sum(F.when(exact_decimal(value).isNull(), number)), F.lit(0.0))


def mean_of_sums(exact: str | Column, beyond: str | Column, count: str | Column) -> Column:
    """The mean from both sums and the number of values, as a double; NULL for no value.

    Only the last step leaves decimal arithmetic, so the order of rows can't move
    the mean unless a value was beyond the decimal range.
    """
    e, b, n = _col(exact), _col(beyond), _col(count)
    return F.when(n > 0, F.when(b == 0, (e / n).cast("double")).otherwise((e.cast("double") + b) / n))


def mean_half_up(value: str | Column, scale: int = 2) -> Column:
    """Aggregate: the mean of all of ``value``, rounded half up to ``scale`` places once."""
    return round_half_up(mean_of_sums(exact_sum(value), beyond_sum(value), F.count(_col(value))), scale)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation of ``x`` and ``y`` as an aggregate expression.

    Unlike ``corr`` this never raises (ANSI mode turns ``corr`` of a constant column
    into a division by zero) and never returns NaN: it is NULL when fewer than two
    rows have both values or when either side is constant.  Rounding noise is
    clamped into [-1, 1].
    """
    xc, yc = _col(x).cast("double"), _col(y).cast("double")
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    denom = F.sqrt(sxx * syy)
    # least/greatest skip NULLs, so clamp only where the coefficient is defined.
    return F.when(denom > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / denom)))

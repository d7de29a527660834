"""Small column expressions: guarded ratios, exact half-up rounding, local days.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def dbl(x) -> Column:
    return _c(x).cast("double")


def ratio(x, y) -> Column:
    """``x / y`` as a double when ``y > 0``, else 0."""
    y = _c(y)
    return F.when(y > 0, dbl(x) / dbl(y)).otherwise(F.lit(0.0))


def pct(x, y) -> Column:
    """``100 * x / y`` as a double when ``y > 0``, else 0."""
    y = _c(y)
    return F.when(y > 0, F.lit(100.0) * dbl(x) / dbl(y)).otherwise(F.lit(0.0))


def chg(x, base) -> Column:
    """Percentage change of ``x`` against ``base``; 0 when the base is not positive."""
    base = _c(base)
    return F.when(base > 0, F.lit(100.0) * (dbl(x) - dbl(base)) / dbl(base)).otherwise(F.lit(0.0))


def nz(x, zero=0) -> Column:
    return F.coalesce(_c(x), F.lit(zero))


def floor_div(n, d) -> Column:
    """Integer floor division of longs, exact for any sign of ``n`` and ``d > 0``."""
    n, d = _c(n).cast("long"), _c(d).cast("long")
    return F.call_function("div", n - F.pmod(n, d), d)


def div_round_half_up(num, den) -> Column:
    """``round(num / den)`` half up (towards +inf) on longs, exactly; null if den = 0."""
    num, den = _c(num).cast("long"), _c(den).cast("long")
    sign = F.when(den < 0, F.lit(-1)).otherwise(F.lit(1))
    n, d = num * sign, den * sign
    return F.when(den != 0, floor_div(n * 2 + d, d * 2))


def cents(x) -> Column:
    """A DECIMAL(_, 2) money value as a long number of cents."""
    return (_c(x) * 100).cast("long")


def round_half_up(x, digits: int = 0) -> Column:
    """Half-up rounding of a double, as ``floor(x * 10^d + 0.5) / 10^d``."""
    scale = 10.0**digits
    return F.floor(dbl(x) * scale + 0.5) / scale


def local_day_of_instant(ts, offset_minutes: int) -> Column:
    """Local calendar day of an instant (TIMESTAMP) in a fixed-offset zone.

    Uses epoch arithmetic, so the result does not depend on the session time zone.
    """
    seconds = F.unix_seconds(_c(ts)) + F.lit(offset_minutes * 60)
    return F.date_from_unix_date(floor_div(seconds, F.lit(86400)).cast("int"))


def instant_of_local_midnight(day: dt.date, offset_minutes: int) -> Column:
    """The instant at which local ``day`` starts, as a TIMESTAMP literal."""
    epoch = (day - dt.date(1970, 1, 1)).days * 86400 - offset_minutes * 60
    return F.timestamp_seconds(F.lit(epoch))


def is_local_day(ts, day_col, offset_minutes: int) -> Column:
    return local_day_of_instant(ts, offset_minutes) == _c(day_col)


def day_offset(day_col, base_col) -> Column:
    return F.datediff(_c(day_col), _c(base_col))


def sum_or_zero(x, zero=0) -> Column:
    return F.coalesce(F.sum(_c(x)), F.lit(zero))


def count_where(cond) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def money_sum(x) -> Column:
    """Exact DECIMAL(38,2) sum, 0 on an empty group."""
    return F.coalesce(F.sum(_c(x)), F.lit(0)).cast("decimal(38,2)")


def fill_zero(df: DataFrame, columns, zero=0) -> DataFrame:
    return df.fillna({c: zero for c in columns})

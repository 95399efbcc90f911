"""Small Column helpers that keep expressions JVM-side and constant-foldable."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal from a string, date or datetime; None stands for now, in UTC.

    Casting a string literal folds to a constant, so comparisons against bare
    columns still reach the Parquet scan as pushed filters.
    """
    if isinstance(value, Column):
        return value
    if value is None:
        value = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value) -> Column:
    """A ``date`` literal from a string, date or datetime."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(str(value)[:10]).cast("date")


def pct(numerator, denominator) -> Column:
    """``100 * numerator / denominator`` as double, NULL when the denominator is 0 or NULL."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(den != 0, F.lit(100.0) * num / den)


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as double, NULL when the denominator is 0 or NULL."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def div0null(numerator, denominator) -> Column:
    """Safe division: a zero or NULL divisor gives 0, otherwise a plain double division."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(F.coalesce(den, F.lit(0)) == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def money(column) -> Column:
    """Cast a decimal sum to the wide money type used in results."""
    c = F.col(column) if isinstance(column, str) else column
    return c.cast("decimal(38,2)")

"""Predicates of the loads and the report's slicers.

Each filter compares a bare column with literals so that Catalyst pushes it into the
Parquet scan (visible as ``PushedFilters`` in the plan) and skips row groups by statistics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The report's saved time slicer: everything from 2023-01-01 00:00:00 UTC on.
REPORT_START = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
LOOKBACK_DAYS = 7


def _utc(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def lookback_start(as_of: dt.date | str, days: int = LOOKBACK_DAYS) -> dt.datetime:
    """00:00 UTC of ``as_of - days``."""
    d = _as_date(as_of) - dt.timedelta(days=days)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def filter_lookback(df: DataFrame, as_of: dt.date | str, days: int = LOOKBACK_DAYS, column: str = "time") -> DataFrame:
    """Rows whose time is strictly after midnight UTC of ``as_of - days``; no upper bound."""
    return df.filter(F.col(column) > F.lit(lookback_start(as_of, days)))


def filter_time_range(
    df: DataFrame,
    start: dt.datetime | str = REPORT_START,
    end: dt.datetime | str | None = None,
    column: str = "time",
) -> DataFrame:
    """Rows with ``start <= time`` and, when an end is given, ``time <= end``."""
    cond = F.col(column) >= F.lit(_utc(start))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(_utc(end)))
    return df.filter(cond)


def filter_category(df: DataFrame, values: Sequence[str] = (), column: str = "sig_class") -> DataFrame:
    """Rows whose value is among the selection, compared exactly; no selection keeps all."""
    values = list(values)
    return df.filter(F.col(column).isin(values)) if values else df


def filter_drillthrough(df: DataFrame, times: Iterable[dt.datetime] | DataFrame, column: str = "time") -> DataFrame:
    """Rows whose time equals one of the drill-through values.

    A short list becomes an ``IN`` predicate pushed to the scan; a DataFrame of values is
    applied as a ``left_semi`` join, which never duplicates rows.
    """
    if isinstance(times, DataFrame):
        values = times.select(F.col(times.columns[0]).alias("__drill")).distinct()
        return df.join(values, F.col(column) == F.col("__drill"), "left_semi")
    values = sorted({_utc(t) for t in times})
    return df.filter(F.col(column).isin(values))


def filter_cross_select(
    df: DataFrame,
    start: dt.datetime | str | None = REPORT_START,
    classes: Sequence[str] = (),
    picks: Sequence[tuple[str | None, str | None]] = (),
) -> DataFrame:
    """Rows passing the time slicer, the class slicer and the points picked on the map.

    A pick matches on (country_code, sig_class) with NULL equal to NULL.  The picks are
    the user's selection, a handful of literals, so they become a disjunction of
    null-safe equalities evaluated in generated code.
    """
    out = df
    if start is not None:
        out = out.filter(F.col("time") >= F.lit(_utc(start)))
    out = filter_category(out, classes)
    if picks:
        cond = None
        for cc, cls in picks:
            one = F.col("country_code").eqNullSafe(F.lit(cc)) & F.col("sig_class").eqNullSafe(F.lit(cls))
            cond = one if cond is None else cond | one
        out = out.filter(cond)
    return out

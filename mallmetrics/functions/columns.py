"""Column expressions with the null semantics the KPI definitions need.

All helpers return JVM-side `Column`s (whole-stage codegen, no Python per row).
Dates are always taken in UTC from the epoch value, so results do not depend
on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
              "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(86_400_000_000)).cast("int"))


def utc_ts(value: dt.date | str) -> Column:
    """Timestamp literal for midnight UTC of a date (pushes down to Parquet)."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc))


def ts_in_days(c: str | Column, first: dt.date | None, last: dt.date | None) -> Column:
    """Timestamp whose UTC date lies in [first, last] (either end optional),
    written as a range on the raw column so Parquet can skip row groups."""
    cond = F.lit(True)
    if first is not None:
        cond = cond & (col(c) >= utc_ts(first))
    if last is not None:
        cond = cond & (col(c) < utc_ts(last + dt.timedelta(days=1)))
    return cond


def date_lit(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def minute_boundaries(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from `start` to `end` (00:00:59 -> 00:01:00 is 1)."""
    def minutes(c):
        return F.floor(F.unix_micros(col(c)) / F.lit(60_000_000)).cast("long")
    return minutes(end) - minutes(start)


def sum_or_zero(c: str | Column) -> Column:
    """Sum ignoring nulls; 0 when every value is null."""
    return F.coalesce(F.sum(col(c)), F.lit(0))


def pct_change(cur: str | Column, prev: str | Column) -> Column:
    """cur / prev - 1 as double; null when prev is null or zero."""
    prev = col(prev).cast("double")
    return F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(
        col(cur).cast("double") / prev - 1)


def date_range_label(first: str | Column, last: str | Column) -> Column:
    """'[first - last]' with ISO dates; null when either end is null."""
    return F.concat(F.lit("["), col(first).cast("string"), F.lit(" - "),
                    col(last).cast("string"), F.lit("]"))


def month_name(month_num: str | Column) -> Column:
    """English three-letter month abbreviation of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBR]), col(month_num))


def date_from_key(date_key: str | Column) -> Column:
    """yyyymmdd integer key -> date, by arithmetic (no string parsing)."""
    k = col(date_key)
    return F.make_date(F.floor(k / 10000).cast("int"), F.floor(k / 100).cast("int") % 100,
                       k % 100)


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim surrounding blanks of every string column, in one projection."""
    return df.select([F.trim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
                      else F.col(f.name) for f in df.schema.fields])


def concat_null_as_empty(*parts: Column) -> Column:
    """T-SQL CONCAT: null parts read as ''."""
    return F.concat(*[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def right_closed_bucket(c: str | Column, breaks: list[float]) -> Column:
    """Right-closed bins '(a,b]' over `breaks` (last bin open to Inf); values
    at or below the first break, and nulls, give null."""
    c = col(c)
    expr = None
    edges = list(breaks) + [float("inf")]
    for lo, hi in zip(edges[:-1], edges[1:]):
        label = f"({_num(lo)},{_num(hi)}]"
        cond = (c > lo) if hi == float("inf") else ((c > lo) & (c <= hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def _num(x: float) -> str:
    if x == float("inf"):
        return "Inf"
    return str(int(x)) if float(x).is_integer() else str(x)

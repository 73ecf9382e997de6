"""Reporting-period comparison: range join to a period table, aggregate, pivot.

A period table has one row per (period_type, date_order) with an inclusive
[start_date, end_date] and the period_year label; periods overlap, so a day can
belong to several of them.  The comparison runs as one pass:

1. the fact rows are first restricted to the envelope of all periods (a plain
   date range, so Parquet row groups / partitions outside it are skipped);
2. the periods are expanded to their days, and a join on the day attaches every
   matching period;
3. one aggregation per (key, period_type, date_order) with partial
   aggregation before the shuffle;
4. CY / LY / LY2 are pivoted by conditional aggregation over the small
   aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallmetrics.functions.columns import date_range_label, pct_change

ORDERS = ("CY", "LY", "LY2")
PERIOD_COLS = ["period_type", "date_order", "period_year", "start_date", "end_date"]


def select_periods(periods: DataFrame, types: list[str] | None = None) -> DataFrame:
    p = periods.select(*PERIOD_COLS)
    if types:
        p = p.where(F.col("period_type").isin(types))
    return p


def period_envelope(periods: DataFrame):
    """(first start, last end, row count) of a period table: one one-row aggregate.

    Callers turn the dates into a range on the raw fact timestamp
    (`ts_in_days`), so the restriction reaches the Parquet scan as a pushed
    filter; the count proves the table small enough to broadcast."""
    row = periods.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi"),
                      F.count(F.lit(1)).alias("n")).first()
    return row["lo"], row["hi"], row["n"]


def attach_periods(rows: DataFrame, periods: DataFrame, day: str | Column,
                   prefilter: Column | None = None, envelope: tuple | None = None) -> DataFrame:
    """Inner range join: one output row per (row, period) with start <= day <= end.

    `prefilter`, when given, is an equivalent condition on the raw columns
    (e.g. on a timestamp) so the envelope reaches the scan as a pushed filter.
    """
    day_col = F.col(day) if isinstance(day, str) else day
    lo, hi, _ = envelope or period_envelope(periods)
    if lo is None:
        return rows.join(periods.limit(0), F.lit(False), "inner")
    rows = rows.where(prefilter if prefilter is not None else day_col.between(F.lit(lo), F.lit(hi)))
    days = periods.withColumn("_pday", F.explode(F.sequence("start_date", "end_date")))
    return rows.withColumn("_pday", day_col).join(days, "_pday", "inner").drop("_pday")


def pivot_orders(agg: DataFrame, keys: list[str], gross: str = "gross",
                 first: str = "first_day", last: str = "last_day") -> DataFrame:
    """Turn (keys, period_type, date_order, period_year, gross, first, last)
    into one row per (keys, period_type) with gross_/dates_/year_ per order
    and the two percent changes."""
    by = [*keys, "period_type"]
    aggs = []
    for o in ORDERS:
        is_o = F.col("date_order") == o
        aggs += [F.max(F.when(is_o, F.col(gross))).alias(f"gross_{o.lower()}"),
                 F.max(F.when(is_o, date_range_label(first, last))).alias(f"dates_{o.lower()}"),
                 F.max(F.when(is_o, F.col("period_year"))).alias(f"year_{o.lower()}")]
    out = agg.groupBy(*by).agg(*aggs)
    cols = [*by, "gross_cy", "gross_ly", "gross_ly2", "dates_cy", "dates_ly", "dates_ly2",
            "year_cy", "year_ly", "year_ly2"]
    return out.select(*cols,
                      pct_change("gross_cy", "gross_ly").alias("perc_cy_ly"),
                      pct_change("gross_cy", "gross_ly2").alias("perc_cy_ly2"))


def explode_groupings(df: DataFrame, groupings: list[tuple[str, Column]]) -> DataFrame:
    """One copy of each row per grouping, as (grouping, group_value) columns."""
    structs = [F.struct(F.lit(name).alias("grouping"), c.cast("string").alias("group_value"))
               for name, c in groupings]
    return df.select("*", F.inline(F.array(*structs)))


def compare_periods(rows: DataFrame, periods: DataFrame, day: str,
                    groupings: list[tuple[str, Column]], measure: Column,
                    prefilter: Column | None = None, envelope: tuple | None = None) -> DataFrame:
    """Scorecard of `measure` (an aggregate Column) by grouping and period.

    With `groupings` empty, `rows` must already carry `grouping` and
    `group_value` columns.

    Output: grouping, group_value, period_type, gross_/dates_/year_{cy,ly,ly2},
    perc_cy_ly, perc_cy_ly2.
    """
    joined = attach_periods(rows, periods, day, prefilter, envelope)
    exploded = explode_groupings(joined, groupings) if groupings else joined
    agg = (exploded.groupBy("grouping", "group_value", "period_type", "date_order", "period_year")
           .agg(measure.alias("gross"), F.min(day).alias("first_day"), F.max(day).alias("last_day")))
    return pivot_orders(agg, ["grouping", "group_value"])

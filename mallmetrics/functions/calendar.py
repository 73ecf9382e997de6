"""Calendar rules: report dates, day spines, holiday and shock calendars.

Spines are generated with `sequence` + `explode` inside Spark; they are
bounded by the calendar span, not by data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.functions.columns import col, date_lit


def report_date(run_day: str | Column) -> Column:
    """End of the last complete reported month: before the 20th the month
    two back, from the 20th on the previous month."""
    d = col(run_day)
    back = F.when(F.dayofmonth(d) < 20, F.lit(-2)).otherwise(F.lit(-1))
    return F.last_day(F.add_months(F.trunc(d, "month"), back))


def reporting_periods(days: DataFrame) -> DataFrame:
    """The fifteen reporting periods (five types, this year and two before) of every `run_day`.

    'Wk' is the last full Sunday-to-Saturday week, moved back in whole weeks;
    the locked types end with the last complete reported month."""
    run, locked, back = F.col("run_day"), F.col("locked"), F.col("back")

    def earlier(day: Column) -> Column:
        return F.add_months(day, -12 * back)

    saturday = F.date_sub(F.next_day(F.date_sub(run, 8), "Sat"), 364 * back)
    periods = [("Wk", F.date_sub(saturday, 6), saturday, run),
               ("MTD", earlier(F.trunc(run, "month")), earlier(run), run),
               ("YTD", earlier(F.trunc(run, "year")), earlier(run), run),
               ("Lck-MTD", earlier(F.trunc(locked, "month")), F.last_day(earlier(locked)), locked),
               ("Lck-YTD", earlier(F.trunc(locked, "year")), F.last_day(earlier(locked)), locked)]
    rows = F.array(*[F.struct(F.lit(name).alias("period_type"), start.alias("start_date"), end.alias("end_date"),
                              (F.year(of) - back).cast("string").alias("period_year")) for name, start, end, of in periods])
    orders = F.array(*[F.struct(F.lit(i).alias("back"), F.lit(n).alias("date_order")) for i, n in enumerate(("CY", "LY", "LY2"))])
    return (days.select("run_day", report_date("run_day").alias("locked"), F.inline(orders))
            .select("run_day", "date_order", F.inline(rows))
            .select("run_day", "period_type", "date_order", "start_date", "end_date", "period_year"))


def day_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str,
              name: str = "date") -> DataFrame:
    """One row per day from `start` to `end`, inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(date_lit(start), date_lit(end), F.expr("interval 1 day"))).alias(name))


def month_spine(spark: SparkSession) -> DataFrame:
    """Twelve rows: month_num 1-12."""
    return spark.range(1, 13).select(F.col("id").cast("int").alias("month_num"))


# US federal holidays as rules, in calendar order.  ("fixed", month, day, first
# year) is a fixed date, also observed on the Friday before / Monday after
# when it falls on a weekend; ("nth", month, weekday, n) is the n-th weekday
# of the month (weekday 1 = Monday .. 7 = Sunday; n = -1 is the last one).
US_HOLIDAY_RULES = [
    ("New Year's Day", "fixed", 1, 1, None),
    ("Martin Luther King Jr. Day", "nth", 1, 1, 3),
    ("Washington's Birthday", "nth", 2, 1, 3),
    ("Memorial Day", "nth", 5, 1, -1),
    ("Juneteenth National Independence Day", "fixed", 6, 19, 2021),
    ("Independence Day", "fixed", 7, 4, None),
    ("Labor Day", "nth", 9, 1, 1),
    ("Columbus Day", "nth", 10, 1, 2),
    ("Veterans Day", "fixed", 11, 11, None),
    ("Thanksgiving", "nth", 11, 4, 4),
    ("Christmas Day", "fixed", 12, 25, None),
]


def _iso_weekday(d: Column) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return (F.dayofweek(d) + 5) % 7 + 1


def _fixed(d: Column, month: int, day: int, since: int | None) -> Column:
    hit = (F.month(d) == month) & (F.dayofmonth(d) == day)
    return hit & (F.year(d) >= since) if since else hit


def holiday_feature_names() -> list[str]:
    """Names of the holiday indicators, in feature order (no Spark needed)."""
    out = []
    for name, kind, *_ in US_HOLIDAY_RULES:
        out += [name, f"{name} (Observed)"] if kind == "fixed" else [name]
    return out


def holiday_features(d: Column) -> list[tuple[str, Column]]:
    """(holiday name, boolean Column) for every US holiday and observed day.

    Pure column predicates on the date, so indicator features need no join.
    """
    out = []
    for name, kind, month, a, b in US_HOLIDAY_RULES:
        if kind == "fixed":
            out.append((name, _fixed(d, month, a, b)))
            observed = (((_iso_weekday(d) == 5) & _fixed(F.date_add(d, 1), month, a, b))
                        | ((_iso_weekday(d) == 1) & _fixed(F.date_sub(d, 1), month, a, b)))
            out.append((f"{name} (Observed)", observed))
        else:
            weekday, nth = a, b
            same = (F.month(d) == month) & (_iso_weekday(d) == weekday)
            if nth > 0:
                hit = same & (F.ceil(F.dayofmonth(d) / 7) == nth)
            else:
                hit = same & (F.dayofmonth(d) + 7 > F.dayofmonth(F.last_day(d)))
            out.append((name, hit))
    return out


def us_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """US holiday calendar (holiday, ds, lower_window, upper_window) for the years given."""
    days = day_spine(spark, dt.date(first_year, 1, 1), dt.date(last_year, 12, 31), "ds")
    feats = holiday_features(F.col("ds"))
    tagged = days.select("ds", F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in feats]),
                                        lambda x: x.isNotNull()).alias("_h"))
    return (tagged.select(F.explode("_h").alias("holiday"), "ds")
            .withColumns({"lower_window": F.lit(0), "upper_window": F.lit(0)}))

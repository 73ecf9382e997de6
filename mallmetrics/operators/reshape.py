"""Reshape operators: month-by-year tables, total rows, display formatting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallmetrics.functions.calendar import month_spine
from mallmetrics.functions.columns import month_name


def month_year_table(daily: DataFrame, date_col: str, value_col: str, years: list[int],
                     keys: list[str] | None = None, key_values: DataFrame | None = None,
                     null_poisons: bool = True, goal_column: bool = True) -> DataFrame:
    """Twelve month rows (per key) with one column y{Y} per year.

    y{Y} is the sum of `value_col` over the month's rows of year Y; null when
    there is no row, and (with `null_poisons`) null when any row's value is
    null.  The pivot is a single conditional aggregation keyed by month, so
    the shuffle carries at most 12 x keys rows per task.
    """
    keys = keys or []
    d = F.col(date_col)
    base = daily.select(*keys, F.year(d).alias("_y"), F.month(d).alias("month_num"),
                        F.col(value_col).alias("_v")).where(F.col("_y").isin(years))
    aggs = []
    for y in years:
        v = F.when(F.col("_y") == y, F.col("_v"))
        in_year = F.col("_y") == y
        if null_poisons:
            agg = F.when(F.count(F.when(in_year & F.col("_v").isNull(), 1)) == 0, F.sum(v))
        else:
            agg = F.sum(v)
        aggs.append(agg.alias(f"y{y}"))
    agg = base.groupBy(*keys, "month_num").agg(*aggs)
    spine = month_spine(daily.sparkSession)
    if keys:
        kv = key_values if key_values is not None else daily.select(*keys).distinct()
        spine = kv.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_num"))
    out = spine.join(agg, [*keys, "month_num"], "left")
    cols = [*keys, F.col("month_num").cast("int").alias("month_num"),
            month_name("month_num").alias("month_name"), *[f"y{y}" for y in years]]
    if goal_column:
        cols.append(F.lit(None).cast("double").alias("business_goal"))
    return out.select(*cols)


def add_total_row(table: DataFrame, value_cols: list[str], excluded: list[str] | None = None,
                  keys: list[str] | None = None, total_num: int = 13,
                  total_name: str = "Total") -> DataFrame:
    """Append a total row (month_num 13, 'Total') summing `value_cols`;
    columns in `excluded` stay null in it (e.g. the running year)."""
    keys = keys or []
    excluded = set(excluded or [])
    aggs = [(F.lit(None) if c in excluded else F.sum(c)).cast(table.schema[c].dataType).alias(c)
            for c in value_cols]
    total = table.groupBy(*keys).agg(*aggs).select(
        *keys, F.lit(total_num).cast("int").alias("month_num"),
        F.lit(total_name).alias("month_name"), *value_cols)
    rest = [c for c in table.columns if c not in set(keys) | {"month_num", "month_name"} | set(value_cols)]
    total = total.select(*total.columns, *[F.lit(None).cast(table.schema[c].dataType).alias(c) for c in rest])
    return table.unionByName(total)


def thousands_text(c: Column, suffix: str = "K", missing: str = "-") -> Column:
    """'1,234.5K' style text with one decimal; `missing` for null."""
    return F.coalesce(F.concat(F.format_number(c, 1), F.lit(suffix)), F.lit(missing))

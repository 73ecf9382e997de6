"""Totals and distinct members of very many overlapping windows of days, in one pass.

Windows of one kind (weeks, months to date, ...) are numbered in the order of
their starts, which is also that of their ends.  The windows that contain a row
then have numbers from a first to a last one, so the row is counted by one entry
where it begins to count and one where it stops, and running sums over the
numbers give every window.  A member counts once in a window: of each of his or
her rows only those windows are counted that no earlier row reached.  Which ones
they are follows from the latest day seen before, so rows are sorted once for all
kinds of windows, and members with the same days are placed together.  No row is
repeated for the windows it counts in, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallmetrics.session import checkpointed

WINDOW = ["kind", "start_date", "end_date"]
DAYS = ["window_set", "first_day", "last_day"]


def numbered_windows(windows: DataFrame) -> DataFrame:
    """The different windows of each kind with their number from 1: kind, start_date, end_date, nth.

    Of one kind, no window may lie inside another, except at its start or end."""
    return (windows.select(*WINDOW).where("start_date <= end_date").distinct()
            .withColumn("nth", F.row_number().over(Window.partitionBy("kind").orderBy("start_date", "end_date"))))


def windows_by_day(numbered: DataFrame) -> DataFrame:
    """For every kind and day from its first to its last: how many windows have begun by then, and how many were over before."""
    days = numbered.groupBy("kind").agg(F.min("start_date").alias("first"), F.max("end_date").alias("last")).select(
        "kind", F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).alias("begin"), F.lit(0).alias("end"))
    begins = numbered.select("kind", F.col("start_date").alias("day"), F.lit(1).alias("begin"), F.lit(0).alias("end"))
    ends = numbered.select("kind", F.date_add("end_date", 1).alias("day"), F.lit(0).alias("begin"), F.lit(1).alias("end"))
    so_far = Window.partitionBy("kind").orderBy("day")
    return (days.unionByName(begins).unionByName(ends).groupBy("kind", "day").agg(F.sum("begin").alias("begin"), F.sum("end").alias("end"))
            .select("kind", "day", F.sum("begin").over(so_far).alias("begun"), F.sum("end").over(so_far).alias("over")))


def members_alike(members: DataFrame, keys: list[str]) -> DataFrame:
    """How many members have the same days, with the latest first day that each had before: keys, window_set, first_day, last_day, seen, n_members."""
    before = Window.partitionBy(*keys, "window_set", "member").orderBy("last_day", "first_day").rowsBetween(Window.unboundedPreceding, -1)
    return (members.where("member is not null and first_day <= last_day").select(*keys, *DAYS, "member").distinct()
            .withColumn("seen", F.max("first_day").over(before)).groupBy(*keys, *DAYS, "seen").agg(F.count(F.lit(1)).alias("n_members")))


def window_totals(rows: DataFrame, members: DataFrame, windows: DataFrame, keys: list[str]) -> DataFrame:
    """Sums, row counts and distinct members by `keys` for every window that has any.

    `rows`: keys, window_set, first_day, last_day, n (rows), total.
    `members`: keys, window_set, first_day, last_day, member (nulls count nowhere).
    Both count in the windows of their set that contain both days.
    `windows`: window_set, kind (unique over all sets), start_date, end_date.
    Returns keys, kind, start_date, end_date, n, total, n_members."""
    numbered = numbered_windows(windows)
    sets = windows.select("window_set", "kind").distinct()
    calendar = windows_by_day(numbered).join(sets, "kind")
    begun = calendar.select("window_set", "kind", F.col("day").alias("first_day"), F.col("begun").alias("to"))
    over = calendar.select("kind", F.col("day").alias("last_day"), (F.col("over") + 1).alias("from"))

    def placed(df: DataFrame) -> DataFrame:
        return df.join(begun, ["window_set", "first_day"]).join(over, ["kind", "last_day"]).where(F.col("from") <= F.col("to"))

    sums = placed(rows.groupBy(*keys, *DAYS).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))).withColumn("n_members", F.lit(0))
    reached = calendar.select("kind", F.col("day").alias("seen"), F.col("begun").alias("reached"))
    distinct = (placed(members_alike(members, keys)).join(reached, ["kind", "seen"], "left")
                .withColumn("from", F.greatest("from", F.coalesce("reached", F.lit(0)) + 1)).where(F.col("from") <= F.col("to"))
                .withColumns({"n": F.lit(0), "total": F.lit(None).cast("decimal(29,4)")}))
    measures = ["n", "total", "n_members"]
    entry = lambda nth, sign: F.struct(nth.cast("long").alias("nth"), *[(F.coalesce(m, F.lit(0)) * sign).cast("decimal(29,4)").alias(m) for m in measures])
    # One row at most for each group and window that begins or ends to count; read twice below.
    changes = checkpointed(
        sums.select(*keys, "kind", "from", "to", *measures).unionByName(distinct.select(*keys, "kind", "from", "to", *measures))
        .select(*keys, "kind", F.inline(F.array(entry(F.col("from"), 1), entry(F.col("to") + 1, -1))))
        .groupBy(*keys, "kind", "nth").agg(*[F.sum(m).alias(m) for m in measures]))
    every = changes.select(*keys, "kind").distinct().join(numbered, "kind").select(*keys, "kind", F.col("nth").cast("long").alias("nth"), "start_date", "end_date")
    running = Window.partitionBy(*keys, "kind").orderBy("nth")
    both = every.unionByName(changes, allowMissingColumns=True).groupBy(*keys, "kind", "nth").agg(
        F.max("start_date").alias("start_date"), F.max("end_date").alias("end_date"), *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
    return (both.select(*keys, "kind", "start_date", "end_date", *[F.sum(m).over(running).alias(m) for m in measures])
            .where("start_date is not null and (n > 0 or n_members > 0)"))

"""Null and calendar semantics of the column helpers, on small rows built here
(including nulls, zeros, ties and repeated keys)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mallmetrics.functions.calendar import report_date, us_holidays
from mallmetrics.functions.columns import (concat_null_as_empty, date_range_label, minute_boundaries,
                                           pct_change, right_closed_bucket,
                                           sum_or_zero, utc_date)
from mallmetrics.operators.periods import attach_periods, pivot_orders
from mallmetrics.operators.reshape import add_total_row, month_year_table

UTC = dt.timezone.utc


def test_sum_of_all_null_group_is_zero(spark):
    df = spark.createDataFrame([("g", None), ("g", None), ("h", 1), ("h", None), ("k", 2)], "g string, v long")
    out = {r.g: r.s0 for r in df.groupBy("g").agg(sum_or_zero("v").alias("s0")).collect()}
    assert out == {"g": 0, "h": 1, "k": 2}


def test_pct_change_null_for_zero_or_missing_divisor(spark):
    df = spark.createDataFrame([(10, 5), (10, 0), (10, None), (None, 4)], "c long, p long")
    got = [r.v for r in df.select(pct_change("c", "p").alias("v")).collect()]
    assert got == [1.0, None, None, None]


def test_minute_boundaries_count_crossed_minutes(spark):
    rows = [(dt.datetime(2021, 1, 1, 0, 0, 59, tzinfo=UTC), dt.datetime(2021, 1, 1, 0, 1, 0, tzinfo=UTC)),
            (dt.datetime(2021, 1, 1, 0, 1, 0, tzinfo=UTC), dt.datetime(2021, 1, 1, 0, 1, 59, tzinfo=UTC)),
            (dt.datetime(2021, 1, 2, 0, 0, 0, tzinfo=UTC), dt.datetime(2021, 1, 1, 23, 0, 30, tzinfo=UTC))]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp")
    assert [r.m for r in df.select(minute_boundaries("a", "b").alias("m")).collect()] == [1, 0, -60]


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 23, 30, tzinfo=UTC),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("ts").alias("d")).first().d == dt.date(2021, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_concat_null_parts_and_null_absorbing_suffix(spark):
    df = spark.createDataFrame([("CSR", "desk"), ("CSR", None), (None, None)], "n string, d string")
    got = [r.v for r in df.select(concat_null_as_empty(F.col("n"), F.concat(F.lit("-"), F.col("d"))).alias("v"))
           .collect()]
    assert got == ["CSR-desk", "CSR", ""]


def test_right_closed_buckets(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (5,), (6,), (100,), (101,), (None,)], "n long")
    got = [r.b for r in df.select(right_closed_bucket("n", [0, 1, 5, 10, 50, 100]).alias("b")).collect()]
    assert got == [None, "(0,1]", "(1,5]", "(1,5]", "(5,10]", "(50,100]", "(100,Inf]", None]


def test_report_date_rule(spark):
    days = [dt.date(2021, 3, 19), dt.date(2021, 3, 20), dt.date(2021, 3, 31), dt.date(2022, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.r for r in df.select(report_date("d").alias("r")).collect()]
    assert got == [dt.date(2021, 1, 31), dt.date(2021, 2, 28), dt.date(2021, 2, 28), dt.date(2021, 11, 30)]


def test_holiday_rules_known_dates(spark):
    h = {(r.holiday, r.ds) for r in us_holidays(spark, 2021, 2021).collect()}
    assert ("Thanksgiving", dt.date(2021, 11, 25)) in h
    assert ("Memorial Day", dt.date(2021, 5, 31)) in h
    assert ("Independence Day (Observed)", dt.date(2021, 7, 5)) in h
    assert ("New Year's Day (Observed)", dt.date(2021, 12, 31)) in h


def test_range_join_keeps_a_day_once_per_matching_period(spark):
    periods = spark.createDataFrame(
        [("Wk", "CY", dt.date(2022, 1, 2), dt.date(2022, 1, 8), "2022"),
         ("MTD", "CY", dt.date(2022, 1, 1), dt.date(2022, 1, 25), "2022"),
         ("MTD", "LY", dt.date(2021, 1, 1), dt.date(2021, 1, 25), "2021")],
        "period_type string, date_order string, start_date date, end_date date, period_year string")
    rows = spark.createDataFrame([(dt.date(2022, 1, 2), 1), (dt.date(2022, 1, 25), 2), (dt.date(2022, 1, 26), 4),
                                  (dt.date(2021, 1, 1), 8), (dt.date(2021, 1, 1), 8)], "d date, v long")
    j = attach_periods(rows, periods, "d")
    assert j.count() == 5   # first day in two periods; 26th in none; repeated row kept twice
    agg = (j.groupBy("period_type", "date_order", "period_year")
           .agg(F.sum("v").alias("gross"), F.min("d").alias("first_day"), F.max("d").alias("last_day")))
    out = {r.period_type: r for r in pivot_orders(agg.withColumn("k", F.lit("x")), ["k"]).collect()}
    assert out["MTD"].gross_cy == 3 and out["MTD"].gross_ly == 16 and out["MTD"].gross_ly2 is None
    assert out["MTD"].dates_cy == "[2022-01-02 - 2022-01-25]"
    assert abs(out["MTD"].perc_cy_ly - (3 / 16 - 1)) < 1e-12
    assert out["Wk"].gross_ly is None and out["Wk"].perc_cy_ly is None


def test_month_year_table_twelve_rows_null_poisoning_and_total(spark):
    rows = [(dt.date(2021, 1, 5), 10), (dt.date(2021, 1, 6), None), (dt.date(2021, 2, 1), 3),
            (dt.date(2022, 2, 1), 4), (dt.date(2022, 2, 2), 4)]
    df = spark.createDataFrame(rows, "date date, v long")
    t = month_year_table(df, "date", "v", [2021, 2022])
    got = {r.month_num: (r.month_name, r.y2021, r.y2022) for r in t.collect()}
    assert len(got) == 12
    assert got[1] == ("Jan", None, None) and got[2] == ("Feb", 3, 8) and got[12] == ("Dec", None, None)
    total = add_total_row(t.drop("business_goal"), ["y2021", "y2022"], excluded=["y2022"])
    tot = [r for r in total.collect() if r.month_num == 13][0]
    assert tot.month_name == "Total" and tot.y2021 == 3 and tot.y2022 is None


def test_date_range_label(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 1), dt.date(2022, 1, 23))], "a date, b date")
    assert df.select(date_range_label("a", "b").alias("l")).first().l == "[2022-01-01 - 2022-01-23]"


def test_one_pass_scorecard_equals_per_period_loop(spark):
    import random

    from mallmetrics.operators.periods import compare_periods

    # made-up overlapping periods and rows (nulls, repeated rows, days outside every period)
    rnd = random.Random(7)
    periods = [("Wk", "CY", dt.date(2022, 1, 16), dt.date(2022, 1, 22), "2022"),
               ("Wk", "LY", dt.date(2021, 1, 17), dt.date(2021, 1, 23), "2021"),
               ("MTD", "CY", dt.date(2022, 1, 1), dt.date(2022, 1, 24), "2022"),
               ("MTD", "LY", dt.date(2021, 1, 1), dt.date(2021, 1, 24), "2021"),
               ("MTD", "LY2", dt.date(2020, 1, 1), dt.date(2020, 1, 24), "2020"),
               ("YTD", "CY", dt.date(2022, 1, 1), dt.date(2022, 1, 24), "2022")]
    rows = []
    for _ in range(400):
        d = dt.date(rnd.choice([2020, 2021, 2022]), 1, rnd.randint(1, 31))
        rows.append((d, rnd.choice(["east", "west", None]), rnd.choice([None, 0, 1, 5, 12])))
    rows += rows[:20]
    pdf = spark.createDataFrame(periods, "period_type string, date_order string, start_date date, "
                                         "end_date date, period_year string")
    df = spark.createDataFrame(rows, "d date, region string, v long")
    got = compare_periods(df, pdf, "d", [("All", F.lit("all")), ("Region", F.col("region"))],
                          F.coalesce(F.sum("v"), F.lit(0)))
    got = {(r.grouping, r.group_value, r.period_type): r for r in got.collect()}

    want = {}
    for ptype, order, lo, hi, _ in periods:
        for grouping, key in [("All", lambda r: "all"), ("Region", lambda r: r[1])]:
            inside = [r for r in rows if lo <= r[0] <= hi]
            for gv in {key(r) for r in inside}:
                sel = [r for r in inside if key(r) == gv]
                want.setdefault((grouping, gv, ptype), {})[order] = (
                    sum(r[2] or 0 for r in sel), min(r[0] for r in sel), max(r[0] for r in sel))
    assert set(got) == set(want)
    for k, orders in want.items():
        row = got[k]
        for order in ("CY", "LY", "LY2"):
            g = getattr(row, f"gross_{order.lower()}")
            if order in orders:
                total, first, last = orders[order]
                assert g == total
                assert getattr(row, f"dates_{order.lower()}") == f"[{first} - {last}]"
            else:
                assert g is None


def test_densified_member_series_has_one_row_per_day_and_channel(spark):
    from mallmetrics.plans.members import CHANNELS, SPINE_END, SPINE_START, new_members_daily_by_channel
    from tests.conftest import table_dir

    for scale in ["sf0.001", "odd"]:
        d = new_members_daily_by_channel(spark, table_dir(scale)).where(F.col("web_cent").isin(list(CHANNELS)))
        days = (SPINE_END - SPINE_START).days + 1
        in_spine = d.where(F.col("date").between(F.lit(SPINE_START), F.lit(SPINE_END)))
        assert in_spine.count() == days * len(CHANNELS)
        assert in_spine.select("date", "web_cent").distinct().count() == days * len(CHANNELS)
        assert d.where(F.col("new_mem_count") < 0).count() == 0


def test_shuffle_sizing_scales_with_cores_and_respects_settings(spark):
    from mallmetrics.session import initial_shuffle_partitions, size_shuffles_for_cluster

    assert initial_shuffle_partitions(8) == 200
    assert initial_shuffle_partitions(8000) == 32000
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    size_shuffles_for_cluster(spark)   # the test session names its own shuffle partition count
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) == before

"""Writers replace earlier output on rerun; approximate aggregates stay within
their stated error; the refresh entry can resume."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from mallmetrics.plans.receipts import (receipt_amount_quantiles_approx, receipts_daily_customers_approx,
                                        receipts_valid_clean)
from mallmetrics.plans.traffic import AS_OF, save_traffic_daily, traffic_daily_clean, traffic_scorecard
from mallmetrics.sources import write_csv
from tests.conftest import table_dir


def test_partitioned_write_replaces_on_rerun(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="out-"), "traffic_daily")
    df = traffic_daily_clean(spark, table_dir("sf0.001"))
    save_traffic_daily(df, out)
    save_traffic_daily(df, out)
    back = spark.read.parquet(out)
    assert back.count() == df.count()
    assert set(back.columns) >= {"center_id", "date", "traffic", "year"}


def test_csv_report_has_header_and_na(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="out-"), "scorecard")
    write_csv(traffic_scorecard(spark, table_dir("sf0.001")), out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    text = open(os.path.join(out, files[0])).read().splitlines()
    assert text[0].startswith("grouping,group_value,period_type,gross_cy")
    assert any(",NA" in line for line in text[1:])


def test_approx_distinct_within_five_percent(spark):
    d = table_dir("sf0.01")
    approx = receipts_daily_customers_approx(spark, d)
    exact = (receipts_valid_clean(spark, d).groupBy(F.col("created_day").alias("date"))
             .agg(F.countDistinct("customer_id").alias("k"), F.count("*").alias("n")))
    j = approx.join(exact, "date").toPandas()
    assert (j.rows == j.n).all()
    assert (np.abs(j.approx_customers - j.k) <= 0.05 * j.k).all()


def test_approx_quantiles_rank_within_one_percent(spark):
    d = table_dir("sf0.01")
    q = receipt_amount_quantiles_approx(spark, d).toPandas().set_index("year")
    v = (receipts_valid_clean(spark, d).where(F.col("receipt_amount").isNotNull())
         .select(F.year("purchase_day").alias("year"), F.col("receipt_amount").cast("double").alias("a"))
         .toPandas())
    for year, g in v.groupby("year"):
        a = np.sort(g.a.to_numpy())
        n = len(a)
        assert q.loc[year, "n"] == n
        for p in (25, 50, 75, 90, 95):
            val = q.loc[year, f"p{p}"]
            lo, hi = np.searchsorted(a, val, "left"), np.searchsorted(a, val, "right")
            target = p / 100 * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_refresh_resumes_after_a_stop(spark):
    from mallmetrics.plans.refresh import kpi_refresh, refresh_dir

    out = tempfile.mkdtemp(prefix="refresh-")
    tables = table_dir("sf0.001")
    dated = refresh_dir(out, AS_OF)
    # a run that stopped after its first output
    save_traffic_daily(traffic_daily_clean(spark, tables), os.path.join(dated, "traffic_daily_clean"))
    first = {r.output: r.status for r in kpi_refresh(spark, tables, out, resume=True).collect()}
    assert first["traffic_daily_clean"] == "kept"
    assert all(s == "written" for name, s in first.items() if name != "traffic_daily_clean")
    again = {r.output: r.status for r in kpi_refresh(spark, tables, out, resume=True).collect()}
    assert set(again) == set(first) and set(again.values()) == {"kept"}
    bundle = spark.read.option("header", True).csv(os.path.join(dated, "scorecard_bundle"))
    assert bundle.count() > 0 and "lookup" in bundle.columns


def test_approx_distinct_large_group_within_five_percent(spark):
    from mallmetrics.plans.receipts import approx_distinct_by

    # made-up day: 300,000 distinct keys, every tenth key repeated, one hot key holding a third of rows
    base = spark.range(300_000).select(F.lit(1).alias("day"), F.col("id").alias("k"))
    repeats = base.where(F.col("k") % 10 == 0)
    hot = spark.range(150_000).select(F.lit(1).alias("day"), F.lit(7).cast("long").alias("k"))
    small = spark.createDataFrame([(2, 1), (2, 1), (2, 5), (3, None)], "day int, k long")
    rows = base.unionByName(repeats).unionByName(hot).unionByName(small)
    got = {r.day: (r.approx_customers, r.rows) for r in approx_distinct_by(rows, "day", "k").collect()}
    assert abs(got[1][0] - 300_000) <= 0.05 * 300_000
    assert got[1][1] == 300_000 + 30_000 + 150_000
    assert got[2] == (2, 3)
    assert got[3] == (0, 1)


def test_table_falls_back_to_csv_export_with_declared_schema(spark):
    from mallmetrics.sources import read_table

    folder = tempfile.mkdtemp(prefix="csv-tables-")
    # a made-up spreadsheet export: unpadded m/d/yyyy labels, a blank label, the total row, a null count
    with open(os.path.join(folder, "web_sessions.csv"), "w") as fh:
        fh.write("day_index,sessions\n1/2/2021,10\n12/31/2021,\n,5\nDay Index total,15\n")
    df = read_table(spark, folder, "web_sessions")
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [("day_index", "string"),
                                                                                ("sessions", "bigint")]
    rows = sorted((r.day_index or "", r.sessions) for r in df.collect())
    assert rows == [("", 5), ("1/2/2021", 10), ("12/31/2021", None), ("Day Index total", 15)]
    from mallmetrics.plans.web import web_sessions_daily_load

    daily = sorted((r.date, r.sessions) for r in web_sessions_daily_load(spark, folder).collect())
    assert daily == [(dt.date(2021, 1, 2), 10), (dt.date(2021, 12, 31), None)]

"""Streaming funnels: results equal the batch series, a restart resumes without
loss or double counting, and a replayed micro-batch is idempotent."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from mallmetrics.plans.contacts import wifi_daily_optins
from mallmetrics.plans.receipts import receipts_daily_funnel
from mallmetrics.streaming import funnels
from tests.compare import assert_same
from tests.conftest import table_dir


def _split_table(src_tables: str, name: str, parts: int, dst: str) -> list[str]:
    """Copy a table as `parts` files inside a folder named like the table (rows shuffled)."""
    t = pq.read_table(os.path.join(src_tables, f"{name}.parquet"))
    t = t.take(list(reversed(range(t.num_rows))))
    folder = os.path.join(dst, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = (t.num_rows + parts - 1) // parts
    return [(folder, t.slice(i * step, step)) for i in range(parts)]


def _copy_small_tables(src, dst, names):
    for n in names:
        pq.write_table(pq.read_table(os.path.join(src, f"{n}.parquet")), os.path.join(dst, f"{n}.parquet"))


def test_receipts_stream_restart_resumes(spark):
    src = table_dir("odd")
    dst = tempfile.mkdtemp(prefix="stream-tables-")
    pieces = _split_table(src, "receipts", 3, dst)
    state, ckpt = tempfile.mkdtemp(prefix="state-"), tempfile.mkdtemp(prefix="ckpt-")
    for i, (folder, piece) in enumerate(pieces[:2]):
        pq.write_table(piece, os.path.join(folder, f"part-{i}.parquet"))
    funnels.receipts_stream_daily_funnel(spark, dst, state, ckpt)        # first run, stops at its end
    folder, piece = pieces[2]
    pq.write_table(piece, os.path.join(folder, "part-2.parquet"))        # rows arrive later
    got = funnels.receipts_stream_daily_funnel(spark, dst, state, ckpt)  # restart on the same checkpoint
    assert_same(got, receipts_daily_funnel(spark, src).toPandas())


def test_replayed_batch_rewrites_the_same_table(spark):
    import datetime as dt

    state = tempfile.mkdtemp(prefix="state-")
    day1, day2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    write_logs = funnels.daily_sink(os.path.join(state, funnels.WIFI_LOGS))
    write_customers = funnels.daily_sink(os.path.join(state, funnels.WIFI_CUSTOMERS))
    logs = spark.createDataFrame([(day1, 3), (day2, 1)], "date date, uniq_log long")
    write_logs(logs, 0)
    write_logs(logs, 0)   # the same batch again, as after a failure before its commit
    write_customers(spark.createDataFrame([(day1, 1)], "date date, distc_cust long"), 0)
    # a later batch carries the whole table again, with new values
    write_logs(spark.createDataFrame([(day1, 5), (day2, 1)], "date date, uniq_log long"), 1)
    got = sorted((r.date, r.uniq_log, r.distc_cust) for r in funnels.wifi_optins_state(spark, state).collect())
    assert got == [(day1, 5, 1), (day2, 1, 0)]


def test_state_before_any_batch_is_empty(spark):
    state = tempfile.mkdtemp(prefix="state-")
    assert funnels.receipts_funnel_state(spark, state).count() == 0


def test_wifi_stream_equals_batch_days_with_rows(spark):
    src = table_dir("odd")
    dst = tempfile.mkdtemp(prefix="stream-tables-")
    _copy_small_tables(src, dst, ["contact_types", "centers"])
    for i, (folder, piece) in enumerate(_split_table(src, "contacts", 2, dst)):
        pq.write_table(piece, os.path.join(folder, f"part-{i}.parquet"))
    got = funnels.contacts_stream_wifi_optins(spark, dst)
    ref = wifi_daily_optins(spark, src).where("uniq_log > 0").toPandas()
    assert_same(got, ref)


def test_wifi_stream_restart_resumes(spark):
    src = table_dir("odd")
    dst = tempfile.mkdtemp(prefix="stream-tables-")
    _copy_small_tables(src, dst, ["contact_types", "centers"])
    pieces = _split_table(src, "contacts", 3, dst)
    state, ckpt = tempfile.mkdtemp(prefix="state-"), tempfile.mkdtemp(prefix="ckpt-")
    for i, (folder, piece) in enumerate(pieces[:2]):
        pq.write_table(piece, os.path.join(folder, f"part-{i}.parquet"))
    funnels.contacts_stream_wifi_optins(spark, dst, state, ckpt)          # first run, stops at its end
    folder, piece = pieces[2]
    pq.write_table(piece, os.path.join(folder, "part-2.parquet"))         # rows arrive later
    got = funnels.contacts_stream_wifi_optins(spark, dst, state, ckpt)    # restart on the same checkpoint
    assert_same(got, wifi_daily_optins(spark, src).where("uniq_log > 0").toPandas())

"""Scorecards and reports of any day, forecasts of single centers, and the interaction log, on hand-written rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from mallmetrics.operators.forecast import forecast_each
from mallmetrics.operators.moving_windows import members_alike, window_totals
from mallmetrics.plans import activity, forecasts, history, incremental, interactions, refresh, sales, series, traffic
from mallmetrics.schemas import TABLES
from mallmetrics.sources.sinks import write_table
from mallmetrics.sources.tables import TablesOn
from tests.conftest import table_dir

UTC = dt.timezone.utc


def written(spark, rows: dict[str, list[dict]]) -> str:
    """A folder with all source tables; columns that a row leaves out are null."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, schema in TABLES.items():
        values = [tuple(r.get(c) for c in schema.names) for r in rows.get(name, [])]
        spark.createDataFrame(values, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def at(*when: int) -> dt.datetime:
    return dt.datetime(*when, tzinfo=UTC)


@pytest.fixture
def interaction_tables(spark):
    # Customers, staff and promotions are made up for the test.
    header = dict(customer_id=1, status="A", created_by=7, center_id=1)
    headers = [(1, at(2020, 5, 1, 9), at(2020, 5, 3, 23, 59, 59, 900_000), {}), (2, at(2020, 5, 2), at(2020, 5, 2), {"created_by": 8}),
               (3, at(2022, 1, 25), at(2022, 1, 25), {"created_by": 9, "center_id": None}), (4, at(2022, 1, 25), at(2022, 1, 25, 0, 0, 1), {}),
               (5, at(2020, 1, 1), at(2020, 1, 1), {"center_id": 2}), (6, at(2020, 1, 1), at(2020, 1, 1), {"status": "A "}), (7, None, at(2020, 1, 1), {})]
    line = dict(status="V", product_id=1, quantity=1, price=decimal.Decimal(1), created_on=at(2020, 1, 1))
    lines = [(10, 1, {"promo_id": 5, "description": "line"}), (11, 1, {"promo_id": 99, "description": "line"}), (12, 1, {"product_id": 2}), (13, 1, {"product_id": 6}),
             (14, 1, {"status": "D"}), (20, 2, {}), (30, 3, {}), (40, 4, {}), (50, 5, {}), (60, 6, {}), (70, 7, {})]
    contact = dict(customer_id=2, contact_type_id=4, promo_id=7001, center_id=1, created_by=7)
    contacts = [(1, at(2021, 3, 1), at(2021, 3, 4, 12, 30), {}), (1, at(2021, 3, 1), at(2021, 3, 4, 12, 30), {}), (2, at(2021, 3, 1), at(2021, 3, 1), {"contact_type_id": 13}),
                (3, at(2021, 3, 1), at(2021, 3, 1), {"promo_id": 7002}), (4, at(2021, 3, 1), at(2021, 3, 1), {"promo_id": 5})]
    return written(spark, {
        "centers": [dict(center_id=1, is_closed=False), dict(center_id=2, is_closed=True)],
        "transactions": [header | dict(transaction_id=i, transaction_date=d, created_on=c) | more for i, d, c, more in headers],
        "transaction_details": [line | dict(detail_id=i, transaction_id=t) | more for i, t, more in lines],
        "contacts": [contact | dict(contact_id=i, contact_date=d, created_on=c) | more for i, d, c, more in contacts],
        "contact_types": [dict(contact_type_id=4)], "promos": [dict(promo_id=5, description="Spring"), dict(promo_id=7001)],
        "products": [dict(product_id=1, product_name="New"), dict(product_id=2, product_name="Card", description="gift")],
        "logins": [dict(login_id=7, first_name="Ann", last_name="Lee", title="Desk"), dict(login_id=8, first_name="Bo", title="IT")]})


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_interactions_have_the_day_of_one_column_and_the_time_of_another(spark, interaction_tables, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = interactions.customer_interaction_log(spark, interaction_tables).withColumn("second", F.unix_seconds("occurred_at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {(r.source[0], r.event_id): (dt.datetime.fromtimestamp(r.second, UTC), r.csr_name, r.title, r.user_type, r.detail) for r in rows}
    late, ann = at(2020, 5, 1, 23, 59, 59), ("Ann Lee", "Desk", "Human")
    assert got == {("R", 10): (late, *ann, "Spring"), ("R", 11): (late, *ann, "line"), ("R", 12): (late, *ann, "Card-gift"), ("R", 13): (late, *ann, None),
                   ("R", 20): (at(2020, 5, 2), None, "IT", "Web-Tech", "New-"), ("R", 30): (at(2022, 1, 25), None, None, "Web-Tech", "New-"),
                   ("C", 1): (at(2021, 3, 1, 12, 30), None, None, None, "")}
    assert len(rows) == len(got)


def test_first_activities_of_six_years(spark):
    receipts = [(y, m, d) for y in range(2016, 2024) for m, d in ((y - 2013, 9), (y - 2013, 1), (12, 31)) if m < 13]
    folder = written(spark, {
        "receipts": [dict(customer_id=1, created_on=at(*day), receipt_id=i, status="A") for i, day in enumerate(receipts)],
        "transactions": [dict(transaction_id=1, customer_id=1, status="A", created_on=at(2015, 1, 1), transaction_date=at(2015, 1, 1))],
        "transaction_details": [dict(detail_id=1, transaction_id=1, product_id=1, status="A", created_on=at(2015, 1, 1))]})
    table = {r.month_num: tuple(r)[2:] for r in activity.first_activity_month_matrix(spark, folder).collect()}
    assert table[13] == (1,) * 6
    for month in range(1, 13):
        assert table[month] == tuple(1 if month == year - 2013 else None for year in range(2017, 2023))


def test_window_totals_equal_direct_counts(spark):
    rng, start = random.Random(7), dt.date(2021, 1, 1)
    day = lambda i: start + dt.timedelta(days=i)
    windows = [("s", "weeks", day(i), day(i + 6)) for i in range(0, 80, 7)] + [("s", "to date", day(i - i % 30), day(i)) for i in range(90)] + [("t", "long", day(i), day(i + 50)) for i in range(30)]
    rows = []
    for _ in range(400):
        first = rng.randrange(-5, 95)
        rows.append((rng.choice(["a", "b", None]), rng.choice("sst"), day(first), day(first + rng.choice([0, 0, 0, 4])), 1, rng.choice([None, 2, -1]), rng.choice([None, 1, 2, 3, 4, 5])))
    facts = spark.createDataFrame(rows, "key string, window_set string, first_day date, last_day date, n long, total long, member long")
    got = window_totals(facts.drop("member"), facts.drop("n", "total"), spark.createDataFrame(windows * 2, "window_set string, kind string, start_date date, end_date date"), ["key"])
    want = {}
    for key in ("a", "b", None):
        for window_set, kind, first, last in windows:
            inside = [r for r in rows if r[0] == key and r[1] == window_set and first <= r[2] and r[3] <= last]
            if inside:
                want[key, kind, first, last] = (len(inside), sum(r[5] or 0 for r in inside), len({r[6] for r in inside} - {None}))
    assert {(r.key, r.kind, r.start_date, r.end_date): (int(r.n), int(r.total), int(r.n_members)) for r in got.collect()} == want


def test_members_with_the_same_days_are_placed_together(spark):
    days = [dt.date(2021, 1, d) for d in (1, 5, 9)]
    rows = [("a", "s", day, day, member) for member in range(50) for day in days[:3 if member < 20 else 2]] * 2
    members = spark.createDataFrame(rows, "key string, window_set string, first_day date, last_day date, member long")
    got = {(r.first_day, r.seen, r.n_members) for r in members_alike(members, ["key"]).collect()}
    assert got == {(days[0], None, 50), (days[1], days[0], 50), (days[2], days[1], 20)}


def test_history_agrees_with_the_scorecards_of_a_day(spark):
    tables, same = table_dir("sf0.01"), ["gross_cy", "gross_ly", "gross_ly2", "perc_cy_ly", "perc_cy_ly2"]
    past = {r.lookup: r for r in history.scorecard_history(spark, tables).where(F.col("run_day") == F.lit(traffic.AS_OF)).collect()}
    now = {r.lookup: r for r in refresh.scorecard_bundle_export(spark, tables).collect()}
    assert set(past) == set(now)
    for lookup, card in now.items():
        assert [past[lookup][c] for c in same] == [None if card[c] is None else pytest.approx(card[c]) for c in same], lookup


def test_a_center_alone_has_the_forecast_it_has_among_others(spark):
    daily = traffic.traffic_daily_clean(spark, table_dir("sf0.01")).select(F.col("center_id").cast("string").alias("series_id"), F.col("date").alias("ds"), F.col("traffic").cast("double").alias("y"))
    some = [r.series_id for r in daily.select("series_id").distinct().orderBy("series_id").limit(3).collect()]
    short = spark.createDataFrame([("new", dt.date(2021, 12, 31), 5.0), ("two days", dt.date(2021, 12, 30), 5.0), ("two days", dt.date(2021, 12, 31), 7.0)], daily.schema)
    together = forecast_each(daily.where(F.col("series_id").isin(some)).unionByName(short), forecasts.TRAFFIC_SCENARIOS).toPandas()
    alone = forecast_each(daily.where(F.col("series_id") == some[1]), forecasts.TRAFFIC_SCENARIOS).toPandas()
    order = ["model", "ds"]
    a, b = alone.sort_values(order), together[together.series_id == some[1]].sort_values(order)
    assert len(a) == len(b) > 2000 and abs(a.yhat.to_numpy() - b.yhat.to_numpy()).max() < 1e-6 * a.yhat.abs().max()
    assert "new" not in set(together.series_id) and set(together[together.series_id == "two days"].model) == {"M1", "M2"}
    past = together[~together.is_future]
    sums = past.assign(size=past.y.abs()).groupby(["series_id", "model"])[["y", "yhat", "size"]].sum()
    assert ((sums.y - sums.yhat).abs() <= 0.05 * sums["size"]).all()
    assert ((together.yhat_lower <= together.yhat) & (together.yhat <= together.yhat_upper)).all()


def test_reports_follow_an_earlier_report_date(spark):
    day = dt.date(2021, 12, 25)
    out = tempfile.mkdtemp(prefix="refresh-")
    refresh.kpi_refresh(spark, table_dir("sf0.001"), out, day)
    read = lambda name: spark.read.option("header", True).csv(os.path.join(refresh.refresh_dir(out, day), name))
    locked = read("scorecard_traffic").where("grouping = 'All' and period_type = 'Lck-MTD'").first()
    assert locked.year_cy == "2021" and "2021-11" in locked.dates_cy and locked.gross_cy != "NA"
    current = read("scorecard_traffic").where("grouping = 'All' and period_type = 'YTD'").first()
    assert current.dates_cy.startswith("[2021-01") and "2021-12" in current.dates_cy
    assert "tenant_name_2020" in read("top25_tenants_by_category").columns and read("top25_chains").count() > 0
    goals = read("traffic_goal_table")
    assert {"y2021", "fc2021_mid"} < set(goals.columns) and "y2022" not in goals.columns
    assert goals.where("fc2021_mid <> 'NA'").count() == 12


def test_series_and_periods_follow_a_later_report_date(spark):
    tables = TablesOn(table_dir("sf0.01"), dt.date(2022, 2, 25))
    assert sales.ranking_years(tables.day) == [2021, 2020, 2019]
    assert series.traffic_series(spark, tables).agg(F.max("ds")).first()[0] > dt.date(2022, 1, 31)
    locked = traffic.traffic_scorecard(spark, tables, tables.day).where("grouping = 'All' and period_type = 'Lck-MTD'").first()
    assert "2022-01" in locked.dates_cy
    scenarios = forecasts.for_year(forecasts.TRAFFIC_SCENARIOS, 2023)
    assert [s.train_end for s in scenarios] == [dt.date(2023, 1, 1)] * 2 + [dt.date(2020, 1, 1)] * 2 and scenarios[2].horizon == 1461


def test_a_delivery_rebuilds_only_its_months_and_counts_once(spark, monkeypatch):
    # Made-up opt-ins: customer 1 comes twice on one day, the second time entered late.
    contact = dict(contact_type_id=4, promo_id=7001)
    seen = [(1, 1, at(2021, 5, 1), at(2021, 5, 1)), (2, 1, at(2021, 5, 1), at(2022, 2, 3)), (3, 2, at(2021, 5, 1), at(2022, 2, 4)), (4, 3, at(2021, 6, 1), at(2021, 6, 1))]
    tables = written(spark, {"contacts": [contact | dict(contact_id=i, customer_id=c, contact_date=d, created_on=e) for i, c, d, e in seen],
                             "contact_types": [dict(contact_type_id=4)]})
    store, february = os.path.join(tempfile.mkdtemp(prefix="kpis-"), "store"), dt.date(2022, 2, 1)
    state = lambda: {(r.kpi, r.date): (r.value, r.last_delivery) for r in incremental.current_kpis(spark, store).collect()}
    may, june = ("wifi", dt.date(2021, 5, 1)), ("wifi", dt.date(2021, 6, 1))
    assert incremental.apply_delivery(spark, tables, store, None) == [dt.date(2021, 5, 1), dt.date(2021, 6, 1)]
    before = {may: (1, None), june: (1, None)}
    assert state() == before

    def stopped(*args):
        write_table(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(incremental, "write_table", stopped)
    with pytest.raises(KeyboardInterrupt):
        incremental.apply_delivery(spark, tables, store, february)
    assert state() == before
    monkeypatch.undo()
    assert incremental.apply_delivery(spark, tables, store, february) == [dt.date(2021, 5, 1)]
    assert state() == {may: (2, february), june: (1, None)}
    assert incremental.apply_delivery(spark, tables, store, february) == [] == incremental.apply_delivery(spark, tables, store, None)
    assert state() == {may: (2, february), june: (1, None)}


def test_months_of_all_deliveries_are_found_in_one_pass(spark, monkeypatch):
    # Made-up opt-ins, each written twice; customer 1 comes again in a late row.
    contact = dict(contact_type_id=4, promo_id=7001)
    seen = [(1, 1, at(2021, 5, 1), at(2021, 5, 1)), (2, 1, at(2021, 5, 1), at(2022, 2, 3)), (3, 2, at(2021, 6, 1), at(2022, 3, 4)), (4, 3, at(2021, 6, 1), at(2021, 6, 1))]
    tables = written(spark, {"contacts": [contact | dict(contact_id=i, customer_id=c, contact_date=d, created_on=e) for i, c, d, e in seen * 2],
                             "contact_types": [dict(contact_type_id=4)]})
    passes, counted = [], incremental.counting_rows
    monkeypatch.setattr(incremental, "counting_rows", lambda *args, **kwargs: passes.append(args) or counted(*args, **kwargs))
    got = {(r.date, r.value, r.last_delivery) for r in incremental.incremental_kpi_refresh(spark, tables).collect()}
    assert got == {(dt.date(2021, 5, 1), 1, dt.date(2022, 2, 1)), (dt.date(2021, 6, 1), 2, dt.date(2022, 3, 1))}
    assert len(passes) == 1 + 3  # one to find the months, one for each delivery

"""Forecast engine and trend smoothing, checked against closed forms and a
brute-force fit on series built here (made up for the test)."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

from mallmetrics.operators import forecast as FO
from mallmetrics.operators.smoothing import local_regression, loess


def _series(spark, sid, start, n, fn, missing=()):
    rows = []
    for i in range(n):
        d = start + dt.timedelta(days=i)
        rows.append((sid, d, None if i in missing else float(fn(i, d))))
    return spark.createDataFrame(rows, "series_id string, ds date, y double")


def test_linear_trend_and_seasonality_are_recovered(spark):
    start = dt.date(2017, 1, 1)

    def truth(i, d):
        days = (d - dt.date(1970, 1, 1)).days
        return 1000 + 0.5 * i + 80 * math.sin(2 * math.pi * days / 365.25) + 30 * math.sin(2 * math.pi * days / 7)

    s = _series(spark, "synthetic", start, 1200, truth, missing={5, 6, 700})
    spec = [("synthetic", FO.Scenario("A", "lin", "linear", None, dt.date(2020, 1, 1), 60, shock=False,
                                       holidays=False))]
    f = FO.forecast(s, spec).toPandas()
    hist = f[f.y.notna()]
    assert np.max(np.abs(hist.yhat - hist.y)) < 5.0
    fut = f[f.is_future].sort_values("ds")
    assert len(fut) == 60
    expect = [truth((d - start).days, d) for d in fut.ds]
    assert np.max(np.abs(fut.yhat.to_numpy() - np.array(expect))) < 10.0
    comp = f.trend + f.holidays + f.weekly + f.yearly
    assert np.allclose(comp, f.yhat)
    assert (f.yhat_lower <= f.yhat).all() and (f.yhat <= f.yhat_upper).all()


def test_flat_growth_has_constant_trend_and_missing_values_skip_fit(spark):
    s = _series(spark, "flat", dt.date(2019, 1, 1), 400, lambda i, d: 50.0 + (i % 7), missing={3, 4})
    spec = [("flat", FO.Scenario("F", "flat", "flat", None, None, 10, shock=False, holidays=False))]
    f = FO.forecast(s, spec).toPandas()
    assert f.trend.round(6).nunique() == 1
    assert len(f) == 400 + 10   # every history date, missing ones included, plus the horizon


def test_distributed_gram_equals_numpy(spark):
    s = _series(spark, "g", dt.date(2018, 1, 1), 500, lambda i, d: 10 + (i % 13) * 0.7)
    spec_list = [("g", FO.Scenario("L", "L", "linear", None, None, 5, shock=True, holidays=True))]
    specs = FO.spec_frame(spark, spec_list)
    rows = FO.design(FO.training_rows(s, specs)).withColumn("ys", s.y.cast("double"))
    rows = rows.withColumn("ys", rows.y / rows.y_scale).repartition(7)
    parts = rows.select(*FO.KEY, "x", "ys").mapInPandas(FO._partial_grams, FO.GRAM_SCHEMA).toPandas()
    p = FO.n_features()
    gram = np.sum(np.vstack(parts.gram.to_numpy()), axis=0).reshape(p, p)
    local = rows.select("x", "ys").toPandas()
    X = np.vstack(local.x.to_numpy())
    assert len(parts) > 1
    assert np.allclose(gram, X.T @ X)
    assert np.allclose(np.sum(np.vstack(parts.xty.to_numpy()), axis=0), X.T @ local.ys.to_numpy())


def test_logistic_growth_stays_below_cap(spark):
    def truth(i, d):
        return 20 + 80 / (1 + math.exp(-(i - 300) / 60.0))
    s = _series(spark, "sat", dt.date(2018, 1, 1), 730, truth)
    spec = [("sat", FO.Scenario("S", "S", "logistic", None, None, 200, shock=False, holidays=False,
                                cap=110.0, floor=20.0))]
    f = FO.forecast(s, spec).toPandas()
    hist = f[f.y.notna()]
    assert np.mean(np.abs(hist.yhat - hist.y)) < 3.0
    assert f.trend.max() <= 110.0 + 1e-6
    assert np.allclose(f.trend + f.holidays + f.weekly + f.yearly, f.yhat)


def test_monthly_horizon_counts_months(spark):
    rows = [("m", dt.date(2016 + (i // 12), i % 12 + 1, 1), 100.0 + i) for i in range(48)]
    s = spark.createDataFrame(rows, "series_id string, ds date, y double")
    spec = [("m", FO.Scenario("M", "M", "linear", None, None, 24, freq="MS", shock=False))]
    f = FO.forecast(s, spec).toPandas()
    fut = f[f.is_future].sort_values("ds")
    assert list(fut.ds)[0] == dt.date(2020, 1, 1) and list(fut.ds)[-1] == dt.date(2021, 12, 1)
    assert f.weekly.abs().max() == 0


def _loess_brute(x, y, span):
    n = len(x)
    q = int(np.floor(span * n))
    out = []
    for i in range(n):
        d = np.abs(x - x[i])
        idx = np.argsort(d, kind="stable")[:q]
        dm = d[idx].max()
        w = (1 - (d[idx] / dm) ** 3) ** 3
        X = np.vander(x[idx] - x[i], 3, increasing=True)
        b = np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (w * y[idx]))
        out.append(b[0])
    return np.array(out)


def test_loess_matches_brute_force_with_gaps():
    rng = np.random.default_rng(7)
    x = np.sort(rng.choice(np.arange(0, 900), size=300, replace=False)).astype(float)
    y = np.sin(x / 60.0) * 10 + rng.normal(0, 1, size=len(x))
    assert np.allclose(loess(x, y, 0.75), _loess_brute(x, y, 0.75), atol=1e-6)


def test_local_regression_per_series(spark):
    rows = [("a", dt.date(2020, 1, 1) + dt.timedelta(days=i), float(i * 2)) for i in range(50)]
    rows += [("b", dt.date(2020, 1, 1) + dt.timedelta(days=3 * i), float(i % 5)) for i in range(40)]
    out = local_regression(spark.createDataFrame(rows, "series string, date date, y double")).toPandas()
    a = out[out.series == "a"]
    assert len(a) == 50 and np.allclose(a.trend, a.y)   # a straight line is reproduced exactly
    assert len(out[out.series == "b"]) == 40


def test_exploratory_traffic_forecast_has_no_calendar_terms_and_one_year_ahead(spark):
    from mallmetrics.plans.forecasts import traffic_exploratory_forecast
    from tests.conftest import table_dir

    f = traffic_exploratory_forecast(spark, table_dir("sf0.001")).toPandas()
    assert set(f.model) == {"M0"}
    assert np.allclose(f.holidays, 0.0)
    assert np.allclose(f.trend + f.holidays + f.weekly + f.yearly, f.yhat)
    hist, fut = f[~f.is_future], f[f.is_future]
    assert len(fut) == 365
    assert fut.ds.min() == hist.ds.max() + dt.timedelta(days=1)
    assert fut.ds.max() == hist.ds.max() + dt.timedelta(days=365)


def test_trend_variance_closed_form_matches_simulation():
    # brute force: simulate future changepoints (Poisson count, uniform times, Laplace slope changes)
    rng = np.random.default_rng(3)
    rate, lam, h = FO.N_CHANGEPOINTS, 0.02, 0.4
    n = rng.poisson(rate * h, size=200_000)
    shift = np.zeros(n.size)
    for k in np.unique(n):
        idx = np.where(n == k)[0]
        if k == 0:
            continue
        s = rng.uniform(0.0, h, size=(idx.size, k))
        d = rng.laplace(0.0, lam, size=(idx.size, k))
        shift[idx] = (d * (h - s)).sum(axis=1)
    closed = 2.0 / 3.0 * rate * lam ** 2 * h ** 3
    assert abs(shift.var() - closed) <= 0.03 * closed


def test_future_interval_widens_for_linear_growth_only(spark):
    def truth(i, d):
        return 200 + (0.3 * i if i < 400 else 120 - 0.2 * (i - 400)) + 10 * math.sin(2 * math.pi * i / 7)

    s = _series(spark, "bend", dt.date(2018, 1, 1), 800, truth)
    specs = [("bend", FO.Scenario("L", "L", "linear", None, None, 200, shock=False, holidays=False)),
             ("bend", FO.Scenario("F", "F", "flat", None, None, 200, shock=False, holidays=False))]
    f = FO.forecast(s, specs).toPandas().sort_values("ds")
    f["width"] = f.yhat_upper - f.yhat_lower
    lin, flat = f[f.model == "L"], f[f.model == "F"]
    hist_w = lin[~lin.is_future].width
    assert np.allclose(hist_w, hist_w.iloc[0])
    fut_w = lin[lin.is_future].width.to_numpy()
    assert np.all(np.diff(fut_w) >= -1e-9) and fut_w[-1] > hist_w.iloc[0] * 1.01
    assert np.allclose(flat.width, flat.width.iloc[0])


def _month_after(d, n=1):
    y, m = divmod(d.month - 1 + n, 12)
    return dt.date(d.year + y, m + 1, 1)


def test_kpi_scenarios_have_their_models_horizons_and_components(spark):
    from mallmetrics.plans import forecasts as FC
    from tests.conftest import table_dir

    cases = [(FC.traffic_forecast_scenarios, FC.TRAFFIC_SCENARIOS),
             (FC.revenue_forecast_scenarios, FC.REVENUE_SCENARIOS),
             (FC.web_sessions_forecast_scenarios, FC.WEB_SCENARIOS),
             (FC.new_member_forecast_scenarios, FC.MEMBER_CENTER_SCENARIOS + FC.MEMBER_WEB_SCENARIOS)]
    for job, scenarios in cases:
        f = job(spark, table_dir("sf0.001")).toPandas()
        assert set(zip(f.model, f.label)) == {(s.model, s.label) for s in scenarios}
        assert np.allclose(f.trend + f.holidays + f.weekly + f.yearly, f.yhat)
        assert (f.yhat_lower <= f.yhat).all() and (f.yhat <= f.yhat_upper).all()
        for (sid, model), g in f.groupby(["series_id", "model"]):
            s = next(x for x in scenarios if x.model == model)
            hist, fut = g[~g.is_future], g[g.is_future].sort_values("ds")
            assert len(fut) == s.horizon
            last = hist.ds.max()
            assert last < s.train_end and (s.train_start is None or hist.ds.min() >= s.train_start)
            first = _month_after(last) if s.freq == "MS" else last + dt.timedelta(days=1)
            assert fut.ds.iloc[0] == first


def test_goal_table_equals_brute_force_monthly_sums(spark):
    import pandas as pd

    from mallmetrics.plans.goals import goal_table
    from mallmetrics.plans.traffic import traffic_month_year_actuals
    from tests.conftest import table_dir

    # made-up daily forecasts for two labels: negatives, one null day in March, days outside 2022
    rows = []
    for i, d in enumerate(pd.date_range("2021-12-20", "2022-12-31").date):
        rows.append(("A", d, float((i % 11) - 3)))
        rows.append(("B", d, None if d == dt.date(2022, 3, 5) else float(i % 5)))
    fc = spark.createDataFrame(rows, "label string, ds date, yhat double")
    actuals = traffic_month_year_actuals(spark, table_dir("sf0.001"))
    cols = {"A": "fc_a", "B": "fc_b"}
    for clamp in (False, True):
        got = goal_table(actuals, fc, cols, clamp_negative=clamp).toPandas().set_index("month_num")
        ref = actuals.toPandas().set_index("month_num")
        assert list(got.columns) == [c for c in ref.columns if c != "business_goal"] + ["fc_a", "fc_b",
                                                                                        "business_goal"]
        for m in range(1, 13):
            for label, col in cols.items():
                vals = [v for lab, d, v in rows if lab == label and d.year == 2022 and d.month == m]
                if clamp:
                    vals = [None if v is None else max(v, 0.0) for v in vals]
                want = None if any(v is None for v in vals) else sum(vals)
                g = got.loc[m, col]
                assert (want is None and pd.isna(g)) or abs(g - want) < 1e-9
            assert got.loc[m, "y2021"] == ref.loc[m, "y2021"] or (pd.isna(got.loc[m, "y2021"])
                                                                  and pd.isna(ref.loc[m, "y2021"]))
        assert got.business_goal.isna().all()


def test_holdout_overlay_splits_at_each_scenario_cutoff(spark):
    from mallmetrics.plans import forecasts as FC
    from mallmetrics.plans import series as S
    from tests.conftest import table_dir

    tables = table_dir("sf0.001")
    f = FC.forecast_holdout_overlay(spark, tables).toPandas()
    cut = {(sid, s.model): s.train_end for sid, sc in [("traffic", FC.TRAFFIC_SCENARIOS), ("web", FC.WEB_SCENARIOS)]
           for s in sc}
    assert set(zip(f.series_id, f.model)) == set(cut)
    for (sid, model), g in f.groupby(["series_id", "model"]):
        assert ((g.ds < cut[(sid, model)]) == (g.split == "train")).all()
    actual = S.traffic_series(spark, tables).toPandas().set_index("ds").y
    t = f[(f.series_id == "traffic") & f.actual.notna()]
    assert np.allclose(t.actual.to_numpy(), actual.loc[t.ds].to_numpy())


def test_feature_frame_equals_brute_force_design(spark):
    import pandas as pd

    from mallmetrics.functions.calendar import holiday_feature_names
    from mallmetrics.plans import forecasts as FC
    from tests.conftest import table_dir

    f = FC.forecast_feature_frame(spark, table_dir("sf0.001")).where("series_id = 'traffic'").toPandas()
    spec = {s.model: s for s in FC.TRAFFIC_SCENARIOS}
    names = holiday_feature_names()
    # a few holidays and observed days written out by hand
    known = {dt.date(2019, 7, 4): "Independence Day", dt.date(2019, 11, 28): "Thanksgiving",
             dt.date(2020, 1, 20): "Martin Luther King Jr. Day", dt.date(2019, 5, 27): "Memorial Day",
             dt.date(2021, 7, 5): "Independence Day (Observed)", dt.date(2021, 12, 24): "Christmas Day (Observed)",
             dt.date(2021, 6, 18): "Juneteenth National Independence Day (Observed)"}
    shock_lo, shock_hi = FO.SHOCK_START, FO.SHOCK_END
    for model, g in f.groupby("model"):
        s = spec[model]
        t0, t1 = g.ds.min(), g.ds.max()
        for r in g.itertuples():
            t = (r.ds - t0).days / max((t1 - t0).days, 1)
            assert abs(r.t - t) < 1e-12
            trend = [1.0] + ([t] + [max(t - c, 0.0) for c in FO.changepoints()] if s.growth == "linear"
                             else [0.0] * (1 + FO.N_CHANGEPOINTS))
            assert np.allclose(r.trend_x, trend)
            days = (r.ds - dt.date(1970, 1, 1)).days
            yearly = [fn(2 * math.pi * k * days / 365.25) for k in range(1, 11) for fn in (math.sin, math.cos)]
            weekly = [fn(2 * math.pi * k * days / 7.0) for k in range(1, 4) for fn in (math.sin, math.cos)]
            assert np.allclose(r.yearly_x, yearly, atol=1e-9) and np.allclose(r.weekly_x, weekly, atol=1e-9)
            on = [1.0 if shock_lo <= r.ds <= shock_hi else 0.0,
                  1.0 if shock_lo <= r.ds - dt.timedelta(days=1) <= shock_hi else 0.0]
            assert list(r.shock_x) == (on if s.shock else [0.0, 0.0])
            if r.ds in known:
                assert r.holidays_x[names.index(known[r.ds])] == 1.0
        hol = np.vstack(g.holidays_x.to_numpy())
        per_year = hol.sum(axis=0) / max(1, len({d.year for d in g.ds}))
        assert hol.max() == 1.0 and per_year.max() <= 1.0 + 1e-9   # each holiday at most once a year
        assert (hol.sum(axis=1) > 0).mean() < 0.05                    # most days are no holiday


def test_traffic_forecast_beats_seasonal_naive_on_held_out_half_year(spark):
    from mallmetrics.plans import series as S
    from tests.conftest import table_dir

    series = S.traffic_series(spark, table_dir("sf0.01"))
    cut = dt.date(2019, 7, 1)
    spec = [("traffic", FO.Scenario("H", "H", "linear", None, cut, 184, shock=False, holidays=True))]
    f = FO.forecast(series, spec).toPandas()
    actual = series.toPandas().set_index("ds").y
    fut = f[f.is_future & f.ds.isin(actual.index)]
    y, yhat = actual.loc[fut.ds].to_numpy(), fut.yhat.to_numpy()
    naive = np.array([actual.get(d - dt.timedelta(days=364), np.nan) for d in fut.ds])   # same weekday last year
    ok = ~np.isnan(naive) & (y > 0)
    assert ok.sum() > 150
    mape = np.mean(np.abs(yhat[ok] - y[ok]) / y[ok])
    naive_mape = np.mean(np.abs(naive[ok] - y[ok]) / y[ok])
    assert mape < naive_mape


def test_logistic_trend_variance_first_order_matches_simulation():
    # brute force: exact logistic curve under simulated future rate changes, small changes
    rng = np.random.default_rng(5)
    rate, lam, h, cap, z0 = FO.N_CHANGEPOINTS, 0.01, 0.3, 1.0, 0.4
    n = rng.poisson(rate * h, size=200_000)
    dz = np.zeros(n.size)
    for k in np.unique(n):
        if k == 0:
            continue
        idx = np.where(n == k)[0]
        s = rng.uniform(0.0, h, size=(idx.size, k))
        dz[idx] = (rng.laplace(0.0, lam, size=(idx.size, k)) * (h - s)).sum(axis=1)
    g = cap / (1.0 + np.exp(-(z0 + dz)))
    g0 = cap / (1.0 + math.exp(-z0))
    first_order = (g0 * (1 - g0 / cap)) ** 2 * 2.0 / 3.0 * rate * lam ** 2 * h ** 3
    assert abs(g.var() - first_order) <= 0.05 * first_order


def test_logistic_future_interval_widens_beyond_history(spark):
    def truth(i, d):
        return 20 + 80 / (1 + math.exp(-(i - 300) / 120.0)) + 3 * math.sin(i)
    s = _series(spark, "sat", dt.date(2018, 1, 1), 500, truth)
    spec = [("sat", FO.Scenario("S", "S", "logistic", None, None, 300, shock=False, holidays=False,
                                cap=130.0, floor=20.0))]
    f = FO.forecast(s, spec).toPandas().sort_values("ds")
    width = (f.yhat_upper - f.yhat_lower).to_numpy()
    hist_w = width[~f.is_future.to_numpy()]
    assert np.allclose(hist_w, hist_w[0])
    assert width[-1] > hist_w[0] * 1.01 and np.isfinite(width).all()

"""Additive trend + seasonality + holiday forecasts for many series at once.

Model (the decomposable form of Harvey & Peters / Taylor & Letham 2018):

    y(t) = trend(t) + yearly(t) + weekly(t) + holidays(t) + noise

* trend: piecewise linear with 25 potential changepoints spread over the first
  80 % of the training span ('linear'), a constant ('flat'), or piecewise
  logistic between a floor and a cap ('logistic');
* yearly: Fourier series of order 10 (period 365.25 days); weekly: order 3
  (daily series only);
* holidays: one indicator per US holiday (and observed day), plus a demand
  shock window with a one-day spill-over.

Priors give a MAP fit: normal on seasonality / holiday effects (scale 10),
normal on slope and offset (scale 5), Laplace on changepoint deltas (scale
`changepoint_prior_scale`, fitted by iteratively re-weighted ridge).

Execution on Spark:

1. design columns are built with column expressions (no Python per row);
2. linear / flat fits are a distributed reduction: each task folds its rows
   into X'X, X'y, y'y per (series, model) with NumPy (`mapInPandas`); the
   partials (one per task and key) are summed and solved per key
   (`applyInPandas`), so no task ever holds a whole series;
3. logistic fits are non-linear and run per (series, model) in
   `applyInPandas`; a group is one aggregated daily series, bounded by the
   calendar span, not by fact volume;
4. coefficients (one small row per key) are joined and the forecast, its
   interval and components are evaluated in the JVM with array functions; the
   80 % interval combines the residual noise with the variance of future trend
   changes (closed form for linear growth, first order for logistic growth;
   see `trend_variance`).

The scenario table and the coefficient table have one row per (series, scenario)
pair.  There may be a few KPIs or one series for each of very many centers, so
Spark decides by their size how both are joined.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mallmetrics.functions.calendar import holiday_feature_names, holiday_features

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
YEARLY_ORDER, YEARLY_PERIOD = 10, 365.25
WEEKLY_ORDER, WEEKLY_PERIOD = 3, 7.0
SEASONALITY_PRIOR_SCALE = 10.0
HOLIDAYS_PRIOR_SCALE = 10.0
TREND_PRIOR_SCALE = 5.0
INTERVAL_Z = 1.2815515655446004  # two-sided 80 % normal interval
SHOCK_START, SHOCK_END = dt.date(2020, 3, 1), dt.date(2021, 5, 1)
KEY = ["series_id", "model"]


@dataclasses.dataclass(frozen=True)
class Scenario:
    """One model of a KPI: growth, training window, shock, horizon, label."""
    model: str
    label: str
    growth: str = "linear"                 # linear | flat | logistic
    train_start: dt.date | None = None     # inclusive
    train_end: dt.date | None = None       # exclusive
    horizon: int = 365                     # steps after the last training date
    freq: str = "D"                        # D (days) | MS (month starts)
    shock: bool = True
    holidays: bool = True
    changepoint_prior_scale: float = 0.05
    cap: float | None = None
    floor: float | None = None


SPEC_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("label", T.StringType()), T.StructField("growth", T.StringType()),
    T.StructField("train_start", T.DateType()), T.StructField("train_end", T.DateType()),
    T.StructField("horizon", T.IntegerType()), T.StructField("freq", T.StringType()),
    T.StructField("shock", T.BooleanType()), T.StructField("holidays", T.BooleanType()),
    T.StructField("cps", T.DoubleType()), T.StructField("cap", T.DoubleType()),
    T.StructField("floor", T.DoubleType()),
])


def _options(s: Scenario) -> tuple:
    """The columns of a scenario, without the series it is for."""
    number = lambda x: None if x is None else float(x)
    return (s.model, s.label, s.growth, s.train_start, s.train_end, s.horizon, s.freq, s.shock, s.holidays,
            number(s.changepoint_prior_scale), number(s.cap), number(s.floor))


def spec_frame(spark: SparkSession, specs: list[tuple[str, Scenario]]) -> DataFrame:
    """The scenario grid as a small DataFrame (one row per series and model)."""
    return spark.createDataFrame([(sid, *_options(s)) for sid, s in specs], SPEC_SCHEMA)


# ---------------------------------------------------------------- design ---

def changepoints() -> list[float]:
    return [CHANGEPOINT_RANGE * j / N_CHANGEPOINTS for j in range(1, N_CHANGEPOINTS + 1)]


def _fourier(days: Column, period: float, order: int) -> list[Column]:
    out = []
    for k in range(1, order + 1):
        arg = days * (2.0 * math.pi * k / period)
        out += [F.sin(arg), F.cos(arg)]
    return out


def feature_blocks(ds: Column, t: Column) -> dict[str, list[Column]]:
    """Design columns grouped by component, before masking."""
    days = F.unix_date(ds).cast("double")
    shock = [F.when(ds.between(F.lit(SHOCK_START), F.lit(SHOCK_END)), 1.0).otherwise(0.0),
             F.when(F.date_sub(ds, 1).between(F.lit(SHOCK_START), F.lit(SHOCK_END)), 1.0).otherwise(0.0)]
    return {
        "trend": [F.lit(1.0), t] + [F.greatest(t - F.lit(s), F.lit(0.0)) for s in changepoints()],
        "yearly": _fourier(days, YEARLY_PERIOD, YEARLY_ORDER),
        "weekly": _fourier(days, WEEKLY_PERIOD, WEEKLY_ORDER),
        "holidays": [F.when(c, 1.0).otherwise(0.0) for _, c in holiday_features(ds)],
        "shock": shock,
    }


def block_slices() -> dict[str, tuple[int, int]]:
    """Index ranges of each component inside the feature array."""
    sizes = {"trend": 2 + N_CHANGEPOINTS, "yearly": 2 * YEARLY_ORDER, "weekly": 2 * WEEKLY_ORDER,
             "holidays": len(_holiday_names()), "shock": 2}
    out, i = {}, 0
    for name in ["trend", "yearly", "weekly", "holidays", "shock"]:
        out[name] = (i, i + sizes[name])
        i += sizes[name]
    return out


def _holiday_names() -> list[str]:
    return holiday_feature_names()


def n_features() -> int:
    return max(hi for _, hi in block_slices().values())


def prior_precision(cps: float) -> np.ndarray:
    """Ridge precision per feature (Laplace features get 1/cps^2 to start)."""
    sl = block_slices()
    prec = np.zeros(n_features())
    lo, hi = sl["trend"]
    prec[lo:lo + 2] = 1.0 / TREND_PRIOR_SCALE ** 2
    prec[lo + 2:hi] = 1.0 / cps ** 2
    for name in ["yearly", "weekly"]:
        lo, hi = sl[name]
        prec[lo:hi] = 1.0 / SEASONALITY_PRIOR_SCALE ** 2
    for name in ["holidays", "shock"]:
        lo, hi = sl[name]
        prec[lo:hi] = 1.0 / HOLIDAYS_PRIOR_SCALE ** 2
    return prec


@functools.cache
def _design_columns() -> tuple[Column, Column]:
    """(t, x) expressions of `design`.

    They depend only on fixed column names, so they are built once per
    process: each of the several hundred Column constructions is a call into
    the JVM, which otherwise dominates the driver-side cost of a forecast."""
    ds = F.col("ds")
    span = F.greatest(F.datediff("t1", "t0"), F.lit(1)).cast("double")
    t = F.datediff(ds, F.col("t0")).cast("double") / span
    blocks = feature_blocks(ds, t)
    linear = F.col("growth") == "linear"
    flat = F.col("growth") == "flat"
    feats = []
    for i, c in enumerate(blocks["trend"]):
        keep = (linear | flat) if i == 0 else linear   # logistic trend is fitted separately
        feats.append(F.when(keep, c).otherwise(0.0))
    feats += blocks["yearly"]
    feats += [F.when(F.col("freq") == "D", c).otherwise(0.0) for c in blocks["weekly"]]
    feats += [F.when(F.col("holidays"), c).otherwise(0.0) for c in blocks["holidays"]]
    feats += [F.when(F.col("shock"), c).otherwise(0.0) for c in blocks["shock"]]
    return t, F.array(*[f.cast("double") for f in feats])


def design(rows: DataFrame) -> DataFrame:
    """Add `t` (time scaled to the training span) and the masked feature array `x`.

    `rows` carries ds, t0, t1 and the spec columns growth, freq, shock, holidays.
    """
    t, x = _design_columns()
    return rows.withColumns({"t": t, "x": x})


# ---------------------------------------------------------- training set ---

def training_rows(series: DataFrame, specs: DataFrame) -> DataFrame:
    """Rows of each (series, model) inside its training window with a value,
    with t0 / t1 (first / last training date) and the value scale."""
    s = series.join(specs, "series_id", "inner")
    s = s.where(F.col("y").isNotNull()
                & (F.col("train_start").isNull() | (F.col("ds") >= F.col("train_start")))
                & (F.col("train_end").isNull() | (F.col("ds") < F.col("train_end"))))
    floor = F.coalesce(F.col("floor"), F.lit(0.0))
    meta = (s.groupBy(*KEY).agg(F.min("ds").alias("t0"), F.max("ds").alias("t1"),
                                F.max(F.abs(F.col("y") - floor)).alias("y_scale")))
    return s.join(meta, KEY, "inner").withColumn(
        "y_scale", F.when(F.col("y_scale") > 0, F.col("y_scale")).otherwise(F.lit(1.0)))


# --------------------------------------------------------------- fitting ---

GRAM_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("gram", T.ArrayType(T.DoubleType())),
    T.StructField("xty", T.ArrayType(T.DoubleType())), T.StructField("yty", T.DoubleType()),
])

COEF_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("beta", T.ArrayType(T.DoubleType())), T.StructField("sigma", T.DoubleType()),
    T.StructField("k", T.DoubleType()), T.StructField("m", T.DoubleType()),
    T.StructField("deltas", T.ArrayType(T.DoubleType())), T.StructField("gammas", T.ArrayType(T.DoubleType())),
])


def _partial_grams(batches):
    """Fold each batch into X'X, X'y, y'y per (series, model)."""
    for pdf in batches:
        if pdf.empty:
            continue
        for (sid, model), g in pdf.groupby(["series_id", "model"], sort=False):
            X = np.vstack(g["x"].to_numpy())
            y = g["ys"].to_numpy(dtype=float)
            yield pd.DataFrame({"series_id": [sid], "model": [model], "n": [len(g)],
                                "gram": [(X.T @ X).ravel()], "xty": [X.T @ y], "yty": [float(y @ y)]})


def solve_map(gram: np.ndarray, xty: np.ndarray, yty: float, n: int, cps: float,
              laplace: slice, iterations: int = 40) -> tuple[np.ndarray, float]:
    """MAP coefficients from sufficient statistics: ridge for normal priors,
    iteratively re-weighted ridge for the Laplace prior on `laplace`."""
    p = len(xty)
    prec = prior_precision(cps)
    sigma2 = max(yty / max(n, 1), 1e-12)
    beta = np.zeros(p)
    for it in range(iterations):
        lam = prec.copy()
        if it > 0:
            lam[laplace] = 1.0 / (cps * (np.abs(beta[laplace]) + 1e-4))
        A = gram / sigma2 + np.diag(lam)
        beta = np.linalg.solve(A, xty / sigma2)
        rss = yty - 2.0 * beta @ xty + beta @ gram @ beta
        sigma2 = max(rss / max(n, 1), 1e-12)
    return beta, math.sqrt(sigma2)


def _solver():
    lo, hi = block_slices()["trend"]
    laplace = slice(lo + 2, hi)
    p = n_features()

    def solve(key, pdf):
        sid, model = key
        gram = np.sum(np.vstack(pdf["gram"].to_numpy()), axis=0).reshape(p, p)
        xty = np.sum(np.vstack(pdf["xty"].to_numpy()), axis=0)
        beta, sigma = solve_map(gram, xty, float(pdf["yty"].sum()), int(pdf["n"].sum()),
                                float(pdf["cps"].iloc[0]), laplace)
        return pd.DataFrame({"series_id": [sid], "model": [model], "beta": [beta.tolist()], "sigma": [sigma],
                             "k": [None], "m": [None], "deltas": [None], "gammas": [None]})
    return solve


def logistic_gammas(k: float, m: float, deltas: np.ndarray, cps: np.ndarray) -> np.ndarray:
    """Offset adjustments that keep the piecewise logistic trend continuous.

    The exponent rate * (t - offset) is a line that bends at the changepoints.
    Its height at each of them follows from the slopes before it; the offset of
    the next piece is where that piece's own line crosses zero."""
    if not len(cps):
        return np.zeros(0)
    slopes = k + np.cumsum(deltas)
    slopes = np.where(np.abs(slopes) < 1e-12, 1e-12, slopes)
    heights = k * (cps[0] - m) + np.concatenate([[0.0], np.cumsum(slopes[:-1] * np.diff(cps))])
    return np.diff(cps - heights / slopes, prepend=m)


def logistic_trend(t: np.ndarray, cap: np.ndarray, k: float, m: float, deltas: np.ndarray,
                   cps: np.ndarray) -> np.ndarray:
    gammas = logistic_gammas(k, m, deltas, cps)
    on = t[:, None] >= cps[None, :]
    rate = k + on @ deltas
    offset = m + on @ gammas
    return cap / (1.0 + np.exp(np.clip(-rate * (t - offset), -500, 500)))


def logistic_start(t: np.ndarray, y: np.ndarray, cap: np.ndarray) -> tuple[float, float]:
    """Rate and offset of the logistic curve nearest to the whole series.

    On the log-odds scale of y / cap the curve is the line k * (t - m), found by
    least squares; values at or beyond the bounds count as 2 % or 98 %."""
    share = np.clip(y / cap, 0.02, 0.98)
    spread = np.sum((t - t.mean()) ** 2)
    odds = np.log(share / (1 - share))
    k = float(np.sum((t - t.mean()) * odds) / spread) if spread > 0 else 0.0
    if abs(k) < 1e-3:
        k = 1e-3
    return k, float(t.mean() - odds.mean() / k)


def fit_logistic(t: np.ndarray, y: np.ndarray, cap: np.ndarray, X: np.ndarray, cps_scale: float,
                 iterations: int = 60):
    """MAP fit of logistic trend + linear seasonal terms by damped Gauss-Newton
    (Levenberg-Marquardt) with ridge priors; returns (k, m, deltas, beta, sigma)."""
    cps = np.array(changepoints())
    nc, p = len(cps), X.shape[1]
    k0, m0 = logistic_start(t, y, cap)
    theta = np.concatenate([[k0, m0], np.zeros(nc), np.zeros(p)])
    prec = np.concatenate([[1 / TREND_PRIOR_SCALE ** 2] * 2, [1 / cps_scale ** 2] * nc, prior_precision(cps_scale)])
    active = np.concatenate([[True, True], np.ones(nc, bool), np.abs(X).sum(axis=0) > 0])

    def resid(th):
        return y - (logistic_trend(t, cap, th[0], th[1], th[2:2 + nc], cps) + X @ th[2 + nc:])

    def objective(th, s2):
        r = resid(th)
        return r @ r / s2 + np.sum(prec * th ** 2)

    r = resid(theta)
    sigma2 = max(r @ r / len(y), 1e-12)
    mu = 1e-2
    for _ in range(iterations):
        r = resid(theta)
        J = np.zeros((len(y), len(theta)))
        for j in np.flatnonzero(active[:2 + nc]):
            h = 1e-6 * max(1.0, abs(theta[j]))
            th = theta.copy()
            th[j] += h
            J[:, j] = -(resid(th) - r) / h
        J[:, 2 + nc:] = X
        g = J.T @ r / sigma2 - prec * theta
        H = J.T @ J / sigma2 + np.diag(prec)
        improved = False
        for _ in range(8):
            step = np.linalg.solve(H + mu * np.diag(np.diag(H) + 1e-9), g)
            cand = theta + step
            if objective(cand, sigma2) < objective(theta, sigma2):
                theta, mu, improved = cand, mu / 3, True
                break
            mu *= 4
        rr = resid(theta)
        sigma2 = max(rr @ rr / len(y), 1e-12)
        if not improved:
            break
    k, m, deltas = theta[0], theta[1], theta[2:2 + nc]
    return k, m, deltas, theta[2 + nc:], math.sqrt(sigma2)


def _logistic_fitter():
    cps = np.array(changepoints())

    def fit(key, pdf):
        sid, model = key
        pdf = pdf.sort_values("t")
        X = np.vstack(pdf["x"].to_numpy())
        k, m, deltas, beta, sigma = fit_logistic(pdf["t"].to_numpy(float), pdf["ys"].to_numpy(float),
                                                 pdf["caps"].to_numpy(float), X, float(pdf["cps"].iloc[0]))
        gammas = logistic_gammas(k, m, deltas, cps)
        return pd.DataFrame({"series_id": [sid], "model": [model], "beta": [list(map(float, beta))],
                             "sigma": [sigma], "k": [float(k)], "m": [float(m)],
                             "deltas": [list(map(float, deltas))], "gammas": [list(map(float, gammas))]})
    return fit


# Design rows are wide (one array of ~80 features each); a task takes about
# this many, so a small aggregated series is still spread over several cores
# instead of the single partition adaptive execution would coalesce it into.
DESIGN_ROWS_PER_TASK = 4_000


def design_partitions(spark: SparkSession, est_rows: int) -> int:
    """Task count for `est_rows` design rows: rows / DESIGN_ROWS_PER_TASK,
    at least 1, at most the cluster's default parallelism."""
    want = -(-max(int(est_rows), 1) // DESIGN_ROWS_PER_TASK)
    return max(1, min(spark.sparkContext.defaultParallelism, want))


def fit_scenarios(series: DataFrame, specs: DataFrame, partitions: int | None = None, whole_keys: bool = False) -> DataFrame:
    """Coefficients per (series, model): beta, sigma and, for logistic growth,
    k, m, deltas, gammas, plus the scaling (t0, t1, y_scale).

    `partitions`, when given, is the task count of the design stage.  A few
    series are spread over all tasks; with `whole_keys`, for many of them, each
    task takes whole series and sums up many small systems one after the other."""
    train = training_rows(series, specs)
    if partitions:
        train = train.repartition(partitions, *KEY).sortWithinPartitions(*KEY) if whole_keys else train.repartition(partitions)
    rows = design(train)
    floor = F.coalesce(F.col("floor"), F.lit(0.0))
    rows = rows.withColumns({"ys": (F.col("y") - floor) / F.col("y_scale"),
                             "caps": (F.coalesce(F.col("cap"), F.lit(0.0)) - floor) / F.col("y_scale")})
    meta = rows.select(*KEY, "t0", "t1", "y_scale").distinct()
    lin = rows.where(F.col("growth") != "logistic").select(*KEY, "x", "ys")
    partials = lin.mapInPandas(_partial_grams, GRAM_SCHEMA).join(specs.select(*KEY, "cps"), KEY)
    lin_coef = partials.groupBy(*KEY).applyInPandas(_solver(), COEF_SCHEMA)
    logi = rows.where(F.col("growth") == "logistic").select(*KEY, "t", "x", "ys", "caps", "cps")
    log_coef = logi.groupBy(*KEY).applyInPandas(_logistic_fitter(), COEF_SCHEMA)
    return lin_coef.unionByName(log_coef).join(meta, KEY, "inner")


# ------------------------------------------------------------ prediction ---

def future_dates(history: DataFrame, specs: DataFrame) -> DataFrame:
    """(series_id, model, ds, is_future): every history date of the series plus
    `horizon` steps (days, or months for monthly series) after the last
    training date."""
    s = history.join(F.broadcast(specs), "series_id", "inner")
    hist = s.where(F.col("train_end").isNull() | (F.col("ds") < F.col("train_end"))).where(
        F.col("train_start").isNull() | (F.col("ds") >= F.col("train_start")))
    last = hist.groupBy(*KEY, "freq", "horizon").agg(F.max("ds").alias("last"))
    steps = F.sequence(F.lit(1), F.col("horizon"))
    fut = last.select(*KEY, F.explode(steps).alias("i"), "freq", "last").select(
        *KEY, F.when(F.col("freq") == "MS", F.add_months("last", F.col("i")))
        .otherwise(F.date_add("last", F.col("i"))).alias("ds"), F.lit(True).alias("is_future"))
    return hist.select(*KEY, "ds", F.lit(False).alias("is_future")).unionByName(fut)


def _dot(x: Column, beta: Column, lo: int, hi: int) -> Column:
    return F.aggregate(F.slice(F.zip_with(x, beta, lambda a, b: a * b), lo + 1, hi - lo),
                       F.lit(0.0), lambda acc, v: acc + v)


def trend_variance(logistic_trend: Column, logistic_cap: Column) -> Column:
    """Variance of the future trend (scaled units) from changepoints yet to come.

    Beyond the training span (scaled time t > 1) new changepoints arrive as a
    Poisson process at the historical rate (N_CHANGEPOINTS per unit of scaled
    time), each changing the rate by a Laplace amount with scale lambda, the
    mean absolute fitted change (Taylor & Letham 2018, section 3.1.4).

    * linear growth: a change at s moves the trend at t by delta * (t - s), so
      the compound Poisson variance at horizon h = t - 1 is
      (2/3) * N_CHANGEPOINTS * lambda^2 * h^3 (closed form, no simulation);
    * logistic growth g = C / (1 + exp(-z)): with the offset kept continuous,
      a change adds delta * (t - s) to z, which moves g by g (1 - g / C) times
      that to first order, so the linear variance is scaled by
      (g (1 - g / C))^2;
    * flat growth has no changepoints.
    """
    lo, _ = block_slices()["trend"]

    def mean_abs(arr: Column, n: Column) -> Column:
        return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + F.abs(v)) / n

    lam_linear = mean_abs(F.slice(F.col("beta"), lo + 3, N_CHANGEPOINTS), F.lit(float(N_CHANGEPOINTS)))
    lam_logistic = mean_abs(F.col("deltas"), F.greatest(F.size("deltas"), F.lit(1)).cast("double"))
    h = F.greatest(F.col("t") - F.lit(1.0), F.lit(0.0))
    base = F.lit(2.0 / 3.0 * N_CHANGEPOINTS) * h * h * h
    slope = logistic_trend * (F.lit(1.0) - logistic_trend / F.nullif(logistic_cap, F.lit(0.0)))
    return (F.when(F.col("growth") == "linear", base * lam_linear * lam_linear)
            .when(F.col("growth") == "logistic",
                  F.coalesce(base * lam_logistic * lam_logistic * slope * slope, F.lit(0.0)))
            .otherwise(F.lit(0.0)))


@functools.cache
def _component_columns() -> tuple[Column, ...]:
    """Scoring expressions of `predict` (trend variance, then trend, yearly,
    weekly and holiday components), built once per process like the design."""
    sl = block_slices()
    x, beta = F.col("x"), F.col("beta")
    floor = F.coalesce(F.col("floor"), F.lit(0.0))
    cps = F.array(*[F.lit(c) for c in changepoints()])
    on = lambda arr: F.aggregate(F.zip_with(cps, arr, lambda s, d: F.when(F.col("t") >= s, d).otherwise(0.0)),
                                 F.lit(0.0), lambda acc, v: acc + v)
    cap_s = (F.coalesce(F.col("cap"), F.lit(0.0)) - floor) / F.col("y_scale")
    rate = F.col("k") + on(F.col("deltas"))
    offset = F.col("m") + on(F.col("gammas"))
    logistic_trend_col = cap_s / (1.0 + F.exp(-rate * (F.col("t") - offset)))
    trend = F.when(F.col("growth") == "logistic", logistic_trend_col).otherwise(_dot(x, beta, *sl["trend"]))
    scale = F.col("y_scale")
    return (trend_variance(logistic_trend_col, cap_s).alias("trend_var"),
            (trend * scale + floor).alias("trend"),
            (_dot(x, beta, *sl["yearly"]) * scale).alias("yearly"),
            (_dot(x, beta, *sl["weekly"]) * scale).alias("weekly"),
            ((_dot(x, beta, *sl["holidays"]) + _dot(x, beta, *sl["shock"])) * scale).alias("holidays"))


def predict(dates: DataFrame, coef: DataFrame, specs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Forecast, 80 % interval and additive components for every date."""
    options = specs.select(*KEY, "label", "growth", "freq", "shock", "holidays", "cap", "floor")
    rows = dates.join(coef.join(options, KEY, "inner"), KEY, "inner")
    if partitions:
        rows = rows.repartition(partitions)
    rows = design(rows)
    out = rows.select(*KEY, "label", "ds", "is_future", "sigma", "y_scale", *_component_columns())
    yhat = F.col("trend") + F.col("yearly") + F.col("weekly") + F.col("holidays")
    half = F.lit(INTERVAL_Z) * F.sqrt(F.col("sigma") ** 2 + F.col("trend_var")) * F.col("y_scale")
    return out.select(*KEY, "label", "ds", "is_future", yhat.alias("yhat"), (yhat - half).alias("yhat_lower"),
                      (yhat + half).alias("yhat_upper"), "trend", "holidays", "weekly", "yearly")


def forecast(series: DataFrame, spec_list: list[tuple[str, Scenario]]) -> DataFrame:
    """Fit every (series, scenario) and score history plus horizon.

    `series` has series_id, ds (date), y (double, null = missing).  Output:
    series_id, model, label, ds, is_future, y, yhat, yhat_lower, yhat_upper,
    trend, holidays, weekly, yearly.
    """
    spark = series.sparkSession
    specs = spec_frame(spark, spec_list)
    # rows per (series, model): the series' rows, plus the horizon when scoring
    per_series = series.count() / max(1, len({sid for sid, _ in spec_list}))
    horizon = max((s.horizon for _, s in spec_list), default=0)
    fit_parts = design_partitions(spark, per_series * len(spec_list))
    score_parts = design_partitions(spark, (per_series + horizon) * len(spec_list))
    coef = fit_scenarios(series, specs, fit_parts)
    scored = predict(future_dates(series, specs), coef, specs, score_parts)
    actual = series.select("series_id", "ds", "y")
    return scored.join(actual, ["series_id", "ds"], "left").select(
        *KEY, "label", "ds", "is_future", "y", "yhat", "yhat_lower", "yhat_upper",
        "trend", "holidays", "weekly", "yearly")


def each_series(series: DataFrame, scenarios: list[Scenario]) -> DataFrame:
    """The scenario table that gives every series all of `scenarios`."""
    columns = lambda s: [F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(_options(s), SPEC_SCHEMA.fields[1:])]
    return series.select("series_id").distinct().select("series_id", F.inline(F.array(*[F.struct(*columns(s)) for s in scenarios])))


def forecast_each(series: DataFrame, scenarios: list[Scenario]) -> DataFrame:
    """Fit and score all `scenarios` for every series of a table with very many.

    Takes and returns what `forecast` does, but no series influences another, the
    horizon starts at the end of the training window instead of after the last
    day with a value, and a model needs two days to be fitted."""
    specs = each_series(series, scenarios)
    per_scenario = series.count()
    longest = max(s.horizon for s in scenarios) * specs.count()
    parts = design_partitions(series.sparkSession, per_scenario * len(scenarios) + longest)
    coef = fit_scenarios(series, specs, parts, whole_keys=True).where("t0 < t1")
    past = training_rows(series, specs).select(*KEY, "ds", F.lit(False).alias("is_future"))
    ahead = specs.select(*KEY, F.explode(F.sequence(F.col("train_end"), F.date_add("train_end", F.col("horizon") - 1))).alias("ds"), F.lit(True).alias("is_future"))
    scored = predict(past.unionByName(ahead), coef, specs, parts)
    return scored.join(series.select("series_id", "ds", "y"), ["series_id", "ds"], "left")

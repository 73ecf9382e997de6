"""Local quadratic regression (loess without robustness iterations).

For each point, a weighted least-squares quadratic is fitted on the
q = floor(span * n) nearest x values with tricube weights
(1 - (d / dmax)^3)^3, dmax being the largest of those distances, and the
fitted value at the point is the trend.  One series is one group in
`applyInPandas`; a group is an aggregated daily series, bounded by its
calendar span.  Within the group the fit is vectorised in row blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPAN = 0.75
BLOCK = 256


def loess(x: np.ndarray, y: np.ndarray, span: float = SPAN) -> np.ndarray:
    """Fitted values of a degree-2 local regression at every x."""
    n = len(x)
    if n == 0:
        return np.zeros(0)
    q = max(int(np.floor(span * n)), 1)
    out = np.empty(n)
    for lo in range(0, n, BLOCK):
        xi = x[lo:lo + BLOCK]
        d = np.abs(x[None, :] - xi[:, None])
        dmax = np.partition(d, q - 1, axis=1)[:, q - 1]
        dmax = np.where(dmax > 0, dmax, 1.0)
        r = d / dmax[:, None]
        w = np.where(r < 1.0, (1.0 - r ** 3) ** 3, 0.0)
        u = (x[None, :] - xi[:, None]) / dmax[:, None]
        s = [np.sum(w * u ** k, axis=1) for k in range(5)]
        tq = [np.sum(w * u ** k * y[None, :], axis=1) for k in range(3)]
        A = np.stack([np.stack([s[0], s[1], s[2]], -1), np.stack([s[1], s[2], s[3]], -1),
                      np.stack([s[2], s[3], s[4]], -1)], -2)
        b = np.stack(tq, -1)
        fit = np.empty(len(xi))
        ok = np.abs(np.linalg.det(A)) > 1e-12 * np.maximum(s[0], 1e-300) ** 3
        if ok.any():
            fit[ok] = np.linalg.solve(A[ok], b[ok][..., None])[:, 0, 0]
        fit[~ok] = tq[0][~ok] / np.where(s[0][~ok] > 0, s[0][~ok], 1.0)
        out[lo:lo + BLOCK] = fit
    return out


TREND_SCHEMA = T.StructType([T.StructField("series", T.StringType()), T.StructField("date", T.DateType()),
                             T.StructField("y", T.DoubleType()), T.StructField("trend", T.DoubleType())])


def local_regression(series: DataFrame, span: float = SPAN) -> DataFrame:
    """Loess trend per series.  Input: series, date, y (non-null)."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        dates = pd.to_datetime(pdf["date"])
        x = ((dates - dates.iloc[0]).dt.days).to_numpy(dtype=float)
        y = pdf["y"].to_numpy(dtype=float)
        return pd.DataFrame({"series": pdf["series"].to_numpy(), "date": pdf["date"].to_numpy(),
                             "y": y, "trend": loess(x, y, span)})
    return series.select("series", "date", F.col("y").cast("double")).groupBy("series").applyInPandas(
        fit, TREND_SCHEMA)

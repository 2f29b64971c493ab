"""Monthly phasing of the yearly market budgets.

Each market's yearly budget is spread over the months in proportion to last year's revenue
pattern (the seed), while the monthly totals follow last year's overall monthly shape scaled
to the total budget.  The table meeting both margins with the seed's cross-ratios is found by
iterative proportional fitting (x = a[m] * b[t] * s[m, t]).

The seed is an ordinary Spark aggregation over the fact.  The fitting itself works on the
seed matrix of one budget year - budgeted markets x 12 months, bounded by the budget table
and independent of the number of nights - inside one ``applyInPandas`` group per budget year.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.dims import checked_broadcast
from staylens.params import ReportParams

PHASING_SCHEMA = "market string, stay_month int, seed double, phased_revenue double"


def fit_margins(seed: np.ndarray, rows: np.ndarray, cols: np.ndarray, tol: float = 1e-12, max_iter: int = 100_000) -> np.ndarray:
    """Scale ``seed`` (zeros stay zero) so its row sums equal ``rows`` and column sums ``cols``."""
    x = seed.astype(float).copy()
    for _ in range(max_iter):
        r = x.sum(axis=1)
        x *= np.divide(rows, r, out=np.ones_like(rows), where=r > 0)[:, None]
        c = x.sum(axis=0)
        x *= np.divide(cols, c, out=np.ones_like(cols), where=c > 0)[None, :]
        err = np.max(np.abs(x.sum(axis=1) - rows) / np.maximum(np.abs(rows), 1e-300))
        if err < tol:
            return x
    raise ArithmeticError(f"budget phasing has not converged after {max_iter} rounds (error {err:.1e})")


def phase_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """One budget year: rows (market, stay_month, seed, budget) -> phased revenue per cell."""
    markets = sorted(pdf["market"].unique())
    months = sorted(pdf["stay_month"].unique())
    mi = {m: i for i, m in enumerate(markets)}
    ti = {t: j for j, t in enumerate(months)}
    s = np.zeros((len(markets), len(months)))
    for m, t, v in pdf[["market", "stay_month", "seed"]].itertuples(index=False):
        s[mi[m], ti[t]] = v
    budget = pdf.groupby("market")["budget"].first().reindex(markets).to_numpy(dtype=float)
    cols = budget.sum() * s.sum(axis=0) / s.sum()
    x = fit_margins(s, budget, cols)
    out = pdf[["market", "stay_month", "seed"]].copy()
    out["phased_revenue"] = [x[mi[m], ti[t]] for m, t in zip(out["market"], out["stay_month"])]
    return out


def budget_phasing(otb_y1: DataFrame, market_budget: DataFrame, p: ReportParams) -> DataFrame:
    """``otb_y1``: all active nights of stay year Y1 (no sale cut)."""
    seeds = otb_y1.groupBy("market", "stay_month").agg(F.sum("revenue").alias("seed")).filter(F.col("seed") > 0)
    budget = (
        market_budget.filter((F.col("budget_year") == F.lit(p.year(0))) & (F.col("bud_revenue") > 0))
        .select("market", F.col("bud_revenue").cast("double").alias("budget"))
        .dropDuplicates(["market"])
    )
    cells = seeds.join(checked_broadcast(budget), "market").withColumn("budget_year", F.lit(p.year(0)))
    return cells.groupBy("budget_year").applyInPandas(
        lambda pdf: phase_group(pdf.drop(columns=["budget_year"])), PHASING_SCHEMA
    )

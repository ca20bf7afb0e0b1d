"""Ordinary least squares with classical inference, from distributed moments.

A fit needs only the count, the means and the population covariances of the
regressors and the response.  Spark computes them in one aggregation (with
partial aggregation, per group when ``by`` is given), so only ``O(k^2)``
numbers per model reach Python, where a small solver in ``mapInPandas`` turns
them into coefficients, standard errors, tests and fit statistics.  Residual
diagnostics take one more pass over the rows with the coefficients joined on.

Centred moments keep the solve well conditioned.  When the regressors are
rank-deficient (a flag constant in a group, say), the least-length
coefficient vector is taken from the pseudo-inverse of the uncentred cross
products, and degrees of freedom come from the rank.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadrant.operators import sequential
from quadrant.runtime import ensure_checkpoint_dir

CONST = "const"

FIT_FIELDS = [
    ("n_obs", T.LongType()), ("rank", T.LongType()), ("df_model", T.LongType()),
    ("df_resid", T.LongType()), ("rss", T.DoubleType()), ("tss", T.DoubleType()),
    ("r_squared", T.DoubleType()), ("adj_r_squared", T.DoubleType()),
    ("f_statistic", T.DoubleType()), ("f_pvalue", T.DoubleType()),
    ("log_likelihood", T.DoubleType()), ("aic", T.DoubleType()), ("bic", T.DoubleType()),
    ("condition_number", T.DoubleType()),
]
ARRAY_FIELDS = ["coef", "std_err", "t_value", "p_value", "ci_low", "ci_high"]


# --------------------------------------------------------------- distributions

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 100_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if not (x > 0.0):
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    if math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(p: float, df: float) -> float:
    """The ``p`` quantile (p > 0.5) of Student's t, by bisection."""
    if df <= 0:
        return float("nan")
    target = 2.0 * (1.0 - p)
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > target:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided_p(mid, df) > target:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-13 * hi:
            break
    return 0.5 * (lo + hi)


def f_upper_p(f: float, d1: float, d2: float) -> float:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    if math.isnan(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if math.isinf(f):
        return 0.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


# --------------------------------------------------------------------- moments

def _pairs(k: int):
    return [(i, j) for i in range(k) for j in range(i, k)]


def _pilot(df: DataFrame, cols: list[Column], ok: Column) -> list[float]:
    """The values of one complete row (zeros when there is none), read with
    a ``limit(1)`` job that stops at the first row found."""
    row = (df.where(ok).select(*[c.alias(f"_p{i}") for i, c in enumerate(cols)])
           .limit(1).collect())
    return [float(v) for v in row[0]] if row else [0.0] * len(cols)


def _deviations(df: DataFrame, v: list[str], tag: str) -> tuple[list[Column], list[str]]:
    """Per row complete in ``v``: each column minus a pilot row's value
    (NULL on incomplete rows), as named columns ``_d<tag>_<i>``."""
    cols = [F.col(c).cast("double") for c in v]
    ok = complete(v)
    shift = _pilot(df, cols, ok)
    names = [f"_d{tag}_{i}" for i in range(len(v))]
    return ([F.when(ok, c - F.lit(s)).alias(n) for c, s, n in zip(cols, shift, names)],
            names, shift)


def _sum_aggs(names: list[str], tag: str) -> list[Column]:
    d = [F.col(n) for n in names]
    return ([F.count(d[0]).alias(f"_n{tag}")]
            + [F.sum(c).alias(f"_s{tag}_{i}") for i, c in enumerate(d)]
            + [f(c).alias(f"_{n}{tag}_{i}") for i, c in enumerate(d) for n, f in (("lo", F.min), ("hi", F.max))]
            + [F.sum(d[i] * d[j]).alias(f"_p{tag}_{i}_{j}") for i, j in _pairs(len(d))])


def _moment_columns(k: int, shift: list[float], tag: str) -> list[Column]:
    """``n``, ``means`` and population ``cov`` from the shifted sums.  A column
    with one value has covariance 0 exactly, not what rounding leaves."""
    n = F.col(f"_n{tag}").cast("double")
    mean_d = [F.col(f"_s{tag}_{i}") / n for i in range(k)]
    means = [F.lit(shift[i]) + mean_d[i] for i in range(k)]
    varies = [F.col(f"_lo{tag}_{i}") < F.col(f"_hi{tag}_{i}") for i in range(k)]
    cov = [F.when(varies[i] & varies[j], F.col(f"_p{tag}_{i}_{j}") / n - mean_d[i] * mean_d[j]).otherwise(0.0)
           for i, j in _pairs(k)]
    return [F.col(f"_n{tag}").alias("n"), F.array(*means).alias("means"),
            F.array(*cov).alias("cov")]


def ols_moments(df: DataFrame, y: str, xs: list[str], by: list[str] = ()) -> DataFrame:
    """One row per group: ``n``, the means of ``xs + [y]`` and their
    population covariances (upper triangle, row-major), over the rows where
    none of them is missing, in one pass.

    The pass sums deviations from one complete row and their products: plain
    sums, which stay within whole-stage code generation (many covariance
    aggregates would not) and, being centred near the data, keep the
    covariances accurate.
    """
    v = list(xs) + [y]
    dev, names, shift = _deviations(df, v, "")
    shifted = df.select(*by, *dev)
    g = shifted.groupBy(*by) if by else shifted.groupBy()
    return g.agg(*_sum_aggs(names, "")).select(*by, *_moment_columns(len(v), shift, ""))


def _solve_one(n: int, means, cov, k: int):
    """Coefficients, covariance of the estimates and fit statistics from
    moments of ``k - 1`` regressors and the response."""
    p = k - 1
    m = np.asarray(means, dtype=float)
    full = np.zeros((k, k))
    for (i, j), val in zip(_pairs(k), cov):
        full[i, j] = full[j, i] = val
    sxx = full[:p, :p] * n
    sxy = full[:p, p] * n
    tss = full[p, p] * n
    xbar, ybar = m[:p], m[p]
    # Uncentred cross products with the intercept first.
    xtx = np.empty((k, k))
    xtx[0, 0] = n
    xtx[0, 1:] = xtx[1:, 0] = n * xbar
    xtx[1:, 1:] = sxx + n * np.outer(xbar, xbar)
    sd = np.sqrt(np.clip(np.diag(sxx), 0, None))
    live = sd > 0
    rank = 1
    if live.any():
        corr = sxx[np.ix_(live, live)] / np.outer(sd[live], sd[live])
        ev = np.linalg.eigvalsh(corr)
        rank += int((ev > ev.max() * 1e-12).sum())
    if rank == k:
        inv_sxx = np.linalg.inv(sxx)
        slopes = inv_sxx @ sxy
        coef = np.concatenate([[ybar - xbar @ slopes], slopes])
        xtx_inv = np.empty((k, k))
        xtx_inv[0, 0] = 1.0 / n + xbar @ inv_sxx @ xbar
        xtx_inv[0, 1:] = xtx_inv[1:, 0] = -(inv_sxx @ xbar)
        xtx_inv[1:, 1:] = inv_sxx
        explained = sxy @ slopes
    else:
        xty = np.concatenate([[n * ybar], sxy + n * xbar * ybar])
        xtx_inv = np.linalg.pinv(xtx, rcond=1e-12, hermitian=True)
        coef = xtx_inv @ xty
        explained = sxy @ np.linalg.pinv(sxx, rcond=1e-12, hermitian=True) @ sxy if p else 0.0
    rss = max(tss - explained, 0.0)
    ev_full = np.linalg.eigvalsh(xtx)
    cond = math.sqrt(ev_full.max() / ev_full.min()) if ev_full.min() > 0 else float("inf")
    return coef, xtx_inv, rank, rss, tss, cond


def _fit_rows(batches, by: list[str]):
    nan = float("nan")
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            rec = {b: getattr(row, b) for b in by}
            n = int(row.n)
            if n == 0:
                continue
            coef, xtx_inv, rank, rss, tss, cond = _solve_one(n, row.means, row.cov,
                                                             len(row.means))
            df_resid = n - rank
            df_model = rank - 1
            s2 = rss / df_resid if df_resid > 0 else nan
            se = np.sqrt(np.clip(np.diag(xtx_inv), 0, None) * s2)
            with np.errstate(divide="ignore", invalid="ignore"):
                tv = coef / se
            pv = [t_two_sided_p(float(t), df_resid) for t in tv]
            q = t_quantile(0.975, df_resid) if df_resid > 0 else nan
            r2 = 1.0 - rss / tss if tss > 0 else nan
            adj = 1.0 - (1.0 - r2) * (n - 1) / df_resid if df_resid > 0 else nan
            if df_model > 0 and df_resid > 0 and r2 < 1:
                fstat = (r2 / df_model) / ((1.0 - r2) / df_resid)
            else:
                fstat = nan
            fp = f_upper_p(fstat, df_model, df_resid)
            llf = (-n / 2.0 * (math.log(2 * math.pi) + math.log(rss / n) + 1.0)
                   if rss > 0 else float("inf"))
            rec.update(n_obs=n, rank=rank, df_model=df_model, df_resid=df_resid, rss=rss,
                       tss=tss, r_squared=r2, adj_r_squared=adj, f_statistic=fstat,
                       f_pvalue=fp, log_likelihood=llf, aic=-2 * llf + 2 * rank,
                       bic=-2 * llf + rank * math.log(n), condition_number=cond,
                       coef=coef.tolist(), std_err=se.tolist(), t_value=tv.tolist(),
                       p_value=pv, ci_low=(coef - q * se).tolist(),
                       ci_high=(coef + q * se).tolist())
            out.append(rec)
        if out:
            yield pd.DataFrame(out)


def _solve(mom: DataFrame, by: list[str]) -> DataFrame:
    by_fields = [f for f in mom.schema.fields if f.name in by]
    schema = T.StructType(
        by_fields + [T.StructField(n, t) for n, t in FIT_FIELDS]
        + [T.StructField(a, T.ArrayType(T.DoubleType())) for a in ARRAY_FIELDS])
    fit = mom.mapInPandas(partial(_fit_rows, by=by), schema)
    # One row per group, read by several reports: computed once and kept in
    # the shared checkpoint folder rather than re-aggregated from the rows.
    ensure_checkpoint_dir(mom.sparkSession)
    return fit.checkpoint(eager=True)


def ols_fit(df: DataFrame, y: str, xs: list[str], by: list[str] = (),
            min_rows: int = 1) -> DataFrame:
    """Fit ``y`` on an intercept and ``xs`` (per group of ``by``): one row per
    group with the coefficient arrays (intercept first) and fit statistics.
    Groups with fewer than ``min_rows`` rows are left out."""
    by = list(by)
    mom = ols_moments(df, y, xs, by).where(F.col("n") >= F.lit(max(min_rows, 1)))
    return _solve(mom, by)


def complete(cols: list[str]) -> Column:
    """True where none of ``cols`` is missing (NULL or NaN)."""
    cond = F.lit(True)
    for c in cols:
        v = F.col(c).cast("double")
        cond = cond & v.isNotNull() & ~F.isnan(v)
    return cond


def ols_fit_models(df: DataFrame, y: str, models: dict[str, list[str]]) -> DataFrame:
    """Fit several models of ``y``, each on its own complete rows, from one
    pass over ``df``: every model's shifted sums (see :func:`ols_moments`)
    are aggregated together over the rows complete for it.  One row per
    model (column ``model``)."""
    dev, specs = [], []
    for m, (name, xs) in enumerate(models.items()):
        cols, names, shift = _deviations(df, list(xs) + [y], str(m))
        dev += cols
        specs.append((name, names, shift, str(m)))
    sums = df.select(*dev).agg(*[a for _, names, _, tag in specs for a in _sum_aggs(names, tag)])
    per_model = [F.struct(F.lit(name).alias("model"), *_moment_columns(len(names), shift, tag))
                 for name, names, shift, tag in specs]
    mom = sums.select(F.inline(F.array(*per_model)))
    return _solve(mom, ["model"])


def coefficient_table(fit: DataFrame, xs: list[str], keys: list[str]) -> DataFrame:
    """One row per group and term: coefficient with standard error, t, p and
    the 95% interval."""
    terms = F.array(*[F.lit(t) for t in [CONST] + list(xs)])
    z = F.arrays_zip(terms.alias("term"), *[F.col(a).alias(a) for a in ARRAY_FIELDS])
    return (fit.select(*keys, "n_obs", F.explode(z).alias("_t"))
            .select(*keys, F.col("_t.term").alias("term"),
                    *[F.col(f"_t.{a}").alias(a) for a in ARRAY_FIELDS], "n_obs"))


def predictions(df: DataFrame, fit: DataFrame, y: str, xs: list[str],
                keys: list[str] = ()) -> DataFrame:
    """``fitted`` and ``residual`` for every row.

    With no ``keys`` the fit is one row: its few coefficients are read once
    and written into the expression as literals, so scoring is a narrow
    projection.  With ``keys`` (one fit per group) the coefficients are
    joined on the keys; adaptive execution broadcasts them when the number
    of groups is small."""
    keys = list(keys)
    if not keys:
        coef = fit.select("coef").first()[0]
        fitted = F.lit(coef[0])
        for b, x in zip(coef[1:], xs):
            fitted = fitted + F.lit(b) * F.col(x)
        return df.withColumn("fitted", fitted).withColumn("residual", F.col(y) - F.col("fitted"))
    j = df.join(fit.select(*keys, "coef"), keys)
    fitted = F.col("coef")[0]
    for i, x in enumerate(xs, start=1):
        fitted = fitted + F.col("coef")[i] * F.col(x)
    return j.withColumn("fitted", fitted).withColumn(
        "residual", F.col(y) - F.col("fitted")).drop("coef")


# ----------------------------------------------------------------- diagnostics

def _omnibus(n: float, skew: float, kurt: float):
    """D'Agostino and Pearson's K^2 from the skewness and kurtosis tests."""
    if n < 8 or any(map(math.isnan, (skew, kurt))):
        return None, None
    y = skew * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
             / ((n - 2) * (n + 5) * (n + 7) * (n + 9)))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    y = y if y != 0 else 1.0
    zs = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (kurt - e) / math.sqrt(var)
    sb1 = (6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
           * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + math.sqrt(1 + 4.0 / sb1 ** 2))
    denom = 1 + x * math.sqrt(2 / (a - 4.0))
    if denom == 0:
        return None, None
    term2 = math.copysign(abs((1 - 2.0 / a) / denom) ** (1 / 3.0), denom)
    zk = ((1 - 2 / (9.0 * a)) - term2) / math.sqrt(2 / (9.0 * a))
    k2 = zs * zs + zk * zk
    return k2, math.exp(-k2 / 2.0)


def omnibus_columns(n: Column, skew: Column, kurt: Column) -> tuple[Column, Column]:
    """D'Agostino and Pearson's K^2 and its chi-square(2) tail as column
    expressions (the skewness and kurtosis tests combined); NULL under 8
    rows."""
    y = skew * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
             / ((n - 2) * (n + 5) * (n + 7) * (n + 9)))
    w2 = F.sqrt(2 * (beta2 - 1)) - 1
    delta = 1 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2.0 / (w2 - 1))
    y = F.when(y == 0, F.lit(1.0)).otherwise(y)
    zs = delta * F.log(y / alpha + F.sqrt((y / alpha) ** 2 + 1))
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (kurt - e) / F.sqrt(var)
    sb1 = (6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
           * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + F.sqrt(1 + 4.0 / (sb1 * sb1)))
    denom = 1 + x * F.sqrt(2 / (a - 4.0))
    term2 = F.signum(denom) * F.pow(F.abs((1 - 2.0 / a) / denom), 1 / 3.0)
    zk = ((1 - 2 / (9.0 * a)) - term2) / F.sqrt(2 / (9.0 * a))
    k2 = F.when((n >= 8) & (denom != 0), zs * zs + zk * zk)
    return k2, F.exp(-k2 / 2.0)


def _group_name(keys: list[str]) -> Column:
    return F.concat_ws("\u0001", *[F.col(k).cast("string") for k in keys])


def durbin_watson_parts(resid: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per group of ``keys``, named ``_grp``: the sum of squared differences of
    consecutive residuals in ``order``.

    The rows are range-sorted into slices; each slice sums its own
    differences and reports its first and last residual, and a window over
    the per-slice rows (a few per slice, not per row) adds the pairs that
    straddle slice boundaries.  No task holds a whole group.
    """
    key = "_grp"
    r = resid.select(_group_name(keys).alias(key), *order, "residual")
    ordered = sequential.order_by_range(r, [key] + order + ["residual"], pin=False)
    parts = ordered.mapInPandas(partial(_slice_diffs, key=key), T.StructType([
        T.StructField("_slice", T.IntegerType()), T.StructField(key, T.StringType()),
        T.StructField("first_e", T.DoubleType()), T.StructField("last_e", T.DoubleType()),
        T.StructField("inner", T.DoubleType())]))
    w = Window.partitionBy(key).orderBy("_slice")
    prev = F.lag("last_e").over(w)
    bridged = parts.withColumn("_b", F.coalesce((F.col("first_e") - prev) ** 2, F.lit(0.0)))
    return bridged.groupBy(key).agg(F.sum(F.col("inner") + F.col("_b")).alias("dw_num"))


def _slice_diffs(batches, key: str):
    slice_id = None
    acc = {}
    order = []
    last_val = {}
    for pdf in batches:
        if pdf.empty:
            continue
        if slice_id is None:
            slice_id = int(pdf["_slice"].iloc[0])
        for g, part in pdf.groupby(key, sort=False):
            e = part["residual"].to_numpy(dtype=float)
            if g not in acc:
                acc[g] = [float(e[0]), 0.0]
                order.append(g)
            else:
                acc[g][1] += (e[0] - last_val[g]) ** 2
            acc[g][1] += float(np.sum(np.diff(e) ** 2))
            last_val[g] = float(e[-1])
    if order:
        yield pd.DataFrame({"_slice": [slice_id] * len(order), key: order,
                            "first_e": [acc[g][0] for g in order],
                            "last_e": [last_val[g] for g in order],
                            "inner": [acc[g][1] for g in order]})


def residual_diagnostics(resid: DataFrame, fit: DataFrame, keys: list[str],
                         order: list[str]) -> DataFrame:
    """Per group: residual skew, kurtosis (3 for a normal), Jarque-Bera and
    its p, omnibus K^2 and its p (NULL under 8 rows), Durbin-Watson in
    ``order``, and the fit's condition number."""
    mom = resid.groupBy(*keys).agg(
        F.count("*").alias("_n"), F.skewness("residual").alias("skew"),
        (F.kurtosis("residual") + 3.0).alias("kurtosis"),
        F.sum(F.col("residual") * F.col("residual")).alias("_ss"))
    jb = F.col("_n") / 6.0 * (F.col("skew") ** 2 + (F.col("kurtosis") - 3.0) ** 2 / 4.0)
    dw = durbin_watson_parts(resid, keys, order)
    k2, k2_p = omnibus_columns(F.col("_n").cast("double"), F.col("skew"), F.col("kurtosis"))
    out = (mom.withColumn("_grp", _group_name(keys)).join(dw, "_grp").join(fit.select(*keys, "condition_number"), keys)
           .withColumn("jarque_bera", jb))
    return out.select(*keys, "skew", "kurtosis", "jarque_bera",
                      F.exp(-F.col("jarque_bera") / 2.0).alias("jb_pvalue"),
                      k2.alias("omnibus"), k2_p.alias("omnibus_pvalue"),
                      (F.col("dw_num") / F.col("_ss")).alias("durbin_watson"),
                      "condition_number")


def percent_effect(coef: Column) -> Column:
    """A log-scale coefficient as a percentage effect, (exp(b) - 1) * 100."""
    return F.expm1(coef) * 100.0

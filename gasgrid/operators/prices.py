"""Release-day price snapshots and the price-sensitivity model.

Snapshots: per release day, the front-month close of the first bar in each
one-minute slot at T-5, T+1, T+5 and T+15 minutes around the 10:30 New York
release; the 15-minute move; and the drift of the T-5 price from the last
settle strictly before the release day.

Sensitivity: ordinary least squares of the 15-minute move on the price
features with HC3 robust errors, plus a ridge companion. Only the 9 x 9 moment
matrices reach the driver; residual and leverage terms are summed by Spark.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasgrid.functions.calendar import friday_strictly_before, release_instant

SNAPSHOT_OFFSETS = {"price_t_minus_5min": -5, "price_t_plus_1min": 1,
                    "price_t_plus_5min": 5, "price_t_plus_15min": 15}
PRICE_TERMS = ["s", "p", "w", "m", "s_p", "s_w", "s_m", "s_p_w"]


def release_snapshots(bars: DataFrame) -> DataFrame:
    """Prices around the release per request date, from one grouped aggregate.

    Each bar is tagged with its minute offset from the release instant; the
    price at offset k is the close of the earliest bar in [T+k, T+k+1 min).
    """
    t0 = release_instant(F.col("request_date"))
    offset = F.floor((F.unix_micros(F.col("bar_time")) - F.unix_micros(t0)) / F.lit(60_000_000))
    tagged = bars.withColumn("_off", offset)
    aggs = [F.min_by(F.col("close"), F.when(F.col("_off") == k, F.struct("bar_time", "body"))).alias(name)
            for name, k in SNAPSHOT_OFFSETS.items()]
    snaps = tagged.groupBy(F.col("request_date").alias("trade_date")).agg(*aggs)
    move = F.bround(F.col("price_t_plus_15min") - F.col("price_t_minus_5min"), 4).cast("decimal(8,4)")
    return snaps.withColumn("move_15min", move).withColumn(
        "report_date", friday_strictly_before(F.col("trade_date")))


def with_pre_release_drift(snaps: DataFrame, settles: DataFrame) -> DataFrame:
    """Add the drift of the T-5 price from the last settle strictly before the release day.

    Backward as-of join written as a union and a running ``last``: snapshots
    sort before settles of the same day, so a release day never sees its own
    settle. The front-month series is one row per trading day, so the single
    window partition holds the trading calendar (about 250 rows a year plus
    one row per release), which stays small whatever the data volume. The settle
    travels in a structure, so a day stored without one gives a NULL drift
    rather than an older price.
    """
    s = settles.select(F.col("trade_date").alias("_day"), F.lit(1).alias("_ord"),
                       F.struct("front_month_settle").alias("_settle"))
    p = snaps.withColumn("_day", F.col("trade_date")).withColumn("_ord", F.lit(0))
    w = (Window.partitionBy(F.lit("front_month")).orderBy("_day", "_ord")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = p.unionByName(s, allowMissingColumns=True)
    last = F.last("_settle", ignorenulls=True).over(w)
    drift = F.bround(F.col("price_t_minus_5min") - F.col("_prev_settle.front_month_settle"), 4).cast("decimal(8,4)")
    return (both.withColumn("_prev_settle", last).filter(F.col("_ord") == 0)
            .withColumn("pre_release_drift", drift)
            .drop("_day", "_ord", "_settle", "_prev_settle"))


def release_price_snapshots(bars: DataFrame, settles: DataFrame) -> DataFrame:
    snaps = with_pre_release_drift(release_snapshots(bars), settles)
    return snaps.select("trade_date", "report_date", *SNAPSHOT_OFFSETS.keys(), "move_15min",
                        "pre_release_drift")


def price_features(history: DataFrame) -> DataFrame:
    """Surprise, centred percentile, winter flag, drift and their interactions (NULL as 0)."""
    s = F.coalesce(F.col("surprise").cast("double"), F.lit(0.0))
    p = F.coalesce((F.col("percentile") - 50.0) / 50.0, F.lit(0.0))
    w = F.when(F.col("is_winter"), F.lit(1.0)).otherwise(F.lit(0.0))
    m = F.coalesce(F.col("pre_release_price_drift").cast("double"), F.lit(0.0))
    return history.select(
        "report_date", s.alias("s"), p.alias("p"), w.alias("w"), m.alias("m"),
        (s * p).alias("s_p"), (s * w).alias("s_w"), (s * m).alias("s_m"), (s * p * w).alias("s_p_w"),
        F.col("move_15min").cast("double").alias("target"),
        F.col("surprise").isNotNull().alias("_has_surprise"))


def moments(df: DataFrame, xs: list[str], y: str) -> dict:
    """Row count, sums of x x', x y, y and y², and each x's range, as NumPy arrays (one aggregate)."""
    r = df.agg(*moment_columns(xs, y)).first()
    return moments_of(r, len(xs))


def moment_columns(xs: list[str], y: str) -> list[Column]:
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(y)).alias("sy"), F.sum(F.col(y) * F.col(y)).alias("syy")]
    aggs += [F.sum(F.col(a)).alias(f"s_{i}") for i, a in enumerate(xs)]
    aggs += [F.sum(F.col(a) * F.col(y)).alias(f"sy_{i}") for i, a in enumerate(xs)]
    aggs += [F.sum(F.col(xs[i]) * F.col(xs[j])).alias(f"sxx_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [f(F.col(a)).alias(f"{name}_{i}") for i, a in enumerate(xs) for name, f in (("lo", F.min), ("hi", F.max))]
    return aggs


def moments_of(r, k: int) -> dict:
    n = int(r["n"] or 0)
    sxx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            sxx[i, j] = sxx[j, i] = r[f"sxx_{i}_{j}"] or 0.0
    return {"n": n, "sy": r["sy"] or 0.0, "syy": r["syy"] or 0.0,
            "sx": np.array([r[f"s_{i}"] or 0.0 for i in range(k)]),
            "sxy": np.array([r[f"sy_{i}"] or 0.0 for i in range(k)]), "sxx": sxx,
            "lo": np.array([r[f"lo_{i}"] or 0.0 for i in range(k)], float),
            "hi": np.array([r[f"hi_{i}"] or 0.0 for i in range(k)], float)}


def linear_expr(cols: list[str], coefs, intercept: float = 0.0) -> Column:
    out = F.lit(float(intercept))
    for c, b in zip(cols, coefs):
        out = out + F.col(c) * F.lit(float(b))
    return out


def standardized_ridge(m: dict, alpha: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Ridge on standardised features from moments: (means, scales, std-scale coefs, intercept).

    Scales are population deviations, 1 for a constant column; the intercept
    is the target mean and is not penalised.
    """
    n = m["n"]
    mu = m["sx"] / n
    ybar = m["sy"] / n
    cov = m["sxx"] / n - np.outer(mu, mu)
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    scale = np.where((m["hi"] > m["lo"]) & (sd > 0), sd, 1.0)
    zz = n * cov / np.outer(scale, scale)
    zy = (m["sxy"] - n * mu * ybar) / scale
    beta = np.linalg.solve(zz + alpha * np.eye(len(mu)), zy)
    return mu, scale, beta, ybar


def price_coefficients(m: dict, ridge_alpha: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares and ridge coefficients, intercept first, from the moments of (1, price terms)."""
    rest = {"n": m["n"], "sy": m["sy"], "syy": m["syy"], "sx": m["sx"][1:], "sxy": m["sxy"][1:],
            "sxx": m["sxx"][1:, 1:], "lo": m["lo"][1:], "hi": m["hi"][1:]}
    mean, scale, beta, level = standardized_ridge(rest, ridge_alpha)
    ridge = beta / scale
    return np.linalg.pinv(m["sxx"]) @ m["sxy"], np.append(level - ridge @ mean, ridge)


def price_sensitivity_fit(features: DataFrame, min_rows: int = 15, ridge_alpha: float = 0.5):
    """OLS with HC3 p-values and a ridge companion; None when too few rows.

    Returns a dict with per-term coefficient, p-value and ridge coefficient
    (original scale), R² and n.
    """
    rows = features.filter(F.col("target").isNotNull() & F.col("_has_surprise")).withColumn("one", F.lit(1.0))
    xs = ["one"] + PRICE_TERMS
    m = moments(rows, xs, "target")
    n = m["n"]
    if n < min_rows:
        return None
    xtx_pinv = np.linalg.pinv(m["sxx"])
    beta, ridge = price_coefficients(m, ridge_alpha)
    # Second pass: HC3 meat sum of x x' e² / (1 - h)², with h = x' B x.
    pred = linear_expr(xs, beta)
    e = F.col("target") - pred
    h = F.lit(0.0)
    for i, a in enumerate(xs):
        for j, b in enumerate(xs):
            if xtx_pinv[i, j] != 0.0:
                h = h + F.col(a) * F.col(b) * F.lit(float(xtx_pinv[i, j]))
    wgt = (e * e) / ((F.lit(1.0) - h) * (F.lit(1.0) - h))
    k = len(xs)
    meat_aggs = [F.sum(F.col(xs[i]) * F.col(xs[j]) * wgt).alias(f"m_{i}_{j}") for i in range(k) for j in range(i, k)]
    meat_aggs.append(F.sum(e * e).alias("sse"))
    r = rows.agg(*meat_aggs).first().asDict()
    meat = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            meat[i, j] = meat[j, i] = r[f"m_{i}_{j}"] or 0.0
    cov = xtx_pinv @ meat @ xtx_pinv
    se = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    pvals = [math.erfc(abs(b / s) / math.sqrt(2.0)) if s > 0 else float("nan") for b, s in zip(beta, se)]
    sst = m["syy"] - m["sy"] ** 2 / n
    r2 = 1.0 - (r["sse"] or 0.0) / sst if sst > 0 else 0.0
    terms = ["intercept"] + PRICE_TERMS
    return {"terms": terms, "coef": list(map(float, beta)), "p": pvals,
            "ridge": list(map(float, ridge)), "r2": float(r2), "n": n}


def fit_table(spark, fit, rounded: bool = True) -> DataFrame:
    """The fit as one row per term, rounded for reading or in full for scoring."""
    schema = "term string, coefficient double, p_value double, ridge_coefficient double, r_squared double, n bigint"
    if fit is None:
        return spark.createDataFrame([], schema)
    cut = round if rounded else lambda x, _: x
    rows = [(t, cut(c, 5), None if math.isnan(p) else cut(p, 4), cut(rc, 5), cut(fit["r2"], 4), fit["n"])
            for t, c, p, rc in zip(fit["terms"], fit["coef"], fit["p"], fit["ridge"])]
    return spark.createDataFrame(rows, schema)


def impact_scenarios(spark) -> DataFrame:
    """Surprise -20..20 step 5, percentile 20/50/80, winter or not, drift 0 (54 rows)."""
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(-20), F.lit(20), F.lit(5))).alias("surprise"))
            .select(F.col("surprise").cast("double").alias("surprise"))
            .select("surprise", F.explode(F.array(F.lit(20.0), F.lit(50.0), F.lit(80.0))).alias("percentile"))
            .select("surprise", "percentile", F.explode(F.array(F.lit(True), F.lit(False))).alias("is_winter"))
            .withColumn("pre_release_price_drift", F.lit(0.0)))


def price_impact(scenarios: DataFrame, fit=None, rule_slope: float = 0.007) -> DataFrame:
    """Expected 15-minute move: mean of OLS and ridge predictions, or the fixed rule."""
    base = scenarios
    s = F.col("surprise").cast("double")
    p = (F.col("percentile") - 50.0) / 50.0
    w = F.when(F.col("is_winter"), F.lit(1.0)).otherwise(F.lit(0.0))
    m = F.coalesce(F.col("pre_release_price_drift").cast("double"), F.lit(0.0))
    terms = {"s": s, "p": p, "w": w, "m": m, "s_p": s * p, "s_w": s * w, "s_m": s * m, "s_p_w": s * p * w}
    if fit is None:
        impact, method = F.lit(rule_slope) * s, F.lit("rule")
    else:
        ols = F.lit(fit["coef"][0])
        ridge = F.lit(fit["ridge"][0])
        for i, t in enumerate(PRICE_TERMS, start=1):
            ols = ols + terms[t] * F.lit(fit["coef"][i])
            ridge = ridge + terms[t] * F.lit(fit["ridge"][i])
        impact, method = (ols + ridge) / 2.0, F.lit("model")
    regime = (F.when(F.col("percentile") < 35, F.lit("deficit"))
              .when(F.col("percentile") > 65, F.lit("surplus")).otherwise(F.lit("balanced")))
    return base.select("surprise", "percentile", "is_winter", F.bround(impact, 4).alias("impact"),
                       regime.alias("regime"), method.alias("method"))

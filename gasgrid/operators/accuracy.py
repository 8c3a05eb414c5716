"""Forecast accuracy, scorecards, drift residuals and drift checks.

All of these run on corrected regional forecasts paired with observations.
Every grouped metric is one partial + final aggregate; the drift check is a
row-frame window per model, region and lead holding at most 30 earlier
residuals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasgrid.functions.stats import array_mean, array_pop_std, leading_count
from gasgrid.sources.tables import as_date_col

LEADS = list(range(1, 15))


def corrected_errors(corrected: DataFrame, actuals: DataFrame, how: str = "inner") -> DataFrame:
    """Corrected rows paired with the observation of their valid date and region.

    ``hdd_error`` = corrected HDD - observed HDD; NULL when the observation is
    missing or NULL.
    """
    return (corrected.join(actuals, ["valid_date", "region"], how)
            .withColumn("hdd_error", F.col("pop_weighted_hdd_corrected")
                        - F.col("actual_hdd").cast("double")))


def _metrics(err: str, dp: int | None = 4):
    e = F.col(err)
    mae, rmse, me = F.avg(F.abs(e)), F.sqrt(F.avg(e * e)), F.avg(e)
    if dp is not None:
        mae, rmse, me = F.bround(mae, dp), F.bround(rmse, dp), F.bround(me, dp)
    return mae, rmse, me


def accuracy_by_lead(errors: DataFrame, min_pairs: int = 3) -> DataFrame:
    """MAE, RMSE and mean error per model, region and lead over non-NULL pairs."""
    mae, rmse, me = _metrics("hdd_error")
    return (errors.filter(F.col("hdd_error").isNotNull())
            .groupBy("model_name", "region", "lead_days")
            .agg(mae.alias("mae"), rmse.alias("rmse"), me.alias("mean_error"),
                 F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_pairs))


def degree_day_accuracy(corrected: DataFrame, actuals: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Accuracy of raw and of corrected HDD and CDD per model, region and lead.

    A pair needs a raw forecast and an observation, so both are scored on the same pairs.
    """
    variable = lambda v: F.struct(
        F.lit(v).alias("variable"), F.col(f"actual_{v}").cast("double").alias("observed"),
        F.col(f"pop_weighted_{v}_raw").alias("raw"), F.col(f"pop_weighted_{v}_corrected").alias("corrected"))
    pairs = corrected.join(actuals, ["valid_date", "region"]).select(
        "model_name", "region", "lead_days", F.inline(F.array(variable("hdd"), variable("cdd"))))
    errors = pairs.filter(F.col("raw").isNotNull() & F.col("observed").isNotNull()).withColumns(
        {k: F.col(k) - F.col("observed") for k in ("raw", "corrected")})
    named = [m.alias(f"{name}_{k}") for k in ("raw", "corrected")
             for name, m in zip(("mae", "rmse", "mean_error"), _metrics(k, None), strict=True)]
    return (errors.groupBy("variable", "model_name", "region", "lead_days")
            .agg(F.count(F.lit(1)).alias("n"), *named).filter(F.col("n") >= min_pairs))


def model_ranking(scorecard: DataFrame, min_obs: int = 26) -> DataFrame:
    """Rank of each model per region, lead and metric of a scorecard.

    Models with few observations come after all others; the smallest error, or bias of either
    sign, is best.
    """
    long = scorecard.unpivot(["region", "lead_days", "model_name", "n"], ["mae_hdd", "rmse_hdd", "bias_hdd"],
                             "metric", "value")
    best_first = Window.partitionBy("region", "lead_days", "metric").orderBy(
        F.col("n") < min_obs, F.abs("value").asc_nulls_last(), "model_name")
    return long.select("region", "lead_days", "metric", "model_name", "value", "n",
                       F.row_number().over(best_first).alias("rank"))


def model_scorecard(corrected: DataFrame, actuals: DataFrame, as_of: dt.date | str,
                    lookback_days: int = 90, models: list[str] | None = None,
                    regions: list[str] | None = None) -> DataFrame:
    """Ninety-day scorecard as of a date; ``n`` counts rows with a NULL error too."""
    end = as_date_col(as_of)
    rows = corrected.filter(F.col("valid_date").between(F.date_sub(end, lookback_days), end))
    if models:
        rows = rows.filter(F.col("model_name").isin(models))
    if regions:
        rows = rows.filter(F.col("region").isin(regions))
    mae, rmse, me = _metrics("hdd_error")
    return (corrected_errors(rows, actuals, "left")
            .groupBy("model_name", "region", "lead_days")
            .agg(mae.alias("mae_hdd"), rmse.alias("rmse_hdd"), me.alias("bias_hdd"),
                 F.count(F.lit(1)).alias("n"))
            .select(end.alias("as_of_date"), "model_name", "region", "lead_days",
                    "mae_hdd", "rmse_hdd", "bias_hdd", "n"))


def scorecard_trend(corrected: DataFrame, actuals: DataFrame, as_of: dt.date | str,
                    lookback_days: int = 90, step_days: int = 7) -> DataFrame:
    """The scorecard at every ``step_days``-th day back from ``as_of``, per model, region and lead.

    Each as-of day d scores the corrected forecasts valid in [d - 90, d] as
    ``model_scorecard`` does. Errors are reduced to sums per series and valid
    day, the as-of days are unioned in, and one range-frame window per series
    adds up the sums, so a series' history is read once rather than once per
    as-of day. As-of days run back to the series' first valid day. Metrics
    are left unrounded.
    """
    end = as_date_col(as_of)
    keys = ["model_name", "region", "lead_days"]
    e = F.col("hdd_error")
    daily = (corrected_errors(corrected.filter(F.col("valid_date") <= end), actuals, "left")
             .groupBy(*keys, "valid_date")
             .agg(F.count(F.lit(1)).alias("_n"), F.count(e).alias("_c"), F.sum(F.abs(e)).alias("_sa"),
                  F.sum(e * e).alias("_sq"), F.sum(e).alias("_s")))
    days = (daily.groupBy(*keys).agg(F.min("valid_date").alias("_first"))
            .select(*keys, F.explode(F.sequence(end, F.col("_first"), F.expr(f"INTERVAL -{step_days} DAYS")))
                    .alias("_day"))
            .withColumn("_probe", F.lit(True)))
    both = days.unionByName(daily.withColumnRenamed("valid_date", "_day").withColumn("_probe", F.lit(False)),
                            allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(F.unix_date(F.col("_day"))).rangeBetween(-lookback_days, 0)
    c = F.sum("_c").over(w)
    per = F.when(c > 0, c)
    # Unrounded: the sums are added in window order, so rounding would make ties order-dependent.
    scored = both.select(*keys, "_day", "_probe", F.sum("_n").over(w).alias("n"),
                         (F.sum("_sa").over(w) / per).alias("mae_hdd"),
                         F.sqrt(F.sum("_sq").over(w) / per).alias("rmse_hdd"),
                         (F.sum("_s").over(w) / per).alias("bias_hdd"))
    return (scored.filter(F.col("_probe") & (F.col("n") > 0))
            .select(F.col("_day").alias("as_of_date"), *keys, "mae_hdd", "rmse_hdd", "bias_hdd", "n"))


def scorecard_pivot(corrected: DataFrame, actuals: DataFrame, as_of: dt.date | str,
                    lookback_days: int = 90, min_pairs: int = 3, leads: list[int] = LEADS) -> DataFrame:
    """RMSE (2 dp) and bias (3 dp) by model and region, one column per lead."""
    end = as_date_col(as_of)
    rows = corrected.filter(F.col("valid_date").between(F.date_sub(end, lookback_days), end))
    e = F.col("hdd_error")
    per_lead = (corrected_errors(rows, actuals, "inner").filter(e.isNotNull())
                .groupBy("model_name", "region", "lead_days")
                .agg(F.bround(F.sqrt(F.avg(e * e)), 2).alias("rmse"),
                     F.bround(F.avg(e), 3).alias("bias"), F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= min_pairs))
    wide = (per_lead.groupBy("model_name", "region").pivot("lead_days", leads)
            .agg(F.first("rmse").alias("rmse"), F.first("bias").alias("bias")))
    return wide.select("model_name", "region",
                       *[F.col(f"{k}_rmse").alias(f"rmse_lead_{k}") for k in leads],
                       *[F.col(f"{k}_bias").alias(f"bias_lead_{k}") for k in leads])


def recent_residual(corrected: DataFrame, actuals: DataFrame, end: dt.date | str,
                    models: list[str] = ("AIFS", "EURO_HRES"), leads: list[int] = (1, 3, 7),
                    lookback_days: int = 7) -> DataFrame:
    """Mean corrected HDD error per check date over forecast dates [c - 7, c].

    Each error is sent to the check dates it belongs to (at most 8): those in
    [forecast_date, forecast_date + 7] that are not before its valid date and
    not after ``end``. Then one grouped mean.
    """
    last = as_date_col(end)
    errs = (corrected_errors(corrected.filter(F.col("model_name").isin(list(models))
                                              & F.col("lead_days").isin(list(leads))),
                             actuals, "inner")
            .filter(F.col("hdd_error").isNotNull()))
    lo = F.greatest(F.col("forecast_date"), F.col("valid_date"))
    hi = F.least(F.date_add(F.col("forecast_date"), lookback_days), last)
    checks = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
    return (errs.select("model_name", "region", "lead_days", "hdd_error",
                        F.explode(checks).alias("check_date"))
            .groupBy("check_date", "model_name", "region", "lead_days")
            .agg(F.avg("hdd_error").alias("residual"), F.count(F.lit(1)).alias("n")))


def drift_monitor(residuals: DataFrame, history: int = 30, min_history: int = 5,
                  z_threshold: float = 2.0, alert_streak: int = 3,
                  short_window: int = 7, long_window: int = 30) -> DataFrame:
    """Z-score, violation streak and alert per check.

    H is the previous ``history`` residuals of the same model, region and lead,
    newest first, NULLs removed. With fewer than ``min_history`` values: z 0,
    streak 0, no alert. Otherwise sigma is the population deviation of H (1e-6
    when 0), z = |residual| / sigma, and the streak counts the leading values
    of H beyond ``z_threshold`` sigmas, plus one when z itself is. History is
    re-judged against today's sigma, so the streak is a fold over the array.
    """
    w = (Window.partitionBy("model_name", "region", "lead_days").orderBy("check_date")
         .rowsBetween(-history, -1))
    h = F.reverse(F.collect_list(F.col("residual").cast("double")).over(w))
    # The mean is a column of its own, so the deviation fold reads it once per row.
    with_h = residuals.withColumn("_h", h).withColumn("_mean", array_mean(F.col("_h")))
    enough = F.size("_h") >= min_history
    sd = array_pop_std(F.col("_h"), F.col("_mean"))
    sigma = F.when(enough, F.when(sd == 0, F.lit(1e-6)).otherwise(sd))
    with_s = with_h.withColumn("sigma", sigma)
    z = F.abs(F.col("residual")) / F.col("sigma")
    streak = (leading_count(F.col("_h"), lambda x, s: F.abs(x) / s > z_threshold, carry=F.col("sigma"))
              + F.when(z > z_threshold, F.lit(1)).otherwise(F.lit(0)))
    out = (with_s
           .withColumn("z_score", F.when(enough, F.bround(z, 3)).otherwise(F.lit(0.0)))
           .withColumn("streak", F.when(enough, streak).otherwise(F.lit(0)).cast("int"))
           .withColumn("alert", F.col("streak") >= alert_streak)
           .withColumn("recommended_window",
                       F.when(F.col("alert"), F.lit(short_window)).otherwise(F.lit(long_window))))
    return out.select("check_date", "model_name", "region", "lead_days",
                      F.col("residual").cast("double").alias("residual"), "sigma", "z_score",
                      "streak", "alert", "recommended_window")


def best_model(scorecard: DataFrame, min_obs: int = 26) -> DataFrame:
    """Per lead, the scorecard row with the lowest MAE; rows with enough data first."""
    per_lead = Window.partitionBy("lead_days")
    enough = F.col("n") >= min_obs
    ranked = (scorecard
              .withColumn("_any_enough", F.max(enough.cast("int")).over(per_lead))
              .filter((F.col("_any_enough") == 0) | enough)
              .withColumn("_rk", F.row_number().over(per_lead.orderBy(
                  F.col("mae_hdd").asc_nulls_last(), F.col("model_name"), F.col("region")))))
    return ranked.filter(F.col("_rk") == 1).select("lead_days", "model_name", "region", "mae_hdd", "n")


def latest_forecast_probes(forecasts: DataFrame) -> DataFrame:
    """Forecast rows of each region's newest forecast date (over all models)."""
    newest = forecasts.groupBy("region").agg(F.max("forecast_date").alias("forecast_date"))
    return forecasts.join(newest, ["region", "forecast_date"], "left_semi")


def latest_forecast(corrected_latest: DataFrame) -> DataFrame:
    return corrected_latest.select(
        "region", "forecast_date", "init_hour", "model_name", "valid_date", "lead_days",
        "pop_weighted_hdd_raw", "pop_weighted_hdd_corrected",
        "pop_weighted_cdd_raw", "pop_weighted_cdd_corrected")


def seven_day_summary(latest: DataFrame, max_lead: int = 7) -> DataFrame:
    """Sums of raw and corrected degree days over leads 1..7, per region and model.

    Raw values are stored with 3 decimals, so they are summed exactly as
    decimals and the exact total is rounded (half up); a sum of doubles would
    land either side of a tie depending on the order of addition.
    """
    def exact(c: str) -> Column:
        return F.round(F.sum(F.col(c).cast("decimal(8,3)")), 2).cast("double")
    return (latest.filter(F.col("lead_days") <= max_lead)
            .groupBy("region", "model_name")
            .agg(exact("pop_weighted_hdd_raw").alias("hdd_raw_7d"),
                 F.bround(F.sum("pop_weighted_hdd_corrected"), 2).alias("hdd_corrected_7d"),
                 exact("pop_weighted_cdd_raw").alias("cdd_raw_7d"),
                 F.bround(F.sum("pop_weighted_cdd_corrected"), 2).alias("cdd_corrected_7d")))


def recent_drift_log(checks: DataFrame, as_of: dt.date | str, days: int = 30, n: int = 50) -> DataFrame:
    """The newest 50 checks of the last 30 days, alerting or not."""
    end = as_date_col(as_of)
    return (checks.filter(F.col("check_date").between(F.date_sub(end, days), end))
            .orderBy(F.col("check_date").desc(), "model_name", "region", "lead_days")
            .limit(n)
            .select("check_date", "model_name", "region", "lead_days", "z_score", "streak", "alert"))

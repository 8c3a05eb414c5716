"""Forecast errors, rolling forecast bias and bias correction.

Regional forecasts are compared with the observed degree days (model ``ACTUAL``,
lead 0) of their valid date and region. The bias of a forecast issued on day d
is the mean error over valid dates in [d - window, d - lag] of the same model,
region and lead, so no row ever sees an observation from after its issue day.

Plan shape: the errors are reduced to one row per model, region, lead and valid
day (partial + final aggregate), unioned with the rows that need a bias (the
"probes") and a single range-frame window over (model, region, lead) attaches
the sums to each probe. There is no join between probes and errors, and the
window partitions hold only one row per day and per probe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACTUAL_MODEL = "ACTUAL"
SERIES_KEYS = ["model_name", "region", "lead_days"]
FORECAST_KEY = ["model_name", "forecast_date", "init_hour", "valid_date", "lead_days", "region"]


def forecast_rows(regional: DataFrame) -> DataFrame:
    """Regional forecast rows other than observations, each stored copy once.

    Rows that share the forecast key are copies, so a plain ``distinct`` is the
    dedup: a hash aggregate that drops copies map-side, and one the planner can
    reuse when several branches of a job read the same forecasts.
    """
    return regional.filter(F.col("model_name") != F.lit(ACTUAL_MODEL)).distinct()


def actual_rows(regional: DataFrame) -> DataFrame:
    """Observed regional degree days: one row per valid date and region."""
    return (regional.filter((F.col("model_name") == F.lit(ACTUAL_MODEL)) & (F.col("lead_days") == 0))
            .select("valid_date", "region",
                    F.col("pop_weighted_hdd").alias("actual_hdd"),
                    F.col("pop_weighted_cdd").alias("actual_cdd"))
            .dropDuplicates(["valid_date", "region"]))


def forecast_errors(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Inner equi-join of forecasts to observations; error = forecast - actual."""
    return (forecasts.join(actuals, ["valid_date", "region"], "inner")
            .select("model_name", "forecast_date", "init_hour", "valid_date", "lead_days", "region",
                    (F.col("pop_weighted_hdd") - F.col("actual_hdd")).alias("hdd_error"),
                    (F.col("pop_weighted_cdd") - F.col("actual_cdd")).alias("cdd_error")))


def _scaled(errors: DataFrame, col: str) -> tuple[Column, float]:
    """A summable form of an error column and the factor that undoes it.

    Decimal errors (3 decimals at rest) are summed as exact scaled longs, which
    the window frames add far faster than wide decimals; other types as doubles.
    """
    dtype = dict(errors.dtypes)[col]
    if dtype.startswith("decimal"):
        scale = int(dtype.rstrip(")").split(",")[1])
        return (F.col(col) * F.lit(10 ** scale)).cast("bigint"), float(10 ** scale)
    return F.col(col).cast("double"), 1.0


def error_scale(errors: DataFrame) -> tuple[float, float]:
    """Factors that undo the scaling of the HDD and CDD error sums."""
    return _scaled(errors, "hdd_error")[1], _scaled(errors, "cdd_error")[1]


def daily_error_sums(errors: DataFrame) -> DataFrame:
    """Error sums and counts per model, region, lead and valid day; see ``error_scale``."""
    h, c = _scaled(errors, "hdd_error")[0], _scaled(errors, "cdd_error")[0]
    return (errors.groupBy(*SERIES_KEYS, "valid_date")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.sum(h).alias("_sh"), F.count("hdd_error").alias("_ch"),
                 F.sum(c).alias("_sc"), F.count("cdd_error").alias("_cc")))


def attach_rolling_bias(probes: DataFrame, daily: DataFrame, windows: dict[str, int] | None = None,
                        actuals_lag_days: int = 0, day_col: str = "forecast_date", *,
                        scale: tuple[float, float]) -> DataFrame:
    """Add ``bias_hdd{suffix}``, ``bias_cdd{suffix}`` and ``n_errors{suffix}`` to each probe.

    ``windows`` maps a column suffix to a window length in days; the frame is
    [day - window, day - actuals_lag_days] on valid dates. No errors gives a
    bias of 0 and a count of 0. ``scale`` comes from ``error_scale`` of the errors.
    """
    windows = windows or {"": 30}
    fh, fc = scale
    err = daily.select(*SERIES_KEYS, F.col("valid_date").alias("_day"),
                       "_n", "_sh", "_ch", "_sc", "_cc", F.lit(False).alias("_probe"))
    # The bias depends only on the series and the day, so the window sees one
    # row per probe day (not per probe row) and the result is joined back.
    days = (probes.select(*SERIES_KEYS, F.col(day_col).alias("_day")).distinct()
            .withColumn("_probe", F.lit(True)))
    both = days.unionByName(err, allowMissingColumns=True)
    base = Window.partitionBy(*SERIES_KEYS).orderBy(F.unix_date(F.col("_day")))
    cols = []
    for suffix, n_days in windows.items():
        w = base.rangeBetween(-n_days, -actuals_lag_days)
        sh, ch = F.sum("_sh").over(w), F.sum("_ch").over(w)
        sc, cc = F.sum("_sc").over(w), F.sum("_cc").over(w)
        cols += [
            F.coalesce(sh.cast("double") / F.lit(fh) / F.when(ch > 0, ch), F.lit(0.0)).alias(f"bias_hdd{suffix}"),
            F.coalesce(sc.cast("double") / F.lit(fc) / F.when(cc > 0, cc), F.lit(0.0)).alias(f"bias_cdd{suffix}"),
            F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("bigint").alias(f"n_errors{suffix}"),
        ]
    per_day = both.select(*SERIES_KEYS, "_day", "_probe", *cols).filter(F.col("_probe")).drop("_probe")
    return (probes.withColumn("_day", F.col(day_col))
            .join(per_day, [*SERIES_KEYS, "_day"], "inner").drop("_day"))


def rolling_bias(forecasts: DataFrame, actuals: DataFrame, window_days: int = 30,
                 actuals_lag_days: int = 0) -> DataFrame:
    """Bias per model, region, lead and issue day (every forecast date of the series)."""
    errors = forecast_errors(forecasts, actuals)
    probes = forecasts.select(*SERIES_KEYS, "forecast_date").distinct()
    return attach_rolling_bias(probes, daily_error_sums(errors), {"": window_days}, actuals_lag_days,
                               scale=error_scale(errors)).select(
        "model_name", "region", "lead_days", "forecast_date", "bias_hdd", "bias_cdd", "n_errors")


def corrected(raw: Column, bias: Column) -> Column:
    """max(0, raw - bias), with a NULL raw or bias counted as 0."""
    return F.greatest(F.lit(0.0), F.coalesce(raw.cast("double"), F.lit(0.0))
                      - F.coalesce(bias.cast("double"), F.lit(0.0)))


def correct_forecasts(probes: DataFrame, forecasts: DataFrame, actuals: DataFrame,
                      window_days: int = 30, actuals_lag_days: int = 0) -> DataFrame:
    """Bias-correct the ``probes`` rows, with errors taken from all ``forecasts``.

    ``probes`` is any subset of forecast rows (for example, one forecast date);
    the bias still sees the whole error history.
    """
    errors = forecast_errors(forecasts, actuals)
    with_bias = attach_rolling_bias(probes, daily_error_sums(errors), {"": window_days}, actuals_lag_days,
                                    scale=error_scale(errors))
    return with_bias.select(
        "forecast_date", "init_hour", "valid_date", "lead_days", "model_name", "model_version",
        "region", "seasonal_mask",
        F.col("pop_weighted_hdd").cast("double").alias("pop_weighted_hdd_raw"),
        F.col("pop_weighted_cdd").cast("double").alias("pop_weighted_cdd_raw"),
        "bias_hdd", "bias_cdd",
        corrected(F.col("pop_weighted_hdd"), F.col("bias_hdd")).alias("pop_weighted_hdd_corrected"),
        corrected(F.col("pop_weighted_cdd"), F.col("bias_cdd")).alias("pop_weighted_cdd_corrected"))


def bias_correction(regional: DataFrame, window_days: int = 30, actuals_lag_days: int = 0) -> DataFrame:
    """Every forecast row with raw, bias and corrected degree days."""
    forecasts = forecast_rows(regional)
    actuals = actual_rows(regional)
    return correct_forecasts(forecasts, forecasts, actuals, window_days, actuals_lag_days)


def adaptive_bias_correction(regional: DataFrame, checks: DataFrame, short_window: int = 7,
                             long_window: int = 30) -> DataFrame:
    """Correction that uses the short window after a drift alert.

    For a forecast of day d the governing check is the latest one of the same
    model, region and lead with check_date < d. Rows with no check, or whose
    check did not alert, use the long window.
    """
    forecasts = forecast_rows(regional)
    actuals = actual_rows(regional)
    errors = forecast_errors(forecasts, actuals)
    daily = daily_error_sums(errors)
    # As-of lookup of the governing check: forecasts sort before same-day checks.
    chk = checks.select(*SERIES_KEYS, F.col("check_date").alias("_day"),
                        F.col("alert").alias("_alert"), F.lit(1).alias("_ord"))
    prb = forecasts.withColumn("_day", F.col("forecast_date")).withColumn("_ord", F.lit(0))
    w = (Window.partitionBy(*SERIES_KEYS).orderBy(F.col("_day"), F.col("_ord"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    governed = (prb.unionByName(chk, allowMissingColumns=True)
                .withColumn("_last_alert", F.last("_alert", ignorenulls=True).over(w))
                .filter(F.col("_ord") == 0)
                .drop("_day", "_ord", "_alert"))
    with_bias = attach_rolling_bias(governed, daily, {"_s": short_window, "_l": long_window},
                                    scale=error_scale(errors))
    use_short = F.coalesce(F.col("_last_alert"), F.lit(False))
    bias_h = F.when(use_short, F.col("bias_hdd_s")).otherwise(F.col("bias_hdd_l"))
    bias_c = F.when(use_short, F.col("bias_cdd_s")).otherwise(F.col("bias_cdd_l"))
    return with_bias.select(
        "model_name", "forecast_date", "init_hour", "valid_date", "lead_days", "region",
        F.when(use_short, F.lit(short_window)).otherwise(F.lit(long_window)).alias("window_used"),
        bias_h.alias("bias_hdd"),
        corrected(F.col("pop_weighted_hdd"), bias_h).alias("pop_weighted_hdd_corrected"),
        corrected(F.col("pop_weighted_cdd"), bias_c).alias("pop_weighted_cdd_corrected"))

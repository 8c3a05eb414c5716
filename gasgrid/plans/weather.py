"""Registered weather jobs: errors, bias, correction, scorecards and drift.

Each function takes a Spark session and the folder of stored tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over the stored tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasgrid.operators import accuracy, bias, outlook
from gasgrid.plans.inputs import DEFAULT_AS_OF, Tables


def _inputs(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    regional = t.regional_forecasts
    return bias.forecast_rows(regional), bias.actual_rows(regional)


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast row paired with the observation of its valid date and region."""
    f, a = _inputs(spark, data_dir)
    return bias.forecast_errors(f, a).select(
        "model_name", "forecast_date", "init_hour", "valid_date", "lead_days", "region",
        F.col("hdd_error").cast("double").alias("hdd_error"),
        F.col("cdd_error").cast("double").alias("cdd_error"))


def rolling_bias(spark: SparkSession, data_dir: str, window_days: int = 30,
                 actuals_lag_days: int = 0) -> DataFrame:
    """Mean forecast error per series and issue day over the trailing window."""
    f, a = _inputs(spark, data_dir)
    return bias.rolling_bias(f, a, window_days, actuals_lag_days)


def bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts with raw, bias and corrected degree days."""
    f, a = _inputs(spark, data_dir)
    return bias.correct_forecasts(f, f, a)


def corrected_and_actuals(spark: SparkSession, data_dir: str):
    f, a = _inputs(spark, data_dir)
    return bias.correct_forecasts(f, f, a), a


def accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and mean error of corrected HDD per model, region and lead."""
    c, a = corrected_and_actuals(spark, data_dir)
    return accuracy.accuracy_by_lead(accuracy.corrected_errors(c, a))


def degree_day_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of HDD and CDD before and after bias correction, to see whether correcting helps."""
    return accuracy.degree_day_accuracy(*corrected_and_actuals(spark, data_dir))


def model_ranking(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Models ranked within each region and lead by every error measure of the ninety-day scorecard."""
    return accuracy.model_ranking(model_scorecard(spark, data_dir, as_of))


def model_scorecard(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Ninety-day corrected-HDD scorecard as of a date."""
    f, a = _inputs(spark, data_dir)
    end = F.lit(as_of.isoformat()).cast("date")
    # Only forecasts valid in the window need a correction; the bias still sees all errors.
    probes = f.filter(F.col("valid_date").between(F.date_sub(end, 90), end))
    return accuracy.model_scorecard(bias.correct_forecasts(probes, f, a), a, as_of)


def scorecard_trend(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Ninety-day corrected-HDD scorecard at each week back from the as-of date."""
    f, a = _inputs(spark, data_dir)
    return accuracy.scorecard_trend(bias.correct_forecasts(f, f, a), a, as_of)


def scorecard_pivot(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """RMSE and bias grid: one row per model and region, one column per lead."""
    f, a = _inputs(spark, data_dir)
    end = F.lit(as_of.isoformat()).cast("date")
    probes = f.filter(F.col("valid_date").between(F.date_sub(end, 90), end))
    return accuracy.scorecard_pivot(bias.correct_forecasts(probes, f, a), a, as_of)


def recent_residual(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Mean corrected HDD error over the last week of forecast dates, per check date."""
    f, a = _inputs(spark, data_dir)
    # The bias is per model, region and lead, so errors of other series are never needed.
    checked = f.filter(F.col("model_name").isin("AIFS", "EURO_HRES") & F.col("lead_days").isin(1, 3, 7))
    return accuracy.recent_residual(bias.correct_forecasts(checked, checked, a), a, as_of)


def drift_monitor(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Drift checks per check date, model, region and lead."""
    return accuracy.drift_monitor(recent_residual(spark, data_dir, as_of))


def adaptive_bias_correction(spark: SparkSession, data_dir: str,
                             as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Correction with a 7-day bias after a drift alert, 30-day otherwise."""
    checks = drift_monitor(spark, data_dir, as_of)
    return bias.adaptive_bias_correction(Tables(spark, data_dir).regional_forecasts, checks)


def best_model(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per lead, the model with the lowest scorecard MAE."""
    return accuracy.best_model(model_scorecard(spark, data_dir, as_of))


def latest_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    f, a = _inputs(spark, data_dir)
    return bias.correct_forecasts(accuracy.latest_forecast_probes(f), f, a)


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's newest forecast date, raw and corrected side by side."""
    return accuracy.latest_forecast(latest_corrected(spark, data_dir))


def seven_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-one sums of raw and corrected degree days of the latest forecast."""
    return accuracy.seven_day_summary(latest_corrected(spark, data_dir))


def forecast_run_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each new model run changed the outlook against the same model's run before."""
    return outlook.forecast_run_change(_inputs(spark, data_dir)[0])


def weather_outlook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree days each region can expect, their range over all models, and the model to trust."""
    forecasts, actuals = _inputs(spark, data_dir)
    return outlook.weather_outlook(bias.correct_forecasts(forecasts, forecasts, actuals), actuals)


def recent_drift_log(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The newest fifty drift checks of the last thirty days."""
    return accuracy.recent_drift_log(drift_monitor(spark, data_dir, as_of), as_of)


_BASE_CTES = """
f AS (
  SELECT DISTINCT ON (model_name, forecast_date, init_hour, valid_date, lead_days, region) *
  FROM regional_forecasts WHERE model_name <> 'ACTUAL'),
a AS (
  SELECT DISTINCT ON (valid_date, region) valid_date, region,
         pop_weighted_hdd AS actual_hdd, pop_weighted_cdd AS actual_cdd
  FROM regional_forecasts WHERE model_name = 'ACTUAL' AND lead_days = 0),
e AS (
  SELECT f.model_name, f.region, f.lead_days, f.valid_date,
         f.pop_weighted_hdd - a.actual_hdd AS he, f.pop_weighted_cdd - a.actual_cdd AS ce
  FROM f JOIN a USING (valid_date, region)),
b AS (
  SELECT p.model_name, p.region, p.lead_days, p.forecast_date,
         COALESCE(CAST(SUM(e.he) AS DOUBLE) / NULLIF(COUNT(e.he), 0), 0) AS bias_hdd,
         COALESCE(CAST(SUM(e.ce) AS DOUBLE) / NULLIF(COUNT(e.ce), 0), 0) AS bias_cdd,
         COUNT(e.model_name) AS n_errors
  FROM (SELECT DISTINCT model_name, region, lead_days, forecast_date FROM f) p
  LEFT JOIN e ON e.model_name = p.model_name AND e.region = p.region
             AND e.lead_days = p.lead_days
             AND e.valid_date BETWEEN p.forecast_date - 30 AND p.forecast_date
  GROUP BY ALL),
c AS (
  SELECT f.forecast_date, f.init_hour, f.valid_date, f.lead_days, f.model_name, f.model_version,
         f.region, f.seasonal_mask,
         CAST(f.pop_weighted_hdd AS DOUBLE) AS pop_weighted_hdd_raw,
         CAST(f.pop_weighted_cdd AS DOUBLE) AS pop_weighted_cdd_raw,
         b.bias_hdd, b.bias_cdd,
         GREATEST(0, COALESCE(CAST(f.pop_weighted_hdd AS DOUBLE), 0) - COALESCE(b.bias_hdd, 0))
           AS pop_weighted_hdd_corrected,
         GREATEST(0, COALESCE(CAST(f.pop_weighted_cdd AS DOUBLE), 0) - COALESCE(b.bias_cdd, 0))
           AS pop_weighted_cdd_corrected
  FROM f LEFT JOIN b USING (model_name, region, lead_days, forecast_date))
"""

FORECAST_ERRORS_SQL = "WITH " + _BASE_CTES + """
SELECT f.model_name, f.forecast_date, f.init_hour, f.valid_date, f.lead_days, f.region,
       CAST(f.pop_weighted_hdd - a.actual_hdd AS DOUBLE) AS hdd_error,
       CAST(f.pop_weighted_cdd - a.actual_cdd AS DOUBLE) AS cdd_error
FROM f JOIN a USING (valid_date, region)
"""

ROLLING_BIAS_SQL = "WITH " + _BASE_CTES + """
SELECT model_name, region, lead_days, forecast_date, bias_hdd, bias_cdd, n_errors FROM b
"""

BIAS_CORRECTION_SQL = "WITH " + _BASE_CTES + "SELECT * FROM c"

ACCURACY_BY_LEAD_SQL = "WITH " + _BASE_CTES + """,
x AS (SELECT c.model_name, c.region, c.lead_days,
             c.pop_weighted_hdd_corrected - CAST(a.actual_hdd AS DOUBLE) AS err
      FROM c JOIN a USING (valid_date, region))
SELECT model_name, region, lead_days, round_even(AVG(ABS(err)), 4) AS mae,
       round_even(SQRT(AVG(err * err)), 4) AS rmse, round_even(AVG(err), 4) AS mean_error,
       COUNT(*) AS n
FROM x WHERE err IS NOT NULL GROUP BY ALL HAVING COUNT(*) >= 3
"""

DEGREE_DAY_ACCURACY_SQL = "WITH " + _BASE_CTES + """,
x AS (SELECT 'hdd' AS variable, c.model_name, c.region, c.lead_days, a.actual_hdd AS observed,
             c.pop_weighted_hdd_raw AS r, c.pop_weighted_hdd_corrected AS k
      FROM c JOIN a USING (valid_date, region)
      UNION ALL
      SELECT 'cdd', c.model_name, c.region, c.lead_days, a.actual_cdd,
             c.pop_weighted_cdd_raw, c.pop_weighted_cdd_corrected
      FROM c JOIN a USING (valid_date, region))
SELECT variable, model_name, region, lead_days, COUNT(*) AS n,
       AVG(ABS(r - observed)) AS mae_raw, SQRT(AVG((r - observed) ** 2)) AS rmse_raw,
       AVG(r - observed) AS mean_error_raw, AVG(ABS(k - observed)) AS mae_corrected,
       SQRT(AVG((k - observed) ** 2)) AS rmse_corrected, AVG(k - observed) AS mean_error_corrected
FROM x WHERE r IS NOT NULL AND observed IS NOT NULL GROUP BY ALL HAVING COUNT(*) >= 3
"""

MODEL_SCORECARD_SQL = "WITH " + _BASE_CTES + """,
x AS (SELECT c.model_name, c.region, c.lead_days,
             c.pop_weighted_hdd_corrected - CAST(a.actual_hdd AS DOUBLE) AS err
      FROM c LEFT JOIN a USING (valid_date, region)
      WHERE c.valid_date BETWEEN DATE '2026-03-27' - 90 AND DATE '2026-03-27')
SELECT DATE '2026-03-27' AS as_of_date, model_name, region, lead_days,
       round_even(AVG(ABS(err)), 4) AS mae_hdd, round_even(SQRT(AVG(err * err)), 4) AS rmse_hdd,
       round_even(AVG(err), 4) AS bias_hdd, COUNT(*) AS n
FROM x GROUP BY ALL
"""

BEST_MODEL_SQL = "WITH " + _BASE_CTES + """,
x AS (SELECT c.model_name, c.region, c.lead_days,
             c.pop_weighted_hdd_corrected - CAST(a.actual_hdd AS DOUBLE) AS err
      FROM c LEFT JOIN a USING (valid_date, region)
      WHERE c.valid_date BETWEEN DATE '2026-03-27' - 90 AND DATE '2026-03-27'),
s AS (SELECT model_name, region, lead_days, round_even(AVG(ABS(err)), 4) AS mae_hdd, COUNT(*) AS n
      FROM x GROUP BY ALL),
k AS (SELECT *, MAX(CASE WHEN n >= 26 THEN 1 ELSE 0 END) OVER (PARTITION BY lead_days) AS any_enough
      FROM s)
SELECT lead_days, model_name, region, mae_hdd, n FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY lead_days
                               ORDER BY mae_hdd ASC NULLS LAST, model_name, region) AS rk
  FROM k WHERE any_enough = 0 OR n >= 26) WHERE rk = 1
"""

LATEST_FORECAST_SQL = "WITH " + _BASE_CTES + """
SELECT region, forecast_date, init_hour, model_name, valid_date, lead_days,
       pop_weighted_hdd_raw, pop_weighted_hdd_corrected, pop_weighted_cdd_raw, pop_weighted_cdd_corrected
FROM c WHERE (region, forecast_date) IN (SELECT region, MAX(forecast_date) FROM f GROUP BY region)
"""

SEVEN_DAY_SUMMARY_SQL = "WITH " + _BASE_CTES + """
SELECT region, model_name,
       CAST(ROUND(SUM(CAST(pop_weighted_hdd_raw AS DECIMAL(8,3))), 2) AS DOUBLE) AS hdd_raw_7d,
       round_even(SUM(pop_weighted_hdd_corrected), 2) AS hdd_corrected_7d,
       CAST(ROUND(SUM(CAST(pop_weighted_cdd_raw AS DECIMAL(8,3))), 2) AS DOUBLE) AS cdd_raw_7d,
       round_even(SUM(pop_weighted_cdd_corrected), 2) AS cdd_corrected_7d
FROM c WHERE (region, forecast_date) IN (SELECT region, MAX(forecast_date) FROM f GROUP BY region)
  AND lead_days <= 7
GROUP BY ALL
"""

RECENT_RESIDUAL_SQL = "WITH " + _BASE_CTES + """,
x AS (SELECT c.model_name, c.region, c.lead_days, c.forecast_date, c.valid_date,
             c.pop_weighted_hdd_corrected - CAST(a.actual_hdd AS DOUBLE) AS err
      FROM c JOIN a USING (valid_date, region)
      WHERE c.model_name IN ('AIFS', 'EURO_HRES') AND c.lead_days IN (1, 3, 7)),
d AS (SELECT CAST(g AS DATE) AS check_date
      FROM generate_series((SELECT MIN(forecast_date) FROM f)::TIMESTAMP,
                           TIMESTAMP '2026-03-27', INTERVAL 1 DAY) t(g))
SELECT d.check_date, x.model_name, x.region, x.lead_days, AVG(x.err) AS residual, COUNT(*) AS n
FROM d JOIN x ON x.forecast_date BETWEEN d.check_date - 7 AND d.check_date
             AND x.valid_date <= d.check_date
WHERE x.err IS NOT NULL
GROUP BY ALL
"""

SCORECARD_TREND_SQL = "WITH " + _BASE_CTES + """,
x AS (SELECT c.model_name, c.region, c.lead_days, c.valid_date,
             c.pop_weighted_hdd_corrected - CAST(a.actual_hdd AS DOUBLE) AS err
      FROM c LEFT JOIN a USING (valid_date, region) WHERE c.valid_date <= DATE '2026-03-27'),
s AS (SELECT model_name, region, lead_days, MIN(valid_date) AS first_day FROM x GROUP BY ALL),
d AS (SELECT model_name, region, lead_days,
             CAST(unnest(generate_series(TIMESTAMP '2026-03-27', CAST(first_day AS TIMESTAMP),
                                         -INTERVAL 7 DAY)) AS DATE) AS as_of_date FROM s)
SELECT d.as_of_date, d.model_name, d.region, d.lead_days,
       AVG(ABS(x.err)) AS mae_hdd, SQRT(AVG(x.err * x.err)) AS rmse_hdd, AVG(x.err) AS bias_hdd, COUNT(*) AS n
FROM d JOIN x ON x.model_name = d.model_name AND x.region = d.region AND x.lead_days = d.lead_days
             AND x.valid_date BETWEEN d.as_of_date - 90 AND d.as_of_date
GROUP BY ALL
"""

MODEL_RANKING_SQL = f"""
WITH scorecard AS ({MODEL_SCORECARD_SQL}),
x AS (SELECT region, lead_days, 'mae_hdd' AS metric, model_name, mae_hdd AS value, n FROM scorecard
      UNION ALL SELECT region, lead_days, 'rmse_hdd', model_name, rmse_hdd, n FROM scorecard
      UNION ALL SELECT region, lead_days, 'bias_hdd', model_name, bias_hdd, n FROM scorecard)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY region, lead_days, metric
  ORDER BY n >= 26 DESC, ABS(value) NULLS LAST, model_name) AS INT) AS rank
FROM x
"""

FORECAST_RUN_CHANGE_SQL = """
WITH days AS (SELECT model_name, region, forecast_date, init_hour, valid_date, pop_weighted_hdd AS hdd,
                     pop_weighted_cdd AS cdd
              FROM (SELECT DISTINCT * FROM regional_forecasts WHERE model_name <> 'ACTUAL')
              QUALIFY row_number() OVER (PARTITION BY model_name, region, forecast_date, init_hour, valid_date
                                         ORDER BY lead_days) = 1),
runs AS (SELECT *, lag(forecast_date) OVER w AS old_date, lag(init_hour) OVER w AS old_hour
         FROM (SELECT DISTINCT model_name, region, forecast_date, init_hour FROM days)
         WINDOW w AS (PARTITION BY model_name, region ORDER BY forecast_date, init_hour))
SELECT r.model_name, r.region, r.forecast_date, r.init_hour,
       24 * (r.forecast_date - r.old_date) + r.init_hour - r.old_hour AS hours_between,
       sum(n.hdd - o.hdd) AS hdd_change, count(n.hdd - o.hdd) AS hdd_days,
       sum(n.cdd - o.cdd) AS cdd_change, count(n.cdd - o.cdd) AS cdd_days
FROM runs r JOIN days n USING (model_name, region, forecast_date, init_hour)
LEFT JOIN days o ON o.model_name = r.model_name AND o.region = r.region AND o.forecast_date = r.old_date
                AND o.init_hour = r.old_hour AND o.valid_date = n.valid_date
WHERE r.old_date IS NOT NULL
GROUP BY ALL
"""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from gasgrid.operators import accuracy, bias
from gasgrid.plans import weather
from tests.oracle import assert_same


@pytest.mark.parametrize("name", [
    "forecast_errors", "rolling_bias", "bias_correction", "accuracy_by_lead",
    "model_scorecard", "best_model", "latest_forecast", "seven_day_summary", "recent_residual",
    "scorecard_trend", "degree_day_accuracy", "model_ranking",
])
def test_weather_matches_sql(spark, sf01, name):
    df = getattr(weather, name)(spark, sf01)
    sql = getattr(weather, name.upper() + "_SQL")
    tol = 1e-6
    assert assert_same(df, sql, sf01, tol=tol) >= 0


def _regional(spark, rows):
    rows = [r[:8] + tuple(None if v is None else decimal.Decimal(v) for v in r[8:]) for r in rows]
    schema = ("forecast_date date, init_hour int, valid_date date, lead_days int, model_name string, "
              "model_version string, region string, seasonal_mask string, "
              "pop_weighted_hdd decimal(8,3), pop_weighted_cdd decimal(8,3)")
    return spark.createDataFrame(rows, schema)


def test_correction_floors_and_null_bias(spark):
    d = dt.date(2025, 1, 10)
    rows = [
        # forecast issued on d with no history: raw passes through
        (d, 0, d + dt.timedelta(days=1), 1, "GFS", "v", "texas", "winter", 10, 0),
        # an older forecast/actual pair gives GFS midwest lead 1 a bias of 20
        (d - dt.timedelta(days=3), 0, d - dt.timedelta(days=2), 1, "GFS", "v", "midwest", "winter", 30, 0),
        (d - dt.timedelta(days=2), 0, d - dt.timedelta(days=2), 0, "ACTUAL", "o", "midwest", "winter", 10, 0),
        (d, 0, d + dt.timedelta(days=1), 1, "GFS", "v", "midwest", "winter", 5, None),
        # an exact repeat counts once
        (d, 0, d + dt.timedelta(days=1), 1, "GFS", "v", "midwest", "winter", 5, None),
    ]
    out = {(r.region, r.forecast_date): r for r in bias.bias_correction(_regional(spark, rows)).collect()}
    assert len(out) == 3
    tx = out[("texas", d)]
    assert tx.bias_hdd == 0 and tx.pop_weighted_hdd_corrected == 10
    mw = out[("midwest", d)]
    assert mw.bias_hdd == 20 and mw.pop_weighted_hdd_corrected == 0
    assert mw.pop_weighted_cdd_corrected == 0


def test_rolling_bias_does_not_look_ahead(spark):
    d = dt.date(2025, 3, 1)
    rows = [
        (d, 0, d + dt.timedelta(days=1), 1, "GFS", "v", "texas", "winter", 10, 1),
        (d + dt.timedelta(days=1), 0, d + dt.timedelta(days=1), 0, "ACTUAL", "o", "texas", "winter", 4, 1),
    ]
    rb = bias.rolling_bias(bias.forecast_rows(_regional(spark, rows)), bias.actual_rows(_regional(spark, rows)))
    r = rb.collect()[0]
    # the observation of d+1 is not known on issue day d
    assert r.n_errors == 0 and r.bias_hdd == 0.0


def test_accuracy_known_errors(spark):
    errs = [1, 5, -3, 2, -4, 0.5, 0.5, 1, 2, -1]
    df = spark.createDataFrame([("M", "r", 1, float(e)) for e in errs],
                               "model_name string, region string, lead_days int, hdd_error double")
    r = accuracy.accuracy_by_lead(df).collect()[0]
    assert (r.mae, r.rmse, r.mean_error, r.n) == (2.0, 2.4799, 0.4, 10)
    assert accuracy.accuracy_by_lead(df.limit(2)).count() == 0


def test_drift_monitor_planted_shift(spark):
    vals = [0.1 if i % 2 == 0 else -0.1 for i in range(30)] + [5, 5, 5, 0, 0]
    start = dt.date(2025, 1, 1)
    df = spark.createDataFrame(
        [(start + dt.timedelta(days=i), "AIFS", "national", 1, float(v), 1) for i, v in enumerate(vals)],
        "check_date date, model_name string, region string, lead_days int, residual double, n long")
    out = accuracy.drift_monitor(df).orderBy("check_date").collect()[-5:]
    assert [r.z_score for r in out] == [50.0, 5.534, 3.997, 0.0, 0.0]
    assert [r.streak for r in out] == [1, 2, 3, 3, 0]
    assert [r.alert for r in out] == [False, False, True, True, False]
    assert out[2].recommended_window == 7 and out[4].recommended_window == 30


def test_recent_residual_window(spark):
    d = dt.date(2025, 2, 1)
    c = spark.createDataFrame(
        [(d, d + dt.timedelta(days=1), 1, "AIFS", "texas", 3.0)],
        "forecast_date date, valid_date date, lead_days int, model_name string, region string, "
        "pop_weighted_hdd_corrected double")
    a = spark.createDataFrame([(d + dt.timedelta(days=1), "texas", 1.0, 0.0)],
                              "valid_date date, region string, actual_hdd double, actual_cdd double")
    out = accuracy.recent_residual(c, a, dt.date(2025, 3, 1)).orderBy("check_date").collect()
    # valid on d+1, so checks run from d+1 to d+7
    assert [r.check_date for r in out] == [d + dt.timedelta(days=k) for k in range(1, 8)]
    assert all(r.residual == 2.0 for r in out)
    assert F is not None


def test_scorecard_trend_agrees_with_scorecard(spark, sf01):
    as_of = dt.date(2026, 3, 20)
    trend = {(r.model_name, r.region, r.lead_days): r for r in
             weather.scorecard_trend(spark, sf01, dt.date(2026, 3, 27)).filter(F.col("as_of_date") == as_of).collect()}
    card = weather.model_scorecard(spark, sf01, as_of).collect()
    assert len(card) == len(trend) > 0
    for c in card:
        t = trend[(c.model_name, c.region, c.lead_days)]
        assert t.n == c.n
        for m in ["mae_hdd", "rmse_hdd", "bias_hdd"]:
            assert (getattr(t, m) is None) == (getattr(c, m) is None)
            if getattr(c, m) is not None:
                assert abs(getattr(t, m) - getattr(c, m)) <= 0.5001e-4


def test_degree_day_accuracy_scores_both_variables_on_the_same_pairs(spark):
    days = [dt.date(2025, 1, d) for d in (1, 2, 3, 4)]
    actuals = spark.createDataFrame([(d, "texas", 10.0, None if d.day == 1 else 2.0) for d in days],
                                    "valid_date date, region string, actual_hdd double, actual_cdd double")
    # The last forecast is missing: its corrected value of 0 isn't scored.
    raw = [13.0, 9.0, 11.0, None]
    corrected = spark.createDataFrame(
        [(d, "texas", "GFS", 1, h, 10.0 if h else 0.0, 2.0, 2.0) for d, h in zip(days, raw, strict=True)],
        "valid_date date, region string, model_name string, lead_days int, pop_weighted_hdd_raw double, "
        "pop_weighted_hdd_corrected double, pop_weighted_cdd_raw double, pop_weighted_cdd_corrected double")
    rows = {r.variable: r for r in accuracy.degree_day_accuracy(corrected, actuals).collect()}
    hdd = rows["hdd"]
    assert (hdd.n, rows["cdd"].n) == (3, 3)
    assert hdd.mae_raw == pytest.approx(5 / 3) and hdd.rmse_raw == pytest.approx((11 / 3) ** 0.5)
    assert hdd.mean_error_raw == pytest.approx(1) and hdd.mae_corrected == 0


def test_ranking_puts_few_observations_last_and_ignores_the_sign_of_the_bias(spark):
    card = spark.createDataFrame(
        [("texas", 1, "A", 30, 1.0, 1.0, 0.5), ("texas", 1, "B", 30, 1.0, 2.0, -0.2),
         ("texas", 1, "C", 25, 0.1, 0.1, 0.0), ("texas", 1, "D", 30, None, None, None)],
        "region string, lead_days int, model_name string, n long, mae_hdd double, rmse_hdd double, bias_hdd double")
    order = {m: [r.model_name for r in accuracy.model_ranking(card).filter(F.col("metric") == m).orderBy(
        "rank").collect()] for m in ("mae_hdd", "bias_hdd")}
    assert order == {"mae_hdd": list("ABDC"), "bias_hdd": list("BADC")}

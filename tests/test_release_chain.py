"""The release-day chain on made-up weeks, with values worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from gasgrid.operators import prices, signals
from gasgrid.sources import landed
from tests.test_landed import LANDED

day = dt.date.fromisoformat
SNAPSHOTS = "report_date date, move_15min decimal(8,4), pre_release_drift decimal(8,4)"
WEEK = "report_date date, mean_estimate_bcf decimal(10,3)"


def dec(x):
    return None if x is None else D(x)


def test_prices_around_the_release(spark):
    def bars(date, hour, closes):
        return [(day(date), "minute_bar", "NG", dt.datetime.fromisoformat(f"{date} {hour}:{at}"),
                 f'{{"results": [{{"close": "{c}"}}]}}') for at, c in closes]

    rows = bars("2026-01-08", 15, [("24:59", "9.9"), ("25:40", "3.5"), ("25:10", "3.0"), ("31:59", " 3.01 "), ("35:00", "n/a"),
                                   ("35:30", "7"), ("45:20", "3.12")])
    # In summer the release is an hour earlier in UTC; the price before it is missing.
    rows += bars("2025-07-10", 14, [("31:00", "2.5"), ("45:00", "2.6")]) + bars("2025-07-10", 15, [("25:00", "8")])
    # Released on a Friday after a holiday.
    rows += bars("2026-01-23", 15, [("25:00", "4.0"), ("45:59", "3.9")])
    settles = spark.createDataFrame([(day(d), dec(p)) for d, p in (
        ("2026-01-06", "2.9"), ("2026-01-07", "2.95"), ("2026-01-08", "9"), ("2026-01-22", "4.0001"))],
        "trade_date date, front_month_settle decimal(8,4)")
    found = prices.release_price_snapshots(landed.parse_minute_bars(spark.createDataFrame(rows + rows[:2], LANDED)), settles)
    assert {str(r.trade_date): tuple(r)[1:] for r in found.collect()} == {
        "2026-01-08": (day("2026-01-02"), D("3.0000"), D("3.0100"), None, D("3.1200"), D("0.1200"), D("0.0500")),
        "2025-07-10": (day("2025-07-04"), None, D("2.5000"), None, D("2.6000"), None, None),
        "2026-01-23": (day("2026-01-16"), D("4.0000"), None, None, D("3.9000"), D("-0.1000"), D("-0.0001"))}


@pytest.fixture(scope="module")
def release(spark):
    """Per week: actual, consensus, model estimate, percentile (None: no history), move and drift."""
    weeks = {
        "2026-01-02": ("-100", "-110", "-120", 20.0, "0.01", "0.06"),
        "2025-07-04": ("60", "55", None, None, "0.02", None),
        "2026-01-09": ("-90", None, "-95", 80.0, None, "-0.06"),
        "2025-12-05": (None, "-50", None, 50.0, "-0.03", "0"),
        "2025-08-01": ("30", "20", "24", 90.0, "-0.05", "-0.0501"),
    }
    frame = lambda rows, schema: spark.createDataFrame([(day(w), *r) for w, r in rows], schema)
    snapshots = frame([(w, (dec(v[4]), dec(v[5]))) for w, v in weeks.items()], SNAPSHOTS)
    history = frame([(w, (dec(v[0]), r)) for w, v in weeks.items() for r in ("total", "east")] + [
        ("2020-01-03", (D(1), "total"))], "report_date date, net_change_bcf decimal(18,3), region string")
    history = history.withColumn("net_change_bcf", F.when(F.col("region") == "total", F.col("net_change_bcf")).otherwise(7))
    percentiles = frame([(w, (v[3] or 50.0, int(v[3] is not None), "total")) for w, v in weeks.items()],
                        "report_date date, percentile double, history_count int, region string")
    consensus = frame([(w, (dec(v[1]),)) for w, v in weeks.items() if v[1]], WEEK)
    weekly = frame([(w, (dec(v[2]),)) for w, v in weeks.items() if v[2]], "report_date date, model_estimate_bcf decimal(10,3)")
    return signals.release_signal(snapshots, history, percentiles, consensus, weekly).cache()


def test_release_signal(release):
    found = {str(r.report_date): (r.directional_signal, r.confidence_score, r.actual_signal, r.signal_correct,
                                  r.model_estimate_bcf, r.model_vs_consensus_bcf) for r in release.collect()}
    assert found == {
        # (10 - 1.5) * 1.3 = 11.05: a sure call; a cent up is enough to be right
        "2026-01-02": (1, D("1.000"), 1, True, D("-120.000"), D("-10.000")),
        # summer turns the sign: -5; no drift, no history; the estimate falls back to the consensus
        "2025-07-04": (-1, D("0.722"), 1, False, D("55.000"), D("0.000")),
        # no consensus: (0 + 1.5) * 0.7 = 1.05 is neutral; no move
        "2026-01-09": (0, D("0.325"), 0, None, D("-95.000"), None),
        # no actual: 0
        "2025-12-05": (0, D("0.500"), -1, None, D("-50.000"), D("0.000")),
        # (-10 + 1.5) * 0.7 = -5.95
        "2025-08-01": (-1, D("0.828"), -1, True, D("24.000"), D("4.000"))}


def test_win_rate_counts_unscored_calls(spark, release):
    assert tuple(signals.win_rate(release).first()) == (2, 1, 3, 2 / 3)
    unscored = release.withColumn("signal_correct", F.when(F.col("report_date") != F.lit("2025-08-01"), F.col("signal_correct")))
    assert tuple(signals.win_rate(unscored).first()) == (1, 1, 3, 1 / 3)
    assert tuple(signals.win_rate(release.limit(0)).first()) == (0, 0, 0, 0.0)


def test_price_history_and_what_follows(spark, release):
    history = signals.signal_price_history(release, day("2026-01-05"))
    assert {str(r.report_date): (r.surprise, r.is_winter, r.percentile) for r in history.collect()} == {
        "2026-01-02": (D("-10.000"), True, 20.0), "2025-07-04": (D("0.000"), False, None),
        "2025-08-01": (D("4.000"), False, 90.0)}         # not yet released, or without an actual
    r = signals.signal_performance(history).first()
    assert (r.calls, r.wins) == (3, 2)
    assert (r.win_rate, r.mean_confidence, r.mean_abs_gap) == pytest.approx((2 / 3, (1 + .722 + .828) / 3, 14 / 3))
    # Only the newest two: both are right.
    r = signals.signal_performance(history, n=2).first()
    assert (r.calls, r.wins, r.mean_abs_gap) == (2, 2, 7.0)
    assert tuple(signals.signal_performance(history.limit(0)).first()) == (0, 0, 0.0, 0.0, 0.0)
    # Through (-10, 0.01), (0, 0.02) and (4, -0.05).
    line = signals.surprise_price_trend(history).first()
    assert (line.slope, line.intercept, line.r_squared, line.n) == pytest.approx((-0.34 / 104, -0.0132051, 0.3877460, 3), abs=1e-6)
    assert signals.surprise_price_trend(history.limit(1)).first().slope is None
    features = {str(r.report_date): tuple(r)[1:10] for r in prices.price_features(history).collect()}
    assert features["2026-01-02"] == pytest.approx((-10, -0.6, 1, 0.06, 6, -10, -0.6, 6, 0.01))
    assert features["2025-07-04"] == pytest.approx((0, 0, 0, 0, 0, 0, 0, 0, 0.02))


def test_latest_signal(release):
    assert tuple(signals.latest_signal(release).first())[1:] == (0, "Neutral", 0.325)
    old = release.filter(F.col("report_date") < F.lit("2025-08-02"))
    assert tuple(signals.latest_signal(old).first())[1:] == (-1, "Bearish", 0.828)
    assert signals.latest_signal(release.limit(0)).count() == 0


def test_weekly_calls_against_a_band(spark):
    weeks = [day(f"2026-01-{d:02}") for d in (2, 9, 16, 23, 30)]
    calls = spark.createDataFrame(list(zip(weeks, (1, 0, -1, 1, None))), "report_date date, directional_signal int")
    moves = spark.createDataFrame(
        [(w, dec(m), None) for w, m in zip([*weeks, day("2026-02-06")], ("0.01", "0.02", "-0.0201", None, "1", "1"))], SNAPSHOTS)
    found = [tuple(r)[3:] for r in signals.signal_outcomes(calls, moves).orderBy("report_date").collect()]
    # A call that moved a cent the right way is wrong; a neutral one is right; moves without a call don't count.
    assert found == [(0, False), (0, True), (-1, True), (None, None), (1, None)]


def test_weekly_signal_takes_the_consensus_in_force(spark):
    t = dt.datetime.fromisoformat
    members = "euro_estimate_bcf int, gefs_estimate_bcf int, aifs_estimate_bcf int, forecast_uncertainty_score int"
    estimates = spark.createDataFrame(
        [(day(w), t(at), dec(e), None, None, None, None) for w, at, e in (
            ("2026-01-02", "2026-01-07T12:00", "-96.9"), ("2026-01-02", "2026-01-06T12:00", "5"),
            ("2025-07-04", "2025-07-09T12:00", "60"), ("2025-07-11", "2025-07-16T12:00", None),
            ("2025-07-18", "2025-07-23T12:00", "1"))],
        f"report_date date, generated_at timestamp, model_estimate_bcf decimal(10,3), {members}")
    consensus = spark.createDataFrame(
        [(day(w), t(at), dec(m), s) for w, at, m, s in (
            ("2026-01-02", "2026-01-07T12:00", "-100", "B"), ("2026-01-02", "2026-01-07T12:00", "7", "C"),
            ("2026-01-02", "2026-01-07T12:01", "50", "A"), ("2025-07-04", "2025-07-01T00:00", "55", None),
            ("2025-07-11", "2025-07-01T00:00", "55", "A"), ("2025-07-18", "2025-07-24T00:00", "55", "A"))],
        "report_date date, published_at timestamp, mean_estimate_bcf decimal(10,3), source_name string")
    found = {str(r.report_date): (r.analyst_consensus_bcf, r.model_vs_consensus_bcf, r.directional_signal, r.confidence_score)
             for r in signals.weekly_signal(estimates, consensus).collect()}
    assert found == {"2026-01-02": (D("-100.000"), D("3.100"), 1, D("0.511")),
                     "2025-07-04": (D("55.000"), D("5.000"), -1, D("0.722")),
                     "2025-07-11": (D("55.000"), None, None, None), "2025-07-18": (None, None, None, None)}

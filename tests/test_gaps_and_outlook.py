"""Missing stretches and changes between model runs: worked cases, and the stored tables against SQL."""

import datetime as dt
from decimal import Decimal as D

from gasgrid.operators.gaps import data_gaps
from gasgrid.operators.outlook import forecast_run_change
from gasgrid.plans import storage as storage_plans
from gasgrid.plans import weather as weather_plans
from tests.oracle import assert_same


def day(text):
    return dt.date.fromisoformat(text)


def test_stretches(spark):
    weeks = [("storage", "east", d) for d in ("2026-01-02", "2026-01-16", "2026-02-06")]
    weeks += [("storage", "total", d) for d in ("2026-01-02", "2026-01-09")]         # stopped early
    # Thursday, then the Wednesday after: Friday is missing, the weekend and the holiday on Monday are not.
    trades = [("settlement", "all", d) for d in ("2026-01-15", "2026-01-21", "2026-01-22")]
    runs = [("model_run", "GFS|0", d) for d in ("2026-03-01", "2026-03-02")] + [("model_run", "GFS|12", "2026-03-01")]
    stored = spark.createDataFrame([(*r[:2], day(r[2])) for r in weeks + trades + runs],
                                   "source string, series string, day date")
    holidays = spark.createDataFrame([(day("2026-01-19"), "x"), (day("2026-01-09"), "y")],
                                     "holiday_date date, holiday_name string")
    found = sorted(tuple(map(str, r)) for r in data_gaps(stored, holidays).select(
        "source", "series", "gap_start", "gap_end", "missing").collect())
    assert found == [("model_run", "GFS|12", "2026-03-02", "2026-03-02", "1"),
                     ("settlement", "all", "2026-01-16", "2026-01-20", "2"),
                     ("storage", "east", "2026-01-09", "2026-01-09", "1"),
                     ("storage", "east", "2026-01-23", "2026-01-30", "2"),
                     ("storage", "total", "2026-01-16", "2026-02-06", "4")]


def test_run_against_the_one_before(spark):
    rows = [("GFS", "texas", "2026-01-01", 0, "2026-01-02", 1, "10", "1"),
            ("GFS", "texas", "2026-01-01", 0, "2026-01-03", 2, "20", None),
            # Two days without a run; the second date comes under two leads.
            ("GFS", "texas", "2026-01-03", 12, "2026-01-03", 0, "25.5", "4"),
            ("GFS", "texas", "2026-01-03", 12, "2026-01-03", 1, "99", "9"),
            ("GFS", "texas", "2026-01-03", 12, "2026-01-04", 1, "7", "7"),
            # Covers none of the dates before.
            ("GFS", "texas", "2026-01-04", 0, "2026-01-09", 5, "1", "1"),
            # Matches only the run before it, not the older one.
            ("GFS", "texas", "2026-01-04", 12, "2026-01-03", 0, "1", "1"),
            ("GFS", "texas", "2026-01-04", 12, "2026-01-09", 5, "3", None),
            ("AIFS", "texas", "2026-01-04", 0, "2026-01-04", 0, "1", "1")]
    frame = spark.createDataFrame(
        [(m, g, day(f), h, day(v), lead, *(None if x is None else D(x) for x in (hdd, cdd)))
         for m, g, f, h, v, lead, hdd, cdd in rows],
        "model_name string, region string, forecast_date date, init_hour int, valid_date date, lead_days int, "
        "pop_weighted_hdd decimal(8,3), pop_weighted_cdd decimal(8,3)")
    found = [tuple(r)[2:] for r in forecast_run_change(frame).orderBy("forecast_date", "init_hour").select(
        "model_name", "region", "forecast_date", "init_hour", "hours_between", "hdd_change", "hdd_days", "cdd_change",
        "cdd_days").collect()]
    assert found == [(day("2026-01-03"), 12, 60, D("5.500"), 1, None, 0), (day("2026-01-04"), 0, 12, None, 0, None, 0),
                     (day("2026-01-04"), 12, 12, D("2.000"), 1, None, 0)]


def test_stored_tables_match_sql(spark, sf01):
    assert assert_same(storage_plans.data_gaps(spark, sf01), storage_plans.DATA_GAPS_SQL, sf01) > 0
    assert assert_same(weather_plans.forecast_run_change(spark, sf01), weather_plans.FORECAST_RUN_CHANGE_SQL, sf01) > 0

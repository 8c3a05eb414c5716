"""Season scenarios, the weather outlook and the trading backtests on made-up rows, and later rows that change nothing."""

import datetime as dt
import random
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from gasgrid.operators import storage
from gasgrid.operators.outlook import weather_outlook
from gasgrid.plans import storage as storage_plans
from tests.oracle import assert_same

day = dt.date.fromisoformat


def test_season_end_scenarios(spark, sf01):
    report = day("2026-02-06")                           # seven whole weeks before 1 April
    back = lambda k, weeks=0: report - dt.timedelta(364 * k - 7 * weeks)
    rows = [(report, 3000), (back(1), 2900), (back(1, 7), 2000), (back(2), 2800), (back(2, 7), 1600), (back(3), 5), (back(4, 7), 5),
            (report + dt.timedelta(49), 1900)]
    latest = spark.createDataFrame([(d, "total", D(v)) for d, v in rows] + [(back(3, 7), "total", None), (report, "east", D(7))],
                                   "report_date date, region string, working_gas_bcf decimal(10,3)")
    found = {(r.region, r.report_date): tuple(r)[3:] for r in storage.season_end_scenarios(latest).collect()}
    assert len(found) == len(rows) + 1
    assert found["total", report] == (day("2026-04-01"), 2, D(1800), 1950.0, D(2100), D(1900))
    assert found["east", report] == (day("2026-04-01"), 0, None, None, None, None)
    assert assert_same(storage_plans.season_end_scenarios(spark, sf01), storage_plans.SEASON_END_SCENARIOS_SQL, sf01) > 0


def test_weather_outlook(spark):
    valid, issued = day("2024-02-29"), day("2024-02-28")
    forecasts = [("A", issued, 0, valid, 1, 30.0), ("A", issued, 12, valid, 1, 20.0), ("B", issued, 0, valid, 1, 10.0),
                 ("C", issued, 0, valid, 1, 15.0), ("D", issued, 0, valid, 1, None)]
    # A was off by 3 on 26 days, B by 1 on 25: fewer pairs than it takes to be trusted first. C never scored.
    forecasts += [(m, issued - dt.timedelta(i + 1), 0, issued - dt.timedelta(i), 1, 40.0 + e)
                  for m, n, e in (("A", 27, 3), ("B", 26, 1)) for i in range(1, n)]
    actuals = [(issued - dt.timedelta(i), 40.0) for i in range(40)]
    # A year before: within a week of 28 February, or not.
    actuals += [(day(d), v) for d, v in (("2023-02-21", 10.0), ("2023-03-07", 14.0), ("2023-02-20", 99.0), ("2023-03-08", 99.0))]
    corrected = spark.createDataFrame(
        [(m, f, h, "texas", v, lead, x, x, None, 0.0) for m, f, h, v, lead, x in forecasts],
        "model_name string, forecast_date date, init_hour int, region string, valid_date date, lead_days int, "
        "pop_weighted_hdd_raw double, pop_weighted_hdd_corrected double, pop_weighted_cdd_raw double, "
        "pop_weighted_cdd_corrected double")
    observed = spark.createDataFrame([(v, "texas", x, None) for v, x in actuals],
                                     "valid_date date, region string, actual_hdd double, actual_cdd double")
    asked = F.col("forecast_date") == F.lit(issued)
    (r,) = weather_outlook(corrected, observed).filter(asked).collect()
    assert tuple(r) == ("hdd", issued, "texas", valid, 1, 3, 15.0, 10.0, 20.0, "A", 20.0, 12.0, 3.0)
    # What is observed from the issue day on changes nothing.
    later = observed.filter(F.col("valid_date") < F.lit(issued)).unionByName(
        observed.limit(5).withColumns({"valid_date": F.lit(valid), "actual_hdd": F.lit(0.0)}))
    assert weather_outlook(corrected, later).filter(asked).collect() == [r]
    # Without the 26th pair of A the smaller error wins.
    fewer = corrected.filter(F.col("valid_date") != F.lit(issued - dt.timedelta(26)))
    assert weather_outlook(fewer, observed).filter(asked).first().best_model == "B"


def releases(n, seed=3):
    """Made up: weekly reports, analysts, estimates and prices around the release, all with a little noise."""
    dice = random.Random(seed)
    weeks = [day("2024-01-05") + dt.timedelta(7 * i) for i in range(n)]
    tables = {"snapshots": [], "storage": [], "consensus": [], "estimates": []}
    for w in weeks:
        thursday = w + dt.timedelta(6)
        at = dt.datetime.combine(thursday, dt.time(14 if "2024-03-10" <= str(thursday) < "2024-11-03" else 15, 30))
        x, y = dice.randrange(-90, 90), dice.randrange(-90, 90)
        prices = [D(dice.randrange(30000, 31000)) / 10000 for _ in range(3)]
        tables["snapshots"].append((thursday, w, *prices, prices[2] - prices[0], D(dice.randrange(-900, 900)) / 10000))
        tables["storage"].append((w, at, "total", D(2000 + dice.randrange(200)), 0))
        tables["consensus"].append((w, at - dt.timedelta(1), "A", D(x)))
        tables["estimates"].append((w, at - dt.timedelta(hours=3), D(y)))
    return weeks, tables


def frames(spark, tables):
    null = lambda *names: [F.lit(None).cast("decimal(10,3)").alias(c) for c in names]
    return (spark.createDataFrame(tables["snapshots"], "trade_date date, report_date date, " + ", ".join(
                f"{c} decimal(8,4)" for c in ("price_t_minus_5min", "price_t_plus_5min", "price_t_plus_15min", "move_15min",
                                              "pre_release_drift"))),
            spark.createDataFrame(tables["storage"], "report_date date, published_at timestamp, region string, "
                                  "working_gas_bcf decimal(10,3), revision_number int").select(
                "*", *null("net_change_bcf", "year_ago_bcf", "five_year_avg_bcf")),
            spark.createDataFrame(tables["consensus"], "report_date date, published_at timestamp, source_name string, "
                                  "mean_estimate_bcf decimal(10,3)"),
            spark.createDataFrame(tables["estimates"], "report_date date, generated_at timestamp, model_estimate_bcf decimal(10,3)")
            .select("*", *null("euro_estimate_bcf", "gefs_estimate_bcf", "aifs_estimate_bcf", "forecast_uncertainty_score")))


def with_later_rows(weeks, tables, known, minutes=5):
    """The same tables with other values that came too late for the first ``known`` releases."""
    at = tables["storage"][known - 1][1] + dt.timedelta(minutes=minutes)
    old = weeks[:known]
    return {"snapshots": tables["snapshots"], "storage": tables["storage"] + [(w, at, "total", D(9), 5) for w in old],
            "consensus": tables["consensus"] + [(w, at, "A", D(500)) for w in old],
            "estimates": tables["estimates"] + [(w, at, D(-500)) for w in old]}

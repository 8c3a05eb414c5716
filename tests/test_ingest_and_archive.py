"""Ingests, the revision log, the archive and the drift jobs on made-up rows, with values worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from gasgrid.operators import accuracy, archive, bias, storage
from gasgrid.sources import landed
from tests.test_landed import LANDED

day = dt.date.fromisoformat
instant = dt.datetime.fromisoformat


def dec(x):
    return None if x is None else D(x)


@pytest.fixture(scope="module")
def holidays(spark):
    return spark.createDataFrame([(day("2026-01-19"), "x")], "holiday_date date, holiday_name string")


def test_consensus_feeds(spark, holidays):
    t = instant("2026-01-13T12:00")
    primary = '{"results": [{"meanEstimate": " -50.5 ", "highEstimate": "-40", "lowEstimate": "n/a", "numEstimates": "12"}]}'
    rows = [("2026-01-14", "consensus_primary", t, primary), ("2026-01-14", "consensus_primary", t, primary),
            # The Friday after a holiday on Monday is still this week's release; the next day is not.
            ("2026-01-23", "consensus_secondary", t, '{"estimates": [{"mean": "-51"}]}'),
            ("2026-01-24", "consensus_secondary", t, '{"estimates": [{"mean": "-52", "count": "x", "high": "1"}]}'),
            ("2026-01-24", "consensus_secondary", t, '{"estimates": [{"high": "1"}]}'),
            ("2026-01-01", "consensus_manual", t, '{"report_date": "2026-02-06", "mean_estimate_bcf": "7", "source_name": " "}'),
            ("2026-01-01", "consensus_manual", t, '{"report_date": "2026-02-06", "mean_estimate_bcf": "8", "source_name": " Desk "}'),
            ("2026-01-01", "consensus_manual", t, '{"report_date": "2026-02-06", "mean_estimate_bcf": ""}'),
            ("2026-01-01", "consensus_manual", t, '{"report_date": "2026-02-13", "mean_estimate_bcf": "9"}')]
    frame = spark.createDataFrame([(day(r), f, "C", p, b) for r, f, p, b in rows], LANDED)
    stored = spark.createDataFrame([(day("2026-02-13"), t, "Manual"), (day("2026-01-09"), t, None)],
                                   "report_date date, published_at timestamp, source_name string")
    found = {(str(r.report_date), r.source_name): tuple(r)[2:6]
             for r in landed.consensus_ingest(frame, stored, holidays).collect()}
    assert found == {("2026-01-09", "Barchart"): (D("-50.500"), D(-40), None, 12),
                     ("2026-01-16", "Refinitiv"): (D(-51), None, None, None),
                     ("2026-01-23", "Refinitiv"): (D(-52), D(1), None, None),
                     ("2026-02-06", "Manual"): (D(7), None, None, None), ("2026-02-06", "Desk"): (D(8), None, None, None)}


def test_fundamentals_of_a_week(spark):
    body = lambda v: f'{{"response": {{"data": [{{"value": "{v}"}}, {{"value": "9"}}]}}}}'
    early, late, later = (instant(f"2026-01-0{d}T12:00") for d in (3, 4, 5))
    rows = [("2026-01-02", "SD-LNG-EXPORTS", late, body("11")), ("2026-01-02", "SD-LNG-EXPORTS", early, body(" 10.5 ")),
            ("2026-01-02", "SD-RESIDENTIAL", late, body("20")), ("2026-01-02", "SD-COMMERCIAL", early, body("5")),
            ("2026-01-02", "SD-INDUSTRIAL", early, "cut off {"), ("2026-01-02", "SD-OTHER", later, body("1")),
            ("2026-01-09", "SD-RESIDENTIAL", early, body("20")), ("2026-01-16", "SD-DRY-PRODUCTION", early, body("1"))]
    frame = spark.createDataFrame([(day(r), "supply_demand", s, p, b) for r, s, p, b in rows], LANDED)
    stored = spark.createDataFrame([(day("2026-01-16"), early)], "week_ending_date date, published_at timestamp")
    found = {str(r.week_ending_date): tuple(r)[1:] for r in landed.supply_demand_ingest(frame, stored).collect()}
    # The earliest delivery of a series counts, and with it its time; a lone half of a sum does not.
    assert found == {"2026-01-02": (late, D("10.500"), None, None, D(25), None, "EIA_API"),
                     "2026-01-09": (early, None, None, None, None, None, "EIA_API")}


def vintages(spark, rows):
    return spark.createDataFrame([(day(w), r, instant(p), n, *map(dec, v)) for w, r, p, n, *v in rows],
                                 "report_date date, region string, published_at timestamp, revision_number int, "
                                 + ", ".join(f"{c} decimal(10,3)" for c in storage.REVISED_FIELDS))


def test_revision_log(spark):
    stored = vintages(spark, [("2026-01-02", "total", "2026-01-08", 0, "1", "1", "1", "1"),
                              ("2026-01-02", "total", "2026-01-09", 3, "100", "-5", None, "7"),
                              ("2026-01-02", "east", "2026-01-08", 0, "50", None, None, None)])
    new = vintages(spark, [("2026-01-02", "total", "2026-01-15", 4, "100.001", "-5.002", "3", None),
                           ("2026-01-02", "east", "2026-01-15", 1, "49", None, None, None),
                           ("2026-01-09", "east", "2026-01-15", 0, "49", None, None, None)])
    found = {(r.region, r.field_name): (r.old_value, r.new_value, r.delta, r.revision_number)
             for r in landed.storage_revision_log(new, stored).collect()}
    assert found == {("total", "net_change_bcf"): (D(-5), D("-5.002"), D("-0.002"), 4),
                     ("east", "working_gas_bcf"): (D(50), D(49), D(-1), 1)}


def test_storage_as_known_at_a_cutoff(spark):
    rows = vintages(spark, [("2026-01-02", "total", "2026-01-08T15:30", 0, "1", None, None, None),
                            ("2026-01-02", "total", "2026-01-09T00:00", 1, "2", None, None, None),
                            ("2026-01-02", "total", "2026-01-09T00:00", 2, "3", None, None, None),
                            ("2026-01-02", "total", "2026-01-10T00:00", 3, "4", None, None, None)])
    level = lambda cutoff: [int(r.working_gas_bcf) for r in storage.storage_as_of(rows, cutoff).collect()]
    # A date means the midnight at its start.
    assert [level(c) for c in (day("2026-01-08"), day("2026-01-09"), instant("2026-01-08T15:30"), None)] == [[], [3], [1], [4]]


GRID = ("model_name string, time timestamp, forecast_init_date timestamp, valid_date date, lead_days int, "
        "latitude decimal(6,3), longitude decimal(6,3), hdd_raw decimal(6,2), cdd_raw decimal(6,2), ingest_seq long")
REGIONAL = ("model_name string, forecast_date date, init_hour int, valid_date date, lead_days int, region string, "
            "pop_weighted_hdd decimal(8,3), pop_weighted_cdd decimal(8,3)")


@pytest.fixture(scope="module")
def mask(spark):
    """Two cells of one region; the second weighs three times as much in winter."""
    return spark.createDataFrame([(D(30), D(-90), "texas", 0.25, 0.5), (D(31), D(-90), "texas", 0.75, 0.5)],
                                 "latitude decimal(6,3), longitude decimal(6,3), region string, winter_weight double, "
                                 "summer_weight double")


def cells(spark, *rows):
    """(model, run, valid date, lead, latitude, hdd, cdd, ingest_seq)"""
    return spark.createDataFrame([(m, instant(v), instant(run), day(v), lead, D(lat), D(-90), dec(h), dec(c), n)
                                  for m, run, v, lead, lat, h, c, n in rows], GRID)


def test_archived_forecasts(spark, mask):
    as_of = day("2026-03-27")
    grid = cells(spark, ("GFS", "2026-01-05T12:00", "2026-01-06", 1, 30, "10", None, 1),
                 ("GFS", "2026-01-05T12:00", "2026-01-06", 1, 31, "99", "9", 2),
                 ("GFS", "2026-01-05T12:00", "2026-01-06", 1, 31, "20.01", "4", 3),       # landed again
                 ("GFS", "2026-01-05T00:00", "2026-01-06", 1, 30, None, "4", 4),          # no value at all
                 ("GFS", "2026-01-12T00:00", "2026-01-13", 1, 30, "1", "1", 5),           # 74 days old
                 ("GFS", "2025-12-26T00:00", "2026-01-13", 1, 30, "1", "1", 6),           # 91 days old
                 ("AIFS", "2026-01-05T00:00", "2026-01-06", 1, 30, "1", "1", 7))          # archived before
    regional = spark.createDataFrame([("AIFS", day("2026-01-05"), 12, day("2026-01-09"), 4, "east", None, None)], REGIONAL)
    (r,) = archive.archive_forecasts(grid, regional, mask, as_of).collect()
    # 0.25 * 10 + 0.75 * 20.01 = 17.5075, half up
    assert (str(r.forecast_date), r.init_hour, r.model_name, r.region, r.seasonal_mask) == (
        "2026-01-05", 12, "GFS", "texas", "winter")
    assert (r.pop_weighted_hdd, r.pop_weighted_cdd) == (D("17.508"), D("3.000"))


def test_archived_observations(spark, mask):
    grid = cells(spark, ("ACTUAL", "2026-01-05", "2026-01-05", 0, 30, "10", "0", 1),
                 ("ACTUAL", "2026-01-05", "2026-01-05", 0, 31, "30", "0", 2),
                 ("ACTUAL", "2026-01-06", "2026-01-06", 0, 30, "10", "0", 3),             # stored before
                 ("ACTUAL", "2026-01-12", "2026-01-12", 0, 30, "10", "0", 4),
                 ("GFS", "2026-01-05", "2026-01-05", 0, 30, "1", "0", 5))
    regional = spark.createDataFrame([("ACTUAL", day("2026-01-06"), 0, day("2026-01-06"), 0, "texas", D(1), D(1))], REGIONAL)
    (r,) = archive.archive_actuals(grid, regional, mask, day("2026-03-27")).collect()
    assert (r.forecast_date, r.valid_date, r.lead_days, r.model_version, r.pop_weighted_hdd) == (
        day("2026-01-05"), day("2026-01-05"), 0, "GHCN", D("25.000"))


def test_scorecard_by_lead(spark):
    dates = [day("2026-03-20") + dt.timedelta(i) for i in range(4)]
    actuals = spark.createDataFrame([(d, "texas", D(10), D(0)) for d in dates],
                                    "valid_date date, region string, actual_hdd decimal(8,3), actual_cdd decimal(8,3)")
    rows = [("GFS", lead, d, 10.0 + e) for lead, errors in ((1, (3.0, -1.0, 1.0, 1.0)), (2, (1.0, 1.0)), (3, (2.0, 2.0, 2.0)))
            for d, e in zip(dates, errors)] + [("AIFS", 1, dates[0], 11.0), ("GFS", 1, day("2025-12-26"), 99.0)]
    corrected = spark.createDataFrame([(m, "texas", lead, d, d, h, 0.0) for m, lead, d, h in rows],
                                      "model_name string, region string, lead_days int, valid_date date, forecast_date date, "
                                      "pop_weighted_hdd_corrected double, pop_weighted_cdd_corrected double")
    (r,) = accuracy.scorecard_pivot(corrected, actuals, day("2026-03-27")).collect()      # AIFS has too few pairs
    assert (r.model_name, r.rmse_lead_1, r.bias_lead_1, r.rmse_lead_2, r.rmse_lead_3, r.bias_lead_3, r.rmse_lead_14) == (
        "GFS", 1.73, 1.0, None, 2.0, 2.0, None)


def test_short_window_after_a_drift_alert(spark):
    first = day("2026-01-01")
    at = lambda i: first + dt.timedelta(i)
    # Errors of 1, from day 20 on of 5.
    rows = [(at(i), 0, at(i), 1, "GFS", "v", "texas", "winter", D(15 if i >= 20 else 11), D(0)) for i in range(30)]
    rows += [(at(i), 0, at(i), 0, "ACTUAL", "v", "texas", "winter", D(10), D(0)) for i in range(30)]
    regional = spark.createDataFrame(rows, "forecast_date date, init_hour int, valid_date date, lead_days int, model_name string, "
                                           "model_version string, region string, seasonal_mask string, "
                                           "pop_weighted_hdd decimal(8,3), pop_weighted_cdd decimal(8,3)")
    checks = spark.createDataFrame([("GFS", "texas", 1, at(26), True), ("GFS", "texas", 1, at(28), False)],
                                   "model_name string, region string, lead_days int, check_date date, alert boolean")
    found = {(r.forecast_date - first).days: (r.window_used, round(r.bias_hdd, 6), round(r.pop_weighted_hdd_corrected, 6))
             for r in bias.adaptive_bias_correction(regional, checks).collect()}
    long = lambda i: round((20 + 5 * (i - 19)) / (i + 1), 6)
    assert found[26] == (30, long(26), round(15 - long(26), 6))          # the check of the day itself is too late
    assert found[27] == (7, 5.0, 10.0) and found[28] == (7, 5.0, 10.0)
    assert found[29] == (30, long(29), round(15 - long(29), 6))


def test_recent_drift_checks_in_order(spark):
    rows = [(day("2026-03-27") - dt.timedelta(i), m, "texas", lead, 0.0, 0, i == 1) for i in range(-1, 40) for m in ("B", "A")
            for lead in (3, 1)]
    checks = spark.createDataFrame(rows, "check_date date, model_name string, region string, lead_days int, z_score double, "
                                         "streak int, alert boolean")
    found = accuracy.recent_drift_log(checks, day("2026-03-27")).collect()
    assert len(found) == 50 and [tuple(r)[:4] for r in found[:5]] == [
        (day("2026-03-27"), m, "texas", lead) for m in "AB" for lead in (1, 3)] + [(day("2026-03-26"), "A", "texas", 1)]
    assert accuracy.recent_drift_log(checks.filter(F.col("check_date") < F.lit("2026-02-26")), day("2026-03-27")).count() == 4

"""Parsing of landed deliveries: good, padded, malformed, empty and replayed bodies.

All payloads below are made up for the tests; they only follow the vendors' shapes.
"""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from gasgrid.sources import landed

LANDED = "request_date date, feed string, series_id string, published_at timestamp, body string"
STORED_STORAGE = ("report_date date, published_at timestamp, region string, working_gas_bcf decimal(10,3), "
                  "revision_number int")
STORED_SETTLES = "trade_date date"


def _storage_body(period, value):
    items = f'{{"period": "2024-12-27", "value": "1"}}, {{"period": "{period}", "value": "{value}"}}'
    return '{"response": {"data": [' + items + ']}}'


def test_storage_deliveries(spark):
    req = dt.date(2025, 1, 9)            # a Thursday: the report week ends Friday 2025-01-03
    week = dt.date(2025, 1, 3)
    t1, t2 = dt.datetime(2025, 1, 9, 15, 30), dt.datetime(2025, 1, 16, 15, 30)
    rows = [
        (req, "storage", "STG-TOTAL-W", t1, _storage_body("2025-01-03", " 3123 ")),
        (req, "storage", "STG-TOTAL-W", t1, _storage_body("2025-01-03", " 3123 ")),   # identical replay
        (req, "storage", "STG-EAST-W", t1, _storage_body("2025-01-03", "n/a")),       # not numeric: NULL value
        (req, "storage", "STG-MIDWEST-W", t1, "<html>busy</html>"),                  # not JSON
        (req, "storage", "STG-PACIFIC-W", t1, '{"response": {"data": []}}'),         # no data
        (req, "storage", "STG-MOUNTAIN-W", t1, _storage_body("2024-12-20", "200")),   # no matching period
        (req, "storage", "STG-UNKNOWN-W", t1, _storage_body("2025-01-03", "5")),      # unknown series
        (req, "consensus", "STG-TOTAL-W", t1, _storage_body("2025-01-03", "5")),      # other feed
        (req, "storage", "STG-SOUTHCENTRAL-W", t2, _storage_body("2025-01-03", "1001")),
    ]
    stored = spark.createDataFrame(
        [(week, dt.datetime(2025, 1, 9, 15, 30), "south_central", decimal.Decimal("1000"), 0),
         (week, dt.datetime(2025, 1, 10, 15, 30), "south_central", decimal.Decimal("1000.5"), 1)],
        STORED_STORAGE)
    out = landed.storage_report_ingest(spark.createDataFrame(rows, LANDED), stored).collect()
    got = {(r.region, r.published_at): (r.report_date, r.working_gas_bcf, r.revision_number, r.data_source)
           for r in out}
    assert len(out) == 3
    assert got[("total", t1)] == (week, decimal.Decimal("3123.000"), 0, "EIA_API")
    assert got[("east", t1)] == (week, None, 0, "EIA_API")
    # a week and region already stored twice: the new vintage is revision 2
    assert got[("south_central", t2)][1:3] == (decimal.Decimal("1001.000"), 2)


def test_storage_vintage_already_stored_is_not_appended(spark):
    t1 = dt.datetime(2025, 1, 9, 15, 30)
    rows = [(dt.date(2025, 1, 9), "storage", "STG-TOTAL-W", t1, _storage_body("2025-01-03", "3123"))]
    stored = spark.createDataFrame([(dt.date(2025, 1, 3), t1, "total", decimal.Decimal("3123"), 0)], STORED_STORAGE)
    assert landed.storage_report_ingest(spark.createDataFrame(rows, LANDED), stored).count() == 0


def test_settlement_deliveries(spark):
    d1, d2, d3, d4 = (dt.date(2025, 2, n) for n in (3, 4, 5, 6))
    early, late = dt.datetime(2025, 2, 3, 20), dt.datetime(2025, 2, 3, 22)
    rows = [
        (d1, "settlement", "NG", late, '{"results": [{"lastPrice": "3.4000", "volume": "10", "openInterest": "7"}]}'),
        (d1, "settlement", "NG", early, '{"results": [{"lastPrice": " 3.2101 ", "openInterest": "x"}]}'),
        (d2, "settlement", "NG", early, '{"results": [{"lastPrice": "n/a", "volume": "10"}]}'),   # bad price
        (d3, "settlement", "NG", early, '{"results": []}'),                                        # empty
        (d3, "settlement", "NG", late, "not json"),
        (d4, "settlement", "NG", early, '{"results": [{"lastPrice": "2.5", "volume": "3", "openInterest": "4"}]}'),
    ]
    stored = spark.createDataFrame([(d4,)], STORED_SETTLES)
    out = landed.settlement_ingest(spark.createDataFrame(rows, LANDED), stored).collect()
    assert len(out) == 1
    r = out[0]
    # the earliest delivery of the day wins; missing or non-numeric counts are 0
    assert (r.trade_date, r.front_month_settle, r.open_interest, r.volume) == (d1, decimal.Decimal("3.2101"), 0, 0)
    assert r.twelve_month_strip is None and r.data_source == "Barchart"


def test_new_vintages_count_up_by_publication(spark):
    req, week = dt.date(2025, 1, 9), dt.date(2025, 1, 3)
    times = [dt.datetime(2025, 1, 9, 15, 30) + dt.timedelta(hours=h) for h in (5, 0, 2)]
    rows = [(req, "storage", s, t, _storage_body("2025-01-03", str(3000 + i)))
            for s in ("STG-TOTAL-W", "STG-EAST-W") for i, t in enumerate(times)]
    stored = spark.createDataFrame([(week, dt.datetime(2025, 1, 9), "east", decimal.Decimal("1"), 4)], STORED_STORAGE)
    found = {(r.region, r.published_at): r.revision_number
             for r in landed.storage_report_ingest(spark.createDataFrame(rows, LANDED), stored).collect()}
    assert [found["total", t] for t in sorted(times)] == [0, 1, 2]
    assert [found["east", t] for t in sorted(times)] == [5, 6, 7]


def test_only_whole_json_objects_count(spark):
    good = ['{"a": 1}', ' {"a": [1, {"b": "}"}]} \n', "{}"]
    bad = ['{"a": 1', '{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1}]', '[{"a": 1}]', "5", "null", "",
           " ", '"{}"', "<html>", '{"a": 1}, "b"', None]
    frame = spark.createDataFrame([(b,) for b in good + bad], "body string")
    found = [r[0] for r in frame.select(landed.is_json_object(F.col("body"))).collect()]
    assert [bool(f) for f in found] == [True] * len(good) + [False] * len(bad)


def test_text_after_the_object_gives_no_row(spark):
    t = dt.datetime(2025, 1, 9, 20)
    body = '{"results": [{"lastPrice": "3.1"}]}'
    rows = [(dt.date(2025, 1, 8), "settlement", "NG", t, body), (dt.date(2025, 1, 9), "settlement", "NG", t, body + " ok")]
    found = landed.parse_settlements(spark.createDataFrame(rows, LANDED)).collect()
    assert [r.trade_date for r in found] == [dt.date(2025, 1, 8)]


def test_quarantine_names_the_first_reason(spark):
    req, t = dt.date(2025, 1, 9), dt.datetime(2025, 1, 9, 15, 30)
    cases = [
        ("Storage", "STG-TOTAL-W", "x", "unknown_feed"), ("storage", "STG-X", "x", "unknown_series"),
        ("supply_demand", None, "x", "unknown_series"), ("storage", "STG-TOTAL-W", "x", "not_json"),
        ("settlement", "NG", '{"results": [{"lastPrice": "3"}]} trailing', "not_json"),
        ("storage", "STG-TOTAL-W", '{"error": {"code": 500}}', "empty"), ("minute_bar", "NG", '{"results": []}', "empty"),
        ("consensus_secondary", "C", '{"results": [{"mean": "3"}]}', "empty"),
        ("storage", "STG-EAST-W", _storage_body("2024-12-20", "5"), "unmatched"),
        ("consensus_manual", "C", '{"report_date": "soon", "mean_estimate_bcf": "x"}', "unmatched"),
        ("storage", "STG-EAST-W", _storage_body("2025-01-03", "n/a"), "not_numeric"),
        ("consensus_manual", "C", '{"report_date": "2025-01-03", "mean_estimate_bcf": " "}', "not_numeric"),
        ("consensus_primary", "C", '{"results": [{"highEstimate": "3"}]}', "not_numeric"),
        ("settlement", "NG", '{"results": [{"lastPrice": "NaN"}]}', "not_numeric"),
        ("minute_bar", "NG", '{"results": [{"close": null}, {"close": "3"}]}', "not_numeric"),
        ("supply_demand", "SD-INDUSTRIAL", '{"response": {"data": [{"value": "1,5"}]}}', "not_numeric"),
        # Usable: not listed.
        ("storage", "STG-EAST-W", _storage_body("2025-01-03", " 5 "), None),
        ("consensus_secondary", "C", '{"estimates": [{"mean": "-3.5"}]}', None),
        ("consensus_manual", "C", '{"report_date": "2025-01-03", "mean_estimate_bcf": "4"}', None),
        ("minute_bar", "NG", '{"results": [{"close": 3.25}]}', None),
        ("supply_demand", "SD-INDUSTRIAL", '{"response": {"data": [{"value": "15"}]}}', None)]
    rows = [(req, feed, series, t, body) for feed, series, body, _ in cases]
    found = landed.quarantine(spark.createDataFrame(rows + rows[:9], LANDED)).collect()
    assert sorted((r.feed, r.series_id or "", r.body, r.reason) for r in found) == sorted(
        (feed, series or "", body, reason) for feed, series, body, reason in cases if reason)

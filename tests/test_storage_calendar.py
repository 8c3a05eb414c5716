import datetime as dt

import pytest
from pyspark.sql import functions as F

from gasgrid.operators import storage
from gasgrid.plans import storage as plans
from tests.oracle import assert_same


@pytest.mark.parametrize("name", [
    "storage_as_of", "storage_history_columns", "storage_percentile", "regime_vs_average",
    "storage_overview", "storage_detail", "recent_changes", "table_scan_lookback",
    "latest_consensus", "release_calendar", "consensus_coverage", "next_release", "season_labels",
    "storage_revision_history",
])
def test_storage_matches_sql(spark, sf01, name):
    df = getattr(plans, name)(spark, sf01)
    assert_same(df, getattr(plans, name.upper() + "_SQL"), sf01, tol=1e-9)


def _holidays(spark, days):
    return spark.createDataFrame([(d, "closed") for d in days], "holiday_date date, holiday_name string")


def _levels(spark, region, start, values):
    rows = [(start + dt.timedelta(weeks=i), region, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "report_date date, region string, working_gas_bcf double")


def test_percentile_cases(spark):
    # the same ISO week in five earlier years, then the current level
    base = [dt.date(2019 + k, 1, 11) for k in range(5)]
    rows = [(d, "total", float(v)) for d, v in zip(base, [1000, 2000, 3000, 4000, 5000])]
    rows.append((dt.date(2024, 1, 12), "total", 3000.0))
    df = spark.createDataFrame(rows, "report_date date, region string, working_gas_bcf double")
    out = {r.report_date: r for r in storage.storage_percentile(df).collect()}
    last = out[dt.date(2024, 1, 12)]
    assert (last.history_count, last.percentile, last.regime) == (5, 60.0, "Balanced")
    first = out[dt.date(2019, 1, 11)]
    assert (first.history_count, first.percentile) == (0, 50.0)


def test_percentile_one_third(spark):
    rows = [(dt.date(2019 + k, 1, 11), "total", float(v)) for k, v in enumerate([1000, 2000, 3000])]
    rows.append((dt.date(2022, 1, 14), "total", 1000.0))
    df = spark.createDataFrame(rows, "report_date date, region string, working_gas_bcf double")
    r = storage.storage_percentile(df).filter(F.year("report_date") == 2022).collect()[0]
    assert r.percentile == 33.3 and r.regime == "Deficit"


def test_season_projection_straight_line(spark):
    df = _levels(spark, "total", dt.date(2025, 11, 7), [3500 - 30 * i for i in range(8)])
    out = storage.seasonal_report(df).orderBy("report_date").collect()
    assert out[-1].projected_bcf == 2878.6 and out[-1].r_squared == 1.0
    assert out[-1].target_date == dt.date(2026, 4, 1) and out[-1].season == "winter"
    assert out[0].projected_bcf is None and out[1].projected_bcf is None


def test_season_projection_skips_null_levels(spark):
    vals = [3500.0 - 30 * i for i in range(8)]
    vals[2] = None
    df = _levels(spark, "total", dt.date(2025, 11, 7), vals)
    out = storage.seasonal_report(df).orderBy("report_date").collect()
    assert out[-1].projected_bcf == 2878.6


def test_history_columns_exact_offsets(spark):
    rows = [(dt.date(2024, 1, 5), "east", 100.0), (dt.date(2024, 1, 12), "east", 90.0),
            (dt.date(2024, 1, 26), "east", 70.0), (dt.date(2025, 1, 10), "east", 80.0)]
    df = spark.createDataFrame(rows, "report_date date, region string, working_gas_bcf double") \
        .withColumn("working_gas_bcf", F.col("working_gas_bcf").cast("decimal(10,3)"))
    for c in ["net_change_bcf", "year_ago_bcf", "five_year_avg_bcf"]:
        df = df.withColumn(c, F.lit(None).cast("decimal(10,3)"))
    df = df.withColumn("published_at", F.col("report_date").cast("timestamp")).withColumn("revision_number", F.lit(0))
    out = {r.report_date: r for r in storage.storage_history_columns(df).collect()}
    assert float(out[dt.date(2024, 1, 12)].net_change_bcf) == -10
    assert out[dt.date(2024, 1, 26)].net_change_bcf is None
    assert float(out[dt.date(2025, 1, 10)].year_ago_bcf) == 90

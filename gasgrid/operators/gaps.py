"""Missing dates in the stored series, as unbroken stretches for backfills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasgrid.operators.bias import ACTUAL_MODEL

SERIES = ["source", "series"]
#: Days between the expected dates of sources that aren't daily.
STEP_DAYS = {"storage": 7, "fundamentals": 7}


def stored_dates(storage: DataFrame, supply_demand: DataFrame, settles: DataFrame, regional: DataFrame) -> DataFrame:
    """``source``, ``series`` and ``day`` of every date that has a row."""
    actual = F.col("model_name") == ACTUAL_MODEL

    def dates(rows: DataFrame, source: str, series: Column | str, day: str) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), (F.lit(series) if isinstance(series, str) else series)
                           .alias("series"), F.col(day).alias("day")).distinct()

    run = F.concat_ws("|", "model_name", F.col("init_hour").cast("string"))
    return (dates(storage, "storage", F.col("region"), "report_date")
            .unionByName(dates(supply_demand, "fundamentals", "all", "week_ending_date"))
            .unionByName(dates(settles, "settlement", "all", "trade_date"))
            .unionByName(dates(regional.filter(~actual), "model_run", run, "forecast_date"))
            .unionByName(dates(regional.filter(actual & (F.col("lead_days") == 0)), "observation", F.col("region"),
                               "valid_date")))


def expected_dates(stored: DataFrame, holidays: DataFrame) -> DataFrame:
    """The dates that each series should have, from its first one to the newest of its source.

    Settlements are due on weekdays that are no exchange holiday.
    """
    newest = F.max(F.max("day")).over(Window.partitionBy("source"))
    spans = stored.groupBy(*SERIES).agg(F.min("day").alias("first"), newest.alias("last"))
    step = F.lit(1)
    for source, days in STEP_DAYS.items():
        step = F.when(F.col("source") == source, F.lit(days)).otherwise(step)
    due = spans.select(*SERIES, F.explode(F.sequence("first", "last", F.make_dt_interval(step))).alias("day"))
    closed = holidays.select(F.lit("settlement").alias("source"), F.col("holiday_date").alias("day"))
    return due.filter((F.col("source") != "settlement") | (F.weekday("day") < 5)).join(
        closed, ["source", "day"], "left_anti")


def data_gaps(stored: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per longest stretch of missing expected dates.

    Expected dates are numbered per series. Along a stretch the number and the count of missing dates grow
    together, so their difference names the stretch.
    """
    by_day = Window.partitionBy(*SERIES).orderBy("day")
    numbered = expected_dates(stored, holidays).withColumn("_number", F.row_number().over(by_day))
    missing = numbered.join(stored, [*SERIES, "day"], "left_anti").withColumn(
        "_stretch", F.col("_number") - F.row_number().over(by_day))
    return missing.groupBy(*SERIES, "_stretch").agg(
        F.min("day").alias("gap_start"), F.max("day").alias("gap_end"), F.count(F.lit(1)).alias("missing")).drop("_stretch")

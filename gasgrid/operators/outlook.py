"""The forecast outlook: what to expect, which model to trust, and how runs change it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forecast_run_change(forecasts: DataFrame) -> DataFrame:
    """Degree days of each run and region against the run before it, over the valid dates both cover.

    The run before is the newest earlier one of the model with rows for the region, however old. Rows of
    one valid date meet in a window ordered by run; the row before counts if it belongs to that run.
    """
    run = ["model_name", "region", "forecast_date", "init_hour"]
    # Of a date under several leads the lowest counts.
    days = forecasts.groupBy(*run, "valid_date").agg(
        F.min_by("pop_weighted_hdd", "lead_days").alias("hdd"), F.min_by("pop_weighted_cdd", "lead_days").alias("cdd"))
    days = days.withColumn("_run", F.unix_date("forecast_date") * 24 + F.col("init_hour"))
    in_order = Window.partitionBy("model_name", "region").orderBy("_run")
    runs = days.select("model_name", "region", "_run").distinct().withColumn("_before", F.lag("_run").over(in_order))
    on_date = Window.partitionBy("model_name", "region", "valid_date").orderBy("_run")
    paired = days.withColumn("_last", F.lag(F.struct("_run", "hdd", "cdd")).over(on_date)).join(
        runs.filter(F.col("_before").isNotNull()), ["model_name", "region", "_run"])
    same = F.col("_last._run") == F.col("_before")
    found = paired.withColumns({f"_{c}": F.when(same, F.col(c) - F.col(f"_last.{c}")) for c in ("hdd", "cdd")})
    return found.groupBy(*run, (F.col("_run") - F.col("_before")).cast("int").alias("hours_between")).agg(
        *[a for c in ("hdd", "cdd") for a in (F.sum(f"_{c}").cast("decimal(18,3)").alias(f"{c}_change"),
                                              F.count(f"_{c}").alias(f"{c}_days"))])


def by_variable(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per variable (hdd, cdd); ``columns`` maps a new name to the column with {} for the variable."""
    return rows.select("*", F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), *[
        F.col(c.format(v)).cast("double").alias(name) for name, c in columns.items()]) for v in ("hdd", "cdd")])))


def recent_skill(members: DataFrame, observed: DataFrame, days: int = 90) -> DataFrame:
    """``pairs`` and ``error`` (mean absolute) of each series over the valid dates before each issue day.

    Errors are summed per valid day first. One window per series then adds up the days before each issue day.
    """
    series = ["variable", "model_name", "region", "lead_days"]
    daily = members.join(observed, ["variable", "region", "valid_date"]).groupBy(*series, F.col("valid_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.abs(F.col("value") - F.col("observed"))).alias("_sum"))
    issued = members.select(*series, F.col("forecast_date").alias("_day"), F.lit(True).alias("_issued")).distinct()
    before = Window.partitionBy(*series).orderBy(F.unix_date("_day")).rangeBetween(-days, -1)
    both = issued.unionByName(daily, allowMissingColumns=True).select(
        *series, F.col("_day").alias("forecast_date"), "_issued", F.sum("_n").over(before).alias("pairs"),
        F.sum("_sum").over(before).alias("_sum"))
    return both.filter("_issued").select(*series, "forecast_date", F.coalesce("pairs", F.lit(0)).alias("pairs"),
                                         (F.col("_sum") / F.col("pairs")).alias("error"))


def usual_values(asked: DataFrame, observed: DataFrame, around: int = 7) -> DataFrame:
    """Mean observation near the calendar day of each asked date in all earlier years (29 February as 28)."""
    first = observed.agg(F.min(F.year("valid_date")).alias("_first"))
    day = F.when((F.month("valid_date") == 2) & (F.dayofmonth("valid_date") == 29), F.lit(28)).otherwise(F.dayofmonth("valid_date"))
    dates = asked.select("variable", "region", "valid_date").distinct().join(F.broadcast(first)).filter(
        F.year("valid_date") > F.col("_first"))
    # One more year, as the days around New Year reach into it.
    centres = dates.select("variable", "region", "valid_date", day.alias("_day"), F.explode(F.sequence(
        F.col("_first"), F.year("valid_date") - 1)).alias("_year"))
    near = centres.select("variable", "region", F.col("valid_date").alias("_asked"), F.explode(F.sequence(
        F.lit(-around), F.lit(around))).alias("_by"), F.make_date("_year", F.month("valid_date"), "_day").alias("_centre"))
    near = near.withColumn("valid_date", F.date_add("_centre", F.col("_by")))
    return near.join(observed, ["variable", "region", "valid_date"]).groupBy(
        "variable", "region", F.col("_asked").alias("valid_date")).agg(F.avg("observed").alias("normal_value"))


def weather_outlook(corrected: DataFrame, actuals: DataFrame, enough: int = 26) -> DataFrame:
    """One row per variable, issue day, region, valid date and lead: all models' values, the one to trust, and the
    deviation from earlier years."""
    members = by_variable(corrected.select(
        "model_name", "forecast_date", "init_hour", "region", "valid_date", "lead_days", "pop_weighted_hdd_raw",
        "pop_weighted_cdd_raw", "pop_weighted_hdd_corrected", "pop_weighted_cdd_corrected"),
        {"raw": "pop_weighted_{}_raw", "value": "pop_weighted_{}_corrected"}).filter(F.col("raw").isNotNull())
    observed = by_variable(actuals, {"observed": "actual_{}"}).filter(F.col("observed").isNotNull()).select(
        "variable", "region", "valid_date", "observed")
    key = ["variable", "forecast_date", "region", "valid_date", "lead_days"]
    latest = members.groupBy(*key, "model_name").agg(F.max_by("value", "init_hour").alias("value"))
    judged = latest.join(recent_skill(members, observed),
                         ["variable", "model_name", "region", "lead_days", "forecast_date"])
    rank = F.struct(F.when(F.col("pairs") >= enough, 0).when(F.col("pairs") > 0, 1).otherwise(2), "error", "model_name")
    found = judged.groupBy(*key).agg(
        F.count(F.lit(1)).cast("int").alias("models"), F.avg("value").alias("mean_value"), F.min("value").alias("low_value"),
        F.max("value").alias("high_value"), F.min_by(F.struct("model_name", "value"), rank).alias("_best"))
    return found.join(usual_values(found, observed), ["variable", "region", "valid_date"], "left").select(
        *key, "models", "mean_value", "low_value", "high_value", F.col("_best.model_name").alias("best_model"),
        F.col("_best.value").alias("best_value"), "normal_value",
        (F.col("mean_value") - F.col("normal_value")).alias("deviation"))

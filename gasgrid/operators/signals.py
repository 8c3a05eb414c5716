"""Directional trading signals: the weekly pre-release call and the release-day call.

Weekly: the newest model estimate per report week against the consensus in
force when the estimate was generated (an as-of lookup per week). Release day:
the actual storage change against consensus, adjusted by the pre-release price
drift, the same-week storage percentile and the season, scored against the
15-minute price move.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasgrid.functions.calendar import TRADING_WINTER_MONTHS, in_months
from gasgrid.functions.signal import (band_signal, directional_signal, sign_signal, signal_confidence,
                                      signal_label, signal_z)
from gasgrid.operators.storage import latest_estimates
from gasgrid.sources.tables import as_date_col


def consensus_in_force(rows: DataFrame, consensus: DataFrame, at_col: str) -> DataFrame:
    """Add ``analyst_consensus_bcf``: the newest consensus of the row's report week published by ``at_col``.

    Backward as-of join per report week, written as a union and a running
    ``last``. Consensus rows sort before rows asking at the same instant; among
    equal publication instants the source first in code-point order wins.
    """
    c = consensus.select("report_date", F.col("published_at").alias("_at"), F.lit(0).alias("_ord"),
                         F.col("source_name").alias("_src"),
                         F.struct(F.col("mean_estimate_bcf").alias("m")).alias("_cons"))
    r = rows.withColumn("_at", F.col(at_col)).withColumn("_ord", F.lit(1))
    w = (Window.partitionBy("report_date")
         .orderBy(F.col("_at"), F.col("_ord"), F.col("_src").desc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = r.unionByName(c, allowMissingColumns=True)
    return (both.withColumn("_in_force", F.last("_cons", ignorenulls=True).over(w))
            .filter(F.col("_ord") == 1)
            .withColumn("analyst_consensus_bcf", F.col("_in_force")["m"].cast("decimal(10,3)"))
            .drop("_at", "_ord", "_src", "_cons", "_in_force"))


def weekly_signal(estimates: DataFrame, consensus: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Pre-release call per report week from the newest model estimate.

    Drift and percentile are not known before the release, so they are NULL.
    """
    est = consensus_in_force(latest_estimates(estimates), consensus, "generated_at")
    surprise = F.bround(F.col("model_estimate_bcf") - F.col("analyst_consensus_bcf"), 3).cast("decimal(10,3)")
    z = signal_z(F.col("model_vs_consensus_bcf"), F.lit(None), F.lit(None),
                 in_months(F.col("report_date"), TRADING_WINTER_MONTHS), threshold)
    return (est.withColumn("model_vs_consensus_bcf", surprise)
            .withColumn("_z", z)
            .select("report_date", "generated_at", "model_estimate_bcf", "analyst_consensus_bcf",
                    "model_vs_consensus_bcf",
                    directional_signal(F.col("_z"), threshold).alias("directional_signal"),
                    signal_confidence(F.col("_z"), threshold).alias("confidence_score"),
                    "euro_estimate_bcf", "gefs_estimate_bcf", "aifs_estimate_bcf",
                    "forecast_uncertainty_score"))


def actual_changes(history: DataFrame) -> DataFrame:
    """The released net change of total storage per report week."""
    return history.filter(F.col("region") == "total").select(
        "report_date", F.col("net_change_bcf").cast("decimal(18,3)").alias("actual_bcf"))


def release_signal(snapshots: DataFrame, history: DataFrame, percentiles: DataFrame,
                   consensus_latest: DataFrame, weekly: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Release-day call per snapshot week, scored against the 15-minute move.

    ``history`` holds latest storage vintages with derived net change;
    ``percentiles`` the same-week percentile of each latest level.
    """
    total = actual_changes(history)
    pct = (percentiles.filter(F.col("region") == "total")
           .select("report_date", F.when(F.col("history_count") > 0, F.col("percentile")).alias("_pct")))
    cons = consensus_latest.select("report_date", F.col("mean_estimate_bcf").alias("analyst_consensus_bcf"))
    wk = weekly.select("report_date", F.col("model_estimate_bcf").alias("_est"))
    j = (snapshots.select("report_date", "move_15min", "pre_release_drift")
         .join(total, "report_date", "left").join(pct, "report_date", "left")
         .join(cons, "report_date", "left").join(wk, "report_date", "left"))
    surprise = F.coalesce(F.col("actual_bcf") - F.col("analyst_consensus_bcf"), F.lit(0))
    z = signal_z(surprise, F.col("pre_release_drift"), F.col("_pct"),
                 in_months(F.col("report_date"), TRADING_WINTER_MONTHS), threshold)
    sig = directional_signal(F.col("_z"), threshold)
    move = F.col("move_15min").cast("double")
    estimate = F.coalesce(F.col("_est"), F.col("analyst_consensus_bcf")).cast("decimal(10,3)")
    correct = F.when((F.col("directional_signal") == 0) | move.isNull(), F.lit(None)).otherwise(
        F.col("directional_signal") * move > 0)
    return (j.withColumn("_z", z)
            .withColumn("directional_signal", sig)
            .withColumn("model_estimate_bcf", estimate)
            .select("report_date", "actual_bcf", "analyst_consensus_bcf", "model_estimate_bcf",
                    (F.col("model_estimate_bcf") - F.col("analyst_consensus_bcf")).cast("decimal(10,3)")
                    .alias("model_vs_consensus_bcf"),
                    F.col("pre_release_drift").alias("pre_release_price_drift"),
                    "directional_signal",
                    signal_confidence(F.col("_z"), threshold).alias("confidence_score"),
                    sign_signal(F.col("move_15min")).alias("actual_signal"),
                    correct.alias("signal_correct"),
                    F.col("_pct").alias("percentile"), "move_15min"))


def signal_outcomes(weekly: DataFrame, snapshots: DataFrame, band: float = 0.02) -> DataFrame:
    """Weekly calls scored against the move with a neutral band; neutral calls are scored too."""
    j = weekly.select("report_date", "directional_signal").join(
        snapshots.select("report_date", "move_15min"), "report_date", "left")
    actual = band_signal(F.col("move_15min"), band)
    return j.select("report_date", "directional_signal", "move_15min", actual.alias("actual_signal"),
                    (F.col("directional_signal") == actual).alias("signal_correct"))


def win_rate(release: DataFrame) -> DataFrame:
    """Hit rate of non-neutral calls; unscored calls with an actual count in the total."""
    calls = release.filter(F.col("directional_signal") != 0)
    agg = calls.agg(F.count_if(F.col("signal_correct")).alias("correct"),
                    F.count_if(~F.col("signal_correct")).alias("incorrect"),
                    F.count("actual_bcf").alias("total"))
    rate = F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("total")), F.lit(0.0))
    return agg.select("correct", "incorrect", "total", F.when(F.col("total") > 0, rate)
                      .otherwise(F.lit(0.0)).alias("win_rate"))


def signal_price_history(release: DataFrame, as_of: dt.date | str, years: int = 3) -> DataFrame:
    """Release signals of the last three years with an actual, for price-sensitivity work."""
    end = as_date_col(as_of)
    return (release.filter(F.col("report_date").between(F.add_months(end, -12 * years), end)
                           & F.col("actual_bcf").isNotNull())
            .select("report_date", F.col("model_vs_consensus_bcf").alias("surprise"), "percentile",
                    in_months(F.col("report_date"), TRADING_WINTER_MONTHS).alias("is_winter"),
                    "pre_release_price_drift", "move_15min", "directional_signal", "signal_correct",
                    "confidence_score"))


def scored_recent(history: DataFrame, n: int = 104) -> DataFrame:
    """The newest ``n`` rows (a top-n report), then those with a known move."""
    return (history.orderBy(F.col("report_date").desc()).limit(n)
            .filter(F.col("move_15min").isNotNull()))


def signal_performance(history: DataFrame, n: int = 104) -> DataFrame:
    scored = scored_recent(history, n)
    call = F.col("directional_signal") != 0
    agg = scored.agg(
        F.count_if(call).alias("calls"),
        F.count_if(call & F.col("signal_correct")).alias("wins"),
        F.avg(F.when(call, F.col("confidence_score").cast("double"))).alias("_conf"),
        F.avg(F.abs(F.col("surprise").cast("double"))).alias("_gap"))
    return agg.select(
        "calls", "wins",
        F.when(F.col("calls") > 0, F.col("wins") / F.col("calls")).otherwise(F.lit(0.0)).alias("win_rate"),
        F.coalesce(F.col("_conf"), F.lit(0.0)).alias("mean_confidence"),
        F.coalesce(F.col("_gap"), F.lit(0.0)).alias("mean_abs_gap"))


def surprise_price_trend(history: DataFrame, n: int = 104) -> DataFrame:
    """Least-squares line of the move on the surprise over recent scored rows."""
    rows = scored_recent(history, n).filter(F.col("surprise").isNotNull())
    x, y = F.col("surprise").cast("double"), F.col("move_15min").cast("double")
    agg = rows.agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
                   F.regr_r2(y, x).alias("r2"), F.count(F.lit(1)).alias("n"),
                   F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    return agg.select(F.when(ok, F.col("slope")).alias("slope"), F.when(ok, F.col("intercept")).alias("intercept"),
                      F.when(ok, F.when(F.col("vy") == 0, F.lit(0.0)).otherwise(F.col("r2"))).alias("r_squared"),
                      F.col("n").cast("bigint").alias("n"))


def latest_signal(release: DataFrame) -> DataFrame:
    """The newest release signal with its label (a top-1 report)."""
    return (release.orderBy(F.col("report_date").desc()).limit(1)
            .select("report_date", "directional_signal", signal_label(F.col("directional_signal")).alias("label"),
                    F.coalesce(F.col("confidence_score").cast("double"), F.lit(0.0)).alias("confidence")))

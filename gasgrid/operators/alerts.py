"""One table of operational data alerts, built from the results of other jobs.

Each alert is ``(kind, key, as_of, message)``: the date the alert concerns and
a sentence naming its key. Delivery (chat, mail) is left to whoever reads the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasgrid.functions.signal import signal_label
from gasgrid.sources.tables import as_date_col

ALERT_SCHEMA = "kind string, key string, as_of date, message string"


def release_alerts(release: DataFrame) -> DataFrame:
    key = F.col("report_date").cast("string")
    msg = F.format_string(
        "Storage report for week ending %s: actual %s Bcf vs consensus %s Bcf; call %s (confidence %s); "
        "15-minute outcome %s",
        key, F.coalesce(F.col("actual_bcf").cast("string"), F.lit("n/a")),
        F.coalesce(F.col("analyst_consensus_bcf").cast("string"), F.lit("n/a")),
        F.coalesce(signal_label(F.col("directional_signal")), F.lit("n/a")),
        F.coalesce(F.col("confidence_score").cast("string"), F.lit("n/a")),
        F.when(F.col("signal_correct"), F.lit("correct")).when(~F.col("signal_correct"), F.lit("wrong"))
        .otherwise(F.lit("unscored")))
    return release.select(F.lit("release_result").alias("kind"), key.alias("key"),
                          F.col("report_date").alias("as_of"), msg.alias("message"))


def drift_alerts(checks: DataFrame) -> DataFrame:
    key = F.concat_ws("|", F.col("model_name"), F.col("region"), F.col("lead_days").cast("string"))
    msg = F.format_string("Model drift %s on %s: z %s, %s consecutive violations; use a %s-day bias window",
                          key, F.col("check_date").cast("string"), F.col("z_score").cast("string"),
                          F.col("streak").cast("string"), F.col("recommended_window").cast("string"))
    return (checks.filter(F.col("alert"))
            .select(F.lit("model_drift").alias("kind"), key.alias("key"), F.col("check_date").alias("as_of"),
                    msg.alias("message")))


def missing_consensus_alerts(coverage: DataFrame) -> DataFrame:
    key = F.col("week_ending").cast("string")
    msg = F.format_string("No analyst consensus for the week ending %s (release %s)", key,
                          F.col("release_date").cast("string"))
    return (coverage.filter(~F.col("covered"))
            .select(F.lit("missing_consensus").alias("kind"), key.alias("key"), F.col("week_ending").alias("as_of"),
                    msg.alias("message")))


def archive_alert(forecast_rows: DataFrame, actual_rows: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per archive run with the number of archived forecast and observation rows."""
    d = as_date_col(as_of)
    counts = (forecast_rows.select(F.lit(1).alias("f"), F.lit(0).alias("a"))
              .unionByName(actual_rows.select(F.lit(0).alias("f"), F.lit(1).alias("a")))
              .agg(F.coalesce(F.sum("f"), F.lit(0)).alias("f"), F.coalesce(F.sum("a"), F.lit(0)).alias("a")))
    key = d.cast("string")
    msg = F.format_string("Weather archive run %s: %s regional forecast rows and %s observation rows archived",
                          key, F.col("f").cast("string"), F.col("a").cast("string"))
    return counts.select(F.lit("archive").alias("kind"), key.alias("key"), d.alias("as_of"), msg.alias("message"))


def weekly_summary(report: DataFrame, estimate: DataFrame, week: DataFrame, drifted: DataFrame) -> DataFrame:
    """One row: the season tracker's newest report, the coming report with its estimate, and model drift.

    ``week`` holds ``as_of`` and ``next_report_date``; the other frames have at most one row, except
    ``drifted`` with one per alert.
    """
    count = drifted.agg(F.count(F.lit(1)).alias("drift_alerts"))
    row = F.lit(True)
    joined = (week.join(report, row, "left").join(estimate.select(
        F.col("model_estimate_bcf").cast("double").alias("next_estimate_bcf")), row, "left").join(count, row, "left"))
    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("unknown"))
    message = F.format_string(
        "Storage regime %s: %s Bcf in the week ending %s, %s Bcf projected for the end of the season. Next report, for "
        "the week ending %s: estimate %s Bcf. Model drift alerts: %s.", *(known(c) for c in (
            "regime", "working_gas_bcf", "report_date", "projected_bcf", "next_report_date", "next_estimate_bcf",
            "drift_alerts")))
    return joined.select("as_of", "report_date", "working_gas_bcf", "percentile", "regime", "season", "projected_bcf",
                         "next_report_date", "next_estimate_bcf", "drift_alerts", message.alias("message"))


def rejected_field_alerts(fields: DataFrame) -> DataFrame:
    """One row per forecast field that doesn't fit the grid, with what is wrong."""
    key = F.concat_ws("|", F.col("model_name"), F.date_format("forecast_init_date", "yyyy-MM-dd HH"),
                      F.col("valid_date").cast("string"), F.col("lead_days").cast("string"))
    msg = F.format_string("Field %s rejected: %s cells missing, %s repeated, %s without a temperature; %s rows off the grid",
                          key, *(F.col(c).cast("string") for c in (
                              "missing_cells", "repeated_cells", "null_temperatures", "off_grid_rows")))
    return fields.select(F.lit("rejected_field").alias("kind"), key.alias("key"),
                         F.to_date("forecast_init_date").alias("as_of"), msg.alias("message"))


def schedule_alerts(calendar: DataFrame, as_of: dt.date | str, days: int = 7) -> DataFrame:
    d = as_date_col(as_of)
    key = F.col("release_date").cast("string")
    msg = F.format_string("Storage report for week ending %s is released %s at %s UTC",
                          F.col("week_ending").cast("string"), key,
                          F.date_format(F.col("release_instant"), "HH:mm"))
    return (calendar.filter((F.col("release_date") > d) & (F.col("release_date") <= F.date_add(d, days)))
            .select(F.lit("schedule").alias("kind"), key.alias("key"), F.col("release_date").alias("as_of"),
                    msg.alias("message")))


def alert_feed(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

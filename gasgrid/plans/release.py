"""Registered release-day, ingest, signal and price-sensitivity jobs.

The release-day inputs are the stored tables plus what the landing zone adds:
new storage vintages and new settlements are unioned with the stored rows
before anything downstream reads them, exactly as if they had been appended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasgrid.operators import consensus as cons_ops
from gasgrid.operators import backtest, prices, signals, storage
from gasgrid.plans.inputs import DEFAULT_AS_OF, Tables
from gasgrid.sources import landed


class ReleaseInputs:
    """Stored tables with the landing zone's new rows folded in."""

    def __init__(self, spark: SparkSession, data_dir: str, tables=None):
        t = tables or Tables(spark, data_dir)
        self.t = t
        lr = t.landed_responses
        self.new_vintages = landed.storage_report_ingest(lr, t.storage_weekly)
        self.storage = t.storage_weekly.unionByName(self.new_vintages, allowMissingColumns=True)
        self.settles = t.futures_settles.unionByName(landed.settlement_ingest(lr, t.futures_settles))
        self.snapshots = prices.release_price_snapshots(landed.parse_minute_bars(lr), self.settles)
        latest = storage.latest_vintage(self.storage)
        self.history = storage.storage_history_columns(latest)
        self.percentiles = storage.same_week_percentile(latest)
        self.consensus = cons_ops.latest_consensus(t.consensus_weekly)
        self.weekly = signals.weekly_signal(t.estimate_log, t.consensus_weekly)

    def release(self) -> DataFrame:
        return signals.release_signal(self.snapshots, self.history, self.percentiles, self.consensus,
                                      self.weekly)

    def price_history(self, as_of: dt.date) -> DataFrame:
        pct = (self.percentiles.filter(F.col("region") == "total")
               .select("report_date", F.col("percentile").alias("_p")))
        hist = signals.signal_price_history(self.release(), as_of)
        return hist.join(pct, "report_date", "left").withColumn("percentile", F.col("_p")).drop("_p")


RELEASE_COLUMNS = ["report_date", "actual_bcf", "analyst_consensus_bcf", "model_estimate_bcf",
                   "model_vs_consensus_bcf", "pre_release_price_drift", "directional_signal",
                   "confidence_score", "actual_signal", "signal_correct"]


def storage_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """New storage vintages parsed from the landing zone."""
    t = Tables(spark, data_dir)
    return landed.storage_report_ingest(t.landed_responses, t.storage_weekly)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed deliveries that carry no usable value, each with the reason."""
    return landed.quarantine(Tables(spark, data_dir).landed_responses)


def storage_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field changes of the new vintages against the latest stored vintage."""
    t = Tables(spark, data_dir)
    new = landed.storage_report_ingest(t.landed_responses, t.storage_weekly)
    return landed.storage_revision_log(new, t.storage_weekly)


def consensus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """New consensus estimates from the three consensus feeds."""
    t = Tables(spark, data_dir)
    return landed.consensus_ingest(t.landed_responses, t.consensus_weekly, t.exchange_holidays)


def settlement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """New daily settlements from the landing zone."""
    t = Tables(spark, data_dir)
    return landed.settlement_ingest(t.landed_responses, t.futures_settles)


def supply_demand_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """New weekly fundamentals rows combined from six landed series."""
    t = Tables(spark, data_dir)
    return landed.supply_demand_ingest(t.landed_responses, t.supply_demand_weekly)


def release_price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices around each release, the 15-minute move and the pre-release drift."""
    return ReleaseInputs(spark, data_dir).snapshots


def weekly_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-release directional call per report week."""
    t = Tables(spark, data_dir)
    return signals.weekly_signal(t.estimate_log, t.consensus_weekly)


def release_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release-day call per report week with price snapshots, scored against the move."""
    return ReleaseInputs(spark, data_dir).release().select(*RELEASE_COLUMNS)


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly calls scored against the move with a two-cent neutral band."""
    r = ReleaseInputs(spark, data_dir)
    return signals.signal_outcomes(r.weekly, r.snapshots)


def win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate of non-neutral release-day calls."""
    return signals.win_rate(ReleaseInputs(spark, data_dir).release())


def signal_price_history(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Three years of release calls with move, winter flag and percentile."""
    return ReleaseInputs(spark, data_dir).price_history(as_of)


def signal_performance(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Calls, wins, win rate, confidence and gap over the newest 104 releases."""
    return signals.signal_performance(ReleaseInputs(spark, data_dir).price_history(as_of))


def surprise_price_trend(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Line of the 15-minute move on the model-versus-consensus surprise."""
    return signals.surprise_price_trend(ReleaseInputs(spark, data_dir).price_history(as_of))


def trade_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and loss of trading every release on its signals, before the report and after it."""
    r = ReleaseInputs(spark, data_dir)
    return backtest.trade_backtest(r.snapshots, r.storage, r.t.consensus_weekly, r.t.estimate_log)


def latest_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest release-day call with its label."""
    return signals.latest_signal(ReleaseInputs(spark, data_dir).release())


def price_features(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Price-sensitivity features per release."""
    return prices.price_features(ReleaseInputs(spark, data_dir).price_history(as_of)).drop("_has_surprise")


def fitted_price_model(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    feats = prices.price_features(ReleaseInputs(spark, data_dir).price_history(as_of))
    return prices.price_sensitivity_fit(feats)


def price_sensitivity_fit(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """OLS and ridge fit of the move on the price features, one row per term."""
    return prices.fit_table(spark, fitted_price_model(spark, data_dir, as_of))


def price_impact(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Expected move for surprise scenarios from the fitted model, or the fixed rule."""
    return prices.price_impact(prices.impact_scenarios(spark), fitted_price_model(spark, data_dir, as_of))


WEEKLY_SIGNAL_SQL = """
WITH e AS (SELECT * FROM estimate_log
           QUALIFY row_number() OVER (PARTITION BY report_date
                                      ORDER BY generated_at DESC, model_estimate_bcf DESC NULLS LAST) = 1),
c AS (SELECT e.report_date, e.generated_at,
             (SELECT mean_estimate_bcf FROM consensus_weekly k
              WHERE k.report_date = e.report_date AND k.published_at <= e.generated_at
              ORDER BY k.published_at DESC, k.source_name ASC NULLS LAST LIMIT 1) AS analyst_consensus_bcf
      FROM e),
s AS (SELECT e.*, c.analyst_consensus_bcf,
             CAST(round_even(e.model_estimate_bcf - c.analyst_consensus_bcf, 3) AS DECIMAL(10,3))
               AS model_vs_consensus_bcf,
             (CASE WHEN month(e.report_date) IN (11, 12, 1, 2, 3) THEN 1 ELSE -1 END)
               * CAST(round_even(e.model_estimate_bcf - c.analyst_consensus_bcf, 3) AS DOUBLE) AS z
      FROM e JOIN c USING (report_date, generated_at))
SELECT report_date, generated_at, model_estimate_bcf, analyst_consensus_bcf, model_vs_consensus_bcf,
       CAST(CASE WHEN z IS NULL THEN NULL WHEN abs(z) > 3 THEN sign(z) ELSE 0 END AS SMALLINT)
         AS directional_signal,
       CAST(round_even(CASE WHEN abs(z) > 3 THEN least(1.0, 0.5 + (abs(z) - 3) / 9.0)
                            ELSE 0.5 * (1 - abs(z) / 3) END, 3) AS DECIMAL(5,3)) AS confidence_score,
       euro_estimate_bcf, gefs_estimate_bcf, aifs_estimate_bcf, forecast_uncertainty_score
FROM s
"""

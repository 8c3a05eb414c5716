"""Registered weekly-analysis jobs: the master table, features, fits and estimates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasgrid.operators import backtest, bias, master, models
from gasgrid.operators.consensus import latest_consensus
from gasgrid.operators.signals import weekly_signal
from gasgrid.operators.storage import latest_vintage, storage_history_columns
from gasgrid.plans.inputs import DEFAULT_AS_OF, Tables
from gasgrid.plans.storage import LATEST_VINTAGE_CTES
from gasgrid.session import run_folder, shared_dir
from gasgrid.sources import artifacts
from gasgrid.sources.tables import as_date_col

NEXT_WEEK_SCHEMA = ("report_date date, release_date date, forecast_date date, model_estimate_bcf decimal(10,3), "
                    "analyst_consensus_bcf decimal(10,3), model_vs_consensus_bcf decimal(10,3), ridge_estimate double, "
                    "trees_estimate double, uncertainty double")
# Rounds of the boosted trees.
TREE_ROUNDS = 200


def master_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    hist = storage_history_columns(latest_vintage(t.storage_weekly))
    forecasts = bias.forecast_rows(t.regional_forecasts)
    corrected = bias.correct_forecasts(forecasts, forecasts, bias.actual_rows(t.regional_forecasts))
    return master.weekly_master(spark, hist, latest_consensus(t.consensus_weekly), corrected,
                                t.supply_demand_weekly, t.futures_settles,
                                weekly_signal(t.estimate_log, t.consensus_weekly))


def weekly_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per report week, storage region, weather region and model."""
    return master_frame(spark, data_dir).select(*master.MASTER_COLUMNS)


def training_matrix(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Five years of weekly training rows for the total region."""
    return master.training_matrix(master_frame(spark, data_dir), as_of)


def features_and_medians(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    # Cut the lineage once: the matrix feeds the medians and then the features.
    shared_dir(spark)
    matrix = master.training_matrix(master_frame(spark, data_dir), as_of).checkpoint(eager=True)
    medians = master.fill_medians(matrix)
    return master.storage_features(matrix, medians), medians


def storage_features(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The twenty model features per training week."""
    feats, _ = features_and_medians(spark, data_dir, as_of)
    return feats.drop("published_at")


def ridge(spark: SparkSession, data_dir: str, cutoff=DEFAULT_AS_OF, alpha: float = 1.0):
    feats, medians = features_and_medians(spark, data_dir)
    return feats, models.storage_ridge_fit(feats, cutoff, alpha, medians=medians)


def storage_ridge_fit(spark: SparkSession, data_dir: str, cutoff=DEFAULT_AS_OF, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients per feature plus the intercept."""
    _, fit = ridge(spark, data_dir, cutoff, alpha)
    if fit is None:
        return spark.createDataFrame([], "term string, mean double, scale double, coefficient double, n bigint")
    return fit.table(spark)


def storage_ridge_cv_mae(spark: SparkSession, data_dir: str, cutoff=DEFAULT_AS_OF) -> DataFrame:
    """Five-fold contiguous cross-validated MAE of the ridge."""
    feats, _ = features_and_medians(spark, data_dir)
    return models.cross_validated_mae(feats, cutoff)


def storage_boosted_fit(spark: SparkSession, data_dir: str, cutoff=DEFAULT_AS_OF,
                        rounds: int = TREE_ROUNDS) -> DataFrame:
    """Boosted-tree fit; returns each training week's target and in-sample prediction."""
    feats, _ = features_and_medians(spark, data_dir)
    model = models.storage_boosted_fit(feats, cutoff, max_iter=rounds)
    return model.transform(models.training_rows(feats, cutoff)).select(
        "report_date", "net_change_bcf", "trees_estimate")


def ensemble_predict(spark: SparkSession, data_dir: str, cutoff=DEFAULT_AS_OF,
                     rounds: int = TREE_ROUNDS) -> DataFrame:
    """Ensemble of trees and ridge for every training week."""
    feats, fit = ridge(spark, data_dir, cutoff)
    trees = models.storage_boosted_fit(feats, cutoff, max_iter=rounds)
    return models.ensemble_predict(feats, fit, trees).select("report_date", "ridge_estimate", "estimate",
                                                             "uncertainty")


def weather_model_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence-aware blend of the per-weather-model estimates."""
    return models.weather_model_blend(Tables(spark, data_dir).estimate_log)


def weather_blend_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest pre-release estimate per week, its blend and members, scored against the released change."""
    t = Tables(spark, data_dir)
    return models.blend_accuracy(t.estimate_log, storage_history_columns(latest_vintage(t.storage_weekly)))


def latest_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected rows of the newest forecast date over all models."""
    t = Tables(spark, data_dir)
    forecasts = bias.forecast_rows(t.regional_forecasts)
    newest = forecasts.agg(F.max("forecast_date").alias("forecast_date"))
    probes = forecasts.join(newest, "forecast_date", "left_semi")
    return bias.correct_forecasts(probes, forecasts, bias.actual_rows(t.regional_forecasts))


def next_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row feature vector for the coming report."""
    return master.next_week_features(latest_corrected(spark, data_dir), Tables(spark, data_dir).supply_demand_weekly)


def next_week_estimate(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                       rounds: int = TREE_ROUNDS) -> DataFrame:
    """Model estimate for the report released next week, against the latest consensus.

    No row while there are too few reports to fit a model.
    """
    t = Tables(spark, data_dir)
    feats, fit = ridge(spark, data_dir, as_of)
    if fit is None:
        return spark.createDataFrame([], NEXT_WEEK_SCHEMA)
    trees = models.storage_boosted_fit(feats, as_of, max_iter=rounds)
    nxt = next_week_features(spark, data_dir)
    nxt = master.with_next_report(nxt, as_of, t.exchange_holidays)
    scored = models.ensemble_predict(nxt, fit, trees).join(
        nxt.select("report_date", "release_date", "forecast_date"), "report_date")
    cons = latest_consensus(t.consensus_weekly).select("report_date", F.col("mean_estimate_bcf")
                                                       .alias("analyst_consensus_bcf"))
    out = scored.join(cons, "report_date", "left")
    est = F.col("estimate").cast("decimal(10,3)")
    return out.select("report_date", "release_date", "forecast_date", est.alias("model_estimate_bcf"),
                      "analyst_consensus_bcf",
                      F.bround(est - F.col("analyst_consensus_bcf"), 3).cast("decimal(10,3)")
                      .alias("model_vs_consensus_bcf"),
                      "ridge_estimate", "trees_estimate", "uncertainty")


def weather_model_estimates(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                            rounds: int = TREE_ROUNDS) -> DataFrame:
    """Next week's estimate from each weather model's own corrected forecast, and their blend.

    Euro HRES, GEFS and AIFS each give a feature row from their newest
    forecast; the fitted ensemble scores all three at once, the estimates are
    pivoted to one row, and the divergence-aware blend and spread are applied.
    """
    t = Tables(spark, data_dir)
    feats, fit = ridge(spark, data_dir, as_of)
    trees = models.storage_boosted_fit(feats, as_of, max_iter=rounds)
    forecasts = bias.forecast_rows(t.regional_forecasts)
    members = forecasts.filter(F.col("model_name").isin(list(master.BLEND_MEMBERS)))
    newest = members.groupBy("model_name").agg(F.max("forecast_date").alias("forecast_date"))
    probes = members.join(newest, ["model_name", "forecast_date"], "left_semi")
    corrected = bias.correct_forecasts(probes, forecasts, bias.actual_rows(t.regional_forecasts))
    rows = master.with_next_report(master.next_week_features_by_model(corrected, t.supply_demand_weekly),
                                   as_of, t.exchange_holidays)
    scored = models.ensemble_predict(rows, fit, trees, keep=("model_name",))
    per_model = (scored.groupBy("report_date")
                 .pivot("model_name", list(master.BLEND_MEMBERS)).agg(F.first("estimate"))
                 .select("report_date", *[F.col(m).cast("decimal(10,3)").alias(c)
                                          for m, c in master.BLEND_MEMBERS.items()]))
    stamped = per_model.withColumn("generated_at", as_date_col(as_of).cast("timestamp"))
    blend = models.weather_model_blend(stamped)
    return per_model.join(blend, "report_date").select(
        "report_date", *master.BLEND_MEMBERS.values(), "blend_bcf", "spread_bcf", "members")


def storage_backtest_job(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Every past week predicted from what was published before its release, beside the analysts."""
    t = Tables(spark, data_dir)
    shared_dir(spark)
    releases = backtest.releases(t.storage_weekly)
    forecasts = bias.forecast_rows(t.regional_forecasts)
    corrected = bias.correct_forecasts(forecasts, forecasts, bias.actual_rows(t.regional_forecasts))
    weather = master.weekly_weather(corrected, t.storage_weekly.select("report_date"))
    # Read twice: for the fits, and for the weeks that they predict.
    features = backtest.training_sets(t.storage_weekly, t.supply_demand_weekly, weather, releases).checkpoint()
    return backtest.storage_backtest(features, t.storage_weekly, t.consensus_weekly, releases, alpha)


def model_artifact_roundtrip(spark: SparkSession, data_dir: str, cutoff=DEFAULT_AS_OF,
                             rounds: int = TREE_ROUNDS) -> DataFrame:
    """Save the ridge (with names and fill medians), the trees and the mask; reload and rescore."""
    from gasgrid.plans.grid import weight_mask
    folder = run_folder(spark, "artifacts")
    feats, fit = ridge(spark, data_dir, cutoff)
    trees = models.storage_boosted_fit(feats, cutoff, max_iter=rounds)
    artifacts.save_ridge(spark, fit, f"{folder}/ridge")
    artifacts.save_trees(trees, f"{folder}/trees")
    mask = weight_mask(spark, data_dir)
    artifacts.save_mask(mask, f"{folder}/mask")
    fit2 = artifacts.load_ridge(spark, f"{folder}/ridge")
    trees2 = artifacts.load_trees(f"{folder}/trees")
    mask_same = artifacts.same_values(artifacts.load_mask(spark, f"{folder}/mask"), mask)
    before = models.ensemble_predict(feats, fit, trees).select(
        "report_date", F.col("ridge_estimate").alias("ridge_before"), F.col("estimate").alias("estimate_before"))
    after = models.ensemble_predict(feats, fit2, trees2).select(
        "report_date", F.col("ridge_estimate").alias("ridge_after"), F.col("estimate").alias("estimate_after"))
    same = (F.col("ridge_before") == F.col("ridge_after")) & (F.col("estimate_before") == F.col("estimate_after"))
    return (before.join(after, "report_date")
            .withColumn("identical", same & F.lit(mask_same) & F.lit(fit2.medians == fit.medians))
            .withColumn("artifact_folder", F.lit(folder)))


WEATHER_BLEND_ACCURACY_SQL = "WITH " + LATEST_VINTAGE_CTES + """,
e AS (SELECT * FROM estimate_log
      QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY generated_at DESC) = 1),
m AS (SELECT report_date, generated_at, CAST(model_estimate_bcf AS DOUBLE) AS model_estimate_bcf,
             CAST(euro_estimate_bcf AS DOUBLE) AS ee, CAST(aifs_estimate_bcf AS DOUBLE) AS ae,
             CAST(gefs_estimate_bcf AS DOUBLE) AS ge,
             (CASE WHEN euro_estimate_bcf IS NOT NULL THEN 1 ELSE 0 END
              + CASE WHEN aifs_estimate_bcf IS NOT NULL THEN 1 ELSE 0 END
              + CASE WHEN gefs_estimate_bcf IS NOT NULL THEN 1 ELSE 0 END) AS members
      FROM e),
b AS (SELECT *, round_even(CASE WHEN members = 3 THEN
                   CASE WHEN ABS(ge - (ee + ae) / 2) > 2 * ABS(ee - ae) THEN 0.4 * ee + 0.4 * ae + 0.2 * ge
                        ELSE 0.35 * ee + 0.35 * ae + 0.3 * ge END
                 ELSE (COALESCE(ee, 0) + COALESCE(ae, 0) + COALESCE(ge, 0)) / members END, 2) AS blend_bcf
      FROM m WHERE members > 0),
r AS (SELECT b.*, CAST(hc.net_change_bcf AS DOUBLE) AS actual FROM b
      JOIN hc ON hc.report_date = b.report_date AND hc.region = 'total' AND hc.net_change_bcf IS NOT NULL)
SELECT report_date, generated_at, actual AS actual_net_change_bcf, model_estimate_bcf, blend_bcf,
       ee AS euro_estimate_bcf, ge AS gefs_estimate_bcf, ae AS aifs_estimate_bcf,
       round_even(model_estimate_bcf - actual, 3) AS model_estimate_error, round_even(blend_bcf - actual, 3) AS blend_error,
       round_even(ee - actual, 3) AS euro_estimate_error, round_even(ge - actual, 3) AS gefs_estimate_error,
       round_even(ae - actual, 3) AS aifs_estimate_error, members
FROM r
"""

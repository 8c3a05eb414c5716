"""Scheduled jobs that write: each one ingests, stores and derives in order.

Every job writes to a table store beside the folder of stored tables. Appends
are insert-if-absent on the table's key and updates set the same values again,
so rerunning a job on the same input and store changes nothing. When no store
root is given, a new run folder under the shared folder is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gasgrid.functions.calendar import friday_strictly_before, week_monday
from gasgrid.operators import (alerts, archive, backtest, bias, calendar, consensus, grid, master, models, prices, signals,
                               storage)
from gasgrid.operators.accuracy import drift_monitor, model_scorecard, recent_residual
from gasgrid.plans.inputs import DEFAULT_AS_OF, StoreTables
from gasgrid.plans.models import next_week_estimate
from gasgrid.plans.release import ReleaseInputs
from gasgrid.plans.weather import drift_monitor as drift_job
from gasgrid.session import run_folder, shared_dir, use_utc
from gasgrid.sources import artifacts, decoded, landed
from gasgrid.sources.store import TableStore
from gasgrid.sources.tables import as_instant_col


_TYPES = {"string": T.StringType(), "date": T.DateType(), "timestamp": T.TimestampType(),
          "int": T.IntegerType(), "bigint": T.LongType(), "smallint": T.ShortType(),
          "boolean": T.BooleanType(), "double": T.DoubleType(), "array<double>": T.ArrayType(T.DoubleType())}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        p, s = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(s))
    return _TYPES[name]


def _schema(ddl: str) -> T.StructType:
    """A schema from "name type, ..." text; decimals are written without spaces."""
    fields = []
    for part in ddl.replace("),", ");").replace(", ", ";").split(";"):
        name, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(typ.strip()), True))
    return T.StructType(fields)


# Tables the jobs write in addition to the stored inputs.
JOB_SCHEMAS = {
    "data_revision_log": _schema(
        "table_name string, report_date date, region string, field_name string, old_value decimal(18,3), "
        "new_value decimal(18,3), delta decimal(18,3), published_at timestamp, revision_number int"),
    "release_intraday": _schema(
        "trade_date date, report_date date, price_t_minus_5min decimal(8,4), price_t_plus_1min decimal(8,4), "
        "price_t_plus_5min decimal(8,4), price_t_plus_15min decimal(8,4), move_15min decimal(8,4), "
        "pre_release_drift decimal(8,4)"),
    "signal_log": _schema(
        "report_date date, generated_at timestamp, model_estimate_bcf decimal(10,3), "
        "analyst_consensus_bcf decimal(10,3), model_vs_consensus_bcf decimal(10,3), "
        "pre_release_price_drift decimal(8,4), directional_signal smallint, confidence_score decimal(5,3), "
        "actual_bcf decimal(18,3), actual_signal smallint, signal_correct boolean, "
        "euro_estimate_bcf decimal(10,3), gefs_estimate_bcf decimal(10,3), aifs_estimate_bcf decimal(10,3), "
        "forecast_uncertainty_score decimal(5,3)"),
    "price_models": _schema("quarter date, n_train bigint, ols array<double>, ridge array<double>"),
    "rejected_fields": _schema(
        "model_name string, forecast_init_date timestamp, valid_date date, lead_days int, missing_cells bigint, "
        "repeated_cells bigint, off_grid_rows bigint, null_temperatures bigint"),
    "quarantined_deliveries": _schema(
        "request_date date, feed string, series_id string, published_at timestamp, body string, reason string"),
    "alerts": _schema("kind string, key string, as_of date, message string"),
    "corrected_forecasts": _schema(
        "forecast_date date, init_hour int, valid_date date, lead_days int, model_name string, "
        "model_version string, region string, seasonal_mask string, pop_weighted_hdd_raw double, "
        "pop_weighted_cdd_raw double, bias_hdd double, bias_cdd double, pop_weighted_hdd_corrected double, "
        "pop_weighted_cdd_corrected double"),
    "model_stability_log": _schema(
        "check_date date, model_name string, region string, lead_days int, residual double, sigma double, "
        "z_score double, streak int, alert boolean, recommended_window int"),
    "archived_grid": _schema(
        "time timestamp, forecast_init_date timestamp, valid_date date, lead_days int, model_name string, "
        "model_version string, latitude decimal(6,3), longitude decimal(6,3), t2m_celsius decimal(6,2), "
        "t2m_fahrenheit decimal(6,2), precip_mm decimal(8,3), z500_gpm decimal(8,2), hdd_raw decimal(6,2), "
        "cdd_raw decimal(6,2), ingest_seq bigint, tier string"),
    "seasonal_report": _schema(
        "report_date date, region string, working_gas_bcf decimal(10,3), percentile double, regime string, "
        "season string, season_start date, target_date date, projected_bcf double, r_squared double, "
        "summary string, as_of date"),
    "weekly_master": _schema(
        "report_date date, region string, weather_region string, model_name string, "
        "working_gas_bcf decimal(10,3), net_change_bcf decimal(18,3), analyst_consensus_bcf decimal(10,3), "
        "hdd_week double, cdd_week double, lng_exports_bcfd decimal(8,3), dry_gas_production_bcfd decimal(8,3), "
        "pipeline_exports_mexico_bcfd decimal(8,3), residential_commercial_demand_bcfd decimal(8,3), "
        "industrial_demand_bcfd decimal(8,3), front_month_settle decimal(8,4), directional_signal smallint, "
        "model_estimate_bcf decimal(10,3), published_at timestamp, as_of date"),
}

STORAGE_KEY = ["report_date", "region", "published_at"]
REVISION_KEY = ["report_date", "region", "field_name", "published_at"]
CONSENSUS_KEY = ["report_date", "published_at", "source_name"]
SUPPLY_KEY = ["week_ending_date", "published_at"]
REGIONAL_KEY = ["model_name", "forecast_date", "init_hour", "valid_date", "lead_days", "region"]
CELL_KEY = ["forecast_init_date", "time", "model_name", "latitude", "longitude"]
# A series can alert again on a later date.
ALERT_KEY = ["kind", "key", "as_of"]
CHECK_KEY = ["check_date", "model_name", "region", "lead_days"]


def open_store(spark: SparkSession, data_dir: str, root: str | None = None, label: str = "store") -> TableStore:
    use_utc(spark)
    shared_dir(spark)
    return TableStore(spark, root or run_folder(spark, label), base_dir=data_dir, schemas=JOB_SCHEMAS)


# -- daily consensus, futures and fundamentals -------------------------------

def consensus_check_job(spark: SparkSession, data_dir: str, store_root: str | None = None,
                        as_of: dt.date = DEFAULT_AS_OF, start: dt.date = dt.date(2022, 1, 1)) -> DataFrame:
    """Ingest consensus feeds, store new estimates, report weeks still without consensus."""
    store = open_store(spark, data_dir, store_root, "consensus")
    t = StoreTables(store)
    new = landed.consensus_ingest(t.landed_responses, t.consensus_weekly, t.exchange_holidays)
    store.append_new("consensus_weekly", new, CONSENSUS_KEY)
    cal = calendar.release_calendar(spark, t.exchange_holidays, start, as_of)
    coverage = consensus.consensus_coverage(cal, store.read("consensus_weekly"))
    store.append_new("alerts", alerts.missing_consensus_alerts(coverage), ALERT_KEY)
    return coverage


def futures_daily_job(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Ingest landed settlements and store new trade dates."""
    store = open_store(spark, data_dir, store_root, "futures")
    t = StoreTables(store)
    store.append_new("futures_settles", landed.settlement_ingest(t.landed_responses, t.futures_settles),
                     ["trade_date"])
    return store.read("futures_settles").select("trade_date", "front_month_settle", "open_interest", "volume")


def fundamentals_weekly_job(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Combine landed supply and demand series and store new weekly rows."""
    store = open_store(spark, data_dir, store_root, "fundamentals")
    t = StoreTables(store)
    store.append_new("supply_demand_weekly", landed.supply_demand_ingest(t.landed_responses, t.supply_demand_weekly),
                     SUPPLY_KEY)
    return master.latest_fundamentals(store.read("supply_demand_weekly")).select(
        "week_ending_date", "published_at", "lng_exports_bcfd", "dry_gas_production_bcfd",
        "residential_commercial_demand_bcfd", "industrial_demand_bcfd")


# -- release day ----------------------------------------------------------------

RELEASE_UPDATE = ["actual_bcf", "directional_signal", "actual_signal", "signal_correct", "confidence_score",
                  "pre_release_price_drift", "model_vs_consensus_bcf"]
INTRADAY_UPDATE = ["price_t_plus_1min", "price_t_plus_5min", "price_t_plus_15min", "move_15min",
                   "pre_release_drift"]


def release_day_job(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Resolve the week, capture prices, ingest the report, store snapshots, signal, outcome and alert."""
    store = open_store(spark, data_dir, store_root, "release")
    t = StoreTables(store)
    lr = t.landed_responses
    # 1. storage report: revision rows against the stored vintages, then the new vintages
    stored = t.storage_weekly
    vintages = landed.storage_report_ingest(lr, stored)
    store.append_new("data_revision_log", landed.storage_revision_log(vintages, stored),
                     REVISION_KEY)
    store.append_new("storage_weekly", vintages, STORAGE_KEY)
    # 2. settlements
    store.append_new("futures_settles", landed.settlement_ingest(lr, t.futures_settles), ["trade_date"])
    # 3. price snapshots: a later run updates post-release prices and drift, never the stored T-5 price
    snaps = prices.release_price_snapshots(landed.parse_minute_bars(lr), t.futures_settles)
    store.upsert("release_intraday", snaps, ["trade_date", "report_date"], INTRADAY_UPDATE)
    # 4. signal and outcome from what is now stored
    latest = storage.latest_vintage(t.storage_weekly)
    release = signals.release_signal(t.release_intraday, storage.storage_history_columns(latest),
                                     storage.same_week_percentile(latest),
                                     consensus.latest_consensus(t.consensus_weekly),
                                     signals.weekly_signal(t.estimate_log, t.consensus_weekly))
    store.upsert("signal_log", release.withColumn("generated_at", F.current_timestamp()), ["report_date"],
                 RELEASE_UPDATE)
    store.append_new("alerts", alerts.release_alerts(release), ALERT_KEY)
    return release.select("report_date", "actual_bcf", "analyst_consensus_bcf", "directional_signal",
                          "confidence_score", "actual_signal", "signal_correct")


SIGNAL_UPDATE = ["model_estimate_bcf", "directional_signal", "confidence_score"]
OUTCOME_UPDATE = ["actual_bcf", "actual_signal", "signal_correct"]
SIGNAL_LOG_COLUMNS = ["report_date", "model_estimate_bcf", "analyst_consensus_bcf", "model_vs_consensus_bcf",
                      "directional_signal", "confidence_score", *OUTCOME_UPDATE]


def signal_log_job(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Log each week's estimate and signal ahead of the release, then add outcomes once the move is known.

    A known week keeps its consensus and outcome when a new estimate arrives; a move without a logged week
    adds no row.
    """
    store = open_store(spark, data_dir, store_root, "signals")
    r = ReleaseInputs(spark, data_dir, StoreTables(store))
    store.upsert("signal_log", r.weekly, ["report_date"], SIGNAL_UPDATE)
    outcomes = signals.signal_outcomes(store.read("signal_log"), r.snapshots).filter(F.col("move_15min").isNotNull())
    actual = signals.actual_changes(r.history)
    store.upsert("signal_log", outcomes.join(actual, "report_date", "left").select("report_date", *OUTCOME_UPDATE),
                 ["report_date"], OUTCOME_UPDATE, insert=False)
    return store.read("signal_log").select(*SIGNAL_LOG_COLUMNS)


def price_backtest_job(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The price model refitted each quarter on earlier releases, against the fixed rule; the fits are stored."""
    store = open_store(spark, data_dir, store_root, "prices")
    r = ReleaseInputs(spark, data_dir, StoreTables(store))
    predicted, fits = backtest.price_backtest(r.snapshots, r.storage, r.t.consensus_weekly, r.t.estimate_log)
    store.append_new("price_models", fits, ["quarter"])
    return predicted


# -- the landing zone -------------------------------------------------------------

#: Tables that the landing run fills, and the feeds each one comes from.
LANDING_TARGETS = {
    "storage_weekly": ["storage"],
    "consensus_weekly": ["consensus_primary", "consensus_secondary", "consensus_manual"],
    "futures_settles": ["settlement"],
    "supply_demand_weekly": ["supply_demand"],
    "release_snapshots": ["minute_bar"],
}


def landing_run_job(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Ingest every landed feed, store what is new, and set bad deliveries aside with their reason.

    One row per target: the deliveries of its feeds, how many of them were rejected, and the rows inserted,
    counted as they were written.
    """
    store = open_store(spark, data_dir, store_root, "landing")
    t = StoreTables(store)
    lr, stored = t.landed_responses, t.storage_weekly
    vintages = landed.storage_report_ingest(lr, stored)
    # Revisions are judged against what was stored before the new vintages.
    store.append_new("data_revision_log", landed.storage_revision_log(vintages, stored), REVISION_KEY)
    inserted = {
        "storage_weekly": store.append_new("storage_weekly", vintages, STORAGE_KEY),
        "consensus_weekly": store.append_new(
            "consensus_weekly", landed.consensus_ingest(lr, t.consensus_weekly, t.exchange_holidays), CONSENSUS_KEY),
        "futures_settles": store.append_new(
            "futures_settles", landed.settlement_ingest(lr, t.futures_settles), ["trade_date"]),
        "supply_demand_weekly": store.append_new(
            "supply_demand_weekly", landed.supply_demand_ingest(lr, t.supply_demand_weekly), SUPPLY_KEY),
        "release_snapshots": store.upsert(
            "release_intraday", prices.release_price_snapshots(landed.parse_minute_bars(lr), t.futures_settles),
            ["trade_date", "report_date"], INTRADAY_UPDATE)}
    bad = landed.quarantine(lr)
    store.append_new("quarantined_deliveries", bad, [*lr.columns, "reason"])
    counts = (lr.select("feed", F.lit(1).alias("landed"), F.lit(0).alias("bad"))
              .unionByName(bad.select("feed", F.lit(0).alias("landed"), F.lit(1).alias("bad")))
              .groupBy("feed").agg(F.sum("landed").alias("landed"), F.sum("bad").alias("bad")))
    targets = spark.createDataFrame([(name, feed, inserted[name]) for name, feeds in LANDING_TARGETS.items()
                                     for feed in feeds], "target string, feed string, inserted bigint")
    return (targets.join(counts, "feed", "left").groupBy("target", "inserted")
            .agg(F.coalesce(F.sum("landed"), F.lit(0)).alias("deliveries"),
                 F.coalesce(F.sum("bad"), F.lit(0)).alias("rejected"))
            .select("target", "deliveries", "rejected", "inserted"))


# -- weather cycle and archive ------------------------------------------------------

def _mask_regions(spark: SparkSession, t) -> DataFrame:
    return grid.mask_by_region(artifacts.stored_mask(spark, t.demand_centres, t.weather_regions), t.weather_regions)


def runs_on(days: list[dt.date]) -> Column:
    """Grid rows of the runs of some days, as literals on the partition and on the run instant."""
    first, last = min(days), max(days) + dt.timedelta(days=1)
    return (F.col("run_date").isin(days) & (F.col("forecast_init_date") >= as_instant_col(first))
            & (F.col("forecast_init_date") < as_instant_col(last)))


def weather_cycle_job(spark: SparkSession, data_dir: str, store_root: str | None = None,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Ingest decoded fields, roll up regions, correct bias and check model drift."""
    store = open_store(spark, data_dir, store_root, "weather")
    t = StoreTables(store)
    cells = decoded.grid_rows(t.decoded_fields)
    fields = cells.select(*grid.FIELD_KEY).distinct().checkpoint()
    days = [r[0] for r in fields.select(F.to_date("forecast_init_date")).distinct().collect()]
    if days:
        # 1. decoded fields to grid cells; new writes are numbered above the stored ones of these runs
        same_runs = runs_on(days)
        top = store.read("grid_forecasts", same_runs).agg(F.max("ingest_seq")).first()[0] or 0
        store.append_new("grid_forecasts", cells.withColumn(
            "ingest_seq", F.lit(int(top) + 1) + F.monotonically_increasing_id()), CELL_KEY, same_runs)
        # 2. regional rollups of these fields, over every stored row of them
        field_rows = store.read("grid_forecasts", same_runs).join(fields, grid.FIELD_KEY, "left_semi")
        store.append_new("regional_forecasts", grid.regional_degree_days(field_rows, _mask_regions(spark, t)),
                         REGIONAL_KEY, F.col("forecast_month").isin([d.replace(day=1) for d in days])
                         & F.col("forecast_date").isin(days))
    # 3. bias correction of every forecast, insert-if-absent
    regional = t.regional_forecasts
    forecasts = bias.forecast_rows(regional)
    actuals = bias.actual_rows(regional)
    corrected = bias.correct_forecasts(forecasts, forecasts, actuals)
    store.append_new("corrected_forecasts", corrected, REGIONAL_KEY)
    # 4. drift checks and alerts
    checks = drift_monitor(recent_residual(t.corrected_forecasts, actuals, as_of))
    store.append_new("model_stability_log", checks, CHECK_KEY)
    store.append_new("alerts", alerts.drift_alerts(checks), ALERT_KEY)
    return checks.select("check_date", "model_name", "region", "lead_days", "z_score", "streak", "alert",
                         "recommended_window")


def _report_rejected(store: TableStore, fields: DataFrame) -> None:
    """Store the fields that don't fit the grid with their counts, and raise an alert for each."""
    rejected = fields.filter(~F.col("accepted"))
    store.append_new("rejected_fields", rejected, grid.FIELD_KEY)
    store.append_new("alerts", alerts.rejected_field_alerts(rejected), ALERT_KEY)


def grid_field_check(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Every forecast field against the full grid; those that don't fit are stored and reported."""
    store = open_store(spark, data_dir, store_root, "fields")
    fields = grid.field_check(store.read("grid_forecasts")).checkpoint()
    _report_rejected(store, fields)
    return fields.select(*grid.FIELD_KEY, *grid.FIELD_FAULTS, "accepted")


def full_grid_weighted_degree_days(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """National weighted degree days of complete grid fields; all others are stored and reported."""
    store = open_store(spark, data_dir, store_root, "fields")
    t = StoreTables(store)
    mask = artifacts.stored_mask(spark, t.demand_centres, t.weather_regions)
    fields = grid.full_grid_weighted_degree_days(t.grid_forecasts, mask).checkpoint()
    _report_rejected(store, fields)
    return fields.filter("accepted").select(*grid.FIELD_KEY, "seasonal_mask", "weighted_hdd", "weighted_cdd")


def old_runs(as_of: dt.date, min_age: int = 75) -> Column:
    """Grid rows of runs old enough to be archived, by partition and by run instant."""
    after = as_of - dt.timedelta(days=min_age - 1)
    return (F.col("run_date") < F.lit(after)) & (F.col("forecast_init_date") < as_instant_col(after))


def weather_archive_job(spark: SparkSession, data_dir: str, store_root: str | None = None,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Archive old runs and observations, and move the old part of the grid to the archived tier.

    Only runs that have reached the archive age are read and written: one row per cell, without expired
    ones. Younger runs stay where they are. ``current_grid`` reads both.
    """
    store = open_store(spark, data_dir, store_root, "archive")
    t = StoreTables(store)
    mask = _mask_regions(spark, t)
    old = store.read("grid_forecasts", old_runs(as_of))
    # Kept once computed: after the append they would no longer count as missing.
    f_rows = archive.archive_forecasts(old, t.regional_forecasts, mask, as_of).checkpoint()
    a_rows = archive.archive_actuals(t.grid_forecasts, t.regional_forecasts, mask, as_of).checkpoint()
    store.append_new("regional_forecasts", f_rows.unionByName(a_rows, allowMissingColumns=True), REGIONAL_KEY)
    store.replace("archived_grid", archive.retention_tiers(archive.dedup_hot_tier(old, as_of), as_of))
    store.append_new("alerts", alerts.archive_alert(f_rows, a_rows, as_of), ALERT_KEY)
    per_model = (f_rows.groupBy("model_name").agg(F.count(F.lit(1)).alias("forecast_rows"))
                 .withColumn("actual_rows", F.lit(0).cast("bigint")))
    obs = a_rows.agg(F.count(F.lit(1)).alias("actual_rows")).select(
        F.lit(bias.ACTUAL_MODEL).alias("model_name"), F.lit(0).cast("bigint").alias("forecast_rows"), "actual_rows")
    return per_model.unionByName(obs)


def current_grid(store: TableStore, as_of: dt.date) -> DataFrame:
    """The grid after the archive run of ``as_of``: young runs as written, old ones from the archived tier."""
    young = store.read("grid_forecasts", ~old_runs(as_of))
    both = young.unionByName(store.read("archived_grid", old_runs(as_of)).drop("tier"))
    return archive.retention_tiers(both, as_of)


# -- weekly analysis ---------------------------------------------------------------------

def weekly_analysis_job(spark: SparkSession, data_dir: str, store_root: str | None = None,
                        as_of: dt.date = DEFAULT_AS_OF, tree_rounds: int = 200) -> DataFrame:
    """Refresh the master, retrain, estimate next week, score models, track the season, refit prices.

    Returns one row per step with the number of rows it produced.
    """
    store = open_store(spark, data_dir, store_root, "weekly")
    t = StoreTables(store)
    steps = []
    # 1. master snapshot (refreshed first, so training reads it)
    latest = storage.latest_vintage(t.storage_weekly)
    hist = storage.storage_history_columns(latest)
    regional = t.regional_forecasts
    forecasts = bias.forecast_rows(regional)
    actuals = bias.actual_rows(regional)
    corrected = bias.correct_forecasts(forecasts, forecasts, actuals)
    weekly = signals.weekly_signal(t.estimate_log, t.consensus_weekly)
    # The snapshots of other dates stay readable.
    dated = F.lit(as_of).cast("date")
    store.replace("weekly_master", master.weekly_master(
        spark, hist, consensus.latest_consensus(t.consensus_weekly), corrected, t.supply_demand_weekly,
        t.futures_settles, weekly).withColumn("as_of", dated))
    snapshot = store.read("weekly_master", F.col("as_of") == dated)
    steps.append(("refresh_master", snapshot.count(), "new master snapshot"))
    # 2. retrain: features with stored fill medians, ridge and trees saved as artifacts
    matrix = master.training_matrix(snapshot, as_of).checkpoint(eager=True)
    medians = master.fill_medians(matrix)
    feats = master.storage_features(matrix, medians)
    fit = models.storage_ridge_fit(feats, as_of, medians=medians)
    trees = models.storage_boosted_fit(feats, as_of, max_iter=tree_rounds) if fit is not None else None
    folder = f"{store.root}/artifacts/{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"
    if fit is not None:
        artifacts.save_ridge(spark, fit, f"{folder}/ridge")
        artifacts.save_trees(trees, f"{folder}/trees")
    steps.append(("retrain", fit.n if fit is not None else 0, folder))
    # 3. next week's estimate, logged ahead of release
    if fit is not None:
        probes = forecasts.join(forecasts.agg(F.max("forecast_date").alias("forecast_date")), "forecast_date",
                                "left_semi")
        nxt = master.next_week_features(bias.correct_forecasts(probes, forecasts, actuals), t.supply_demand_weekly)
        est = _score_next_week(spark, nxt, fit, trees, t, as_of)
        store.upsert("signal_log", est, ["report_date"], ["model_estimate_bcf", "model_vs_consensus_bcf"])
        steps.append(("estimate_next_week", est.count(), "signal log upserted"))
    # 4. model scorecard and weekly drift on the scorecard bias
    sc = model_scorecard(corrected, actuals, as_of)
    weekly_checks = drift_monitor(
        sc.filter(F.col("lead_days").isin(1, 3, 7))
        .select(F.col("as_of_date").alias("check_date"), "model_name", "region", "lead_days",
                F.col("bias_hdd").alias("residual"))
        .unionByName(t.model_stability_log.select("check_date", "model_name", "region", "lead_days", "residual"))
        .dropDuplicates(CHECK_KEY))
    store.append_new("model_stability_log", weekly_checks.filter(F.col("check_date") == F.lit(as_of)), CHECK_KEY)
    steps.append(("score_models", sc.count(), "scorecard and weekly drift checks"))
    # 5. season tracker
    store.replace("seasonal_report", storage.seasonal_report(latest).withColumn("as_of", dated))
    steps.append(("track_season", store.read("seasonal_report", F.col("as_of") == dated).count(),
                  "seasonal report snapshot"))
    # 6. price sensitivity refit on release history
    snaps = prices.release_price_snapshots(landed.parse_minute_bars(t.landed_responses), t.futures_settles)
    release = signals.release_signal(snaps, hist, storage.same_week_percentile(latest),
                                     consensus.latest_consensus(t.consensus_weekly), weekly)
    pfit = prices.price_sensitivity_fit(prices.price_features(signals.signal_price_history(release, as_of)))
    if pfit is not None:
        prices.fit_table(spark, pfit, rounded=False).write.parquet(f"{folder}/price_sensitivity")
    steps.append(("refit_prices", pfit["n"] if pfit else 0, "price sensitivity coefficients"))
    return spark.createDataFrame(steps, "step string, rows bigint, note string")


def weekly_summary(spark: SparkSession, data_dir: str, store_root: str | None = None,
                   as_of: dt.date = DEFAULT_AS_OF, tree_rounds: int = 200) -> DataFrame:
    """The week in one row, also stored as an alert: regime, level, outlook, next estimate and model drift."""
    store = open_store(spark, data_dir, store_root, "summary")
    t, day = StoreTables(store), F.lit(as_of).cast("date")
    report = (storage.seasonal_report(storage.latest_vintage(t.storage_weekly))
              .filter((F.col("region") == "total") & (F.col("report_date") <= day))
              .orderBy(F.col("report_date").desc()).limit(1))
    week = calendar.with_release_for_week(spark.range(1).select(day.alias("as_of"), week_monday(
        F.date_add(day, 7)).alias("_monday")), "_monday", t.exchange_holidays, "_release").select(
        "as_of", friday_strictly_before(F.col("_release")).alias("next_report_date"))
    drifted = drift_job(spark, data_dir, as_of).filter((F.col("check_date") == day) & F.col("alert"))
    estimate = next_week_estimate(spark, data_dir, as_of, tree_rounds)
    summary = alerts.weekly_summary(report, estimate, week, drifted).checkpoint()
    store.append_new("alerts", summary.select(F.lit("weekly_summary").alias("kind"), F.col("as_of").cast("string")
                                              .alias("key"), "as_of", "message"), ALERT_KEY)
    return summary


def _score_next_week(spark, nxt: DataFrame, fit, trees, t, as_of: dt.date) -> DataFrame:
    feats = master.with_next_report(nxt, as_of, t.exchange_holidays)
    scored = models.ensemble_predict(feats, fit, trees)
    cons = consensus.latest_consensus(t.consensus_weekly).select(
        "report_date", F.col("mean_estimate_bcf").alias("analyst_consensus_bcf"))
    est = F.col("estimate").cast("decimal(10,3)")
    return (scored.join(cons, "report_date", "left")
            .select("report_date", F.current_timestamp().alias("generated_at"), est.alias("model_estimate_bcf"),
                    "analyst_consensus_bcf",
                    F.bround(est - F.col("analyst_consensus_bcf"), 3).cast("decimal(10,3)")
                    .alias("model_vs_consensus_bcf")))


# -- alert feed -------------------------------------------------------------------------

def alert_feed(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Release results, model drift, missing consensus, archive counts and the coming release schedule."""
    from gasgrid.plans.grid import mask_regions
    r = ReleaseInputs(spark, data_dir)
    t = r.t
    cal_all = calendar.release_calendar(spark, t.exchange_holidays, dt.date(2022, 1, 1),
                                        as_of + dt.timedelta(days=14))
    cal = cal_all.filter(F.col("release_date") <= F.lit(as_of.isoformat()).cast("date"))
    mask = mask_regions(spark, data_dir)
    f_rows = archive.archive_forecasts(t.grid_forecasts, t.regional_forecasts, mask, as_of)
    a_rows = archive.archive_actuals(t.grid_forecasts, t.regional_forecasts, mask, as_of)
    return alerts.alert_feed(
        alerts.release_alerts(r.release()),
        alerts.drift_alerts(drift_job(spark, data_dir, as_of)),
        alerts.missing_consensus_alerts(consensus.consensus_coverage(cal, t.consensus_weekly)),
        alerts.archive_alert(f_rows, a_rows, as_of),
        alerts.schedule_alerts(cal_all, as_of))

"""Scheduled jobs over a table store: a rerun on the same input changes nothing."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from gasgrid.operators import archive
from gasgrid.plans import jobs
from gasgrid.sources import landed
from gasgrid.sources.artifacts import same_values
from gasgrid.sources.store import TableStore
from gasgrid.sources.tables import SCHEMAS, read_table


def _count(spark, root, data_dir, name):
    return TableStore(spark, root, base_dir=data_dir, schemas=jobs.JOB_SCHEMAS).read(name).count()


def test_futures_rerun_is_idempotent(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    jobs.futures_daily_job(spark, sf001, store_root=root)
    first = _count(spark, root, sf001, "futures_settles")
    jobs.futures_daily_job(spark, sf001, store_root=root)
    assert _count(spark, root, sf001, "futures_settles") == first
    assert first >= spark.read.schema(SCHEMAS["futures_settles"]).parquet(
        os.path.join(sf001, "futures_settles.parquet")).count()


def test_release_day_rerun_is_idempotent(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    jobs.release_day_job(spark, sf001, store_root=root)
    counts = {n: _count(spark, root, sf001, n) for n in ["storage_weekly", "signal_log", "alerts",
                                                         "release_intraday", "data_revision_log"]}
    jobs.release_day_job(spark, sf001, store_root=root)
    assert {n: _count(spark, root, sf001, n) for n in counts} == counts


def test_files_of_an_interrupted_write_are_not_read(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    store = TableStore(spark, root, base_dir=sf001)
    rows = store.read("exchange_holidays")
    known = rows.count()
    new = rows.limit(1).withColumn("holiday_date", F.lit("1999-01-01").cast("date"))
    assert store.append_new("exchange_holidays", new, ["holiday_date"]) == 1
    # What writes leave that died before their end: a finished task, and a file that was cut off.
    part = glob.glob(f"{root}/exchange_holidays/*/*.parquet")[0]
    for folder in ("_temporary/0/task_1", "_temporary/0/_temporary/attempt_1", ".spark-staging-1/write_id=1"):
        os.makedirs(f"{root}/exchange_holidays/{folder}")
        shutil.copy(part, f"{root}/exchange_holidays/{folder}/part-0.parquet")
    assert store.append_new("exchange_holidays", new, ["holiday_date"]) == 0
    assert store.read("exchange_holidays").count() == known + 1


def test_a_key_enters_once(spark):
    """Made up: repeats inside a batch, and a batch written twice."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"), schemas=jobs.JOB_SCHEMAS)
    alert = ("model_drift", "GFS|texas|1", "m")
    rows = spark.createDataFrame([(*alert, d) for d in ("2026-03-01", "2026-03-01", "2026-03-02")],
                                 "kind string, key string, message string, as_of string")
    rows = rows.selectExpr("kind", "key", "date(as_of) as_of", "message")
    assert [store.append_new("alerts", rows, jobs.ALERT_KEY) for _ in range(2)] == [2, 0]
    assert store.read("alerts").count() == 2


def test_updates_change_named_columns_of_touched_partitions(spark):
    """Made up: two years of a log, of which one is updated."""
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    store = TableStore(spark, root, schemas=jobs.JOB_SCHEMAS)
    log = lambda *rows: spark.createDataFrame(
        rows, "day string, model_estimate_bcf int, analyst_consensus_bcf int, actual_signal int").selectExpr(
        "date(day) report_date", "model_estimate_bcf", "analyst_consensus_bcf", "actual_signal")
    keys, update = ["report_date"], ["model_estimate_bcf", "actual_signal"]
    assert store.upsert("signal_log", log(("2024-01-05", 1, 2, 1), ("2025-01-03", 3, 4, None)), keys, update) == 2
    kept = {p: os.listdir(f"{root}/signal_log/{p}") for p in ("report_year=2024",)}
    assert store.upsert("signal_log", log(("2025-01-03", None, 9, 0), ("2025-01-10", 5, 6, 1)), keys, update) == 1
    assert store.upsert("signal_log", log(("2025-01-10", 7, 7, None), ("2025-01-17", 8, 8, 1)), keys, update,
                        insert=False) == 0
    found = {str(r.report_date): (r.model_estimate_bcf, r.analyst_consensus_bcf, r.actual_signal)
             for r in store.read("signal_log").collect()}
    assert found == {"2024-01-05": (1, 2, 1), "2025-01-03": (None, 4, 0), "2025-01-10": (7, 6, None)}
    assert {p: os.listdir(f"{root}/signal_log/{p}") for p in kept} == kept


def test_landing_run_counts_and_rerun(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    first = {r.target: r for r in jobs.landing_run_job(spark, sf001, store_root=root).collect()}
    assert set(first) == set(jobs.LANDING_TARGETS)
    lr = read_table(spark, sf001, "landed_responses")
    bad = landed.quarantine(lr)
    for target, feeds in jobs.LANDING_TARGETS.items():
        assert first[target].deliveries == lr.filter(F.col("feed").isin(feeds)).count()
        assert first[target].rejected == bad.filter(F.col("feed").isin(feeds)).count()
    new = landed.storage_report_ingest(lr, read_table(spark, sf001, "storage_weekly")).count()
    assert first["storage_weekly"].inserted == new > 0 < first["release_snapshots"].inserted
    store = TableStore(spark, root, base_dir=sf001, schemas=jobs.JOB_SCHEMAS)
    names = ["storage_weekly", "release_intraday", "quarantined_deliveries", "data_revision_log"]
    before = {n: sorted(map(str, store.read(n).collect())) for n in names}
    assert len(before["quarantined_deliveries"]) == bad.count()
    again = jobs.landing_run_job(spark, sf001, store_root=root).collect()
    assert [r.inserted for r in again] == [0] * 5
    assert {n: sorted(map(str, store.read(n).collect())) for n in names} == before


def test_signal_log_keeps_first_consensus_and_known_weeks(spark, sf001, tmp_path):
    """The stored tables with a later estimate for one logged week, and estimates for few weeks."""
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    log = {r.report_date: r for r in jobs.signal_log_job(spark, sf001, store_root=root).collect()}
    estimates = read_table(spark, sf001, "estimate_log")
    assert len(log) == estimates.select("report_date").distinct().count()
    assert any(r.actual_signal is None for r in log.values()) and any(r.signal_correct for r in log.values())
    week = max(w for w, r in log.items() if r.directional_signal and r.actual_signal is not None)
    later = (estimates.filter(F.col("report_date") == F.lit(week)).limit(1)
             .withColumn("generated_at", F.expr("timestamp'2027-01-01'")).withColumn("model_estimate_bcf", F.lit(None)))
    folder = tmp_path / "tables"
    folder.mkdir()
    for path in glob.glob(f"{sf001}/*.parquet"):
        if "estimate_log" not in path:
            os.symlink(path, folder / os.path.basename(path))
    later.select(*[F.col(f.name).cast(f.dataType) for f in estimates.schema]).write.parquet(
        f"{folder}/estimate_log.parquet")
    again = {r.report_date: r for r in jobs.signal_log_job(spark, str(folder), store_root=root).collect()}
    assert set(again) == set(log)                        # other weeks stay, moves add none
    assert {w: r for w, r in again.items() if w != week} == {w: r for w, r in log.items() if w != week}
    old, new = log[week].asDict(), again[week].asDict()
    changed = {"model_estimate_bcf", "directional_signal", "confidence_score", "signal_correct"}
    assert all(new[c] is None for c in changed)
    assert all(new[c] == old[c] is not None for c in set(old) - changed)


def test_archived_and_young_runs_make_the_current_grid(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    day = jobs.DEFAULT_AS_OF
    first = jobs.weather_archive_job(spark, sf001, store_root=root, as_of=day).collect()
    store = TableStore(spark, root, base_dir=sf001, schemas=jobs.JOB_SCHEMAS)
    plan = store.read("archived_grid", jobs.old_runs(day))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan
    given = read_table(spark, sf001, "grid_forecasts")
    want = archive.retention_tiers(archive.dedup_hot_tier(given, day), day)
    assert same_values(jobs.current_grid(store, day).select(want.columns), want)
    again = jobs.weather_archive_job(spark, sf001, store_root=root, as_of=day).collect()
    assert sum(r.forecast_rows for r in again) == 0 <= sum(r.forecast_rows for r in first)
    assert same_values(jobs.current_grid(store, day).select(want.columns), want)


def test_drift_needs_the_last_settle(spark):
    """Made up: the settle of the day before the release is missing."""
    from gasgrid.operators.prices import with_pre_release_drift
    snaps = spark.sql("select date'2026-03-05' trade_date, cast(3.1 as decimal(8,4)) price_t_minus_5min "
                      "union all select date'2026-03-04', cast(3.1 as decimal(8,4))")
    settles = spark.sql("select date'2026-03-04' trade_date, cast(null as decimal(8,4)) front_month_settle "
                        "union all select date'2026-03-03', cast(3.0 as decimal(8,4))")
    found = {str(r.trade_date): r.pre_release_drift for r in with_pre_release_drift(snaps, settles).collect()}
    assert found["2026-03-05"] is None and float(found["2026-03-04"]) == 0.1

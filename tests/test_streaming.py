"""Each stream equals its batch twin over several micro-batches, replays and a restart."""

import datetime as dt
import glob
import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from gasgrid.operators import accuracy, bias, grid
from gasgrid.plans import grid as grid_plans
from gasgrid.sources import landed
from gasgrid.sources.tables import read_table
from gasgrid.streaming import feeds, weather
from tests.oracle import _norm


def _land(df, order_col, n, folder, start=0):
    """Write ``df`` as ``n`` files in ``order_col`` order, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    chunked = df.withColumn("_chunk", F.ntile(n).over(Window.orderBy(order_col)))
    scratch = tempfile.mkdtemp(prefix="chunks-", dir="/tmp")
    for i in range(1, n + 1):
        out = f"{scratch}/{i}"
        chunked.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(out)
        part = glob.glob(f"{out}/part-*.parquet")[0]
        target = f"{folder}/{start + i:04d}.parquet"
        shutil.copyfile(part, target)
        os.utime(target, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


def _rows(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=str)


def test_landed_dedup_stream_equals_batch_with_restart(spark, sf001):
    src = read_table(spark, sf001, "landed_responses").filter(F.col("feed") != "minute_bar")
    # a replay (same instant) and a retry hours later of existing deliveries
    replay = src.limit(20)
    retry = src.limit(10).withColumn("published_at", F.col("published_at") + F.expr("INTERVAL 5 HOURS"))
    rows = src.unionByName(replay).unionByName(retry)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early = rows.filter(F.col("published_at") < F.lit("2026-02-15").cast("timestamp"))
    late = rows.filter(F.col("published_at") >= F.lit("2026-02-15").cast("timestamp"))
    _land(early, "published_at", 3, f"{run}/src")
    feeds.stream_landed_dedup(spark, f"{run}/src", f"{run}/sink", f"{run}/cp", max_files=1)
    # stop, land more files, restart from the checkpoint
    _land(late, "published_at", 3, f"{run}/src", start=3)
    got = feeds.stream_landed_dedup(spark, f"{run}/src", f"{run}/sink", f"{run}/cp", max_files=1)
    cols = ["request_date", "feed", "series_id", "published_at", "body"]
    assert _rows(got, cols) == _rows(feeds.landed_dedup_batch(rows), cols)


def test_storage_revision_stream_equals_batch(spark, sf001):
    lr = read_table(spark, sf001, "landed_responses").filter(F.col("feed") == "storage")
    stored = read_table(spark, sf001, "storage_weekly")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(lr.unionByName(lr.limit(5)), "published_at", 4, f"{run}/src")
    got = feeds.stream_storage_revisions(spark, f"{run}/src", stored, f"{run}/sink", f"{run}/cp", max_files=1)
    want = feeds.storage_revisions_batch(lr, stored)
    cols = ["kind", "report_date", "region", "published_at", "field_name", "value", "revision_number"]
    assert _rows(got, cols) == _rows(want, cols)
    assert got.filter(F.col("kind") == "vintage").count() == landed.storage_report_ingest(lr, stored).count()


def test_late_vintage_moves_later_ones_up(spark):
    """Made up: three vintages of one week in one batch, and one by one with the first of them last."""
    from tests.test_landed import LANDED, STORED_STORAGE, _storage_body
    times = [dt.datetime(2025, 1, 9, h) for h in (15, 17, 19)]
    rows = spark.createDataFrame([(dt.date(2025, 1, 9), "storage", "STG-TOTAL-W", t, _storage_body("2025-01-03", str(i)))
                                  for i, t in enumerate(times)], LANDED)
    stored = spark.createDataFrame([], STORED_STORAGE).selectExpr("*", *(
        f"cast(null as decimal(10,3)) {c}" for c in ("net_change_bcf", "five_year_avg_bcf", "year_ago_bcf")))
    want = _rows(feeds.storage_revisions_batch(rows, stored), ["published_at", "value", "revision_number"])
    assert [r[2] for r in want] == [0, 1, 2]
    for batches in ([times], [times[1:2], times[2:], times[:1]]):
        run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for i, batch in enumerate(batches):
            _land(rows.filter(F.col("published_at").isin(batch)), "published_at", 1, f"{run}/src", start=i)
        got = feeds.stream_storage_revisions(spark, f"{run}/src", stored, f"{run}/sink", f"{run}/cp", max_files=1)
        assert _rows(got, ["published_at", "value", "revision_number"]) == want


def test_rolling_bias_stream_equals_batch(spark, sf001):
    rf = (read_table(spark, sf001, "regional_forecasts")
          .filter(F.col("region").isin("texas") & F.col("model_name").isin("GFS", "AIFS", "ACTUAL")
                  & (F.col("forecast_date") >= F.lit("2025-12-01").cast("date"))))
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(rf, "forecast_date", 4, f"{run}/src")
    got = weather.stream_rolling_bias(spark, f"{run}/src", f"{run}/landing", f"{run}/sink", f"{run}/cp",
                                      max_files=1)
    want = bias.rolling_bias(bias.forecast_rows(rf), bias.actual_rows(rf))
    cols = ["model_name", "region", "lead_days", "forecast_date", "bias_hdd", "bias_cdd", "n_errors"]
    g, w = _rows(got, cols), _rows(want, cols)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert a[:4] == b[:4] and a[6] == b[6]
        assert abs(a[4] - b[4]) < 1e-9 and abs(a[5] - b[5]) < 1e-9


def test_drift_stream_equals_batch(spark):
    start = dt.date(2025, 1, 1)
    vals = [0.1 if i % 2 == 0 else -0.1 for i in range(30)] + [5, 5, 5, 0, 0]
    rows = [(start + dt.timedelta(days=i), m, "texas", 1, float(v) * (1 if m == "AIFS" else 2), 1)
            for m in ("AIFS", "EURO_HRES") for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, weather.RESIDUAL_SCHEMA)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # One residual of the unusual days lands after everything else.
    late = F.col("check_date") == F.lit(start + dt.timedelta(days=31))
    _land(df.filter(~late), "check_date", 3, f"{run}/src")
    _land(df.filter(late), "check_date", 1, f"{run}/src", start=3)
    got = weather.stream_drift_monitor(spark, f"{run}/src", f"{run}/landing", f"{run}/sink", f"{run}/cp",
                                       max_files=1)
    want = accuracy.drift_monitor(df)
    cols = ["check_date", "model_name", "region", "lead_days", "z_score", "streak", "alert", "recommended_window"]
    assert _rows(got, cols) == _rows(want, cols)
    assert got.filter("alert").count() == want.filter("alert").count() > 0


def test_regional_rollup_stream_counts_late_rows(spark, sf001):
    g = read_table(spark, sf001, "grid_forecasts")
    runs = [r[0] for r in g.select("forecast_init_date").distinct().orderBy("forecast_init_date").limit(3).collect()]
    rows = g.filter(F.col("forecast_init_date").isin(runs))
    mask = grid_plans.mask_regions(spark, sf001)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # arrival order by ingest_seq; the last file re-lands cells of the first run late
    _land(rows, "ingest_seq", 3, f"{run}/src")
    late = rows.filter(F.col("forecast_init_date") == runs[0]).withColumn("ingest_seq", F.col("ingest_seq") + 10**9) \
        .withColumn("hdd_raw", (F.col("hdd_raw") + F.lit(1)).cast("decimal(6,2)"))
    # ... and all cells of one field of the second run again without values: its rows go
    field = rows.filter(F.col("forecast_init_date") == runs[1]).select(
        "model_name", "forecast_init_date", "valid_date", "lead_days").orderBy("model_name", "valid_date").limit(1)
    emptied = rows.join(field, field.columns, "left_semi").select(rows.columns).withColumns({
        "ingest_seq": F.col("ingest_seq") + 10**9, "hdd_raw": F.lit(None).cast("decimal(6,2)"),
        "cdd_raw": F.lit(None).cast("decimal(6,2)")})
    before = grid.regional_degree_days(rows, mask).count()
    late = late.unionByName(emptied)
    _land(late, "ingest_seq", 1, f"{run}/src", start=3)
    got = weather.stream_regional_rollup(spark, f"{run}/src", mask, f"{run}/landing", f"{run}/sink", f"{run}/cp",
                                         max_files=1)
    want = grid.regional_degree_days(rows.unionByName(late), mask)
    cols = weather.ROLLUP_KEY + ["seasonal_mask", "pop_weighted_hdd", "pop_weighted_cdd"]
    g1, w1 = _rows(got, cols), _rows(want, cols)
    assert before > len(g1) == len(w1) > 0
    for a, b in zip(g1, w1):
        assert a[:7] == b[:7] and abs(a[7] - b[7]) < 1e-9 and abs(a[8] - b[8]) < 1e-9


def test_landed_run_is_shared_by_tasks(spark, sf001):
    """Made up: one file holds one field of 2,000 cells that landed three times."""
    t = dt.datetime(2026, 2, 10)
    rows = grid.cell_grid(spark).limit(2000).crossJoin(spark.range(1, 4)).select(
        F.lit(t).alias("time"), F.lit(t).alias("forecast_init_date"), F.lit(t.date()).alias("valid_date"),
        F.lit(1).alias("lead_days"), F.lit("GFS").alias("model_name"),
        *(F.col(c).cast("decimal(6,3)").alias(c) for c in ("latitude", "longitude")),
        F.col("id").cast("decimal(6,2)").alias("hdd_raw"), F.lit(0).cast("decimal(6,2)").alias("cdd_raw"),
        F.col("id").alias("ingest_seq"))
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(rows, "ingest_seq", 1, f"{run}/src")
    got = weather.stream_regional_rollup(spark, f"{run}/src", grid_plans.mask_regions(spark, sf001), f"{run}/landing",
                                         f"{run}/sink", f"{run}/cp")
    assert {round(r.pop_weighted_hdd, 9) for r in got.collect()} == {3}
    shares = [r["count"] for r in spark.read.parquet(f"{run}/landing").groupBy(F.input_file_name()).count().collect()]
    assert sum(shares) == 6000 and max(shares) < 3000

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from gasgrid.operators import grid
from gasgrid.plans import grid as plans
from gasgrid.plans import jobs
from gasgrid.plans.inputs import Tables
from gasgrid.sources import artifacts, decoded
from tests.oracle import assert_same


@pytest.mark.parametrize("name", [
    "demand_weight_mask", "grid_regions", "regional_degree_days", "grid_mean_degree_days",
    "archive_candidates", "retention_tiers", "dedup_hot_tier", "grid_error_map",
])
def test_grid_matches_sql(spark, sf01, name):
    df = getattr(plans, name)(spark, sf01)
    assert_same(df, getattr(plans, name.upper() + "_SQL"), sf01, tol=1e-9)


def test_mask_sums_to_one(spark, sf001):
    m = plans.demand_weight_mask(spark, sf001)
    r = m.agg(F.count("*").alias("n"), F.sum("winter_weight").alias("w"), F.sum("summer_weight").alias("s")).first()
    assert r.n == grid.N_CELLS
    assert abs(r.w - 1) < 1e-9 and abs(r.s - 1) < 1e-9


def test_weighting_clamps_per_cell(spark):
    # two equally weighted cells at 55 F and 75 F: HDD 5 and CDD 5, not 0 and 0
    cells = grid.cell_grid(spark)
    w = 1.0 / grid.N_CELLS
    mask = cells.withColumn("winter_weight", F.lit(w)).withColumn("summer_weight", F.lit(w))
    init = dt.datetime(2025, 1, 10, 0, 0)
    temps = mask.select("latitude", "longitude", "lat_idx").withColumn(
        "t2m_fahrenheit", F.when(F.col("lat_idx") % 2 == 0, F.lit(55.0)).otherwise(F.lit(75.0)))
    n_even = 53 * 237
    g = (temps.select(F.lit(init).alias("time"), F.lit(init).alias("forecast_init_date"),
                      F.lit(init.date()).alias("valid_date"), F.lit(1).alias("lead_days"),
                      F.lit("GFS").alias("model_name"),
                      F.col("latitude").cast("decimal(6,3)").alias("latitude"),
                      F.col("longitude").cast("decimal(6,3)").alias("longitude"),
                      F.col("t2m_fahrenheit").cast("decimal(6,2)").alias("t2m_fahrenheit"),
                      F.lit(1).cast("long").alias("ingest_seq")))
    r = grid.full_grid_weighted_degree_days(g, mask).collect()
    assert len(r) == 1 and r[0].accepted and r[0].seasonal_mask == "winter"
    assert abs(r[0].weighted_hdd - 10 * n_even * w) < 1e-9
    assert abs(r[0].weighted_cdd - 10 * (grid.N_CELLS - n_even) * w) < 1e-9
    # a field missing one cell is rejected
    rest = g.filter(~((F.col("latitude") == 24) & (F.col("longitude") == -125)))
    assert [r.accepted for r in grid.full_grid_weighted_degree_days(rest, mask).collect()] == [False]


def test_field_check_says_what_is_wrong(spark):
    """Made up: one whole field, copied to models that each have another fault."""
    init = dt.datetime(2025, 1, 10)
    whole = grid.cell_grid(spark).select(
        F.lit(init).alias("time"), F.lit(init).alias("forecast_init_date"), F.lit(init.date()).alias("valid_date"),
        F.lit(1).alias("lead_days"), F.col("latitude").cast("decimal(6,3)").alias("latitude"),
        F.col("longitude").cast("decimal(6,3)").alias("longitude"),
        F.lit("50.00").cast("decimal(6,2)").alias("t2m_fahrenheit"), F.lit(1).cast("long").alias("ingest_seq"))
    corner = (F.col("latitude") == 24) & (F.col("longitude") <= -124.75)             # two cells
    named = lambda rows, name: rows.withColumn("model_name", F.lit(name))
    some = whole.filter(corner)
    off = some.withColumn("latitude", F.lit("24.100").cast("decimal(6,3)"))
    outside = some.withColumn("latitude", F.lit("50.250").cast("decimal(6,3)"))
    later = lambda hours: some.withColumn("time", F.col("time") + F.make_dt_interval(hours=F.lit(hours)))
    empty = some.withColumn("t2m_fahrenheit", F.lit(None).cast("decimal(6,2)")).withColumn("ingest_seq", F.lit(2).cast("long"))
    fields = [
        named(whole, "whole"), named(whole.filter(~corner), "missing"),
        named(whole.unionByName(off).unionByName(outside), "off_grid"),
        # The same two cells at three times of the day: two cells repeat, not four.
        named(whole.unionByName(later(6)).unionByName(later(12)), "repeated"), named(whole.unionByName(empty), "empty"),
        # Written twice, and landed again later: no repeat.
        named(whole.unionByName(some).unionByName(some.withColumn("ingest_seq", F.lit(7).cast("long"))), "landed_again")]
    rows = fields[0]
    for f in fields[1:]:
        rows = rows.unionByName(f)
    found = {r.model_name: tuple(r[c] for c in [*grid.FIELD_FAULTS, "accepted"]) for r in grid.field_check(rows).collect()}
    assert found == {"whole": (0, 0, 0, 0, True), "missing": (2, 0, 0, 0, False), "off_grid": (0, 0, 4, 0, True),
                     "repeated": (0, 2, 0, 0, False), "empty": (0, 0, 0, 2, False), "landed_again": (0, 0, 0, 0, True)}


CELLS = ("model_name string, forecast_init_date timestamp, valid_date date, lead_days int, time timestamp, "
         "latitude decimal(6,3), longitude decimal(6,3), t2m_fahrenheit decimal(6,2), ingest_seq long")


def test_fields_of_one_time_are_read_once(spark):
    """Made up: a few cells of a field, one of them landed twice."""
    t = dt.datetime(2026, 1, 5)
    rows = spark.createDataFrame([("GFS", t, t.date(), 0, t, D(24 + i % 5), D("-90"), D(50), i) for i in range(6)], CELLS)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    found = grid.field_check(rows.mapInArrow(counted, rows.schema)).collect()
    assert [(r.missing_cells, r.repeated_cells) for r in found] == [(grid.N_CELLS - 5, 0)]
    assert read.value == 6


def test_field_check_hands_on_no_temperatures(spark, sf001, monkeypatch):
    plans_seen = []

    def seen(df, *_):
        plans_seen.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", seen)
    grid.field_check(Tables(spark, sf001).grid_forecasts)
    dealt_out = plans_seen[0].split("RepartitionByExpression")[1].splitlines()[1]
    assert "isnull(t2m_fahrenheit" in dealt_out
    assert dealt_out.count("t2m_fahrenheit") == 1


def test_cells_of_unnamed_fields_and_times(spark):
    """Made up: cells at several times or at none, in fields with and without a whole key."""
    t = dt.datetime(2026, 1, 5)
    times = [t, t + dt.timedelta(hours=6), None]
    keys = [("GFS", t, 0), ("GFS", t, None), ("GFS", None, 0), (None, t, 0)]
    rows = [(model, run, t.date(), lead, time, D(24 + i), D("-90"), D(50), 1)
            for i, (model, run, lead) in enumerate(keys) for time in times]
    rows += [("AIFS", t, t.date(), 0, time, D(24), D("-90"), D(50), 1) for time in times[1:]]
    rows += [("OFF", t, t.date(), 0, time, D(24), None, None, 1) for time in times]
    found = {(r.model_name, r.forecast_init_date, r.lead_days):
             (grid.N_CELLS - r.missing_cells, r.repeated_cells, r.off_grid_rows)
             for r in grid.field_check(spark.createDataFrame(rows, CELLS)).collect()}
    assert found == {("GFS", t, 0): (1, 1, 0), ("GFS", t, None): (1, 0, 0), ("GFS", None, 0): (1, 0, 0),
                     (None, t, 0): (1, 0, 0), ("AIFS", t, 0): (1, 1, 0), ("OFF", t, 0): (0, 0, 3)}


def test_rejected_fields_are_stored_and_reported(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    found = jobs.grid_field_check(spark, sf001, store_root=root)
    rejected = found.filter("not accepted").count()
    assert found.count() == spark.read.parquet(f"{sf001}/grid_forecasts.parquet").select(*grid.FIELD_KEY).distinct().count()
    jobs.full_grid_weighted_degree_days(spark, sf001, store_root=root)      # reports the same fields
    store = jobs.open_store(spark, sf001, root)
    assert store.read("rejected_fields").count() == store.read("alerts").count() == rejected > 0


def test_decoded_field_ingest(spark):
    lats = [55.0 - 0.25 * i for i in range(141)]
    lons = [228.0 + 0.25 * j for j in range(297)]
    temp = [[283.15 if (i + j) % 8 == 0 else float("nan") for j in range(297)] for i in range(141)]
    df = spark.createDataFrame(
        [("GFS", dt.datetime(2026, 3, 26, 14, 10), 24, lats, lons, temp)],
        "model_name string, requested_at timestamp, forecast_hour int, latitudes array<double>, "
        "longitudes array<double>, t2m_kelvin array<array<double>>")
    out = decoded.grid_rows(df)
    rows = out.collect()
    assert rows, "cells inside the box are kept"
    r = rows[0]
    assert r.forecast_init_date == dt.datetime(2026, 3, 26, 12, 0)
    assert r.time == dt.datetime(2026, 3, 27, 12, 0) and r.lead_days == 1
    assert all(24 <= float(x.latitude) <= 50 and -125 <= float(x.longitude) <= -66 for x in rows)
    lat_idx = {round((55.0 - float(x.latitude)) / 0.25) for x in rows}
    assert all(i % 4 == 0 for i in lat_idx)
    good = [x for x in rows if x.t2m_celsius is not None]
    assert good and float(good[0].t2m_fahrenheit) == 50.0 and float(good[0].hdd_raw) == 15.0
    bad = [x for x in rows if x.t2m_celsius is None]
    assert bad and bad[0].hdd_raw is None


def test_error_map_pairs_the_last_written_forecast_and_observation(spark):
    t = dt.datetime(2026, 1, 5, 12)
    cell = (D("30.000"), D("-90.000"))
    rows = [("ACTUAL", t, 0, *cell, D("40.00"), 1), ("ACTUAL", t, 0, *cell, D("50.00"), 2),
            ("GFS", t - dt.timedelta(days=1), 1, *cell, D("99.00"), 3),
            ("GFS", t - dt.timedelta(days=1), 1, *cell, D("52.00"), 4),            # landed again
            ("GFS", t - dt.timedelta(hours=36), 1, *cell, D("49.00"), 5),
            ("GFS", t - dt.timedelta(days=2), 2, *cell, None, 6),
            ("AIFS", t, 1, D("30.250"), cell[1], D("52.00"), 7)]                  # no observation
    cells = spark.createDataFrame(
        [(m, run, t, t.date(), *rest) for m, run, *rest in rows],
        "model_name string, forecast_init_date timestamp, time timestamp, valid_date date, lead_days int, "
        "latitude decimal(6,3), longitude decimal(6,3), t2m_fahrenheit decimal(6,2), ingest_seq long")
    found = grid.grid_error_map(cells).collect()
    assert [(r.model_name, r.lead_days, r.n, r.mean_error, r.mae) for r in found] == [("GFS", 1, 2, 0.5, 1.5)]


def test_error_map_does_not_sort_forecasts_to_pair_them(spark, sf001, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")      # as if there were many observations
    try:
        plans.grid_error_map(spark, sf001).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_run_landed_many_times_is_shared_by_tasks(spark):
    """Made up: one field of 2,000 cells that landed five times."""
    t = dt.datetime(2026, 2, 10)
    cells = grid.cell_grid(spark).limit(2000).select(
        F.lit("GFS").alias("model_name"), F.lit(t).alias("forecast_init_date"), F.lit(t).alias("time"),
        F.col("latitude").cast("decimal(6,3)").alias("latitude"), F.col("longitude").cast("decimal(6,3)").alias("longitude"))
    landed = cells.crossJoin(spark.range(1, 6).select(F.col("id").alias("ingest_seq")))
    shares = grid.dedupe_cells(landed).groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.min("ingest_seq").alias("first")).collect()
    assert sum(r.n for r in shares) == 2000 and {r.first for r in shares} == {5}
    assert max(r.n for r in shares) < 1000


def test_mask_is_built_once(spark, sf001, monkeypatch):
    first = plans.demand_weight_mask(spark, sf001)
    built = []
    monkeypatch.setattr(artifacts, "demand_weight_mask", lambda *a: built.append(1) or grid.demand_weight_mask(*a))
    again = plans.demand_weight_mask(spark, sf001)
    assert not built and artifacts.same_values(first, again)
    # Other centres get a mask of their own.
    t = Tables(spark, sf001)
    other = artifacts.stored_mask(spark, t.demand_centres.withColumn("demand_weight", F.col("latitude")), t.weather_regions)
    assert built and not artifacts.same_values(first, other)

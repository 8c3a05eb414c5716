"""The 0.25-degree forecast grid: demand-weight masks, region membership and rollups.

The raw grid is the large table; everything here reduces it in one pass:

1. Deduplicate: keep the last-written row (highest ``ingest_seq``) per model,
   run, valid time and cell. Rows are dealt out by field and part of the grid,
   so each task sorts a small share, also of a run that landed many times.
2. Join each cell to its demand weights and regions. The mask has one row per
   cell and region of a fixed 105 x 237 grid, whatever the data volume, so it
   is broadcast after a size check.
3. One partial + final aggregate per field and region.

The mask itself is a fixed-size computation (24,885 cells) with a Gaussian
kernel summed over the demand centres, written as a matrix product of
per-axis kernel factors (see ``demand_weight_mask``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gasgrid.functions.calendar import MASK_WINTER_MONTHS, in_months
from gasgrid.session import shared_dir
from gasgrid.sources.store import same_key
from gasgrid.sources.tables import broadcast_if_small

# Forecast box: 24..50 N, -125..-66 E at 0.25 degrees.
LAT0, LON0, STEP = 24.0, -125.0, 0.25
N_LAT, N_LON = 105, 237
N_CELLS = N_LAT * N_LON
# Weather regions that the daily rollups are written for.
WRITTEN_REGIONS = ["national", "midwest", "northeast", "texas", "southeast"]
# Multiplier used when a centre's region has no multiplier for the season.
DEFAULT_MULTIPLIER = 0.1
FIELD_KEY = ["model_name", "forecast_init_date", "valid_date", "lead_days"]
CELL_KEY = ["model_name", "forecast_init_date", "time", "latitude", "longitude"]


def cell_grid(spark: SparkSession) -> DataFrame:
    """One row per cell of the forecast box with integer indices and coordinates."""
    ids = spark.range(N_CELLS)
    lat_idx = (F.col("id") / N_LON).cast("int")
    lon_idx = (F.col("id") % N_LON).cast("int")
    return ids.select(lat_idx.alias("lat_idx"), lon_idx.alias("lon_idx")).select(
        "lat_idx", "lon_idx",
        (F.lit(LAT0) + F.lit(STEP) * F.col("lat_idx")).alias("latitude"),
        (F.lit(LON0) + F.lit(STEP) * F.col("lon_idx")).alias("longitude"))


def _centre_weights(centres: DataFrame, regions: DataFrame) -> DataFrame:
    """Each demand centre with its winter and summer weight (demand x season multiplier)."""
    mult = regions.select(F.col("region").alias("region_label"), "winter_multiplier", "summer_multiplier")
    return (centres.join(broadcast_if_small(mult, 1_000), "region_label", "left")
            .select("centre_name", "latitude", "longitude",
                    (F.col("demand_weight") * F.coalesce("winter_multiplier", F.lit(DEFAULT_MULTIPLIER))).alias("ww"),
                    (F.col("demand_weight") * F.coalesce("summer_multiplier", F.lit(DEFAULT_MULTIPLIER))).alias("ws")))


def _axis_factors(centres: DataFrame, coord: str, origin: float, n: int, idx: str, sigma: float) -> DataFrame:
    """exp(-(cell - centre)^2 / (2 sigma^2)) along one axis, per centre and cell index."""
    cell = F.lit(origin) + F.lit(STEP) * F.col(idx)
    d = cell - F.col(coord)
    return (centres.select("centre_name", coord, "ww", "ws", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(idx))
            .select("centre_name", "ww", "ws", idx, F.exp(-(d * d) / F.lit(2.0 * sigma * sigma)).alias(f"_f{idx}")))


def demand_weight_mask(spark: SparkSession, centres: DataFrame, regions: DataFrame,
                       sigma: float = 3.0) -> DataFrame:
    """Winter and summer demand weights per cell, each season summing to 1.

    The Gaussian kernel factors into a latitude and a longitude term, so the raw
    weights are the matrix product of a (latitude x centre) and a (centre x
    longitude) factor table: an equi-join on the centre and one grouped sum per
    cell. The work is fixed by the grid (105 x 237 cells) times the number of
    centres, whatever the forecast volume; the mask is checkpointed to the
    shared folder and the season totals are read back as two scalars.
    """
    cw = _centre_weights(centres, regions)
    lat_f = _axis_factors(cw, "latitude", LAT0, N_LAT, "lat_idx", sigma)
    lon_f = _axis_factors(cw.select("centre_name", "longitude", F.lit(0.0).alias("ww"), F.lit(0.0).alias("ws")),
                          "longitude", LON0, N_LON, "lon_idx", sigma).drop("ww", "ws")
    shared_dir(spark)
    k = F.col("_flat_idx") * F.col("_flon_idx")
    raw = (lat_f.join(lon_f, "centre_name")
           .groupBy("lat_idx", "lon_idx")
           .agg(F.sum(F.col("ww") * k).alias("_rw"), F.sum(F.col("ws") * k).alias("_rs"))
           .select("lat_idx", "lon_idx",
                   (F.lit(LAT0) + F.lit(STEP) * F.col("lat_idx")).alias("latitude"),
                   (F.lit(LON0) + F.lit(STEP) * F.col("lon_idx")).alias("longitude"),
                   "_rw", "_rs")
           .checkpoint(eager=True))
    tot = raw.agg(F.sum("_rw").alias("w"), F.sum("_rs").alias("s")).first()
    return raw.select("lat_idx", "lon_idx", "latitude", "longitude",
                      (F.col("_rw") / F.lit(tot["w"])).alias("winter_weight"),
                      (F.col("_rs") / F.lit(tot["s"])).alias("summer_weight"))


def grid_regions(cells: DataFrame, regions: DataFrame) -> DataFrame:
    """Range join of cells to region boxes; bounds inclusive, a cell may be in several.

    Every column of ``cells`` is kept, with ``region`` added.
    """
    boxes = broadcast_if_small(regions.select("region", "lat_min", "lat_max", "lon_min", "lon_max"), 1_000)
    cond = (F.col("latitude").between(F.col("lat_min"), F.col("lat_max"))
            & F.col("longitude").between(F.col("lon_min"), F.col("lon_max")))
    return cells.join(boxes, cond, "inner").select(*cells.columns, "region")


# Rows of the mask per cell and region up to which the rollups broadcast it (about 40 bytes each).
BROADCAST_MASK_ROWS = 1_600_000


def mask_by_region(mask: DataFrame, regions: DataFrame, names: list[str] = WRITTEN_REGIONS) -> DataFrame:
    """Mask weights per cell and region, keyed by the stored decimal coordinates."""
    wanted = regions.filter(F.col("region").isin(names))
    member = grid_regions(mask.select("latitude", "longitude", "winter_weight", "summer_weight"), wanted)
    return (member.select(F.col("latitude").cast("decimal(6,3)").alias("latitude"),
                    F.col("longitude").cast("decimal(6,3)").alias("longitude"),
                    "region", "winter_weight", "summer_weight"))


# Tasks that share the raw grid at least, however few the session asks for. Up to 200, Spark hands rows on
# without holding them in memory.
GRID_TASKS = 200


def spread_cells(grid: DataFrame, parts: int, *keys: str) -> DataFrame:
    """Rows dealt out by ``keys`` and, within them, by cell into ``parts``; ``_part`` numbers the shares.

    A run that landed again and again so never meets in one task.
    """
    tasks = max(GRID_TASKS, int(grid.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    part = F.xxhash64(*keys, F.pmod(F.xxhash64("latitude", "longitude"), F.lit(parts)))
    return grid.withColumn("_part", part).repartition(tasks, "_part")


def dedupe_cells(grid: DataFrame) -> DataFrame:
    """Last-written row per model, run, valid time and cell (highest ingest_seq).

    Rows equal in ingest_seq are copies, so any of them will do. Nearly all cells differ, so rows are dealt out
    first and sorted in small shares: a map of all cells of a large file would take many times its size. Most
    cells of a field stay together, which keeps later sums per field short.
    """
    last = Window.partitionBy("_part", *CELL_KEY).orderBy(F.desc("ingest_seq"))
    rows = spread_cells(grid, 8, "model_name", "forecast_init_date", "time")
    return rows.withColumn("_copy", F.row_number().over(last)).filter("_copy = 1").select(*grid.columns)


def run_season(ts: Column) -> Column:
    return F.when(in_months(ts, MASK_WINTER_MONTHS), F.lit("winter")).otherwise(F.lit("summer"))


def weighted_rollup(cells: DataFrame, mask_regions: DataFrame, season: Column, keys: list[str]) -> DataFrame:
    """Weighted HDD and CDD per ``keys`` and region over cells with a non-NULL HDD.

    sum(w * hdd) / sum(w), with a NULL CDD counted as 0 over the same cells;
    a zero total weight gives 0.
    """
    m = broadcast_if_small(mask_regions, BROADCAST_MASK_ROWS)
    w = F.when(F.col("seasonal_mask") == "winter", F.col("winter_weight")).otherwise(F.col("summer_weight"))
    joined = (cells.filter(F.col("hdd_raw").isNotNull())
              .withColumn("seasonal_mask", season)
              .join(m, ["latitude", "longitude"], "inner")
              .withColumn("_w", w))
    agg = joined.groupBy(*keys, "region", "seasonal_mask").agg(
        F.sum(F.col("_w") * F.col("hdd_raw").cast("double")).alias("_wh"),
        F.sum(F.col("_w") * F.coalesce(F.col("cdd_raw").cast("double"), F.lit(0.0))).alias("_wc"),
        F.sum("_w").alias("_sw"))
    safe = F.when(F.col("_sw") != 0, F.col("_sw"))
    return (agg.withColumn("pop_weighted_hdd", F.coalesce(F.col("_wh") / safe, F.lit(0.0)))
            .withColumn("pop_weighted_cdd", F.coalesce(F.col("_wc") / safe, F.lit(0.0)))
            .drop("_wh", "_wc", "_sw"))


def regional_degree_days(grid: DataFrame, mask_regions: DataFrame) -> DataFrame:
    """Demand-weighted degree days per model run, valid date, lead and weather region."""
    cells = dedupe_cells(grid.select(*CELL_KEY, "valid_date", "lead_days", "hdd_raw", "cdd_raw", "ingest_seq"))
    out = weighted_rollup(cells, mask_regions, run_season(F.col("forecast_init_date")), FIELD_KEY)
    return out.select(F.to_date("forecast_init_date").alias("forecast_date"),
                      F.hour("forecast_init_date").alias("init_hour"), "valid_date", "lead_days",
                      "model_name", "region", "seasonal_mask", "pop_weighted_hdd", "pop_weighted_cdd")


def cell_number(latitude: Column, longitude: Column) -> Column:
    """Number of a mask cell from 0, or NULL at any other position. Coordinates have three decimals."""
    lat = (latitude * 1000).cast("int") - int(1000 * LAT0)
    lon = (longitude * 1000).cast("int") - int(1000 * LON0)
    step = int(1000 * STEP)
    on_grid = (lat % step == 0) & (lon % step == 0) & lat.between(0, step * (N_LAT - 1)) & lon.between(
        0, step * (N_LON - 1))
    return F.when(on_grid, (lat / step).cast("int") * N_LON + (lon / step).cast("int"))


FIELD_FAULTS = ["missing_cells", "repeated_cells", "off_grid_rows", "null_temperatures"]


def numbered(cells: DataFrame) -> DataFrame:
    return cells.withColumn("_cell", cell_number(F.col("latitude"), F.col("longitude")))


def count_cells(rows: DataFrame, fields: DataFrame) -> DataFrame:
    """Different mask cells of ``fields`` and how many of them repeat, counted cell by cell.

    Only the runs of these fields are read. Nothing repeats in a field whose key has a NULL: its rows may
    belong to several fields.
    """
    run = ["model_name", "forecast_init_date"]
    runs = broadcast_if_small(fields.select(*run).distinct())
    cells = numbered(dedupe_cells(rows.alias("g").join(runs.alias("r"), same_key(run, "g", "r"), "left_semi")))
    named = F.lit(True)
    for k in FIELD_KEY:
        named = named & F.col(k).isNotNull()
    return (cells.filter(F.col("_cell").isNotNull()).groupBy(*FIELD_KEY, "_cell").count()
            .groupBy(*FIELD_KEY).agg(F.count(F.lit(1)).alias("_cells"),
                                     F.count_if(named & (F.col("count") > 1)).alias("_repeated")))


def field_check(grid: DataFrame, weights: DataFrame | None = None, sums: tuple[Column, ...] = ()) -> DataFrame:
    """Every field against the mask's cells: what is missing, repeated, off the grid or without a value.

    A field is ``accepted`` if it holds each mask cell exactly once, with a temperature. ``sums`` are further
    aggregates of the same pass, over the cells joined with ``weights`` (by ``_cell``).

    Deduplicated rows of one valid time are all different cells, so counting them is enough. Only fields that
    mix several times, if there are any, are read again to tell their cells apart.
    """
    # Whether there is a temperature is all that the check itself needs; the value travels only if ``sums`` use it.
    # Columns that change together stand together, as they compress better so.
    rows = grid.select(*FIELD_KEY, "time", F.col("t2m_fahrenheit").isNull().alias("_empty"), "latitude", "longitude",
                       "t2m_fahrenheit", "ingest_seq")
    cells = numbered(dedupe_cells(rows))
    weighted = cells if weights is None else cells.join(F.broadcast(weights), "_cell", "left")
    on_grid = F.col("_cell").isNotNull()
    one_time = (F.count("time") == F.count(F.lit(1))) & (F.min("time") == F.max("time"))
    shared_dir(grid.sparkSession)
    counts = weighted.groupBy(*FIELD_KEY).agg(
        one_time.alias("_one_time"), F.count("_cell").alias("_rows"), F.count_if(~on_grid).alias("off_grid_rows"),
        F.count_if(on_grid & F.col("_empty")).alias("null_temperatures"), *sums).checkpoint()
    counted = count_cells(rows, counts.filter(~F.col("_one_time")))
    found = counts.alias("f").join(counted.alias("c"), same_key(FIELD_KEY, "f", "c"), "left").select(
        "f.*", (F.lit(N_CELLS) - F.coalesce("_cells", "_rows")).alias("missing_cells"),
        F.coalesce("_repeated", F.lit(0).cast("bigint")).alias("repeated_cells"))
    whole = (F.col("missing_cells") == 0) & (F.col("repeated_cells") == 0) & (F.col("null_temperatures") == 0)
    return found.withColumn("accepted", whole).drop("_one_time", "_rows")


def full_grid_weighted_degree_days(grid: DataFrame, mask: DataFrame, base: float = 65.0) -> DataFrame:
    """``field_check`` with the season and the national weighted degree days of each field.

    Only those of accepted fields mean anything. Temperatures are clamped per cell, before weighting.
    """
    weights = mask.select((F.col("lat_idx") * N_LON + F.col("lon_idx")).alias("_cell"), "winter_weight",
                          "summer_weight")
    season = run_season(F.col("forecast_init_date"))
    f = F.col("t2m_fahrenheit").cast("double")
    w = F.when(season == "winter", F.col("winter_weight")).otherwise(F.col("summer_weight"))
    sums = (F.sum(w * F.greatest(F.lit(0.0), F.lit(base) - f)).alias("weighted_hdd"),
            F.sum(w * F.greatest(F.lit(0.0), f - F.lit(base))).alias("weighted_cdd"))
    return field_check(grid, weights, sums).withColumn("seasonal_mask", season)


def grid_mean_degree_days(grid: DataFrame, regions: list[str] = WRITTEN_REGIONS) -> DataFrame:
    """Unweighted mean cell degree days per run field, copied to each written region."""
    keys = ["model_name", "model_version", "forecast_init_date", "valid_date", "lead_days"]
    means = grid.groupBy(*keys).agg(F.avg(F.col("hdd_raw").cast("double")).alias("mean_hdd"),
                                    F.avg(F.col("cdd_raw").cast("double")).alias("mean_cdd"))
    return means.select(*keys, F.explode(F.array(*[F.lit(r) for r in regions])).alias("region"),
                        "mean_hdd", "mean_cdd")


def grid_error_map(grid: DataFrame) -> DataFrame:
    """Temperature error of each model per lead and cell, against the last-written observation.

    The few observations are what a task holds; the forecasts pass by them unsorted.
    """
    cells = dedupe_cells(grid.select(*CELL_KEY, "valid_date", "lead_days", "t2m_fahrenheit", "ingest_seq"))
    place = ["valid_date", "latitude", "longitude"]
    observed = (cells.filter((F.col("model_name") == "ACTUAL") & (F.col("lead_days") == 0))
                .groupBy(*place).agg(F.max_by("t2m_fahrenheit", "ingest_seq").alias("observed")))
    error = (F.col("t2m_fahrenheit") - F.col("observed")).cast("double")
    pairs = cells.filter(F.col("model_name") != "ACTUAL").join(observed.hint("shuffle_hash"), place).withColumn(
        "error", error)
    return (pairs.filter(F.col("error").isNotNull()).groupBy("model_name", "lead_days", "latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("error").alias("mean_error"),
                 F.avg(F.abs("error")).alias("mae")))

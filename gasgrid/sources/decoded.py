"""Decoded model temperature fields to raw grid rows.

Each input row is one decoded field: latitude and longitude vectors and a
latitude-by-longitude Kelvin array. The cells kept are every ``stride``-th
index on both axes that fall inside the forecast box. Latitude rows are
exploded and filtered to the box first, so longitudes are only exploded for
kept rows, and each exploded row carries only its own slice of the field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasgrid.functions.degree_days import celsius_to_fahrenheit, cdd, hdd, kelvin_to_celsius, nan_to_null

BOX = {"lat_min": 24.0, "lat_max": 50.0, "lon_min": -125.0, "lon_max": -66.0}


def run_instant(requested_at) -> F.Column:
    """The 00Z cycle before noon, else the 12Z cycle, of the request's day."""
    day = F.date_trunc("day", requested_at)
    return F.when(F.hour(requested_at) < 12, day).otherwise(F.timestamp_add("HOUR", F.lit(12), day))


def grid_rows(fields: DataFrame, stride: int = 4, box: dict = BOX) -> DataFrame:
    run = run_instant(F.col("requested_at"))
    # Each latitude is zipped with its row of the field, so an exploded row carries one row of
    # values, never the whole latitude-by-longitude array.
    rows_i = (fields.select("model_name", "longitudes", "forecast_hour", run.alias("forecast_init_date"),
                            F.posexplode(F.arrays_zip(F.col("latitudes").alias("lat"),
                                                      F.col("t2m_kelvin").alias("row"))).alias("i", "_r"))
              .filter((F.col("i") % stride == 0)
                      & F.col("_r.lat").between(box["lat_min"], box["lat_max"]))
              .select("model_name", "forecast_hour", "forecast_init_date", "i", F.col("_r.lat").alias("_lat"),
                      F.arrays_zip(F.col("longitudes").alias("lon"), F.col("_r.row").alias("k")).alias("_cells")))
    lon = F.col("_c.lon")
    rows_ij = (rows_i.select("*", F.posexplode("_cells").alias("j", "_c")).drop("_cells")
               .filter(F.col("j") % stride == 0)
               .withColumn("_lon", F.when(lon > 180, lon - 360).otherwise(lon))
               .filter(F.col("_lon").between(box["lon_min"], box["lon_max"])))
    k = nan_to_null(F.col("_c.k"))
    c = kelvin_to_celsius(k)
    f = celsius_to_fahrenheit(c)
    valid = F.timestamp_add("HOUR", F.col("forecast_hour"), F.col("forecast_init_date"))
    return rows_ij.select(
        valid.alias("time"), "forecast_init_date", F.to_date(valid).alias("valid_date"),
        F.floor(F.col("forecast_hour") / 24).cast("int").alias("lead_days"), "model_name",
        F.round(F.col("_lat"), 3).cast("decimal(6,3)").alias("latitude"),
        F.round(F.col("_lon"), 3).cast("decimal(6,3)").alias("longitude"),
        F.round(c, 2).cast("decimal(6,2)").alias("t2m_celsius"),
        F.round(f, 2).cast("decimal(6,2)").alias("t2m_fahrenheit"),
        F.round(hdd(f), 2).cast("decimal(6,2)").alias("hdd_raw"),
        F.round(cdd(f), 2).cast("decimal(6,2)").alias("cdd_raw"))

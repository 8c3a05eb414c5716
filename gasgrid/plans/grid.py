"""Registered grid jobs: masks, regions, rollups, decoded-field ingest and the archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gasgrid.operators import archive, grid
from gasgrid.plans.inputs import DEFAULT_AS_OF, Tables
from gasgrid.sources import artifacts, decoded


def weight_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return artifacts.stored_mask(spark, t.demand_centres, t.weather_regions)


def mask_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return grid.mask_by_region(weight_mask(spark, data_dir), t.weather_regions)


def demand_weight_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winter and summer demand weights for every cell of the forecast box."""
    return weight_mask(spark, data_dir)


def grid_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership of each grid cell in the weather region boxes."""
    return grid.grid_regions(grid.cell_grid(spark), Tables(spark, data_dir).weather_regions).select(
        "lat_idx", "lon_idx", "region")


def regional_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand-weighted degree days per run, valid date, lead and region from the raw grid."""
    return grid.regional_degree_days(Tables(spark, data_dir).grid_forecasts, mask_regions(spark, data_dir))


def grid_mean_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean degree days per run field, copied to the written regions."""
    return grid.grid_mean_degree_days(Tables(spark, data_dir).grid_forecasts)


def grid_error_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each weather model errs: temperature error per grid cell and lead."""
    return grid.grid_error_map(Tables(spark, data_dir).grid_forecasts)


def archive_candidates(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Model and run-date pairs due for archiving."""
    t = Tables(spark, data_dir)
    return archive.archive_candidates(t.grid_forecasts, t.regional_forecasts, as_of)


def archive_forecasts(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Regional rollups of the archive candidates."""
    t = Tables(spark, data_dir)
    return archive.archive_forecasts(t.grid_forecasts, t.regional_forecasts, mask_regions(spark, data_dir), as_of)


def archive_actuals(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Regional observed degree days for valid dates not yet archived."""
    t = Tables(spark, data_dir)
    return archive.archive_actuals(t.grid_forecasts, t.regional_forecasts, mask_regions(spark, data_dir), as_of)


def retention_tiers(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Kept raw rows labelled hot or archivable."""
    return archive.retention_tiers(Tables(spark, data_dir).grid_forecasts, as_of).select(
        "ingest_seq", "model_name", "forecast_init_date", "time", "latitude", "longitude", "tier")


def dedup_hot_tier(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The hot grid with old runs deduplicated."""
    return archive.dedup_hot_tier(Tables(spark, data_dir).grid_forecasts, as_of)


def weather_grid_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded temperature fields as strided cell rows inside the forecast box."""
    return decoded.grid_rows(Tables(spark, data_dir).decoded_fields)


_MASK = """
cells AS (SELECT i AS lat_idx, j AS lon_idx, 24 + 0.25 * i AS latitude, -125 + 0.25 * j AS longitude
          FROM range(105) a(i), range(237) b(j)),
cw AS (SELECT c.latitude AS clat, c.longitude AS clon,
              c.demand_weight * COALESCE(r.winter_multiplier, 0.1) AS ww,
              c.demand_weight * COALESCE(r.summer_multiplier, 0.1) AS ws
       FROM demand_centres c LEFT JOIN weather_regions r ON r.region = c.region_label),
raw AS (SELECT lat_idx, lon_idx, latitude, longitude,
               SUM(ww * exp(-((latitude - clat) ^ 2 + (longitude - clon) ^ 2) / 18.0)) AS rw,
               SUM(ws * exp(-((latitude - clat) ^ 2 + (longitude - clon) ^ 2) / 18.0)) AS rs
        FROM cells, cw GROUP BY ALL),
mask AS (SELECT lat_idx, lon_idx, latitude, longitude, rw / SUM(rw) OVER () AS winter_weight,
                rs / SUM(rs) OVER () AS summer_weight FROM raw),
mr AS (SELECT CAST(m.latitude AS DECIMAL(6,3)) AS lat, CAST(m.longitude AS DECIMAL(6,3)) AS lon, r.region,
              m.winter_weight, m.summer_weight
       FROM mask m JOIN weather_regions r
         ON m.latitude BETWEEN r.lat_min AND r.lat_max AND m.longitude BETWEEN r.lon_min AND r.lon_max
       WHERE r.region IN ('national', 'midwest', 'northeast', 'texas', 'southeast')),
g AS (SELECT * FROM grid_forecasts
      QUALIFY row_number() OVER (PARTITION BY model_name, forecast_init_date, time, latitude, longitude
                                 ORDER BY ingest_seq DESC) = 1)
"""

DEMAND_WEIGHT_MASK_SQL = "WITH " + _MASK + "SELECT * FROM mask"

GRID_REGIONS_SQL = """
WITH cells AS (SELECT i AS lat_idx, j AS lon_idx, 24 + 0.25 * i AS latitude, -125 + 0.25 * j AS longitude
               FROM range(105) a(i), range(237) b(j))
SELECT c.lat_idx, c.lon_idx, r.region FROM cells c JOIN weather_regions r
  ON c.latitude BETWEEN r.lat_min AND r.lat_max AND c.longitude BETWEEN r.lon_min AND r.lon_max
"""

REGIONAL_DEGREE_DAYS_SQL = "WITH " + _MASK + """,
x AS (SELECT g.*, CASE WHEN month(forecast_init_date) IN (10, 11, 12, 1, 2, 3) THEN 'winter' ELSE 'summer' END
                    AS seasonal_mask
      FROM g WHERE hdd_raw IS NOT NULL),
y AS (SELECT x.*, mr.region,
             CASE WHEN x.seasonal_mask = 'winter' THEN mr.winter_weight ELSE mr.summer_weight END AS w
      FROM x JOIN mr ON mr.lat = x.latitude AND mr.lon = x.longitude)
SELECT CAST(forecast_init_date AS DATE) AS forecast_date, hour(forecast_init_date) AS init_hour, valid_date,
       lead_days, model_name, region, seasonal_mask,
       COALESCE(SUM(w * CAST(hdd_raw AS DOUBLE)) / NULLIF(SUM(w), 0), 0) AS pop_weighted_hdd,
       COALESCE(SUM(w * COALESCE(CAST(cdd_raw AS DOUBLE), 0)) / NULLIF(SUM(w), 0), 0) AS pop_weighted_cdd
FROM y GROUP BY model_name, forecast_init_date, valid_date, lead_days, region, seasonal_mask
"""

GRID_MEAN_DEGREE_DAYS_SQL = """
WITH m AS (SELECT model_name, model_version, forecast_init_date, valid_date, lead_days,
                  AVG(CAST(hdd_raw AS DOUBLE)) AS mean_hdd, AVG(CAST(cdd_raw AS DOUBLE)) AS mean_cdd
           FROM grid_forecasts GROUP BY ALL)
SELECT model_name, model_version, forecast_init_date, valid_date, lead_days, r.region, mean_hdd, mean_cdd
FROM m, (VALUES ('national'), ('midwest'), ('northeast'), ('texas'), ('southeast')) r(region)
"""

ARCHIVE_CANDIDATES_SQL = """
SELECT DISTINCT model_name, CAST(forecast_init_date AS DATE) AS run_date FROM grid_forecasts g
WHERE model_name <> 'ACTUAL'
  AND DATE '2026-03-27' - CAST(forecast_init_date AS DATE) BETWEEN 75 AND 90
  AND NOT EXISTS (SELECT 1 FROM regional_forecasts r
                  WHERE r.model_name = g.model_name AND r.forecast_date = CAST(g.forecast_init_date AS DATE))
"""

RETENTION_TIERS_SQL = """
SELECT ingest_seq, model_name, forecast_init_date, time, latitude, longitude,
       CASE WHEN DATE '2026-03-27' - CAST(forecast_init_date AS DATE) BETWEEN 75 AND 90 THEN 'archivable'
            ELSE 'hot' END AS tier
FROM grid_forecasts WHERE time >= TIMESTAMPTZ '2026-03-27 00:00:00+00' - INTERVAL 90 DAY
"""

DEDUP_HOT_TIER_SQL = """
SELECT * FROM grid_forecasts
WHERE DATE '2026-03-27' - CAST(forecast_init_date AS DATE) >= 75
QUALIFY row_number() OVER (PARTITION BY model_name, forecast_init_date, time, latitude, longitude
                           ORDER BY ingest_seq DESC) = 1
UNION ALL
SELECT * FROM grid_forecasts WHERE DATE '2026-03-27' - CAST(forecast_init_date AS DATE) < 75
"""

GRID_ERROR_MAP_SQL = """
WITH d AS (SELECT DISTINCT ON (model_name, forecast_init_date, time, latitude, longitude) *
           FROM grid_forecasts ORDER BY ingest_seq DESC),
o AS (SELECT DISTINCT ON (valid_date, latitude, longitude) valid_date, latitude, longitude, t2m_fahrenheit AS o
      FROM d WHERE model_name = 'ACTUAL' AND lead_days = 0 ORDER BY ingest_seq DESC)
SELECT model_name, lead_days, latitude, longitude, COUNT(*) AS n,
       AVG(CAST(t2m_fahrenheit - o AS DOUBLE)) AS mean_error, AVG(ABS(CAST(t2m_fahrenheit - o AS DOUBLE))) AS mae
FROM d JOIN o USING (valid_date, latitude, longitude)
WHERE model_name <> 'ACTUAL' AND t2m_fahrenheit IS NOT NULL AND o IS NOT NULL GROUP BY ALL
"""

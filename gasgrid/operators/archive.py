"""Hot-tier maintenance of the raw grid: archive candidates, rollups, dedup and retention.

Runs are archived into the long-term regional tier when 75 to 90 days old;
raw rows whose valid time is more than 90 days old expire. The two ages use
different columns (run date for archiving, valid time for expiry).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasgrid.operators.bias import ACTUAL_MODEL
from gasgrid.operators.grid import CELL_KEY, FIELD_KEY, dedupe_cells, run_season, weighted_rollup
from gasgrid.sources.tables import as_date_col, as_instant_col

REGIONAL_KEY = ["model_name", "forecast_date", "init_hour", "valid_date", "lead_days", "region"]


def _age_days(as_of: dt.date | str, d) -> F.Column:
    return F.datediff(as_date_col(as_of), d)


def _run_age_between(as_of: dt.date | str, min_age: int, max_age: int | None = None,
                     col: str = "forecast_init_date") -> F.Column:
    """Runs whose UTC run date is ``min_age``..``max_age`` days before ``as_of``.

    Written as a range of literal instants on the run timestamp, so the filter
    reaches the Parquet scan and skips row groups of other run dates.
    """
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    upper = F.lit(f"{day - dt.timedelta(days=min_age - 1)} 00:00:00").cast("timestamp")
    cond = F.col(col) < upper
    if max_age is not None:
        cond = cond & (F.col(col) >= F.lit(f"{day - dt.timedelta(days=max_age)} 00:00:00").cast("timestamp"))
    return cond


def archive_candidates(grid: DataFrame, regional: DataFrame, as_of: dt.date | str,
                       min_age: int = 75, max_age: int = 90) -> DataFrame:
    """Distinct (model, run date) pairs 75-90 days old without a regional rollup of that model."""
    run_date = F.to_date("forecast_init_date")
    pairs = (grid.filter((F.col("model_name") != F.lit(ACTUAL_MODEL)) & _run_age_between(as_of, min_age, max_age))
             .select("model_name", run_date.alias("run_date"))
             .distinct())
    end = as_date_col(as_of)
    done = (regional.filter(F.col("forecast_date").between(F.date_sub(end, max_age), F.date_sub(end, min_age)))
            .select("model_name", F.col("forecast_date").alias("run_date")))
    return pairs.join(done, ["model_name", "run_date"], "left_anti")


def _rounded(df: DataFrame) -> DataFrame:
    return (df.withColumn("pop_weighted_hdd", F.round("pop_weighted_hdd", 3).cast("decimal(8,3)"))
            .withColumn("pop_weighted_cdd", F.round("pop_weighted_cdd", 3).cast("decimal(8,3)")))


def archive_forecasts(grid: DataFrame, regional: DataFrame, mask_regions: DataFrame,
                      as_of: dt.date | str) -> DataFrame:
    """Weighted regional rollups of the archive candidates, values to 3 dp (half up)."""
    cand = archive_candidates(grid, regional, as_of)
    rows = (grid.select(*CELL_KEY, "valid_date", "lead_days", "hdd_raw", "cdd_raw", "ingest_seq")
            .filter(_run_age_between(as_of, 75, 90))
            .withColumn("run_date", F.to_date("forecast_init_date"))
            .join(cand, ["model_name", "run_date"], "left_semi").drop("run_date"))
    out = weighted_rollup(dedupe_cells(rows), mask_regions, run_season(F.col("forecast_init_date")), FIELD_KEY)
    return _rounded(out).select(
        F.to_date("forecast_init_date").alias("forecast_date"), F.hour("forecast_init_date").alias("init_hour"),
        "valid_date", "lead_days", "model_name", "region", "seasonal_mask", "pop_weighted_hdd", "pop_weighted_cdd")


def archive_actuals(grid: DataFrame, regional: DataFrame, mask_regions: DataFrame, as_of: dt.date | str,
                    min_age: int = 75, max_age: int = 90, version: str = "GHCN") -> DataFrame:
    """Weighted observed degree days for valid dates not yet in the regional tier.

    The season comes from the valid month; the row is stored as forecast date =
    valid date, cycle 0, lead 0.
    """
    obs = (grid.filter((F.col("model_name") == F.lit(ACTUAL_MODEL)) & (F.col("lead_days") == 0))
           .filter(F.col("valid_date").between(F.date_sub(as_date_col(as_of), max_age),
                                               F.date_sub(as_date_col(as_of), min_age)))
           .select(*CELL_KEY, "valid_date", "lead_days", "hdd_raw", "cdd_raw", "ingest_seq"))
    rolled = weighted_rollup(dedupe_cells(obs), mask_regions, run_season(F.col("valid_date")), ["valid_date"])
    have = (regional.filter((F.col("model_name") == F.lit(ACTUAL_MODEL)) & (F.col("lead_days") == 0))
            .select("valid_date", "region"))
    return _rounded(rolled.join(have, ["valid_date", "region"], "left_anti")).select(
        F.col("valid_date").alias("forecast_date"), F.lit(0).alias("init_hour"), "valid_date",
        F.lit(0).alias("lead_days"), F.lit(ACTUAL_MODEL).alias("model_name"), F.lit(version).alias("model_version"),
        "region", "seasonal_mask", "pop_weighted_hdd", "pop_weighted_cdd")


def retention_tiers(grid: DataFrame, as_of: dt.date | str, expire_days: int = 90,
                    archive_from: int = 75, archive_to: int = 90) -> DataFrame:
    """Label kept rows hot or archivable; rows whose valid time is over 90 days old are dropped."""
    cutoff = as_instant_col(as_of) - F.expr(f"INTERVAL {expire_days} DAYS")
    age = _age_days(as_of, F.to_date("forecast_init_date"))
    tier = F.when(age.between(archive_from, archive_to), F.lit("archivable")).otherwise(F.lit("hot"))
    return grid.filter(F.col("time") >= cutoff).withColumn("tier", tier)


def dedup_hot_tier(grid: DataFrame, as_of: dt.date | str, min_age: int = 75) -> DataFrame:
    """Old runs keep one row per model, run instant, valid time and cell; newer rows pass through."""
    old = _run_age_between(as_of, min_age)
    cols = grid.columns
    kept_old = dedupe_cells(grid.filter(old)).select(*cols)
    return kept_old.unionByName(grid.filter(~old | F.col("forecast_init_date").isNull()))

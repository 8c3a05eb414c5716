"""Registered streaming jobs.

Each reads a stored table (or a table Spark derives from one) as a file
stream, processes everything available, and returns the final result. Sinks,
landing copies and checkpoints live in a new run folder under the shared
folder, so a job restarted with the same folder resumes without loss or repeats.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gasgrid.plans.inputs import DEFAULT_AS_OF, Tables
from gasgrid.session import run_folder
from gasgrid.sources.tables import table_path
from gasgrid.streaming import feeds, weather


def stream_landed_dedup(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each landed delivery once, with its earliest publication instant."""
    Tables(spark, data_dir)
    f = folder or run_folder(spark, "stream-landed")
    return feeds.stream_landed_dedup(spark, table_path(data_dir, "landed_responses"), f"{f}/sink", f"{f}/checkpoint")


def stream_storage_revisions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Storage vintages and revision rows as deliveries land."""
    t = Tables(spark, data_dir)
    f = folder or run_folder(spark, "stream-storage")
    return feeds.stream_storage_revisions(spark, table_path(data_dir, "landed_responses"), t.storage_weekly,
                                          f"{f}/sink", f"{f}/checkpoint")


def stream_regional_rollup(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Regional degree days per model cycle as grid rows land."""
    from gasgrid.plans.grid import mask_regions
    Tables(spark, data_dir)
    f = folder or run_folder(spark, "stream-rollup")
    return weather.stream_regional_rollup(spark, table_path(data_dir, "grid_forecasts"),
                                          mask_regions(spark, data_dir), f"{f}/landing", f"{f}/sink",
                                          f"{f}/checkpoint")


def stream_rolling_bias(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Rolling bias advanced as forecasts and observations arrive."""
    Tables(spark, data_dir)
    f = folder or run_folder(spark, "stream-bias")
    return weather.stream_rolling_bias(spark, table_path(data_dir, "regional_forecasts"), f"{f}/state",
                                       f"{f}/sink", f"{f}/checkpoint")


def stream_drift_monitor(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                         folder: str | None = None) -> DataFrame:
    """Drift checks as residuals arrive.

    The residuals are derived from the stored regional forecasts by the batch
    residual job and written as the stream's source files.
    """
    from gasgrid.plans.weather import recent_residual
    f = folder or run_folder(spark, "stream-drift")
    (recent_residual(spark, data_dir, as_of).repartitionByRange(4, "check_date")
     .sortWithinPartitions("check_date").write.parquet(f"{f}/residuals"))
    return weather.stream_drift_monitor(spark, f"{f}/residuals", f"{f}/landing", f"{f}/sink",
                                        f"{f}/checkpoint").select(
        "check_date", "model_name", "region", "lead_days", "z_score", "streak", "alert", "recommended_window")

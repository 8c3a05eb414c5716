"""Typed reads of the stored tables.

Every table has a declared schema, so a read never infers types and a column
selection is pruned at the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

D103 = T.DecimalType(10, 3)
D83 = T.DecimalType(8, 3)
D84 = T.DecimalType(8, 4)
D62 = T.DecimalType(6, 2)
D63 = T.DecimalType(6, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "grid_forecasts": _schema(
        ("time", T.TimestampType()), ("forecast_init_date", T.TimestampType()),
        ("valid_date", T.DateType()), ("lead_days", T.IntegerType()),
        ("model_name", T.StringType()), ("model_version", T.StringType()),
        ("latitude", D63), ("longitude", D63),
        ("t2m_celsius", D62), ("t2m_fahrenheit", D62),
        ("precip_mm", D83), ("z500_gpm", T.DecimalType(8, 2)),
        ("hdd_raw", D62), ("cdd_raw", D62), ("ingest_seq", T.LongType())),
    "regional_forecasts": _schema(
        ("forecast_date", T.DateType()), ("init_hour", T.IntegerType()),
        ("valid_date", T.DateType()), ("lead_days", T.IntegerType()),
        ("model_name", T.StringType()), ("model_version", T.StringType()),
        ("region", T.StringType()), ("seasonal_mask", T.StringType()),
        ("pop_weighted_hdd", D83), ("pop_weighted_cdd", D83)),
    "storage_weekly": _schema(
        ("report_date", T.DateType()), ("published_at", T.TimestampType()),
        ("region", T.StringType()), ("working_gas_bcf", D103),
        ("net_change_bcf", D103), ("five_year_avg_bcf", D103), ("year_ago_bcf", D103),
        ("analyst_consensus_bcf", D103), ("storage_surprise_bcf", D103),
        ("revision_number", T.IntegerType()), ("data_source", T.StringType())),
    "consensus_weekly": _schema(
        ("report_date", T.DateType()), ("published_at", T.TimestampType()),
        ("mean_estimate_bcf", D103), ("high_estimate_bcf", D103),
        ("low_estimate_bcf", D103), ("respondent_count", T.IntegerType()),
        ("source_name", T.StringType())),
    "futures_settles": _schema(
        ("trade_date", T.DateType()), ("front_month_settle", D84),
        ("twelve_month_strip", D84), ("open_interest", T.LongType()),
        ("volume", T.LongType()), ("data_source", T.StringType())),
    "supply_demand_weekly": _schema(
        ("week_ending_date", T.DateType()), ("published_at", T.TimestampType()),
        ("lng_exports_bcfd", D83), ("dry_gas_production_bcfd", D83),
        ("pipeline_exports_mexico_bcfd", D83), ("residential_commercial_demand_bcfd", D83),
        ("industrial_demand_bcfd", D83), ("data_source", T.StringType())),
    "estimate_log": _schema(
        ("report_date", T.DateType()), ("generated_at", T.TimestampType()),
        ("model_estimate_bcf", D103), ("euro_estimate_bcf", D103),
        ("gefs_estimate_bcf", D103), ("aifs_estimate_bcf", D103),
        ("forecast_uncertainty_score", T.DecimalType(5, 3)), ("notes", T.StringType())),
    "landed_responses": _schema(
        ("request_date", T.DateType()), ("feed", T.StringType()),
        ("series_id", T.StringType()), ("published_at", T.TimestampType()),
        ("body", T.StringType())),
    "decoded_fields": _schema(
        ("model_name", T.StringType()), ("requested_at", T.TimestampType()),
        ("forecast_hour", T.IntegerType()),
        ("latitudes", T.ArrayType(T.DoubleType())),
        ("longitudes", T.ArrayType(T.DoubleType())),
        ("t2m_kelvin", T.ArrayType(T.ArrayType(T.DoubleType())))),
    "demand_centres": _schema(
        ("centre_name", T.StringType()), ("latitude", T.DoubleType()),
        ("longitude", T.DoubleType()), ("region_label", T.StringType()),
        ("demand_weight", T.DoubleType())),
    "weather_regions": _schema(
        ("region", T.StringType()), ("lat_min", T.DoubleType()), ("lat_max", T.DoubleType()),
        ("lon_min", T.DoubleType()), ("lon_max", T.DoubleType()),
        ("winter_multiplier", T.DoubleType()), ("summer_multiplier", T.DoubleType())),
    "exchange_holidays": _schema(
        ("holiday_date", T.DateType()), ("holiday_name", T.StringType())),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def as_date_col(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def as_instant_col(value: dt.datetime | dt.date | str | Column) -> Column:
    """A cutoff instant. A date means midnight UTC at its start."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp")
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("date").cast("timestamp")
    return F.lit(value).cast("timestamp")


def table_scan(df: DataFrame, date_col: str, as_of: dt.date | str,
               lookback_months: int | None = None) -> DataFrame:
    """Rows with ``date_col`` in [as_of - lookback months, as_of].

    Months are calendar months clamped to the month end, as ``add_months`` does.
    The bounds are literal, so the filter reaches the Parquet scan.
    """
    end = as_date_col(as_of)
    cond = F.col(date_col) <= end
    if lookback_months is not None:
        cond = cond & (F.col(date_col) >= F.add_months(end, -lookback_months))
    return df.filter(cond)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a dimension table only after checking its size.

    Beyond ``max_rows`` the frame is returned as is and the planner joins it by
    shuffle instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

"""Streaming weather jobs: regional rollups per model cycle, rolling bias and drift checks.

Rollups and bias are recomputed per micro-batch only for what the batch
touches (the fields it adds cells to; the issue days its forecasts and
observations affect), from the partitions of the state that hold it, and
written with the batch id; the final result is the newest row per key. Late rows for a closed
cycle are therefore counted, and a replayed batch rewrites its own output.

Drift checks are judged again from a series' earliest new residual on, so a late
one counts in every check after it. A field or region that loses its last valued
cell is withdrawn from the rollup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gasgrid.operators import accuracy, bias, grid
from gasgrid.session import shared_dir
from gasgrid.sources.tables import SCHEMAS, broadcast_if_small
from gasgrid.streaming.sink import EpochSink, newest, run_available, stream_reader

ROLLUP_SCHEMA = T.StructType([
    T.StructField("forecast_date", T.DateType()), T.StructField("init_hour", T.IntegerType()),
    T.StructField("valid_date", T.DateType()), T.StructField("lead_days", T.IntegerType()),
    T.StructField("model_name", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("seasonal_mask", T.StringType()), T.StructField("pop_weighted_hdd", T.DoubleType()),
    T.StructField("pop_weighted_cdd", T.DoubleType())])
ROLLUP_FIELD = ["model_name", "forecast_date", "init_hour", "valid_date", "lead_days"]
ROLLUP_KEY = [*ROLLUP_FIELD, "region"]
# Fields of one batch up to which all tasks get their list (about 80 bytes each).
TOUCHED_FIELDS = 500_000


def with_withdrawn(rollup: DataFrame, earlier: DataFrame) -> DataFrame:
    """The rollup of a batch, and a row marked ``withdrawn`` for each key that only ``earlier`` has."""
    values = [c for c in rollup.columns if c not in ROLLUP_KEY]
    both = rollup.withColumn("withdrawn", F.lit(False)).unionByName(
        earlier.select(*rollup.columns).withColumn("withdrawn", F.lit(True)))
    return both.groupBy(*ROLLUP_KEY).agg(F.min(F.struct("withdrawn", *values)).alias("_row")).select(
        *ROLLUP_KEY, "_row.*")


def stream_regional_rollup(spark: SparkSession, source: str, mask_regions: DataFrame, landing: str,
                           sink_path: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Regional degree days per 12-hour model cycle as grid rows land.

    The landing copy holds the columns that the rollup needs, partitioned by run date, so a batch reads
    back only the days of the runs it touched, not everything landed. Which fields it touched is a short
    list that every task gets: no run's cells have to meet in one task, however often it landed.
    """
    schema = SCHEMAS["grid_forecasts"]
    needed = [*grid.CELL_KEY, "valid_date", "lead_days", "hdd_raw", "cdd_raw", "ingest_seq"]
    cells = EpochSink(spark, landing, T.StructType(
        [*(schema[c] for c in needed), T.StructField("run_date", T.DateType())]), partition_by=["run_date"])
    out = EpochSink(spark, sink_path, T.StructType(
        [*ROLLUP_SCHEMA.fields, T.StructField("withdrawn", T.BooleanType())]))
    stream = stream_reader(spark, schema, source, max_files)
    shared_dir(spark)

    def handle(batch: DataFrame, epoch: int) -> None:
        landed = batch.select(*needed, F.to_date("forecast_init_date").alias("run_date"))
        cells.write(grid.spread_cells(landed, 16, "run_date"), epoch)
        fields = batch.select(*grid.FIELD_KEY).distinct().checkpoint()
        days = [r.day for r in fields.select(F.to_date("forecast_init_date").alias("day")).distinct().collect()]
        # Fields touched by this batch, keyed by model and 12-hour cycle window.
        cycle = F.window("forecast_init_date", "12 hours").start
        touched = fields.select("model_name", cycle.alias("_cycle"), "valid_date", "lead_days").distinct()
        rows = (cells.read().filter((F.col("_epoch") <= epoch) & F.col("run_date").isin(days))
                .withColumn("_cycle", cycle)
                .join(broadcast_if_small(touched, TOUCHED_FIELDS), ["model_name", "_cycle", "valid_date", "lead_days"],
                      "left_semi").select(*needed))
        written = fields.select("model_name", F.to_date("forecast_init_date").alias("forecast_date"),
                                F.hour("forecast_init_date").alias("init_hour"), "valid_date", "lead_days").distinct()
        earlier = out.read(before_epoch=epoch).join(written, ROLLUP_FIELD, "left_semi")
        out.write(with_withdrawn(grid.regional_degree_days(rows, mask_regions), earlier), epoch)

    run_available(stream, handle, checkpoint)
    return out.newest_per_key(ROLLUP_KEY).filter(~F.col("withdrawn")).drop("withdrawn")


BIAS_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("lead_days", T.IntegerType()), T.StructField("forecast_date", T.DateType()),
    T.StructField("bias_hdd", T.DoubleType()), T.StructField("bias_cdd", T.DoubleType()),
    T.StructField("n_errors", T.LongType())])


SUMS_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("lead_days", T.IntegerType()), T.StructField("valid_date", T.DateType()),
    *(T.StructField(c, T.LongType()) for c in ("_n", "_sh", "_ch", "_sc", "_cc")),
    T.StructField("month", T.DateType())])


def month_of(day: str) -> Column:
    return F.to_date(F.trunc(day, "month"))


def months_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of all months that touch a range of dates."""
    count = 12 * (last.year - first.year) + last.month - first.month + 1
    return [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(count)]


def stream_rolling_bias(spark: SparkSession, source: str, state: str, sink_path: str, checkpoint: str,
                        window_days: int = 30, max_files: int | None = None) -> DataFrame:
    """Rolling bias advanced as forecasts and observations arrive.

    The state is the landed rows by valid month and, from them, the sums of each series' errors per valid
    day. A batch sums the errors of its own valid days anew. It then judges the issue days whose window
    holds one of them, and those of its own forecasts, from the stored sums of the months around.
    """
    schema, series = SCHEMAS["regional_forecasts"], bias.SERIES_KEYS
    landed = EpochSink(spark, f"{state}/rows", T.StructType([*schema.fields, T.StructField("month", T.DateType())]),
                       partition_by=["month"])
    sums = EpochSink(spark, f"{state}/sums", SUMS_SCHEMA, partition_by=["month"])
    out = EpochSink(spark, sink_path, T.StructType([*BIAS_SCHEMA.fields, T.StructField("month", T.DateType())]),
                    partition_by=["month"])
    stream = stream_reader(spark, schema, source, max_files)

    def in_months(sink: EpochSink, first: dt.date, last: dt.date, before: int) -> DataFrame:
        return sink.read(before_epoch=before).filter(F.col("month").isin(months_between(first, last)))

    def handle(batch: DataFrame, epoch: int) -> None:
        span = batch.agg(F.min("valid_date"), F.max("valid_date"), F.min("forecast_date"), F.max("forecast_date")).first()
        if span[0] is None:
            return
        landed.write(batch.withColumn("month", month_of("valid_date")).repartition("month"), epoch)
        touched = batch.select("valid_date").distinct()
        rows = in_months(landed, span[0], span[1], epoch + 1).join(touched, "valid_date", "left_semi").select(*schema.names)
        errors = bias.forecast_errors(bias.forecast_rows(rows), bias.actual_rows(rows))
        daily = bias.daily_error_sums(errors).withColumn("month", month_of("valid_date"))
        sums.write(daily.repartition("month"), epoch)

        # Known issue days whose window holds a valid day of this batch, and the days of its own forecasts.
        last = span[1] + dt.timedelta(days=window_days)
        reached = in_months(sums, span[0], span[1], epoch + 1).filter(F.col("_epoch") == epoch).select(*series, F.explode(
            F.sequence("valid_date", F.date_add("valid_date", window_days))).alias("forecast_date")).distinct()
        known = in_months(out, span[0], last, epoch).select(*series, "forecast_date").distinct()
        own = bias.forecast_rows(batch).select(*series, "forecast_date").distinct()
        asked = own.unionByName(known.join(reached, [*series, "forecast_date"], "left_semi")).distinct()
        first = min(span[0], span[2]) - dt.timedelta(days=window_days)
        stored = newest(in_months(sums, first, max(last, span[3]), epoch + 1), [*series, "valid_date"])
        found = bias.attach_rolling_bias(asked, stored, {"": window_days}, scale=bias.error_scale(errors))
        out.write(found.withColumn("month", month_of("forecast_date")).repartition("month"), epoch)

    run_available(stream, handle, checkpoint)
    return out.newest_per_key([*series, "forecast_date"]).drop("month")


CHECK_SCHEMA = T.StructType([
    T.StructField("check_date", T.DateType()), T.StructField("model_name", T.StringType()),
    T.StructField("region", T.StringType()), T.StructField("lead_days", T.IntegerType()),
    T.StructField("z_score", T.DoubleType()), T.StructField("streak", T.IntegerType()),
    T.StructField("alert", T.BooleanType()), T.StructField("recommended_window", T.IntegerType())])
RESIDUAL_SCHEMA = T.StructType([
    T.StructField("check_date", T.DateType()), T.StructField("model_name", T.StringType()),
    T.StructField("region", T.StringType()), T.StructField("lead_days", T.IntegerType()),
    T.StructField("residual", T.DoubleType()), T.StructField("n", T.LongType())])


def stream_drift_monitor(spark: SparkSession, source: str, landing: str, sink_path: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Drift checks as residuals arrive, in any order.

    The landed residuals are the state. A batch judges the checks of its series from its own
    earliest date on, with the rule of the batch job; the newest judgement of a check counts.
    """
    residuals = EpochSink(spark, landing, RESIDUAL_SCHEMA, partition_by=["model_name"])
    out = EpochSink(spark, sink_path, CHECK_SCHEMA)
    stream = stream_reader(spark, RESIDUAL_SCHEMA, source, max_files)
    series = ["model_name", "region", "lead_days"]

    def handle(batch: DataFrame, epoch: int) -> None:
        residuals.write(batch, epoch)
        touched = batch.groupBy(*series).agg(F.min("check_date").alias("_first"))
        known = residuals.read().filter(F.col("_epoch") <= epoch).join(touched, series, "left_semi")
        checks = accuracy.drift_monitor(known).join(touched, series)
        out.write(checks.filter(F.col("check_date") >= F.col("_first")), epoch)

    run_available(stream, handle, checkpoint)
    return out.newest_per_key([*series, "check_date"])

"""Streaming ingest of the landing zone.

Deliveries arrive as files of landed rows in publication order. Each
micro-batch is handled by ``foreachBatch`` with exactly-once output
(``EpochSink``); the dedup state is the sink itself, partitioned by request
date, so a batch only reads the partitions of the request dates it carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gasgrid.sources import landed
from gasgrid.sources.tables import SCHEMAS
from gasgrid.streaming.sink import EpochSink, run_available, stream_reader

DELIVERY_KEY = ["feed", "series_id", "request_date", "body"]
LANDED_SCHEMA = SCHEMAS["landed_responses"]


def dedup_batch(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """Deliveries of this batch not seen before, each with its earliest publication instant."""
    firsts = batch.groupBy(*DELIVERY_KEY).agg(F.min("published_at").alias("published_at"))
    seen = earlier.select(*DELIVERY_KEY)
    return firsts.join(seen, DELIVERY_KEY, "left_anti")


def landed_dedup_batch(rows: DataFrame) -> DataFrame:
    """The batch equivalent: one row per distinct delivery with its earliest instant."""
    return rows.groupBy(*DELIVERY_KEY).agg(F.min("published_at").alias("published_at")).select(
        "request_date", "feed", "series_id", "published_at", "body")


def stream_landed_dedup(spark: SparkSession, source: str, sink_path: str, checkpoint: str,
                        max_files: int | None = None) -> DataFrame:
    """Pass each landed delivery once, however often it is replayed or retried."""
    sink = EpochSink(spark, sink_path, LANDED_SCHEMA, partition_by=["request_date"])
    stream = stream_reader(spark, LANDED_SCHEMA, source, max_files)

    def handle(batch: DataFrame, epoch: int) -> None:
        # Only the request dates this batch carries can hold its repeats: the join on the partition
        # column lets Spark read just those partitions.
        earlier = sink.read(before_epoch=epoch).join(
            batch.select("request_date").distinct(), "request_date", "left_semi")
        sink.write(dedup_batch(batch, earlier), epoch)

    run_available(stream, handle, checkpoint)
    return sink.rows().select("request_date", "feed", "series_id", "published_at", "body")


REVISION_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("report_date", T.DateType()),
    T.StructField("region", T.StringType()), T.StructField("published_at", T.TimestampType()),
    T.StructField("field_name", T.StringType()), T.StructField("value", T.DecimalType(18, 3)),
    T.StructField("revision_number", T.IntegerType())])


def vintage_rows(vintages: DataFrame) -> DataFrame:
    return vintages.select(F.lit("vintage").alias("kind"), "report_date", "region", "published_at",
                           F.lit("working_gas_bcf").alias("field_name"),
                           F.col("working_gas_bcf").cast("decimal(18,3)").alias("value"), "revision_number")


def revision_rows(revisions: DataFrame) -> DataFrame:
    return revisions.select(F.lit("revision").alias("kind"), "report_date", "region", "published_at",
                            "field_name", F.col("new_value").alias("value"), "revision_number")


def storage_revisions_batch(landed_rows: DataFrame, stored: DataFrame) -> DataFrame:
    vint = landed.storage_report_ingest(landed_rows, stored)
    return vintage_rows(vint).unionByName(revision_rows(landed.storage_revision_log(vint, stored)))


def stream_storage_revisions(spark: SparkSession, source: str, stored: DataFrame, sink_path: str,
                             checkpoint: str, max_files: int | None = None) -> DataFrame:
    """New storage vintages and their revision rows as deliveries land; nothing is dropped for age.

    Vintages and revisions are judged against the stored table, as one batch over the whole landing zone
    would. A batch numbers its vintages together with the earlier ones of the same weeks and regions, so a
    late one moves those published after it up by one; the newest row of a key counts. The first delivery
    of a vintage wins.
    """
    sink = EpochSink(spark, sink_path, REVISION_SCHEMA, partition_by=["kind"])
    stream = stream_reader(spark, LANDED_SCHEMA, source, max_files).filter(F.col("feed") == "storage")
    key = ["kind", "report_date", "region", "published_at", "field_name"]
    vintage = ["report_date", "region", "published_at"]

    def handle(batch: DataFrame, epoch: int) -> None:
        parsed = landed.parse_storage_reports(batch)
        earlier = (sink.newest_per_key(key, before_epoch=epoch).filter(F.col("kind") == "vintage")
                   .join(parsed.select("report_date", "region").distinct(), ["report_date", "region"], "left_semi")
                   .select(*vintage, F.col("value").cast("decimal(10,3)").alias("working_gas_bcf")))
        known = earlier.unionByName(parsed.join(earlier, vintage, "left_anti"))
        vintages = landed.number_vintages(known, stored)
        sink.write(vintage_rows(vintages).unionByName(revision_rows(
            landed.storage_revision_log(vintages, stored))), epoch)

    run_available(stream, handle, checkpoint)
    return sink.newest_per_key(key)

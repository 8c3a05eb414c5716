"""An exactly-once Parquet sink for ``foreachBatch``.

Each micro-batch writes its rows under ``_epoch=<batch id>`` with dynamic
partition overwrite, so a batch replayed after a restart (same id, same
input) replaces its own earlier output instead of adding to it. Readers take
either every epoch, the epochs before a given one (the state a batch builds
on), or the newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gasgrid.sources.store import path_exists


class EpochSink:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by or [])

    def write(self, df: DataFrame, epoch: int) -> None:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        (df.select(*cols, F.lit(int(epoch)).alias("_epoch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by, "_epoch").parquet(self.path))

    def read(self, before_epoch: int | None = None) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField("_epoch", T.LongType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).parquet(self.path)
        if before_epoch is not None:
            df = df.filter(F.col("_epoch") < before_epoch)
        return df

    def rows(self) -> DataFrame:
        return self.read().drop("_epoch")

    def newest_per_key(self, keys: list[str], before_epoch: int | None = None) -> DataFrame:
        """The row written by the latest epoch for each key (results recomputed per batch)."""
        return newest(self.read(before_epoch), keys)


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Of rows read with their epoch, those of the latest one per key."""
    w = Window.partitionBy(*keys).orderBy(F.col("_epoch").desc())
    return rows.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") == 1).drop("_rk", "_epoch")


def stream_reader(spark: SparkSession, schema: T.StructType, source: str, max_files: int | None = None):
    """A Parquet file stream over a folder, or over one file of a folder of tables."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = source.rstrip("/")
    if path.endswith(".parquet"):
        # A single-file table: a glob naming just that file keeps partition discovery at its folder.
        path = path[:-1] + "[t]"
    return reader.parquet(path)


def run_available(stream: DataFrame, handler, checkpoint: str, max_files: int | None = None):
    """Process everything available through ``handler(batch_df, batch_id)`` and stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query

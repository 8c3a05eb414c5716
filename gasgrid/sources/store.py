"""Tables that jobs write: plain Parquet tables under one folder, partitioned by date.

The given tables are never changed. What jobs add to one of them is appended to a table of the same name
under the store's folder, and readers see both. Tables that jobs update are partitioned, and an update
overwrites only the partitions it touches.

Appends are insert-if-absent on a key: the first write wins, and a rerun on the same input adds nothing.
Each append is a partition of its own, so nothing that a broken-off write left behind gets in with the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gasgrid.sources.tables import SCHEMAS, read_table

#: Partition column of each partitioned table, and how it follows from the others.
PARTITIONS = {
    "grid_forecasts": ("run_date", "to_date(forecast_init_date)"),
    "archived_grid": ("run_date", "to_date(forecast_init_date)"),
    "regional_forecasts": ("forecast_month", "to_date(trunc(forecast_date, 'month'))"),
    "corrected_forecasts": ("forecast_month", "to_date(trunc(forecast_date, 'month'))"),
    "release_intraday": ("report_year", "year(report_date)"),
    "signal_log": ("report_year", "year(report_date)"),
    "weekly_master": ("as_of", "as_of"),
    "seasonal_report": ("as_of", "as_of"),
}


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def same_key(keys: list[str], left: str, right: str) -> Column:
    """Equality of two aliased frames on ``keys``, with NULL equal to NULL."""
    found = F.lit(True)
    for k in keys:
        found = found & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return found


class TableStore:
    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None, schemas: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir
        self.schemas = {**SCHEMAS, **(schemas or {})}

    def _own(self, name: str) -> DataFrame:
        """What jobs have written of a table, with its partition column."""
        path, part = f"{self.root}/{name}", PARTITIONS.get(name)
        schema = T.StructType([*self.schemas[name].fields, T.StructField("write_id", T.StringType())])
        if part and part[0] not in schema.names:
            schema = schema.add(part[0], T.IntegerType() if part[1].startswith("year") else T.DateType())
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read(self, name: str, where: Column | None = None) -> DataFrame:
        """The given rows of a table and those that jobs have written.

        ``where`` may name the partition column, so that only some partitions are read.
        """
        rows = self._own(name)
        if self.base_dir is not None and name in SCHEMAS:
            given = read_table(self.spark, self.base_dir, name)
            if name in PARTITIONS:
                given = given.withColumn(PARTITIONS[name][0], F.expr(PARTITIONS[name][1]))
            rows = given.unionByName(rows.drop("write_id"))
        if where is not None:
            rows = rows.filter(where)
        return rows.select(*self.schemas[name].names)

    def _write(self, name: str, rows: DataFrame, append: bool = False) -> None:
        """Write the partitions that the rows fall into; for an append these are new ones."""
        fields = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                  for f in self.schemas[name].fields]
        rows, parts = rows.select(*fields), []
        if name in PARTITIONS:
            column, rule = PARTITIONS[name]
            rows, parts = rows.withColumn(column, F.expr(rule)), [column]
        if append:
            rows, parts = rows.withColumn("write_id", F.lit(uuid.uuid4().hex)), [*parts, "write_id"]
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
         .parquet(f"{self.root}/{name}"))

    def append_new(self, name: str, batch: DataFrame, keys: list[str], where: Column | None = None) -> int:
        """Insert-if-absent on ``keys``; the number of rows inserted, counted as they are written.

        ``where`` narrows the stored rows that can hold one of the batch's keys.
        """
        stored = self.read(name, where).select(*keys)
        new = batch.alias("b").join(stored.alias("s"), same_key(keys, "b", "s"), "left_anti").dropDuplicates(keys)
        inserted = Observation()
        self._write(name, new.observe(inserted, F.count(F.lit(1)).alias("rows")), append=True)
        return inserted.get.get("rows", 0)

    def upsert(self, name: str, batch: DataFrame, keys: list[str], update: list[str], insert: bool = True) -> int:
        """Rows of known keys take the ``update`` columns from the batch, even NULLs, and keep all others.

        New keys are inserted as they are unless ``insert`` is False. Returns the number inserted. Only the
        partitions of the batch's rows are read and written.
        """
        part, rule = PARTITIONS[name]
        batch = batch.dropDuplicates(keys)
        touched = [r[0] for r in batch.select(F.expr(rule)).distinct().collect()]
        stored = self.read(name, F.col(part).isin(touched)).withColumn("_stored", F.lit(True))
        both = stored.alias("s").join(batch.withColumn("_new", F.lit(True)).alias("b"), same_key(keys, "s", "b"),
                                      "full_outer")
        known = F.col("s._stored").isNotNull()

        def value(column: str) -> Column:
            if column not in batch.columns:
                return F.col(f"s.{column}")
            from_batch = ~known
            if column in update:
                from_batch = from_batch | F.col("b._new").isNotNull()
            return F.when(from_batch, F.col(f"b.{column}")).otherwise(F.col(f"s.{column}"))

        inserted = Observation()
        merged = both.filter(F.lit(insert) | known).observe(
            inserted, F.count_if(~known).alias("rows")).select(*[value(c).alias(c) for c in self.schemas[name].names])
        self._write(name, merged)
        return inserted.get.get("rows", 0)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Write the partitions that ``rows`` fall into anew; all others stay."""
        self._write(name, rows)

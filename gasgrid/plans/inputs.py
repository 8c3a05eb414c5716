"""Access to a folder of stored tables, shared by the registered jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gasgrid.session import use_utc
from gasgrid.sources.tables import read_table

# The as-of date the shipped tables are cut at; every job takes its own as_of.
DEFAULT_AS_OF = dt.date(2026, 3, 27)


class Tables:
    """Typed readers for the tables under one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


class StoreTables:
    """The same readers over a table store, so jobs see their own earlier writes."""

    def __init__(self, store):
        self.store = store
        self.spark = store.spark

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.store.read(name)

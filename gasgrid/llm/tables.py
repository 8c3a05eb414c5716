"""Helpers shared by the text operators: table reads, written intermediates, Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasgrid.session import run_folder

#: Bytes of text handed to Python at once, so very long texts don't pile up in one batch.
BATCH_BYTES = "8m"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, with texts arriving in Python in batches of bounded size."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """Only the columns that a text operator reads, with null text as empty text."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to the cluster's shared folder and read it back.

    Cuts lineage, and keeps the rows when executors are lost.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list]]:
    """Ids and texts of each batch whose first columns are those two."""
    for batch in batches:
        yield batch.column(0), batch.column(1).to_pylist()


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file; the folder defaults to what ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()

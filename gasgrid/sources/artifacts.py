"""Saving and reloading fitted models and weight masks as Parquet tables.

A ridge model is one row per term (feature name, mean, scale, coefficient)
plus its fill medians; boosted trees are an MLlib ``PipelineModel``; a weight
mask is its cell table. Paths are folders under a shared location.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasgrid.operators.grid import demand_weight_mask
from gasgrid.operators.models import RidgeFit
from gasgrid.session import shared_dir
from gasgrid.sources.store import path_exists

RIDGE_SCHEMA = ("kind string, term string, position int, mean double, scale double, "
                "value double, n bigint")


def save_ridge(spark: SparkSession, fit: RidgeFit, path: str) -> None:
    rows = [("coef", f, i, m, s, b, fit.n)
            for i, (f, m, s, b) in enumerate(zip(fit.features, fit.mean, fit.scale, fit.coef))]
    rows.append(("intercept", "intercept", -1, None, None, fit.intercept, fit.n))
    rows += [("median", k, -1, None, None, v, fit.n) for k, v in sorted(fit.medians.items())]
    spark.createDataFrame(rows, RIDGE_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(path)


def load_ridge(spark: SparkSession, path: str) -> RidgeFit:
    rows = spark.read.parquet(path).collect()
    coefs = sorted((r for r in rows if r.kind == "coef"), key=lambda r: r.position)
    icept = next(r for r in rows if r.kind == "intercept")
    medians = {r.term: r.value for r in rows if r.kind == "median"}
    return RidgeFit([r.term for r in coefs], [r.mean for r in coefs], [r.scale for r in coefs],
                    [r.value for r in coefs], icept.value, icept.n, medians)


def save_trees(model: PipelineModel, path: str) -> None:
    model.save(path)


def load_trees(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def save_mask(mask: DataFrame, path: str) -> None:
    mask.write.mode("errorifexists").parquet(path)


def load_mask(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def digest_of(*tables: DataFrame) -> str:
    """A name for the contents of tables, whatever the order of their rows."""
    parts = []
    for t in tables:
        row = F.xxhash64(*[F.col(c) for c in sorted(t.columns)]).cast("decimal(38,0)")
        parts.append(t.agg(F.count(F.lit(1)), F.sum(row)).first())
    return hashlib.sha256(repr([[str(x) for x in p] for p in parts]).encode()).hexdigest()[:32]


def stored_mask(spark: SparkSession, centres: DataFrame, regions: DataFrame) -> DataFrame:
    """The demand-weight mask, built once for the same centres and regions and read from then on.

    It lies in the shared folder under a digest of its inputs, so changed inputs get a mask of their own.
    """
    path = f"{shared_dir(spark)}/masks/{digest_of(centres, regions)}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        mask = demand_weight_mask(spark, centres, regions)
        if path_exists(spark, path):                     # another job is writing it, or broke off
            return mask
        save_mask(mask, path)
    return load_mask(spark, path)


def same_values(a: DataFrame, b: DataFrame) -> bool:
    """True when two frames hold the same multiset of rows."""
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0

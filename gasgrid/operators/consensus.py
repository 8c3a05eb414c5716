"""Analyst consensus of the weekly storage change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasgrid.operators.storage import latest_by, published_by

CONSENSUS_COLUMNS = ["report_date", "published_at", "source_name", "mean_estimate_bcf",
                     "high_estimate_bcf", "low_estimate_bcf", "respondent_count"]


def latest_consensus(consensus: DataFrame, cutoff=None) -> DataFrame:
    """The consensus in force per report week: newest publication wins.

    Sources are not averaged. Ties on published_at go to the source name first
    in code-point order, NULL last. A NULL mean is still a candidate.
    """
    return latest_by(published_by(consensus, cutoff), ["report_date"],
                     [F.col("published_at").desc(), F.col("source_name").asc_nulls_last()]
                     ).select(*CONSENSUS_COLUMNS)


def consensus_coverage(calendar: DataFrame, consensus: DataFrame) -> DataFrame:
    """Per calendar week: consensus row count, covered flag and the largest mean estimate.

    Consensus is reduced per report week before the join, so the join is one
    row per week on each side.
    """
    per_week = (consensus.groupBy("report_date")
                .agg(F.count(F.lit(1)).alias("row_count"),
                     F.max("mean_estimate_bcf").alias("max_mean_estimate_bcf")))
    joined = calendar.join(per_week, calendar["week_ending"] == per_week["report_date"], "left")
    n = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    return joined.select("week_ending", "release_date", n.alias("row_count"),
                         (n > 0).alias("covered"), "max_mean_estimate_bcf")

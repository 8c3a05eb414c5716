"""Connected components of an edge list, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasgrid.llm.tables import stored


def connect(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of edges ``a``, ``b``.

    Each round points every node's larger neighbours, then its smaller ones, at the smallest one
    known (star contraction), until every node points straight at its root. Rounds grow with the
    logarithm of the component size. Each round's edges are written to the shared folder.
    """
    smaller, larger = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    edges = stored(edges.select(larger, smaller).filter("a <> b").distinct(), "edges")
    before = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = size
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        wide = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"),
                                                            F.col("m").alias("b"))
        wide = wide.filter("a <> b").distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        narrow = wide.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
        edges = stored(narrow.filter("a <> b").distinct(), "edges")

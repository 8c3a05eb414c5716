"""Mixing sources of documents to target weights, by weighted sampling without replacement.

Each source gets a target in words. As many complete copies of the source as fit come first; the rest of
the target is filled with documents drawn by Efraimidis and Spirakis: every document has an exponential
key, divided by its quality weight, and those with the smallest keys are taken until the words are reached.
The document at the edge gives only the words that are still missing, so each source meets its target.

All documents are sorted by source and key in ranges of about equal size, so a source of any size is dealt
to many tasks; the words of the ranges are summed first and those inside a range after. Only ids, sizes and
keys are moved, never texts. Keys are hashes of the documents, so a rerun takes the same words.

Defined results: null and empty texts have no words; a null source is a source of its own, last in order;
documents without a weight count as weight one, those with a weight of zero or less come last; repeated
rows are documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gasgrid.llm.tables import read, stored
from gasgrid.sources.tables import broadcast_if_small

SPACE = r"\x20\x09-\x0D"
#: Copies of a source that the mix holds at most.
MOST_COPIES = 2
#: Weights of documents labelled good and bad; all others weigh one.
GOOD, BAD = 2.0, 0.5


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space, without a list of the words."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{SPACE}]+", "w")
    return F.length(F.translate(marks, " \t\n\x0b\x0c\r", "")).cast("long")


def with_sum_before(rows: DataFrame, value: Column, *order: Column) -> DataFrame:
    """Rows with ``before``, the sum of ``value`` over all rows that come earlier in the given order."""
    ranges = stored(rows.orderBy(*order).withColumn("range", F.spark_partition_id()), "sorted")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task of the sort.
    starts = ranges.groupBy("range").agg(F.sum(value).alias("sum")).select(
        "range", F.coalesce(F.sum("sum").over(earlier.orderBy("range")), F.lit(0)).alias("range_start"))
    inside = F.coalesce(F.sum(value).over(earlier.partitionBy("range").orderBy(*order)), F.lit(0))
    return ranges.withColumn("before", inside).join(F.broadcast(starts), "range").withColumn(
        "before", F.col("before") + F.col("range_start")).drop("range", "range_start")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with their ``target`` in words.

    ``weights`` go to the sources in order of their names, over and over. Together the targets make
    ``share`` of all words. One that reaches the highest number of copies stops there, and what it leaves
    is dealt to the others by weight, until none is above.
    """
    placed = with_sum_before(sources, F.lit(1), F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("before") % len(weights) + 1).cast("int"))
    most = MOST_COPIES * F.col("source_size")
    placed = stored(placed.select(*sources.columns, turn.alias("weight"), most.alias("most")), "sources")
    total = placed.agg(F.sum("source_size")).first()[0] or 0
    words = 0.0                                          # for each unit of weight
    while True:
        full = F.col("most") <= F.lit(words) * F.col("weight")
        left = placed.agg(F.sum(F.when(full, F.col("most"))).alias("full"),
                          F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        now = (share * total - (left.full or 0)) / left.open if left.open else 0.0
        if now <= words:
            break
        words = now
    target = F.least(F.col("most").cast("double"), F.lit(words) * F.col("weight"))
    return placed.withColumn("target", target).drop("weight", "most")


def mix(docs: DataFrame, qualities: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
        share: float = 1.5) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` (its source's) and ``taken``, the words that the
    mix takes of each document, repeats counted.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``qualities`` has ``quality``, the weight, for some
    ``doc_id``, each once.
    """
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + 0.5) / float(1 << 53)
    quality = F.greatest(F.coalesce(F.col("quality").cast("double"), F.lit(1.0)), F.lit(1e-9))
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw.alias("draw"))
    keyed = sizes.join(qualities.select("doc_id", "quality"), "doc_id", "left").select(
        "doc_id", "source", "size", (-F.log("draw") / quality).alias("key"))
    placed = stored(with_sum_before(keyed, F.col("size"), F.col("source").asc_nulls_last(), F.col("key"),
                                    F.col("doc_id"), F.col("size")), "documents")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("before").alias("start"))
    target = F.round("target").cast("long")
    copies = F.coalesce(F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0))
    plan = source_targets(sources, weights, share).withColumn("copies", copies).withColumn(
        "rest", target - F.col("copies") * F.col("source_size")).withColumnRenamed("source", "named")
    found = placed.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("named")))
    more = F.least(F.col("size"), F.col("rest") - (F.col("before") - F.col("start")))
    taken = F.col("copies") * F.col("size") + F.greatest(F.lit(0), more)
    return found.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents in a mix of one and a half times their words; good ones are drawn sooner."""
    labels = read(spark, folder, "labels").filter("quality is not null").groupBy("doc_id").agg(
        F.when(F.max("quality") > 0, GOOD).otherwise(BAD).alias("quality"))
    return mix(read(spark, folder, "documents"), labels)

"""Packing of tokenized documents into sequences of a fixed length.

Every document is cut into full sequences and one rest. Rests are packed by the histogram of their
lengths: longest first, each length fills up the shortest packs it fits in, many at a time, so the
plan is a list of packing patterns with counts whose size depends on the sequence length alone.
Patterns are joined back to the documents by the rank of a piece among those of its length.

Defined results: a null or empty text is one piece holding only the end token; repeated rows are
packed each; columns other than ``doc_id`` and ``text`` are not read; an empty table gives an empty
result.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gasgrid.llm import bpe
from gasgrid.llm.tables import read, rows, stored, texts, tokenizer_spec
from gasgrid.llm.tokens import WORD_TOKENIZER
from gasgrid.sources.tables import broadcast_if_small

#: Pieces of one length that are ranked together, about; a frequent length is dealt to many tasks.
RANKED_TOGETHER = 100_000


def cut_documents(docs: DataFrame, spec: str, end_token: int, room: int,
                  remembered: int = bpe.REMEMBERED) -> DataFrame:
    """Pieces of at most ``room`` tokens: ``doc_id``, ``start``, ``length``, ``ids_crc32`` and
    ``doc_tokens``, the document's length with its end token."""
    sent = docs.sparkSession.sparkContext.broadcast(spec)
    last = end_token.to_bytes(4, "little")

    def run(batches):
        with bpe.coder_of(sent.value, remembered) as coder:
            for ids, batch in rows(batches):
                take, out = [], ([], [], [], [])
                for i, text in enumerate(batch):
                    tokens = memoryview(bpe.encode(coder, text) + last)
                    for at in range(0, len(tokens), 4 * room):
                        piece = tokens[at:at + 4 * room]
                        take.append(i)
                        for column, value in zip(out, (at // 4, len(piece) // 4, zlib.crc32(piece),
                                                       len(tokens) // 4), strict=True):
                            column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(take, pa.int32())), *(pa.array(c, pa.int64()) for c in out)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return texts(docs).mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def packing_patterns(histogram: dict[int, int], room: int) -> list[tuple[int, tuple[int, ...]]]:
    """(count, lengths) patterns that use every length as often as the histogram says."""
    open_packs: dict[int, Counter] = {}                  # used tokens -> patterns
    used: list[int] = []                                 # heap of those with patterns
    done: list[tuple[int, tuple[int, ...]]] = []

    def put(pattern: tuple[int, ...], count: int) -> None:
        total = sum(pattern)
        if total == room:
            done.append((count, pattern))
            return
        if total not in open_packs:
            open_packs[total] = Counter()
            heapq.heappush(used, total)
        open_packs[total][pattern] += count

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and used and used[0] + length <= room:
            # Each pack takes as many of this length as fit.
            fit = min((room - used[0]) // length, left)
            packs = open_packs[used[0]]
            pattern, count = packs.popitem()
            placed = min(left // fit, count)
            if count > placed:
                packs[pattern] = count - placed
            elif not packs:
                del open_packs[heapq.heappop(used)]
            put(pattern + (length,) * fit, placed)
            left -= placed * fit
        while left:
            # New packs take as many of this length as fit.
            fit = min(room // length, left)
            packs = left // fit
            put((length,) * fit, packs)
            left -= packs * fit
    return done + [(n, p) for packs in open_packs.values() for p, n in packs.items()]


def pack(pieces: DataFrame, room: int) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``; no sequence holds more than ``room``.

    ``pieces`` must be a stored table: it is read again for the histogram and for the ranks.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["n"] for r in
                 pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    # One row for each length, at most ``room``.
    parts = spark.createDataFrame([(length, -(-n // RANKED_TOGETHER)) for length, n in histogram.items()],
                                  "length long, parts long")
    keyed = pieces.join(F.broadcast(parts), "length").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.col("parts"))).drop("parts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = stored(keyed.groupBy("length", "part").agg(F.count("*").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"), "piece-counts")
    slots, sequences, placed = [], 0, Counter()
    for count, pattern in packing_patterns(histogram, room):
        offset = 0
        for length in pattern:
            slots.append((length, placed[length], placed[length] + count, sequences, offset))
            placed[length] += count
            offset += length
        sequences += count
    slots = spark.createDataFrame(
        slots, "length long, first long, beyond long, sequence long, offset long")
    order = Window.partitionBy("length", "part").orderBy("doc_id", "start")
    ranked = keyed.withColumn("place", F.row_number().over(order)).join(
        broadcast_if_small(counts), ["length", "part"]).withColumn(
        "place", F.col("place") - 1 + F.col("before"))
    return ranked.join(F.broadcast(slots), "length").filter(
        (F.col("place") >= F.col("first")) & (F.col("place") < F.col("beyond"))).select(
        *pieces.columns, (F.col("sequence") + F.col("place") - F.col("first")).alias("sequence_id"),
        "offset")


def pack_documents(docs: DataFrame, spec: str, end_token: int = 2, room: int = 4096,
                   remembered: int = bpe.REMEMBERED) -> DataFrame:
    """All documents packed. A worker remembers the ids of ``remembered`` pieces of text (about 0.4 MB for
    1,000): more save time, fewer leave memory to other stages. The result is the same."""
    return pack(stored(cut_documents(docs, spec, end_token, room, remembered), "pieces"), room)


def packed_documents(spark: SparkSession, folder: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens."""
    return pack_documents(read(spark, folder, "documents"),
                          tokenizer_spec(WORD_TOKENIZER, tokenizer_dir))

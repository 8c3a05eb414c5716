"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint bit is set if it is set in more than half of the hashes of the text's word shingles.
Fingerprints that differ in few bits link. Links are found by pigeonhole: cut the bits into more
blocks than bits may differ, and any linked pair agrees on all blocks but ``max_bits``; each choice
of kept blocks is a join key, and the Hamming distance is verified inside the join. The number of
blocks follows the number of fingerprints, so that unrelated ones rarely share a key at any size.

Equal fingerprints are one node, so exact copies cost nothing beyond their own row. Keys shared by
more than ``CROWDED`` different fingerprints (a dense cluster of near copies) are not joined in
pairs: two values differ in at most 4 bits exactly if some value lies within 2 bits of both, so each
member names all values within half the distance and members with a common one are connected to the
smallest of them. That keeps the work of a dense cluster in proportion to its size.

Defined results: a text without words (null, empty, white space) has fingerprint zero and links
like any other; fewer words than a shingle count as one shingle; repeated rows are copies; columns
other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasgrid.llm.components import connect
from gasgrid.llm.tables import read, rows, stored, texts

BITS = 64
SEED = 42
#: Different fingerprints under one key up to which they are compared in pairs.
CROWDED = 256
#: Hashes whose bits are unpacked at once.
UNPACKED = 1 << 16


def simhash(text: str, shingle: int) -> int:
    """Fingerprint of one text; only A to Z are lower-cased, words end at ASCII white space."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    n = max(1, len(words) - shingle + 1)
    last = ends[shingle - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(
        [0, *(e + 1 for e in ends[:n - 1])], last, strict=True)), ">u8", n)
    ones = sum(np.unpackbits(hashes[i:i + UNPACKED].view(np.uint8).reshape(-1, 8), axis=1)
               .sum(0, dtype=np.int64) for i in range(0, n, UNPACKED))
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` as a signed 64-bit number."""
    def run(batches):
        for ids, batch in rows(batches):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([simhash(t, shingle) for t in batch], pa.int64())],
                ["doc_id", "fingerprint"])

    return texts(docs).mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(n: int, max_bits: int) -> list[int]:
    """Bit masks, one for each choice of kept blocks, with about log2(n) kept bits or more."""
    blocks = max_bits + 1
    while BITS * (blocks - max_bits) // blocks < math.log2(max(n, 2)) and blocks < 2 * max_bits:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(parts, blocks - max_bits)]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def links(values: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all values of column ``v`` at most ``max_bits`` apart."""
    masks = block_masks(values.count(), max_bits)
    keys = values.select("v", F.posexplode(F.array(*[
        F.col("v").bitwiseAND(F.lit(signed(m))) for m in masks])).alias("part", "key"))
    shared = keys.groupBy("part", "key").agg(F.count("*").alias("n")).filter("n > 1")
    met = stored(keys.join(shared, ["part", "key"]), "simhash-keys")

    few = met.filter(F.col("n") <= CROWDED)
    # Of the keys that a pair shares, only the first counts.
    mask_of = F.array(*[F.lit(signed(m)) for m in masks])
    differ = F.col("v").bitwiseXOR(F.col("w"))
    first = F.array_position(F.transform(
        mask_of, lambda m: m.bitwiseAND(differ) == 0), F.lit(True)) == F.col("part") + 1
    pairs = few.select("part", "key", "v").join(
        few.select(F.col("part"), F.col("key"), F.col("v").alias("w")), ["part", "key"]).filter(
        (F.col("v") < F.col("w")) & (F.bit_count(differ) <= max_bits) & first).select(
        F.col("v").alias("a"), F.col("w").alias("b"))

    crowd = met.filter(F.col("n") > CROWDED).select("v").distinct()
    near = crowd.select("v", F.explode(nearby("v", max_bits // 2)).alias("centre"))
    if max_bits % 2:
        # An odd distance: the far side may lie one bit further from the common value.
        far = crowd.select("v", F.explode(nearby("v", max_bits // 2 + 1)).alias("centre"))
        hubs = near.select(F.col("v").alias("a"), "centre").join(
            far.select(F.col("v").alias("b"), "centre"), "centre").select("a", "b")
    else:
        least = near.groupBy("centre").agg(F.min("v").alias("a"), F.count("*").alias("n"))
        hubs = near.join(least.filter("n > 1"), "centre").select("a", F.col("v").alias("b"))
    return pairs.union(hubs.filter("a <> b").distinct())


def nearby(column: str, radius: int) -> Column:
    """All values that differ from the column's in at most ``radius`` bits."""
    single = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)),
                         lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i))
    changed = reduce(lambda so_far, _: F.array_distinct(F.flatten(F.transform(
        so_far, lambda x: F.concat(F.array(x), F.transform(single, lambda b: x.bitwiseXOR(b)))))),
        range(radius), F.array(F.lit(0).cast("long")))
    return F.transform(changed, lambda x: x.bitwiseXOR(F.col(column)))


def fingerprint_groups(found: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint``, the ``root`` of its group and ``component_id``, the group's smallest ``doc_id``."""
    nodes = stored(found.groupBy(F.col("fingerprint").alias("v")).agg(
        F.min("doc_id").alias("least")), "simhash-values")
    groups = connect(links(nodes.select("v"), max_bits))
    named = nodes.join(groups, nodes.v == groups.node, "left").select(
        "v", "least", F.coalesce("root", "v").alias("root"))
    return named.join(named.groupBy("root").agg(F.min("least").alias("component_id")), "root").select(
        F.col("v").alias("fingerprint"), "root", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over links."""
    found = stored(fingerprints(docs, shingle), "simhash")
    return found.join(fingerprint_groups(found, max_bits), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def with_fingerprint(docs: DataFrame, shingle: int) -> DataFrame:
    """The rows as they are, packed in ``row``, beside their fingerprint."""
    def run(batches):
        for batch in batches:
            texts = pa.table(batch).column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([simhash(t or "", shingle) for t in texts], pa.int64())],
                ["row", "fingerprint"])

    packed = docs.select(F.struct("*").alias("row"), "text")
    return packed.mapInArrow(run, packed.select("row", F.lit(0).cast("long").alias("fingerprint")).schema)


def one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near duplicates: the one with the smallest id stays of each group.

    Of repeated rows with that id one stays. Of a group in which no document has an id any one stays.
    """
    found = stored(fingerprints(docs, shingle), "simhash")
    groups = stored(fingerprint_groups(found, max_bits), "simhash-groups")
    kept = found.join(groups, "fingerprint").filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id").distinct()
    nameless = with_fingerprint(docs.filter("doc_id is null"), shingle).join(
        groups.filter("component_id is null"), "fingerprint").dropDuplicates(["root"]).select("row.*")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(nameless)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, linked at 4 or fewer bits over 4-word shingles."""
    found = near_duplicate_groups(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))

"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams, fitted by FTRL.

Words enter whole and by their beginnings (inflected or disguised forms share them), in pairs of
neighbours and in pairs that skip one word. Each text is the set of its hashed features. FTRL-proximal
updates give every weight its own learning rate, and the L1 term leaves most weights at exactly zero,
so the model is a short list that is broadcast for scoring.

The fit reads at most ``SAMPLE`` labelled texts of either class (those with the smallest hash of their
id), in one task; its size is bounded whatever the input. Where that takes a larger share of one class
than of the other, the bias is moved by the log of the ratio, so scores keep to the balance of all
labelled texts. Scoring covers every document.

Defined results: null and empty texts get the model's base rate; a table without labels of both
classes gives every text the score 0; repeated labels count once, toxic if any says so; columns other
than those named are not read.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasgrid.llm.tables import read, rows, texts

#: Labelled texts of either class that the fit reads at most.
SAMPLE = 4000
BUCKETS = 1 << 20
EPOCHS = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.1
THRESHOLD = 0.7
#: Letters at the start of a word that are features too.
BEGINNINGS = (3, 4, 5, 7)
#: Words whose hashes a task remembers before it starts afresh (about 200 bytes each).
REMEMBERED = 100_000
#: Odd multipliers that tell the kinds of features apart.
NEIGHBOURS, SKIPPED = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
WORDS = re.compile(r"\w+").findall


class Hashes(dict):
    """Hashes of a word and of its beginnings, as 64-bit numbers in a row."""

    def __missing__(self, word: str) -> bytes:
        digest = xxhash.xxh64_intdigest
        found = array("Q", [digest(word), *(digest(word[:n], n) for n in BEGINNINGS)]).tobytes()
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = found
        return found


def features(text: str, known: Hashes) -> np.ndarray:
    """The different hashed features of a whole text."""
    words = WORDS(text.lower())
    h = np.frombuffer(b"".join([known[w] for w in words]), np.uint64).reshape(-1, 1 + len(BEGINNINGS))
    one = h[:, 0]
    with np.errstate(over="ignore"):
        pairs = one[:-1] * NEIGHBOURS + one[1:]
        skips = one[:-2] * SKIPPED + one[2:]
    every = np.concatenate([h.ravel(), pairs, skips])
    # np.unique hashes integers before it sorts them, which takes ten times as long for one text.
    found = np.sort((every >> np.uint64(44)).astype(np.int32))
    return np.concatenate([found[:1], found[1:][found[1:] != found[:-1]]])


def fit_ftrl(samples: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, float]:
    """Weights by bucket and the bias, from texts in the order given."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(i):
        zi = z[i]
        return np.where(np.abs(zi) <= L1, 0.0,
                        (np.sign(zi) * L1 - zi) / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for found, label in samples:
            i = np.append(found, BUCKETS)                # the last is the bias
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    w = weights(np.arange(BUCKETS + 1))
    return w[:-1], float(w[-1])


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[tuple[int, float]]:
    """Non-zero weights as (bucket, weight), the bias under the bucket after the last."""
    spark = docs.sparkSession
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    known = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    order = F.xxhash64("doc_id")
    counts = dict(map(tuple, known.groupBy("toxic").count().collect()))
    chosen = [tuple(r) for value in (0, 1) for r in known.filter(F.col("toxic") == value).orderBy(
        order, "doc_id").limit(sample).collect()]
    if len({label for _, label in chosen}) < 2:
        return []
    # How many texts of its class each learnt one stands for.
    calm, toxic = (counts[value] / min(counts[value], sample) for value in (0, 1))
    balance = math.log(toxic / calm)
    chosen = F.broadcast(spark.createDataFrame(chosen, "doc_id long, toxic int"))

    def extract(batches):
        hashes = Hashes()
        for batch in batches:
            found = [features(t, hashes) for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate(found)), batch.column(2)],
                ["doc_id", "found", "toxic"])

    def fit(batches):
        seen = {}
        for batch in batches:
            for i, found, label in zip(batch.column(0).to_pylist(), batch.column(1),
                                       batch.column(2).to_pylist(), strict=True):
                seen[i] = found.values.to_numpy(), label
        ordered = [seen[i] for i in sorted(seen, key=lambda i: xxhash.xxh64_intdigest(str(i)))]
        w, bias = fit_ftrl(ordered)
        used = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*used.tolist(), BUCKETS], pa.int64()), pa.array([*w[used], bias + balance])],
            ["bucket", "weight"])

    found = texts(docs).join(chosen, "doc_id").mapInArrow(
        extract, "doc_id long, found array<int>, toxic int")
    return [tuple(r) for r in found.repartition(1).mapInArrow(
        fit, "bucket long, weight double").collect()]


def scorer(model: list[tuple[int, float]]) -> Callable[[list[str | None]], np.ndarray]:
    """A function that gives the scores of texts."""
    weights, hashes = np.zeros(BUCKETS + 1), Hashes()
    weights[BUCKETS] = -np.inf if not model else 0
    for bucket, weight in model:
        weights[bucket] = weight

    def run(batch):
        total = np.array([weights[features(t or "", hashes)].sum() for t in batch]) + weights[-1]
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-total))

    return run


def score(docs: DataFrame, model: list[tuple[int, float]]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        scores = scorer(sent.value)
        for ids, batch in rows(batches):
            yield pa.RecordBatch.from_arrays([ids, pa.array(scores(batch))], ["doc_id", "score"])

    return texts(docs).mapInArrow(run, "doc_id long, score double")


def held_out(share: int = 3) -> Column:
    """Rows whose labels are never learnt from, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % share == 1, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose own text scores below the threshold, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(learn(docs, labels.filter(~held_out())))

    def run(batches):
        scores = scorer(sent.value)
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column("text").to_pylist()) < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels of two thirds of them."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").filter(~held_out())
    found = score(docs, learn(docs, labels))
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

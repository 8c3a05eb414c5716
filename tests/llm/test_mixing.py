"""Targets by hand, and whole mixes against a plain sequential version."""

import math
import re

import pytest
from pyspark.sql import functions as F

from gasgrid.llm.mixing import mix, source_targets, with_sum_before, word_count


def plain_targets(sizes, weights=(5, 2, 1), share=1.5):
    """Deal the words by weight and pass on what is above twice a source's size, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, excess, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while excess > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += excess * weight[s] / total
        excess = sum(max(0, target[s] - 2 * sizes[s]) for s in names)
        target = {s: min(t, 2 * sizes[s]) for s, t in target.items()}
        open_ = {s for s in names if target[s] < 2 * sizes[s]}
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100, None: 50}, {"a": 1, "b": 10, "c": 100, "d": 1000, "é": 7, "Z": 3},
    {"a": 0, "b": 5}, {"a": 0}, {None: 9}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(rows, (5.0, 2.0, 1.0), 1.5).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def made_up(n):
    """Made up: a source with most documents, some long and some empty ones, and none without a source."""
    for i in range(n):
        source = (None, "b", "c", "d", "a", "a", "a", "a", "a")[i % 9]
        yield i, source, "word " * (3000 if i % 401 == 0 else i % 50), "x", "x", i


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string, range string, "
                                       "quality string, size long").repartition(7)


def test_mix_meets_its_targets(spark):
    docs = frame(spark, [*made_up(2000), (5, "a", None, "", "", 0), (None, "a", "no id", "", "", 0)])
    quality = spark.range(0, 2000, 2).select(F.col("id").alias("doc_id"), F.lit(4.0).alias("quality"))
    found = mix(docs, quality).collect()
    assert len(found) == 2002
    assert sorted(map(str, found)) == sorted(map(str, mix(docs.repartition(3), quality).collect()))
    sources = {r.doc_id: r.source for r in docs.filter("text is not null").collect()}
    sizes, taken, odd, partly = {}, {}, [0, 0], {}
    for r in found:
        s = sources[r.doc_id]
        sizes[s] = sizes.get(s, 0) + r.size
        taken[s] = taken.get(s, 0) + r.taken
        assert 0 <= r.taken <= 2 * r.size
        if r.size and r.taken % r.size:
            partly[s] = partly.get(s, 0) + 1
        if r.doc_id is not None and r.size and s == "a":
            odd[r.doc_id % 2] += r.taken / r.size
    target = plain_targets(sizes)
    for r in found:
        assert r.source_size == sizes[sources[r.doc_id]]
        assert r.target == pytest.approx(target[sources[r.doc_id]])
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    assert all(n == 1 for n in partly.values())          # only the document at the edge is cut
    assert odd[0] > 1.05 * odd[1]                        # the heavier ones are drawn sooner


def test_draws_follow_the_weights(spark):
    # Of two equally frequent kinds, the one of weight 3 comes first in three of four cases.
    docs = frame(spark, [(i, str(i // 2), "w", "", "", 0) for i in range(8000)])
    quality = spark.range(0, 8000, 2).select(F.col("id").alias("doc_id"), F.lit(3.0).alias("quality"))
    found = {r.doc_id: r.taken for r in mix(docs, quality, weights=(1.0,), share=0.5).collect()}
    first = sum(found[i] for i in range(0, 8000, 2))
    assert sum(found.values()) == 4000 and abs(first / 4000 - 0.75) < 4 * math.sqrt(0.75 * 0.25 / 4000)


def test_sum_before_and_word_count(spark):
    rows = spark.range(1000).repartition(9)
    found = with_sum_before(rows, F.col("id"), F.desc("id")).collect()
    assert all(r.before == sum(range(r.id + 1, 1000)) for r in found)
    texts = ["", " ", "a", " a\x0bb c \r\n", "\x1c x", None, "😀 " * 9]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", word_count(F.col("t"))).collect()
    assert all(n == len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t, n in found)


def test_no_rows(spark):
    quality = spark.createDataFrame([], "doc_id long, quality double")
    assert mix(frame(spark, []), quality).collect() == []
    found = mix(frame(spark, [(1, "a", None, "", "", 0)]), quality).first()
    assert (found.size, found.source_size, found.target, found.taken) == (0, 0, 0.0, 0)

"""Held-out accuracy on made-up texts, and defined scores for odd rows."""

import random
import tracemalloc

import numpy as np

from gasgrid.llm.toxicity import Hashes, document_toxicity, features, held_out, learn, score, without_toxic

# Made up: neutral and (mildly) insulting words.
CALM, RUDE = "river garden lamp bread table window paper cloud".split(), "idiot moron stupid trash".split()


def made_up(n):
    dice = random.Random(4)
    for i in range(n):
        words = dice.choices(CALM, k=30)
        if i % 4 == 0:
            words[dice.randrange(20):][:1] = ()
            words.insert(dice.randrange(20), "you " + dice.choice(RUDE))
        yield 1000 + i, " ".join(words), int(i % 4 == 0)


def test_held_out_rows_are_told_apart(spark, documents, odd_rows, tmp_path):
    rows = list(made_up(900))
    docs = documents([*odd_rows, *(r[:2] for r in rows)])
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(None, 1), (1, None)],
                                   "doc_id long, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    found = document_toxicity(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) + len(odd_rows)
    truth = {i: t for i, _, t in rows}
    judged = [r.predicted == truth[r.doc_id] for r in found if r.held_out and r.doc_id in truth]
    assert len(judged) > 200 and sum(judged) / len(judged) > 0.95
    assert all(0 <= r.score <= 1 for r in found)

    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {*range(1, 9), None} <= set(ids) and ids.count(4) == 2
    assert sum(truth.get(i, 0) for i in ids) < 0.1 * sum(truth.values())


def test_scores_keep_the_balance_of_all_labels(spark, documents):
    # Made up: texts that say nothing about their label, one toxic in ten.
    rows = [(i, "river garden", int(i % 10 == 0)) for i in range(900)]
    docs = documents([r[:2] for r in rows])
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    for sample in (60, 4000):
        found = {r.score for r in score(docs, learn(docs, labels, sample)).collect()}
        assert len(found) == 1 and 0.03 < found.pop() < 0.25, sample


def test_without_labels_nothing_is_toxic(spark, documents, odd_rows):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents(odd_rows)
    assert learn(docs, labels) == []
    assert {r.score for r in score(docs, []).collect()} == {0.0}
    assert without_toxic(docs, labels).count() == len(odd_rows)
    assert held_out() is not None


def test_features_of_a_text_are_sorted_and_differ():
    known = Hashes()
    for text, least in (("", 0), ("...", 0), ("lamp", 5), ("lamp lamp", 6), ("river garden " * 50, 12)):
        found = features(text, known)
        assert found.dtype == np.int32 and found.tolist() == sorted(set(found.tolist())) and len(found) >= least
    once, often = (set(features("river garden " * n, known).tolist()) for n in (2, 50))
    assert once == often


def test_remembered_words_take_little_memory():
    words, known = [f"word{i}" for i in range(20_000)], Hashes()
    tracemalloc.start()
    try:
        for word in words:
            known[word]
        assert tracemalloc.get_traced_memory()[0] < 200 * len(words)
    finally:
        tracemalloc.stop()

"""Best inner products against a full comparison, with ties and repeated rows."""

import numpy as np
from pyspark.sql import functions as F

from gasgrid.llm import vectors


def test_equals_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CANDIDATES_A_BLOCK", 300)
    dice = np.random.default_rng(5)
    values = dice.normal(size=(1200, 8)).round(1)
    values[600:700] = values[:100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    odd = [(5000, None, ""), (5050, [float("nan")] * 8, ""), (5100, [None] * 8, ""), (None, [9.0] * 8, ""),
           (5150, [float("inf")] * 8, ""), (600, values[600].tolist(), "again")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whole string")
    found = {}
    for r in vectors.top_products(vectors.whole_vectors(frame), F.col("vec_id") % 50 == 0, 5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = np.floor(values * 256).astype(int)
    assert sorted(found) == list(range(0, 1200, 50))
    for q, best in found.items():
        scores = whole @ whole[q]
        ids = [i for i in np.lexsort((np.arange(1200), -scores)) if i != q]
        ids = [i for i in ids for _ in range(1 + (i == 600))][:5]
        times = 1 + (q == 600)                           # stands twice in the table
        assert sorted(best) == [(n + 1, i, scores[i]) for n, i in enumerate(ids) for _ in range(times)]


def test_bounds_hold_and_eliminate():
    dice = np.random.default_rng(8)
    x = np.floor(dice.normal(size=(500, 20)) * 99)
    pivots = x[:16]
    near = np.sqrt(np.column_stack([(x ** 2).sum(1), ((x[:, None] - pivots) ** 2).sum(2)]))
    at = vectors.placed(near, pivots)
    most, true = at @ at.T, x @ x.T
    assert (most > true - 1e-3).all() and np.abs(np.diag(most) - np.diag(true)).max() < 1e-3
    assert (most >= np.sort(true, 1)[:, -6:-5]).mean() < 0.5


def test_vectors_without_directions(spark):
    # All zero, and all on one line: fewer pivots than asked for.
    for rows in ([(i, [0.0, 0.0]) for i in range(0, 200, 50)], [(i, [i / 50, i / 50]) for i in range(0, 200, 50)]):
        whole = vectors.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
        found = vectors.top_products(whole, F.col("vec_id") == 50, 2).orderBy("rank").collect()
        assert [(r.vec_id, r.score) for r in found] == ([(0, 0), (100, 0)] if rows[1][1] == [0.0, 0.0] else [
            (150, 2 * 256 * 768), (100, 2 * 256 * 512)])


def test_empty_and_single(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(50, [1.0, 2.0])]):
        whole = vectors.whole_vectors(spark.createDataFrame(rows, schema))
        assert vectors.top_products(whole, F.col("vec_id") % 50 == 0, 5).count() == 0

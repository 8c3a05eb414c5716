"""Exact top-k search by inner product with a pivot table.

The table holds the distance of every vector to a few pivots, computed once; the first pivot is the origin.
These distances place a vector in the space that the pivots span and leave only the length of the rest open.
So they give, for a query and a candidate, the largest lower bound on their distance that any rule could
draw from the table, and with it the highest possible product. Each query looks at the candidates of a
block in the order of that bound and stops when no bound can reach its k-th best score.

Queries and candidates are packed in blocks, and each pair of blocks is one row of work: nothing is
broadcast but the pivots, and memory holds two blocks at a time. Products are integers and exact.

Defined results: null vectors and vectors with null or non-finite components take no part; shorter
vectors are filled up with zeros; a query that stands twice gets its matches twice; a query is never its own
candidate, nor are other rows with its id; ties go to the smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gasgrid.llm.tables import read, stored

#: Pivots beside the origin. Each one takes a dimension from what the table leaves open.
PIVOTS = 56
QUERIES_A_BLOCK = 512
CANDIDATES_A_BLOCK = 4096
#: Candidates evaluated between two looks at the stopping rule.
STEP = 256
#: Tasks that the pairs of blocks are dealt to at most.
MOST_TASKS = 10_000


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Vectors in different directions, from those with the smallest hash of their id."""
    some = np.array([r[0] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("whole").limit(
        PIVOTS).collect()], float)
    if not some.size:
        return some
    # Those that the ones before them nearly span would add rounding errors only.
    own = np.abs(np.diag(np.linalg.qr(some.T, mode="r")))
    return some[:len(own)][own > 1e-3 * np.sqrt((some ** 2).sum(1).max())]


def with_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The vectors with ``near``, their distances to the origin and to each pivot."""
    sent = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches):
        centres = sent.value
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), -1).astype(float)
            square = (x ** 2).sum(1)
            far = square[:, None] + (centres ** 2).sum(1) - 2 * x @ centres.T
            near = np.sqrt(np.maximum(np.column_stack([square, far]), 0))
            ends = np.arange(len(x) + 1, dtype=np.int32) * near.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, near.ravel())],
                                             ["vec_id", "whole", "near"])

    return vectors.select("vec_id", "whole").mapInArrow(run, "vec_id long, whole array<long>, near array<double>")


def placed(near: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Coordinates in the pivots' space and the length of the rest, from the distances alone."""
    square = near[:, 0] ** 2
    products = (square[:, None] + (pivots ** 2).sum(1) - near[:, 1:] ** 2) / 2
    inside = np.linalg.solve(np.linalg.qr(pivots.T, mode="r").T, products.T).T
    return np.column_stack([inside, np.sqrt(np.maximum(square - (inside ** 2).sum(1), 0))])


def blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors packed in blocks of about ``rows``: arrays of ids, of components and of distances."""
    parts = max(1, -(-vectors.count() // rows))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    return vectors.groupBy(part.alias(f"{name}_block")).agg(
        F.collect_list(F.struct("vec_id", "whole", "near")).alias(name)).select(
        f"{name}_block", F.col(f"{name}.vec_id").alias(f"{name}_ids"),
        F.flatten(f"{name}.near").alias(f"{name}_near"), F.flatten(f"{name}.whole").alias(name))


def search_block(queries: np.ndarray, query_ids: np.ndarray, found: np.ndarray, ids: np.ndarray,
                 most: np.ndarray, k: int):
    """(query row, scores, ids) of the k best of one block of candidates for each query.

    ``most`` holds the highest possible product of each query with each candidate.
    """
    for q in range(len(queries)):
        order = np.argsort(-most[q], kind="stable")
        scores, best = np.empty(0, np.int64), np.empty(0, np.int64)
        for at in range(0, len(order), STEP):
            some = order[at:at + STEP]
            if len(scores) == k and most[q, some[0]] < scores[-1]:
                break
            some = some[ids[some] != query_ids[q]]
            scores = np.concatenate([scores, found[some] @ queries[q]])
            best = np.concatenate([best, ids[some]])
            keep = np.lexsort((best, -scores))[:k]
            scores, best = scores[keep], best[keep]
        yield q, scores, best


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best candidates.

    ``vectors`` has ``vec_id`` and integer components ``whole`` of equal length.
    """
    vectors = stored(vectors, "vectors")
    pivots = choose_pivots(vectors)
    sent = vectors.sparkSession.sparkContext.broadcast(pivots)
    table = stored(with_distances(vectors, pivots), "pivot-table") if len(pivots) else vectors.withColumn(
        "near", F.transform("whole", lambda _: F.lit(0.0)))
    left = stored(blocks(table.filter(is_query), QUERIES_A_BLOCK, "queries"), "queries")
    right = stored(blocks(table, CANDIDATES_A_BLOCK, "candidates"), "candidates")
    # A stated number of tasks: by their few bytes, the pairs of blocks would all be put in one.
    tasks = max(1, min(left.count() * right.count(), MOST_TASKS))
    work = left.join(right, F.lit(True))

    def run(batches):
        for batch in batches:
            for i, block in enumerate(batch.column("queries_block")):
                q_ids, q, q_near, c_ids, c, c_near = (batch.column(n)[i].values.to_numpy() for n in (
                    "queries_ids", "queries", "queries_near", "candidates_ids", "candidates", "candidates_near"))
                q, c = q.reshape(len(q_ids), -1), c.reshape(len(c_ids), -1)
                if len(sent.value):
                    at, to = (placed(near.reshape(n, -1), sent.value) for near, n in (
                        (q_near, len(q_ids)), (c_near, len(c_ids))))
                    # A little more than the bound, for what rounding may have taken.
                    most = at @ to.T + 1e-6 * np.outer(*(np.sqrt((x ** 2).sum(1)) for x in (at, to))) + 1e-6
                else:                                    # only zeros: every product is zero
                    most = np.zeros((len(q), len(c)))
                found = list(search_block(q, q_ids, c, c_ids, most, k))
                place = np.concatenate([np.full(len(s), n) for n, s, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(place), block.as_py())), pa.array(place),
                     pa.array(q_ids[place]),
                     pa.array(np.concatenate([b for _, _, b in found])),
                     pa.array(np.concatenate([s for _, s, _ in found]))],
                    ["block", "place", "query_id", "vec_id", "score"])

    found = work.repartition(tasks, "queries_block", "candidates_block").mapInArrow(
        run, "block long, place long, query_id long, vec_id long, score long")
    # Rows of one id are queries of their own, told apart by their place.
    order = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and the components times ``scale``, rounded down and filled up with zeros."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    kept = rows.filter(F.col("embedding").isNotNull() & finite & F.col("vec_id").isNotNull())
    size = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return kept.select("vec_id", F.concat(whole, F.array_repeat(
        F.lit(0).cast("long"), F.lit(size) - F.size("embedding"))).alias("whole"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product of every fiftieth vector, among all others."""
    vectors = whole_vectors(read(spark, folder, "embeddings"))
    return top_products(vectors, F.col("vec_id") % 50 == 0, 5)

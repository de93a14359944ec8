"""Exact search for the highest inner products, with an index of pivot distances.

Vectors get one more component, so that all have the length of the longest one, and queries a
zero there. The highest inner products are then the nearest neighbours. Each vector is kept
under its nearest pivot and its distance from it, in rings of equal width, and large rings are
split into blocks.

1. A query looks through the ring that it would lie in itself, or the nearest ring that holds
   vectors. Its k-th best distance there bounds the search.
2. By the triangle inequality, a vector at distance r from a pivot is at least |r - s| away from
   a query at distance s. Of every pivot's rings, the query therefore visits only the annulus
   within the bound. All other rings hold nothing better.

The pivots come from a bounded sample of the vectors; they change the speed and never the
result. Scores are exact for vectors of whole numbers as long as they stay below 2^53. Vectors
that are null or hold a null or non-finite component take no part; shorter vectors count as
filled up with zeros. Rows that share an id count once, with the smallest of their vectors, and
rows without an id do not count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlytics.llm.storage import saved, table

PIVOTS = 32
RINGS = 16
BLOCK = 2048
KEY = ["pivot", "ring", "part"]


def finite(vector: str) -> Column:
    """Whether the vector exists and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors.to_numpy(zero_copy_only=False)):
        row[:len(vector)] = vector
    return out


class _Pivots:
    """Pivots with the extra component, and the rings around them."""

    def __init__(self, pivots: np.ndarray, longest: float):
        self.longest = longest
        self.pivots = self.lifted(pivots)
        self.ring = max(longest, 1e-300) / RINGS

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.hstack([vectors, rest[:, None]])

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        squares = ((lifted ** 2).sum(axis=1)[:, None] + (self.pivots ** 2).sum(axis=1)
                   - 2 * lifted @ self.pivots.T)
        return np.sqrt(np.maximum(squares, 0))


def _best(k: int, width: int):
    """Each query's k best rows of a block, ties to smaller ids."""
    def best(asked: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        ids, queries = block["id"].to_numpy(), asked["query_id"].to_numpy()
        found = []
        for start in range(0, len(queries) if len(ids) else 0, 256):
            some = queries[start:start + 256]
            scores = matrix(asked["vector"].slice(start, 256).combine_chunks(), width) @ matrix(
                block["vector"].combine_chunks(), width).T
            scores[some[:, None] == ids] = -np.inf
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            values = np.take_along_axis(scores, top, axis=1)
            found.append((np.stack([np.repeat(some, top.shape[1]), ids[top].ravel()]), values.ravel()))
        at = np.concatenate([np.zeros((2, 0), np.int64), *[x for x, _ in found]], axis=1)
        values = np.concatenate([np.zeros(0), *[x for _, x in found]])
        real = values > -np.inf
        return pa.table({"query_id": at[0][real], "id": at[1][real], "score": values[real]})

    return best


def top_inner_products(queries: DataFrame, rows: DataFrame, k: int, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, as query_id, rank, id, score.

    Both tables have the columns ``id`` and ``vector`` (array of double). A query does not meet
    the row with its own id.
    """
    queries, rows = (saved(some.where(F.col("id").isNotNull() & finite("vector")).groupBy("id")
                           .agg(F.min("vector").alias("vector")), name)
                     for some, name in ((queries, "query-vectors"), (rows, "candidate-vectors")))
    both = queries.select("vector").union(rows.select("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    sizes = rows.agg(F.max(square)).union(both.agg(F.max(F.size("vector")).cast("double"))).collect()
    longest, width = float(np.sqrt(sizes[0][0] or 0.0)), int(sizes[1][0] or 0)
    sample = rows.select(F.xxhash64("vector").alias("place"), "vector").distinct().orderBy("place").limit(pivots)
    centres = np.zeros((max(1, pivots), width))
    for centre, row in zip(centres, sample.collect()):
        centre[:len(row["vector"])] = row["vector"]
    around = _Pivots(centres, longest)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = around.distances(around.lifted(matrix(batch["vector"], width)))
            nearest = distances.argmin(axis=1)
            ring = (distances[np.arange(len(nearest)), nearest] / around.ring).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(nearest), pa.array(ring)],
                                             names=["id", "vector", "pivot", "ring"])

    indexed = saved(rows.select("id", "vector").mapInArrow(
        index, "id long, vector array<double>, pivot long, ring long"), "pivot-index")
    rings = saved(indexed.groupBy("pivot", "ring").agg(F.count("*").alias("n"))
                  .withColumn("parts", F.ceil(F.col("n") / BLOCK)), "pivot-rings")
    blocks = (indexed.join(rings, ["pivot", "ring"])
              .select(*KEY[:2], F.pmod(F.xxhash64("id"), "parts").alias("part"), "id", "vector"))
    query = queries.select(F.col("id").alias("query_id"), "vector")

    def look(visits: DataFrame) -> DataFrame:
        """Best rows of the visited rings."""
        asked = (visits.join(rings, ["pivot", "ring"])
                 .select("query_id", "pivot", "ring", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
                 .join(query, "query_id"))
        return saved(asked.groupBy(*KEY).cogroup(blocks.groupBy(*KEY)).applyInArrow(
            _best(k, width), "query_id long, id long, score double"), "best-rows")

    held = {}
    for row in rings.select("pivot", "ring").collect():
        held.setdefault(row["pivot"], []).append(row["ring"])
    held = {pivot: np.sort(np.array(numbers)) for pivot, numbers in held.items()}

    def visits(first: bool):
        """Rings to visit: the one nearest to the query, or all others within its bound."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = matrix(batch["vector"], width)
                distances = around.distances(np.hstack([vectors, np.zeros((len(vectors), 1))]))
                gaps = np.concatenate([np.maximum(np.maximum(
                    numbers * around.ring - distances[:, [pivot]],
                    distances[:, [pivot]] - (numbers + 1) * around.ring), 0) for pivot, numbers in held.items()], axis=1)
                pivot = np.repeat(list(held), [len(x) for x in held.values()])
                ring = np.concatenate(list(held.values()))
                # The ring that holds the query's neighbourhood: least gap, then the nearest pivot.
                own = np.lexsort((distances[:, pivot], gaps), axis=1)[:, 0]
                chosen = np.arange(len(ring)) == own[:, None]
                if not first:
                    kth = batch["score"].to_numpy(zero_copy_only=False)
                    square = (vectors ** 2).sum(axis=1) + around.longest ** 2 - 2 * kth
                    bound = np.where(np.isnan(kth), np.inf, np.sqrt(np.maximum(square, 0)))
                    slack = 1e-6 * (around.longest + np.sqrt((vectors ** 2).sum(axis=1)))
                    chosen = ~chosen & (gaps <= (bound + slack)[:, None])
                at = np.nonzero(chosen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(batch["query_id"].to_numpy()[at[0]]), pa.array(pivot[at[1]]), pa.array(ring[at[1]])],
                    names=["query_id", "pivot", "ring"])

        return run

    schema = "query_id long, pivot long, ring long"
    if not held:
        return _ranked(query.select("query_id", F.lit(0).cast("long").alias("id"), F.lit(0.0).alias("score")).limit(0), k)
    near = look(query.mapInArrow(visits(True), schema))
    kth = _ranked(near, k).where(F.col("rank") == k).select("query_id", "score")
    far = look(query.join(kth, "query_id", "left").mapInArrow(visits(False), schema))
    return _ranked(near.union(far), k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best of each query's rows; a query has at most k from each block."""
    order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("loss"), "id")))
    return (found.groupBy("query_id").agg(F.slice(order, 1, k).alias("top"))
            .select("query_id", F.posexplode("top"))
            .select("query_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("col.id").alias("id"),
                    (-F.col("col.loss")).alias("score")))


def top_products_job(spark: SparkSession, base: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all others."""
    rows = (table(spark, base, "embeddings", "vec_id", "embedding")
            .select(F.col("vec_id").alias("id"), F.transform(
                "embedding", lambda x: F.floor(256 * x.cast("double")).cast("double")).alias("vector"),
                finite("embedding").alias("whole")).where("whole").drop("whole"))
    return top_inner_products(rows.where("id % 50 = 0"), rows, 5).select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))

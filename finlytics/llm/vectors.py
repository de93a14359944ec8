"""Near duplicates among embeddings, found with an index of pivot permutations.

A vector is described by its nearest reference points, the pivots. Near vectors have nearly the
same ones, so only vectors that share at least two pivots are compared: each vector is listed
under every pair of its ``NEAREST`` pivots, and the vectors of a list are verified by their
cosine in double precision.

The pivots come from a bounded sample of the vectors, chosen by a hash. Their number grows with
the square root of the number of vectors up to ``MOST_PIVOTS``, so lists keep their length.
Pivots are at least twice the angle of a link apart. A large group of near vectors would else
hold many pivots, all about as near to each member, and its members would rarely share any.
Long lists are split into parts, and every two parts meet in a task of their own. A task returns
counts and one link per vector to its group's smallest member there, never the pairs. Two
vectors that share several lists count once, in the list of their two lowest common pivots.

A pair is missed if it shares fewer than two pivots. Vectors that are null, all zero or hold a
null or non-finite component link with nothing. Rows that repeat a vec_id count as vectors of
their own, whose links are added up. Vectors of different length are filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlytics.llm.parts import meeting_in_parts
from finlytics.llm.search import finite, matrix
from finlytics.llm.storage import saved, table
from finlytics.operators.graph import connected_components

NEAREST = 6
MOST_PIVOTS = 8192
#: Vectors drawn for each pivot wanted, as those near an earlier pivot are passed over.
DRAWN = 4


def pivots_of(vectors: DataFrame, count: int, width: int, least: float) -> np.ndarray:
    """Up to ``count`` unit vectors as pivots, in the order of a hash.

    No vector has a cosine above ``least`` with two of them.
    """
    sample = (vectors.select(F.xxhash64("vector").alias("place"), "vector").distinct()
              .orderBy("place").limit(DRAWN * count).toArrow())
    rows, apart = matrix(sample["vector"].combine_chunks(), width), 2 * least * least - 1
    pivots = rows[:0]
    for start in range(0, len(rows), 256):
        some = rows[start:start + 256]
        some = some[(some @ pivots.T < apart).all(axis=1)]
        taken: list[int] = []
        for k, near in enumerate(some @ some.T >= apart):
            if not near[taken].any():
                taken.append(k)
        pivots = np.concatenate([pivots, some[taken]])[:count]
        if len(pivots) == count:
            break
    return pivots


def permutation_lists(vectors: DataFrame, pivots: np.ndarray, nearest: int) -> DataFrame:
    """Each vector once for every pair of its nearest pivots."""
    width, nearest = pivots.shape[1], min(nearest, len(pivots))
    pairs = np.array(list(combinations(range(nearest), 2))) if nearest > 1 else np.array([[0, 0]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                rows = batch.slice(start, 1024)
                unit = matrix(rows["vector"], width)
                near = np.argpartition(-(unit @ pivots.T), nearest - 1, axis=1)[:, :nearest]
                near.sort(axis=1)
                lists = near[:, pairs[:, 0]] * MOST_PIVOTS + near[:, pairs[:, 1]]
                again = np.repeat(np.arange(len(unit)), len(pairs))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists.ravel()), rows["row"].take(pa.array(again)), rows["id"].take(pa.array(again)),
                     pa.array([x.tobytes() for x in near.astype(np.int32)], pa.binary()).take(pa.array(again)),
                     pa.array([x.tobytes() for x in unit], pa.binary()).take(pa.array(again))],
                    names=["list", "row", "id", "near", "unit"])

    return vectors.mapInArrow(run, "list long, row long, id long, near binary, unit binary")


def _lowest_shared(near: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each pair of pivot sets, the list of their two lowest common pivots, or -1."""
    out = np.full((len(near), len(other)), -1, np.int64)
    for start in range(0, len(near), 64):
        some = near[start:start + 64]
        shared = np.zeros((len(some), len(other), near.shape[1]), bool)
        for k in range(other.shape[1]):
            shared |= some[:, None, :] == other[None, :, k, None]
        first = shared.argmax(axis=2)
        rest = shared.copy()
        np.put_along_axis(rest, first[..., None], False, axis=2)
        second = np.where(rest.any(axis=2), rest.argmax(axis=2), first)
        rows = np.arange(len(some))[:, None]
        found = some[rows, first].astype(np.int64) * MOST_PIVOTS + some[rows, second]
        out[start:start + 64] = np.where(shared.any(axis=2), found, -1)
    return out


def _verify(least: float):
    def verify(rows: pa.Table) -> pa.Table:
        """Links of each vector in one list, between two of its parts or within one."""
        group, i, j = (rows[c][0].as_py() for c in ("list", "i", "j"))
        part, ids, row = (rows[c].to_numpy() for c in ("part", "id", "row"))
        near = np.frombuffer(b"".join(rows["near"].to_pylist()), np.int32).reshape(len(ids), -1)
        unit = np.frombuffer(b"".join(rows["unit"].to_pylist())).reshape(len(ids), -1)
        kinds, kind = np.unique(near, axis=0, return_inverse=True)
        here = _lowest_shared(kinds, kinds) == group
        # In a group of near vectors most lists hold the same pairs, which count in one of them.
        counted = np.flatnonzero(here.any(axis=1)[kind.ravel()])
        part, ids, row, unit, kind = (x[counted] for x in (part, ids, row, unit, kind.ravel()))
        linked = (unit @ unit.T >= least) & here[kind[:, None], kind]
        np.fill_diagonal(linked, False)
        if i != j:
            linked &= part[:, None] != part
        counts, label = linked.sum(axis=1), ids.copy()
        some = np.flatnonzero(counts)
        linked, before = linked[np.ix_(some, some)], None
        while before is None or (before != label).any():
            before = label.copy()
            if len(some):
                reached = np.where(linked, label[some], np.iinfo(np.int64).max).min(axis=1)
                label[some] = np.minimum(label[some], reached)
        return pa.table({"row": row[some], "id": ids[some], "n": counts[some], "least": label[some]})

    return verify


def near_duplicates(vectors: DataFrame, least: float = 0.95, nearest: int = NEAREST) -> DataFrame:
    """vec_id, n_links and component_id for each row of ``vectors`` (vec_id and embedding)."""
    spark = vectors.sparkSession
    rows = saved(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").alias("id"),
                                F.transform("embedding", lambda x: x.cast("double")).alias("vector")), "vectors")
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    unit = (rows.where(finite("vector")).withColumn("size", size).where("size > 0 and id is not null")
            .select("row", "id", F.transform("vector", lambda x: x / F.col("size")).alias("vector")))
    count, width = unit.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"))
    pivots = pivots_of(unit, min(MOST_PIVOTS, max(16, isqrt(count))), width, least)
    listed = saved(permutation_lists(unit, pivots, nearest), "pivot-lists")
    placed = meeting_in_parts(listed, "list", "row")
    found = saved(placed.groupBy("list", "i", "j").applyInArrow(
        _verify(least), "row long, id long, n long, least long"), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    counts = found.groupBy("row").agg(F.sum("n").alias("n"))
    return (rows.join(counts, "row", "left").join(groups, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id")))


def near_duplicate_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95, and which vectors to keep."""
    found = near_duplicates(table(spark, base, "embeddings", "vec_id", "embedding"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))

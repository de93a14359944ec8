"""Hard negatives for contrastive training: close vectors of another label.

An anchor's positives are the rows of its own label with the highest inner products. The hard
negatives of a positive are rows of other labels that come close to it: their score lies between
two shares of the positive's score, high enough to be hard and low enough not to be the same
thing under another label.

Vectors are rounded down to whole numbers, and their inner products are exact. A block of rows is
kept as one wide integer for each component, in which every row has a field of its own. A bias
keeps the fields from being negative. Multiplying these integers by an anchor's components, one
product each, and adding them up gives the inner products of all rows side by side.

1. Anchors meet the rows of their own label and keep the best as positives.
2. Anchors meet all rows and keep the best within each positive's bounds.

Both steps work on blocks of anchors and of rows, so a label with a third of all rows takes many
tasks. Ties go to smaller ids. Rows without a label, and vectors that are null or hold a null or
non-finite component, take no part. Shorter vectors count as filled up with zeros. Of rows that
share an id, the one with the smallest label and vector counts. Scores must fit into 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlytics.llm.search import finite
from finlytics.llm.storage import saved

SCALE = 256
#: Rows of a block, anchors of a block, and rows that share a wide integer.
BLOCK, PACK = 8192, 2048
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _whole(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of a matrix of whole numbers, filled up with zeros."""
    vectors = vectors.to_numpy()
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


class PackedRows:
    """Rows side by side in wide integers, one for each component."""

    def __init__(self, rows: np.ndarray, largest: int):
        """``largest`` is the highest absolute component of the vectors to multiply with."""
        self.bias = max(0, -int(rows.min(initial=0)))
        most = (int(rows.max(initial=0)) + self.bias) * largest * rows.shape[1]
        self.bytes = 4 if 2 * most < 1 << 32 else 8 * ((2 * most).bit_length() // 64 + 1)
        self.packs = []
        for start in range(0, len(rows), PACK):
            some = rows[start:start + PACK]
            fields = np.zeros((*some.T.shape, self.bytes), np.uint8)
            lifted = some.T.astype(np.uint64) + np.uint64(self.bias)
            fields[..., :8] = lifted[..., None].view(np.uint8)[..., :self.bytes]
            level = int.from_bytes(most.to_bytes(self.bytes, "little") * len(some), "little")
            self.packs.append((len(some), level, [int.from_bytes(f.tobytes(), "little") for f in fields]))
        self.level = most

    def products(self, vector: np.ndarray) -> np.ndarray:
        """Inner products of all rows with a vector."""
        parts = vector.tolist()
        taken = (self.level + self.bias * sum(parts)) % (1 << 64)
        scores = [np.zeros(0, np.int64)]
        for rows, total, columns in self.packs:
            for factor, column in zip(parts, columns):
                total += factor * column
            fields = np.frombuffer(total.to_bytes(rows * self.bytes, "little"), f"<u{min(self.bytes, 8)}")
            lowest = fields[::max(1, self.bytes // 8)].astype(np.uint64)
            scores.append((lowest - np.uint64(taken)).view(np.int64))
        return np.concatenate(scores)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to earlier places."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def _scored(asked: pa.Table, block: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's number and its products with the rows of the block."""
    anchors, rows = _whole(asked["vector"]), _whole(block["vector"])
    width = max(anchors.shape[1], rows.shape[1])
    anchors, rows = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (anchors, rows))
    packed = PackedRows(rows, max(int(anchors.max(initial=0)), -int(anchors.min(initial=0))))
    for number, anchor in enumerate(anchors):
        yield number, packed.products(anchor)


def _table(rows: list[tuple[int, int | None, int | None, np.ndarray, np.ndarray]]) -> pa.Table:
    counts = [len(row[3]) for row in rows]
    columns = [pa.array([row[k] for row in rows], pa.int64()).take(pa.array(np.repeat(np.arange(len(rows)), counts)))
               for k in range(3)]
    columns += [pa.array(np.concatenate([np.zeros(0, np.int64), *[row[k] for row in rows]])) for k in (3, 4)]
    return pa.table(columns, names=[column.split()[0] for column in FOUND.split(", ")])


def _positives(k: int):
    def find(asked: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        ids, anchors, found = block["id"].to_numpy(), asked["id"].to_pylist(), []
        for number, scores in _scored(asked, block):
            best = _best(scores, k + 1)
            best = best[ids[best] != anchors[number]][:k]
            found.append((anchors[number], None, None, ids[best], scores[best]))
        return _table(found)

    return find


def _negatives(k: int, low: int, high: int):
    def find(asked: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        ids, labels, found = block["id"].to_numpy(), block["label"].to_numpy(), []
        anchors, own, positives = (asked[c].to_pylist() for c in ("id", "label", "positives"))
        for number, scores in _scored(asked, block):
            other = labels != own[number]
            for positive in positives[number]:
                least, most = -(-low * positive["score"] // 100), high * positive["score"] // 100
                near = np.flatnonzero((scores >= least) & (scores <= most) & other)
                best = near[_best(scores[near], k)]
                found.append((anchors[number], positive["id"], positive["score"], ids[best], scores[best]))
        return _table(found)

    return find


def _met(asked: DataFrame, rows: DataFrame, group: Column, find, block: int) -> DataFrame:
    """What ``find`` gives for each block of anchors and each block of rows of the same group."""
    asked, rows = asked.withColumn("group", group), rows.withColumn("group", group)
    parts = saved(rows.groupBy("group").agg(F.ceil(F.count("*") / block).alias("parts")).join(
        asked.groupBy("group").agg(F.ceil(F.count("*") / block).alias("asked_parts")), "group"), "block-counts")

    def dealt(table: DataFrame, own: str, other: str, i: str, j: str) -> DataFrame:
        return (table.join(parts, "group").withColumn(i, F.pmod(F.xxhash64("id"), own))
                .withColumn(j, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .drop("parts", "asked_parts"))

    keys = ["group", "i", "j"]
    return dealt(asked, "asked_parts", "parts", "i", "j").groupBy(*keys).cogroup(
        dealt(rows, "parts", "asked_parts", "j", "i").groupBy(*keys)).applyInArrow(find, FOUND)


def _first(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The k best of each group as the array ``best`` of (loss, id); a block gives k at most."""
    order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("loss"), "id")))
    return found.groupBy(*keys).agg(F.slice(order, 1, k).alias("best"))


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, scale: int = SCALE, block: int = BLOCK) -> DataFrame:
    """Hard negatives for each anchor and each of its positives, best first.

    ``rows`` has the columns id, label and vector; ``anchors`` is a condition on id and label. A negative's
    score lies between ``low`` and ``high`` percent of the positive's score. The columns are
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite("vector")).select(
        F.col("id").cast("long").alias("id"), F.struct(
            F.col("label").cast("long").alias("label"),
            F.transform("vector", lambda x: F.floor(scale * x.cast("double"))).alias("vector")).alias("row"))
    whole = saved(usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "whole-vectors")
    asked = whole.where(anchors).select(*[F.col(c).alias(c) for c in whole.columns])
    best = _first(_met(asked, whole, F.col("label"), _positives(positives), block), positives, "anchor_id")
    chosen = saved(best.select(F.col("anchor_id").alias("id"), F.transform(
        "best", lambda x: F.struct(x["id"].alias("id"), (-x["loss"]).alias("score"))).alias("positives")), "positives")
    keys = ["anchor_id", "positive_id", "positive_score"]
    found = _met(asked.join(chosen, "id"), whole, F.lit(0), _negatives(negatives, low, high), block)
    return (_first(found, negatives, *keys).select(*keys, F.posexplode("best"))
            .select("anchor_id", "positive_id", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("col.id").alias("negative_id"), "positive_score", (-F.col("col.loss")).alias("negative_score")))

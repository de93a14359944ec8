"""Removal of passages of 50 bytes or more that stand in an earlier document.

All suffixes of all texts that may share ``LENGTH`` bytes are brought into order by names, and
neighbours in that order are compared:

1. A cover of the texts is sampled: in each string of ``LENGTH`` bytes at least one position is
   chosen, by the text alone, so that equal strings have the same one. The sampled suffixes are
   named by their first ``SAMPLE`` bytes, sorted, and compared with their neighbours.
2. Only suffixes that hold a sampled name found in two documents can be repeated. They are named
   by their first ``LENGTH`` bytes, sorted, and the smallest document of equal names keeps its
   copy.
3. Every document loses the bytes that its repeated suffixes cover.

Names are built from triples of shorter names, level by level. A name is a 64-bit hash and not a
rank, so it needs no sort of its own. Documents are dealt to blocks. A block settles repeats among
its own documents and asks for each remaining name once, so a passage in a third of all documents
costs one row per block. Later copies of a whole text are settled before. Texts are shuffled once,
when they are stored by block; after that only names and answers travel.

Null text is empty. Rows that repeat a doc_id are each judged against smaller ids only, and rows
without one count as the last. Texts under ``LENGTH`` bytes stay as they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlytics.llm.shingles import mixed, text_bytes
from finlytics.llm.storage import saved, saved_by, table

LENGTH = 50
#: Longer samples are shared by chance less often, but more of them are needed.
SAMPLE = 32
WINDOW = LENGTH - SAMPLE + 1
BLOCK_BYTES = 2 << 20
#: Text in one file of stored blocks, and the most files.
FILE_BYTES, MOST_FILES = 8 << 20, 50_000
#: Texts with more copies lose the later ones before they are dealt to blocks.
FREQUENT = 1000
#: Names that are sorted in one task.
BUCKET_NAMES = 3_000_000
LAST = (1 << 63) - 1
FACTORS = mixed(np.arange(1, 4, dtype=np.uint64)) | np.uint64(1)
ASKED = "bucket long, block long, docs binary, counts binary, names binary"
ANSWERED = "block long, bucket long, repeated binary"


def _named(names: np.ndarray, *places: int) -> np.ndarray:
    """Names of strings made of the shorter names at the given places after each position."""
    out = np.zeros(len(names), np.uint64)
    size = max(0, len(names) - max(places))
    for k, place in enumerate(places):
        out[:size] += names[place:place + size] * FACTORS[k]
    return out ^ (out >> np.uint64(29))


def _reached(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` of each value and the ``width - 1`` after it; the last ones see fewer."""
    out, reach = values.copy(), 1
    while reach < width:
        step = min(reach, width - reach)
        best(out[:-step], out[step:].copy(), out=out[:-step])
        reach += step
    return out


class Block:
    """Texts of one block in order of doc_id, with the names at every byte."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("doc_id")
        self.docs = self.rows["doc_id"].to_numpy()
        self.data, self.ends = text_bytes(self.rows["text"].combine_chunks())
        self.owner = np.repeat(np.arange(len(self.docs)), np.diff(self.ends))
        one = self.data.astype(np.uint64) + np.uint64(1)
        three = _named(one, 0, 1, 2)
        nine = _named(three, 0, 3, 6)
        most = _named(nine, 0, 9, 18)
        self.sample = _named(most, 0, SAMPLE - 27)
        self.name = _named(most, 0, LENGTH - 27)
        #: Positions where a whole string of LENGTH bytes begins.
        self.whole = np.arange(len(self.data)) + LENGTH <= self.ends[1:][self.owner]

    def sampled(self) -> np.ndarray:
        """Positions whose name is the least of any window of names within a whole string."""
        if not len(self.data):
            return np.zeros(0, np.int64)
        least = np.where(self.whole, _reached(self.sample, WINDOW, np.minimum), 0)
        highest = _reached(least[::-1], WINDOW, np.maximum)[::-1]
        return np.flatnonzero((highest == self.sample) & (highest > 0))

    def suspects(self, shared: np.ndarray) -> np.ndarray:
        """Positions of whole strings that hold a shared sampled name."""
        marks = np.zeros(len(self.data) + 1, np.int64)
        np.add.at(marks, np.maximum(shared - WINDOW + 1, 0), 1)
        np.add.at(marks, shared + 1, -1)
        return np.flatnonzero((np.cumsum(marks[:-1]) > 0) & self.whole)


class Question:
    """The distinct names at some positions of a block, dealt to buckets in a fixed order."""

    def __init__(self, block: Block, at: np.ndarray, names: np.ndarray, buckets: int):
        self.names, first, self.number = np.unique(mixed(names[at]), return_index=True, return_inverse=True)
        owner = block.docs[block.owner[at]]
        self.owner, self.first = owner, owner[first]
        bucket = ((self.names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        self.order = np.lexsort((self.first, bucket))
        self.bounds = np.searchsorted(bucket[self.order], np.arange(buckets + 1))

    def rows(self, block: int, with_docs: bool) -> pa.Table:
        """One row per bucket; the names' documents are told only where their order matters."""
        docs, counts, names = [], [], []
        for a, b in zip(self.bounds[:-1], self.bounds[1:]):
            some = self.order[a:b]
            who, many = np.unique(self.first[some] if with_docs else self.first[:0], return_counts=True)
            docs.append(who.tobytes())
            counts.append(many.tobytes())
            names.append(self.names[some].tobytes())
        return pa.table({"bucket": np.arange(len(docs)), "block": np.full(len(docs), block),
                         "docs": pa.array(docs, pa.binary()), "counts": pa.array(counts, pa.binary()),
                         "names": pa.array(names, pa.binary())})

    def answered(self, answers: pa.Table) -> np.ndarray:
        """Whether each position's name is repeated elsewhere, from the buckets' answers."""
        found = np.zeros(len(self.names), bool)
        for bucket, bits in zip(answers["bucket"].to_pylist(), answers["repeated"].to_pylist()):
            some = self.order[self.bounds[bucket]:self.bounds[bucket + 1]]
            found[some] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(some)).astype(bool)
        return found[self.number]


def _compare(earlier_only: bool):
    def compare(rows: pa.Table) -> pa.Table:
        """Sort one bucket's names and compare neighbours: is the name elsewhere, or earlier?"""
        blocks, names, docs = rows["block"].to_pylist(), [], []
        for a, b, c in zip(*(rows[x].to_pylist() for x in ("docs", "counts", "names"))):
            names.append(np.frombuffer(c, np.uint64))
            docs.append(np.repeat(np.frombuffer(a, np.int64), np.frombuffer(b, np.int64)))
        sizes = np.cumsum([0, *map(len, names)])
        names, docs = np.concatenate(names), np.concatenate(docs)
        order = np.argsort(names, kind="stable")
        starts = np.flatnonzero(np.append(True, names[order][1:] != names[order][:-1])[:len(order)])
        counts = np.diff(np.append(starts, len(order)))
        repeated = np.zeros(len(names), bool)
        if len(order) and earlier_only:
            repeated[order] = np.repeat(np.minimum.reduceat(docs[order], starts), counts) < docs[order]
        elif len(order):
            repeated[order] = np.repeat(counts > 1, counts)
        bits = [np.packbits(repeated[a:b]).tobytes() for a, b in zip(sizes[:-1], sizes[1:])]
        return pa.table({"block": blocks, "bucket": rows["bucket"], "repeated": pa.array(bits, pa.binary())})

    return compare


def _shared_samples(block: Block, answers: pa.Table, buckets: int) -> np.ndarray:
    """Sampled positions whose name stands in another document too."""
    at = block.sampled()
    question = Question(block, at, block.sample, buckets)
    last = np.zeros(len(question.names), np.int64)
    np.maximum.at(last, question.number, question.owner)
    return at[question.answered(answers) | (last != question.first)[question.number]]


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, and the bytes kept as ``kept``, of every document.

    A byte goes if a string of ``LENGTH`` bytes over it also begins in a document with a smaller
    doc_id.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), text.alias("text"),
                       F.octet_length(text).cast("long").alias("n_bytes"))
    short, long = docs.where(F.col("n_bytes") < LENGTH), docs.where(F.col("n_bytes") >= LENGTH)
    long = long.withColumns({"h1": F.xxhash64("text"), "h2": F.xxhash64(F.lit(1), "text")})
    hashed = long.drop("text")
    copied = saved(hashed.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                                  F.count("*").alias("n")).where("last > first"), "copied-texts")
    copies = saved(hashed.join(copied, ["h1", "h2"]).where("doc_id > first").select("doc_id", "n_bytes"), "later-copies")
    size = sum(sign * (rows.agg(F.sum("n_bytes")).first()[0] or 0) for sign, rows in ((1, hashed), (-1, copies)))
    blocks, buckets = max(1, size // BLOCK_BYTES), int(max(1, size // 8 // BUCKET_NAMES))
    files = int(min(MOST_FILES, size // FILE_BYTES + 1))
    # Copies meet in one block, where the first stays. Those of frequent texts are too many for a block.
    frequent = F.broadcast(copied.where(F.col("n") > FREQUENT).select("h1", "h2", "first")).alias("f")
    later = (F.col("d.h1") == F.col("f.h1")) & (F.col("d.h2") == F.col("f.h2")) & (F.col("doc_id") > F.col("first"))
    texts = (long.alias("d").join(frequent, later, "left_anti")
             .withColumn("block", F.pmod("h1", F.lit(blocks))).repartition(files, "block")
             .withColumn("first", F.min("doc_id").over(Window.partitionBy("block", "h1", "h2")))
             .where("doc_id = first").select("doc_id", "text", "block"))
    texts = saved_by(texts, "block", files, "first_texts")

    def ask_samples(rows: pa.Table) -> pa.Table:
        block = Block(rows)
        return Question(block, block.sampled(), block.sample, buckets).rows(rows["block"][0].as_py(), False)

    def ask_suspects(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(rows)
        suspects = block.suspects(_shared_samples(block, answers, buckets))
        return Question(block, suspects, block.name, buckets).rows(rows["block"][0].as_py(), True)

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(rows)
        first = answers.filter(pa.array([s == 1 for s in answers["step"].to_pylist()], pa.bool_()))
        second = answers.filter(pa.array([s == 2 for s in answers["step"].to_pylist()], pa.bool_()))
        at = block.suspects(_shared_samples(block, first, buckets))
        question = Question(block, at, block.name, buckets)
        repeated = at[question.answered(second) | (question.owner > question.first[question.number])]
        marks = np.zeros(len(block.data) + 1, np.int64)
        marks[repeated] += 1
        marks[repeated + LENGTH] -= 1
        gone = np.cumsum(marks[:-1]) > 0
        out = []
        for a, b in zip(block.ends[:-1], block.ends[1:]):
            mine = gone[a:b]
            spans = int(mine[:1].sum() + (mine[1:] & ~mine[:-1]).sum())
            out.append((b - a, int(mine.sum()), spans, block.data[a:b][~mine].tobytes()))
        size, removed, spans, kept = zip(*out)
        return pa.table({"doc_id": block.rows["doc_id"], "n_bytes": pa.array(size, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                         "kept": pa.array(kept, pa.binary())})

    def answers_to(asked: DataFrame, earlier_only: bool, name: str) -> DataFrame:
        return saved(asked.groupBy("bucket").applyInArrow(_compare(earlier_only), ANSWERED), name)

    grouped = texts.groupBy("block")
    samples = answers_to(grouped.applyInArrow(ask_samples, ASKED), False, "sampled-names")
    suspects = answers_to(grouped.cogroup(samples.groupBy("block")).applyInArrow(ask_suspects, ASKED), True, "names")
    answers = samples.withColumn("step", F.lit(1)).union(suspects.withColumn("step", F.lit(2)))
    kept = grouped.cogroup(answers.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    none = F.lit(0).cast("long")
    whole = copies.select("doc_id", "n_bytes", "n_bytes", F.lit(1).cast("long"), F.lit("").cast("binary"))
    rest = short.select("doc_id", "n_bytes", none, none, F.col("text").cast("binary"))
    return kept.union(whole).union(rest).withColumn("doc_id", F.when(F.col("doc_id") != LAST, F.col("doc_id")))


def repeated_passage_job(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document without the 50-byte strings of earlier documents."""
    return without_repeats(table(spark, base, "documents", "doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

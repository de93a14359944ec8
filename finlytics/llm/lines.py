"""Removal of lines that many documents share, with a sharded minimal perfect hash.

1. Every document's distinct lines are hashed, and the documents of each hash are counted.
2. The hashes are dealt to shards. Each shard gets a minimal perfect hash, which gives every
   hash its own place in two compact arrays: a 16-bit fingerprint and a 16-bit count.
3. Documents are dealt to blocks by a hash of their id. A block sends each distinct line hash
   once to its shard, where the arrays are probed, and gets back those of frequent lines. A
   line that stands in a third of all documents thus costs one row per block.
4. Each document drops the lines that its block's answer lists.

A line's key is the line without white space at both ends and with A-Z lower-cased. Lines with
a key below the least length are never dropped. Null or empty text is one empty line. Repeated
rows count as documents of their own. A document may lose all its lines; it then keeps an empty
text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlytics.llm.storage import saved, table

WHITE = " \t\n\x0b\x0c\r"
SHARD_LINES = 1 << 17
BLOCK_DOCS = 512
MOST = 65535


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hash(line: Column, min_chars: int) -> Column:
    """Hash of the line's key; null if the key is too short to be dropped."""
    key = F.btrim(line, F.lit(WHITE))
    lower = F.translate(key, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.length(key) >= min_chars, F.xxhash64(lower))


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Another hash of each 64-bit hash for each seed."""
    x = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 1 << 20) >> np.uint64(48)).astype(np.uint16)


class PerfectHash:
    """Minimal perfect hash: a key's place is the rank of its bit over levels of bit arrays.

    At each level a key sets a bit if no other key wants it; keys that collide go on to the
    next level. It takes about 4 bits a key.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *[int(bits.sum()) for bits in levels]])
        self.ranks = [np.cumsum(bits, dtype=np.int64) - 1 for bits in levels]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = max(64, len(keys) * 3 // 2)
            wanted = (_mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            single = np.bincount(wanted, minlength=size) == 1
            levels.append(single)
            keys = keys[~single[wanted]]
        return cls(levels)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key; keys that were not indexed get any place, or -1."""
        places, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            wanted = (_mixed(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            here = bits[wanted]
            places[left[here]] = self.before[level] + self.ranks[level][wanted[here]]
            left = left[~here]
        return places

    def packed(self) -> list[bytes]:
        return [len(bits).to_bytes(8, "little") + np.packbits(bits).tobytes() for bits in self.levels]

    @classmethod
    def unpacked(cls, levels: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(x, np.uint8, offset=8),
                                  count=int.from_bytes(x[:8], "little")).astype(bool) for x in levels])


def _column(data: pa.Table, name: str) -> np.ndarray:
    return data[name].to_numpy().astype(np.int64).view(np.uint64)


def _build_shard(shard: pa.Table) -> pa.Table:
    keys = _column(shard, "hash")
    index = PerfectHash.of(keys)
    places = index.places(keys)
    prints, counts = np.empty(len(keys), np.uint16), np.empty(len(keys), np.uint16)
    prints[places] = _fingerprint(keys)
    counts[places] = np.minimum(shard["docs"].to_numpy(), MOST)
    return pa.table({"shard": shard["shard"][:1], "levels": pa.array([index.packed()], pa.list_(pa.binary())),
                     "fingerprints": pa.array([prints.tobytes()], pa.binary()),
                     "counts": pa.array([counts.tobytes()], pa.binary())})


def build_line_index(hashes: DataFrame) -> DataFrame:
    """Index of line hashes: one row per shard with its perfect hash, fingerprints and counts.

    ``hashes`` has a row per document with the array ``hashes`` of its lines.
    """
    counts = saved(
        hashes.select(F.explode(F.array_distinct("hashes")).alias("hash")).where("hash is not null")
        .groupBy("hash").agg(F.count("*").alias("docs")), "line-counts")
    shards = max(1, -(-counts.count() // SHARD_LINES))
    return saved(
        counts.withColumn("shard", F.pmod("hash", F.lit(shards)))
        .groupBy("shard").applyInArrow(
            _build_shard, "shard long, levels array<binary>, fingerprints binary, counts binary"),
        "line-index")


def _probe(min_docs: int):
    def probe(index: pa.Table, asked: pa.Table) -> pa.Table:
        keys = _column(asked, "hash")
        if index.num_rows and len(keys):
            places = PerfectHash.unpacked(index["levels"][0].as_py()).places(keys)
            prints = np.frombuffer(index["fingerprints"][0].as_py(), np.uint16)
            counts = np.frombuffer(index["counts"][0].as_py(), np.uint16)
            frequent = (places >= 0) & (prints[places] == _fingerprint(keys)) & (counts[places] >= min_docs)
        else:
            frequent = np.zeros(len(keys), bool)
        return asked.select(["block", "hash"]).filter(pa.array(frequent))

    return probe


def frequent_lines(hashes: DataFrame, index: DataFrame, min_docs: int) -> DataFrame:
    """For each block of documents, the hashes of its lines found in ``min_docs`` documents."""
    shards = max(1, index.count())
    asked = (hashes.select("block", F.explode("hashes").alias("hash")).where("hash is not null")
             .distinct().withColumn("shard", F.pmod("hash", F.lit(shards))))
    found = index.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(
        _probe(min_docs), "block long, hash long")
    return found.groupBy("block").agg(F.collect_list("hash").alias("frequent"))


def without_frequent_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Each document as ``row``, with its ``lines`` and the lines ``kept``.

    Spark broadcasts the blocks' answers if their stored size allows it, and otherwise sends
    documents and answers to the same task by block.
    """
    if not 1 <= min_docs <= MOST:
        raise ValueError(f"min_docs must lie between 1 and {MOST}")
    blocks = max(1, docs.count() // BLOCK_DOCS)
    rows = docs.select(F.struct("*").alias("row"),
                       F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)), F.lit(0)).alias("block"))
    hashes = saved(rows.select("block", F.transform(
        lines_of(F.col("row.text")), lambda x: line_hash(x, min_chars)).alias("hashes")), "line-hashes")
    answers = saved(frequent_lines(hashes, build_line_index(hashes), min_docs), "line-answers")
    lines = F.col("lines")
    return (
        rows.join(answers, "block", "left")
        .select("row", lines_of(F.col("row.text")).alias("lines"), "frequent")
        .select("row", "lines", F.when(F.col("frequent").isNull(), lines).otherwise(F.filter(
            lines, lambda x: ~F.coalesce(F.array_contains("frequent", line_hash(x, min_chars)),
                                         F.lit(False)))).alias("kept"))
    )


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` with frequent lines taken out of ``text``; ``n_chars`` follows the new text."""
    kept = without_frequent_lines(docs, min_docs, min_chars)
    text = F.when(F.col("row.text").isNotNull(), F.array_join("kept", "\n"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return kept.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def frequent_line_job(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document without the lines that ten documents or more share."""
    docs = table(spark, base, "documents", "doc_id", "text")
    return without_frequent_lines(docs).select(
        "row.doc_id", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"))

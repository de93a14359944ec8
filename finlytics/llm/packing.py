"""Packing of tokenised documents into training sequences with a controlled source mixture.

Every source is a queue of tokens. Training data is a row of windows, and each window takes
from every queue its share of the window, as deficit round-robin does: what rounding keeps a
queue from getting in one window is owed to it in the next. After w of W windows a queue of T
tokens has been given floor(T * w / W), so the deficit carried into any window is known without
serving the ones before. Each task can therefore place its own documents, and the mixture holds
across windows and partitions alike.

The tokens of all windows, in order, are cut into sequences of ``LENGTH``. What remains at the
end is cut at powers of two, so that no sequence needs padding.

1. Documents are tokenised once and stored, with their place among their source's tokens in
   the same slice of input.
2. Sums over the slices give each slice's start in its queue.
3. Each document is cut where windows and sequences end.

A document is its text's tokens and an end mark; null or empty text is the end mark alone. Rows
that repeat a document are packed each. The mark ``<|endoftext|>`` in a text is one token.
Documents without a source are a source of their own. The sources beyond the ``QUEUES`` largest
share a queue, in which each of them is spread evenly, so that windows hold them in proportion.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlytics.llm.storage import chunks, saved, table

LENGTH = 1024
WINDOW = 64 * LENGTH
QUEUES = 1000
END = 0
#: A mark that is one token wherever it stands; its id follows those of the vocabulary's ranks.
MARK = "<|endoftext|>"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose tokens a Python worker remembers.
REMEMBERED = 1 << 17
#: A blank that does not begin a token of its own: white space on both sides, or at the end.
_JOINED_BLANK = re.compile(r"\s \s|\s \Z")


def ranks_path(folder: str | None = None) -> str:
    """Default vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=1)
def encoder(ranks: bytes) -> Callable[[str], bytes]:
    """Function from text to its token ids as unsigned 16-bit numbers.

    Tokens never cross a blank that follows a word, so texts are encoded word by word, and the
    ids of words seen before are looked up.
    """
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    by_bytes = {base64.b64decode(piece): int(rank) for piece, rank in pairs}
    if len(by_bytes) >= 1 << 16:
        raise ValueError("the vocabulary has more than 65535 tokens")
    mark = array("H", [len(by_bytes)]).tobytes()
    plain = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=by_bytes,
                              special_tokens={}).encode_ordinary

    class Words(dict):
        def __missing__(self, word: str) -> bytes:
            ids = array("H", plain(word)).tobytes()
            if len(self) < REMEMBERED:
                self[word] = ids
            return ids

    words = Words()

    def encode(text: str) -> bytes:
        return mark.join(map(between_marks, text.split(MARK)))

    def between_marks(text: str) -> bytes:
        if _JOINED_BLANK.search(text):
            return array("H", plain(text)).tobytes()
        first, *rest = text.split(" ")
        return plain_word(first) + b"".join([words[" " + word] for word in rest])

    def plain_word(word: str) -> bytes:
        return words[word] if word else b""

    return encode


def tokenise(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Store each document's ids with its slice of input and the source's tokens before it there."""
    spark = docs.sparkSession
    with open(ranks_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(ranks.value), TaskContext.get().partitionId()
        end = array("H", [END]).tobytes()
        for number, rows in enumerate(chunks(batches)):
            served: dict[str, int] = {}
            ids, before = [], []
            for text, key in zip(rows["text"].to_pylist(), rows["key"].to_pylist()):
                ids.append(encode(text or "") + end)
                before.append(served.get(key, 0))
                served[key] = before[-1] + len(ids[-1]) // 2
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["key"], pa.array([part << 32 | number] * len(ids), pa.int64()),
                 pa.array(before, pa.int64()), pa.array([len(x) // 2 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())],
                names=["doc_id", "key", "slice", "before", "doc_tokens", "ids"])

    schema = "doc_id long, key string, slice long, before long, doc_tokens long, ids binary"
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")
    return saved(docs.select("doc_id", key, "text").mapInArrow(run, schema), "tokens")


def _with_sum_before(rows: DataFrame, key: str, part: Column, name: str, *order: str) -> DataFrame:
    """``rows`` with the sum of ``n`` over the rows of the same key that come before.

    Rows are ordered by ``part``, then by ``order``. Parts are summed first, so that no task has
    to put all rows of a key in order.
    """
    rows = rows.withColumn("part", part)
    parts = Window.partitionBy(key).orderBy("part")
    earlier = rows.groupBy(key, "part").agg(F.sum("n").alias("own")).select(
        key, "part", (F.sum("own").over(parts) - F.col("own")).alias("earlier"))
    inside = F.sum("n").over(Window.partitionBy(key, "part").orderBy(*order)) - F.col("n")
    return (rows.withColumn("inside", inside).join(earlier, [key, "part"])
            .withColumn(name, F.col("earlier") + F.col("inside")).drop("part", "earlier", "inside"))


def queue_starts(tokens: DataFrame) -> DataFrame:
    """Queue of each source (``key``), and the tokens in it before each slice of input."""
    slices = saved(tokens.groupBy("key", "slice").agg(F.sum("doc_tokens").alias("n")), "source-slices")
    sources = slices.groupBy("key").agg(F.sum("n").alias("total"))
    order = [F.desc("total"), F.asc("key")]
    largest = (sources.orderBy(*order).limit(QUEUES)
               .select("key", (F.row_number().over(Window.orderBy(*order)) - 1).alias("queue")))
    placed = saved(_with_sum_before(slices, "key", F.shiftright("slice", 32), "start", "slice")
                   .join(sources, "key").join(largest, "key", "left"), "source-starts")
    # A slice of a small source stands where its source's tokens would be if spread evenly.
    phase = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) / (1 << 20)
    shared = placed.where("queue is null").withColumn("queue", F.lit(QUEUES)).withColumn(
        "place", (F.col("start") + phase * F.col("n")) / F.col("total")).drop("start")
    shared = _with_sum_before(shared, "queue", F.floor(F.col("place") * (1 << 16)), "start", "place", "key", "slice")
    columns = ["key", "slice", "n", "queue", "start"]
    return saved(placed.where("queue is not null").select(columns).union(shared.select(columns)), "queue-starts")


class Layout:
    """Places of the queues' tokens in windows and sequences."""

    def __init__(self, sizes: list[int], window: int = WINDOW, length: int = LENGTH):
        self.sizes, self.length, self.total = sizes, length, sum(sizes)
        self.windows = max(1, -(-self.total // window))
        self.tail = [self.total // length * length]
        while (left := self.total - self.tail[-1]) > 0:
            self.tail.append(self.tail[-1] + (1 << left.bit_length() - 1))
        self.opened: dict[int, list[int]] = {}

    def given(self, queue: int, window: int) -> int:
        """Tokens that the queue has been given before the window."""
        return self.sizes[queue] * window // self.windows

    def opening(self, window: int) -> list[int]:
        """Where in the whole each queue's part of the window begins."""
        if window not in self.opened:
            if len(self.opened) >= 1000:
                self.opened.clear()
            at = sum(self.given(q, window) for q in range(len(self.sizes)))
            starts = []
            for q in range(len(self.sizes)):
                starts.append(at)
                at += self.given(q, window + 1) - self.given(q, window)
            self.opened[window] = starts
        return self.opened[window]

    def pieces(self, queue: int, start: int, n: int) -> Iterator[tuple[int, int, int]]:
        """Length, sequence and offset of each piece of the queue's tokens [start, start + n)."""
        at, end = start, start + n
        while at < end:
            window = -(-(at + 1) * self.windows // self.sizes[queue]) - 1
            stop = min(end, self.given(queue, window + 1))
            place = self.opening(window)[queue] + at - self.given(queue, window)
            while at < stop:
                if place < self.tail[0]:
                    sequence, offset = divmod(place, self.length)
                    room = self.length - offset
                else:
                    k = bisect_right(self.tail, place) - 1
                    sequence, offset = self.tail[0] // self.length + k, place - self.tail[k]
                    room = self.tail[k + 1] - place
                size = min(room, stop - at)
                yield size, sequence, offset
                at, place = at + size, place + size


def pack(docs: DataFrame, ranks_file: str | None = None, with_ids: bool = True) -> DataFrame:
    """Pieces of documents with their places in sequences, a checksum and, if wanted, their ids.

    The checksum is the CRC-32 of the piece's ids as little-endian 32-bit numbers.
    """
    tokens = tokenise(docs, ranks_file or ranks_path())
    starts = queue_starts(tokens)
    sizes = {r["queue"]: r["n"] for r in starts.groupBy("queue").agg(F.sum("n").alias("n")).collect()}
    sizes = [sizes.get(q, 0) for q in range(max(sizes, default=0) + 1)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = Layout(sizes)
        for rows in chunks(batches, "ids"):
            out: list[tuple] = []
            pieces: list[np.ndarray] = []
            for doc, queue, start, ids in zip(*(rows[c].to_pylist() for c in ("doc_id", "queue", "at", "ids"))):
                numbers, at = np.frombuffer(ids, "<u2").astype("<i4"), 0
                for size, sequence, offset in layout.pieces(queue, start, len(numbers)):
                    piece = numbers[at:at + size]
                    out.append((doc, at, size, zlib.crc32(piece.tobytes()), len(numbers), sequence, offset))
                    if with_ids:
                        pieces.append(piece)
                    at += size
            columns = [pa.array(c, pa.int64()) for c in zip(*out)]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(pieces, pa.list_(pa.int32()))] * with_ids, names=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    placed = (tokens.join(starts, ["key", "slice"]).select(
        "doc_id", "queue", (F.col("start") + F.col("before")).alias("at"), "ids"))
    return placed.mapInArrow(cut, ", ".join(f"{c} {'array<int>' if c == 'ids' else 'long'}" for c in names))


def packing_job(spark: SparkSession, base: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 1024, with a checksum of each piece."""
    return pack(table(spark, base, "documents", "doc_id", "text", "source"), with_ids=False)
